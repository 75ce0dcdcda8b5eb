"""Population statistics frozen at training time to keep features consistent between training and inference."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from holdfast.functions.feature_formulas import MODEL_INPUTS, POPULATION_FEATURES
from holdfast.functions.literals import double, identifier, is_in, inline_rows, text
from holdfast.operators import features
from holdfast.operators.lookups import materialize
from holdfast.operators.preparation import finite_or_zero
from holdfast.schema import MEASURES, SEGMENTS
from holdfast.session import run_concurrently
from holdfast.sources import files
from holdfast.sources.tables import read_table, write_table

_SEGMENTS_TABLE = "segments"
_SUMMARY = "summary.json"
_SEGMENTS_SCHEMA = "segment string, segment_code int, player_count bigint, mean_engagement double, mean_spending double"


@dataclass(frozen=True)
class FeatureStatistics:
    """Training set statistics used to compute features, along with the ordered model inputs."""

    leveling_speed_p75: float | None
    segments: DataFrame
    inputs: tuple[str, ...] = MODEL_INPUTS

    @classmethod
    def fit(cls, players_df: DataFrame, inputs: Sequence[str] = MODEL_INPUTS) -> Self:
        """Compute the statistics from all the given players."""
        leveling_speed_p75, segments_df = run_concurrently(
            players_df.sparkSession,
            lambda: features.leveling_quartile(players_df),
            lambda: features.segment_profiles(players_df),
        )
        return cls(leveling_speed_p75, segments_df, tuple(inputs))

    @property
    def extra_inputs(self) -> list[str]:
        """Additional input columns from the training table that are neither measures nor engineered features."""
        return [name for name in self.inputs if name not in MODEL_INPUTS]

    def save(self, folder: str) -> None:
        """Save the statistics, overwriting existing ones. The summary is written last as a completion marker."""
        spark = self.segments.sparkSession
        summary_path = files.join_path(folder, _SUMMARY)
        files.write_json_file(spark, summary_path, {})
        segments_df = (
            self.segments.coalesce(1) if self.segments.isLocal() else self.segments
        )
        write_table(segments_df, files.join_path(folder, _SEGMENTS_TABLE))
        files.write_json_file(
            spark,
            summary_path,
            {"leveling_speed_p75": self.leveling_speed_p75, "inputs": self.inputs},
        )

    @staticmethod
    def is_saved(spark: SparkSession, folder: str) -> bool:
        """Return whether the folder contains a complete set of saved statistics."""
        summary = files.read_json_file(spark, files.join_path(folder, _SUMMARY))
        return bool(summary) and files.exists(
            spark, files.join_path(folder, _SEGMENTS_TABLE)
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Self:
        """Load saved statistics; the training data is not needed."""
        if not cls.is_saved(spark, folder):
            raise FileNotFoundError(f"no feature statistics are saved in {folder}")
        summary = files.read_json_file(spark, files.join_path(folder, _SUMMARY))
        segments_df = materialize(
            read_table(
                spark, files.join_path(folder, _SEGMENTS_TABLE), _SEGMENTS_SCHEMA
            )
        )
        return cls(summary["leveling_speed_p75"], segments_df, tuple(summary["inputs"]))

    def for_valid_requests(self) -> Self:
        """Return statistics small enough to broadcast, filtered if needed to the four segments valid in a request."""
        if self.segments.isLocal():
            return self
        return replace(
            self, segments=materialize(self.segments.filter(is_in("segment", SEGMENTS)))
        )

    def population_features(self, df: DataFrame) -> DataFrame:
        """Add the four features that compare each row with the training population. Requires the row-level features."""
        flagged_df = features.flag_fast_progressors(df, self.leveling_speed_p75)
        return features.compare_with_segment(flagged_df, self.segments)

    def model_inputs(self, df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
        """Return the ``keep`` columns, followed by the ordered model inputs as doubles.

        Nulls are filled with 0 after the features are derived. Rows are processed independently, so this also works
        on streaming DataFrames.
        """
        if missing_columns := [
            name for name in self.extra_inputs if name not in df.columns
        ]:
            raise ValueError(
                f"the models were trained with columns that these rows lack: {', '.join(missing_columns)}"
            )
        required_columns = dict.fromkeys(
            [*keep, "segment", *MEASURES, *self.extra_inputs]
        )
        features_df = self.population_features(
            features.row_features(df.selectExpr(*map(identifier, required_columns)))
        )
        input_exprs = (
            f"coalesce(double({name}), 0D) AS {name}"
            for name in map(identifier, self.inputs)
        )
        return features_df.selectExpr(
            *(identifier(name) for name in keep if name not in self.inputs),
            *input_exprs,
        )

    def as_table(self) -> DataFrame:
        """Return one row of statistics per segment, each with the global ``leveling_speed_p75``."""
        return self.segments.selectExpr(
            "*", f"{double(self.leveling_speed_p75)} AS leveling_speed_p75"
        )


def compute_statistics_shift(
    train_df: DataFrame, test_df: DataFrame, tolerance: float = 1e-6
) -> DataFrame:
    """Measure how much each population feature of the test set changes when statistics are refitted on that set."""
    train_stats, test_stats = run_concurrently(
        train_df.sparkSession,
        lambda: FeatureStatistics.fit(train_df),
        lambda: FeatureStatistics.fit(test_df),
    )
    baseline_df = train_stats.population_features(
        features.row_features(test_df, ["engagement_score", "leveling_speed"])
    )
    comparison_df = test_stats.population_features(
        baseline_df.withColumnsRenamed({n: f"frozen_{n}" for n in POPULATION_FEATURES})
    )

    def build_shift_exprs(name: str) -> dict[str, str]:
        abs_change = f"abs({finite_or_zero(name)} - {finite_or_zero(f'frozen_{name}')})"
        return {
            "feature": text(name),
            "test_rows": "count(*)",
            "changed_rows": f"count_if({abs_change} > {double(tolerance)})",
            "mean_abs_change": f"avg({abs_change})",
            "max_abs_change": f"max({abs_change})",
        }

    return comparison_df.selectExpr(
        inline_rows(map(build_shift_exprs, POPULATION_FEATURES))
    )
