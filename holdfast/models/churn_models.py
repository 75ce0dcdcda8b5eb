"""Per-horizon churn classifiers, bundled with the artifacts needed for scoring."""

from collections.abc import Sequence
from dataclasses import asdict, dataclass, field, replace
from functools import partial
from typing import Self

from pyspark.ml.classification import GBTClassificationModel
from pyspark.sql import DataFrame, SparkSession

from holdfast.functions.feature_formulas import MODEL_INPUTS
from holdfast.functions.literals import column_array, double, identifier
from holdfast.functions.numbers import flag
from holdfast.models.boosting import (
    FEATURES,
    STANDARD_SETTINGS,
    BoostingSettings,
    TrainingSet,
    max_concurrent_fits,
)
from holdfast.models.inference import BatchTrees, churn_probabilities, read_nodes
from holdfast.operators.evaluation import DECISION_THRESHOLD, scores_by_horizon
from holdfast.operators.importance import rank_features
from holdfast.operators.preparation import ClassCounts
from holdfast.operators.statistics import FeatureStatistics
from holdfast.schema import HORIZONS, LABELS, check_horizon
from holdfast.session import run_concurrently
from holdfast.sources import files
from holdfast.sources.tables import create_local_dataframe
from holdfast.sources.workspace import new_scratch_path

_MANIFEST_FILE = "manifest.json"
_STATISTICS_FOLDER = "statistics"


def _classifier_path(folder: str, horizon: str) -> str:
    return files.join_path(folder, f"model_{horizon}")


@dataclass(frozen=True)
class ChurnModels:
    """One classifier per horizon, with the feature order, statistics, class counts and settings used in training."""

    statistics: FeatureStatistics
    classifiers: dict[str, GBTClassificationModel]
    class_counts: dict[str, ClassCounts]
    settings: BoostingSettings
    folder: str | None = None
    _trees: dict[str, BatchTrees] = field(
        default_factory=dict, repr=False, compare=False
    )

    @property
    def _spark(self) -> SparkSession:
        return self.statistics.segments.sparkSession

    @classmethod
    def fit(
        cls,
        players: DataFrame,
        feature_cols: Sequence[str] = MODEL_INPUTS,
        horizons: Sequence[str] = HORIZONS,
        settings: BoostingSettings = STANDARD_SETTINGS,
    ) -> Self:
        """Learn the statistics, the class weights and the trees from the given labelled players and nothing else."""
        return cls.fit_with(
            FeatureStatistics.fit(players, feature_cols), players, horizons, settings
        )

    @classmethod
    def fit_with(
        cls,
        statistics: FeatureStatistics,
        players: DataFrame,
        horizons: Sequence[str],
        settings: BoostingSettings,
    ) -> Self:
        """Fit the classifiers using previously fitted feature statistics.

        Horizons are trained concurrently if they fit in memory together, and sequentially otherwise.
        """
        matrix = statistics.model_inputs(
            players, keep=["player_id", *(LABELS[check_horizon(h)] for h in horizons)]
        )
        train = TrainingSet(
            matrix, statistics.inputs, horizons, settings.rows_per_partition
        )
        spark = players.sparkSession
        concurrency = max_concurrent_fits(spark, train.rows, statistics.inputs)
        classifiers = run_concurrently(
            spark,
            *(partial(train.fit, h, settings) for h in horizons),
            at_once=concurrency,
        )
        return cls(
            statistics,
            dict(zip(horizons, classifiers, strict=True)),
            train.counts,
            settings,
        )

    def save(self, folder: str) -> Self:
        """Save the models to ``folder``, overwriting existing ones, and return a copy that points to it.

        The manifest is cleared first and written last, so a partially overwritten save can never be loaded.
        """
        spark = self._spark
        manifest_path = files.join_path(folder, _MANIFEST_FILE)
        files.write_json_file(spark, manifest_path, {})
        run_concurrently(
            spark,
            partial(self.statistics.save, files.join_path(folder, _STATISTICS_FOLDER)),
            *(
                partial(m.write().overwrite().save, _classifier_path(folder, h))
                for h, m in self.classifiers.items()
            ),
        )
        counts = {
            horizon: counts._asdict() for horizon, counts in self.class_counts.items()
        }
        files.write_json_file(
            spark,
            manifest_path,
            {"settings": asdict(self.settings), "class_counts": counts},
        )
        return replace(self, folder=folder)

    @staticmethod
    def health(
        spark: SparkSession, folder: str, horizons: Sequence[str] = HORIZONS
    ) -> dict[str, bool]:
        """Report whether each artifact required for scoring is present."""
        trained = files.read_json_file(
            spark, files.join_path(folder, _MANIFEST_FILE)
        ).get("class_counts", {})
        status = {
            f"model_{horizon}": horizon in trained
            and files.exists(spark, _classifier_path(folder, horizon))
            for horizon in map(check_horizon, horizons)
        }
        return {
            **status,
            _STATISTICS_FOLDER: FeatureStatistics.is_saved(
                spark, files.join_path(folder, _STATISTICS_FOLDER)
            ),
        }

    @classmethod
    def load(
        cls, spark: SparkSession, folder: str, horizons: Sequence[str] = HORIZONS
    ) -> Self:
        """Load saved models, or raise ``FileNotFoundError`` listing every missing artifact."""
        if missing := [
            artifact
            for artifact, present in cls.health(spark, folder, horizons).items()
            if not present
        ]:
            raise FileNotFoundError(
                f"cannot score with {folder}: missing or unfinished {', '.join(missing)}"
            )
        manifest = files.read_json_file(spark, files.join_path(folder, _MANIFEST_FILE))
        statistics, *classifiers = run_concurrently(
            spark,
            partial(
                FeatureStatistics.load,
                spark,
                files.join_path(folder, _STATISTICS_FOLDER),
            ),
            *(
                partial(GBTClassificationModel.load, _classifier_path(folder, horizon))
                for horizon in horizons
            ),
        )
        return cls(
            statistics,
            dict(zip(horizons, classifiers, strict=True)),
            {
                horizon: ClassCounts(**manifest["class_counts"][horizon])
                for horizon in horizons
            },
            BoostingSettings(**manifest["settings"]),
            folder,
        )

    def trees(self, horizon: str) -> BatchTrees:
        """Return a horizon's trees for batch inference. MLlib only exposes tree nodes through a saved model."""
        if horizon not in self._trees:
            classifier = self.classifiers[horizon]
            path = _classifier_path(
                self.folder or new_scratch_path(self._spark, "trees"), horizon
            )
            if self.folder is None:
                classifier.save(path)
            self._trees[horizon] = BatchTrees(
                read_nodes(self._spark, path), classifier.treeWeights
            )
        return self._trees[horizon]

    def for_valid_requests(self) -> Self:
        """Return a copy that scores without a shuffle. Every row must belong to one of the four segments."""
        return replace(self, statistics=self.statistics.for_valid_requests())

    def input_arrays(self, df: DataFrame, keep: Sequence[str]) -> DataFrame:
        """Return the ``keep`` columns and the feature array. ``df`` must have a segment and the eleven measures."""
        matrix = self.statistics.model_inputs(df, keep)
        return matrix.selectExpr(
            *map(identifier, keep),
            f"{column_array(self.statistics.inputs)} AS {FEATURES}",
        )

    def probabilities(self, df: DataFrame, keep: Sequence[str]) -> DataFrame:
        """Return the ``keep`` columns and an unrounded ``churn_prob_<horizon>`` per model, in batch or streaming."""
        ensembles = run_concurrently(
            self._spark, *(partial(self.trees, horizon) for horizon in self.classifiers)
        )
        probabilities = churn_probabilities(ensembles, FEATURES)
        score_cols = {
            f"churn_prob_{horizon}": probabilities[i]
            for i, horizon in enumerate(self.classifiers)
        }
        return self.input_arrays(df, keep).withColumns(score_cols).drop(FEATURES)

    def holdout_scores(
        self, players: DataFrame, keep: Sequence[str] = ("player_id",)
    ) -> DataFrame:
        """Score labelled players and return long-format scores for evaluation, with the ``predicted`` class."""
        scored = self.probabilities(
            players, [*keep, *(LABELS[horizon] for horizon in self.classifiers)]
        )
        scores = scores_by_horizon(
            scored,
            {horizon: f"churn_prob_{horizon}" for horizon in self.classifiers},
            keep,
        )
        return scores.selectExpr(
            "*", f"{flag(f'score > {double(DECISION_THRESHOLD)}')} AS predicted"
        )

    def importances(self) -> DataFrame:
        """Return each feature's share of split gain per model, with its rank in ``place``. Unused features get 0."""
        rows = [
            (horizon, feature, gain)
            for horizon, classifier in self.classifiers.items()
            for feature, gain in zip(
                self.statistics.inputs,
                classifier.featureImportances.toArray(),
                strict=True,
            )
        ]
        importances = create_local_dataframe(
            self._spark, rows, "horizon string, feature string, importance double"
        )
        return rank_features(importances, ["horizon"])
