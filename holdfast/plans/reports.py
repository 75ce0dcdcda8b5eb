"""Analyst reports: exploratory analysis of a snapshot, feature importances, and model comparison across horizons."""

from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from holdfast import schema
from holdfast.functions.literals import (
    column_array,
    identifier,
    is_in,
    text,
    string_array,
)
from holdfast.operators import churn, documents, evaluation, importance, profiling
from holdfast.session import run_concurrently
from holdfast.sources import files
from holdfast.sources.players import read_labelled
from holdfast.sources.tables import publish, read_document, read_table, write_table

EVALUATION = "evaluation.json"
IMPORTANCES = "importances.json"

KEY_MEASURES = (
    "total_playtime_hours",
    "session_frequency_per_week",
    "total_spending_usd",
    "days_since_last_login",
    "achievement_count",
    "friend_count",
)

_TARGET = schema.LABELS["7day"]


def _publish_all(
    spark: SparkSession, folder: str, **tables: Callable[[], DataFrame]
) -> dict[str, DataFrame]:
    """Build and write independent tables concurrently, each to ``folder/<name>``."""

    def build_and_publish(name: str) -> DataFrame:
        return publish(tables[name](), files.join_path(folder, name))

    return dict(
        zip(
            tables,
            run_concurrently(
                spark, *(partial(build_and_publish, name) for name in tables)
            ),
            strict=True,
        )
    )


def explore_players(
    spark: SparkSession, players_path: str, report_folder: str
) -> DataFrame:
    """Write all profiling tables for a snapshot and return a single-row summary of key insights.

    No train/test split is required. Summary statistics and correlations cover all numeric columns.
    """
    players = read_labelled(spark, players_path)
    profile_tables = _publish_all(
        spark,
        report_folder,
        preview=lambda: profiling.preview(players, "player_id"),
        description=lambda: profiling.describe(players),
        churn_rates=lambda: churn.churn_rates(
            players, "source_file" if "source_file" in players.columns else None
        ),
        segments=lambda: churn.churn_by_segment(players),
        correlations=lambda: profiling.correlation_matrix(players),
        histograms=lambda: profiling.histograms(players, KEY_MEASURES),
    )
    summary_tables = _publish_all(
        spark,
        report_folder,
        top_correlations=lambda: profiling.top_correlations(
            profile_tables["correlations"], _TARGET
        ),
        insights=lambda: _extract_key_insights(profile_tables),
    )
    return summary_tables["insights"]


def read_column_profiles(spark: SparkSession, report_folder: str) -> DataFrame:
    """Read each numeric column's statistics, 7-day churn correlation and correlation rank from a saved report."""
    stats, correlations = (
        read_table(spark, files.join_path(report_folder, n))
        for n in ("description", "correlations")
    )
    ranked = profiling.top_correlations(correlations, _TARGET, top=stats.count())
    joined = stats.join(ranked, "column_name")
    return joined.selectExpr(
        *stats.columns, "correlation AS churn_correlation", "place"
    )


def _extract_key_insights(profile_tables: dict[str, DataFrame]) -> DataFrame:
    """Derive summary metrics from the profiling tables to avoid rescanning the player data."""

    def select_means(**columns: str) -> DataFrame:
        return profile_tables["description"].selectExpr(
            *(
                f"max(if(column_name = {text(column)}, mean_value, NULL)) AS {name}"
                for name, column in columns.items()
            )
        )

    target_correlations = profile_tables["correlations"].filter(
        f"column_y = {text(_TARGET)} AND column_x != column_y AND correlation IS NOT NULL"
    )
    insight_dfs = [
        profile_tables["preview"].selectExpr(
            "coalesce(max(row_count), 0) AS player_count"
        ),
        select_means(
            **{
                f"churn_rate_{horizon}": label
                for horizon, label in schema.LABELS.items()
            }
        ),
        churn.segment_extremes(profile_tables["segments"]),
        select_means(
            avg_playtime_hours="total_playtime_hours",
            avg_spending_usd="total_spending_usd",
        ),
        target_correlations.selectExpr(
            "min_by(column_x, struct(-correlation, column_x)) AS top_correlate"
        ),
    ]
    unioned = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        insight_dfs,
    )
    return unioned.selectExpr(*(f"max({name}) AS {name}" for name in unioned.columns))


def _read_runs(spark: SparkSession, path: str, content_type: str) -> DataFrame:
    """Read a published folder of run documents. A single file is treated as run 1, with horizons as top-level keys."""
    if not files.is_file(spark, path):
        return read_table(
            spark, path, f"run_id bigint, horizons map<string, {content_type}>"
        )
    document = read_document(
        spark,
        path,
        ", ".join(f"{identifier(name)} {content_type}" for name in schema.HORIZONS),
    )
    horizon_map = f"map_from_arrays({string_array(schema.HORIZONS)}, {column_array(schema.HORIZONS)})"
    return document.selectExpr(
        "1L AS run_id",
        f"map_filter({horizon_map}, (name, held) -> held IS NOT NULL) AS horizons",
    )


def publish_evaluation(scores: DataFrame, report_folder: str) -> DataFrame:
    """Write a nested JSON report of each run's holdout scores, then read the reports back as flattened rows."""
    path = files.join_path(report_folder, EVALUATION)
    write_table(
        documents.evaluation_documents(
            evaluation.evaluate(evaluation.filter_valid_scores(scores))
        ),
        path,
    )
    return read_evaluation(scores.sparkSession, path)


def evaluate_runs(
    spark: SparkSession, scores_path: str, report_folder: str
) -> DataFrame:
    """Write and return an evaluation report for each run in a holdout scores table."""
    return publish_evaluation(
        read_table(spark, scores_path, schema.HOLDOUT_SCORES), report_folder
    )


def read_evaluation(spark: SparkSession, path: str) -> DataFrame:
    """Read saved evaluation reports as one row per run and horizon."""
    return documents.evaluation_rows(_read_runs(spark, path, documents.EVALUATION_TYPE))


def compare_models(
    spark: SparkSession, evaluation_path: str, report_folder: str
) -> DataFrame:
    """Write the metrics, confusion matrix and campaign tables for both horizons from saved evaluation reports.

    Returns the metrics table.
    """
    reports = read_evaluation(spark, evaluation_path).filter(
        is_in("horizon", schema.HORIZONS)
    )
    tables = _publish_all(
        spark,
        report_folder,
        metrics=lambda: evaluation.compare_horizons(reports),
        confusion_matrices=lambda: evaluation.label_confusion_matrix(reports),
        campaigns=lambda: reports.select(
            *evaluation.MODEL_KEYS, *documents.BUSINESS_METRICS
        ),
    )
    return tables["metrics"]


def publish_importances(importances: DataFrame, report_folder: str) -> DataFrame:
    """Write each run's feature importances as ordered JSON arrays, then read them back as flattened rows."""
    path = files.join_path(report_folder, IMPORTANCES)
    write_table(documents.importance_documents(importances), path)
    return read_importances(importances.sparkSession, path)


def read_importances(spark: SparkSession, path: str) -> DataFrame:
    """Read one row per run, horizon and feature from a flat table or the JSON output of ``publish_importances``."""
    if str(path).rstrip("/").endswith(".json"):
        return documents.importance_rows(
            _read_runs(spark, path, documents.IMPORTANCES_TYPE)
        )
    return read_table(spark, path, schema.FEATURE_IMPORTANCES)


def analyze_features(
    spark: SparkSession, importances_path: str, report_folder: str
) -> DataFrame:
    """Write each run's top features for both horizons and total importance by theme. Returns the top features."""
    importances = read_importances(spark, importances_path)
    tables = _publish_all(
        spark,
        report_folder,
        top_features=lambda: importance.pivot_by_horizon(importances),
        theme_importance=lambda: importance.theme_importance(importances),
    )
    return tables["top_features"]
