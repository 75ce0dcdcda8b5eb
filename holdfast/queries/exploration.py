"""Exploratory analysis of the player snapshot: distributions, correlations and churn breakdowns."""

from pyspark.sql import DataFrame, SparkSession

from holdfast.operators import churn, profiling, retention
from holdfast.plans import dataset, reports
from holdfast.queries.catalog import SNAPSHOT_DATE, table, table_path
from holdfast.schema import LABELS
from holdfast.sources.files import join_path
from holdfast.sources.tables import non_finite_to_null
from holdfast.sources.workspace import new_scratch_path


def preview_players(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return the first five players with the snapshot's row and column counts."""
    return profiling.preview(
        non_finite_to_null(table(spark, data_folder, "players")), "player_id"
    )


def describe_players(spark: SparkSession, data_folder: str) -> DataFrame:
    """Compute summary statistics for each numeric column, with exact quartiles."""
    return profiling.describe(table(spark, data_folder, "players"))


def describe_players_approx(spark: SparkSession, data_folder: str) -> DataFrame:
    """Summarize each numeric column in a single pass, with approximate quartiles and tail percentiles."""
    return profiling.describe_approximately(table(spark, data_folder, "players"))


def feature_histograms(spark: SparkSession, data_folder: str) -> DataFrame:
    """Compute a 50-bin histogram for each of the six key measures."""
    return profiling.histograms(
        table(spark, data_folder, "players"), reports.KEY_MEASURES
    )


def correlation_matrix(spark: SparkSession, data_folder: str) -> DataFrame:
    """Compute the Pearson correlation for each pair of numeric columns."""
    return profiling.correlation_matrix(table(spark, data_folder, "players"))


def top_churn_correlations(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return the ten columns most positively correlated with 7-day churn."""
    correlations = profiling.target_correlations(
        table(spark, data_folder, "players"), LABELS["7day"]
    )
    return profiling.top_correlations(correlations, LABELS["7day"])


def churn_rates(spark: SparkSession, data_folder: str) -> DataFrame:
    """Compute churn and active rates per horizon, overall and by source file."""
    return churn.churn_rates(table(spark, data_folder, "players"))


def segment_churn_overview(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return the size, churn rate and high-risk player count of each segment."""
    return churn.segment_overview(table(spark, data_folder, "players"))


def churn_by_buckets(spark: SparkSession, data_folder: str) -> DataFrame:
    """Compute churn rates by spending tier, lifecycle stage and login recency, including all subtotals."""
    return churn.churn_by_buckets(table(spark, data_folder, "players"))


def risk_flag_lift(spark: SparkSession, data_folder: str) -> DataFrame:
    """Compute the precision, recall and lift of each risk flag as a churn predictor."""
    return churn.risk_flag_lift(table(spark, data_folder, "players"))


def explore_players(spark: SparkSession, data_folder: str) -> DataFrame:
    """Write all profiling tables for the snapshot and return the key insights."""
    return reports.explore_players(
        spark,
        table_path(data_folder, "players"),
        new_scratch_path(spark, "exploration"),
    )


def explore_dataset_csv(spark: SparkSession, data_folder: str) -> DataFrame:
    """Publish the labelled dataset and profile its CSV.

    Return each numeric column's summary statistics and its correlation with 7-day churn.
    """
    dataset_folder = new_scratch_path(spark, "dataset")
    report_folder = new_scratch_path(spark, "exploration")
    dataset.build_dataset(
        spark, table_path(data_folder, "player_activity"), dataset_folder, SNAPSHOT_DATE
    )
    reports.explore_players(
        spark, join_path(dataset_folder, dataset.FULL_DATASET_FILE), report_folder
    )
    return reports.read_column_profiles(spark, report_folder)


def compute_retention_curves(spark: SparkSession, data_folder: str) -> DataFrame:
    """Compute each segment's retention rate by account age in days."""
    return retention.compute_retention_curves(table(spark, data_folder, "players"))
