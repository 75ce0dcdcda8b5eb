"""Feature importance queries for previous training runs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from holdfast.operators import importance
from holdfast.plans import reports
from holdfast.queries.catalog import table, table_path
from holdfast.schema import HORIZONS
from holdfast.sources.workspace import new_scratch_path


def top_features(
    spark: SparkSession, data_folder: str, horizons: Sequence[str] = HORIZONS
) -> DataFrame:
    """Return the 30 most important features of each stored 7-day and 30-day model. Other horizons are rejected."""
    return importance.top_features(
        table(spark, data_folder, "feature_importances"), horizons=horizons
    )


def feature_groups(spark: SparkSession, data_folder: str) -> DataFrame:
    """Map the features from all runs to their keyword groups."""
    return importance.feature_groups(table(spark, data_folder, "feature_importances"))


def group_importance(spark: SparkSession, data_folder: str) -> DataFrame:
    """Sum each run's 7-day feature importances by group: engagement, inactivity, spending and social."""
    return importance.theme_importance(table(spark, data_folder, "feature_importances"))


def export_importances(spark: SparkSession, data_folder: str) -> DataFrame:
    """Export all feature importances as sorted JSON lists and read them back."""
    importances = table(spark, data_folder, "feature_importances")
    return reports.publish_importances(
        importances, new_scratch_path(spark, "importances")
    )


def feature_analysis_report(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return each run's top 15 features for both horizons, side by side."""
    importances_path = table_path(data_folder, "feature_importances")
    return reports.analyze_features(
        spark, importances_path, new_scratch_path(spark, "feature-analysis")
    )
