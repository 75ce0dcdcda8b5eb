"""Access to the standard tables, stored in one folder as ``<name>.parquet`` for each entry in ``schema.TABLES``."""

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.schema import TABLES
from holdfast.sources.files import join_path
from holdfast.sources.tables import read_table

# The as-of date of the snapshot tables and the timestamp recorded in query outputs.
SNAPSHOT_DATE = date(2026, 3, 1)
REPORTING_TIME = datetime(2026, 4, 1, tzinfo=UTC)


def table_path(data_folder: str, name: str) -> str:
    """Return the path of a standard table."""
    return join_path(data_folder, f"{name}.parquet")


def table(spark: SparkSession, data_folder: str, name: str) -> DataFrame:
    """Read a standard table with its declared schema."""
    return read_table(spark, table_path(data_folder, name), TABLES[name])


def with_actions_as_text(predictions: DataFrame) -> DataFrame:
    """Convert ``recommended_actions`` to a comma-separated string for tools that only support flat columns."""
    return predictions.withColumn(
        "recommended_actions", F.expr("array_join(recommended_actions, ',')")
    )
