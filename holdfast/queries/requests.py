"""Validation and monitoring of single and batch scoring requests."""

from pyspark.sql import DataFrame, SparkSession

from holdfast.operators import monitoring
from holdfast.operators.request_batches import decode_batches, review_batches
from holdfast.operators.splits import filter_by_split
from holdfast.plans import scoring
from holdfast.queries.catalog import table, table_path
from holdfast.schema import TRAIN
from holdfast.sources.workspace import new_scratch_path


def validate_requests(spark: SparkSession, data_folder: str) -> DataFrame:
    """Route each request to the valid or quarantine table, and return its validation status and failed fields."""
    requests_path = table_path(data_folder, "score_requests")
    valid_df, rejected_df = scoring.screen_requests(
        spark, requests_path, new_scratch_path(spark, "screening")
    )
    valid_status_df = valid_df.selectExpr(
        "request_id", "true AS is_valid", "0 AS error_count", "'' AS failed_fields"
    )
    return valid_status_df.unionByName(
        rejected_df.selectExpr(
            "request_id", "false AS is_valid", "error_count", "failed_fields"
        )
    )


def parse_request_batches(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return one typed row per player entry in each parseable batch request."""
    batches_path = table_path(data_folder, "request_batches")
    return scoring.unpack_batches(
        spark, batches_path, new_scratch_path(spark, "entries")
    ).drop("batch_size")


def validate_request_batches(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return each batch's validation status and failure details.

    Deduplication runs last to avoid shuffling the request bodies.
    """
    validated_batches = review_batches(
        decode_batches(table(spark, data_folder, "request_batches"))
    )
    return validated_batches.select(
        "batch_id", "status", "entry_count", "invalid_entries", "first_invalid_entry"
    ).distinct()


def feature_drift(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return the weekly drift (PSI) of each request measure relative to the training split."""
    train_df = filter_by_split(table(spark, data_folder, "players"), TRAIN)
    return monitoring.feature_drift(
        train_df, table(spark, data_folder, "score_requests")
    )


def scored_players_approx(spark: SparkSession, data_folder: str) -> DataFrame:
    """Estimate the number of distinct players submitted for scoring per day and over rolling 7- and 30-day windows."""
    return monitoring.player_reach(table(spark, data_folder, "score_requests"))
