"""Queries that run a streaming job over a standard input table and return the final state of its output table."""

from pyspark.sql import DataFrame, SparkSession

from holdfast.queries.catalog import table_path
from holdfast.queries.features import fit_training_statistics
from holdfast.sources.workspace import new_scratch_path
from holdfast.streaming import predictions, requests


def stream_request_quality(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return daily counts of requests, rejections and per-field validation failures."""
    source_path = table_path(data_folder, "score_requests")
    return requests.track_request_quality(
        spark, source_path, new_scratch_path(spark, "request-quality")
    )


def stream_current_features(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return the model inputs for each player's latest valid request."""
    statistics_dir = new_scratch_path(spark, "statistics")
    output_dir = new_scratch_path(spark, "current-features")
    fit_training_statistics(spark, data_folder).save(statistics_dir)
    return requests.track_current_features(
        spark, table_path(data_folder, "score_requests"), statistics_dir, output_dir
    )


def stream_latest_risk(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return each player's latest prediction and risk level."""
    source_path = table_path(data_folder, "prediction_log")
    return predictions.track_latest_risk(
        spark, source_path, new_scratch_path(spark, "latest-risk")
    )


def stream_hourly_risk(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return the hourly distribution of risk levels, including late-arriving predictions."""
    source_path = table_path(data_folder, "prediction_log")
    return predictions.track_hourly_risk(
        spark, source_path, new_scratch_path(spark, "hourly-risk")
    )


def stream_action_outbox(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return the retention actions queued in the outbox, deduplicated by player, action and day."""
    source_path = table_path(data_folder, "prediction_log")
    players_path = table_path(data_folder, "players")
    return predictions.queue_actions(
        spark, source_path, players_path, new_scratch_path(spark, "outbox")
    )


def stream_campaign_metrics(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return the running confusion matrix counts and campaign value for each model."""
    source_path = table_path(data_folder, "holdout_scores")
    return predictions.track_campaign_metrics(
        spark, source_path, new_scratch_path(spark, "campaign-metrics")
    )
