"""Retention campaign queries over the prediction log."""

from pyspark.sql import DataFrame, SparkSession

from holdfast.operators import predictions
from holdfast.queries.catalog import table, with_actions_as_text


def recommend_actions(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return the risk level and retention actions for each logged prediction that matches a known player."""
    prediction_log = table(spark, data_folder, "prediction_log")
    players = table(spark, data_folder, "players")
    return with_actions_as_text(predictions.recommend_actions(prediction_log, players))


def risk_summary(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return prediction counts, player counts and mean churn probabilities by risk level."""
    return predictions.risk_summary(table(spark, data_folder, "prediction_log"))


def campaign_targets(spark: SparkSession, data_folder: str) -> DataFrame:
    """Rank players with a positive expected net value, with running totals for applying a budget cutoff."""
    prediction_log = table(spark, data_folder, "prediction_log")
    players = table(spark, data_folder, "players")
    return predictions.campaign_targets(prediction_log, players)


def risk_transitions(spark: SparkSession, data_folder: str) -> DataFrame:
    """Summarize risk level transitions between each player's consecutive predictions."""
    return predictions.risk_transitions(table(spark, data_folder, "prediction_log"))
