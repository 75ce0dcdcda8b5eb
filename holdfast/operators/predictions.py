"""Derive risk levels, recommended actions, campaign targets and risk transitions from the prediction log.

The log has at-least-once semantics, so rows with the same ``prediction_id`` are duplicates and are counted once.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.functions import risk
from holdfast.functions.economics import DEFAULT_CAMPAIGN, Campaign
from holdfast.functions.numbers import is_probability, probability
from holdfast.functions.times import MICROS_PER_HOUR
from holdfast.operators.lookups import find_hot_keys, join_groups, join_skewed
from holdfast.operators.ordering import with_running_totals, get_latest_records, over

# Sort keys for a player's predictions; the latest prediction sorts last.
PREDICTION_ORDER = ("prediction_timestamp", "prediction_id")


def filter_valid_predictions(log: DataFrame) -> DataFrame:
    """Keep rows with a valid 7-day probability and add ``risk_level``. Invalid 30-day probabilities become null."""
    return log.filter(is_probability("churn_prob_7day")).withColumns(
        {
            "churn_prob_30day": F.expr(probability("churn_prob_30day")),
            "risk_level": F.expr(risk.risk_level("churn_prob_7day")),
        }
    )


def drop_missing_player_ids(df: DataFrame) -> DataFrame:
    """Drop rows with a null or empty ``player_id``."""
    return df.filter("player_id != ''")


def recommend_actions(log: DataFrame, players: DataFrame) -> DataFrame:
    """Return the risk level and actions for each prediction of a known player, applying rules to their measures."""
    measures = players.select("player_id", *risk.ACTION_MEASURES)
    recommendations = join_skewed(
        filter_valid_predictions(log), measures, ["player_id"], "inner"
    ).selectExpr(
        "prediction_id",
        "player_id",
        "risk_level",
        f"{risk.action_codes(risk.likely_to_churn('churn_prob_7day'))} AS recommended_actions",
    )
    return recommendations.distinct().withColumn(
        "recommended_actions", F.split("recommended_actions", ",")
    )


def risk_summary(log: DataFrame) -> DataFrame:
    """Compute the prediction count, distinct player count and mean probabilities per risk level."""
    columns = ["prediction_id", "player_id", "churn_prob_7day", "churn_prob_30day"]
    return (
        filter_valid_predictions(log.select(*columns).distinct())
        .groupBy("risk_level")
        .agg(
            F.expr("count(*) AS prediction_count"),
            F.expr("count(DISTINCT player_id) AS player_count"),
            F.expr("avg(churn_prob_7day) AS mean_prob_7day"),
            F.expr("avg(churn_prob_30day) AS mean_prob_30day"),
        )
    )


def campaign_targets(
    log: DataFrame, players: DataFrame, campaign: Campaign = DEFAULT_CAMPAIGN
) -> DataFrame:
    """Rank known players whose latest prediction has a positive expected net value.

    Players are ranked by descending 7-day churn probability, with running totals of cost and net value.
    """
    predictions = filter_valid_predictions(log).select(
        "player_id", "churn_prob_7day", *PREDICTION_ORDER
    )
    latest = get_latest_records(
        predictions, ["player_id"], PREDICTION_ORDER
    ).selectExpr(
        "player_id",
        "prediction_id",
        "churn_prob_7day",
        f"{campaign.net_value('churn_prob_7day', '1')} AS expected_net",
    )
    # A semi join would be pushed below the aggregate, where the data can still be skewed by player.
    targets = latest.filter("expected_net > 0").join(
        players.select("player_id"), "player_id"
    )
    ranked = with_running_totals(
        targets, [F.desc("churn_prob_7day"), "player_id"], sums=["expected_net"]
    )
    return ranked.selectExpr(
        *targets.columns,
        "place",
        f"{campaign.cost('place')} AS running_cost",
        "running_expected_net AS running_net",
    )


def risk_transitions(log: DataFrame) -> DataFrame:
    """Compute the count, share and mean time gap of risk level transitions between a player's consecutive predictions.

    Most histories are small enough for a standard window after a single shuffle. Only hot keys are split into slices.
    """
    history = drop_missing_player_ids(filter_valid_predictions(log)).selectExpr(
        "player_id",
        "unix_micros(prediction_timestamp) AS moment",
        "prediction_id",
        "risk_level",
    )
    hot_keys = find_hot_keys(history, ["player_id"])
    lead_columns = ["player_id", "moment", "risk_level"]
    skewed, non_skewed = (
        join_groups(history, hot_keys, ["player_id"], how) for how in ("semi", "anti")
    )
    leads = (
        f"lead({name}) {over(['player_id'], 'moment, prediction_id')} AS next_{name}"
        for name in lead_columns
    )
    consecutive_pairs = (
        non_skewed.repartition("player_id").distinct().selectExpr("*", *leads)
    )
    if not hot_keys.isEmpty():
        sliced = with_running_totals(
            skewed.distinct(),
            ["player_id", "moment", "prediction_id"],
            ahead=lead_columns,
        )
        consecutive_pairs = consecutive_pairs.unionByName(sliced.drop("place"))
    transitions = consecutive_pairs.filter("next_player_id = player_id").selectExpr(
        "risk_level AS from_level",
        "next_risk_level AS to_level",
        f"(next_moment - moment) / {MICROS_PER_HOUR} AS gap",
    )
    counts = transitions.groupBy("from_level", "to_level").agg(
        F.expr("count(*) AS move_count"), F.expr("avg(gap) AS mean_gap_hours")
    )
    share = "move_count / sum(move_count) OVER (PARTITION BY from_level) AS move_share"
    return counts.selectExpr(
        "from_level", "to_level", "move_count", share, "mean_gap_hours"
    )
