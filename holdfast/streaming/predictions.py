"""Streaming jobs over predictions and outcomes: latest risk, hourly risk, the action outbox and campaign metrics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast import schema
from holdfast.functions import risk
from holdfast.functions.literals import inline_rows, text
from holdfast.functions.times import MICROS_PER_HOUR, utc_date, utc_hour
from holdfast.operators.evaluation import (
    MODEL_KEYS,
    confusion_counts,
    filter_valid_scores,
    with_economics,
    with_quality,
)
from holdfast.operators.predictions import (
    PREDICTION_ORDER,
    drop_missing_player_ids,
    filter_valid_predictions,
)
from holdfast.sources.players import read_labelled
from holdfast.sources.workspace import reused
from holdfast.streaming.runner import (
    AVAILABLE_NOW,
    TriggerConfig,
    append_to_table,
    deduplicate_stream,
    upsert_into_table,
)

LATEST_RISK = "latest_risk"
HOURLY_RISK = "hourly_risk"
OUTBOX = "outbox"
CAMPAIGN_METRICS = "campaign_metrics"


def _read_prediction_stream(
    spark: SparkSession, source: str, pace: TriggerConfig
) -> DataFrame:
    return filter_valid_predictions(pace.read(spark, source, schema.PREDICTION_LOG))


def track_latest_risk(
    spark: SparkSession,
    source: str,
    output_folder: str,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Upsert the latest prediction and risk level for each player. The output table is the only state."""
    predictions_df = drop_missing_player_ids(
        _read_prediction_stream(spark, source, pace)
    ).select(
        "player_id",
        "prediction_id",
        "prediction_timestamp",
        "churn_prob_7day",
        "churn_prob_30day",
        "risk_level",
    )
    return upsert_into_table(
        predictions_df,
        output_folder,
        LATEST_RISK,
        ["player_id"],
        PREDICTION_ORDER,
        pace,
    )


def track_hourly_risk(
    spark: SparkSession,
    source: str,
    output_folder: str,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain the prediction count and mean churn probability per UTC hour and risk level.

    A prediction is late if it was logged over an hour after it was made. It is still counted in its event-time hour.
    """
    predictions_df = _read_prediction_stream(spark, source, pace).selectExpr(
        "prediction_id",
        "churn_prob_7day",
        "risk_level",
        f"{utc_hour('prediction_timestamp')} AS hour_start",
        f"unix_micros(logged_at) - unix_micros(prediction_timestamp) > {MICROS_PER_HOUR} AS is_late",
    )
    keys = ["hour_start", "risk_level"]
    hourly_df = (
        deduplicate_stream(predictions_df, ["prediction_id"])
        .groupBy(*keys)
        .agg(
            F.expr("count(*) AS prediction_count"),
            F.expr("count_if(is_late) AS late_predictions"),
            F.expr("avg(churn_prob_7day) AS mean_prob_7day"),
        )
    )
    return upsert_into_table(
        hourly_df, output_folder, HOURLY_RISK, keys, ["prediction_count"], pace
    )


def build_action_flags(players_df: DataFrame) -> DataFrame:
    """Build ``always`` and ``only_if_likely`` flags per player and action, partitioned and sorted by the join key."""
    always_rules = risk.action_rules("false")
    likely_rules = risk.action_rules("true")
    flags_df = players_df.selectExpr(
        "player_id",
        *(f"{rule} AS always_{code}" for code, rule in always_rules.items()),
        *(
            f"{likely_rules[code]} AND NOT ({rule}) AS only_if_likely_{code}"
            for code, rule in always_rules.items()
        ),
    )
    num_partitions = int(
        players_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    return flags_df.repartition(num_partitions, "player_id").sortWithinPartitions(
        "player_id"
    )


def queue_actions(
    spark: SparkSession,
    source: str,
    players_path: str,
    output_folder: str,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Append the retention actions triggered by predictions to an outbox, once per player, action and UTC day.

    Each player has at most two signals per day: a prediction was made, and a prediction indicated likely churn.
    Signals are deduplicated before the join with players, so a hot key cannot skew it. The second signal queues only
    the actions that the first does not. The player table is read and shuffled once for the lifetime of the query.
    """
    predictions_df = _read_prediction_stream(spark, source, pace).filter(
        "player_id IS NOT NULL"
    )
    signals_df = predictions_df.selectExpr(
        "player_id",
        f"{utc_date('prediction_timestamp')} AS action_day",
        f"explode(if({risk.likely_to_churn('churn_prob_7day')}, array(false, true), array(false))) AS likely",
    )
    actions_expr = inline_rows(
        {
            "action_code": text(code),
            "is_new": f"if(likely, only_if_likely_{code}, always_{code})",
        }
        for code in risk.action_rules("true")
    )
    with reused(build_action_flags(read_labelled(spark, players_path))) as flags_df:
        # Spark only uses a cached DataFrame's partitioning and sort order once the cache is materialized.
        flags_df.count()
        joined_df = deduplicate_stream(signals_df, signals_df.columns).join(
            flags_df, "player_id"
        )
        outbox_df = (
            joined_df.selectExpr("*", actions_expr)
            .filter("is_new")
            .select("player_id", "action_day", "action_code")
        )
        return append_to_table(outbox_df, output_folder, OUTBOX, pace)


def track_campaign_metrics(
    spark: SparkSession,
    source: str,
    output_folder: str,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain the confusion matrix, precision, recall and net campaign value for each run and horizon."""
    confusion_cols = ["tn", "fp", "fn", "tp"]
    confusion_df = confusion_counts(
        filter_valid_scores(pace.read(spark, source, schema.HOLDOUT_SCORES))
    )
    metrics_df = with_economics(with_quality(confusion_df)).select(
        *MODEL_KEYS, *confusion_cols, "precision", "recall", "net_value"
    )
    return upsert_into_table(
        metrics_df, output_folder, CAMPAIGN_METRICS, MODEL_KEYS, confusion_cols, pace
    )
