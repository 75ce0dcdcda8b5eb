"""Churn forecasting from point-in-time features recorded before the outcome was known.

A model trained on the snapshot only describes the present, because its labels are derived from the snapshot's own
days of inactivity. Historical scoring requests provide each player's measures from before the horizon began.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame

from holdfast.functions.times import start_of_day
from holdfast.models.boosting import STANDARD_SETTINGS, BoostingSettings
from holdfast.models.churn_models import ChurnModels
from holdfast.operators.ordering import get_latest_records
from holdfast.operators.splits import filter_by_split
from holdfast.operators.statistics import FeatureStatistics
from holdfast.operators.validation import passing
from holdfast.schema import HORIZON_DAYS, LABELS, MEASURES, TEST, TRAIN
from holdfast.sources.workspace import checkpoint


def players_as_of(players: DataFrame, requests: DataFrame, cutoff: date) -> DataFrame:
    """Join each player's labels to their latest valid request before ``cutoff``, dropping players without one."""
    order_cols = ["received_at", "request_id"]
    history = passing(requests).filter(f"received_at < {start_of_day(cutoff)}")
    latest = get_latest_records(
        history.select("player_id", *order_cols, "segment", *MEASURES),
        ["player_id"],
        order_cols,
    )
    return players.select("player_id", "source_file", *LABELS.values()).join(
        latest, "player_id"
    )


def forecast_scores(
    players: DataFrame,
    requests: DataFrame,
    snapshot_date: date,
    horizon: str = "7day",
    settings: BoostingSettings = STANDARD_SETTINGS,
) -> DataFrame:
    """Fit on the train split and score the test split, both using measures as of one horizon before the snapshot."""
    as_of_df = checkpoint(
        players_as_of(
            players, requests, snapshot_date - timedelta(HORIZON_DAYS[horizon])
        )
    )
    statistics = FeatureStatistics.fit(
        filter_by_split(players, TRAIN)
    ).for_valid_requests()
    models = ChurnModels.fit_with(
        statistics, filter_by_split(as_of_df, TRAIN), [horizon], settings
    )
    scores = models.holdout_scores(
        filter_by_split(as_of_df, TEST), keep=["player_id", "request_id"]
    )
    return scores.select("player_id", "request_id", "churned", "score")
