"""Shared data definitions: segments, horizons, measures and table schemas."""

from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

SEGMENTS = ("Casual", "Regular", "Hardcore", "Whale")

# Churn threshold for each horizon, in days without a login.
HORIZON_DAYS = {"7day": 7, "30day": 30}
HORIZONS = tuple(HORIZON_DAYS)
LABELS = {horizon: f"churned_{horizon}" for horizon in HORIZONS}

TRAIN, TEST = "train", "test"

# Upper limits imposed by the game.
MAX_ACHIEVEMENTS = 150
MAX_LEVEL = 100

_MEASURE_TYPES = {
    "days_since_registration": LongType(),
    "total_playtime_hours": DoubleType(),
    "session_frequency_per_week": DoubleType(),
    "avg_session_duration_min": DoubleType(),
    "total_spending_usd": DoubleType(),
    "days_since_last_login": LongType(),
    "achievement_count": LongType(),
    "friend_count": LongType(),
    "chat_messages_sent": LongType(),
    "in_game_purchases_count": LongType(),
    "level_reached": LongType(),
}
MEASURES = tuple(_MEASURE_TYPES)
INTEGER_MEASURES = tuple(
    name for name, data_type in _MEASURE_TYPES.items() if data_type == LongType()
)


def check_horizon(horizon: str) -> str:
    """Return the horizon, or raise ``ValueError`` if it is unsupported."""
    if horizon not in HORIZONS:
        raise ValueError(
            f"unknown horizon {horizon!r}; choose from {', '.join(HORIZONS)}"
        )
    return horizon


def _build_fields(**field_types: DataType) -> list[StructField]:
    return [StructField(name, data_type) for name, data_type in field_types.items()]


_TENURE, *_BEHAVIOUR = _build_fields(**_MEASURE_TYPES)
_PROFILE_FIELDS = [
    *_build_fields(player_id=StringType(), registration_date=DateType()),
    _TENURE,
    *_build_fields(segment=StringType()),
    *_BEHAVIOUR,
]
_LABEL_FIELDS = _build_fields(**dict.fromkeys(LABELS.values(), IntegerType()))

# Raw account totals, before IDs, counters and labels are derived.
PLAYER_ACTIVITY = StructType(
    _build_fields(
        player_key=LongType(),
        segment=StringType(),
        account_age_days=DoubleType(),
        total_playtime_hours=DoubleType(),
        session_frequency_per_week=DoubleType(),
        avg_session_duration_min=DoubleType(),
        total_spending_usd=DoubleType(),
        days_since_last_login=LongType(),
        friend_count=LongType(),
        chat_messages_sent=LongType(),
    )
)

# The labelled dataset built from the account totals, with the rule-based churn score.
DATASET = StructType(
    _PROFILE_FIELDS + _build_fields(churn_probability=DoubleType()) + _LABEL_FIELDS
)

# A labelled player record from the daily CSV exports.
SNAPSHOT = StructType(_PROFILE_FIELDS + _LABEL_FIELDS)

# The labelled snapshot; ``source_file`` identifies each row's split (train or test).
PLAYERS = StructType(SNAPSHOT.fields + _build_fields(source_file=StringType()))

# Raw CSV lines from the daily exports; ``line_id`` increases in delivery order.
SNAPSHOT_LINES = StructType(
    _build_fields(
        line_id=LongType(),
        file_name=StringType(),
        export_date=DateType(),
        csv_line=StringType(),
    )
)

# Scoring requests, delivered at least once. Measures are doubles so that a fractional count can be rejected.
SCORE_REQUESTS = StructType(
    _build_fields(
        request_id=LongType(),
        player_id=StringType(),
        sent_at=TimestampType(),
        received_at=TimestampType(),
        segment=StringType(),
        **dict.fromkeys(MEASURES, DoubleType()),
    )
)

# Raw JSON bodies of batch scoring requests, delivered at least once.
REQUEST_BATCHES = StructType(
    _build_fields(
        batch_id=LongType(), received_at=TimestampType(), body_json=StringType()
    )
)

# Previously served churn probabilities, logged at least once.
PREDICTION_LOG = StructType(
    _build_fields(
        prediction_id=LongType(),
        player_id=StringType(),
        prediction_timestamp=TimestampType(),
        logged_at=TimestampType(),
        churn_prob_7day=DoubleType(),
        churn_prob_30day=DoubleType(),
    )
)

# Holdout scores and ground-truth labels for each training run.
HOLDOUT_SCORES = StructType(
    _build_fields(
        run_id=LongType(),
        horizon=StringType(),
        player_id=StringType(),
        churned=IntegerType(),
        score=DoubleType(),
    )
)

FEATURE_IMPORTANCES = StructType(
    _build_fields(
        run_id=LongType(),
        horizon=StringType(),
        feature=StringType(),
        importance=DoubleType(),
    )
)

TABLES = {
    "player_activity": PLAYER_ACTIVITY,
    "players": PLAYERS,
    "snapshot_lines": SNAPSHOT_LINES,
    "score_requests": SCORE_REQUESTS,
    "request_batches": REQUEST_BATCHES,
    "prediction_log": PREDICTION_LOG,
    "holdout_scores": HOLDOUT_SCORES,
    "feature_importances": FEATURE_IMPORTANCES,
}
