"""SQL definitions of all engineered features, grouped by category and listed in column order.

Training and scoring share these formulas to prevent training-serving skew. NaN and infinite values in the input
measures must already be replaced with null. A formula may reference any feature defined above it. Four formulas also
use a population statistic: ``leveling_speed_p75``, ``segment_code``, ``mean_engagement`` or ``mean_spending``.

Denominators add ``1D`` rather than ``1`` to promote counts to double and avoid integer overflow.
"""

from holdfast.functions.numbers import (
    bin_label,
    clip,
    finite_or_null,
    flag,
    ratio_or_null,
)
from holdfast.schema import MAX_ACHIEVEMENTS, MAX_LEVEL, MEASURES

_ENGAGEMENT_POINTS = (
    "session_frequency_per_week / 14 * 25 + avg_session_duration_min / 120 * 25"
    f" + total_playtime_hours / 200 * 25 + achievement_count / {MAX_ACHIEVEMENTS} * 25"
)
_LIFETIME_SESSIONS = "session_frequency_per_week * (days_since_registration / 7)"
_RECENCY = finite_or_null("exp(-(days_since_last_login / 7))")

ENGAGEMENT_FORMULAS = {
    "engagement_score": clip(finite_or_null(_ENGAGEMENT_POINTS), 0, 100),
    "play_intensity": ratio_or_null(
        "total_playtime_hours", "days_since_registration + 1D"
    ),
    "session_consistency": "session_frequency_per_week / 7",
    "achievement_velocity": ratio_or_null(
        "achievement_count", "total_playtime_hours + 1D"
    ),
    "recency_score": _RECENCY,
}

SPENDING_FORMULAS = {
    "spending_per_hour": ratio_or_null(
        "total_spending_usd", "total_playtime_hours + 1D"
    ),
    "spending_per_session": ratio_or_null(
        "total_spending_usd", f"{_LIFETIME_SESSIONS} + 1D"
    ),
    "purchase_frequency": ratio_or_null(
        "in_game_purchases_count", "days_since_registration / 7 + 1D"
    ),
    "avg_transaction_value": ratio_or_null(
        "total_spending_usd", "in_game_purchases_count + 1D"
    ),
    "is_spender": flag("total_spending_usd > 0"),
    "spending_tier": bin_label(
        "total_spending_usd",
        edges=(-0.01, 0, 10, 50, 100, 1000),
        labels=("Non-Spender", "Minnow", "Dolphin", "Whale", "Mega-Whale"),
    ),
}

SOCIAL_FORMULAS = {
    "social_score": "ln(1D + friend_count) * 50 + ln(1D + chat_messages_sent) * 50",
    "chat_per_friend": ratio_or_null("chat_messages_sent", "friend_count + 1D"),
    "social_ratio": ratio_or_null("friend_count", "total_playtime_hours + 1D"),
    "is_social": flag("friend_count > 5 OR chat_messages_sent > 50"),
}

PROGRESSION_FORMULAS = {
    "leveling_speed": ratio_or_null("level_reached", "total_playtime_hours + 1D"),
    "achievement_completion_rate": f"achievement_count / {MAX_ACHIEVEMENTS}",
    "progression_score": f"level_reached / {MAX_LEVEL} * 60 + achievement_completion_rate * 40",
    "fast_progressor": flag("leveling_speed > leveling_speed_p75"),
}

TIME_FORMULAS = {
    "lifecycle_stage": bin_label(
        "days_since_registration",
        edges=(0, 7, 30, 90, 180, 365),
        labels=("New", "Early", "Established", "Veteran", "Loyal"),
    ),
    "inactivity_risk": f"1 - {_RECENCY}",
    "activity_decay": ratio_or_null(
        "days_since_last_login", "days_since_registration + 1D"
    ),
    "last_login_bucket": bin_label(
        "days_since_last_login",
        edges=(-1, 1, 3, 7, 14, 30, 365),
        labels=(
            "Today/Yesterday",
            "Recent",
            "Week",
            "2-Weeks",
            "Month",
            "Long-Inactive",
        ),
    ),
    "expected_next_login": ratio_or_null("7", "session_frequency_per_week + 0.1D"),
    "overdue_for_login": flag("days_since_last_login > expected_next_login"),
}

BEHAVIORAL_CHANGE_FORMULAS = {
    "engagement_spending_ratio": ratio_or_null(
        "engagement_score", "total_spending_usd + 1D"
    ),
    "activity_consistency": ratio_or_null(
        "total_playtime_hours",
        f"{_LIFETIME_SESSIONS} * avg_session_duration_min / 60 + 1D",
    ),
    "progression_balance": ratio_or_null("achievement_count", "level_reached + 1D"),
}

RISK_FLAG_FORMULAS = {
    "risk_inactive": flag("days_since_last_login > 7"),
    "risk_low_engagement": flag("engagement_score < 30"),
    "risk_declining": flag("session_frequency_per_week < 2"),
    "risk_no_friends": flag("friend_count < 3"),
    "risk_no_spending": flag("total_spending_usd = 0"),
    "risk_short_sessions": flag("avg_session_duration_min < 15"),
}

RISK_FORMULAS = {
    **RISK_FLAG_FORMULAS,
    "total_risk_flags": " + ".join(RISK_FLAG_FORMULAS),
    "high_risk": flag("total_risk_flags >= 3"),
}

SEGMENT_FORMULAS = {
    "segment_encoded": "coalesce(segment_code, -1)",
    "above_segment_avg": flag("engagement_score > mean_engagement"),
    "spending_vs_segment": finite_or_null("total_spending_usd - mean_spending"),
}

FORMULAS = {
    **ENGAGEMENT_FORMULAS,
    **SPENDING_FORMULAS,
    **SOCIAL_FORMULAS,
    **PROGRESSION_FORMULAS,
    **TIME_FORMULAS,
    **BEHAVIORAL_CHANGE_FORMULAS,
    **RISK_FORMULAS,
    **SEGMENT_FORMULAS,
}

# Population features compare a player with other players; row features depend only on the player's own row.
POPULATION_FEATURES = ("fast_progressor", *SEGMENT_FORMULAS)
ROW_FEATURES = tuple(name for name in FORMULAS if name not in POPULATION_FEATURES)

# Categorical (string) and integer features. All other features are doubles.
BUCKET_FEATURES = ("spending_tier", "lifecycle_stage", "last_login_bucket")
INTEGER_FEATURES = (
    "is_spender",
    "is_social",
    "fast_progressor",
    "overdue_for_login",
    *RISK_FORMULAS,
    "segment_encoded",
    "above_segment_avg",
)

MODEL_INPUTS = (*MEASURES, *(name for name in FORMULAS if name not in BUCKET_FEATURES))

# These inputs cause target leakage because the labels are thresholds on days since last login.
LEAKING_INPUTS = (
    "days_since_last_login",
    "recency_score",
    "inactivity_risk",
    "activity_decay",
    "overdue_for_login",
    "risk_inactive",
    "total_risk_flags",
    "high_risk",
)
LEAK_FREE_INPUTS = tuple(name for name in MODEL_INPUTS if name not in LEAKING_INPUTS)
