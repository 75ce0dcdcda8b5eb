"""Rank feature importances, compare them across horizons and aggregate them by theme.

A model has one row per feature, so window partitions are bounded by the number of features.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.functions.literals import is_in, inline_rows, text
from holdfast.operators.evaluation import MODEL_KEYS
from holdfast.operators.ordering import over
from holdfast.schema import HORIZONS, check_horizon

# A feature belongs to every group with a keyword that is a substring of its name.
GROUP_KEYWORDS = {
    "Engagement": ("engagement", "session", "playtime"),
    "Spending": ("spending", "purchase", "transaction"),
    "Social": ("social", "friend", "chat"),
    "Progression": ("level", "achievement", "progression"),
    "Risk": ("risk", "inactivity"),
    "Time": ("days", "login", "recency", "decay"),
}

# Representative features for each behaviour theme. Themes are disjoint, so their totals are comparable.
THEME_MEMBERS = {
    "Engagement": (
        "engagement_score",
        "session_frequency_per_week",
        "total_playtime_hours",
        "play_intensity",
    ),
    "Inactivity": (
        "days_since_last_login",
        "recency_score",
        "inactivity_risk",
        "activity_decay",
    ),
    "Spending": (
        "total_spending_usd",
        "spending_per_hour",
        "is_spender",
        "purchase_frequency",
    ),
    "Social": ("friend_count", "chat_messages_sent", "social_score", "is_social"),
}


def rank_features(importances: DataFrame, by: Sequence[str] = MODEL_KEYS) -> DataFrame:
    """Add ``place``, each feature's rank within its model by descending importance. Ties are broken by name."""
    return importances.withColumn(
        "place", F.expr(f"row_number() {over(by, 'importance DESC, feature')}")
    )


def top_features(
    importances: DataFrame,
    top_n: int = 30,
    horizons: Sequence[str] = HORIZONS,
    by: Sequence[str] = MODEL_KEYS,
) -> DataFrame:
    """The most important features of each model. Asking for an unknown horizon raises ``ValueError``."""
    filtered = importances.filter(is_in("horizon", map(check_horizon, horizons)))
    return (
        rank_features(filtered, by)
        .filter(f"place <= {top_n}")
        .select(*by, "place", "feature", "importance")
    )


def pivot_by_horizon(importances: DataFrame, top_n: int = 15) -> DataFrame:
    """Pivot to one row per run and rank, with feature and importance columns for each horizon."""
    return (
        top_features(importances, top_n)
        .groupBy("run_id", "place")
        .agg(
            *(
                F.expr(
                    f"max(if(horizon = {text(horizon)}, {column}, NULL)) AS {column}_{horizon}"
                )
                for horizon in HORIZONS
                for column in ("feature", "importance")
            )
        )
    )


def matches_feature_group(feature: str, group: str) -> str:
    """Build a case-sensitive SQL predicate that matches feature names containing any of the group's keywords."""
    return " OR ".join(
        f"contains({feature}, {text(keyword)})" for keyword in GROUP_KEYWORDS[group]
    )


def feature_groups(features: DataFrame) -> DataFrame:
    """Return one row per keyword group and distinct matching ``feature``, with the group size."""
    groups = inline_rows(
        {"group_name": text(name), "belongs": matches_feature_group("feature", name)}
        for name in GROUP_KEYWORDS
    )
    members = (
        features.select("feature")
        .distinct()
        .selectExpr("feature", groups)
        .filter("belongs")
    )
    return members.selectExpr(
        "group_name", "feature", f"count(*) {over(['group_name'])} AS group_size"
    )


def theme_importance(importances: DataFrame, horizon: str = "7day") -> DataFrame:
    """Rank themes by total importance per run, comparing totals to nine decimal places and breaking ties by name."""
    cases = " ".join(
        f"WHEN {is_in('feature', names)} THEN {text(theme)}"
        for theme, names in THEME_MEMBERS.items()
    )
    with_theme = importances.selectExpr("*", f"CASE {cases} END AS group_name")
    members = with_theme.filter(
        f"horizon = {text(check_horizon(horizon))} AND group_name IS NOT NULL"
    )
    totals = members.groupBy("run_id", "group_name").agg(
        F.expr("count(*) AS member_count"),
        F.expr("sum(importance) AS total_importance"),
    )
    order = "round(total_importance, 9) DESC, group_name"
    return totals.selectExpr("*", f"row_number() {over(['run_id'], order)} AS place")
