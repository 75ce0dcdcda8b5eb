"""DuckDB SQL that computes the expected results for ``queries.features``."""

from holdfast.queries.common_sql import (
    CLEAN_PLAYERS,
    MEASURES,
    VALID_REQUESTS,
    unpivot_horizons,
    expand_template,
    finite_or_null,
)
from holdfast.queries.importances_sql import KEYWORD_GROUPS

_ENGAGEMENT = "engagement_score, play_intensity, session_consistency, achievement_velocity, recency_score"
_SPENDING = "spending_per_hour, spending_per_session, purchase_frequency, avg_transaction_value, is_spender, spending_tier"
_SOCIAL = "social_score, chat_per_friend, social_ratio, is_social"
_PROGRESSION = (
    "leveling_speed, achievement_completion_rate, progression_score, fast_progressor"
)
_TIME = "lifecycle_stage, inactivity_risk, activity_decay, last_login_bucket, expected_next_login, overdue_for_login"
_CHANGE = "engagement_spending_ratio, activity_consistency, progression_balance"
FLAGS = (
    "risk_inactive",
    "risk_low_engagement",
    "risk_declining",
    "risk_no_friends",
    "risk_no_spending",
    "risk_short_sessions",
)
_RISK = f"{expand_template('#', FLAGS)}, total_risk_flags, high_risk"
_SEGMENT = "segment_encoded, above_segment_avg, spending_vs_segment"
_FEATURES = ", ".join(
    [_ENGAGEMENT, _SPENDING, _SOCIAL, _PROGRESSION, _TIME, _CHANGE, _RISK, _SEGMENT]
)
_BUCKETS = ("spending_tier", "lifecycle_stage", "last_login_bucket")
INPUTS = (*MEASURES, *(name for name in _FEATURES.split(", ") if name not in _BUCKETS))
ZERO_FILLED_INPUTS = expand_template("coalesce(#, 0)::DOUBLE AS #", INPUTS)
_PLAYER_COLUMNS = f"""player_id, registration_date, days_since_registration, segment, {expand_template("#", MEASURES[1:])},
                      churned_7day, churned_30day, source_file"""


def _build_row_features_sql(source_sql: str) -> str:
    return f"""(
    SELECT *,
           freq / 14 * 25 + dur / 120 * 25 + hours / 200 * 25 + ach / 150 * 25 AS points,
           CASE WHEN points IS NOT NULL THEN greatest(0, least(100, points)) END AS engagement_score,
           hours / nullif(tenure + 1, 0) AS play_intensity,
           freq / 7 AS session_consistency,
           ach / nullif(hours + 1, 0) AS achievement_velocity,
           {finite_or_null("exp(-idle / 7)")} AS recency_score,
           spend / nullif(hours + 1, 0) AS spending_per_hour,
           spend / nullif(freq * (tenure / 7) + 1, 0) AS spending_per_session,
           buys / nullif(tenure / 7 + 1, 0) AS purchase_frequency,
           spend / nullif(buys + 1, 0) AS avg_transaction_value,
           (spend > 0 IS TRUE)::INT AS is_spender,
           CASE WHEN spend > 1000 THEN NULL WHEN spend > 100 THEN 'Mega-Whale' WHEN spend > 50 THEN 'Whale'
                WHEN spend > 10 THEN 'Dolphin' WHEN spend > 0 THEN 'Minnow' WHEN spend > -0.01 THEN 'Non-Spender'
           END AS spending_tier,
           CASE WHEN friends > -1 AND chats > -1 THEN ln(1 + friends) * 50 + ln(1 + chats) * 50 END AS social_score,
           chats / nullif(friends + 1, 0) AS chat_per_friend,
           friends / nullif(hours + 1, 0) AS social_ratio,
           ((friends > 5 OR chats > 50) IS TRUE)::INT AS is_social,
           lvl / nullif(hours + 1, 0) AS leveling_speed,
           ach / 150 AS achievement_completion_rate,
           lvl / 100 * 60 + ach / 150 * 40 AS progression_score,
           CASE WHEN tenure > 365 THEN NULL WHEN tenure > 180 THEN 'Loyal' WHEN tenure > 90 THEN 'Veteran'
                WHEN tenure > 30 THEN 'Established' WHEN tenure > 7 THEN 'Early' WHEN tenure > 0 THEN 'New'
           END AS lifecycle_stage,
           1 - recency_score AS inactivity_risk,
           idle / nullif(tenure + 1, 0) AS activity_decay,
           CASE WHEN idle > 365 THEN NULL WHEN idle > 30 THEN 'Long-Inactive' WHEN idle > 14 THEN 'Month'
                WHEN idle > 7 THEN '2-Weeks' WHEN idle > 3 THEN 'Week' WHEN idle > 1 THEN 'Recent'
                WHEN idle > -1 THEN 'Today/Yesterday' END AS last_login_bucket,
           7 / nullif(freq + 0.1, 0) AS expected_next_login,
           (idle > expected_next_login IS TRUE)::INT AS overdue_for_login,
           engagement_score / nullif(spend + 1, 0) AS engagement_spending_ratio,
           hours / nullif(freq * (tenure / 7) * dur / 60 + 1, 0) AS activity_consistency,
           ach / nullif(lvl + 1, 0) AS progression_balance,
           (idle > 7 IS TRUE)::INT AS risk_inactive,
           (engagement_score < 30 IS TRUE)::INT AS risk_low_engagement,
           (freq < 2 IS TRUE)::INT AS risk_declining,
           (friends < 3 IS TRUE)::INT AS risk_no_friends,
           (spend = 0 IS TRUE)::INT AS risk_no_spending,
           (dur < 15 IS TRUE)::INT AS risk_short_sessions,
           {expand_template("#", FLAGS, " + ")} AS total_risk_flags,
           (total_risk_flags >= 3)::INT AS high_risk
    FROM (SELECT *, days_since_registration::DOUBLE AS tenure, total_playtime_hours AS hours,
                 session_frequency_per_week AS freq, avg_session_duration_min AS dur, total_spending_usd AS spend,
                 days_since_last_login::DOUBLE AS idle, achievement_count::DOUBLE AS ach,
                 friend_count::DOUBLE AS friends, chat_messages_sent::DOUBLE AS chats,
                 in_game_purchases_count::DOUBLE AS buys, level_reached::DOUBLE AS lvl
          FROM {source_sql}))"""


PLAYER_FEATURES = _build_row_features_sql(CLEAN_PLAYERS)
_TRAIN = f"(SELECT * FROM {PLAYER_FEATURES} WHERE source_file = 'train')"
_TEST = f"(SELECT * FROM {PLAYER_FEATURES} WHERE source_file = 'test')"


def _build_upper_quartile_sql(population_sql: str) -> str:
    return f"(SELECT quantile_cont(leveling_speed, 0.75) FROM {population_sql})"


def _build_segment_stats_sql(population_sql: str) -> str:
    return f"""(
    SELECT segment, (row_number() OVER (ORDER BY segment) - 1)::INT AS segment_code, count(*) AS player_count,
           CASE WHEN count(DISTINCT engagement_score) = 1 THEN min(engagement_score) ELSE avg(engagement_score)
           END AS mean_engagement,
           avg(total_spending_usd) AS mean_spending
    FROM {population_sql} WHERE segment IS NOT NULL GROUP BY segment)"""


def _build_population_features_sql(source_sql: str, population_sql: str) -> str:
    return f"""(
    SELECT *, (leveling_speed > {_build_upper_quartile_sql(population_sql)} IS TRUE)::INT AS fast_progressor,
           coalesce(segment_code, -1) AS segment_encoded,
           (engagement_score > mean_engagement IS TRUE)::INT AS above_segment_avg,
           total_spending_usd - mean_spending AS spending_vs_segment
    FROM {source_sql} LEFT JOIN {_build_segment_stats_sql(population_sql)} USING (segment))"""


_GLOBAL_FEATURES = _build_population_features_sql(PLAYER_FEATURES, PLAYER_FEATURES)
_PER_FILE_FEATURES = f"(FROM {_build_population_features_sql(_TRAIN, _TRAIN)} UNION ALL FROM {_build_population_features_sql(_TEST, _TEST)})"
REQUEST_FEATURES = _build_population_features_sql(
    _build_row_features_sql(VALID_REQUESTS), _TRAIN
)

ENGAGEMENT_FEATURES = f"SELECT player_id, {_ENGAGEMENT} FROM {PLAYER_FEATURES}"
SPENDING_FEATURES = f"SELECT player_id, {_SPENDING} FROM {PLAYER_FEATURES}"
SOCIAL_FEATURES = f"SELECT player_id, {_SOCIAL} FROM {PLAYER_FEATURES}"
PROGRESSION_FEATURES = f"SELECT player_id, {_PROGRESSION} FROM {_GLOBAL_FEATURES}"
TIME_FEATURES = f"SELECT player_id, {_TIME} FROM {PLAYER_FEATURES}"
BEHAVIORAL_CHANGE_FEATURES = f"SELECT player_id, {_CHANGE} FROM {PLAYER_FEATURES}"
RISK_INDICATORS = f"SELECT player_id, {_RISK} FROM {PLAYER_FEATURES}"
SEGMENT_FEATURES = f"SELECT player_id, {_SEGMENT} FROM {_GLOBAL_FEATURES}"
ENGINEER_FEATURES = f"SELECT {_PLAYER_COLUMNS}, {_FEATURES} FROM {_GLOBAL_FEATURES}"
BUILD_FEATURE_TABLES = (
    f"SELECT {_PLAYER_COLUMNS}, {_FEATURES} FROM {_PER_FILE_FEATURES}"
)

FEATURE_METADATA = f"""
SELECT feature, ordinal::INT AS ordinal,
       coalesce((SELECT string_agg(group_name, ',' ORDER BY group_name) FROM {KEYWORD_GROUPS}
                 WHERE regexp_matches(feature, keywords)), '') AS group_names,
       47 AS total_features,
       (SELECT avg(churned_7day) FROM players WHERE source_file = 'train') AS target_7day_churn_rate,
       (SELECT avg(churned_30day) FROM players WHERE source_file = 'train') AS target_30day_churn_rate
FROM (SELECT unnest([{expand_template("'#'", INPUTS)}]) AS feature, unnest(range(1, 48)) AS ordinal)"""

FIT_FEATURE_STATISTICS = f"SELECT *, {_build_upper_quartile_sql(_TRAIN)} AS leveling_speed_p75 FROM {_build_segment_stats_sql(_TRAIN)}"

MODEL_MATRIX = f"""
SELECT player_id, source_file, churned_7day, churned_30day, {ZERO_FILLED_INPUTS}
FROM {_build_population_features_sql(PLAYER_FEATURES, _TRAIN)}"""

SERVING_FEATURES = f"SELECT request_id, {ZERO_FILLED_INPUTS} FROM {REQUEST_FEATURES}"

IMPUTE_MEDIAN = f"""
SELECT player_id, source_file, {expand_template("coalesce(#, median(#::DOUBLE) OVER (PARTITION BY source_file)) AS #", INPUTS)}
FROM {_PER_FILE_FEATURES}"""

CLASS_WEIGHTS = f"""
SELECT player_id, horizon, churned,
       CASE WHEN churned = 1 THEN sum(1 - churned) OVER model / sum(churned) OVER model ELSE 1 END AS weight
FROM {unpivot_horizons("players")} WHERE source_file = 'train'
WINDOW model AS (PARTITION BY horizon)"""

_SHIFT_TEMPLATE = """
SELECT '#' AS feature, count(*) AS test_rows, count(*) FILTER (change > 0.000001) AS changed_rows,
       avg(change) AS mean_abs_change, max(change) AS max_abs_change
FROM (SELECT abs(coalesce(frozen.#, 0) - coalesce(refitted.#, 0))::DOUBLE AS change
      FROM frozen JOIN refitted USING (player_id))"""

FROZEN_STATISTICS_SHIFT = f"""
WITH frozen AS {_build_population_features_sql(_TEST, _TRAIN)}, refitted AS {_build_population_features_sql(_TEST, _TEST)}
{expand_template(_SHIFT_TEMPLATE, ["fast_progressor", *_SEGMENT.split(", ")], " UNION ALL ")}"""
