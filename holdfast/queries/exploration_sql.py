"""DuckDB SQL for the expected results of ``queries.exploration``."""

from holdfast.queries.common_sql import (
    CLEAN_PLAYERS,
    MEASURES,
    unpivot_horizons,
    finite_or_null,
    unpivot_columns,
)
from holdfast.queries.datasets_sql import LABELLED_DATASET
from holdfast.queries.features_sql import FLAGS, PLAYER_FEATURES

_NUMERIC_COLUMNS = (*MEASURES, "churned_7day", "churned_30day")
_UNPIVOTED_VALUES = unpivot_columns(CLEAN_PLAYERS, _NUMERIC_COLUMNS)

PREVIEW_PLAYERS = f"""
SELECT count(*) OVER () AS row_count, 17 AS column_count, * FROM {CLEAN_PLAYERS} ORDER BY player_id LIMIT 5"""

DESCRIBE_PLAYERS = f"""
SELECT column_name, count(x) AS value_count, avg(x) AS mean_value, stddev_samp(x) AS std_dev, min(x) AS min_value,
       quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50, quantile_cont(x, 0.75) AS p75, max(x) AS max_value
FROM {_UNPIVOTED_VALUES} GROUP BY column_name"""

CORRELATION_MATRIX = f"""
SELECT column_name AS column_x, column_y, count(x + y) AS pair_rows,
       CASE WHEN count(DISTINCT x) FILTER (y IS NOT NULL) > 1 AND count(DISTINCT y) FILTER (x IS NOT NULL) > 1
            THEN corr(x, y) END AS correlation
FROM {unpivot_columns(f"(SELECT * RENAME (column_name AS column_y, x AS y) FROM {_UNPIVOTED_VALUES})", _NUMERIC_COLUMNS)}
GROUP BY ALL"""

TOP_CHURN_CORRELATIONS = f"""
SELECT row_number() OVER (ORDER BY column_x = column_y DESC, correlation DESC NULLS LAST, column_x)::INT AS place,
       column_x AS column_name, correlation
FROM ({CORRELATION_MATRIX}) WHERE column_y = 'churned_7day' QUALIFY place <= 10"""

FEATURE_HISTOGRAMS = f"""
WITH known AS (
    SELECT column_name, x FROM {_UNPIVOTED_VALUES}
    WHERE x IS NOT NULL AND column_name IN ('total_playtime_hours', 'session_frequency_per_week', 'total_spending_usd',
                                            'days_since_last_login', 'achievement_count', 'friend_count')),
ranges AS (
    SELECT column_name, min(x) - (min(x) = max(x))::INT / 2 AS lo, max(x) + (min(x) = max(x))::INT / 2 AS hi
    FROM known GROUP BY column_name),
counts AS (
    SELECT column_name, least(floor(50 * (x - lo) / (hi - lo)), 49)::INT AS bin_no, count(*) AS n
    FROM known JOIN ranges USING (column_name) GROUP BY ALL)
SELECT column_name, bin_no, lo + bin_no * (hi - lo) / 50 AS lower_edge,
       lo + (bin_no + 1) * (hi - lo) / 50 AS upper_edge, coalesce(n, 0) AS player_count
FROM (SELECT *, unnest(range(50))::INT AS bin_no FROM ranges) LEFT JOIN counts USING (column_name, bin_no)"""

CHURN_RATES = f"""
SELECT horizon, population, count(*) AS player_count, count(*) FILTER (churned = 1) AS churned_players,
       count(*) FILTER (churned = 0) AS active_players, avg(churned) AS churn_rate, avg(1 - churned) AS active_rate
FROM (SELECT *, unnest(['all', source_file]) AS population FROM {unpivot_horizons("players")}) GROUP BY ALL"""

SEGMENT_CHURN_OVERVIEW = f"""
SELECT segment, count(*) AS player_count, count(*) / sum(count(*)) OVER () AS player_share,
       row_number() OVER (ORDER BY count(*) DESC, segment)::INT AS size_place,
       avg(churned_7day) * 100 AS churn_pct_7day, sum(high_risk)::BIGINT AS high_risk_players
FROM {PLAYER_FEATURES} WHERE segment IS NOT NULL GROUP BY segment"""

CHURN_BY_BUCKETS = f"""
SELECT coalesce(tier, 'All') AS spending_tier, coalesce(stage, 'All') AS lifecycle_stage,
       coalesce(recency, 'All') AS last_login_bucket, count(*) AS player_count,
       avg(churned_7day) AS churn_rate_7day, avg(churned_30day) AS churn_rate_30day
FROM (SELECT coalesce(spending_tier, 'Unbinned') AS tier, coalesce(lifecycle_stage, 'Unbinned') AS stage,
             coalesce(last_login_bucket, 'Unbinned') AS recency, churned_7day, churned_30day
      FROM {PLAYER_FEATURES})
GROUP BY CUBE (tier, stage, recency) HAVING count(*) > 0"""

RISK_FLAG_LIFT = f"""
SELECT horizon, column_name AS flag_name, sum(x)::BIGINT AS flagged, sum(x * churned)::BIGINT AS flagged_churned,
       avg(churned) FILTER (x = 1) AS "precision", avg(x) FILTER (churned = 1) AS recall,
       avg(churned) FILTER (x = 1) / nullif(avg(churned), 0) AS lift
FROM {unpivot_horizons(unpivot_columns(PLAYER_FEATURES, (*FLAGS, "high_risk")))} GROUP BY horizon, column_name"""

EXPLORE_PLAYERS = f"""
WITH segments AS ({SEGMENT_CHURN_OVERVIEW})
SELECT count(*) AS player_count, avg(churned_7day) AS churn_rate_7day, avg(churned_30day) AS churn_rate_30day,
       (SELECT segment FROM segments ORDER BY churn_pct_7day DESC, segment LIMIT 1) AS highest_segment,
       (SELECT max(churn_pct_7day) FROM segments) AS highest_churn_pct,
       (SELECT segment FROM segments ORDER BY churn_pct_7day, segment LIMIT 1) AS lowest_segment,
       (SELECT min(churn_pct_7day) FROM segments) AS lowest_churn_pct,
       avg(total_playtime_hours) AS avg_playtime_hours, avg(total_spending_usd) AS avg_spending_usd,
       (SELECT column_name FROM ({TOP_CHURN_CORRELATIONS}) WHERE place = 2 AND correlation IS NOT NULL) AS top_correlate
FROM {CLEAN_PLAYERS}"""

EXPLORE_DATASET_CSV = f"""
SELECT *, row_number() OVER (
    ORDER BY column_name = 'churned_7day' DESC, churn_correlation DESC NULLS LAST, column_name)::INT AS place
FROM (SELECT column_name, count(x) AS value_count, avg(x) AS mean_value, stddev_samp(x) AS std_dev, min(x) AS min_value,
             quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50, quantile_cont(x, 0.75) AS p75,
             max(x) AS max_value,
             CASE WHEN count(DISTINCT x) > 1 AND count(DISTINCT churned_7day) FILTER (x IS NOT NULL) > 1
                  THEN corr(x, churned_7day) END AS churn_correlation
      FROM (SELECT * REPLACE ({finite_or_null("x")} AS x)
            FROM {unpivot_columns(f"({LABELLED_DATASET})", (*_NUMERIC_COLUMNS, "churn_probability"))})
      GROUP BY column_name)"""

RETENTION_CURVES = """
WITH exits AS (
    SELECT horizon, days_since_registration - greatest(days_since_last_login, days) AS age_day,
           days_since_last_login >= days AS has_quit,
           unnest([CASE WHEN segment IN ('Casual', 'Regular', 'Hardcore', 'Whale') THEN segment ELSE 'Other' END,
                   'All']) AS curve
    FROM (SELECT *, unnest(['7day', '30day']) AS horizon, unnest([7, 30]) AS days FROM players)
    WHERE days_since_registration >= 0 AND days_since_last_login >= 0),
counts AS (
    SELECT horizon, curve AS segment, age_day,
           (sum(count(*)) OVER (PARTITION BY horizon, curve ORDER BY age_day DESC))::BIGINT AS at_risk,
           count(*) FILTER (has_quit) AS quit_players
    FROM exits WHERE age_day >= 0 GROUP BY horizon, curve, age_day)
SELECT *, product(1 - quit_players / at_risk) OVER (PARTITION BY horizon, segment ORDER BY age_day) AS retained_share
FROM counts"""
