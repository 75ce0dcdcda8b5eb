"""DuckDB SQL for the expected results of ``queries.campaigns``."""

from holdfast.queries.common_sql import CLEAN_PLAYERS, VALID_PREDICTIONS

PREDICTIONS_WITH_ACTIONS = f"""(
    SELECT *, coalesce(nullif(concat_ws(',',
               CASE WHEN days_since_last_login > 7 THEN 'win_back'
                    WHEN days_since_last_login > 3 THEN 'daily_reward_push' END,
               CASE WHEN session_frequency_per_week < 3 THEN 'quest_streak' END,
               CASE WHEN total_spending_usd > 50 AND churn_prob_7day > 0.5 THEN 'vip_manager' END,
               CASE WHEN friend_count < 3 THEN 'friend_referral' END), ''), 'healthy') AS recommended_actions
    FROM {VALID_PREDICTIONS} JOIN {CLEAN_PLAYERS} USING (player_id))"""

LATEST_PREDICTIONS = f"""(
    SELECT * FROM {VALID_PREDICTIONS}
    QUALIFY row_number() OVER (PARTITION BY player_id ORDER BY prediction_timestamp DESC, prediction_id DESC) = 1)"""

RECOMMEND_ACTIONS = f"SELECT prediction_id, player_id, risk_level, recommended_actions FROM {PREDICTIONS_WITH_ACTIONS}"

RISK_SUMMARY = f"""
SELECT risk_level, count(*) AS prediction_count, count(DISTINCT player_id) AS player_count,
       avg(churn_prob_7day) AS mean_prob_7day, avg(churn_prob_30day) AS mean_prob_30day
FROM {VALID_PREDICTIONS} GROUP BY risk_level"""

CAMPAIGN_TARGETS = f"""
SELECT *, row_number() OVER ranking AS place, row_number() OVER ranking * 5::DOUBLE AS running_cost,
       sum(expected_net) OVER ranking AS running_net
FROM (SELECT player_id, prediction_id, churn_prob_7day, churn_prob_7day * 15 - 5 AS expected_net
      FROM {LATEST_PREDICTIONS} SEMI JOIN players USING (player_id))
WHERE expected_net > 0
WINDOW ranking AS (ORDER BY churn_prob_7day DESC, player_id)"""

RISK_TRANSITIONS = f"""
SELECT from_level, to_level, count(*) AS move_count,
       count(*) / sum(count(*)) OVER (PARTITION BY from_level) AS move_share, avg(gap) / 3600e6 AS mean_gap_hours
FROM (SELECT lag(risk_level) OVER history AS from_level, risk_level AS to_level,
             epoch_us(prediction_timestamp) - lag(epoch_us(prediction_timestamp)) OVER history AS gap
      FROM {VALID_PREDICTIONS} WHERE player_id <> ''
      WINDOW history AS (PARTITION BY player_id ORDER BY prediction_timestamp, prediction_id))
WHERE from_level IS NOT NULL GROUP BY from_level, to_level"""
