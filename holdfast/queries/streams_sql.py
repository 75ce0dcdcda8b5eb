"""DuckDB SQL that computes the expected results for ``queries.streams`` after all input has been processed."""

from holdfast.queries.campaigns_sql import PREDICTIONS_WITH_ACTIONS, LATEST_PREDICTIONS
from holdfast.queries.common_sql import (
    ANY_FIELD_FAILS,
    VALIDATED_FIELDS,
    VALID_PREDICTIONS,
    expand_template,
    fails,
    to_utc,
)
from holdfast.queries.evaluation_sql import HOLDOUT_METRICS
from holdfast.queries.features_sql import REQUEST_FEATURES, ZERO_FILLED_INPUTS

STREAM_REQUEST_QUALITY = f"""
SELECT request_day, field_name, count(*) AS request_count, count(*) FILTER (rejected) AS rejected_requests,
       count(*) FILTER (failed) AS field_failures
FROM (SELECT {to_utc("coalesce(sent_at, received_at)")}::DATE AS request_day, {ANY_FIELD_FAILS} AS rejected,
             unnest([{expand_template("'#'", VALIDATED_FIELDS)}]) AS field_name,
             unnest([{", ".join(map(fails, VALIDATED_FIELDS))}]) AS failed
      FROM (SELECT DISTINCT * FROM score_requests))
GROUP BY ALL"""

STREAM_CURRENT_FEATURES = f"""
SELECT player_id, request_id, CASE WHEN sent_at <= received_at THEN sent_at ELSE received_at END AS as_of,
       {ZERO_FILLED_INPUTS}
FROM {REQUEST_FEATURES} WHERE player_id <> ''
QUALIFY row_number() OVER (PARTITION BY player_id ORDER BY as_of DESC, request_id DESC) = 1"""

STREAM_LATEST_RISK = f"""
SELECT player_id, prediction_id, prediction_timestamp, churn_prob_7day, churn_prob_30day, risk_level
FROM {LATEST_PREDICTIONS} WHERE player_id <> ''"""

STREAM_HOURLY_RISK = f"""
SELECT to_timestamp(floor(epoch(prediction_timestamp) / 3600) * 3600) AS hour_start, risk_level,
       count(*) AS prediction_count,
       count(*) FILTER (epoch_us(logged_at) > epoch_us(prediction_timestamp) + 3600000000) AS late_predictions,
       avg(churn_prob_7day) AS mean_prob_7day
FROM {VALID_PREDICTIONS} GROUP BY ALL"""

STREAM_ACTION_OUTBOX = f"""
SELECT DISTINCT player_id, {to_utc("prediction_timestamp")}::DATE AS action_day,
       unnest(string_split(recommended_actions, ',')) AS action_code
FROM {PREDICTIONS_WITH_ACTIONS} WHERE recommended_actions <> 'healthy'"""

STREAM_CAMPAIGN_METRICS = f'SELECT run_id, horizon, tn, fp, fn, tp, "precision", recall, net_value FROM {HOLDOUT_METRICS}'
