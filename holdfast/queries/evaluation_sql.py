"""DuckDB SQL for the expected results of ``queries.evaluation``."""

from holdfast.queries.common_sql import (
    VALID_SCORES,
    unpivot_horizons,
    build_evaluation_sql,
    unpivot_columns,
    to_utc,
)
from holdfast.queries.datasets_sql import SCORED_ACCOUNTS
from holdfast.queries.features_sql import INPUTS, MODEL_MATRIX

HOLDOUT_METRICS = build_evaluation_sql(VALID_SCORES, "run_id, horizon")

CLASSIFICATION_METRICS = f'SELECT run_id, horizon, tn, fp, fn, tp, "precision", recall, f1_score FROM {HOLDOUT_METRICS}'

CONFUSION_MATRIX = f"""
SELECT run_id, horizon, unnest(['Active', 'Churned']) AS actual,
       unnest([tn, fn]) AS "Active", unnest([fp, tp]) AS "Churned"
FROM {HOLDOUT_METRICS}"""

CAMPAIGN_ECONOMICS = f"""
SELECT run_id, horizon, tp + fp AS retention_attempts, churners_saved, value_saved, total_retention_cost, net_value,
       roi_percent, fn * 50::DOUBLE AS opportunity_cost, tp / nullif(positives, 0) AS caught_share
FROM {HOLDOUT_METRICS}"""

ROC_AUC = (
    f"SELECT run_id, horizon, positives, negatives, roc_auc FROM {HOLDOUT_METRICS}"
)

EVALUATION_REPORT = f"""
SELECT run_id, horizon, roc_auc, f1_score, "precision", recall, tn, fp, fn, tp,
       churners_saved, value_saved, total_retention_cost, net_value, roi_percent
FROM {HOLDOUT_METRICS}"""

MODEL_COMPARISON_REPORT = f"""
SELECT run_id, metric, max(x) FILTER (horizon = '7day') AS model_7day, max(x) FILTER (horizon = '30day') AS model_30day
FROM (SELECT run_id, horizon, unnest(['ROC-AUC', 'F1 Score', 'Precision', 'Recall']) AS metric,
             unnest([roc_auc, f1_score, "precision", recall]) AS x
      FROM {HOLDOUT_METRICS} WHERE horizon IN ('7day', '30day'))
GROUP BY ALL"""

_THRESHOLDS = f"""(
    SELECT *, (sum(hits) OVER downward)::BIGINT AS tp, (sum(misses) OVER downward)::BIGINT AS fp,
           nullif(sum(hits) OVER model, 0) AS positives, nullif(sum(misses) OVER model, 0) AS negatives,
           lag(score) OVER downward IS NOT NULL
               AND lead(hits) OVER downward = hits AND lead(misses) OVER downward = misses AS is_straight
    FROM (SELECT run_id, horizon, score, sum(churned) AS hits, sum(1 - churned) AS misses
          FROM {VALID_SCORES} GROUP BY ALL)
    WINDOW model AS (PARTITION BY run_id, horizon), downward AS (PARTITION BY run_id, horizon ORDER BY score DESC))"""

ROC_CURVE = f"""
SELECT run_id, horizon, fp AS false_positives, tp AS true_positives, score AS threshold,
       fp / negatives AS fpr, tp / positives AS tpr
FROM {_THRESHOLDS} WHERE is_straight IS NOT TRUE
UNION
SELECT run_id, horizon, 0, 0, NULL, 0 / negatives, 0 / positives FROM {_THRESHOLDS}"""

PRECISION_RECALL_CURVE = f"""
SELECT run_id, horizon, tp + fp AS flagged, score AS threshold, tp AS true_positives,
       tp / (tp + fp) AS "precision", tp / positives AS recall
FROM {_THRESHOLDS}"""

BEST_CAMPAIGN_THRESHOLD = f"""
SELECT *
FROM (SELECT run_id, horizon, score AS threshold, tp + fp AS contacts, tp AS churners_reached,
             (15 * tp - 5 * (tp + fp))::DOUBLE AS net_value FROM {_THRESHOLDS}
      UNION
      SELECT run_id, horizon, NULL, 0, 0, 0 FROM {VALID_SCORES})
JOIN (SELECT run_id, horizon, net_value AS default_net_value FROM {HOLDOUT_METRICS}) USING (run_id, horizon)
QUALIFY row_number() OVER (PARTITION BY run_id, horizon ORDER BY net_value DESC, contacts) = 1"""

SCORE_RELIABILITY = f"""
SELECT run_id, horizon, least(floor(score * 10), 9)::INT AS score_band, count(*) AS scored, avg(score) AS mean_score,
       avg(churned) AS churn_rate, avg((score - churned) ^ 2) AS brier_score
FROM {VALID_SCORES} GROUP BY ALL"""

_SCORES_WITH_SEGMENT = f"""(
    SELECT s.*, CASE WHEN p.player_id IS NULL THEN 'Unmatched'
                     WHEN p.segment IN ('Casual', 'Regular', 'Hardcore', 'Whale') THEN p.segment
                     ELSE 'Other' END AS segment
    FROM {VALID_SCORES} s LEFT JOIN players p ON p.player_id = s.player_id)"""

EVALUATION_BY_SEGMENT = f"""
SELECT run_id, horizon, segment, tn, fp, fn, tp, net_value, roc_auc
FROM {build_evaluation_sql(_SCORES_WITH_SEGMENT, "run_id, horizon, segment")}"""

_HORIZONS = "(SELECT unnest(['7day', '30day']) AS horizon)"
_COUNTS = ", ".join(
    f"coalesce({name}, 0) AS {name}" for name in ("unscored", "tn", "fp", "fn", "tp")
)

HEURISTIC_BASELINE_EVALUATION = f"""
SELECT horizon, {_COUNTS}, coalesce(f1_score, 0) AS f1_score, coalesce(net_value, 0) AS net_value, roc_auc
FROM {_HORIZONS} LEFT JOIN {build_evaluation_sql(unpivot_horizons(SCORED_ACCOUNTS), "horizon")} USING (horizon)"""

_POINT_IN_TIME_SCORES = f"""(
    SELECT horizon, churned, score
    FROM {unpivot_horizons("players")} LEFT JOIN (
        SELECT player_id, horizon, score
        FROM (SELECT *, unnest(['7day', '30day']) AS horizon, unnest([churn_prob_7day, churn_prob_30day]) AS score,
                     unnest([TIMESTAMP '2026-02-22', TIMESTAMP '2026-01-30']) AS cutoff
              FROM prediction_log)
        WHERE score BETWEEN 0 AND 1 AND {to_utc("greatest(prediction_timestamp, logged_at)")} < cutoff
        QUALIFY row_number() OVER (PARTITION BY player_id, horizon
                                   ORDER BY prediction_timestamp DESC, prediction_id DESC) = 1
    ) USING (player_id, horizon))"""

BACKTEST_PREDICTIONS = f"""
SELECT horizon, {_COUNTS}, roc_auc
FROM {_HORIZONS} LEFT JOIN {build_evaluation_sql(_POINT_IN_TIME_SCORES, "horizon")} USING (horizon)"""

_INPUTS_AS_SCORES = f"""(
    SELECT horizon, churned, column_name AS feature, x AS score
    FROM {unpivot_horizons(unpivot_columns(f"({MODEL_MATRIX})", INPUTS))} WHERE source_file = 'train')"""

LEAKAGE_AUDIT = f"""
SELECT horizon, feature, roc_auc, greatest(roc_auc, 1 - roc_auc) AS separation, separation >= 0.95 IS TRUE AS suspect
FROM {build_evaluation_sql(_INPUTS_AS_SCORES, "horizon, feature")}"""
