"""DuckDB SQL fragments shared by the expected-result queries.

Nothing is imported from the Spark code, so an incorrect constant on either side causes a mismatch.
"""

from collections.abc import Iterable

FRACTIONAL_MEASURES = (
    "total_playtime_hours",
    "session_frequency_per_week",
    "avg_session_duration_min",
    "total_spending_usd",
)
MEASURES = (
    "days_since_registration",
    *FRACTIONAL_MEASURES,
    "days_since_last_login",
    "achievement_count",
    "friend_count",
    "chat_messages_sent",
    "in_game_purchases_count",
    "level_reached",
)
VALIDATED_FIELDS = tuple(sorted(("segment", *MEASURES)))


def expand_template(template: str, names: Iterable[str], separator: str = ", ") -> str:
    """Substitute each name for ``#`` in a SQL template and join the results with ``separator``."""
    return separator.join(template.replace("#", name) for name in names)


def finite_or_null(expr: str) -> str:
    """Wrap a SQL expression so that NaN and infinite values become null."""
    return f"(CASE WHEN isfinite({expr}) THEN {expr} END)"


def fails(field: str) -> str:
    """Build a SQL predicate that is true when a request field fails validation."""
    if field == "segment":
        return "((segment IN ('Casual', 'Regular', 'Hardcore', 'Whale')) IS NOT TRUE)"
    range_checks = {
        "session_frequency_per_week": "BETWEEN 0 AND 50",
        "achievement_count": "BETWEEN 0 AND 150",
        "days_since_registration": ">= 1",
        "level_reached": "BETWEEN 1 AND 100",
    }
    integer_check = (
        "true" if field in FRACTIONAL_MEASURES else f"{field} = floor({field})"
    )
    return f"((isfinite({field}) AND {field} {range_checks.get(field, '>= 0')} AND {integer_check}) IS NOT TRUE)"


ANY_FIELD_FAILS = f"({' OR '.join(map(fails, VALIDATED_FIELDS))})"

CLEAN_PLAYERS = f"(SELECT * REPLACE ({expand_template(finite_or_null('#') + ' AS #', FRACTIONAL_MEASURES)}) FROM players)"

VALID_REQUESTS = f"(SELECT DISTINCT * FROM score_requests WHERE NOT {ANY_FIELD_FAILS})"

VALID_SCORES = "(SELECT * FROM holdout_scores WHERE churned IN (0, 1) AND isfinite(score) AND score BETWEEN 0 AND 1)"

VALID_PREDICTIONS = """(
    SELECT DISTINCT * REPLACE (if(churn_prob_30day BETWEEN 0 AND 1, churn_prob_30day, NULL) AS churn_prob_30day),
           CASE WHEN churn_prob_7day >= 0.8 THEN 'Critical' WHEN churn_prob_7day >= 0.6 THEN 'High'
                WHEN churn_prob_7day >= 0.3 THEN 'Medium' ELSE 'Low' END AS risk_level
    FROM prediction_log WHERE isfinite(churn_prob_7day) AND churn_prob_7day BETWEEN 0 AND 1)"""


def unpivot_horizons(relation: str) -> str:
    """Build a subquery that unpivots the churn labels into ``horizon`` and ``churned`` columns."""
    return f"""(SELECT *, unnest(['7day', '30day']) AS horizon, unnest([churned_7day, churned_30day]) AS churned
                FROM {relation})"""


def unpivot_columns(relation: str, columns: Iterable[str]) -> str:
    """Build a subquery that unpivots ``columns`` into ``column_name`` and a value ``x``, cast to double."""
    names, values = expand_template("'#'", columns), expand_template(
        "#::DOUBLE", columns
    )
    return f"(SELECT *, unnest([{names}]) AS column_name, unnest([{values}]) AS x FROM {relation})"


def to_utc(timestamp: str) -> str:
    """Build a SQL expression that converts a timestamp to timezone-naive UTC."""
    return f"make_timestamp(epoch_us({timestamp}))"


def build_evaluation_sql(scores: str, group_by: str) -> str:
    """Build a subquery for confusion counts, classification metrics and campaign economics per group.

    ROC AUC is computed with the rank-sum formula.
    """
    return f"""(
        SELECT *,
               coalesce(tp / nullif(tp + fp, 0), 0) AS "precision",
               coalesce(tp / nullif(tp + fn, 0), 0) AS recall,
               coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1_score,
               tp * 0.3::DOUBLE AS churners_saved,
               tp * 15::DOUBLE AS value_saved,
               (tp + fp) * 5::DOUBLE AS total_retention_cost,
               value_saved - total_retention_cost AS net_value,
               coalesce(net_value / nullif(total_retention_cost, 0) * 100, 0) AS roi_percent,
               (rank_sum - positives * (positives + 1) / 2) / nullif(positives * negatives, 0) AS roc_auc
        FROM (SELECT {group_by},
                     count(*) - count(score) AS unscored,
                     count(score) FILTER (churned = 1) AS positives,
                     count(score) FILTER (churned = 0) AS negatives,
                     count(*) FILTER (churned = 0 AND score <= 0.5) AS tn,
                     count(*) FILTER (churned = 0 AND score > 0.5) AS fp,
                     count(*) FILTER (churned = 1 AND score <= 0.5) AS fn,
                     count(*) FILTER (churned = 1 AND score > 0.5) AS tp,
                     sum(middle_rank) FILTER (churned = 1 AND score IS NOT NULL) AS rank_sum
              FROM (SELECT {group_by}, churned, score,
                           rank() OVER (PARTITION BY {group_by} ORDER BY score NULLS LAST)
                               + (count(*) OVER (PARTITION BY {group_by}, score) - 1) / 2 AS middle_rank
                    FROM {scores})
              GROUP BY {group_by}))"""
