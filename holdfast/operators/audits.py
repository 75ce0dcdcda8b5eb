"""Evaluations that need no trained model: the rule-based baseline, backtesting and target leakage detection."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.functions.literals import double, inline_rows, text, string_array
from holdfast.functions.numbers import is_probability
from holdfast.functions.times import start_of_day
from holdfast.operators.accounts import churn_labels, heuristic_churn_score
from holdfast.operators.evaluation import evaluate, scores_by_horizon, summarize_counts
from holdfast.operators.lookups import fill_missing_keys
from holdfast.operators.ordering import SLICE
from holdfast.operators.quantiles import stack_columns
from holdfast.operators.score_slices import with_score_slice
from holdfast.schema import HORIZON_DAYS, HORIZONS, LABELS
from holdfast.sources.workspace import checkpoint

SUSPECT_SEPARATION = 0.95

_COUNTS = ("unscored", "tn", "fp", "fn", "tp")


def _evaluate_horizons(
    players: DataFrame, score_cols: dict[str, str], metrics: Sequence[str] = ()
) -> DataFrame:
    evaluation = evaluate(scores_by_horizon(players, score_cols), ["horizon"])
    summary = evaluation.select("horizon", *_COUNTS, *metrics, "roc_auc")
    return fill_missing_keys(summary, {"horizon": HORIZONS}, zeros=[*_COUNTS, *metrics])


def heuristic_baseline(accounts: DataFrame) -> DataFrame:
    """Evaluate the rule-based score at each horizon, as the baseline for trained models."""
    scored = churn_labels(heuristic_churn_score(accounts))
    return _evaluate_horizons(
        scored, dict.fromkeys(HORIZONS, "churn_probability"), ["f1_score", "net_value"]
    )


def backtest(prediction_log: DataFrame, players: DataFrame, as_of: date) -> DataFrame:
    """Compare a snapshot's labels with each player's latest prediction from at least one full horizon earlier.

    A prediction must have been both made and logged before the cutoff; otherwise it could not have been acted on.
    """
    cutoffs = {
        horizon: as_of - timedelta(days) for horizon, days in HORIZON_DAYS.items()
    }

    def is_before(cutoff: date) -> str:
        return f"prediction_timestamp < {start_of_day(cutoff)} AND logged_at < {start_of_day(cutoff)}"

    def latest_score(horizon: str) -> str:
        is_eligible = f"{is_before(cutoffs[horizon])} AND {is_probability(f'churn_prob_{horizon}')}"
        return f"max_by(churn_prob_{horizon}, if({is_eligible}, struct(prediction_timestamp, prediction_id), NULL))"

    score_cols = {horizon: f"score_{horizon}" for horizon in HORIZONS}
    history = prediction_log.filter(is_before(max(cutoffs.values())))
    latest = history.groupBy("player_id").agg(
        *(F.expr(f"{latest_score(h)} AS {col}") for h, col in score_cols.items())
    )
    joined = players.join(latest, "player_id", "left").select(
        *LABELS.values(), *score_cols.values()
    )
    return _evaluate_horizons(checkpoint(joined), score_cols)


def leakage_audit(
    matrix: DataFrame,
    feature_cols: Sequence[str],
    threshold: float = SUSPECT_SEPARATION,
) -> DataFrame:
    """Compute each feature's univariate ROC AUC and flag suspected leakage if AUC or 1 - AUC reaches ``threshold``."""
    values = stack_columns(matrix, feature_cols, keep=list(LABELS.values()))
    values = with_score_slice(
        values.withColumnsRenamed({"_column": "input_no", "value": "score"})
    )
    counts = values.groupBy("input_no", SLICE, "score").agg(
        F.expr("count(*) AS players"),
        *(F.expr(f"count_if({label} = 1) AS {label}") for label in LABELS.values()),
    )
    unpivot_expr = inline_rows(
        {
            "horizon": text(horizon),
            "positives": label,
            "negatives": f"players - {label}",
        }
        for horizon, label in LABELS.items()
    )
    # Shuffle the horizons as columns and unpivot them only in the task that ranks them.
    horizon_counts = counts.repartition("input_no", SLICE).selectExpr(
        "input_no", SLICE, "score", unpivot_expr
    )
    summary = summarize_counts(horizon_counts, ["input_no", "horizon"])
    feature_aucs = summary.selectExpr(
        "horizon", f"{string_array(feature_cols)}[input_no] AS feature", "roc_auc"
    )
    return fill_missing_keys(
        feature_aucs, {"horizon": HORIZONS, "feature": feature_cols}
    ).selectExpr(
        "*",
        "greatest(roc_auc, 1 - roc_auc) AS separation",
        f"coalesce(separation >= {double(threshold)}, false) AS suspect",
    )
