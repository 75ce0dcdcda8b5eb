"""Metrics across all score thresholds: ROC and precision-recall curves, and the optimal campaign threshold."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.functions.economics import DEFAULT_CAMPAIGN, Campaign
from holdfast.functions.literals import double, identifier, inline_rows
from holdfast.operators.evaluation import DECISION_THRESHOLD, MODEL_KEYS, score_counts
from holdfast.operators.ordering import SLICE, over

_PREDICTED_POSITIVES = "(running_positives + running_negatives)"


def _thresholds(scores: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return class counts per distinct score: at that score, at or above it, at the next lower score, and in total.

    Each slice is padded with two boundary rows: the totals of all higher slices, and the counts at the top score of
    the next lower slice. They are unioned in before the window's shuffle, which avoids a broadcast or join.
    """
    counts = score_counts(scores, by)
    classes = ("positives", "negatives")
    keys = [*by, SLICE]
    slice_totals = counts.groupBy(*keys).agg(
        *(F.expr(f"sum({name}) AS _{name}") for name in classes),
        *(F.expr(f"max_by({name}, score) AS _top_{name}") for name in classes),
    )
    across_slices = over(by, f"{SLICE} DESC")
    within_slice = over(keys, "_side, score DESC")
    boundaries = slice_totals.selectExpr(
        *map(identifier, keys),
        *(
            f"sum(_{name}) {across_slices} - _{name} AS _above_{name}"
            for name in classes
        ),
        *(f"lead(_top_{name}) {across_slices} AS _below_{name}" for name in classes),
        *(f"sum(_{name}) {over(by)} AS _all_{name}" for name in classes),
    )
    sides = {"-1": "_above", "1": "_below"}
    rows = inline_rows(
        {"_side": side, **{name: f"{prefix}_{name}" for name in classes}}
        for side, prefix in sides.items()
    )
    boundaries = boundaries.selectExpr(
        *map(identifier, keys), *(f"_all_{name}" for name in classes), rows
    )
    padded = counts.selectExpr("*", "0 AS _side").unionByName(
        boundaries, allowMissingColumns=True
    )
    cumulative = padded.selectExpr(
        "*",
        *(f"sum({name}) {within_slice} AS running_{name}" for name in classes),
        *(f"lead({name}) {within_slice} AS next_{name}" for name in classes),
        *(f"max(_all_{name}) {within_slice} AS total_{name}" for name in classes),
    )
    return cumulative.filter("_side = 0")


def roc_curve(
    scores: DataFrame, by: Sequence[str] = MODEL_KEYS, drop_intermediate: bool = True
) -> DataFrame:
    """Compute the exact ROC curve, starting at the origin with a null threshold.

    With ``drop_intermediate``, an interior point is dropped if the steps before and after it are identical.
    """
    is_first = f"{_PREDICTED_POSITIVES} = positives + negatives"
    step_changes = "NOT (positives <=> next_positives AND negatives <=> next_negatives)"
    point_exprs = [
        {
            "kept": is_first,
            "false_positives": "0L",
            "true_positives": "0L",
            "threshold": double(None),
        },
        {
            "kept": f"{is_first} OR {step_changes}" if drop_intermediate else "true",
            "false_positives": "running_negatives",
            "true_positives": "running_positives",
            "threshold": "score",
        },
    ]
    points = (
        _thresholds(scores, by).selectExpr("*", inline_rows(point_exprs)).filter("kept")
    )
    return points.selectExpr(
        *map(identifier, by),
        "false_positives",
        "true_positives",
        "threshold",
        "try_divide(false_positives, total_negatives) AS fpr",
        "try_divide(true_positives, total_positives) AS tpr",
    )


def precision_recall_curve(
    scores: DataFrame, by: Sequence[str] = MODEL_KEYS
) -> DataFrame:
    """Compute precision and recall using each distinct score as an inclusive threshold."""
    return _thresholds(scores, by).selectExpr(
        *map(identifier, by),
        f"{_PREDICTED_POSITIVES} AS flagged",
        "score AS threshold",
        "running_positives AS true_positives",
        f"running_positives / {_PREDICTED_POSITIVES} AS precision",
        "try_divide(running_positives, total_positives) AS recall",
    )


def best_campaign_threshold(
    scores: DataFrame,
    by: Sequence[str] = MODEL_KEYS,
    campaign: Campaign = DEFAULT_CAMPAIGN,
    default_threshold: float = DECISION_THRESHOLD,
) -> DataFrame:
    """Return the threshold that maximises campaign net value, along with the net value at the default threshold.

    Ties go to the campaign with the fewest contacts. The threshold is null if contacting nobody is optimal.
    """
    candidate = f"""struct({campaign.net_value("running_positives", _PREDICTED_POSITIVES)} AS net_value, score AS threshold,
                           {_PREDICTED_POSITIVES} AS contacts, running_positives AS churners_reached)"""
    marginal_value = campaign.net_value("positives", "positives + negatives")
    candidates = _thresholds(scores, by).selectExpr("*", f"{candidate} AS candidate")
    best_candidates = candidates.groupBy(*by).agg(
        F.expr("max(if(candidate.net_value > 0, candidate, NULL)) AS best"),
        F.expr(
            f"sum(if(score > {double(default_threshold)}, {marginal_value}, 0)) AS default_net_value"
        ),
    )
    return best_candidates.selectExpr(
        *map(identifier, by),
        "best.threshold",
        *(
            f"coalesce(best.{name}, 0) AS {name}"
            for name in ("contacts", "churners_reached", "net_value")
        ),
        "default_net_value",
    )
