"""Evaluate churn scores against observed labels.

The input is a long-format table with ``churned`` (0 or 1), ``score``, and the ``by`` columns that identify a model, so
the same operators work for trained models, rules and logged predictions. Apply ``filter_valid_scores`` to stored
scores first. Exact AUCs and curves scan the scores twice, so checkpoint inputs that are expensive to compute.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.functions.economics import DEFAULT_CAMPAIGN, Campaign
from holdfast.functions.literals import double, identifier, is_in, inline_rows, text
from holdfast.functions.numbers import clip_upper, is_probability, ratio_or_zero
from holdfast.operators.lookups import join_lookup, join_skewed, materialize
from holdfast.operators.ordering import SLICE, over
from holdfast.operators.score_slices import with_score_slice
from holdfast.schema import HORIZONS, LABELS, SEGMENTS

MODEL_KEYS = ("run_id", "horizon")

# Scores strictly above this threshold are classified as churn.
DECISION_THRESHOLD = 0.5

METRIC_TITLES = {
    "roc_auc": "ROC-AUC",
    "f1_score": "F1 Score",
    "precision": "Precision",
    "recall": "Recall",
}


def filter_valid_scores(scores: DataFrame) -> DataFrame:
    """Keep rows with a binary label and a score in [0, 1]. Duplicates are preserved."""
    return scores.filter(f"churned IN (0, 1) AND {is_probability('score')}")


def scores_by_horizon(
    players: DataFrame, scores: Mapping[str, str], id_columns: Sequence[str] = ()
) -> DataFrame:
    """Unpivot labelled players to long format. ``scores`` maps each horizon to its score column."""
    rows = (
        {"horizon": text(name), "churned": LABELS[name], "score": score}
        for name, score in scores.items()
    )
    return players.selectExpr(*map(identifier, id_columns), inline_rows(rows))


def confusion_counts(
    scores: DataFrame,
    by: Sequence[str] = MODEL_KEYS,
    threshold: float = DECISION_THRESHOLD,
) -> DataFrame:
    """Count ``tn``, ``fp``, ``fn`` and ``tp`` per group. Uses a single aggregation, so it also supports streaming."""
    predicted_churn = f"score > {double(threshold)}"
    return scores.groupBy(*by).agg(
        F.expr(f"count_if(churned = 0 AND NOT {predicted_churn}) AS tn"),
        F.expr(f"count_if(churned = 0 AND {predicted_churn}) AS fp"),
        F.expr(f"count_if(churned = 1 AND NOT {predicted_churn}) AS fn"),
        F.expr(f"count_if(churned = 1 AND {predicted_churn}) AS tp"),
    )


def with_quality(confusion: DataFrame) -> DataFrame:
    """Add the precision, recall and F1 of the churned class to confusion counts; each is 0 if undefined."""
    return confusion.selectExpr(
        "*",
        f"{ratio_or_zero('tp', 'tp + fp')} AS precision",
        f"{ratio_or_zero('tp', 'tp + fn')} AS recall",
        f"{ratio_or_zero('2 * tp', '2 * tp + fp + fn')} AS f1_score",
    )


def with_economics(
    confusion: DataFrame, campaign: Campaign = DEFAULT_CAMPAIGN
) -> DataFrame:
    """Add the cost and return of contacting every predicted churner to confusion counts."""
    return confusion.selectExpr(
        "*", *(f"{expr} AS {name}" for name, expr in campaign.figures().items())
    )


def score_counts(scores: DataFrame, by: Sequence[str] = MODEL_KEYS) -> DataFrame:
    """Count ``positives`` and ``negatives`` per group, slice and score. Ties are aggregated before the shuffle."""
    return (
        with_score_slice(scores)
        .groupBy(*by, SLICE, "score")
        .agg(
            F.expr("count_if(churned = 1) AS positives"),
            F.expr("count_if(churned = 0) AS negatives"),
        )
    )


def _concordant_pairs(window: str) -> str:
    """Build SQL that counts pairs of a row's positives with lower-ranked negatives. Same-row pairs count as half."""
    return f"positives * (sum(negatives) {window} - negatives / 2)"


def summarize_counts(
    counts: DataFrame, by: Sequence[str], threshold: float = DECISION_THRESHOLD
) -> DataFrame:
    """Compute class counts, confusion counts and exact ``roc_auc`` from ``score_counts``.

    Null scores are counted as ``unscored``. AUC is the fraction of (churned, active) pairs that are ranked correctly.
    Concordant pairs are counted within each score slice and then across slices, so no task processes an entire group.
    """
    sliced = counts.withColumns(
        {
            "unscored": F.expr("if(score IS NULL, positives + negatives, 0)"),
            "positives": F.expr("if(score IS NULL, 0, positives)"),
            "negatives": F.expr("if(score IS NULL, 0, negatives)"),
        }
    )
    score_stats = sliced.selectExpr(
        "*",
        f"{_concordant_pairs(over([SLICE, *by], 'score'))} AS won",
        f"if(score > {double(threshold)}, positives, 0) AS tp",
        f"if(score > {double(threshold)}, negatives, 0) AS fp",
    )
    sum_exprs = [
        F.expr(f"sum({name}) AS {name}")
        for name in ("unscored", "positives", "negatives", "tp", "fp", "won")
    ]
    slice_totals = score_stats.groupBy(SLICE, *by).agg(*sum_exprs)
    concordant_pairs = F.expr(
        f"won + double(positives) * (sum(negatives) {over(by, SLICE)} - negatives)"
    )
    group_totals = (
        slice_totals.withColumn("won", concordant_pairs).groupBy(*by).agg(*sum_exprs)
    )
    return group_totals.selectExpr(
        *map(identifier, by),
        "unscored",
        "positives",
        "negatives",
        "negatives - fp AS tn",
        "fp",
        "positives - tp AS fn",
        "tp",
        "try_divide(won, double(positives) * negatives) AS roc_auc",
    )


def roc_auc(scores: DataFrame, by: Sequence[str] = MODEL_KEYS) -> DataFrame:
    """Compute class counts and exact ROC AUC per group. AUC is null if only one class is present."""
    return summarize_counts(score_counts(scores, by), by).select(
        *by, "positives", "negatives", "roc_auc"
    )


def evaluate(
    scores: DataFrame,
    by: Sequence[str] = MODEL_KEYS,
    threshold: float = DECISION_THRESHOLD,
    campaign: Campaign = DEFAULT_CAMPAIGN,
) -> DataFrame:
    """Compute all counts, classification metrics and campaign economics per group in one scan of the scores."""
    return with_economics(
        with_quality(summarize_counts(score_counts(scores, by), by, threshold)),
        campaign,
    )


def approximate_roc_auc(
    scores: DataFrame, by: Sequence[str] = MODEL_KEYS, max_error: float = 0.005
) -> DataFrame:
    """Compute class counts and an ``auc_estimate`` guaranteed to be within ``max_error``, usually with a small shuffle.

    Scores are binned by log-odds, which preserves resolution near 0 and 1. Only pairs within a bin of unequal scores
    have an unknown order, so their count bounds the error. Groups whose bound exceeds ``max_error`` fall back to the
    exact calculation.
    """
    bins = scores.groupBy(
        *by, F.expr("floor((ln(score + 1e-300) - ln(1 - score + 1e-300)) * 128)")
    ).agg(
        F.expr("count_if(churned = 1) AS positives"),
        F.expr("count_if(churned = 0) AS negatives"),
        F.expr("min(score) AS low"),
        F.expr("max(score) AS high"),
    )
    pairs = "double(sum(positives)) * sum(negatives)"
    estimates = materialize(
        bins.selectExpr("*", f"{_concordant_pairs(over(by, 'low'))} AS won")
        .groupBy(*by)
        .agg(
            F.expr("sum(positives) AS positives"),
            F.expr("sum(negatives) AS negatives"),
            F.expr(f"try_divide(sum(won), {pairs}) AS auc_estimate"),
            F.expr(
                f"sum(if(low < high, positives * (negatives / 2), 0)) > {double(max_error)} * {pairs} AS in_doubt"
            ),
        )
    )
    within_tolerance = estimates.filter("NOT in_doubt").drop("in_doubt")
    fallback_groups = estimates.filter("in_doubt")
    if fallback_groups.isEmpty():
        return within_tolerance
    fallback_scores = (
        join_lookup(
            scores, materialize(fallback_groups.select(*by, "in_doubt")), by
        ).filter("in_doubt")
        if by
        else scores
    )
    return within_tolerance.unionByName(
        roc_auc(fallback_scores, by).withColumnRenamed("roc_auc", "auc_estimate")
    )


def score_reliability(
    scores: DataFrame, by: Sequence[str] = MODEL_KEYS, bins: int = 10
) -> DataFrame:
    """Compute calibration statistics over equal-width score bins. The last bin includes 1.

    Null scores are counted separately, under a null ``score_band``.
    """
    return scores.groupBy(
        *by,
        F.expr(f"int(floor({clip_upper(f'score * {bins}', bins - 1)})) AS score_band"),
    ).agg(
        F.expr("count(*) AS scored"),
        F.expr("avg(score) AS mean_score"),
        F.expr("avg(churned) AS churn_rate"),
        F.expr("avg((score - churned) * (score - churned)) AS brier_score"),
    )


def with_player_segment(scores: DataFrame, players: DataFrame) -> DataFrame:
    """Add each scored player's ``segment``: one of ``SEGMENTS``, ``Other``, or ``Unmatched`` for an unknown player."""
    segments = players.selectExpr(
        "player_id", f"if({is_in('segment', SEGMENTS)}, segment, 'Other') AS segment"
    )
    return join_skewed(scores, segments, ["player_id"]).fillna("Unmatched", ["segment"])


def label_confusion_matrix(
    confusion: DataFrame, by: Sequence[str] = MODEL_KEYS
) -> DataFrame:
    """Reshape each confusion matrix to one row per ``actual`` class and one column per predicted class."""
    rows = [
        {"actual": text("Active"), "Active": "tn", "Churned": "fp"},
        {"actual": text("Churned"), "Active": "fn", "Churned": "tp"},
    ]
    return confusion.selectExpr(*map(identifier, by), inline_rows(rows))


def compare_horizons(evaluation: DataFrame) -> DataFrame:
    """Pivot to one row per run and classification metric, with a ``model_<horizon>`` column for each horizon."""
    metrics = inline_rows(
        {"metric": text(title), "value": name} for name, title in METRIC_TITLES.items()
    )
    unpivoted = evaluation.filter(is_in("horizon", HORIZONS)).selectExpr(
        "run_id", "horizon", metrics
    )
    return unpivoted.groupBy("run_id", "metric").agg(
        *(
            F.expr(
                f"max(if(horizon = {text(horizon)}, value, NULL)) AS model_{horizon}"
            )
            for horizon in HORIZONS
        )
    )
