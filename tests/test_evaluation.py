"""Tests for metrics and curves against hand-computed values, and for calibration against optimality conditions."""

import numpy as np
import pytest

from holdfast import schema
from holdfast.functions.economics import Campaign
from holdfast.operators import calibration, curves, evaluation, importance, profiling
from holdfast.operators.documents import BUSINESS_METRICS
from holdfast.queries.evaluation import (
    calibrate_scores,
    calibrated_reliability,
    score_reliability,
)
from tests.support import (
    NAN,
    column,
    create_dataframe,
    pairwise_auc,
    records,
    read_arrow_table,
)

SIX_SCORES = [(1, 0.9), (0, 0.8), (1, 0.8), (1, 0.5), (0, 0.3), (0, 0.1)]


def scores(spark, *runs):
    rows = [
        {"run_id": run_id, "horizon": "7day", "churned": int(churned), "score": score}
        for run_id, pairs in enumerate(runs)
        for churned, score in pairs
    ]
    return evaluation.filter_valid_scores(
        create_dataframe(spark, rows, schema.HOLDOUT_SCORES)
    )


def test_metrics_match_hand_computed_values(spark):
    (row,) = records(
        evaluation.evaluate(scores(spark, SIX_SCORES + [(1, NAN), (0, -1.0), (2, 0.5)]))
    )
    expected = {
        "tn": 2,
        "fp": 1,
        "fn": 1,
        "tp": 2,
        "precision": 2 / 3,
        "recall": 2 / 3,
        "f1_score": 2 / 3,
    }
    expected |= {
        "roc_auc": 5 / 6,
        "value_saved": 30,
        "net_value": 15,
        "roi_percent": 100,
        "opportunity_cost": 50,
    }
    assert {name: row[name] for name in expected} == pytest.approx(expected)


@pytest.mark.parametrize(("drop", "between"), [(True, []), (False, [(2, 3)])])
def test_roc_curve_matches_hand_computed_points(spark, drop, between):
    curve = records(curves.roc_curve(scores(spark, SIX_SCORES), drop_intermediate=drop))
    points = sorted((row["false_positives"], row["true_positives"]) for row in curve)
    assert points == [(0, 0), (0, 1), (1, 2), (1, 3), *between, (3, 3)]


def test_roc_auc_is_unchanged_after_shuffle_output_loss(spark, as_if_huge):
    rng = np.random.default_rng(6)
    labels = rng.integers(0, 2, 400)
    values = rng.random(400).round(2)
    auc_df = evaluation.roc_auc(scores(spark, zip(labels, values, strict=True)))
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    tracker = spark_env.mapOutputTracker()
    block_manager_id = spark_env.blockManager().blockManagerId()

    def get_shuffle_ids() -> set[int]:
        return set(map(int, tracker.shuffleStatuses().keys().mkString(" ").split()))

    existing_shuffle_ids = get_shuffle_ids()
    baseline = auc_df.collect()
    new_shuffle_ids = get_shuffle_ids() - existing_shuffle_ids
    for shuffle_id in new_shuffle_ids:
        tracker.unregisterMapOutput(shuffle_id, 0, block_manager_id)
    assert len(new_shuffle_ids) >= 3
    assert auc_df.collect() == baseline
    assert baseline[0].roc_auc == pytest.approx(pairwise_auc(labels, values))


def test_business_metrics_for_perfect_model(spark):
    confusion_df = create_dataframe(
        spark,
        [{"tn": 1636, "fp": 0, "fn": 0, "tp": 364}],
        "tn long, fp long, fn long, tp long",
    )
    (row,) = records(evaluation.with_economics(confusion_df))
    metrics = [row[name] for name in BUSINESS_METRICS]
    assert metrics == pytest.approx([109.2, 5460, 1820, 3640, 200])


@pytest.mark.parametrize(
    ("cost", "threshold", "contacts"), [(5.0, 0.5, 4), (10.0, 0.9, 1), (15.0, None, 0)]
)
def test_higher_contact_cost_reduces_optimal_campaign_size(
    spark, cost, threshold, contacts
):
    (row,) = records(
        curves.best_campaign_threshold(
            scores(spark, SIX_SCORES), campaign=Campaign(contact_cost=cost)
        )
    )
    assert (row["threshold"], row["contacts"]) == (threshold, contacts)


def assert_fit_converged(fit: dict, labels: np.ndarray, values: np.ndarray) -> None:
    """Assert that one more full-batch Newton step is negligible, which means the convex loss is minimized."""
    positives = labels.sum()
    negatives = (1 - labels).sum()
    targets = np.where(
        labels == 1, (positives + 1) / (positives + 2), 1 / (negatives + 2)
    )
    log_odds = fit["slope"] * values + fit["intercept"]
    predicted = np.exp(-np.logaddexp(0, -log_odds))
    design = np.ones((len(values), 1))
    if positives and negatives and np.ptp(values):
        design = np.column_stack([design, (values - values.mean()) / values.std()])
    else:
        assert fit["slope"] == 0
    step = np.linalg.solve(
        (design.T * predicted * (1 - predicted)) @ design,
        design.T @ (targets - predicted),
    )
    assert (fit["positives"], fit["negatives"]) == (positives, negatives)
    assert np.abs(design @ step).max() < 1e-6 * (1 + np.abs(log_odds).max())
    assert fit["log_loss"] == pytest.approx(
        np.mean(np.logaddexp(0, log_odds) - targets * log_odds), abs=1e-8
    )


def test_calibration_converges_on_sample_data(spark, medium_data):
    valid_pdf = (
        read_arrow_table(medium_data, "holdout_scores")
        .to_pandas()
        .query("churned in (0, 1) and 0 <= score <= 1")
    )
    model_groups = valid_pdf.groupby(["run_id", "horizon"])
    fits = records(calibrate_scores(spark, medium_data))
    assert len(fits) == model_groups.ngroups
    for fit in fits:
        group_pdf = model_groups.get_group((fit["run_id"], fit["horizon"]))
        assert_fit_converged(
            fit, group_pdf["churned"].to_numpy(), group_pdf["score"].to_numpy()
        )


def test_calibration_reduces_expected_calibration_error(spark, medium_data):
    before_df, after_df = (
        query(spark, medium_data).selectExpr(
            "sum(scored) AS n", "sum(scored * abs(mean_score - churn_rate)) AS gap"
        )
        for query in (score_reliability, calibrated_reliability)
    )
    assert after_df.first().n == before_df.first().n
    assert after_df.first().gap < before_df.first().gap / 4


def test_null_scores_are_counted_separately_from_top_band(spark):
    df = create_dataframe(
        spark,
        [{"churned": 1, "score": score} for score in (None, 1.0)],
        schema.HOLDOUT_SCORES,
    )
    assert {
        row["score_band"]: row["scored"]
        for row in records(evaluation.score_reliability(df))
    } == {None: 1, 9: 1}


def test_cross_calibration_uses_out_of_fold_fit(spark):
    scores_df = spark.range(400).selectExpr(
        "id", "int(xxhash64(id) < 0) AS churned", "0.5D AS score", "1 AS model"
    )
    calibrated = records(calibration.cross_calibrate(scores_df, ["model"], key="id"))
    assert len(calibrated) == 400
    assert all(abs(row["score"] - row["churned"]) > 0.9 for row in calibrated)


def test_calibration_converges_on_edge_case_scores(spark, as_if_huge):
    rng = np.random.default_rng(2)
    uniform = rng.random(3000)
    labels = (rng.random(3000) < uniform).astype(int)
    runs = [
        (labels, 1 - uniform),
        (labels, 0.5 + uniform * 1e-7),
        (labels, uniform * 1e-12),
        (labels, uniform**40),
        (np.append(labels, 1), np.append(uniform * 1e-3, 1.0)),
        ((uniform > 0.99).astype(int), uniform),
        (labels, np.full(3000, 0.1)),
        (np.ones(5, int), uniform[:5]),
        (np.array([0]), np.array([0.0])),
    ]
    scores_df = scores(spark, *(zip(*run, strict=True) for run in runs))
    fits_df = calibration.fit_calibration(scores_df)
    for fit, run in zip(records(fits_df, "run_id"), runs, strict=True):
        assert_fit_converged(fit, *run)
    calibrated_df = calibration.apply_calibration(
        scores_df.where("run_id = 0"), fits_df
    )
    assert np.mean(column(calibrated_df, "score")) == pytest.approx(
        labels.mean(), abs=1e-3
    )


def test_constant_column_has_null_correlation_and_unit_range_histogram(spark):
    df = create_dataframe(
        spark,
        [{"flat": 0.1, "rising": n} for n in range(50)],
        "flat double, rising long, blank double",
        7,
    )
    matrix = {
        (row["column_x"], row["column_y"]): row
        for row in records(profiling.correlation_matrix(df))
    }
    assert len(matrix) == 9
    assert {pair for pair, row in matrix.items() if row["correlation"] is not None} == {
        ("rising", "rising")
    }
    assert (
        matrix["flat", "rising"]["pair_rows"],
        matrix["blank", "flat"]["pair_rows"],
    ) == (50, 0)
    bins = records(profiling.histograms(df, ["flat", "blank"], bins=2), "bin_no")
    assert [(row["lower_edge"], row["player_count"]) for row in bins] == [
        (-0.4, 0),
        (pytest.approx(0.1), 50),
    ]


def test_top_features_rejects_unknown_horizon(spark):
    with pytest.raises(ValueError, match="unknown horizon '14day'"):
        importance.top_features(
            create_dataframe(spark, [], schema.FEATURE_IMPORTANCES), horizons=["14day"]
        )
