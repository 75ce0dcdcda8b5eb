"""Calibration of class-weighted scores into probabilities using Platt scaling (Platt, 1999).

Newton's method would scan the scores dozens of times. Instead, one scan aggregates each model's scores into a bounded
number of bins (cells) with a count, mean and standard deviation, and the solver runs on those, one task per model.
When the log-odds are nearly constant within a bin, these moments give its loss to about nine decimal places. If a
model's sigmoid is too steep for its bins, its scores are scanned again and rebinned using that sigmoid.
"""

import sys
from collections.abc import Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from holdfast.functions.numbers import clip
from holdfast.operators.evaluation import MODEL_KEYS
from holdfast.operators.lookups import join_lookup, materialize

MAX_SCANS = 30

# Bin sizes, in log-odds. Beyond the saturation point the loss is linear, so bins there can be any width.
_CELLS_PER_UNIT = 1024
_WIDEST_CELL = 1 / 128
_SATURATION_LOG_ODDS = 30
_OUTERMOST_CELL = 40

_FIT_SCHEMA = "positives bigint, negatives bigint, slope double, intercept double, log_loss double, settled boolean"

# Pickle the solver by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _minimize_log_loss(
    design: np.ndarray, targets: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, float]:
    """Minimise the weighted log loss using Newton's method with step halving. ``weights`` must sum to 1."""

    def loss(coefficients: np.ndarray) -> float:
        log_odds = design @ coefficients
        return weights @ (
            targets * np.logaddexp(0, -log_odds)
            + (1 - targets) * np.logaddexp(0, log_odds)
        )

    params = np.zeros(design.shape[1])
    for _ in range(200):
        predicted = np.exp(-np.logaddexp(0, -design @ params))
        hessian = (design.T * weights * predicted * (1 - predicted)) @ design
        step = np.linalg.lstsq(
            hessian, design.T @ (weights * (targets - predicted)), rcond=None
        )[0]
        while loss(params + step) > loss(params) * (1 + 1e-12):
            step /= 2
        params += step
        if np.abs(step).max() <= 1e-10 * (1 + np.abs(params).max()):
            break
    return params, loss(params)


def _fit_cells(bins: pa.Table) -> dict:
    """Fit one model's sigmoid, representing each bin as two scores one standard deviation either side of its mean."""
    churned, counts, mean, stddev, low, high = (
        bins[name].to_numpy()
        for name in ("churned", "rows", "mean", "spread", "low", "high")
    )
    positives = int(counts[churned == 1].sum())
    negatives = int(counts[churned == 0].sum())
    # Smooth the targets away from 0 and 1 so that perfectly separated classes still give a finite slope.
    targets = np.tile(
        np.where(churned == 1, (positives + 1) / (positives + 2), 1 / (negatives + 2)),
        2,
    )
    scores = np.concatenate([mean - stddev, mean + stddev])
    weights = np.tile(counts / counts.sum() / 2, 2)

    if positives and negatives and low.min() < high.max():
        centre = weights @ scores
        scale = high.max() - low.min()
        design = np.column_stack([np.ones_like(scores), (scores - centre) / scale])
        (scaled_intercept, scaled_slope), log_loss = _minimize_log_loss(
            design, targets, weights
        )
        slope = scaled_slope / scale
        intercept = scaled_intercept - scaled_slope / scale * centre
    else:
        (intercept,), log_loss = _minimize_log_loss(
            np.ones((len(scores), 1)), targets, weights
        )
        slope = 0.0

    bounds = slope * np.stack([low, high]) + intercept
    saturated = (bounds.min(axis=0) > _SATURATION_LOG_ODDS) | (
        bounds.max(axis=0) < -_SATURATION_LOG_ODDS
    )
    return {
        "positives": positives,
        "negatives": negatives,
        "slope": slope,
        "intercept": intercept,
        "log_loss": log_loss,
        "settled": bool(np.all(saturated | (np.ptp(bounds, axis=0) <= _WIDEST_CELL))),
    }


def _refit_curves(scores: DataFrame, by: Sequence[str]) -> DataFrame:
    """Bin the scores by log-odds using their current ``slope`` and ``intercept`` columns, then refit each model."""
    log_odds = clip("slope * score + intercept", -_OUTERMOST_CELL, _OUTERMOST_CELL)
    bins = scores.groupBy(
        *by, "churned", F.expr(f"floor({log_odds} * {_CELLS_PER_UNIT}) AS cell")
    ).agg(
        F.expr("count(*) AS rows"),
        F.expr("avg(score) AS mean"),
        F.expr("stddev_pop(score) AS spread"),
        F.expr("min(score) AS low"),
        F.expr("max(score) AS high"),
    )

    def fit_model(model_bins: pa.Table) -> pa.Table:
        keys = {name: model_bins[name].slice(0, 1) for name in by}
        return pa.table(
            keys | {name: [value] for name, value in _fit_cells(model_bins).items()}
        )

    fields = [scores.schema[name] for name in by] + StructType.fromDDL(
        _FIT_SCHEMA
    ).fields
    return materialize(
        bins.groupBy(*by).applyInArrow(fit_model, StructType(fields).toNullable())
    )


def fit_calibration(scores: DataFrame, by: Sequence[str] = MODEL_KEYS) -> DataFrame:
    """Fit a sigmoid per model and return its ``slope``, ``intercept``, class counts and minimised ``log_loss``.

    With one class or one distinct score, the slope is 0 and only the intercept is fitted.
    """
    pending = scores.selectExpr("*", "16D AS slope", "0D AS intercept")
    converged = []
    for _ in range(MAX_SCANS):
        fits = _refit_curves(pending, by)
        converged.append(fits.filter("settled").drop("settled"))
        unconverged = fits.filter("NOT settled")
        if unconverged.isEmpty():
            return reduce(DataFrame.unionByName, converged)
        pending = _with_curves(scores, unconverged, by).filter("slope IS NOT NULL")
    raise RuntimeError(f"calibration did not settle in {MAX_SCANS} scans")


def _with_curves(scores: DataFrame, curves: DataFrame, by: Sequence[str]) -> DataFrame:
    return join_lookup(
        scores, materialize(curves.select(*by, "slope", "intercept")), by
    )


def apply_calibration(
    scores: DataFrame, curves: DataFrame, by: Sequence[str] = MODEL_KEYS
) -> DataFrame:
    """Replace each ``score`` with its calibrated probability, or null if its model has no fitted curve."""
    calibrated = F.expr("1 / (1 + exp(-(slope * score + intercept)))")
    return (
        _with_curves(scores, curves, by)
        .withColumn("score", calibrated)
        .drop("slope", "intercept")
    )


def cross_calibrate(
    scores: DataFrame, by: Sequence[str] = MODEL_KEYS, key: str = "player_id"
) -> DataFrame:
    """Split the scores into two folds by ``key`` and calibrate each with the other fold's curve to avoid leakage."""
    with_fold = scores.withColumn("_half", F.xxhash64(key) < 0)
    fold_keys = [*by, "_half"]
    curves = fit_calibration(with_fold, fold_keys).withColumn("_half", ~F.col("_half"))
    return apply_calibration(with_fold, curves, fold_keys).drop("_half")
