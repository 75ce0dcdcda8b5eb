"""Gradient-boosted trees with logistic loss and balanced class weights."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.functions.literals import column_array
from holdfast.operators.preparation import ClassCounts, class_counts, class_weight
from holdfast.schema import LABELS, check_horizon
from holdfast.session import cache_capacity
from holdfast.sources.workspace import checkpoint

FEATURES = "features"
WEIGHT = "weight"

# Maximum tree depth supported by MLlib.
MAX_DEPTH = 30

# Keep some parallelism even for small training sets.
_MIN_PARTITIONS = 4

# Bytes cached by MLlib during a fit: a bin index per feature, plus each row's label, sample count and last predictions.
_CACHED_INPUT_BYTES, _CACHED_ROW_BYTES = 4, 250


@dataclass(frozen=True)
class BoostingSettings:
    """Hyperparameters for one classifier."""

    trees: int = 200
    max_depth: int = 6
    learning_rate: float = 0.1
    row_sampling: float = 0.8
    feature_sampling: float = 0.8
    # Targets a minimum Hessian sum of 3 per leaf; an unweighted row contributes at most 0.25.
    min_leaf_rows: int = 12
    # Approximate minimum reduction in total weighted deviance required for a split.
    min_split_gain: float = 0.1
    # Split candidates are quantiles. MLlib's default of 32 bins would miss a threshold as rare as 30 idle days.
    max_bins: int = 256
    seed: int = 42
    # MLlib samples rows per partition, so this affects the fitted model. The default is about 100 MB of vectors.
    rows_per_partition: int = 250_000

    def __post_init__(self):
        if not 1 <= self.max_depth <= MAX_DEPTH:
            raise ValueError(
                f"the depth must lie from 1 to {MAX_DEPTH}, not {self.max_depth}"
            )


STANDARD_SETTINGS = BoostingSettings()


def require_both_classes(counts: dict[str, ClassCounts]) -> None:
    """Raise ``ValueError`` unless every horizon has both churned and active training rows."""
    for horizon, (active, churned) in counts.items():
        if not active or not churned:
            raise ValueError(
                f"cannot train the {horizon} model on one class: {churned} churned and {active} active training rows"
            )


def with_feature_vector(df: DataFrame, inputs: Sequence[str]) -> DataFrame:
    """Assemble the input columns, in order, into an MLlib feature vector column."""
    return df.withColumn(FEATURES, array_to_vector(F.expr(column_array(inputs))))


def _min_info_gain(min_split_gain: float, counts: ClassCounts) -> float:
    """Convert a reduction in total deviance to MLlib's gain, the reduction in variance of four times the residual.

    At probability 0.5, a split with gain g reduces the deviance by g / 4 per unit of weight. The conversion uses the
    total training weight, so the threshold is exact for the root split and less strict for deeper splits.
    """
    return 4 * min_split_gain / (2 * counts.active)


def max_concurrent_fits(spark: SparkSession, rows: int, inputs: Sequence[str]) -> int:
    """Return how many fits of this size can be cached in executor memory at once, with a minimum of one.

    Each fit caches its own copy of the rows and scans it for every level of every tree. Too many concurrent fits
    spill those copies to disk, which costs more than the concurrency saves.
    """
    bytes_per_fit = max(1, rows) * (
        _CACHED_ROW_BYTES + _CACHED_INPUT_BYTES * len(inputs)
    )
    return max(1, cache_capacity(spark) // bytes_per_fit)


class TrainingSet:
    """Labelled feature vectors, prepared once and reused across fits.

    MLlib samples rows by position, so they are partitioned and sorted by ``player_id``, then checkpointed. This makes
    a fit independent of input order and cluster layout, and lets a lost executor's partitions be recovered
    unchanged.
    """

    def __init__(
        self,
        df: DataFrame,
        inputs: Sequence[str],
        horizons: Sequence[str],
        rows_per_partition: int,
    ):
        self.counts = class_counts(df, [check_horizon(horizon) for horizon in horizons])
        require_both_classes(self.counts)
        self.rows = sum(self.counts[horizons[0]])
        num_partitions = max(_MIN_PARTITIONS, math.ceil(self.rows / rows_per_partition))
        partitioned = df.repartition(num_partitions, "player_id").sortWithinPartitions(
            "player_id"
        )
        self._vectors = checkpoint(
            with_feature_vector(partitioned, inputs).select(
                FEATURES, *(LABELS[h] for h in horizons)
            )
        )

    def fit(self, horizon: str, settings: BoostingSettings) -> GBTClassificationModel:
        """Fit the classifier for one horizon."""
        weight = class_weight(horizon, self.counts[horizon].positive_weight)
        estimator = GBTClassifier(
            featuresCol=FEATURES,
            labelCol=LABELS[horizon],
            weightCol=WEIGHT,
            lossType="logistic",
            maxIter=settings.trees,
            maxDepth=settings.max_depth,
            stepSize=settings.learning_rate,
            subsamplingRate=settings.row_sampling,
            featureSubsetStrategy=str(float(settings.feature_sampling)),
            minInstancesPerNode=settings.min_leaf_rows,
            minInfoGain=_min_info_gain(settings.min_split_gain, self.counts[horizon]),
            maxBins=settings.max_bins,
            seed=settings.seed,
        )
        return estimator.fit(
            self._vectors.selectExpr(FEATURES, LABELS[horizon], f"{weight} AS {WEIGHT}")
        )
