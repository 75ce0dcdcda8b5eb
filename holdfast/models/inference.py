"""Vectorized inference for fitted MLlib trees on Arrow batches.

``GBTClassificationModel.transform`` traverses every tree for one row at a time, so with hundreds of trees nearly
every step is a CPU cache miss. Evaluating a whole batch one tree at a time, using bitmasks with one bit per row,
gives the same probabilities many times faster.
"""

import sys
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from holdfast.sources.files import join_path

# Trees up to this depth use a lookup table indexed by path. Deeper trees find their leaves by binary search.
_LOOKUP_TABLE_DEPTH = 10

# Each tree costs about fifty NumPy calls regardless of batch size, so batches are coalesced to at least this many rows.
_INFERENCE_BATCH_ROWS = 30_000

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class _Tree(NamedTuple):
    """A decision tree whose paths are encoded as integers with one bit per level, set for a right branch.

    Each level holds the indices of its internal nodes (among the previous level's left, then right, children) and of
    their split conditions. ``log_odds`` aligns with the sorted leaf ``paths``, or is indexed by path if that is None.
    """

    levels: list[tuple[np.ndarray, np.ndarray]]
    paths: np.ndarray | None
    log_odds: np.ndarray

    def descend(self, split_masks: np.ndarray, num_rows: int) -> np.ndarray:
        """Return each row's leaf log-odds, given one bit per split condition and row."""
        node_masks = np.packbits(np.ones((1, num_rows), bool), axis=1)
        paths = np.zeros(num_rows, np.min_scalar_type(2 ** len(self.levels) - 1))
        for level, (internal_nodes, split_ids) in enumerate(self.levels):
            node_masks = node_masks.take(internal_nodes, axis=0)
            right_masks = node_masks & split_masks.take(split_ids, axis=0)
            paths += np.unpackbits(
                np.bitwise_or.reduce(right_masks), count=num_rows
            ) * paths.dtype.type(2**level)
            node_masks = np.concatenate([node_masks ^ right_masks, right_masks])
        return self.log_odds.take(
            paths if self.paths is None else np.searchsorted(self.paths, paths)
        )


class BatchTrees:
    """A tree ensemble over numeric features, stored as per-level split conditions and leaf log-odds."""

    def __init__(self, nodes: pa.Table, tree_weights: Sequence[float]):
        """Build the ensemble from the node table returned by ``read_nodes``."""
        tree_ids, _, prediction, left, right, feature, threshold = (
            column.to_numpy() for column in nodes.columns
        )
        splits, split_ids = np.unique(
            np.stack([feature, threshold], axis=1), axis=0, return_inverse=True
        )
        self._subjects = splits[:, 0].astype(int)
        self._trees = []
        self._thresholds = {
            index: splits[self._subjects == index, 1:]
            for index in np.unique(self._subjects)
        }
        for root, weight in zip(
            np.unique(tree_ids, return_index=True)[1], tree_weights, strict=True
        ):
            levels, leaves, frontier, paths = [], {}, np.array([root]), np.array([0])
            while len(frontier):
                is_internal = left[frontier] >= 0
                # MLlib's margin is half the log-odds.
                leaves |= dict(
                    zip(
                        paths[~is_internal],
                        2 * weight * prediction[frontier[~is_internal]],
                        strict=True,
                    )
                )
                frontier = frontier[is_internal]
                paths = paths[is_internal]
                paths = np.concatenate([paths, paths + 2 ** len(levels)])
                levels.append((np.flatnonzero(is_internal), split_ids[frontier]))
                frontier = root + np.concatenate([left[frontier], right[frontier]])
            depth = len(levels) - 1
            path_keys = (
                sorted(leaves) if depth > _LOOKUP_TABLE_DEPTH else range(2**depth)
            )
            log_odds = np.array([leaves.get(path, 0.0) for path in path_keys])
            self._trees.append(
                _Tree(
                    levels[:depth],
                    np.array(path_keys) if depth > _LOOKUP_TABLE_DEPTH else None,
                    log_odds,
                )
            )

    def _answers(self, batch: pa.ListArray) -> np.ndarray:
        columns = batch.flatten().to_numpy().reshape(len(batch), -1).T.copy()
        comparisons = (
            columns[feature] > thresholds
            for feature, thresholds in self._thresholds.items()
        )
        return np.concatenate(
            [np.packbits(is_above, axis=1) for is_above in comparisons]
        )

    def log_odds_by_tree(self, batch: pa.ListArray) -> Iterator[np.ndarray]:
        """Yield each tree's contribution to the log-odds of every row. Each row is a list of non-null features."""
        split_masks = self._answers(batch)
        for tree in self._trees:
            yield tree.descend(split_masks, len(batch))

    def log_odds_by_swap(
        self, batch: pa.ListArray, permuted_batch: pa.ListArray
    ) -> Iterator[np.ndarray]:
        """Yield the baseline log-odds, then the log-odds with each feature in turn taken from ``permuted_batch``.

        Split conditions are evaluated once per batch, and only trees that use the swapped feature are traversed again.
        """
        baseline_masks = self._answers(batch)
        permuted_masks = self._answers(permuted_batch)
        contributions = [
            tree.descend(baseline_masks, len(batch)) for tree in self._trees
        ]
        yield sum(contributions)
        split_features = self._subjects
        used_features = [
            {feature for _, ids in tree.levels for feature in split_features[ids]}
            for tree in self._trees
        ]
        for feature in range(len(batch[0])):
            split_masks = baseline_masks.copy()
            split_masks[split_features == feature] = permuted_masks[
                split_features == feature
            ]
            yield sum(
                (
                    tree.descend(split_masks, len(batch))
                    if feature in features
                    else contribution
                )
                for tree, features, contribution in zip(
                    self._trees, used_features, contributions, strict=True
                )
            )


def _probability_lists(log_odds: Iterator[np.ndarray]) -> pa.ListArray:
    """Apply the sigmoid to each log-odds array and return one list of probabilities per row."""
    scores = np.stack([np.exp(-np.logaddexp(0, -x)) for x in log_odds], axis=1)
    return pa.ListArray.from_arrays(
        np.arange(0, scores.size + 1, scores.shape[1]), scores.ravel()
    )


def _coalesce_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Concatenate batches in order until each has at least ``_INFERENCE_BATCH_ROWS`` rows. The last may be smaller."""
    buffer, num_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        num_rows += len(batch)
        if num_rows >= _INFERENCE_BATCH_ROWS:
            yield pa.concat_arrays(buffer)
            buffer, num_rows = [], 0
    if num_rows:
        yield pa.concat_arrays(buffer)


def read_nodes(spark: SparkSession, classifier_path: str) -> pa.Table:
    """Read a saved tree ensemble's nodes from Parquet, sorted by tree and id. A leaf's child ids are -1."""
    nodes = spark.read.parquet(join_path(classifier_path, "data")).selectExpr(
        "treeID AS tree",
        *(
            f"nodeData.{name}"
            for name in ("id", "prediction", "leftChild", "rightChild")
        ),
        "greatest(nodeData.split.featureIndex, 0) AS feature",
        "coalesce(get(nodeData.split.leftCategoriesOrThreshold, 0), 0D) AS threshold",
    )
    return nodes.toArrow().sort_by([("tree", "ascending"), ("id", "ascending")])


def churn_probabilities(ensembles: Sequence[BatchTrees], features_col: str) -> Column:
    """Return an array of unrounded churn probabilities, one per model, from an ordered feature array column."""

    @F.arrow_udf("array<double>")
    def probabilities(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in _coalesce_batches(batches):
            yield _probability_lists(
                sum(trees.log_odds_by_tree(batch)) for trees in ensembles
            )

    return probabilities(features_col)


def churn_probability(trees: BatchTrees, features_col: str) -> Column:
    """Return one model's unrounded churn probability from an ordered feature array column."""
    return churn_probabilities([trees], features_col)[0]


def permuted_probabilities(
    trees: BatchTrees, features_col: str, permuted_col: str
) -> Column:
    """Return an array of the baseline ``churn_probability``, then one per feature swapped in from ``permuted_col``."""

    @F.arrow_udf("array<double>")
    def probabilities(batch: pa.Array, permuted_batch: pa.Array) -> pa.Array:
        return _probability_lists(trees.log_odds_by_swap(batch, permuted_batch))

    return probabilities(features_col, permuted_col)
