"""SetSketch (Ertl, 2021): a sketch that supports merging like HyperLogLog and similarity estimation like MinHash.

Each element is hashed to an exponentially distributed value per register. Each register stores the minimum, quantized
to levels spaced by powers of ``BASE``.
"""

import numpy as np

from holdfast.llm.arrays import splitmix64

# The paper's parameters for 16-bit registers.
BASE, RATE, TOP_LEVEL = 1.001, 20.0, 2**16 - 1

# A pair is pruned only if the likelihood ratio between the estimate and the threshold exceeds e**14. The false
# negative rate is below one in a million for pairs that meet the threshold.
LOG_LIKELIHOOD_MARGIN = 14.0


def build_sketches(
    hashes: np.ndarray, offsets: np.ndarray, n_registers: int
) -> np.ndarray:
    """Return one row of registers per set of 64-bit hashes. Empty sets get all-zero registers."""
    non_empty = np.flatnonzero(np.diff(offsets))
    elements = hashes.astype(np.uint32) | 1
    set_starts = offsets[non_empty]
    minima = np.empty((n_registers, len(non_empty)), np.uint32)
    draws = np.empty_like(elements)
    # The level decreases monotonically with the uniform draw, so only each set's minimum draw needs converting.
    for row, multiplier in zip(
        minima,
        splitmix64(np.arange(1, n_registers + 1, dtype=np.uint64)).astype(np.uint32)
        | 1,
    ):
        np.minimum.reduceat(
            np.multiply(elements, multiplier, out=draws), set_starts, out=row
        )
    exponential = -np.log1p(minima.T / -(2.0**32)) / RATE
    sketches = np.zeros((len(offsets) - 1, n_registers), np.uint16)
    sketches[non_empty] = np.clip(
        np.floor(1 - np.log(exponential) / np.log(BASE)), 0, TOP_LEVEL
    )
    return sketches


def merge(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Return the sketch of the union of two sets."""
    return np.maximum(first, second)


class JointLikelihood:
    """Likelihood model for the Jaccard similarity of pairs of sketches with known set cardinalities."""

    def __init__(
        self,
        first: np.ndarray,
        second: np.ndarray,
        first_size: np.ndarray,
        second_size: np.ndarray,
    ):
        n_greater = (first > second).sum(axis=1)
        n_less = (first < second).sum(axis=1)
        self._counts = np.stack(
            [n_greater, n_less, first.shape[1] - n_greater - n_less]
        )
        self._shares = np.stack([first_size, second_size]) / (first_size + second_size)

    def at(self, similarity: np.ndarray | float) -> np.ndarray:
        """Return the log-likelihood of the counts of greater, smaller and equal registers at ``similarity``."""
        exclusive = self._shares - self._shares[::-1] * similarity
        mismatch_probs = -np.log1p(-exclusive * (BASE - 1) / BASE) / np.log(BASE)
        probs = np.vstack([mismatch_probs, 1 - mismatch_probs.sum(axis=0)])
        return (self._counts * np.log(np.maximum(probs, 1e-300))).sum(axis=0)

    def estimate(self) -> np.ndarray:
        """Return the maximum-likelihood similarity to about 1e-4 by bisecting the concave log-likelihood's slope."""
        width = self._shares.min(axis=0) / self._shares.max(axis=0)
        low = np.zeros_like(width)
        for _ in range(13):
            width = width / 2
            low = np.where(
                self.at(low + width * 1.001) > self.at(low + width), low + width, low
            )
        return low + width / 2

    def may_reach(self, threshold: float) -> np.ndarray:
        """Return a mask of the pairs for which a similarity of at least ``threshold`` cannot be ruled out."""
        estimate = self.estimate()
        return (estimate >= threshold) | (
            self.at(estimate) - self.at(threshold) <= LOG_LIKELIHOOD_MARGIN
        )
