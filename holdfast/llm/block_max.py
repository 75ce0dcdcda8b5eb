"""Exact nearest-neighbour search over sparse unit vectors with a block-max inverted index (Ding and Suel, 2011)."""

from typing import NamedTuple

import numpy as np

from holdfast.llm.arrays import (
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
)

BLOCK_EXAMPLES = 128
_QUERIES_AT_ONCE = 1_024

# Pack the cosine similarity (12 decimal places) and example index into one integer, so ties go to the lower index.
_COSINE_UNITS, _NUMBER_BITS = 2.0**40, 22
MOST_EXAMPLES = 2**_NUMBER_BITS - 1


class SparseRows(NamedTuple):
    """Sparse matrix in CSR format. Row ``i`` is the slice ``offsets[i]:offsets[i + 1]`` of ``terms`` and ``values``."""

    terms: np.ndarray
    values: np.ndarray
    offsets: np.ndarray

    @property
    def height(self) -> int:
        return len(self.offsets) - 1

    def take(self, row_indices: np.ndarray) -> "SparseRows":
        lengths = np.diff(self.offsets)[row_indices]
        entries = concat_ranges(self.offsets[row_indices], lengths)
        return SparseRows(
            self.terms[entries], self.values[entries], lengths_to_offsets(lengths)
        )

    def in_parts(self, max_rows: int) -> list["SparseRows"]:
        return [
            self.take(np.arange(i, min(i + max_rows, self.height)))
            for i in range(0, self.height, max_rows)
        ]

    def dense(self, num_columns: int) -> np.ndarray:
        matrix = np.zeros((self.height, num_columns))
        matrix[offsets_to_row_indices(self.offsets), self.terms] = self.values
        return matrix


class BlockMaxIndex:
    """Inverted index that splits postings into blocks of consecutive examples and stores each block's max term weights.

    The maxima give an upper bound on cosine similarity within a block, so a query skips blocks that cannot improve its
    current top k. Weights must be non-negative. The bounds are tightest when similar examples are adjacent.
    """

    def __init__(self, examples: SparseRows, vocabulary_size: int):
        self._size, self._postings = examples.height, []
        blocks = examples.in_parts(BLOCK_EXAMPLES)
        self._maxima = np.zeros((vocabulary_size, len(blocks)))
        for block_id, block in enumerate(blocks):
            terms = np.unique(block.terms)
            weights = block.dense(vocabulary_size).T[terms]
            self._postings.append(
                (terms, block_id * BLOCK_EXAMPLES + np.arange(block.height), weights)
            )
            self._maxima[terms, block_id] = weights.max(axis=1)

    def _search(self, queries: np.ndarray, count: int) -> np.ndarray:
        upper_bounds = queries @ self._maxima
        top_k = np.full((len(queries), count), -1)
        seed_blocks = upper_bounds.argmax(axis=1)

        def score_block(block_id: int, query_mask: np.ndarray) -> None:
            if len(query_indices := np.flatnonzero(query_mask)):
                terms, example_indices, weights = self._postings[block_id]
                cosines = np.rint(
                    queries[np.ix_(query_indices, terms)] @ weights * _COSINE_UNITS
                ).astype(np.int64)
                candidates = np.hstack(
                    [
                        top_k[query_indices],
                        cosines << _NUMBER_BITS | MOST_EXAMPLES - example_indices,
                    ]
                )
                top_k[query_indices] = np.partition(candidates, -count, axis=1)[
                    :, -count:
                ]

        for block_id in np.unique(seed_blocks):
            score_block(block_id, seed_blocks == block_id)
        for block_id, upper_bound in enumerate(upper_bounds.T * _COSINE_UNITS + 1):
            score_block(
                block_id,
                (seed_blocks != block_id)
                & (upper_bound >= top_k[:, 0] >> _NUMBER_BITS),
            )
        return np.sort(top_k, axis=1)[:, ::-1]

    def nearest(self, queries: SparseRows, count: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and cosine similarities of up to ``count`` nearest examples per query, nearest first."""
        batches = (
            batch.dense(len(self._maxima))
            for batch in queries.in_parts(_QUERIES_AT_ONCE)
        )
        top_k = np.vstack(
            [self._search(batch, min(count, self._size)) for batch in batches]
        )
        return (
            MOST_EXAMPLES - (top_k & MOST_EXAMPLES),
            (top_k >> _NUMBER_BITS) / _COSINE_UNITS,
        )
