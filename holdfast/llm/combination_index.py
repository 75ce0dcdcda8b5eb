"""Inverted index for finding which token combinations are subsets of each token set."""

import itertools
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from holdfast.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    iter_chunk_ranges,
    concat_ranges,
)

CHECKS_AT_ONCE = 2**18

Combinations = Sequence[Sequence[str | int]]


class CombinationIndex:
    """Indexes each combination by its first token only. Put the rarest token first to reduce candidate checks."""

    def __init__(self, combinations: Combinations):
        tokens = list(itertools.chain.from_iterable(combinations))
        codes = {token: code for code, token in enumerate(dict.fromkeys(tokens))}
        self._vocabulary = pa.array(list(codes))
        self._members = np.array([codes[token] for token in tokens], np.int64)
        self._offsets = lengths_to_offsets(
            [len(combination) for combination in combinations]
        )
        first_codes = self._members[self._offsets[:-1]]
        self._postings = np.argsort(first_codes)
        self._posting_offsets = lengths_to_offsets(
            np.bincount(first_codes, minlength=len(codes))
        )

    def lookup(self, token_sets: pa.ListArray) -> pa.ListArray:
        """Return the sorted indices of the combinations contained in each list of distinct tokens."""
        codes = pc.index_in(
            token_sets.flatten(), self._vocabulary.cast(token_sets.type.value_type)
        )
        rows = pc.list_parent_indices(token_sets).filter(codes.is_valid()).to_numpy()
        codes = codes.drop_null().to_numpy()
        present_keys = np.sort(rows << 32 | codes)
        matches = [rows[:0]]
        starts = self._posting_offsets[codes]
        counts = np.diff(self._posting_offsets)[codes]
        for chunk in itertools.starmap(
            slice, iter_chunk_ranges(lengths_to_offsets(counts), CHECKS_AT_ONCE)
        ):
            candidates = self._postings[concat_ranges(starts[chunk], counts[chunk])]
            candidate_rows = rows[chunk].repeat(counts[chunk])
            sizes = self._offsets[candidates + 1] - self._offsets[candidates]
            required_keys = (
                candidate_rows.repeat(sizes) << 32
                | self._members[concat_ranges(self._offsets[candidates], sizes)]
            )
            is_present = (
                present_keys.take(
                    np.searchsorted(present_keys, required_keys), mode="clip"
                )
                == required_keys
            )
            matches.append(
                (candidate_rows << 32 | candidates)[
                    np.logical_and.reduceat(is_present, lengths_to_offsets(sizes)[:-1])
                ]
            )
        matches = np.sort(np.concatenate(matches))
        return to_list_array(
            matches.astype(np.int32),
            np.searchsorted(matches >> 32, np.arange(len(token_sets) + 1)),
        )


def find_combinations(tokens: Column | str, combinations: Combinations) -> Column:
    """Apply ``CombinationIndex.lookup`` to an array column. The index is serialized with the UDF to avoid a shuffle."""
    index = CombinationIndex(combinations)

    @F.arrow_udf("array<int>")
    def lookup(token_sets: pa.Array) -> pa.Array:
        return index.lookup(token_sets)

    return lookup(tokens)
