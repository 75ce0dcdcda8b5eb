"""Minimizer sampling of the suffixes a sparse suffix array needs to find every duplicate of a given length.

A *window* is a substring of that length. Its *minimizer* is the suffix with the lowest prefix hash among those whose
first ``depth`` bytes fall inside the window. The minimizer depends only on the window's contents, so identical windows
select suffixes with equal prefixes, which are adjacent in the array. Consecutive windows usually share a minimizer, and
the text they cover is its *span*.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from holdfast.llm.arrays import (
    to_binary_array,
    get_string_buffers,
    merge_spans,
    lengths_to_offsets,
    concat_ranges,
    factorize_rows,
    run_start_mask,
)

PIECE_BYTES = 2**18
REMEMBERED_PREFIXES = 2**19

# ``is_first``: the suffix represents its prefix in the array. ``is_shared``: another suffix is known to share the prefix.
# A row with a null prefix is a span already known to duplicate earlier text.
SUFFIX_SCHEMA = "prefix binary, doc_id long, start long, end long, is_first boolean, is_shared boolean"

_MULTIPLIER = np.uint32(0x9E3779B1)


def prefix_depth(length: int) -> int:
    """Return the sort key length in bytes. A longer key would mean fewer false positives but a denser sample."""
    return max(1, length // 3)


def _doubling_steps(width: int) -> Iterator[int]:
    covered = 1
    while covered < width:
        yield min(covered, width - covered)
        covered *= 2


def _select_minimizers(data: np.ndarray, length: int) -> np.ndarray:
    """Return the start position of each window's minimizer. Ties go to the leftmost position."""
    hashes = data * _MULTIPLIER
    for step in _doubling_steps(prefix_depth(length)):
        hashes = (
            (hashes[:-step] >> 15) + hashes[:-step] * np.uint32(31) + hashes[step:]
        ) * _MULTIPLIER
    min_keys = hashes.astype(np.uint64) << 32 | np.arange(len(hashes), dtype=np.uint64)
    for step in _doubling_steps(length - prefix_depth(length) + 1):
        min_keys = np.minimum(min_keys[:-step], min_keys[step:])
    return min_keys.astype(np.int32)


class Windows:
    """All windows in a set of spans, flagged if they are byte-for-byte duplicates of an earlier window in the set."""

    def __init__(
        self,
        data: np.ndarray,
        data_offsets: np.ndarray,
        spans: pa.RecordBatch,
        length: int,
    ):
        """Expand ``spans`` (``doc_id``, ``start``, ``end``), whose bytes begin at ``data_offsets`` in ``data``."""
        doc_ids, starts, ends = (
            spans[name].to_numpy() for name in ("doc_id", "start", "end")
        )
        counts = ends - starts - length + 1
        self.offsets = lengths_to_offsets(counts)
        self.doc_ids = doc_ids.repeat(counts)
        self.starts = concat_ranges(starts, counts)
        self.contents = sliding_window_view(data, length)[
            concat_ranges(data_offsets, counts)
        ]
        codes = factorize_rows(self.contents)
        sort_keys = (
            np.unique(doc_ids, return_inverse=True)[1].repeat(counts) << 32
            | self.starts
        )
        min_keys = np.full(len(codes), np.iinfo(np.int64).max)
        np.minimum.at(min_keys, codes, sort_keys)
        self.is_repeat = sort_keys > min_keys[codes]


class _RecentPrefixCache:
    """Per-task cache that limits how often a frequent prefix is emitted to the suffix array.

    Two occurrences are enough to detect a shared prefix. Eviction only causes a prefix to be emitted again.
    """

    def __init__(self, depth: int):
        self._weights = np.random.default_rng(0).integers(0, 2**32, depth, np.uint32)
        self._prefixes = np.zeros(REMEMBERED_PREFIXES, f"S{depth}")
        self._times = np.zeros(REMEMBERED_PREFIXES, np.uint8)

    def are_due(self, prefixes: np.ndarray) -> np.ndarray:
        """Given distinct prefixes, return a mask of those emitted fewer than twice and record them as emitted."""
        slots = prefixes @ self._weights % len(self._times)
        keys = prefixes.view(self._prefixes.dtype).ravel()
        emit_counts = self._times[slots] * (self._prefixes[slots] == keys)
        slots, first_indices = np.unique(slots, return_index=True)
        self._prefixes[slots], self._times[slots] = keys[first_indices], np.minimum(
            emit_counts[first_indices] + 1, 2
        )
        return emit_counts < 2


def _sample_chunk(
    data: np.ndarray,
    doc_offsets: np.ndarray,
    doc_ids: np.ndarray,
    length: int,
    prefix_cache: _RecentPrefixCache,
) -> Iterator[pa.RecordBatch]:
    """Sample a chunk's suffixes, resolving duplicates within the chunk so that periodic text yields few rows."""
    minimizers = _select_minimizers(data, length)
    cross_doc_ranges = np.clip(
        [doc_offsets - length + 1, doc_offsets], 0, len(minimizers)
    )
    minimizers[
        concat_ranges(cross_doc_ranges[0], cross_doc_ranges[1] - cross_doc_ranges[0])
    ] = -1
    run_offsets = np.append(np.flatnonzero(run_start_mask(minimizers)), len(minimizers))
    is_within_doc = minimizers[run_offsets[:-1]] >= 0
    starts = run_offsets[:-1][is_within_doc]
    ends = run_offsets[1:][is_within_doc] + length - 1
    doc_idx = np.searchsorted(doc_offsets, starts, "right") - 1
    columns = {
        "doc_id": doc_ids[doc_idx],
        "start": starts - doc_offsets[doc_idx],
        "end": ends - doc_offsets[doc_idx],
    }
    prefixes = sliding_window_view(data, prefix_depth(length))[minimizers[starts]]
    codes = factorize_rows(prefixes)

    candidates = np.flatnonzero(np.bincount(codes)[codes] > 1)
    windows = Windows(
        data, starts[candidates], pa.record_batch(columns).take(candidates), length
    )
    is_duplicate = np.zeros(len(codes), bool)
    is_duplicate[candidates] = np.logical_and.reduceat(
        windows.is_repeat, windows.offsets[:-1]
    )
    duplicates = dict(
        zip(
            columns, merge_spans(*(values[is_duplicate] for values in columns.values()))
        )
    )
    all_true = np.ones(len(duplicates["doc_id"]), bool)
    yield pa.record_batch(
        {
            "prefix": pa.nulls(len(all_true), pa.binary()),
            **duplicates,
            "is_first": ~all_true,
            "is_shared": all_true,
        }
    )

    remaining = pa.record_batch(
        {"prefix": to_binary_array(prefixes), **columns}
    ).filter(~is_duplicate)
    codes = codes[~is_duplicate]
    is_first = np.zeros(len(remaining), bool)
    first_indices = np.unique(codes, return_index=True)[1]
    is_first[first_indices] = prefix_cache.are_due(
        prefixes[~is_duplicate][first_indices]
    )
    is_shared = ~is_first | (np.bincount(codes)[codes] > 1)
    yield remaining.append_column("is_first", pa.array(is_first)).append_column(
        "is_shared", pa.array(is_shared)
    )


def sample_suffixes(
    length: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield ``SUFFIX_SCHEMA`` rows whose spans cover each window in a partition once. Long texts are chunked."""
    prefix_cache = _RecentPrefixCache(prefix_depth(length))
    for batch in batches:
        data, doc_offsets = get_string_buffers(batch["text"])
        doc_ids = batch["doc_id"].to_numpy()
        for start in range(0, len(data) - length + 1, PIECE_BYTES):
            chunk = data[start : start + PIECE_BYTES + length - 1]
            first, end = np.searchsorted(
                doc_offsets, [start, start + len(chunk)], "right"
            ) - [1, 0]
            yield from _sample_chunk(
                chunk,
                doc_offsets[first:end] - start,
                doc_ids[first:end],
                length,
                prefix_cache,
            )
