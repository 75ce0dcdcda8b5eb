"""Helpers for ragged arrays (flat values plus row offsets), used for vectorized processing of texts and lists."""

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to start offsets, followed by the end offset of the last row."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_start_mask(*keys: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal keys."""
    is_start = np.zeros(len(keys[0]), bool)
    is_start[:1] = True
    for key in keys:
        is_start[1:] |= key[1:] != key[:-1]
    return is_start


def iter_chunk_ranges(
    offsets: np.ndarray, chunk_size: int
) -> Iterator[tuple[int, int]]:
    """Iterate over ``(start, end)`` row ranges of about ``chunk_size`` elements, never splitting a row."""
    chunk_starts = np.flatnonzero(run_start_mask(offsets[:-1] // chunk_size))
    return itertools.pairwise([*chunk_starts.tolist(), len(offsets) - 1])


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a 64-bit bijection in which every input bit affects every output bit."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def merge_spans(
    ids: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent spans per id and return them sorted. Positions must be below 2**31."""
    order = np.lexsort((starts, ids))
    ids = ids[order]
    starts = starts[order]
    ends = ends[order]
    id_offsets = np.cumsum(run_start_mask(ids)) << 32
    prev_max_ends = np.concatenate([[0], np.maximum.accumulate(ends + id_offsets)])[:-1]
    first_indices = np.flatnonzero(starts + id_offsets > prev_max_ends)
    return (
        ids[first_indices],
        starts[first_indices],
        np.maximum.reduceat(ends, first_indices),
    )


def local_connected_components(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted nodes of an edge list and the smallest node in each one's connected component."""
    nodes, edges = np.unique(np.concatenate([left, right]), return_inverse=True)
    parents = np.arange(len(nodes))
    edges = edges.reshape(2, -1)
    while edges.size:
        np.minimum.at(parents, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(grandparents := parents[parents], parents):
            parents = grandparents
        edges = parents[edges]
        edges = edges[:, edges[0] != edges[1]]
    return nodes, nodes[parents]


def get_string_buffers(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes (zero-copy) and offsets of an Arrow string array, which must not contain nulls."""
    strings = strings.cast(pa.binary())
    if not len(strings):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(
        offsets, np.int32, len(strings) + 1, 4 * strings.offset
    ).astype(np.int64)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray | None = None) -> pa.Array:
    """Build an Arrow binary array from each row's bytes. Without ``offsets``, ``values`` is treated as a matrix."""
    values = np.ascontiguousarray(values)
    if offsets is None:
        offsets = np.arange(len(values) + 1) * int(np.prod(values.shape[1:]))
    byte_offsets = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    data = pa.py_buffer(values.reshape(-1).view(np.uint8))
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, byte_offsets, data]
    )


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and row offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_struct_list_array(
    offsets: np.ndarray, **fields: np.ndarray | pa.Array
) -> pa.ListArray:
    """Build an Arrow list-of-structs array from row offsets and flat field arrays."""
    return to_list_array(pa.record_batch(fields).to_struct_array(), offsets)


def factorize_rows(matrix: np.ndarray) -> np.ndarray:
    """Encode matrix rows as integer codes in order of first appearance. Rows are compared in full, not by hash."""
    return to_binary_array(matrix).dictionary_encode().indices.to_numpy()
