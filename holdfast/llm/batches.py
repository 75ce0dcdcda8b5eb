"""Helpers for processing rows in Python as size-bounded Arrow batches."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from holdfast.llm.arrays import lengths_to_offsets, iter_chunk_ranges, run_start_mask

CHUNK_BYTES = 2**21
_ROW_BYTES = 64

Batches = Iterable[pa.RecordBatch]


def select_text_bytes(docs: DataFrame, *extra_columns: str) -> DataFrame:
    """Select ``doc_id``, ``text`` as UTF-8 bytes (empty if null) and any extra columns, dropping null ids."""
    columns = (
        "bigint(doc_id) AS doc_id",
        "coalesce(binary(text), X'') AS text",
        *extra_columns,
    )
    return docs.filter("doc_id IS NOT NULL").selectExpr(*columns)


def text_offsets(batch: pa.RecordBatch) -> np.ndarray:
    """Return cumulative row sizes in bytes, counting ``text`` plus a fixed per-row overhead."""
    return lengths_to_offsets(pc.binary_length(batch["text"]).to_numpy() + _ROW_BYTES)


def iter_text_chunks(
    batches: Batches, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield chunks with about ``chunk_bytes`` of ``text`` each, never splitting a row."""
    for batch in batches:
        for start, end in iter_chunk_ranges(text_offsets(batch), chunk_bytes):
            yield batch[start:end]


def map_texts(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply ``func`` to each chunk of texts without a shuffle."""
    return df.mapInArrow(
        lambda batches: map(func, iter_text_chunks(batches, chunk_bytes)), schema
    )


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
    chunk_size: int = CHUNK_BYTES,
    sizes: Callable[[pa.RecordBatch], np.ndarray] = text_offsets,
    order: Sequence[str] = (),
) -> DataFrame:
    """Apply ``func`` to chunks of complete groups, sorted by the integer ``keys`` and then by ``order``.

    Use this for many small groups, where one Python call per group is too expensive. The caller must bound the group
    size. ``sizes`` returns cumulative row sizes in the same unit as ``chunk_size``.
    """

    def process_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        pending = []
        for batch in batches:
            batch = pa.concat_batches([*pending, batch])
            group_starts = np.flatnonzero(
                run_start_mask(*(batch[key].to_numpy() for key in keys))
            )
            pending = [batch[group_starts[-1] :]]
            for start, end in iter_chunk_ranges(sizes(batch)[group_starts], chunk_size):
                yield func(batch[group_starts[start] : group_starts[end]])
        yield from map(func, pending)

    return (
        df.repartition(*keys)
        .sortWithinPartitions(*keys, *order)
        .mapInArrow(process_partition, schema)
    )
