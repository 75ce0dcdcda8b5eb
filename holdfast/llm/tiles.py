"""Tiled pairwise comparison within hash buckets of any size.

Each bucket is split into blocks, and each pair of blocks forms a tile. Tiles have a bounded size and are distributed
across tasks. Pairs are represented as indices within a task and are never materialized as rows.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from holdfast.llm.arrays import concat_ranges, run_start_mask
from holdfast.llm.batches import map_groups

BLOCK_ROWS = 512
TILE = ("bucket", "low_block", "high_block")

Comparison = Callable[[pa.RecordBatch, np.ndarray, np.ndarray], pa.RecordBatch]


def _build_tile_pairs(chunk: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Pair each low-block row of a tile with every high-block row, or every later row if the blocks are the same."""
    bucket, low, high, block = (chunk[name].to_numpy() for name in (*TILE, "block"))
    row_indices = np.arange(len(chunk))
    tile_ids = np.cumsum(run_start_mask(bucket, low, high))
    tile_block_ids = 2 * tile_ids + (block != low)
    right_starts = np.where(
        low == high,
        row_indices + 1,
        np.searchsorted(tile_block_ids, tile_block_ids, "right"),
    )
    pair_counts = np.searchsorted(tile_ids, tile_ids, "right") - right_starts
    return np.repeat(row_indices, pair_counts), concat_ranges(right_starts, pair_counts)


def map_tiles(members: DataFrame, compare: Comparison, schema: str) -> DataFrame:
    """Apply ``compare(rows, left, right)`` to all tiles, covering each pair within a ``bucket`` exactly once.

    Each row belongs to ``block`` and is compared with blocks 0 to ``reach`` - 1. This must be symmetric: the
    ``reach`` of those blocks must include the row's own block.
    """
    tiles = members.selectExpr(
        "*", "explode(sequence(0L, reach - 1)) AS other"
    ).selectExpr(
        "* EXCEPT (reach, other)",
        "least(block, other) AS low_block",
        "greatest(block, other) AS high_block",
    )
    return map_groups(
        tiles,
        TILE,
        lambda chunk: compare(chunk, *_build_tile_pairs(chunk)),
        schema,
        chunk_size=BLOCK_ROWS,
        sizes=lambda batch: np.arange(len(batch) + 1),
        order=["block"],
    )


def deduplicate_candidate_pairs(
    bucket_keys: np.ndarray, table_ids: np.ndarray, left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Drop pairs that share a bucket in an earlier hash table, so that each pair is compared only once.

    ``bucket_keys`` holds each row's bucket in every table, and ``table_ids`` holds the table each row was emitted for.
    """
    is_new = np.ones(len(left), bool)
    pending = np.arange(len(left))
    for table_id, keys in enumerate(bucket_keys.T):
        pending = pending[table_ids[left[pending]] > table_id]
        shares_bucket = keys[left[pending]] == keys[right[pending]]
        is_new[pending[shares_bucket]] = False
        pending = pending[~shares_bucket]
    return left[is_new], right[is_new]


def map_pair_batches(
    func: Callable[..., np.ndarray],
    left: np.ndarray,
    right: np.ndarray,
    batch_size: int,
) -> np.ndarray:
    """Apply ``func`` to at most ``batch_size`` pairs at a time to limit the number of rows it gathers."""
    starts = range(0, max(len(left), 1), batch_size)
    return np.concatenate(
        [
            func(left[start : start + batch_size], right[start : start + batch_size])
            for start in starts
        ]
    )
