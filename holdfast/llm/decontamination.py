"""Detect and remove benchmark contamination in training text.

Each task builds a word-level suffix array for every corpus shard it reads, then binary-searches it for every suffix of
every benchmark item. Document text is never shuffled. The benchmark is sent to the executors in blocks of bounded
size, with one pass over the corpus per block.

Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. Positions are zero-based word
offsets. A null text has no words.
"""

import math
from collections.abc import Callable, Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.llm.arrays import (
    offsets_to_row_indices,
    concat_ranges,
    factorize_rows,
    to_struct_list_array,
)
from holdfast.llm.batches import map_texts, select_text_bytes
from holdfast.llm.joins import anti_join
from holdfast.llm.staging import persist_to_shared_folder
from holdfast.llm.suffix_array import SearchStep, SuffixArray
from holdfast.llm.words import NOT_ALPHANUMERIC, Words, split_words

BLOCK_BYTES = 2**23
SHARD_BYTES = 2**22


class _BenchmarkBlock:
    """A block of benchmark items, concatenated into one word sequence with a separator after each item."""

    def __init__(self, block: pa.Table):
        self.ids = block["item_id"].combine_chunks()
        self._words = split_words(block["text"].combine_chunks(), NOT_ALPHANUMERIC)
        self.lengths = np.diff(self._words.offsets)
        self._starts = self._words.offsets[:-1] + np.arange(len(block))

    def locate(self, suffixes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        items = np.searchsorted(self._starts, suffixes, "right") - 1
        return items, suffixes - self._starts[items]

    def search(
        self, shard: Words, index: SuffixArray
    ) -> tuple[np.ndarray, Iterator[SearchStep]]:
        """Encode the block with the shard's vocabulary and search the shard's suffix array.

        Return the encoded sequence, with -1 for separators and out-of-vocabulary words, and the search steps.
        """
        vocabulary, codes, offsets = self._words
        shard_codes = pc.index_in(vocabulary, shard.vocabulary).fill_null(-1).to_numpy()
        symbols = np.insert(shard_codes[codes], offsets[1:], -1)
        return symbols, index.search(
            symbols, np.arange(len(codes)) + offsets_to_row_indices(offsets)
        )


def _find_maximal_matches(
    window: int, items: _BenchmarkBlock, chunk: pa.RecordBatch
) -> pa.RecordBatch:
    """Find each document's matches that span at least one window and cannot be extended at either end."""
    words = split_words(chunk["text"], NOT_ALPHANUMERIC)
    index = SuffixArray(words)
    hits = [np.zeros((3, 0), np.int64)]
    symbols, steps = items.search(words, index)
    for step in steps:
        item_idx, _ = items.locate(step.patterns)
        candidate_idx = np.flatnonzero(
            step.length >= np.minimum(window, items.lengths[item_idx])
        )
        # Deduplicate an item's suffixes by suffix array range, since equal ranges yield the same positions.
        group_ids = factorize_rows(
            np.stack(
                [values[candidate_idx] for values in (item_idx, *step[2:])], axis=1
            )
        )
        suffixes, low, next_low, next_high, high = (
            values[candidate_idx[np.unique(group_ids, return_index=True)[1]]]
            for values in step[1:]
        )
        for first, end in ((low, next_low), (next_high, high)):
            positions = index.order[concat_ranges(first, end - first)]
            suffix_starts = suffixes.repeat(end - first)
            is_left_maximal = index.symbols[positions - 1] != symbols[suffix_starts - 1]
            hits.append(
                np.stack(
                    [positions, suffix_starts, np.full_like(positions, step.length)]
                )[:, is_left_maximal]
            )
    hits = np.concatenate(hits, axis=1)
    positions, suffixes, lengths = hits[:, np.argsort(hits[0])]
    (doc_idx, start), (item_idx, item_start) = index.locate(positions), items.locate(
        suffixes
    )
    offsets = np.searchsorted(doc_idx, np.arange(len(chunk) + 1))
    matches = to_struct_list_array(
        offsets,
        start=start,
        length=lengths,
        item_id=items.ids.take(item_idx),
        item_start=item_start,
    )
    return pa.record_batch(
        {
            "doc_id": chunk["doc_id"],
            "n_words": np.diff(words.offsets),
            "matches": matches,
        }
    )


def _find_longest_shard_matches(
    items: _BenchmarkBlock, chunk: pa.RecordBatch
) -> pa.RecordBatch:
    """Find each benchmark suffix's longest match in the shard, breaking ties by earliest position."""
    chunk = chunk.sort_by("doc_id")
    words = split_words(chunk["text"], NOT_ALPHANUMERIC)
    index = SuffixArray(words)
    hits = [np.zeros((4, 0), np.int64)]
    for step in items.search(words, index)[1]:
        is_longest = (step.next_low == step.next_high) & (step.length > 0)
        hits.append(
            np.stack(
                [
                    step.low,
                    step.high,
                    step.patterns,
                    np.full_like(step.low, step.length),
                ]
            )[:, is_longest]
        )
    hits = np.concatenate(hits, axis=1)
    ranges, inverse = np.unique(hits[:2].T, axis=0, return_inverse=True)
    doc_idx, start = index.locate(
        np.minimum.reduceat(index.order, ranges.ravel())[::2][inverse]
    )
    item_idx, item_start = items.locate(hits[2])
    columns = [
        items.ids.take(item_idx),
        item_start,
        hits[3],
        chunk["doc_id"].take(doc_idx),
        start,
    ]
    return pa.record_batch(
        columns, ["item_id", "item_start", "length", "doc_id", "start"]
    )


def _search_shards(
    documents: DataFrame,
    benchmark: DataFrame,
    search: Callable[[_BenchmarkBlock, pa.RecordBatch], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    items = benchmark.filter("text IS NOT NULL").selectExpr(
        "string(item_id) AS item_id", "binary(text) AS text"
    )
    items = items.distinct()
    total_bytes = (
        items.selectExpr(
            "sum(length(text) + coalesce(octet_length(item_id), 0))"
        ).first()[0]
        or 1
    )
    n_blocks = math.ceil(total_bytes / BLOCK_BYTES)
    results = []
    for block_id in range(n_blocks):
        block = _BenchmarkBlock(
            items.filter(
                f"pmod(xxhash64(item_id, text), {n_blocks}) = {block_id}"
            ).toArrow()
        )
        results.append(
            persist_to_shared_folder(
                map_texts(
                    select_text_bytes(documents),
                    partial(search, block),
                    schema,
                    SHARD_BYTES,
                )
            )
        )
    return reduce(DataFrame.union, results)


def find_contamination(
    documents: DataFrame, benchmark: DataFrame, window: int = 10
) -> DataFrame:
    """Return one row per ``doc_id`` with ``n_words``, ``n_hit``, ``item_ids``, ``contaminated`` and ``matches``.

    A window is ``window`` consecutive words of an item, or the whole item if it is shorter but not empty. ``matches``
    lists the maximal exact matches that span at least one window, with their offsets in the document and the item.
    ``n_hit`` counts the words they cover. ``item_ids`` are distinct and sorted as strings; an item with a null id
    counts towards ``n_hit`` but is not listed. Duplicate documents and items count once. A very long document gets
    its own shard.
    """
    match_type = "struct<start: long, length: long, item_id: string, item_start: long>"
    schema = f"doc_id long, n_words long, matches array<{match_type}>"
    grouped = _search_shards(
        documents, benchmark, partial(_find_maximal_matches, window), schema
    ).groupBy("doc_id")
    merged = grouped.agg(
        F.expr("max(n_words) AS n_words"),
        F.expr("sort_array(flatten(collect_set(sort_array(matches)))) AS matches"),
    )
    covered_words_sql = """aggregate(matches, struct(0L AS words, 0L AS reached), (so_far, m) -> struct(
        so_far.words + greatest(m.start + m.length - greatest(m.start, so_far.reached), 0) AS words,
        greatest(so_far.reached, m.start + m.length) AS reached)).words"""
    return merged.selectExpr(
        "doc_id",
        "n_words",
        f"{covered_words_sql} AS n_hit",
        "sort_array(array_compact(array_distinct(matches.item_id))) AS item_ids",
        "size(matches) > 0 AS contaminated",
        "matches",
    )


def find_longest_matches(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Return the ``length`` of the longest exact match for each ``item_id`` and ``item_start`` that has a match.

    ``doc_id`` and ``start`` locate the match. Ties go to the earliest occurrence in the corpus.
    """
    schema = "item_id string, item_start long, length long, doc_id long, start long"
    grouped = _search_shards(
        documents, benchmark, _find_longest_shard_matches, schema
    ).groupBy("item_id", "item_start")
    longest = grouped.agg(
        F.expr(
            "min_by(struct(length, doc_id, start), struct(-length, doc_id, start)) AS best"
        )
    )
    return longest.select("item_id", "item_start", "best.*")


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, window: int = 10
) -> DataFrame:
    """Drop documents that contain any benchmark window, leaving the remaining rows unchanged."""
    contaminated_ids = (
        find_contamination(documents, benchmark, window)
        .filter("contaminated")
        .select("doc_id")
    )
    return anti_join(documents, persist_to_shared_folder(contaminated_ids))
