"""Exact substring deduplication: remove every byte covered by a long substring that occurs earlier in the corpus.

``SuffixLevels`` narrows the corpus to candidate spans whose suffixes share a prefix. This module fetches and compares
their bytes, then removes all but the first occurrence from the texts.
"""

import itertools
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.llm.arrays import (
    to_binary_array,
    get_string_buffers,
    merge_spans,
    lengths_to_offsets,
    concat_ranges,
    to_struct_list_array,
)
from holdfast.llm.batches import map_groups, map_texts, select_text_bytes
from holdfast.llm.joins import count_by_key, join_salted
from holdfast.llm.staging import Store, scratch_tables, persist_to_shared_folder
from holdfast.llm.suffix_levels import SuffixLevels, estimate_shard_count
from holdfast.llm.suffix_sampling import Windows
from holdfast.sources.files import OwnedFolder
from holdfast.sources.workspace import new_scratch_path

GROUP_STRETCHES = 4_096
_COMPARED_BYTES = 2**19


def _compare_windows(length: int, stretches: pa.RecordBatch) -> pa.RecordBatch:
    """Return repeated spans in a batch of whole groups, plus first occurrences with ``content`` for split groups."""
    data, offsets = get_string_buffers(stretches["text"])
    windows = Windows(data, offsets[:-1], stretches, length)
    starts = windows.starts[windows.is_repeat]
    spans = merge_spans(windows.doc_ids[windows.is_repeat], starts, starts + length)
    is_unresolved = ~windows.is_repeat & stretches["is_split"].to_numpy(False).repeat(
        np.diff(windows.offsets)
    )
    starts = windows.starts[is_unresolved]
    column_names = ["doc_id", "start", "end", "content"]
    first_occurrences = [
        windows.doc_ids[is_unresolved],
        starts,
        starts + length,
        to_binary_array(windows.contents[is_unresolved]),
    ]
    repeats = [*spans, pa.nulls(len(spans[0]), pa.binary())]
    return pa.concat_batches(
        [
            pa.record_batch(repeats, column_names),
            pa.record_batch(first_occurrences, column_names),
        ]
    )


def _find_repeated_spans(
    texts: DataFrame, matches: DataFrame, length: int, store: Store
) -> DataFrame:
    """Return possibly overlapping spans (``doc_id``, ``start``, ``end``) that cover exactly the repeated bytes.

    A skewed prefix with more than ``GROUP_STRETCHES`` candidate spans is split by salting. Each part is deduplicated
    locally and sends only its first occurrence of each window to the global comparison.
    """
    candidates = matches.filter("prefix_hash IS NOT NULL")
    skewed_prefixes = store(
        count_by_key(candidates, "prefix_hash").filter(f"size > {GROUP_STRETCHES}")
    )
    salt_expr = (
        f"coalesce(pmod(xxhash64(doc_id, start), ceil(size / {GROUP_STRETCHES})), 0)"
    )
    span_expr = f"struct(prefix_hash, {salt_expr} AS part, isnotnull(size) AS is_split, start, end)"
    candidates_by_doc = join_salted(
        candidates, skewed_prefixes, "prefix_hash", "doc_id, start", "left"
    ).groupBy("doc_id")
    stretches = store(
        texts.join(
            candidates_by_doc.agg(F.expr(f"collect_set({span_expr}) AS wanted")),
            "doc_id",
        )
        .selectExpr(
            "doc_id",
            "inline(transform(wanted, s -> struct(s, substr(text, s.start + 1, s.end - s.start))))",
        )
        .toDF("doc_id", "stretch", "text")
        .select("doc_id", "stretch.*", "text")
    )
    schema = "doc_id long, start long, end long, content binary"
    compared = store(
        map_groups(
            stretches,
            ["prefix_hash", "part"],
            partial(_compare_windows, length),
            schema,
            _COMPARED_BYTES,
        )
    )
    ranked = compared.filter("content IS NOT NULL").selectExpr(
        "*", "rank() OVER (PARTITION BY content ORDER BY doc_id, start) AS occurrence"
    )
    span_columns = ["doc_id", "start", "end"]
    return (
        matches.filter("prefix_hash IS NULL")
        .select(span_columns)
        .union(compared.filter("content IS NULL").select(span_columns))
        .union(ranked.filter("occurrence > 1").select(span_columns))
    )


def _remove_spans(chunk: pa.RecordBatch) -> pa.RecordBatch:
    data, offsets = get_string_buffers(chunk["text"])
    spans = chunk["spans"].flatten()
    row_indices = pc.list_parent_indices(chunk["spans"]).to_numpy()
    row_indices, starts, ends = merge_spans(
        row_indices, spans.field("start").to_numpy(), spans.field("end").to_numpy()
    )
    span_offsets = np.searchsorted(row_indices, np.arange(len(chunk) + 1))
    cumulative_removed = lengths_to_offsets(ends - starts)[span_offsets]
    kept_bytes = np.delete(
        data, concat_ranges(offsets[row_indices] + starts, ends - starts)
    )
    return pa.record_batch(
        {
            "doc_id": chunk["doc_id"],
            "n_bytes": np.diff(offsets),
            "n_removed": np.diff(cumulative_removed),
            "removed_spans": to_struct_list_array(span_offsets, start=starts, end=ends),
            "kept_bytes": to_binary_array(kept_bytes, offsets - cumulative_removed),
        }
    )


def remove_indexed_repeats(
    documents: DataFrame, index: SuffixLevels, from_id: int | None = None
) -> DataFrame:
    """Remove repeated substrings like ``remove_repeats``, using an index that already contains all the documents.

    If ``from_id`` is set, only documents with ``doc_id >= from_id`` (such as the latest batch) are returned. Earlier
    documents are still needed for the byte comparison.
    """
    texts = select_text_bytes(documents)
    with scratch_tables(documents.sparkSession) as store:
        spans = _find_repeated_spans(texts, index.matches(from_id), index.length, store)
        spans = persist_to_shared_folder(
            spans.groupBy("doc_id").agg(
                F.expr("collect_list(struct(start, end)) AS spans")
            )
        )
    target_texts = (
        texts if from_id is None else texts.filter(F.col("doc_id") >= from_id)
    )
    schema = (
        "doc_id long, n_bytes long, n_removed long, removed_spans array<struct<start: long, end: long>>, "
        "kept_bytes binary"
    )
    return map_texts(target_texts.join(spans, "doc_id", "left"), _remove_spans, schema)


def remove_repeats(
    documents: DataFrame, length: int = 100, batches: int = 4
) -> DataFrame:
    """Remove every byte covered by a substring of ``length`` bytes that also starts earlier in the corpus.

    Occurrences are ordered by ``doc_id``, then by byte offset. Substrings never cross document boundaries, may
    overlap, and are matched against the original input. The corpus is indexed in ``batches`` id ranges, which bounds
    shuffle disk usage and does not affect the result.

    Returns ``doc_id``, ``n_bytes``, ``n_removed``, the maximal ``removed_spans`` and ``kept_bytes``, which may contain
    partial multi-byte characters. Null text is treated as empty. Duplicate rows count as one document and get the
    same result.
    """
    spark = documents.sparkSession
    texts = select_text_bytes(documents)
    corpus_bytes = texts.agg(F.sum(F.length("text"))).first()[0] or 0
    n_shards = max(
        estimate_shard_count(corpus_bytes, length),
        spark.sparkContext.defaultParallelism,
    )
    quantiles_expr = f"percentile_approx(doc_id, array({', '.join(f'{n / batches}D' for n in range(1, batches + 1))}))"
    boundaries = sorted(set(texts.selectExpr(quantiles_expr).first()[0] or []))[:-1]
    folder = OwnedFolder(spark, new_scratch_path(spark, "suffixes"))
    try:
        index = SuffixLevels.create(spark, folder.path, length, n_shards)
        for low, high in itertools.pairwise([None, *boundaries, None]):
            batch = texts if low is None else texts.filter(F.col("doc_id") > low)
            index.add(batch if high is None else batch.filter(F.col("doc_id") <= high))
        return remove_indexed_repeats(documents, index)
    finally:
        folder.remove()
