"""Near-duplicate document detection based on the Jaccard similarity of word shingles.

1. Compute a SetSketch for each text in one pass. Link documents with identical shingle sets and keep a representative.
2. Hash bands of registers (LSH) so that similar documents share buckets.
3. Compare each bucket member with the bucket's first document. This links large duplicate clusters in linear time.
4. Compare bucket members that are still in different components pairwise, so that no link is missed.

Each comparison estimates the similarity from the registers first, then verifies it on the full shingle sets.
"""

import hashlib
import math
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.llm import tiles
from holdfast.llm.arrays import (
    to_binary_array,
    get_string_buffers,
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
    factorize_rows,
    run_start_mask,
    splitmix64,
    local_connected_components,
)
from holdfast.llm.batches import map_groups, map_texts, select_text_bytes
from holdfast.llm.components import connected_components
from holdfast.llm.joins import count_by_key, join_salted, anti_join
from holdfast.llm.set_sketch import JointLikelihood, build_sketches
from holdfast.llm.staging import Store, scratch_tables, persist_to_shared_folder
from holdfast.llm.tiles import (
    TILE,
    map_pair_batches,
    deduplicate_candidate_pairs,
    map_tiles,
)
from holdfast.llm.words import WHITE_SPACE, Words, split_words

# When sizing blocks, a document counts as one extra row per this many shingles, which bounds the text in a tile.
_SHINGLES_PER_ROW = 1_000
# Bytes of text per batch, small enough for the shingles to stay in CPU cache while they are hashed for every register.
_SKETCH_BYTES = 2**19


@dataclass(frozen=True)
class SimilarityConfig:
    """Jaccard threshold and LSH settings, including the allowed false negative rate for pairs at the threshold."""

    threshold: float = 0.8
    shingle_words: int = 5
    band_registers: int = 7
    miss_probability: float = 1e-6

    def __post_init__(self):
        if not 0 < self.threshold < 1:
            raise ValueError("the threshold must lie between 0 and 1")

    @property
    def bands(self) -> int:
        return math.ceil(
            math.log(self.miss_probability)
            / math.log1p(-(self.threshold**self.band_registers))
        )

    def is_met(self, intersection: np.ndarray, union: np.ndarray) -> np.ndarray:
        """Check the Jaccard threshold with integer arithmetic, so that a pair exactly at the threshold passes."""
        ratio = Fraction(self.threshold).limit_denominator()
        return intersection * ratio.denominator >= union * ratio.numerator


def _build_shingles(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return one row of word codes per shingle, plus per-text offsets. Short texts are padded with -1."""
    lengths = np.diff(words.offsets)
    counts = np.maximum(lengths - width + 1, lengths > 0)
    padded_starts = words.offsets[:-1] + width * np.arange(len(lengths))
    padded = np.full(len(words.codes) + width * len(lengths), -1, np.int32)
    padded[concat_ranges(padded_starts, lengths)] = words.codes
    return np.lib.stride_tricks.sliding_window_view(padded, width)[
        concat_ranges(padded_starts, counts)
    ], lengths_to_offsets(counts)


def _unique_per_row(elements: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    return [
        row[run_start_mask(row)]
        for row in map(np.sort, np.split(elements, offsets[1:-1]))
    ]


def _sketch_texts(rule: SimilarityConfig, chunk: pa.RecordBatch) -> pa.RecordBatch:
    words = split_words(chunk["text"], WHITE_SPACE)
    shingles, offsets = _build_shingles(words, rule.shingle_words)
    word_hashes = np.append(words.hashes(), np.uint64(1))
    hashes = np.uint64(0)
    for codes in shingles.T:
        hashes = splitmix64(hashes + word_hashes[codes])
    shingle_sets = _unique_per_row(hashes, offsets)
    return pa.record_batch(
        {
            "doc_id": chunk["doc_id"],
            "n_shingles": [len(row) for row in shingle_sets],
            "fingerprint": [
                hashlib.blake2b(row, digest_size=16).digest() for row in shingle_sets
            ],
            "registers": to_binary_array(
                build_sketches(hashes, offsets, rule.bands * rule.band_registers)
            ),
        }
    )


def _find_candidate_pairs(
    rule: SimilarityConfig, rows: pa.RecordBatch, left: np.ndarray, right: np.ndarray
) -> pa.RecordBatch:
    """Return the rows in each tile's candidate pairs. A pair's left row lists the right row's id in ``partners``."""
    ids, side, band, sizes = (
        rows[name].to_numpy() for name in ("doc_id", "side", "band", "n_shingles")
    )
    registers = (
        get_string_buffers(rows["registers"])[0].view(np.uint16).reshape(len(rows), -1)
    )
    band_values = factorize_rows(registers.reshape(-1, rule.band_registers)).reshape(
        len(rows), -1
    )

    def may_reach_threshold(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return JointLikelihood(
            registers[a], registers[b], sizes[a], sizes[b]
        ).may_reach(rule.threshold)

    passes_size_filter = rule.is_met(
        np.minimum(sizes[left], sizes[right]), np.maximum(sizes[left], sizes[right])
    )
    needs_comparison = passes_size_filter & (side[left] != side[right])
    left, right = deduplicate_candidate_pairs(
        band_values, band, left[needs_comparison], right[needs_comparison]
    )
    is_candidate = map_pair_batches(may_reach_threshold, left, right, 8_192)
    left = left[is_candidate]
    right = right[is_candidate]
    partners = to_list_array(
        ids[right], lengths_to_offsets(np.bincount(left, minlength=len(rows)))
    )
    return (
        rows.select([*TILE, "doc_id"])
        .append_column("partners", partners)
        .take(np.union1d(left, right))
    )


def _verify_candidate_pairs(
    rule: SimilarityConfig, rows: pa.RecordBatch
) -> pa.RecordBatch:
    """Verify candidates by exact Jaccard similarity and return one edge per document connected to another."""
    row_ids = rows["doc_id"].to_numpy()
    ids, first_rows = np.unique(row_ids, return_index=True)
    shingles, offsets = _build_shingles(
        split_words(rows["text"].take(first_rows), WHITE_SPACE), rule.shingle_words
    )
    shingle_sets = _unique_per_row(factorize_rows(shingles), offsets)
    sizes = np.array([len(row) for row in shingle_sets])
    in_doc = np.zeros(len(shingles), bool)
    matched_ids = [ids[:0]] * len(rows)
    for row, (doc_idx, partners) in enumerate(
        zip(np.searchsorted(ids, row_ids), rows["partners"].to_numpy(False))
    ):
        if len(partners):
            partner_indices = np.searchsorted(ids, partners)
            in_doc[shingle_sets[doc_idx]] = True
            is_shared = in_doc[
                np.concatenate([shingle_sets[idx] for idx in partner_indices])
            ]
            in_doc[shingle_sets[doc_idx]] = False
            intersection = np.add.reduceat(
                is_shared,
                lengths_to_offsets(sizes[partner_indices])[:-1],
                dtype=np.int64,
            )
            matched_ids[row] = partners[
                rule.is_met(
                    intersection, sizes[doc_idx] + sizes[partner_indices] - intersection
                )
            ]
    nodes, parents = local_connected_components(
        np.repeat(row_ids, [len(row) for row in matched_ids]),
        np.concatenate(matched_ids),
    )
    return pa.record_batch({"doc_id": nodes, "linked_id": parents})


def _assign_blocks(members: DataFrame, store: Store) -> DataFrame | None:
    """Partition buckets with multiple ``side`` values into blocks for ``map_tiles``, or return None if there are none.

    The largest side of each bucket gets dedicated blocks, which are not compared with each other.
    """
    weight = F.expr(f"sum(1 + n_shingles div {_SHINGLES_PER_ROW}) AS weight")
    side_weights = members.groupBy("bucket", "side").agg(weight).groupBy("bucket")
    buckets = side_weights.agg(
        F.expr("sum(weight) AS size"), F.expr("max(struct(weight, side)) AS main")
    )
    layouts = store(
        buckets.filter("size > main.weight").selectExpr(
            "bucket",
            "size",
            "main.side AS main_side",
            f"ceil(main.weight / {tiles.BLOCK_ROWS}) AS main_blocks",
            f"ceil((size - main.weight) / {tiles.BLOCK_ROWS}) AS other_blocks",
        )
    )
    if layouts.isEmpty():
        return None
    return join_salted(members, layouts, "bucket", spread_by="doc_id").selectExpr(
        *members.columns,
        "if(side = main_side, other_blocks + pmod(xxhash64(doc_id), main_blocks), pmod(xxhash64(doc_id), other_blocks))"
        " AS block",
        "if(side = main_side, other_blocks, other_blocks + main_blocks) AS reach",
    )


def _find_shared_buckets(
    sketches: DataFrame, rule: SimilarityConfig, store: Store
) -> DataFrame:
    """Return one row per document and band in a non-singleton bucket, with its smallest id as ``first_id``."""
    band_bytes = 2 * rule.band_registers
    members = sketches.selectExpr(
        "*", f"explode(sequence(0, {rule.bands - 1})) AS band"
    ).selectExpr(
        f"xxhash64(band, substring(registers, band * {band_bytes} + 1, {band_bytes})) AS bucket",
        "band",
        "doc_id",
        "n_shingles",
    )
    shared_buckets = store(
        count_by_key(members, "bucket", "min(doc_id) AS first_id").filter("size > 1")
    )
    return store(
        join_salted(members, shared_buckets, "bucket", spread_by="doc_id").drop("size")
    )


def _find_duplicate_components(
    texts: DataFrame, sketches: DataFrame, rule: SimilarityConfig, store: Store
) -> DataFrame:
    """Return ``doc_id`` and ``component_id`` for each document connected to one with a smaller id."""

    def merge_components(edges: DataFrame, blocks: DataFrame | None) -> DataFrame:
        if blocks is not None:
            with_registers = blocks.join(
                sketches.select("doc_id", "registers"), "doc_id"
            )
            schema = "bucket long, low_block long, high_block long, doc_id long, partners array<long>"
            candidates = store(
                map_tiles(with_registers, partial(_find_candidate_pairs, rule), schema)
            ).join(texts, "doc_id")
            edges = edges.union(
                store(
                    map_groups(
                        candidates,
                        TILE,
                        partial(_verify_candidate_pairs, rule),
                        "doc_id long, linked_id long",
                    )
                )
            )
        return connected_components(edges, store).withColumnRenamed("node", "doc_id")

    fingerprints = sketches.select("fingerprint", "doc_id")
    duplicate_fingerprints = store(
        count_by_key(fingerprints, "fingerprint", "min(doc_id) AS first_id").filter(
            "size > 1"
        )
    )
    exact_duplicates = join_salted(
        fingerprints, duplicate_fingerprints, "fingerprint", spread_by="doc_id"
    )
    exact_duplicates = store(
        exact_duplicates.filter("doc_id != first_id").select("doc_id", "first_id")
    )
    members = _find_shared_buckets(anti_join(sketches, exact_duplicates), rule, store)

    members_by_first_id = members.selectExpr(
        "first_id AS bucket",
        "0 AS band",
        "doc_id",
        "n_shingles",
        "bigint(doc_id = first_id) AS side",
    )
    components = merge_components(
        exact_duplicates, _assign_blocks(store(members_by_first_id.distinct()), store)
    )

    remaining = members.filter("doc_id != first_id").join(components, "doc_id", "left")
    remaining = store(
        remaining.selectExpr(
            "bucket",
            "band",
            "doc_id",
            "n_shingles",
            "coalesce(component_id, doc_id) AS side",
        )
    )
    remaining_blocks = _assign_blocks(remaining, store)
    return (
        components
        if remaining_blocks is None
        else merge_components(components, remaining_blocks)
    )


def find_near_duplicates(
    documents: DataFrame, rule: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``n_shingles``, ``component_id`` (the smallest id in the component) and ``kept`` for each ``doc_id``.

    Texts are split on ASCII whitespace, and A-Z is lowercased. A text shorter than the shingle width yields one
    shingle. A null text or one without words yields none and matches nothing. Duplicate rows count as one document.
    Texts are compared in full, without truncation.
    """
    texts = select_text_bytes(documents)
    with scratch_tables(documents.sparkSession) as store:
        schema = "doc_id long, n_shingles long, fingerprint binary, registers binary"
        sketches = store(
            map_texts(texts, partial(_sketch_texts, rule), schema, _SKETCH_BYTES)
        )
        components = _find_duplicate_components(
            texts, sketches.filter("n_shingles > 0"), rule, store
        )
        shingle_counts = sketches.groupBy("doc_id").agg(
            F.expr("max(n_shingles) AS n_shingles")
        )
        return persist_to_shared_folder(
            shingle_counts.join(components, "doc_id", "left").selectExpr(
                "doc_id",
                "n_shingles",
                "coalesce(component_id, doc_id) AS component_id",
                "isnull(component_id) AS kept",
            )
        )


def drop_near_duplicates(
    documents: DataFrame, rule: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the document with the smallest id in each component, with all its columns, and drop duplicate rows."""
    retained = anti_join(
        documents, find_near_duplicates(documents, rule).filter("NOT kept")
    )
    ids_are_unique = count_by_key(retained, "doc_id").filter("size > 1").isEmpty()
    return retained if ids_are_unique else retained.dropDuplicates(["doc_id"])
