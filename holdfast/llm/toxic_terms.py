"""Feature selection and term counts for toxicity classification.

Abusive language is a small fraction of a toxic text, so nearest neighbours over the full vocabulary only share its
topic. Instead, each word or stem associated with the toxic label (a *marker*) gets its own term, and all other words
are grouped into a single term. Every word still contributes to the document vector.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.llm.arrays import (
    to_list_array,
    offsets_to_row_indices,
    factorize_rows,
    splitmix64,
)
from holdfast.llm.batches import map_texts
from holdfast.llm.staging import scratch_tables
from holdfast.llm.words import NOT_ALPHANUMERIC, split_words

STEM_BYTES = 4

# Reserved term ids that precede the markers: a bias term counted once per text, so that short texts differ from long
# ones and empty texts have a nonzero vector; the total of non-marker words; and the total of all markers.
ANY_TEXT, OTHER_WORD, ANY_MARKER, FIRST_MARKER = range(4)


@dataclass(frozen=True)
class MarkerTerms:
    """Vocabulary of marker stems and words. A stem match takes precedence over a whole-word match."""

    stems: list[bytes]
    words: list[bytes]

    def __len__(self) -> int:
        return FIRST_MARKER + len(self.stems) + len(self.words)

    def marker_names(self) -> list[str]:
        return [
            name.decode(errors="ignore")
            for name in (*(stem + b"*" for stem in self.stems), *self.words)
        ]

    def count(self, chunk: pa.RecordBatch) -> pa.RecordBatch:
        """Return ``doc_id``, ``terms`` in ascending order, and their ``counts`` over each document's full text."""
        words = split_words(chunk["text"], NOT_ALPHANUMERIC)
        stem_ids = pc.index_in(
            pc.binary_slice(words.vocabulary, 0, STEM_BYTES),
            pa.array(self.stems, pa.binary()),
        )
        word_ids = pc.add(
            pc.index_in(words.vocabulary, pa.array(self.words, pa.binary())),
            len(self.stems),
        )
        marker_ids = (
            pc.coalesce(stem_ids, word_ids).fill_null(-1).to_numpy()[words.codes]
        )
        hits = np.flatnonzero(marker_ids >= 0)
        row_starts = np.arange(len(chunk) + 1) * len(self)
        hit_counts = np.diff(np.searchsorted(hits, words.offsets))
        flat_idx, counts = np.unique(
            row_starts[:-1].repeat(hit_counts) + FIRST_MARKER + marker_ids[hits],
            return_counts=True,
        )
        flat_idx = np.concatenate(
            [
                flat_idx,
                *(
                    row_starts[:-1] + term
                    for term in (ANY_TEXT, OTHER_WORD, ANY_MARKER)
                ),
            ]
        )
        counts = np.concatenate(
            [
                counts,
                np.ones_like(hit_counts),
                np.diff(words.offsets) - hit_counts,
                hit_counts,
            ]
        )
        order = np.argsort(flat_idx)
        order = order[counts[order] > 0]
        offsets = np.searchsorted(flat_idx[order], row_starts)
        terms = to_list_array(flat_idx[order] % len(self), offsets)
        counts = to_list_array(counts[order], offsets)
        return pa.record_batch(
            {"doc_id": chunk["doc_id"], "terms": terms, "counts": counts}
        )


def _extract_word_contexts(chunk: pa.RecordBatch) -> pa.RecordBatch:
    """Return distinct (word, context, label) rows, where the context is a hash of the word and its two neighbours."""
    words = split_words(chunk["text"], NOT_ALPHANUMERIC)
    doc_idx = offsets_to_row_indices(words.offsets)
    hashes = words.hashes()[words.codes]
    padded = np.insert(hashes, words.offsets, 0)
    positions = np.arange(len(doc_idx)) + doc_idx + 1
    contexts = (
        splitmix64(splitmix64(padded[positions - 1]) + hashes) + padded[positions + 1]
    )
    is_toxic = chunk["toxic"].to_numpy(False)[doc_idx]
    first_indices = np.unique(factorize_rows(contexts + is_toxic), return_index=True)[1]
    columns = [
        words.vocabulary.take(words.codes[first_indices]),
        contexts[first_indices].astype(np.int32),
        is_toxic[first_indices],
    ]
    return pa.record_batch(columns, ["word", "context", "toxic"])


def select_terms(
    examples: DataFrame, max_markers: int, min_lift: float = 5.0, min_llr: float = 12.0
) -> MarkerTerms:
    """Select marker terms from texts labelled with a boolean ``toxic`` column.

    A marker is at least ``min_lift`` times as frequent in toxic as in non-toxic text, with a log-likelihood ratio of at
    least ``min_llr``. Frequencies are counted over distinct contexts, so that duplicates, near-duplicates and repeated
    lines of a toxic text do not inflate the scores of its benign words.
    """
    contexts = map_texts(
        examples, _extract_word_contexts, "word binary, context int, toxic boolean"
    ).distinct()
    with scratch_tables(examples.sparkSession) as materialize:
        words = materialize(
            contexts.groupBy("word").agg(
                F.expr("count_if(toxic) AS bad"), F.expr("count_if(NOT toxic) AS good")
            )
        )
        toxic_total, non_toxic_total = words.agg(F.sum("bad"), F.sum("good")).first()
        if not (toxic_total and non_toxic_total):
            return MarkerTerms([], [])
        stems = words.groupBy(F.expr(f"substring(word, 1, {STEM_BYTES})")).agg(
            F.sum("bad"), F.sum("good")
        )
        candidates = words.selectExpr("*", "false AS is_stem").union(
            stems.selectExpr("*", "true")
        )
        toxic_rate = toxic_total / (toxic_total + non_toxic_total)
        llr_expr = f"bad * ln(bad / (bad + good) / {toxic_rate!r}D) + good * ln(greatest(good, 1) / (bad + good) / {1 - toxic_rate!r}D)"
        markers = (
            candidates.filter(
                f"bad / {toxic_total} >= {min_lift!r}D * good / {non_toxic_total}"
            )
            .selectExpr("word", "is_stem", f"{llr_expr} AS evidence")
            .filter(F.col("evidence") >= min_llr)
            .orderBy(F.desc("evidence"), "word", "is_stem")
            .take(max_markers)
        )
    stems = [bytes(row.word) for row in markers if row.is_stem]
    return MarkerTerms(
        stems,
        [
            bytes(row.word)
            for row in markers
            if bytes(row.word[:STEM_BYTES]) not in stems
        ],
    )
