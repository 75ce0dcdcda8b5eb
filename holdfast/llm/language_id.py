"""Word- and document-level language identification, including for code-switched text.

Training labels exist only at the document level. Passages from different documents are therefore concatenated into
synthetic sequences in which each word's language and each switch point are known.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.llm.arrays import (
    lengths_to_offsets,
    offsets_to_row_indices,
    run_start_mask,
    to_struct_list_array,
)
from holdfast.llm.batches import map_texts, select_text_bytes
from holdfast.llm.crf import WordCrf
from holdfast.llm.joins import anti_join
from holdfast.llm.staging import persist_to_shared_folder
from holdfast.llm.words import NOT_ALPHABETIC, split_words

UNDETERMINED = "und"
MOST_LANGUAGES = 200

_HAS_LETTER = r"\p{L}"
_PASSAGE = r"(?s).{1,100}(?:\s|\z)|.{100}"
_PASSAGES_PER_CHAIN = 3
# Chunk text size times the number of languages. Bounds the size of the forward-backward matrices.
_CHUNK_CELLS = 2**24
_SPANS = "array<struct<lang: string, first_word: long, n_words: long>>"


@dataclass(frozen=True)
class LanguageModel:
    """Language labels and the CRF that predicts them. ``field`` is None if there was no training data."""

    languages: tuple[str, ...]
    field: WordCrf | None

    def label(self, chunk: pa.RecordBatch) -> pa.RecordBatch:
        """Predict languages for a chunk of texts, in the output schema of ``identify_languages``."""
        marginals, letter_counts, offsets = self.field.marginals(
            split_words(chunk["text"], NOT_ALPHABETIC)
        )
        doc_idx = offsets_to_row_indices(offsets)
        lang_names = pa.array([*self.languages, UNDETERMINED])
        expected_counts = np.stack(
            [
                np.bincount(doc_idx, letter_counts * probs, len(chunk))
                for probs in marginals.T
            ]
        )
        totals = expected_counts.sum(axis=0)
        labels = marginals.argmax(axis=1)
        span_starts = np.flatnonzero(run_start_mask(doc_idx, labels))
        return pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "lang_pred": lang_names.take(
                    np.where(
                        totals > 0, expected_counts.argmax(axis=0), len(self.languages)
                    )
                ),
                "score": expected_counts.max(axis=0)
                / np.where(totals > 0, totals, 1.0),
                "spans": to_struct_list_array(
                    lengths_to_offsets(
                        np.bincount(doc_idx[span_starts], minlength=len(chunk))
                    ),
                    lang=lang_names.take(labels[span_starts]),
                    first_word=span_starts - offsets[doc_idx[span_starts]],
                    n_words=np.diff(span_starts, append=len(labels)),
                ),
            }
        )


def _filter_documents_with_letters(documents: DataFrame) -> DataFrame:
    return documents.filter(
        F.col("doc_id").isNotNull() & F.col("text").rlike(_HAS_LETTER)
    )


def _sample_by_language(documents: DataFrame, sample_size: int) -> DataFrame:
    """Sample about ``sample_size`` rows per language. Rows are not shuffled, so a dominant language causes no skew."""
    labelled = documents.filter("lang IS NOT NULL").select("doc_id", "lang", "text")
    lang_counts = labelled.groupBy("lang").count().take(MOST_LANGUAGES + 1)
    if len(lang_counts) > MOST_LANGUAGES:
        raise ValueError(f"the labels name more than {MOST_LANGUAGES} languages")
    fraction = F.coalesce(
        *(
            F.when(F.col("lang") == lang, sample_size / size)
            for lang, size in lang_counts
        ),
        F.lit(0),
    )
    return labelled.filter(
        F.shiftrightunsigned(F.xxhash64("doc_id"), 11) / 2.0**53 < fraction
    )


def fit_language_model(
    documents: DataFrame,
    documents_per_language: int = 500,
    passages_per_language: int = 1_000,
) -> LanguageModel:
    """Fit a model on the ``text`` and ``lang`` of a bounded, hash-based sample that is reproducible on any cluster.

    Per language, the sample has at most ``passages_per_language`` passages of about 100 characters, taken from anywhere
    in about ``documents_per_language`` documents. Rows with a null language or no letters are ignored. Raises
    ``ValueError`` if there are more than ``MOST_LANGUAGES`` distinct labels.
    """
    passages = _filter_documents_with_letters(
        _sample_by_language(documents, documents_per_language)
    ).select(
        "lang",
        F.explode(F.regexp_extract_all("text", F.lit(_PASSAGE), 0)).alias("text"),
    )
    passages = (
        passages.filter(F.col("text").rlike(_HAS_LETTER))
        .distinct()
        .selectExpr("*", "xxhash64(*) AS draw")
    )
    ranked = passages.selectExpr(
        "*", "row_number() OVER (PARTITION BY lang ORDER BY draw) AS place"
    )
    sample = (
        ranked.filter(F.col("place") <= passages_per_language).toArrow().sort_by("draw")
    )
    if not len(sample):
        return LanguageModel((), None)
    languages, labels = np.unique(sample["lang"].to_numpy(), return_inverse=True)
    words = split_words(sample["text"].combine_chunks(), NOT_ALPHABETIC)
    sequences = words._replace(
        offsets=np.append(words.offsets[:-1:_PASSAGES_PER_CHAIN], len(words.codes))
    )
    return LanguageModel(
        tuple(languages), WordCrf.fit(sequences, labels.repeat(np.diff(words.offsets)))
    )


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``lang_pred``, ``score`` and ``spans`` for each row, without a shuffle.

    Forward-backward runs over the full text, with no truncation. ``score`` is the expected fraction of letters in words
    of ``lang_pred``, with ties between languages broken alphabetically. ``spans`` are runs of words with the same most
    likely language. Texts that are null or have no letters get ``und`` and a score of 0, as do all texts if the model
    is untrained. Duplicate rows are preserved and get identical results.
    """
    texts = select_text_bytes(documents)
    if model.field is None:
        default_exprs = (
            f"'{UNDETERMINED}' AS lang_pred",
            "0D AS score",
            f"CAST(array() AS {_SPANS}) AS spans",
        )
        return texts.selectExpr("doc_id", *default_exprs)
    schema = f"doc_id long, lang_pred string, score double, spans {_SPANS}"
    # Each chunk takes one step per word of its longest text, so sort by length to batch long texts together.
    sorted_texts = texts.sortWithinPartitions(F.length("text"))
    return map_texts(
        sorted_texts, model.label, schema, _CHUNK_CELLS // max(4, len(model.languages))
    )


def filter_by_language(
    documents: DataFrame,
    model: LanguageModel,
    min_score: float = 0.45,
    languages: list[str] | None = None,
) -> DataFrame:
    """Keep rows, unchanged, whose predicted language is in ``languages`` and scores at least ``min_score``.

    ``languages`` defaults to all of the model's languages. The default ``min_score`` keeps texts split evenly between
    two languages. An untrained model cannot predict, so by default it rejects only texts with no letters.
    """
    if model.field is None and languages is None:
        return _filter_documents_with_letters(documents)
    is_allowed = F.col("lang_pred").isin(
        list(model.languages) if languages is None else languages
    )
    rejected = identify_languages(documents, model).filter(
        ~is_allowed | (F.col("score") < min_score)
    )
    return anti_join(documents, persist_to_shared_folder(rejected.select("doc_id")))
