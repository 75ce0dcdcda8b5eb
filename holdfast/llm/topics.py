"""Word counts and keyword-based topic labels for corpora without length or topic metadata."""

from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from holdfast.functions.literals import identifier
from holdfast.llm.batches import map_texts, select_text_bytes
from holdfast.llm.words import NOT_ALPHANUMERIC, split_words

GENERAL = "general"

# Lowercase keywords for each topic.
TOPIC_KEYWORDS = {
    "legal": (
        "license",
        "licensed",
        "copyright",
        "rights",
        "terms",
        "privacy",
        "court",
    ),
    "computing": (
        "password",
        "api",
        "key",
        "token",
        "server",
        "software",
        "http",
        "https",
    ),
    "contact": ("contact", "call", "email", "mail", "phone", "address", "subscribe"),
    "science": ("study", "theory", "experiment", "research", "theorem", "species"),
}


def with_length_and_topic(
    documents: DataFrame,
    passthrough_columns: Sequence[str],
    keywords: Mapping[str, Sequence[str]] = TOPIC_KEYWORDS,
) -> DataFrame:
    """Return ``doc_id``, the ``passthrough_columns``, ``n_tokens`` (word count) and ``topic``, without a shuffle.

    The topic is the one with the most keyword matches in the full text. Ties go to the first topic listed, and texts
    with no matches get ``general``. Null text has a word count of zero.
    """
    keyword_pairs = [
        (word.encode(), topic_id)
        for topic_id, words in enumerate(keywords.values(), 1)
        for word in words
    ]
    terms = [word for word, _ in keyword_pairs]
    term_topics = np.array([0, *(topic_id for _, topic_id in keyword_pairs)], np.int16)
    topic_names = [GENERAL, *keywords]

    def annotate_chunk(chunk: pa.RecordBatch) -> pa.RecordBatch:
        words = split_words(chunk["text"], NOT_ALPHANUMERIC)
        term_indices = (
            pc.index_in(words.vocabulary, pa.array(terms, pa.binary()))
            .fill_null(-1)
            .to_numpy()
        )
        topic_ids = term_topics[term_indices + 1][words.codes]
        hits = np.flatnonzero(topic_ids)
        counts = np.zeros((len(chunk), len(topic_names)), np.int64)
        np.add.at(
            counts,
            (np.searchsorted(words.offsets, hits, "right") - 1, topic_ids[hits]),
            1,
        )
        annotated = chunk.drop_columns("text").append_column(
            "n_tokens", pa.array(np.diff(words.offsets))
        )
        return annotated.append_column(
            "topic", pa.array(topic_names).take(counts.argmax(axis=1))
        )

    texts = select_text_bytes(documents, *map(identifier, passthrough_columns))
    return map_texts(
        texts,
        annotate_chunk,
        f"{texts.drop('text').schema.toDDL()}, n_tokens long, topic string",
    )
