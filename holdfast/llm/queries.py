"""Corpus operators with production settings, run on a folder that stores each table as ``<name>.parquet``."""

import logging
import os
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.llm.decontamination import find_contamination
from holdfast.llm.embedding_duplicates import find_embedding_duplicates
from holdfast.llm.language_id import fit_language_model, identify_languages
from holdfast.llm.mixing import Margin, sample_mixture
from holdfast.llm.near_duplicates import SimilarityConfig, find_near_duplicates
from holdfast.llm.repeated_passages import remove_repeats
from holdfast.llm.staging import persist_to_shared_folder
from holdfast.llm.token_shards import write_token_shards
from holdfast.llm.topics import with_length_and_topic
from holdfast.llm.toxicity import score_toxicity
from holdfast.llm.url_filter import ALLOW, BLOCK, ListedRule, classify_urls, mine_rules
from holdfast.llm.warc import header_field
from holdfast.llm.web_archive import archive_pages, extract_page_id
from holdfast.sources.files import join_path
from holdfast.sources.tables import read_table
from holdfast.sources.workspace import new_scratch_path

TOKENIZER_FILE, END_ID = "word_bpe_49k.json", 2

# Selects the 25% holdout set, whose labels are never used for training.
HOLDOUT_CONDITION = "crc32(string(doc_id)) % 4 = 2"

# Sample half the tokens, flattening the source distribution most and the topic distribution least.
MARGINS = (
    Margin("topic", exponent=0.9),
    Margin("lang", exponent=0.7),
    Margin("source", exponent=0.5),
)
TOKEN_SHARE = 0.5

LISTED_RULES = (
    ListedRule(ALLOW, "com", "/"),
    ListedRule(BLOCK, "example.com", "/en/"),
    ListedRule(ALLOW, "www.example.com", "/en/"),
    ListedRule(BLOCK, "net", "/es/"),
    ListedRule(BLOCK, "net", "/fr/"),
)

# Use a fixed capture time because the pages have no timestamp.
CAPTURE_TIME = datetime(2026, 3, 1, tzinfo=UTC)

_log = logging.getLogger(__name__)


def read_corpus_table(spark: SparkSession, data_folder: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` from ``data_folder``."""
    return read_table(spark, join_path(data_folder, f"{name}.parquet"))


def tokenize_and_audit(
    documents: DataFrame,
    output_folder: str | None = None,
    tokenizer_folder: str | None = None,
) -> DataFrame:
    """Write token shards (to the shared folder by default) and read back each document's location and checksum."""
    tokenizer_path = os.path.join(
        tokenizer_folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    output_folder = output_folder or new_scratch_path(documents.sparkSession, "tokens")
    _log.info("writing token shards to %s", output_folder)
    shards = write_token_shards(
        documents, output_folder, tokenizer_path, END_ID, word_by_word=True
    )
    return shards.documents("crc32(token_bytes) AS ids_crc32")


def standard_mixture(documents: DataFrame) -> DataFrame:
    """Return each document's length, topic, sampling probability and sampling outcome using ``MARGINS``."""
    return sample_mixture(
        persist_to_shared_folder(with_length_and_topic(documents, ["source", "lang"])),
        MARGINS,
        TOKEN_SHARE,
    ).documents


def token_shards(spark: SparkSession, data_folder: str) -> DataFrame:
    """Tokenize the corpus and return each document's shard location and a checksum of its stored token ids."""
    return tokenize_and_audit(read_corpus_table(spark, data_folder, "documents"))


def near_duplicates(spark: SparkSession, data_folder: str) -> DataFrame:
    """Cluster documents transitively at five-word shingle Jaccard >= 0.85 and flag one to keep per cluster."""
    return find_near_duplicates(
        read_corpus_table(spark, data_folder, "documents"),
        SimilarityConfig(threshold=0.85),
    )


def document_languages(spark: SparkSession, data_folder: str) -> DataFrame:
    """Predict each document's primary language and count its language switches."""
    documents = read_corpus_table(spark, data_folder, "documents")
    return identify_languages(
        documents, fit_language_model(documents.filter(f"NOT {HOLDOUT_CONDITION}"))
    ).selectExpr(
        "doc_id",
        f"{HOLDOUT_CONDITION} AS held_out",
        "lang_pred",
        "score",
        "greatest(size(spans) - 1, 0) AS n_switches",
    )


def source_mixture(spark: SparkSession, data_folder: str) -> DataFrame:
    """Sample documents totalling half the tokens, with flatter source, language and topic distributions."""
    return standard_mixture(read_corpus_table(spark, data_folder, "documents"))


def benchmark_contamination(spark: SparkSession, data_folder: str) -> DataFrame:
    """Measure each document's word 10-gram overlap with the benchmark and summarize the matching items."""
    documents, benchmark = (
        read_corpus_table(spark, data_folder, name)
        for name in ("documents", "benchmark")
    )
    return find_contamination(documents, benchmark, window=10).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "contaminated",
    )


def embedding_duplicates(spark: SparkSession, data_folder: str) -> DataFrame:
    """Cluster embeddings within each label at cosine similarity >= 0.98 and flag one to keep per cluster."""
    return find_embedding_duplicates(
        read_corpus_table(spark, data_folder, "embeddings"),
        threshold=0.98,
        within="label",
    )


def toxicity_scores(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return each document's toxicity score, with the marker words and nearest labelled example that explain it."""
    documents, labels = (
        read_corpus_table(spark, data_folder, name) for name in ("documents", "labels")
    )
    return score_toxicity(
        documents, labels.filter(f"NOT {HOLDOUT_CONDITION}")
    ).selectExpr(
        "doc_id",
        f"{HOLDOUT_CONDITION} AS held_out",
        "score",
        "int(score >= 0.3D) AS predicted",
        "array_join(markers, ',') AS markers",
        "get(neighbours, 0).doc_id AS nearest_example",
    )


def url_verdicts(spark: SparkSession, data_folder: str) -> DataFrame:
    """Classify URLs with ``LISTED_RULES``, falling back to rules mined from the URLs of toxic and low-quality pages.

    Labels are joined to pages on ``doc_id = page_id``.
    """
    pages, labels = (
        read_corpus_table(spark, data_folder, name) for name in ("pages", "labels")
    )
    page_labels = labels.selectExpr(
        "doc_id AS page_id", "toxic = 1 OR quality = 0 AS blocked"
    )
    return classify_urls(
        pages,
        LISTED_RULES,
        mine_rules(pages.select("page_id", "url").join(page_labels, "page_id")),
    )


def archived_pages(spark: SparkSession, data_folder: str) -> DataFrame:
    """Write the pages to a WARC archive and read it back to report which record holds each payload."""
    pages = read_corpus_table(spark, data_folder, "pages")
    header = F.col("header")
    records = archive_pages(
        pages, new_scratch_path(spark, "archive"), CAPTURE_TIME
    ).records()
    return records.select(
        extract_page_id(header, "WARC-Record-ID").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        header_field(header, "WARC-Type").alias("record_type"),
        extract_page_id(header, "WARC-Refers-To").alias("refers_to"),
    )


def repeated_passages(spark: SparkSession, data_folder: str) -> DataFrame:
    """Remove 100-byte substrings seen earlier in the corpus and return per-document removal counts and checksums."""
    return remove_repeats(
        read_corpus_table(spark, data_folder, "documents"), length=100
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_removed",
        "bigint(size(removed_spans)) AS n_spans",
        "sha2(kept_bytes, 256) AS kept_sha256",
    )
