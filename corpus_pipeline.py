"""Five-stage pipeline that turns raw documents into training tokens.

Each stage consumes the full output of the previous one. The first four only filter rows: they preserve all columns,
including extra ones, and return empty output for empty input. The first stage drops rows with a null id and rows whose
text is null or has no letters. The second stage removes duplicate rows.
"""

from pyspark.sql import DataFrame, SparkSession

from holdfast.llm.decontamination import drop_contaminated
from holdfast.llm.joins import anti_join
from holdfast.llm.language_id import fit_language_model, filter_by_language
from holdfast.llm.near_duplicates import drop_near_duplicates
from holdfast.llm.queries import read_corpus_table, standard_mixture, tokenize_and_audit
from holdfast.llm.staging import scratch_tables, persist_to_shared_folder


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents with roughly half or more of their text in one of the corpus's labelled languages."""
    return filter_by_language(docs, fit_language_model(docs))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each near-duplicate cluster, at 80% similarity on five-word shingles."""
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share ten consecutive words with a benchmark item."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents to match the standard source, language and topic proportions."""
    return anti_join(
        docs,
        persist_to_shared_folder(
            standard_mixture(docs).filter("NOT selected").select("doc_id")
        ),
    )


def write_tokens(
    spark: SparkSession, docs: DataFrame, sf_dir: str, token_folder: str | None = None
) -> DataFrame:
    """Write the token shards and return each document's location in them."""
    return tokenize_and_audit(docs, token_folder)


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix_sources),
    ("token_shards", write_tokens),
]


def run(spark: SparkSession, sf_dir: str, token_folder: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each stage's output as Parquet.

    Token shards are written to ``token_folder``, which must be new, or to the shared folder by default.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    with scratch_tables(spark) as materialize:
        for _, stage in STAGES[:-1]:
            docs = materialize(stage(spark, docs, sf_dir))
        return persist_to_shared_folder(write_tokens(spark, docs, sf_dir, token_folder))
