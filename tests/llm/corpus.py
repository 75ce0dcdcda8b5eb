"""Small test corpora and shared helpers. All texts are synthetic."""

import os
import random
import zlib
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tests.support import create_dataframe, records, read_arrow_table

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Column names the operators also use, for testing name collisions.
CONFLICTING_COLUMNS = (
    "size",
    "start",
    "score",
    "kept",
    "component_id",
    "label",
    "shard",
    "topic",
    "spans",
    "_salt",
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "x",
    "!?!",
    "12 34",
    "nul\x00byte",
    "ÄÖÜ İ ẞ e\u0301 日本語\u00a0🙂",
    "A b C d",
]

SYLLABLES = {
    "aa": ["ka", "lo", "mi", "nu", "ta", "ke", "su", "ra"],
    "bb": ["sch", "ü", "ber", "ung", "pf", "ei", "tz", "ach"],
    "cc": ["да", "ни", "ко", "ро", "сть", "ве", "жу", "ли"],
}


def words(rng: random.Random, count: int, language: str = "aa") -> list[str]:
    return [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(count)
    ]


def generate_text(rng: random.Random, n_words: int, language: str = "aa") -> str:
    return " ".join(words(rng, n_words, language))


def mutate_text(rng: random.Random, text: str, n_edits: int) -> str:
    tokens = text.split(" ")
    for index in rng.sample(range(len(tokens)), n_edits):
        tokens[index] = f"edit{rng.randrange(10**6)}"
    return " ".join(tokens)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.selectExpr(
        "*",
        *(
            f"'extra' AS {name}"
            for name in CONFLICTING_COLUMNS
            if name not in df.columns
        ),
    )


def documents(
    spark: SparkSession, texts: dict[int, str | None] | list[dict]
) -> DataFrame:
    """Create a documents DataFrame from texts or rows, adding conflicting columns and one row with a null ID."""
    rows = (
        [{"doc_id": doc_id, "text": text} for doc_id, text in texts.items()]
        if isinstance(texts, dict)
        else texts
    )
    return with_conflicting_columns(
        create_dataframe(
            spark, [*rows, {"text": "a row without an id"}], DOCUMENTS_SCHEMA
        )
    )


def create_empty_documents(spark: SparkSession) -> DataFrame:
    return create_dataframe(spark, [], DOCUMENTS_SCHEMA)


def collect_by_id(df: DataFrame, id_column: str | None = None) -> dict[int, dict]:
    """Map each ID (the first column by default) to its remaining columns. Rows sharing an ID must be identical."""
    rows_by_id = {}
    id_column = id_column or df.columns[0]
    for row in records(df):
        assert rows_by_id.setdefault(row.pop(id_column), row) == row
    return rows_by_id


def is_held_out(doc_id: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % 4 == 2


def copy_with_modified_holdout(
    source_dir: str, output_dir: Path, table_name: str, held_out: dict
) -> str:
    """Copy a table to `output_dir`, applying the `held_out` overrides to held-out rows, and return the directory."""
    rows = [
        row | held_out if is_held_out(row["doc_id"]) else row
        for row in read_arrow_table(source_dir, table_name).to_pylist()
    ]
    pq.write_table(pa.Table.from_pylist(rows), output_dir / f"{table_name}.parquet")
    return str(output_dir)


def get_tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def find_connected_components(nodes, edges) -> dict[int, int]:
    component_ids = {node: node for node in nodes}
    while unmerged_edges := [
        (a, b) for a, b in edges if component_ids[a] != component_ids[b]
    ]:
        for a, b in unmerged_edges:
            component_ids[a] = component_ids[b] = min(
                component_ids[a], component_ids[b]
            )
    return component_ids
