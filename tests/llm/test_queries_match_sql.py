"""Check corpus queries that have a SQL equivalent against DuckDB, including on synthetic edge cases."""

import random

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from holdfast.llm import queries, queries_sql
from tests.llm.corpus import EDGE_CASE_TEXTS, mutate_text, generate_text
from tests.support import INF, NAN, assert_same_rows, read_arrow_table

CASES = [
    (queries.near_duplicates, queries_sql.NEAR_DUPLICATES),
    (queries.benchmark_contamination, queries_sql.BENCHMARK_CONTAMINATION),
    (queries.embedding_duplicates, queries_sql.EMBEDDING_DUPLICATES),
    (queries.archived_pages, queries_sql.ARCHIVED_PAGES),
]


@pytest.fixture(scope="module")
def odd_corpus(tmp_path_factory) -> str:
    rng = random.Random(8)
    data_dir = tmp_path_factory.mktemp("odd-corpus")
    base_text = generate_text(rng, 200)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        base_text,
        base_text.upper(),
        *(mutate_text(rng, base_text, n_edits) for n_edits in range(12)),
    ]
    items = [
        None,
        "",
        "X",
        "b c",
        base_text[:200],
        base_text[:200],
        base_text[500:900],
        f"{base_text[:30]} unseen {base_text[300:400]}",
    ]
    vectors = [
        None,
        [],
        [0, 0],
        [1, None],
        [1, NAN],
        [1, INF],
        [1, 2],
        [2, 4],
        [1, 2, 0],
    ] * 4
    vectors += (1 + np.random.default_rng(8).normal(0, 0.2, (60, 8))).tolist()
    tables = {
        "documents": {"doc_id": range(len(texts)), "text": texts},
        "pages": {
            "page_id": range(-3, len(texts) - 3),
            "url": texts[::-1],
            "html": texts,
        },
        "benchmark": {"item_id": range(5, 5 + len(items)), "text": items},
        "embeddings": {
            "vec_id": range(len(vectors)),
            "embedding": pa.array(vectors, pa.list_(pa.float32())),
            "label": rng.choices([None, 1, 1, 1, 2], k=len(vectors)),
        },
    }
    for name, columns in tables.items():
        pq.write_table(pa.table(columns), data_dir / f"{name}.parquet")
    return str(data_dir)


@pytest.mark.parametrize("tables", ["medium_data", "odd_corpus"])
@pytest.mark.parametrize(
    ("query", "sql"), CASES, ids=[query.__name__ for query, _ in CASES]
)
def test_query_matches_sql(spark, request, tables, query, sql):
    data_dir = request.getfixturevalue(tables)
    with duckdb.connect() as connection:
        for name in ("documents", "pages", "benchmark", "embeddings"):
            connection.from_arrow(read_arrow_table(data_dir, name)).create(name)
        assert_same_rows(query(spark, data_dir), connection.sql(sql).to_arrow_table())
