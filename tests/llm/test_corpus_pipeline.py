import random
from functools import partial

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from holdfast.llm.token_shards import TokenShards
from tests.llm.corpus import (
    documents,
    mutate_text,
    create_empty_documents,
    generate_text,
)
from tests.support import records


@pytest.fixture
def leak(tmp_path) -> str:
    text = generate_text(random.Random(1), 30)
    pq.write_table(
        pa.table({"item_id": [1], "text": [text]}), tmp_path / "benchmark.parquet"
    )
    return text


def test_each_stage_drops_expected_rows_and_preserves_the_rest(
    spark, tmp_path, monkeypatch, leak
):
    rng = random.Random(2)
    clean_rows = [
        {
            "doc_id": n,
            "text": generate_text(rng, 150, lang),
            "lang": lang,
            "source": rng.choice(["hot", "hot", "cold", None]),
        }
        for n, lang in enumerate(["aa", "aa", "bb"] * 40)
    ]
    bad_texts = [
        None,
        "",
        "12 34",
        clean_rows[0]["text"],
        mutate_text(rng, clean_rows[1]["text"], 2),
        f"{generate_text(rng, 90)} {leak}",
    ]
    docs_df = documents(
        spark,
        [
            *clean_rows,
            clean_rows[2],
            *({"doc_id": n, "text": text} for n, text in enumerate(bad_texts, 200)),
        ],
    )
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    input_rows, ids_by_stage = records(docs_df), {}

    def run_and_record_stage(name, stage, *args):
        result_df = stage(*args)
        rows = records(result_df, "doc_id")
        assert all(row in input_rows for row in rows)
        ids_by_stage[name] = [row["doc_id"] for row in rows]
        return result_df

    stages = [
        (name, partial(run_and_record_stage, name, stage))
        for name, stage in corpus_pipeline.STAGES
    ]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    output_rows = records(
        corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "tokens")), "doc_id"
    )

    assert ids_by_stage["language_id"] == [*range(3), *range(2, 120), 203, 204, 205]
    assert ids_by_stage["near_duplicates"] == [*range(120), 205]
    assert ids_by_stage["decontamination"] == list(range(120))
    assert 40 < len(ids_by_stage["mixing"]) < 80
    assert TokenShards(spark, str(tmp_path / "tokens")).count(2) == len(output_rows)
    assert [row["doc_id"] for row in output_rows] == ids_by_stage["mixing"]
    assert [row["start"] for row in output_rows] == [
        0,
        *(row["start"] + row["n_tokens"] for row in output_rows[:-1]),
    ]


def test_empty_corpus_returns_no_rows(spark, tmp_path, leak):
    create_empty_documents(spark).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
