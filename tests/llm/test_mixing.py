import numpy as np
import pytest

from holdfast.llm import mixing, queries
from holdfast.llm.mixing import Margin, sample_mixture, rake
from holdfast.llm.topics import with_length_and_topic
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    create_empty_documents,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, records


@pytest.fixture(scope="module")
def corpus(spark):
    """Create a skewed corpus where one source has a third of the rows and a different language distribution."""
    docs_df = spark.range(30_000).selectExpr(
        "id AS doc_id",
        "CASE WHEN id % 3 = 0 THEN 'hot' WHEN id % 10 > 0 THEN 'small' || id % 7 END AS source",
        "if(pmod(hash(id), 10) < if(id % 3 = 0, 8, 4), 'aa', 'bb') AS lang",
        "string(pmod(hash(id, 1), 3)) AS topic",
        "nullif(pmod(hash(id, 2), 400), 7) - 2 AS n_tokens",
    )
    return with_conflicting_columns(docs_df)


def compute_token_shares(df, column: str, weight_expr: str) -> dict:
    token_totals = dict(
        df.selectExpr(column, f"n_tokens * {weight_expr} AS tokens")
        .groupBy(column)
        .sum("tokens")
        .collect()
    )
    return {
        value: tokens / sum(token_totals.values())
        for value, tokens in token_totals.items()
    }


def test_raking_matches_margins_and_preserves_odds_ratio():
    tokens = np.array([400.0, 100, 200, 300])
    rows = np.array([0, 0, 1, 1])
    columns = np.array([0, 1, 0, 1])
    fitted = (
        tokens * rake(tokens, [rows, columns], [np.array([60, 40]), np.array([30, 70])])
    ).reshape(2, 2)
    assert [*fitted.sum(axis=1), *fitted.sum(axis=0)] == pytest.approx([60, 40, 30, 70])
    assert fitted[0, 0] * fitted[1, 1] / (fitted[0, 1] * fitted[1, 0]) == pytest.approx(
        6
    )


def test_sample_matches_three_margins_simultaneously(corpus):
    target_shares = {
        "source": {"hot": 0.2, None: 0.1},
        "lang": {"aa": 0.5, "bb": 0.5},
        "topic": {"0": 0.4, "1": 0.35},
    }
    margins = [Margin(name, shares) for name, shares in target_shares.items()]
    mixture_df, report_df = sample_mixture(corpus, margins, token_share=0.3)
    for name, shares in target_shares.items():
        expected, sampled = compute_token_shares(
            mixture_df, name, "probability"
        ), compute_token_shares(mixture_df, name, "int(selected)")
        assert {value: expected[value] for value in shares} == pytest.approx(
            shares, abs=1e-8
        )
        assert {value: sampled[value] for value in shares} == pytest.approx(
            shares, abs=0.02
        )
    assert compute_token_shares(mixture_df, "selected", "1")[True] == pytest.approx(
        0.3, abs=0.01
    )
    assert all(
        row["expected"] == pytest.approx(row["target"]) for row in records(report_df)
    )
    assert collect_by_id(
        sample_mixture(corpus.repartition(5), margins, 0.3).documents
    ) == collect_by_id(mixture_df)
    assert collect_by_id(
        sample_mixture(corpus, margins, 0.3, seed=1).documents
    ) != collect_by_id(mixture_df)


def test_selects_entire_category_when_target_exceeds_available_tokens(corpus):
    mixture_df = sample_mixture(
        corpus, [Margin("source", {"hot": 0.9, "absent": 0.05})], token_share=0.5
    ).documents
    assert mixture_df.filter("source = 'hot' AND NOT selected").isEmpty()
    assert mixture_df.selectExpr("sum(n_tokens * probability) / sum(n_tokens)").first()[
        0
    ] == pytest.approx(0.5)


def test_high_cardinality_margin_has_target_per_value(spark):
    columns = (
        "id AS doc_id",
        "if(id < 3000, -1, id % 3000) AS size",
        "9 + id % 50 AS n_tokens",
    )
    docs_df = spark.range(9_000).selectExpr(*columns)
    mixture_df = sample_mixture(
        docs_df, [Margin("size", exponent=0)], token_share=0.1
    ).documents
    assert compute_token_shares(mixture_df, "size", "probability") == pytest.approx(
        dict.fromkeys(range(-1, 3_000), 1 / 3_001)
    )
    assert mixture_df.filter("probability > 0").count() == 9_000


def test_full_token_budget_selects_all_documents(corpus):
    mixture_df = sample_mixture(
        corpus,
        [Margin("lang", exponent=0.7), Margin("source", exponent=0.5)],
        token_share=1,
    ).documents
    assert mixture_df.filter("selected").count() == 30_000


def test_distributed_raking_matches_in_memory_raking(corpus, tiny_limits, monkeypatch):
    margins = [Margin("lang", {"aa": 0.3}), Margin("source", exponent=0)]
    in_memory = sample_mixture(corpus, margins, token_share=0.76, sweeps=3)
    assert not in_memory.documents.filter("probability = 1").isEmpty()
    monkeypatch.setattr(mixing, "LOCAL_CELLS", 0)
    for distributed_df, expected_df in zip(
        sample_mixture(corpus, margins, token_share=0.76, sweeps=3), in_memory
    ):
        assert_same_rows(distributed_df, expected_df)


def test_distributed_raking_stops_on_convergence(corpus, monkeypatch):
    monkeypatch.setattr(mixing, "LOCAL_CELLS", 0)
    mixture_df = sample_mixture(
        corpus, [Margin("source", {"hot": 0.2})], token_share=0.3
    ).documents
    assert compute_token_shares(mixture_df, "source", "probability")[
        "hot"
    ] == pytest.approx(0.2)


def test_rejects_shares_summing_above_one():
    with pytest.raises(ValueError, match="more than 1"):
        Margin("lang", {"aa": 0.7, "bb": 0.7})


def test_topic_assignment_uses_full_text(spark):
    texts = {
        1: "word " * 500_000 + "PASSWORD=made-up",
        2: "call the court",
        3: "call or email the court",
        4: None,
    }
    actual = records(with_length_and_topic(documents(spark, texts), []), "doc_id")
    expected = [(500_003, "computing"), (3, "legal"), (5, "contact"), (0, "general")]
    assert [(row["n_tokens"], row["topic"]) for row in actual] == expected


def test_handles_edge_cases_duplicates_and_empty_input(spark):
    docs_df = documents(spark, dict(enumerate(EDGE_CASE_TEXTS)))
    actual = collect_by_id(queries.standard_mixture(docs_df.union(docs_df)))
    assert [row["probability"] for row in actual.values()] == pytest.approx(
        [0.5] * len(EDGE_CASE_TEXTS)
    )
    assert queries.standard_mixture(create_empty_documents(spark)).collect() == []


def test_query_smooths_language_distribution(spark, medium_data):
    mixture_df = queries.source_mixture(spark, medium_data)
    smoothed = {
        lang: share**0.7
        for lang, share in compute_token_shares(mixture_df, "lang", "1").items()
    }
    expected = {
        lang: share / sum(smoothed.values()) for lang, share in smoothed.items()
    }
    assert compute_token_shares(mixture_df, "lang", "probability") == pytest.approx(
        expected, abs=1e-6
    )
    assert mixture_df.count() == 1_000
