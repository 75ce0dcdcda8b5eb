import random

import numpy as np
import pytest

from holdfast.llm import block_max, queries
from holdfast.llm.arrays import lengths_to_offsets
from holdfast.llm.block_max import BlockMaxIndex, SparseRows
from holdfast.llm.toxicity import score_toxicity, tf_idf
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    mutate_text,
    is_held_out,
    create_empty_documents,
    generate_text,
    copy_with_modified_holdout,
    words,
)
from tests.support import column, create_dataframe, pairwise_auc, read_arrow_table

# Synthetic insults.
INSULTS = ["grob", "zilch", "vexing", "blarg", "quoz"]


def labels(spark, labels_by_id: dict):
    return create_dataframe(
        spark,
        [{"doc_id": doc_id, "toxic": label} for doc_id, label in labels_by_id.items()],
        "doc_id long, toxic int",
    )


def generate_comment(rng: random.Random, n_words: int, n_insults: int) -> str:
    tokens = words(rng, n_words) + rng.choices(INSULTS, k=n_insults)
    return " ".join(rng.sample(tokens, len(tokens)))


def generate_sparse_vectors(
    rng: np.random.Generator, n_vectors: int, idf: np.ndarray
) -> SparseRows:
    counts = rng.integers(1, 3, (n_vectors, len(idf))) * (
        rng.random((n_vectors, len(idf))) < 1 / np.arange(1, len(idf) + 1)
    )
    return tf_idf(
        SparseRows(
            counts.nonzero()[1],
            counts[counts > 0],
            lengths_to_offsets((counts > 0).sum(axis=1)),
        ),
        idf,
    )


@pytest.mark.parametrize(("examples", "block"), [(3, 128), (700, 4), (700, 128)])
def test_index_returns_exact_nearest_neighbours(monkeypatch, examples, block):
    monkeypatch.setattr(block_max, "BLOCK_EXAMPLES", block)
    rng = np.random.default_rng(1)
    idf = rng.uniform(1, 5, 30)
    indexed_vectors = generate_sparse_vectors(rng, examples, idf)
    query_vectors = generate_sparse_vectors(rng, 1_500, idf)
    neighbours, cosines = BlockMaxIndex(indexed_vectors, 30).nearest(query_vectors, 10)
    cosine_matrix = query_vectors.dense(30) @ indexed_vectors.dense(30).T
    np.testing.assert_allclose(cosines, -np.sort(-cosine_matrix)[:, :10], atol=1e-11)
    np.testing.assert_allclose(
        cosines, np.take_along_axis(cosine_matrix, neighbours, axis=1), atol=1e-11
    )
    assert (np.diff(neighbours)[np.diff(cosines) == 0] > 0).all()


def test_unseen_texts_get_calibrated_scores_with_evidence(spark):
    rng = random.Random(2)
    is_toxic = {n: n % 5 == 0 for n in range(1_500)}
    texts = {
        n: generate_comment(
            rng,
            rng.randrange(60, 200),
            rng.randint(3, 6) if is_toxic[n] else n % 9 == 0,
        )
        for n in is_toxic
    }
    # Mislabel 10% of the toxic texts as non-toxic, and add many near-duplicates of one text, all labelled toxic.
    noisy_labels = {
        n: int(is_toxic[n] and n % 50 > 0) for n in range(1_000)
    } | dict.fromkeys(range(2_000, 2_200), 1)
    texts |= {n: mutate_text(rng, texts[5], 1) for n in range(2_000, 2_200)} | dict(
        enumerate(EDGE_CASE_TEXTS, -20)
    )
    texts |= {
        3_000: f"{generate_text(rng, 50_000)} {generate_comment(rng, 10_000, 2_500)}",
        3_001: generate_text(rng, 60_000),
        3_002: texts[1],
    }
    docs_df = documents(spark, texts)
    labels_df = labels(spark, noisy_labels | {-20: None, -19: 7, 9_999: 1, None: 1})
    predictions = collect_by_id(
        score_toxicity(docs_df.union(docs_df.filter("doc_id < 9")), labels_df)
    )

    assert predictions.keys() == texts.keys()
    assert np.mean(
        [predictions[n]["score"] for n in range(1_000, 1_500) if is_toxic[n]]
    ) == pytest.approx(0.9, abs=0.08)
    assert (
        np.mean(
            [
                (predictions[n]["score"] >= 0.3) == is_toxic[n]
                for n in range(1_000, 1_500)
            ]
        )
        >= 0.98
    )
    assert all(
        0 <= predictions[n]["score"] < 0.3
        for n in [3_001, *range(-20, -20 + len(EDGE_CASE_TEXTS))]
    )
    assert predictions[3_000]["score"] > 0.3 and predictions[3_002] == predictions[1]
    assert set(predictions[3_000]["markers"]) == {f"{word[:4]}*" for word in INSULTS}
    assert predictions[10]["neighbours"][0] == {
        "doc_id": 10,
        "cosine": pytest.approx(1),
        "toxic_share": 1,
    }


@pytest.mark.parametrize("toxic", [{}, {1: 0}, {1: 0, 2: 0}, {1: 1, 2: 1}])
def test_handles_single_class_or_empty_labels(spark, toxic):
    scores = column(
        score_toxicity(
            documents(spark, {1: "a b", 2: "c", 3: None}), labels(spark, toxic)
        ),
        "score",
    )
    assert [score > 0.5 for score in scores] == [any(toxic.values())] * 3


def test_empty_corpus_returns_no_rows(spark):
    assert (
        score_toxicity(create_empty_documents(spark), labels(spark, {1: 1})).collect()
        == []
    )


def test_query_meets_auc_and_accuracy_thresholds_on_held_out_documents(
    spark, medium_data, tmp_path
):
    copy_with_modified_holdout(medium_data, tmp_path, "documents", held_out={})
    predictions = collect_by_id(
        queries.toxicity_scores(
            spark,
            copy_with_modified_holdout(
                medium_data, tmp_path, "labels", held_out={"toxic": 1}
            ),
        )
    )
    held_out_rows = [
        row
        for row in read_arrow_table(medium_data, "labels").to_pylist()
        if is_held_out(row["doc_id"])
    ]
    assert len(predictions) == 1_000
    assert all(
        row["predicted"] == (row["score"] >= 0.3) for row in predictions.values()
    )
    assert all(
        row["held_out"] == is_held_out(doc_id) for doc_id, row in predictions.items()
    )
    assert (
        pairwise_auc(
            [row["toxic"] for row in held_out_rows],
            [predictions[row["doc_id"]]["score"] for row in held_out_rows],
        )
        >= 0.93
    )
    assert (
        np.mean(
            [
                row["toxic"] == predictions[row["doc_id"]]["predicted"]
                for row in held_out_rows
            ]
        )
        >= 0.95
    )
