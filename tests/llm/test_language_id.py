import itertools
import random

import numpy as np
import pytest

from holdfast.llm import crf, language_id, queries
from holdfast.llm.crf import forward_backward
from holdfast.llm.language_id import (
    fit_language_model,
    identify_languages,
    filter_by_language,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    collect_by_id,
    documents,
    is_held_out,
    create_empty_documents,
    generate_text,
    copy_with_modified_holdout,
)
from tests.support import column, read_arrow_table


@pytest.fixture(scope="module")
def labelled(spark):
    rng = random.Random(1)
    texts = [
        (generate_text(rng, 80, language), language) for language in [*SYLLABLES] * 30
    ]
    texts += [
        (generate_text(rng, 50), None),
        (None, "nothing but null"),
        ("12 34", "nothing but digits"),
    ]
    return documents(
        spark,
        [
            {"doc_id": n, "text": text, "lang": lang}
            for n, (text, lang) in enumerate(texts)
        ],
    )


@pytest.fixture(scope="module")
def model(labelled):
    return fit_language_model(labelled)


def test_forward_backward_matches_brute_force():
    rng = np.random.default_rng(1)
    offsets = np.array([0, 2, 2, 7, 8, 11])
    scores = rng.normal(0, 2, (11, 3))
    transitions = rng.normal(size=(3, 3))
    marginals = np.zeros_like(scores)
    transition_counts = np.zeros_like(transitions)
    for start, end in itertools.pairwise(offsets):
        paths = [
            np.array(path, int)
            for path in itertools.product(range(3), repeat=end - start)
        ]
        path_weights = np.exp(
            [
                scores[range(start, end), p].sum() + transitions[p[:-1], p[1:]].sum()
                for p in paths
            ]
        )
        for path, probability in zip(paths, path_weights / path_weights.sum()):
            marginals[np.arange(start, end), path] += probability
            np.add.at(transition_counts, (path[:-1], path[1:]), probability)
    for actual, expected in zip(
        forward_backward(scores, offsets, transitions), (marginals, transition_counts)
    ):
        np.testing.assert_allclose(actual, expected)


def test_model_learns_self_transitions_and_is_independent_of_partitioning(
    labelled, model
):
    assert model.languages == tuple(SYLLABLES)
    assert model.field.transitions.argmax(axis=1).tolist() == [0, 1, 2]
    refitted_model = fit_language_model(labelled.union(labelled).repartition(7))
    assert np.array_equal(refitted_model.field.weights, model.field.weights)


def test_labels_spans_in_mixed_language_text(spark, model):
    rng = random.Random(2)
    expected_spans = [("aa", 20), ("bb", 50), ("cc", 6), ("aa", 10)]
    text = " … ".join(
        generate_text(rng, n_words, language).upper()
        for language, n_words in expected_spans
    )
    prediction = collect_by_id(identify_languages(documents(spark, {1: text}), model))[
        1
    ]
    assert [
        (span["lang"], span["n_words"]) for span in prediction["spans"]
    ] == expected_spans
    assert prediction["lang_pred"] == "bb" and 0.5 < prediction["score"] < 0.75


def test_trains_on_large_sample_in_batches(labelled, monkeypatch):
    monkeypatch.setattr(crf, "BATCH_CELLS", 5_000)
    predictions_df = identify_languages(
        labelled.filter("doc_id < 90"), fit_language_model(labelled)
    )
    assert column(predictions_df, "lang_pred", "doc_id") == [*SYLLABLES] * 30


def test_classifies_long_text_without_truncation(spark, model):
    rng = random.Random(3)
    texts = {
        1: f"{generate_text(rng, 20_000)} {generate_text(rng, 40_000, 'cc')}",
        2: "sch" * 100_000,
    }
    assert column(
        identify_languages(documents(spark, texts), model), "lang_pred", "doc_id"
    ) == ["cc", "bb"]


def test_texts_without_letters_are_undetermined(spark, model):
    texts = dict(enumerate([*EDGE_CASE_TEXTS, "🙂 — ½"]))
    docs_df = documents(spark, texts)
    predictions = collect_by_id(
        identify_languages(docs_df.union(docs_df).repartition(20), model)
    )
    assert predictions.keys() == texts.keys()
    for doc_id, row in predictions.items():
        if any(map(str.isalpha, texts[doc_id] or "")):
            assert row["lang_pred"] in SYLLABLES and 0 < row["score"] <= 1
        else:
            assert row == {"lang_pred": "und", "score": 0, "spans": []}


def test_filter_drops_rejected_documents_and_preserves_columns(spark, model):
    rng = random.Random(4)
    mixed_text = " ".join(
        generate_text(rng, 60, language)[:200] for language in SYLLABLES
    )
    docs_df = documents(
        spark,
        {
            1: generate_text(rng, 30),
            2: generate_text(rng, 30, "bb"),
            3: mixed_text,
            4: None,
        },
    )
    filtered_df = filter_by_language(docs_df, model)
    assert (filtered_df.columns, column(filtered_df, "doc_id", "doc_id")) == (
        docs_df.columns,
        [1, 2],
    )
    assert column(filter_by_language(docs_df, model, languages=["bb"]), "doc_id") == [2]


def test_model_without_training_data_predicts_undetermined(spark, model):
    empty_model = fit_language_model(create_empty_documents(spark))
    assert column(
        identify_languages(documents(spark, {1: "some words"}), empty_model),
        "lang_pred",
    ) == ["und"]
    assert column(
        filter_by_language(documents(spark, {1: "some words", 2: "12"}), empty_model),
        "doc_id",
    ) == [1]
    assert identify_languages(create_empty_documents(spark), model).collect() == []


def test_rejects_too_many_language_labels(labelled, monkeypatch):
    monkeypatch.setattr(language_id, "MOST_LANGUAGES", 2)
    with pytest.raises(ValueError, match="more than 2 languages"):
        fit_language_model(labelled)


def test_query_is_accurate_on_held_out_documents(spark, medium_data, tmp_path):
    true_labels = {
        row["doc_id"]: row["lang"]
        for row in read_arrow_table(medium_data, "documents").to_pylist()
    }
    data_dir = copy_with_modified_holdout(
        medium_data, tmp_path, "documents", held_out={"lang": "wrong"}
    )
    predictions = collect_by_id(queries.document_languages(spark, data_dir))
    assert {doc_id: row["held_out"] for doc_id, row in predictions.items()} == {
        key: is_held_out(key) for key in true_labels
    }
    assert (
        np.mean(
            [
                row["lang_pred"] == true_labels[key]
                for key, row in predictions.items()
                if row["held_out"]
            ]
        )
        >= 0.98
    )
