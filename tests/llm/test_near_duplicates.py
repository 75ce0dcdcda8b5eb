import itertools
import random

import numpy as np
import pytest

from holdfast.llm import set_sketch
from holdfast.llm.components import connected_components
from holdfast.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicates,
)
from holdfast.llm.staging import scratch_tables
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    mutate_text,
    create_empty_documents,
    generate_text,
    find_connected_components,
)
from tests.support import column, create_dataframe


def brute_force_near_duplicates(texts: dict, threshold_pct: int) -> dict:
    shingles = {}
    for doc_id, text in texts.items():
        words = (text or "").encode().lower().split()
        shingles[doc_id] = {
            tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))
        }
    overlaps = (
        (a, b, len(shingles[a] & shingles[b]))
        for a, b in itertools.combinations(shingles, 2)
    )
    edges = [
        (a, b)
        for a, b, n in overlaps
        if n and 100 * n >= threshold_pct * (len(shingles[a]) + len(shingles[b]) - n)
    ]
    return {
        doc_id: {
            "n_shingles": len(shingles[doc_id]),
            "component_id": component_id,
            "kept": component_id == doc_id,
        }
        for doc_id, component_id in find_connected_components(shingles, edges).items()
    }


def sketches(*sets: np.ndarray) -> np.ndarray:
    return set_sketch.build_sketches(
        np.concatenate(sets), np.cumsum([0, *map(len, sets)]), 1_024
    )


def test_merged_sketches_equal_sketch_of_union():
    elements = np.random.default_rng(1).integers(0, 2**64, 900, np.uint64)
    first, second, empty, union = sketches(
        elements[:600], elements[400:], elements[:0], elements
    )
    assert np.array_equal(set_sketch.merge(first, second), union)
    assert np.array_equal(set_sketch.merge(first, empty), first)


@pytest.mark.parametrize(
    ("first_end", "second_start"),
    [(500, 500), (900, 400), (950, 100), (1_000, 150), (1_000, 0)],
)
def test_maximum_likelihood_estimate_approximates_jaccard_similarity(
    first_end, second_start
):
    elements = np.random.default_rng(2).integers(0, 2**64, 1_000, np.uint64)
    sketch_pair = sketches(elements[:first_end], elements[second_start:])
    likelihood = set_sketch.JointLikelihood(
        sketch_pair[:1],
        sketch_pair[1:],
        np.array([first_end]),
        np.array([1_000 - second_start]),
    )
    similarity = (first_end - second_start) / 1_000
    assert likelihood.estimate()[0] == pytest.approx(similarity, abs=0.05)
    assert likelihood.may_reach(0.85)[0] == (similarity >= 0.85)


@pytest.mark.parametrize("union", [20, 200])
def test_lsh_bands_and_likelihood_filter_recall_pairs_at_threshold(union):
    config = SimilarityConfig(0.85)
    n_pairs = 5_000
    offset = union // 20
    elements = np.random.default_rng(3).integers(0, 2**64, (n_pairs, union), np.uint64)
    sides = elements[:, offset:], elements[:, : -2 * offset]
    first, second = (
        set_sketch.build_sketches(
            side.ravel(),
            side.shape[1] * np.arange(n_pairs + 1),
            config.bands * config.band_registers,
        )
        for side in sides
    )
    equal_bands = (first == second).reshape(n_pairs, config.bands, -1).all(axis=2)
    assert equal_bands.mean() == pytest.approx(0.85**config.band_registers, abs=0.01)
    assert equal_bands.any(axis=1).all()
    sizes = (np.full(n_pairs, side.shape[1]) for side in sides)
    assert set_sketch.JointLikelihood(first, second, *sizes).may_reach(0.85).all()


def test_connected_components_on_long_chain_and_star_graph(spark, tiny_limits):
    chain = random.Random(3).sample(range(120), 120)
    edges = [
        *itertools.pairwise(chain),
        *((999, leaf) for leaf in range(200, 260)),
        (500, 500),
        (7, chain[0]),
    ]
    expected = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    with scratch_tables(spark) as store:
        result_df = connected_components(
            create_dataframe(
                spark, [{"a": a, "b": b} for a, b in edges], "a long, b long"
            ),
            store,
        )
        assert sorted(map(tuple, result_df.collect())) == sorted(
            pair for pair in expected.items() if pair[0] != pair[1]
        )


def test_duplicate_clusters_match_brute_force(spark, any_limits):
    rng = random.Random(4)
    base_text = generate_text(rng, 150)
    long_text = generate_text(rng, 40_000)
    edit_chain = [generate_text(rng, 120)]
    for _ in range(12):
        edit_chain.append(mutate_text(rng, edit_chain[-1], 1))
    unique_words = [f"w{n}" for n in range(24)]
    boundary_texts = [
        " ".join(unique_words),
        " ".join(unique_words[:21]),
        " ".join(unique_words[4:]),
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "a  B\nc D",
        "äöü",
        *edit_chain,
        long_text,
        mutate_text(rng, long_text, 50),
        *boundary_texts,
    ]
    texts += [base_text] * 15 + [
        mutate_text(rng, base_text, rng.randint(1, 4)) for _ in range(50)
    ]
    texts = dict(zip(rng.sample(range(-50, 500), len(texts)), texts))
    docs_df = documents(spark, texts)
    result_df = find_near_duplicates(
        docs_df.union(docs_df.filter("doc_id % 5 = 0")), SimilarityConfig(0.85)
    )
    assert collect_by_id(result_df) == brute_force_near_duplicates(texts, 85)
    assert result_df.count() == len(texts)


def test_finds_duplicate_pair_when_neither_matches_first_document_in_bucket(spark):
    rng = random.Random(5)
    shared_prefix = generate_text(rng, 400)
    texts = {n: f"{shared_prefix} {generate_text(rng, 90)}" for n in range(30)} | {
        50: f"{shared_prefix} one",
        51: f"{shared_prefix} two",
    }
    result_df = find_near_duplicates(documents(spark, texts), SimilarityConfig(0.85))
    assert collect_by_id(
        result_df.filter("NOT kept").select("doc_id", "component_id")
    ) == {51: {"component_id": 50}}


def test_deduplication_keeps_one_row_per_cluster_and_preserves_columns(spark):
    docs_df = documents(
        spark, {1: "same few words", 2: "Same few words", 3: None, 4: None}
    )
    deduplicated_df = drop_near_duplicates(docs_df.union(docs_df))
    assert deduplicated_df.columns == docs_df.columns
    assert column(deduplicated_df, "doc_id", "doc_id") == [1, 3, 4]


def test_empty_corpus_returns_no_rows(spark):
    assert find_near_duplicates(create_empty_documents(spark)).collect() == []
