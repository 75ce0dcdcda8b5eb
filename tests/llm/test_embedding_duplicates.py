import itertools
import math

import numpy as np
import pytest

from holdfast.llm.embedding_duplicates import StableHashing, find_embedding_duplicates
from tests.llm.corpus import (
    collect_by_id,
    find_connected_components,
    with_conflicting_columns,
)
from tests.support import INF, NAN, column, create_dataframe

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<double>, label int"


def brute_force_embedding_duplicates(rows: list[dict]) -> dict:
    def is_duplicate_pair(a: dict, b: dict) -> bool:
        x, y = (np.array(row["embedding"] or [], float) for row in (a, b))
        comparable = (
            a["label"] is not None and a["label"] == b["label"] and len(x) == len(y)
        )
        if not (comparable and np.isfinite([x, y]).all() and x.any() and y.any()):
            return False
        return x / math.hypot(*x) @ (y / math.hypot(*y)) >= 0.98

    edges = [
        (a["vec_id"], b["vec_id"])
        for a, b in itertools.combinations(rows, 2)
        if is_duplicate_pair(a, b)
    ]
    return {
        vec_id: {
            "n_links": sum(vec_id in edge for edge in edges),
            "component_id": component_id,
            "kept": vec_id == component_id,
        }
        for vec_id, component_id in find_connected_components(
            [row["vec_id"] for row in rows], edges
        ).items()
    }


def test_edge_counts_and_components_match_brute_force(spark, any_limits):
    rng = np.random.default_rng(1)
    centroid = rng.normal(size=16)
    vectors = [
        *rng.normal(size=(40, 16)),
        *(centroid + rng.normal(0, 0.09, (70, 16))),
        *[centroid] * 25,
    ]
    vectors = [vector.tolist() for vector in vectors] + [
        [math.cos(n / 5), math.sin(n / 5)] for n in range(14)
    ]
    vectors += [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [NAN, 1.0],
        [INF, 0.0],
        [1e300, 0.0],
        [1e-300, 0.0],
        [1.0, 0, 0],
    ] * 2
    ids = rng.permutation(len(vectors)).tolist()
    labels = rng.choice([None, 1, 2], len(vectors), p=[0.05, 0.85, 0.1])
    rows = [
        {"vec_id": n - 9, "embedding": vector, "label": label}
        for n, vector, label in zip(ids, vectors, labels)
    ]
    embeddings_df = with_conflicting_columns(
        create_dataframe(
            spark,
            [*rows, *rows[::4], {"embedding": vectors[50], "label": 1}],
            EMBEDDINGS_SCHEMA,
        )
    )
    result_df = find_embedding_duplicates(embeddings_df, within="label")
    assert collect_by_id(result_df) == brute_force_embedding_duplicates(rows)
    assert result_df.count() == len(rows)


def test_compares_all_vectors_without_grouping_column(spark):
    rows = [
        {"vec_id": n, "embedding": [n + 1.0, n + 1.0], "label": label}
        for n, label in enumerate([1, 2, None])
    ]
    assert column(
        find_embedding_duplicates(create_dataframe(spark, rows, EMBEDDINGS_SCHEMA)),
        "n_links",
    ) == [2, 2, 2]


@pytest.mark.parametrize("vectors", [1_000, 10**9])
def test_lsh_recalls_pairs_at_threshold_with_few_false_positives(vectors):
    directions = np.linalg.qr(np.random.default_rng(2).normal(size=(500, 64, 2)))[0]
    base = directions[..., 0]
    orthogonal = directions[..., 1]
    lsh = StableHashing.sized_for(0.98, vectors, 1e-7)
    similar_buckets = lsh.buckets(0.98 * base + math.sqrt(1 - 0.98**2) * orthogonal)
    assert (lsh.buckets(base) == similar_buckets).any(axis=1).all()
    assert (lsh.buckets(base) == lsh.buckets(orthogonal)).mean() < 1e-3


def test_empty_input_returns_no_rows(spark):
    assert (
        find_embedding_duplicates(
            create_dataframe(spark, [], EMBEDDINGS_SCHEMA), within="label"
        ).collect()
        == []
    )
