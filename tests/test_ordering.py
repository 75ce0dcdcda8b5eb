"""Tests for ranks, running totals, lookups and quantiles against Python reference results."""

import itertools
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from holdfast.operators import lookups, ordering, score_slices
from holdfast.operators.quantiles import exact_quantiles, values_at_ranks
from tests.support import INF, NAN, create_dataframe, get_physical_plan, records


@pytest.fixture(params=["small", "huge"])
def either_size(request):
    if request.param == "huge":
        request.getfixturevalue("as_if_huge")


def generate_skewed_rows(num_rows: int) -> list[dict]:
    rng = random.Random(3)
    groups = ["hot"] * 6 + [None, None, "", "a", "b", "c"]
    return [
        {"id": n, "g": rng.choice(groups), "v": rng.choice([5, 5, rng.randrange(40)])}
        for n in range(num_rows)
    ]


def test_with_running_totals_adds_ranks_totals_and_lead_values(spark, either_size):
    rows = generate_skewed_rows(200)
    actual = ordering.with_running_totals(
        create_dataframe(spark, rows, "id long, g string, v long"),
        [F.desc("v"), "id"],
        ["g"],
        sums=["v"],
        ahead=["id"],
    )
    expected = []
    for group in {row["g"] for row in rows}:
        group_rows = sorted(
            (row for row in rows if row["g"] == group),
            key=lambda row: (-row["v"], row["id"]),
        )
        totals = list(itertools.accumulate(row["v"] for row in group_rows))
        next_ids = [row["id"] for row in group_rows[1:]] + [None]
        for i, row in enumerate(group_rows):
            added_columns = {
                "place": i + 1,
                "running_v": totals[i],
                "total_v": totals[-1],
                "next_id": next_ids[i],
            }
            expected.append(row | added_columns)
    assert records(actual, "id") == sorted(expected, key=lambda row: row["id"])


def test_slice_size_is_bounded_when_all_values_tie(spark, as_if_huge):
    tied_df = spark.range(100).selectExpr("id", "1 AS v")
    slice_sizes = (
        ordering.with_sorted_slices(tied_df, ["v", "id"])
        .groupBy(ordering.SLICE)
        .count()
    )
    assert slice_sizes.selectExpr("max(count)", "sum(count)").first()[:] == (
        ordering.SLICE_ROWS,
        100,
    )


def test_slices_of_tied_and_clustered_scores_are_bounded_and_ordered(
    spark, monkeypatch
):
    monkeypatch.setattr(score_slices, "SLICE_SCORES", 50)
    clustered_scores = spark.range(9_000).selectExpr(
        "if(id % 3 = 0, 0.25D, 0.5D + id * 1e-15) AS score"
    )
    slices = score_slices.with_score_slice(clustered_scores).groupBy(ordering.SLICE)
    stats = (
        slices.agg(F.count_distinct("score"), F.min("score"), F.max("score"))
        .orderBy(ordering.SLICE)
        .collect()
    )
    assert max(row[1] for row in stats) < 10 * 50
    assert all(lower[3] < higher[2] for lower, higher in itertools.pairwise(stats))


def test_materialize_computes_large_table_once(spark, monkeypatch):
    monkeypatch.setattr(lookups, "SMALL_ROWS", 10)
    row_counter = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            row_counter.add(len(batch))
            yield batch

    assert (
        lookups.materialize(spark.range(50).mapInArrow(count_rows, "id long")).count()
        == row_counter.value
        == 50
    )


def test_join_lookup_matches_null_keys_and_keeps_unmatched_rows(spark, either_size):
    rows = generate_skewed_rows(120)
    labels = {"hot": 1, None: 2, "": 3, "a": 4, "unused": 5}
    lookup_df = lookups.materialize(
        create_dataframe(
            spark,
            [{"g": g, "label": n} for g, n in labels.items()],
            "g string, label int",
        )
    )
    joined = lookups.join_lookup(
        create_dataframe(spark, rows, "id long, g string, v long"), lookup_df, ["g"]
    )
    assert records(joined, "id") == [
        {**row, "label": labels.get(row["g"])} for row in rows
    ]


def test_materialize_collects_only_tables_within_size_limits(spark, monkeypatch):
    monkeypatch.setattr(lookups, "SMALL_ROWS", 10)
    monkeypatch.setattr(lookups, "SMALL_BYTES", 1000)
    over_row_limit = spark.range(11)
    over_byte_limit = spark.range(3).selectExpr("repeat('x', 500) AS note")
    assert lookups.materialize(spark.range(10)).isLocal()
    for df in (over_row_limit, over_byte_limit):
        materialized = lookups.materialize(df)
        assert not materialized.isLocal()
        assert materialized.count() == df.count()


def test_get_latest_records_uses_partial_aggregation(spark):
    rows = generate_skewed_rows(90)
    latest_df = ordering.get_latest_records(
        create_dataframe(spark, rows, "id long, g string, v long"), ["g"], ["v", "id"]
    )
    expected = {
        row["g"]: row for row in sorted(rows, key=lambda row: (row["v"], row["id"]))
    }
    assert {row["g"]: row for row in records(latest_df)} == expected
    assert "partial_max_by" in get_physical_plan(latest_df)


def test_exact_quantiles_match_numpy_on_edge_case_distributions(spark, either_size):
    rng = np.random.default_rng(5)
    samples = {
        "textbook": [1.0, 2.0, 3.0, 10.0],
        "single": [-4.5],
        "signed zeros": [0.0, -0.0, 0.0, -1e-320, 1e-320],
        "mostly tied": [7.0] * 150 + list(rng.normal(7, 1, 50)),
        "crowded": list(0.5 + rng.integers(0, 900, 200) * 2.0**-53),
        "all magnitudes": list(
            rng.choice([-1, 1], 200) * 10.0 ** rng.uniform(-300, 300, 200)
        ),
        None: list(rng.normal(-3, 0.001, 201)),
    }
    probabilities = {
        "least": 0.0,
        "low": 0.01,
        "middle": 0.5,
        "upper": 0.75,
        "greatest": 1.0,
    }
    rows = [
        {"g": g, "v": v}
        for g, values in {**samples, "only gaps": []}.items()
        for v in [*values, None, NAN, INF]
    ]
    quantiles = exact_quantiles(
        create_dataframe(spark, rows, "g string, v double"), ["v"], probabilities, ["g"]
    )
    actual = {row["g"]: row for row in records(quantiles)}
    assert actual.keys() == samples.keys()
    assert actual["textbook"]["upper"] == 4.75
    for group, values in samples.items():
        expected = np.quantile(values, list(probabilities.values()))
        np.testing.assert_allclose(
            [actual[group][name] for name in probabilities],
            expected,
            rtol=1e-13,
            err_msg=str(group),
        )


def test_values_at_ranks_preserves_int64_precision(spark, either_size):
    values = [2**62 + n for n in range(60)] + [-(2**63), 2**63 - 1]
    ranks = {"first": "1", "tenth": "10", "last": "n", "beyond": "n + 1"}
    (row,) = records(
        values_at_ranks(
            create_dataframe(spark, [{"v": v} for v in values], "v long"), ["v"], ranks
        )
    )
    assert [row[name] for name in ("n", *ranks)] == [
        62,
        -(2**63),
        2**62 + 8,
        2**63 - 1,
        None,
    ]
