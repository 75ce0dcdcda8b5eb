"""Tests for the invariants of train/test splits and cross-validation folds."""

import math
from collections import Counter

import numpy as np
import pytest

from holdfast.operators import splits
from tests.support import (
    assert_exactly_stratified,
    assert_same_rows,
    create_dataframe,
    records,
)

ACCOUNTS_SCHEMA = "player_key long, segment string"


@pytest.mark.parametrize("count", [0, 1, 6, 15])
def test_stratified_split_handles_small_inputs(spark, count):
    accounts = create_dataframe(
        spark,
        [{"player_key": n, "segment": [None, "", "a"][n % 3]} for n in range(count)],
        ACCOUNTS_SCHEMA,
    )
    assert_exactly_stratified(records(splits.stratified_split(accounts, "player_key")))


def test_stratified_split_is_independent_of_partitioning_and_strategy(spark, request):
    rows = [
        {"player_key": 7 * n, "segment": None if n % 3 == 0 else f"note {n % 40}"}
        for n in range(500)
    ]
    baseline = splits.stratified_split(
        create_dataframe(spark, rows, ACCOUNTS_SCHEMA, 1), "player_key"
    ).toArrow()
    reseeded = splits.stratified_split(
        create_dataframe(spark, rows, ACCOUNTS_SCHEMA, 1), "player_key", seed=7
    )
    assert records(reseeded, "player_key") != baseline.sort_by("player_key").to_pylist()
    request.getfixturevalue("as_if_huge")
    assert_exactly_stratified(baseline.to_pylist())
    assert_same_rows(
        splits.stratified_split(
            create_dataframe(spark, rows[::-1], ACCOUNTS_SCHEMA, 7), "player_key"
        ),
        baseline,
    )


def test_stable_split_preserves_assignments_when_rows_are_added(spark):
    overlapping_df = splits.stable_split(spark.range(1000), "id").filter(
        "id BETWEEN 100 AND 299"
    )
    assert_same_rows(overlapping_df, splits.stable_split(spark.range(100, 300), "id"))


def test_stratified_folds_are_balanced_and_deterministic(spark, as_if_huge):
    rows = [{"id": f"P{n}", "label": int(n % 7 == 0)} for n in range(123)]
    first_run, second_run = (
        records(
            splits.stratified_folds(
                create_dataframe(spark, rows, "id string, label int", n),
                "id",
                "label",
                5,
            ),
            "id",
        )
        for n in (1, 6)
    )
    assert first_run == second_run
    for label in (0, 1):
        fold_sizes = Counter(row["fold"] for row in first_run if row["label"] == label)
        assert sorted(fold_sizes) == [1, 2, 3, 4, 5]
        assert max(fold_sizes.values()) - min(fold_sizes.values()) <= 1


@pytest.mark.parametrize("share", [0, 1, -0.2])
def test_stable_split_rejects_invalid_test_fraction(spark, share):
    with pytest.raises(ValueError, match="test share"):
        splits.stable_split(spark.range(3), "id", share)
