"""Tests for request validation, feature drift, and JSON and CSV parsing. Malformed inputs are synthetic."""

import json
import math

import pytest

from holdfast import schema
from holdfast.operators.monitoring import feature_drift
from tests.support import NAN, column, create_dataframe, player, records, make_request


def test_drift_is_zero_when_unchanged_and_null_without_baseline(spark):
    train = create_dataframe(
        spark, [player(n, total_spending_usd=NAN) for n in range(5)], schema.PLAYERS
    )
    requests = create_dataframe(
        spark, [make_request(1, friend_count=30)] * 2, schema.SCORE_REQUESTS
    )
    psi_by_column = {
        row["column_name"]: row["psi"]
        for row in records(feature_drift(train, requests))
    }
    assert psi_by_column.pop("total_spending_usd") is None
    assert psi_by_column.pop("friend_count") == pytest.approx(
        2 * 0.9999 * math.log(10_000)
    )
    assert set(psi_by_column.values()) == {0}
