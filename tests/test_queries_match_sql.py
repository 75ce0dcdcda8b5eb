"""Tests that each query with reference SQL returns the same rows as DuckDB on the same tables."""

import importlib
import importlib.util

import pyarrow.compute as pc
import pytest

from holdfast.queries.registry import all_queries
from holdfast.schema import TABLES
from tests.support import assert_same_rows, run_sql, write_tables


def get_expected_sql(name: str, query) -> str | None:
    module = f"{query.__module__}_sql"
    return (
        getattr(importlib.import_module(module), name.upper(), None)
        if importlib.util.find_spec(module)
        else None
    )


CASES = {
    name: (query, sql)
    for name, query in all_queries().items()
    if (sql := get_expected_sql(name, query))
}

# One query for each use of an operator whose execution strategy depends on input size.
SIZE_DEPENDENT_QUERIES = [
    "build_feature_tables",
    "model_matrix",
    "describe_players",
    "segment_churn_overview",
    "roc_curve",
    "evaluation_by_segment",
    "backtest_predictions",
    "best_campaign_threshold",
    "campaign_targets",
    "risk_transitions",
]

# Reports with a fixed set of rows still return them when the input is empty.
EMPTY_INPUT_ROW_COUNTS = {
    "build_feature_tables": 0,
    "roc_curve": 0,
    "explore_players": 1,
    "churn_rates": 2,
    "backtest_predictions": 2,
    "describe_players": 13,
    "leakage_audit": 94,
}


def assert_query_matches_sql(spark, name: str, folder: str) -> None:
    query, sql = CASES[name]
    actual = query(spark, folder).toArrow()
    expected = run_sql(sql, folder)
    assert expected.num_rows > 0
    if name == "leakage_audit":
        # Spark and DuckDB logarithms differ in the last digit, which affects whether ln 2 + ln 6 ties with ln 3 + ln 4.
        is_social_score = pc.field("feature") == "social_score"
        assert_same_rows(
            actual.filter(is_social_score),
            expected.filter(is_social_score),
            tolerance=1e-4,
        )
        actual = actual.filter(~is_social_score)
        expected = expected.filter(~is_social_score)
    assert_same_rows(actual, expected)


@pytest.mark.parametrize("name", CASES)
def test_query_matches_sql_on_sample_data(spark, medium_data, name):
    assert_query_matches_sql(spark, name, medium_data)


@pytest.mark.parametrize("name", CASES)
def test_query_matches_sql_on_edge_case_data(spark, awkward_data, name):
    assert_query_matches_sql(spark, name, awkward_data)


@pytest.mark.parametrize("name", SIZE_DEPENDENT_QUERIES)
def test_query_matches_sql_with_large_table_strategy(
    spark, awkward_data, as_if_huge, name
):
    assert_query_matches_sql(spark, name, awkward_data)


@pytest.mark.parametrize(("name", "rows"), EMPTY_INPUT_ROW_COUNTS.items())
def test_query_row_count_on_empty_tables(spark, tmp_path, name, rows):
    query, _ = CASES[name]
    assert (
        len(
            query(
                spark, write_tables(tmp_path, **{table: [] for table in TABLES})
            ).collect()
        )
        == rows
    )
