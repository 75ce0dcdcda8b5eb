"""Test helpers for building small inputs and comparing results. All player data is synthetic."""

import math
from collections import Counter
from datetime import UTC, date, datetime
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from holdfast import schema

NAN, INF = float("nan"), float("inf")

TYPICAL_PLAYER = {
    "player_id": "P7001",
    "segment": "Regular",
    "days_since_registration": 70,
    "total_playtime_hours": 49.0,
    "session_frequency_per_week": 4.9,
    "avg_session_duration_min": 48.0,
    "total_spending_usd": 24.0,
    "days_since_last_login": 2,
    "achievement_count": 60,
    "friend_count": 9,
    "chat_messages_sent": 40,
    "in_game_purchases_count": 2,
    "level_reached": 19,
}


def at(
    month: int,
    day: int,
    hour: int = 0,
    minute: int = 0,
    second: int = 0,
    microsecond: int = 0,
) -> datetime:
    return datetime(2026, month, day, hour, minute, second, microsecond, tzinfo=UTC)


def player(index: int = 0, **overrides) -> dict:
    labels = {"churned_7day": 0, "churned_30day": 0, "source_file": "train"}
    identity = {"player_id": f"P{index:04}", "registration_date": date(2025, 12, 21)}
    return {**TYPICAL_PLAYER, **identity, **labels, **overrides}


def make_request(request_id: int, **overrides) -> dict:
    return {
        **TYPICAL_PLAYER,
        "request_id": request_id,
        "sent_at": at(2, 1),
        "received_at": at(2, 1),
        **overrides,
    }


def create_arrow_table(rows: list[dict], spark_schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(spark_schema))


def create_dataframe(
    spark: SparkSession,
    rows: list[dict],
    spark_schema: StructType | str,
    num_partitions: int = 3,
) -> DataFrame:
    """Create a repartitioned DataFrame from dicts. Columns missing from a row are null."""
    spark_schema = (
        StructType.fromDDL(spark_schema)
        if isinstance(spark_schema, str)
        else spark_schema
    )
    return spark.createDataFrame(
        create_arrow_table(rows, spark_schema), spark_schema
    ).repartition(num_partitions)


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Write standard tables to a folder as Parquet and return the folder path."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, rows in tables.items():
        pq.write_table(
            create_arrow_table(rows, schema.TABLES[name]), folder / f"{name}.parquet"
        )
    return str(folder)


def read_arrow_table(folder: str, table_name: str) -> pa.Table:
    return pq.read_table(f"{folder}/{table_name}.parquet")


def records(df: DataFrame, *order_by: str) -> list[dict]:
    table = df.toArrow()
    return (
        table.sort_by([(name, "ascending") for name in order_by]) if order_by else table
    ).to_pylist()


def column(df: DataFrame, column_name: str, *order_by: str) -> list:
    return [record[column_name] for record in records(df, *order_by)]


def run_sql(sql: str, folder: str) -> pa.Table:
    """Run a DuckDB query against the standard tables in a folder."""
    with duckdb.connect() as connection:
        for name in schema.TABLES:
            if Path(folder, f"{name}.parquet").exists():
                connection.from_arrow(read_arrow_table(folder, name)).create(name)
        return connection.sql(sql).to_arrow_table()


def _normalize_for_comparison(data: DataFrame | pa.Table) -> pa.Table:
    table = data.toArrow() if isinstance(data, DataFrame) else data
    dtypes = [
        pa.timestamp("us", "UTC") if pa.types.is_timestamp(dtype) else dtype
        for dtype in table.schema.types
    ]
    table = table.cast(pa.schema(zip(table.column_names, dtypes, strict=True)))
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by(
        [
            (field.name, "ascending")
            for field in sort_fields
            if not pa.types.is_nested(field.type)
        ]
    )


def assert_same_rows(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    tolerance: float = 1e-9,
) -> None:
    """Assert that schemas and rows match, ignoring row order. Null and NaN are treated as distinct."""
    actual = _normalize_for_comparison(actual)
    expected = _normalize_for_comparison(expected)
    assert actual.schema == expected.schema
    assert actual.num_rows == expected.num_rows
    for name in actual.column_names:
        if pa.types.is_floating(actual[name].type):
            assert (
                actual[name].is_null().equals(expected[name].is_null())
            ), f"nulls of {name}"
            np.testing.assert_allclose(
                actual[name],
                expected[name],
                rtol=tolerance,
                atol=tolerance,
                err_msg=name,
            )
        else:
            assert actual[name].to_pylist() == expected[name].to_pylist(), name


def assert_exactly_stratified(rows: list[dict]) -> None:
    """Assert that the test split has 20% of the rows, allocated across segments by the largest remainder method."""
    segment_sizes = Counter(row["segment"] for row in rows)
    test_counts = Counter(row["segment"] for row in rows if row["data_split"] == "test")
    test_size = math.ceil(len(rows) / 5)
    assert test_counts.total() == test_size
    remainders = {0: [], 1: []}
    for segment, size in segment_sizes.items():
        floor, remainder = divmod(test_size * size, len(rows))
        remainders[test_counts[segment] - floor].append(remainder)
    assert max(remainders[0], default=0) <= min(remainders[1], default=len(rows))


def pairwise_auc(labels, scores) -> float | None:
    """Compute ROC AUC by comparing the scores of every churned/non-churned pair."""
    labels = np.asarray(labels)
    scores = np.asarray(scores, dtype=float)
    differences = scores[labels == 1][:, None] - scores[labels == 0][None, :]
    return float((np.sign(differences).mean() + 1) / 2) if differences.size else None


def get_physical_plan(df: DataFrame) -> str:
    """Execute the query and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


def get_shuffle_row_counts(df: DataFrame) -> list[int]:
    """Execute the query and return rows written per shuffle, in ascending order. Reused shuffles count once."""
    df.collect()
    stack = [df._jdf.queryExecution().executedPlan()]
    row_counts = {}
    while stack:
        node = stack.pop()
        name = node.nodeName()
        if name == "Exchange":
            row_counts[node.id()] = (
                node.metrics().apply("shuffleRecordsWritten").value()
            )
        if name == "AdaptiveSparkPlan":
            stack.append(node.executedPlan())
        elif name.endswith("QueryStage"):
            stack.append(node.plan())
        else:
            stack += [node.children().apply(i) for i in range(node.children().size())]
    return sorted(row_counts.values())
