"""Compute row numbers, running totals and lead values for groups of any size.

A standard window sorts each group in a single task. These operators range-partition the rows and split them into
slices of bounded size. Windows run within each slice, and a per-slice summary propagates totals and lead values
across slice boundaries.

The sort keys must be unique within each group. This makes results deterministic and allows rows with tied values to
be spread across partitions.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from holdfast.functions.literals import identifier
from holdfast.operators.lookups import join_groups, materialize
from holdfast.sources.workspace import checkpoint

SLICE, POSITION = "_slice", "_position"
SLICE_ROWS = 2**20

Order = Sequence[str | Column]


def with_sorted_slices(df: DataFrame, order: Order) -> DataFrame:
    """Sort rows and add an increasing, non-consecutive ``POSITION`` and a ``SLICE`` of at most ``SLICE_ROWS`` rows.

    Range boundaries are resampled on each execution, so checkpoint the result before reusing it.
    """
    ordered = df.repartitionByRange(*order).sortWithinPartitions(*order)
    indexed = ordered.selectExpr("*", f"monotonically_increasing_id() AS {POSITION}")
    return indexed.selectExpr("*", f"{POSITION} div {SLICE_ROWS} AS {SLICE}")


def over(partition_by: Sequence[str], order: str | None = None) -> str:
    """Build the SQL ``OVER`` clause for a window."""
    clauses = (
        [f"PARTITION BY {', '.join(map(identifier, partition_by))}"]
        if partition_by
        else []
    )
    return f"OVER ({' '.join(clauses + ([f'ORDER BY {order}'] if order else []))})"


def with_running_totals(
    df: DataFrame,
    order: Order,
    by: Sequence[str] = (),
    sums: Sequence[str] = (),
    ahead: Sequence[str] = (),
) -> DataFrame:
    """Sort each group by ``order`` and add the following columns:

    - ``place``, the 1-based row number;
    - for each column ``x`` in ``sums``, the inclusive cumulative sum ``running_x`` and the group total ``total_x``;
    - for each column ``x`` in ``ahead``, the lead value ``next_x``, which is null for the group's last row.

    Columns in ``sums`` and ``ahead`` must not contain nulls. If both are empty, one shuffle is needed instead of two.
    """
    sliced = checkpoint(with_sorted_slices(df, [*by, *order]))
    keys = [SLICE, *by]
    within_slice = over(keys, POSITION)
    across_slices = over(by, SLICE)
    slice_stats = sliced.groupBy(*keys).agg(
        F.expr("count(*) AS _rows"),
        F.expr(f"max({POSITION}) AS _last_position"),
        *(F.expr(f"sum({name}) AS _sum_{name}") for name in sums),
        *(F.expr(f"min_by({name}, {POSITION}) AS _first_{name}") for name in ahead),
    )
    offsets = materialize(
        slice_stats.selectExpr(
            *map(identifier, keys),
            f"sum(_rows) {across_slices} - _last_position AS _place_offset",
            *(
                f"sum(_sum_{name}) {across_slices} - _sum_{name} AS _before_{name}"
                for name in sums
            ),
            *(f"sum(_sum_{name}) {over(by)} AS total_{name}" for name in sums),
            *(
                f"lead(_first_{name}) {across_slices} AS _after_{name}"
                for name in ahead
            ),
        )
    )
    windowed = sliced.selectExpr(
        "*",
        *(f"sum({name}) {within_slice} AS _running_{name}" for name in sums),
        *(f"lead({name}) {within_slice} AS _next_{name}" for name in ahead),
    )
    return join_groups(
        windowed, F.broadcast(offsets) if offsets.isLocal() else offsets, keys
    ).selectExpr(
        *map(identifier, df.columns),
        f"{POSITION} + _place_offset AS place",
        *(f"_before_{name} + _running_{name} AS running_{name}" for name in sums),
        *(f"total_{name}" for name in sums),
        *(f"coalesce(_next_{name}, _after_{name}) AS next_{name}" for name in ahead),
    )


def with_row_number(df: DataFrame, order: Order, by: Sequence[str] = ()) -> DataFrame:
    """Add ``place``, the 1-based row number within each group. Local relations are small enough to skip slicing."""
    if df.isLocal():
        window = Window.partitionBy(*by).orderBy(*order)
        return df.coalesce(1).withColumn(
            "place", F.row_number().over(window).cast("long")
        )
    return with_running_totals(df, order, by)


def get_latest_records(
    df: DataFrame, keys: Sequence[str], version_columns: Sequence[str]
) -> DataFrame:
    """Return the record with the highest version for each key.

    Uses an aggregation instead of a window, so each task keeps only one candidate per key before the shuffle.
    """
    values = ", ".join(identifier(name) for name in df.columns if name not in keys)
    latest = F.expr(
        f"max_by(struct({values}), struct({', '.join(map(identifier, version_columns))})) AS _newest"
    )
    return (
        df.groupBy(*keys)
        .agg(latest)
        .selectExpr(
            *(
                identifier(name) if name in keys else f"_newest.{identifier(name)}"
                for name in df.columns
            )
        )
    )
