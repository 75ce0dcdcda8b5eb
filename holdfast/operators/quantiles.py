"""Exact order statistics and quantiles, without sorting or shuffling the values.

Spark's exact ``percentile`` collects all distinct values of a group in one task. Instead, each pass here builds a
histogram with a bounded number of cells and keeps the cell containing each target rank. The first pass uses
logarithmic cells, so the value range need not be known. Later passes split the selected cell into equal-width cells,
or into individual values once it is small. Two passes usually suffice for tens of millions of rows, and three for
a trillion.
"""

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.functions.literals import double, identifier, string_array
from holdfast.functions.numbers import finite_or_null
from holdfast.operators.lookups import join_lookup, materialize
from holdfast.operators.ordering import over

# Cells per factor of e in the first pass, subdivisions per cell in later passes, and the maximum row count at which
# a cell is split into individual values.
LOG_CELLS = 64
EVEN_CELLS = 65_536
LISTABLE_ROWS = 500_000


def stack_columns(
    df: DataFrame, columns: Sequence[str | None], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot ``columns`` into ``_column`` (the list index) and ``value``, repeating the ``keep`` columns.

    A ``None`` entry is a placeholder that reserves an index without reading a column.
    """
    columns_sql = ", ".join(identifier(name) if name else "NULL" for name in columns)
    # This coalesce merges no partitions; it only adds a whole-stage codegen boundary. Otherwise, a projection too wide
    # for codegen, such as the full feature set, would also disable it for the far more numerous unpivoted rows.
    codegen_boundary_df = df.coalesce(2**31 - 1)
    return codegen_boundary_df.selectExpr(
        *map(identifier, keep), f"posexplode(array({columns_sql})) AS (_column, value)"
    )


def _aggregate_cells(values: DataFrame, keys: Sequence[str], *cell: str) -> DataFrame:
    return values.groupBy(*keys, *map(F.expr, cell)).agg(
        F.expr("count(*) AS _size"),
        F.expr("min(value) AS _low"),
        F.expr("max(value) AS _high"),
    )


def _select_rank_cells(cells_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Select the cell containing each target rank and make the rank relative to that cell."""
    selected_df = cells_df.filter("_rank > _before AND _rank <= _before + _size")
    return selected_df.selectExpr(
        *map(identifier, keys),
        "n",
        "_target",
        "_rank - _before AS _rank",
        "_size",
        "_low",
        "_high",
    )


def _first_pass(
    values: DataFrame, keys: Sequence[str], ranks: Sequence[str]
) -> DataFrame:
    cells_df = _aggregate_cells(
        values, keys, "value < 0", f"floor(ln(abs(double(value))) * {LOG_CELLS})"
    ).selectExpr(
        "*",
        f"sum(_size) {over(keys, '_low')} - _size AS _before",
        f"sum(_size) {over(keys)} AS n",
    )
    ranks_sql = ", ".join(f"bigint({rank})" for rank in ranks)
    return _select_rank_cells(
        cells_df.selectExpr("*", f"posexplode(array({ranks_sql})) AS (_target, _rank)"),
        keys,
    )


def _next_pass(
    values: DataFrame, keys: Sequence[str], rank_cells_df: DataFrame
) -> DataFrame:
    candidates_df = join_lookup(values, rank_cells_df, keys).filter(
        "value >= _low AND value <= _high"
    )
    cell_index = f"floor(try_divide(value - _low, _high - _low) * {EVEN_CELLS})"
    cells_df = _aggregate_cells(
        candidates_df,
        [*keys, "n", "_target", "_rank"],
        f"if(_size <= {LISTABLE_ROWS}, value, {cell_index})",
    )
    offset_expr = f"sum(_size) {over([*keys, '_target'], '_low')} - _size AS _before"
    return _select_rank_cells(cells_df.selectExpr("*", offset_expr), keys)


def _find_unresolved_columns(rank_cells_df: DataFrame) -> set[int]:
    """Return the indices of columns that need another pass because a rank's cell has multiple distinct values."""
    unresolved_df = rank_cells_df.filter("_low < _high").select("_column")
    return {
        index
        for (index,) in (
            unresolved_df if rank_cells_df.isLocal() else unresolved_df.distinct()
        ).collect()
    }


def values_at_ranks(
    df: DataFrame,
    columns: Sequence[str],
    ranks: Mapping[str, str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Return the values at the given ranks among the sorted non-null values of each column and group.

    ``ranks`` maps an output name to a SQL expression for a 1-based rank, which may reference the ``by`` columns and
    ``n``, the value count. The columns must be finite and share one numeric type. The result contains ``by``,
    ``column_name``, ``n`` and the named values, which are null for out-of-range ranks. A row is omitted if all its
    ranks are out of range.
    """

    def unpivot_values(column_indices: Collection[int]) -> DataFrame:
        selected_columns = [
            name if index in column_indices else None
            for index, name in enumerate(columns)
        ]
        return stack_columns(df, selected_columns, by).filter("value IS NOT NULL")

    keys = [*by, "_column"]
    rank_cells_df = materialize(
        _first_pass(unpivot_values(range(len(columns))), keys, list(ranks.values()))
    )
    while unresolved := _find_unresolved_columns(rank_cells_df):
        refined_df = _next_pass(unpivot_values(unresolved), keys, rank_cells_df)
        rank_cells_df = materialize(
            refined_df.union(
                rank_cells_df.filter(
                    f"_column NOT IN ({', '.join(map(str, unresolved))})"
                )
            )
        )
    name_expr = F.expr(f"{string_array(columns)}[_column] AS column_name")
    value_exprs = [
        F.expr(f"max(if(_target = {i}, _low, NULL)) AS {identifier(alias)}")
        for i, alias in enumerate(ranks)
    ]
    return (
        (rank_cells_df.coalesce(1) if rank_cells_df.isLocal() else rank_cells_df)
        .groupBy(*by, name_expr, "n")
        .agg(*value_exprs)
    )


def select_finite_doubles(
    df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Select the ``keep`` columns, then ``columns`` as doubles with NaN and infinities replaced by null."""
    return df.selectExpr(
        *map(identifier, keep),
        *(f"{finite_or_null(name)} AS {name}" for name in map(identifier, columns)),
    )


def exact_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    probabilities: Mapping[str, float],
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute linearly interpolated quantiles of the finite values: the third quartile of 1, 2, 3 and 10 is 4.75.

    The result contains ``by``, ``column_name`` and one column per entry of ``probabilities``. A row is omitted if
    the column has no finite values in that group.
    """
    ranks, quantile_exprs = {}, []
    for name, probability in probabilities.items():
        position = f"({double(probability)} * (n - 1))"
        lower, upper = f"{name}_below", f"{name}_above"
        ranks |= {lower: f"floor({position}) + 1", upper: f"ceil({position}) + 1"}
        quantile_exprs.append(
            f"{lower} + ({upper} - {lower}) * ({position} - floor({position})) AS {name}"
        )
    bounds_df = values_at_ranks(
        select_finite_doubles(df, columns, by), columns, ranks, by
    )
    return bounds_df.selectExpr(*map(identifier, by), "column_name", *quantile_exprs)


def summarize_columns(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = (), **aggregates: str
) -> DataFrame:
    """Compute summary statistics per group and ``column_name`` in a single scan.

    The result contains ``value_count`` (finite values), ``gap_count`` (null, NaN and infinite values), ``min_value``,
    ``max_value`` and any additional ``aggregates``, given as SQL expressions over ``value``.
    """
    agg_exprs = {
        "value_count": "count(value)",
        "gap_count": "count(*) - count(value)",
        "min_value": "min(value)",
        "max_value": "max(value)",
        **aggregates,
    }
    values_df = stack_columns(select_finite_doubles(df, columns, by), columns, by)
    summary_df = values_df.groupBy(*by, "_column").agg(
        *(F.expr(f"{expr} AS {name}") for name, expr in agg_exprs.items())
    )
    return summary_df.selectExpr(
        *map(identifier, by),
        f"{string_array(columns)}[_column] AS column_name",
        *agg_exprs,
    )
