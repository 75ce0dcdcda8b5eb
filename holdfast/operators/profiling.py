"""Profiling for numeric columns. Null, NaN and infinite values are excluded per column."""

import itertools
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.functions.literals import (
    column_array,
    double,
    identifier,
    inline_rows,
    text,
)
from holdfast.functions.numbers import clip, ratio_or_null
from holdfast.operators.lookups import join_lookup, materialize, fill_missing_keys
from holdfast.operators.preparation import numeric_columns
from holdfast.operators.quantiles import (
    exact_quantiles,
    select_finite_doubles,
    summarize_columns,
)
from holdfast.operators.sketches import approximate_quantiles
from holdfast.session import run_concurrently
from holdfast.sources.tables import create_local_dataframe

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}
QUARTILES_AND_TAILS = {"p01": 0.01, **QUARTILES, "p99": 0.99}


def preview(df: DataFrame, key: str, num_rows: int = 5) -> DataFrame:
    """Return the first rows ordered by key, each with the table's ``row_count`` and ``column_count``."""
    shape_exprs = [f"{df.count()}L AS row_count", f"{len(df.columns)} AS column_count"]
    return df.orderBy(key).limit(num_rows).selectExpr(*shape_exprs, "*")


def _fill_missing_column_summaries(
    summary_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    return fill_missing_keys(
        summary_df, {"column_name": columns}, zeros=["value_count"]
    )


def describe(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Compute the count, mean, sample standard deviation, min, max and exact quartiles of each numeric column."""
    columns = columns or numeric_columns(df)
    moments_df, quartiles_df = run_concurrently(
        df.sparkSession,
        lambda: materialize(
            summarize_columns(
                df, columns, mean_value="avg(value)", std_dev="stddev(value)"
            )
        ),
        lambda: materialize(exact_quantiles(df, columns, QUARTILES)),
    )
    return _fill_missing_column_summaries(
        join_lookup(moments_df, quartiles_df, ["column_name"]), columns
    ).selectExpr(
        "column_name",
        "value_count",
        "mean_value",
        "std_dev",
        "min_value",
        *QUARTILES,
        "max_value",
    )


def describe_approximately(
    df: DataFrame, columns: Sequence[str] | None = None
) -> DataFrame:
    """Compute the exact count, min and max, and approximate quartiles and tail percentiles, in a single pass."""
    columns = columns or numeric_columns(df)
    summary_df = _fill_missing_column_summaries(
        approximate_quantiles(df, columns, QUARTILES_AND_TAILS), columns
    )
    return summary_df.selectExpr(
        "column_name", "value_count", "min_value", *QUARTILES_AND_TAILS, "max_value"
    )


def _correlations(df: DataFrame, pairs: Sequence[tuple[str, str]]) -> DataFrame:
    """Compute the Pearson correlation of each column pair, using only rows where both values are finite."""
    columns = list(dict.fromkeys(itertools.chain(*pairs)))
    index_pairs = [(columns.index(x), columns.index(y)) for x, y in pairs]
    array_df = select_finite_doubles(df, columns).selectExpr(
        f"{column_array(columns)} AS numbers"
    )
    stacked_df = array_df.selectExpr(
        "numbers", inline_rows({"i": str(i), "j": str(j)} for i, j in index_pairs)
    )
    values_df = stacked_df.selectExpr(
        "i", "j", "numbers[i] AS x", "numbers[j] AS y"
    ).filter("x IS NOT NULL AND y IS NOT NULL")
    # Detect constant columns by min and max, since merging partial moments can leave a tiny nonzero variance.
    has_variance = "min(x) < max(x) AND min(y) < max(y)"
    pearson_expr = clip(
        ratio_or_null("covar_pop(x, y)", "stddev_pop(x) * stddev_pop(y)"), -1, 1
    )
    correlations_df = values_df.groupBy("i", "j").agg(
        F.expr("count(*) AS pair_rows"),
        F.expr(
            f"if({has_variance}, if(i = j, 1, {pearson_expr}), NULL) AS correlation"
        ),
    )
    pairs_df = create_local_dataframe(
        df.sparkSession,
        [(*indices, *pair) for indices, pair in zip(index_pairs, pairs, strict=True)],
        "i int, j int, column_x string, column_y string",
    )
    return pairs_df.join(F.broadcast(correlations_df), ["i", "j"], "left").selectExpr(
        "column_x", "column_y", "coalesce(pair_rows, 0) AS pair_rows", "correlation"
    )


def correlation_matrix(
    df: DataFrame, columns: Sequence[str] | None = None
) -> DataFrame:
    """Return one row per ordered pair of numeric columns. The correlation is null if either column is constant."""
    upper_triangle_df = _correlations(
        df,
        list(
            itertools.combinations_with_replacement(columns or numeric_columns(df), 2)
        ),
    )
    symmetric_pairs = "array(struct(column_x, column_y), struct(column_y AS column_x, column_x AS column_y))"
    return upper_triangle_df.selectExpr(
        f"inline(array_distinct({symmetric_pairs}))", "pair_rows", "correlation"
    )


def target_correlations(
    df: DataFrame, target: str, columns: Sequence[str] | None = None
) -> DataFrame:
    """Compute only the rows of ``correlation_matrix`` whose ``column_y`` is the target."""
    return _correlations(
        df, [(name, target) for name in columns or numeric_columns(df)]
    )


def top_correlations(
    correlations_df: DataFrame, target: str, top: int = 10
) -> DataFrame:
    """Return the columns with the highest signed correlation with the target, ranking the target itself first."""
    order_by = f"column_x = {text(target)} DESC, correlation DESC NULLS LAST, column_x"
    ranked_df = correlations_df.filter(f"column_y = {text(target)}").selectExpr(
        f"row_number() OVER (PARTITION BY column_y ORDER BY {order_by}) AS place",
        "column_x AS column_name",
        "correlation",
    )
    return ranked_df.filter(f"place <= {top}")


def histograms(df: DataFrame, columns: Sequence[str], bins: int = 50) -> DataFrame:
    """Count values in equal-width bins between each column's min and max, including empty bins.

    The last bin includes its upper edge. For a constant column, the range extends 0.5 on either side of the value.
    """
    values_df = select_finite_doubles(df, columns)
    min_max_row = values_df.selectExpr(
        *(f"array(min({name}), max({name}))" for name in map(identifier, columns))
    ).first()
    ranges = {
        name: (
            (low - 0.5, high + 0.5) if low is not None and low == high else (low, high)
        )
        for name, (low, high) in zip(columns, min_max_row, strict=True)
    }

    def build_bin_expr(name: str) -> str:
        low, high = map(double, ranges[name])
        bin_index = (
            f"floor(try_divide({bins} * ({identifier(name)} - {low}), {high} - {low}))"
        )
        return (
            f"if({identifier(name)} IS NULL, NULL, int(least({bin_index}, {bins - 1})))"
        )

    binned_df = values_df.selectExpr(
        inline_rows(
            {"column_name": text(name), "bin_no": build_bin_expr(name)}
            for name in columns
        )
    )
    counts_df = binned_df.groupBy("column_name", "bin_no").count()
    bin_edges = [
        (name, i, low + i * (high - low) / bins, low + (i + 1) * (high - low) / bins)
        for name, (low, high) in ranges.items()
        if low is not None
        for i in range(bins)
    ]
    bins_df = create_local_dataframe(
        df.sparkSession,
        bin_edges,
        "column_name string, bin_no int, lower_edge double, upper_edge double",
    )
    # The counts are small enough to broadcast: one row per column and bin.
    joined_df = bins_df.join(F.broadcast(counts_df), ["column_name", "bin_no"], "left")
    return joined_df.selectExpr(*bins_df.columns, "coalesce(count, 0) AS player_count")
