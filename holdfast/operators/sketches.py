"""Single-pass estimates from Spark's mergeable sketches.

Each scan task builds one sketch per group. Sketches are merged in two stages, first within a task bucket and then
across buckets, so even with a million scan tasks, no task receives more than about a thousand sketches per group.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.functions.literals import double, identifier
from holdfast.operators.quantiles import summarize_columns

# A KLL sketch of this size has a rank error of about 0.0003.
QUANTILE_SKETCH_SIZE = 10_000

TASK_BUCKET = "_bundle"
_NUM_TASK_BUCKETS = 1_024
_MIN_BUCKET_TASKS = 16


def with_task_bucket(df: DataFrame) -> DataFrame:
    """Add the ``TASK_BUCKET`` column, derived from each row's Spark partition ID."""
    return df.selectExpr(
        "*",
        f"spark_partition_id() div {_MIN_BUCKET_TASKS} % {_NUM_TASK_BUCKETS} AS {TASK_BUCKET}",
    )


def approximate_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    probabilities: Mapping[str, float],
    by: Sequence[str] = (),
) -> DataFrame:
    """Return the ``summarize_columns`` statistics plus an approximate quantile for each entry of ``probabilities``."""
    sketch_expr = f"kll_sketch_agg_double(value, {QUANTILE_SKETCH_SIZE})"
    selected_df = df.selectExpr(*map(identifier, [*by, *columns]))
    bucket_summary_df = summarize_columns(
        with_task_bucket(selected_df), columns, [*by, TASK_BUCKET], sketch=sketch_expr
    )
    merge_funcs = {
        "value_count": "sum",
        "gap_count": "sum",
        "min_value": "min",
        "max_value": "max",
    }
    merged_df = bucket_summary_df.groupBy(*by, "column_name").agg(
        *(F.expr(f"{func}({name}) AS {name}") for name, func in merge_funcs.items()),
        F.expr(f"kll_merge_agg_double(sketch, {QUANTILE_SKETCH_SIZE}) AS sketch"),
    )
    quantile_exprs = (
        f"if(value_count > 0, kll_sketch_get_quantile_double(sketch, {double(probability)}), NULL) AS {name}"
        for name, probability in probabilities.items()
    )
    return merged_df.selectExpr("* EXCEPT (sketch)", *quantile_exprs)
