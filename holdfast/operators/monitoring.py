"""Monitor scoring requests for player reach and feature drift from the training data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.functions.literals import column_array, double, inline_rows, string_array
from holdfast.functions.times import utc_date, utc_week
from holdfast.operators.quantiles import select_finite_doubles, values_at_ranks
from holdfast.operators.sketches import TASK_BUCKET, with_task_bucket
from holdfast.operators.validation import passing
from holdfast.schema import MEASURES

# Lower bound on bin proportions, which avoids log(0) for empty bins.
MIN_BIN_SHARE = 0.0001

REACH_WINDOWS = (1, 7, 30)

# A sketch keeps the 2**14 lowest hashes. Counts are exact up to that size and have a 0.8% standard error above it.
_SKETCH_BITS = 14


def feature_drift(train: DataFrame, requests: DataFrame, bins: int = 10) -> DataFrame:
    """Compute the population stability index (PSI) of each measure for each UTC week of valid requests.

    Bin edges are exact quantiles of the training data, and bins include their upper edge. Duplicate edges produce
    bins that are empty in both datasets and contribute nothing to the PSI.
    """
    baseline = select_finite_doubles(train, MEASURES)
    ranks = {f"cut_{k}": f"({k} * n + {bins - 1}) div {bins}" for k in range(1, bins)}
    measure_names = string_array(MEASURES)
    bin_edges = values_at_ranks(baseline, MEASURES, ranks).selectExpr(
        f"int(array_position({measure_names}, column_name) - 1) AS measure_no", *ranks
    )

    def compute_bin_shares(df: DataFrame, *by: str) -> DataFrame:
        values = df.selectExpr(
            *by, f"posexplode({column_array(MEASURES)}) AS (measure_no, value)"
        )
        bin_index = F.expr(
            f"{' + '.join(f'int(value > {edge})' for edge in ranks)} AS bin_no"
        )
        counts = (
            values.join(F.broadcast(bin_edges), "measure_no", "left")
            .groupBy(*by, "measure_no", bin_index)
            .count()
        )
        total = "sum(if(bin_no IS NULL, 0, count))"
        shares = (
            f"greatest(sum(if(bin_no = {i}, count, 0)) / {total}, {double(MIN_BIN_SHARE)})"
            for i in range(bins)
        )
        return counts.groupBy(*by, "measure_no").agg(
            F.expr("sum(count) AS row_count"),
            F.expr(f"if({total} > 0, array({', '.join(shares)}), NULL) AS shares"),
        )

    weekly = passing(requests).selectExpr(
        "request_id", f"{utc_week('received_at')} AS week_start", *MEASURES
    )
    expected = compute_bin_shares(baseline).selectExpr(
        "measure_no", "shares AS expected"
    )
    psi_terms = (
        "zip_with(shares, expected, (seen, base) -> (seen - base) * ln(seen / base))"
    )
    # Both broadcast tables have one row per measure.
    joined = compute_bin_shares(weekly.distinct(), "week_start").join(
        F.broadcast(expected), "measure_no", "left"
    )
    return joined.selectExpr(
        "week_start",
        f"{measure_names}[measure_no] AS column_name",
        "row_count AS request_count",
        f"aggregate({psi_terms}, 0D, (psi, term) -> psi + term) AS psi",
    )


def player_reach(requests: DataFrame) -> DataFrame:
    """Estimate distinct players in scoring requests per UTC day and over trailing 7-day and 30-day windows.

    Requests are scanned once to build daily theta sketches, which are then merged. The union depends only on the set
    of players, so duplicates and partitioning do not affect the estimates.
    """
    bucketed = with_task_bucket(
        requests.selectExpr("player_id", f"{utc_date('received_at')} AS day")
    )
    partial_sketches = bucketed.groupBy("day", TASK_BUCKET).agg(
        F.expr("count(*) AS row_count"),
        F.expr(f"theta_sketch_agg(nullif(player_id, ''), {_SKETCH_BITS}) AS players"),
    )
    daily_sketches = partial_sketches.groupBy("day").agg(
        F.expr("sum(row_count) AS row_count"),
        F.expr(f"theta_union_agg(players, {_SKETCH_BITS}) AS players"),
    )
    window_ends = inline_rows(
        {"age": str(age), "request_day": f"day + {age}"}
        for age in range(max(REACH_WINDOWS))
    )
    unions = {
        days: f"theta_union_agg(if(age < {days}, players, NULL), {_SKETCH_BITS})"
        for days in REACH_WINDOWS
    }
    rolling_counts = (
        daily_sketches.selectExpr("row_count", "players", window_ends)
        .groupBy("request_day")
        .agg(
            F.expr("sum(if(age = 0, row_count, 0)) AS row_count"),
            *(
                F.expr(f"theta_sketch_estimate({union}) AS players_{days}day")
                for days, union in unions.items()
            ),
        )
    )
    return rolling_counts.filter("row_count > 0")
