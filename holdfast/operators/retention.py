"""Kaplan-Meier player retention curves by account age."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.functions.literals import is_in, inline_rows, text
from holdfast.operators.ordering import over
from holdfast.schema import HORIZON_DAYS, SEGMENTS

_CURVE_KEYS = ["horizon", "segment"]


def compute_retention_curves(players_df: DataFrame) -> DataFrame:
    """Compute the retention rate after each ``age_day``, per horizon and segment, including ``Other`` and ``All``.

    A player who has been inactive for a full horizon counts as churned on the day of their last login. All others
    are right-censored one horizon before the snapshot, the last point at which they are known to be retained.
    Players are aggregated to one row per day before any window is applied, so large segments do not cause skew.
    """
    outcomes_expr = inline_rows(
        {
            "horizon": text(horizon),
            "age_day": f"days_since_registration - greatest(days_since_last_login, {days})",
            "has_quit": f"days_since_last_login >= {days}",
        }
        for horizon, days in HORIZON_DAYS.items()
    )
    valid_df = players_df.filter(
        "days_since_registration >= 0 AND days_since_last_login >= 0"
    ).selectExpr(
        "* EXCEPT (segment)",
        f"explode(array(if({is_in('segment', SEGMENTS)}, segment, 'Other'), 'All')) AS segment",
    )
    grouped_by_day = (
        valid_df.selectExpr("segment", outcomes_expr)
        .filter("age_day >= 0")
        .groupBy(*_CURVE_KEYS, "age_day")
    )
    counts_df = grouped_by_day.agg(
        F.expr("count(*) AS leaving"), F.expr("count_if(has_quit) AS quit_players")
    ).selectExpr(
        *_CURVE_KEYS,
        "age_day",
        f"sum(leaving) {over(_CURVE_KEYS, 'age_day DESC')} AS at_risk",
        "quit_players",
    )
    # A zero factor (all at-risk players churn) can only occur on a curve's last day, so it affects no later product.
    survival_expr = (
        f"exp(sum(log1p(-quit_players / at_risk)) {over(_CURVE_KEYS, 'age_day')})"
    )
    return counts_df.selectExpr(
        "*", f"if(quit_players = at_risk, 0D, {survival_expr}) AS retained_share"
    )
