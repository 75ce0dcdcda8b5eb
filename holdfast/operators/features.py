"""Feature engineering: add the features defined in ``functions.feature_formulas`` to a table of players.

Each feature category has its own operator, and ``engineer_features`` adds them all. Rows are never dropped or
shuffled: population statistics are aggregated into small tables first and then joined back to the rows.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.functions import feature_formulas as formulas
from holdfast.functions.literals import double, identifier
from holdfast.operators.lookups import join_lookup, materialize
from holdfast.operators.ordering import with_row_number
from holdfast.operators.quantiles import exact_quantiles
from holdfast.operators.sketches import approximate_quantiles
from holdfast.session import run_concurrently
from holdfast.sources.tables import non_finite_to_null

FAST_QUANTILE = 0.75
_CUTOFF_COLUMN = "leveling_speed_p75"
_SEGMENT_STATISTICS = (
    "segment_code",
    "player_count",
    "mean_engagement",
    "mean_spending",
)


def _derive_features(players: DataFrame, feature_names: Iterable[str]) -> DataFrame:
    feature_exprs = {
        name: f"{formulas.FORMULAS[name]} AS {name}" for name in feature_names
    }
    return players.drop(*feature_exprs).selectExpr("*", *feature_exprs.values())


def row_features(
    players: DataFrame, feature_names: Iterable[str] = formulas.ROW_FEATURES
) -> DataFrame:
    """Add row-level features, after replacing NaN and infinite inputs with null."""
    return _derive_features(non_finite_to_null(players), feature_names)


def leveling_quartiles(players: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the exact third quartile of ``leveling_speed`` for each group with a non-null speed."""
    speeds = row_features(players, ["leveling_speed"])
    return exact_quantiles(
        speeds, ["leveling_speed"], {_CUTOFF_COLUMN: FAST_QUANTILE}, by
    ).drop("column_name")


def leveling_quartile(players: DataFrame) -> float | None:
    """Compute the exact third quartile of ``leveling_speed`` over the whole table."""
    row = leveling_quartiles(players).first()
    return row[_CUTOFF_COLUMN] if row else None


def segment_profiles(players: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute each segment's code, size, mean engagement and mean spending. Codes are 0-based, in code point order."""

    def clamped_mean(column: str) -> str:
        # Clamp to [min, max]: floating-point error could otherwise put identical values all above their own mean.
        return f"least(greatest(avg({column}), min({column})), max({column}))"

    scored = row_features(players.filter("segment IS NOT NULL"), ["engagement_score"])
    means = scored.groupBy(*by, "segment").agg(
        F.expr("count(*) AS player_count"),
        F.expr(f"{clamped_mean('engagement_score')} AS mean_engagement"),
        F.expr(f"{clamped_mean('total_spending_usd')} AS mean_spending"),
    )
    columns = [
        "segment",
        "int(place - 1) AS segment_code",
        "player_count",
        "mean_engagement",
        "mean_spending",
    ]
    return materialize(
        with_row_number(materialize(means), ["segment"], by).selectExpr(
            *map(identifier, by), *columns
        )
    )


def flag_fast_progressors(players: DataFrame, cutoff: float | None) -> DataFrame:
    """Add ``fast_progressor`` from the existing ``leveling_speed``. No player is flagged if ``cutoff`` is None."""
    return _derive_features(
        players.selectExpr("*", f"{double(cutoff)} AS {_CUTOFF_COLUMN}"),
        ["fast_progressor"],
    ).drop(_CUTOFF_COLUMN)


def compare_with_segment(
    players: DataFrame, profiles: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Add segment features by joining the output of ``segment_profiles``. Requires ``engagement_score``."""
    return _derive_features(
        join_lookup(players, profiles, [*by, "segment"]), formulas.SEGMENT_FORMULAS
    ).drop(*_SEGMENT_STATISTICS)


def engagement_features(players: DataFrame) -> DataFrame:
    """Add features for play volume, frequency and recency."""
    return row_features(players, formulas.ENGAGEMENT_FORMULAS)


def spending_features(players: DataFrame) -> DataFrame:
    """Add spending rates and the spending tier."""
    return row_features(players, formulas.SPENDING_FORMULAS)


def social_features(players: DataFrame) -> DataFrame:
    """Add social features based on friend count and chat activity."""
    return row_features(players, formulas.SOCIAL_FORMULAS)


def progression_features(players: DataFrame) -> DataFrame:
    """Add progression features and flag players in the input's top quartile of leveling speed."""
    features = row_features(
        players,
        [
            name
            for name in formulas.PROGRESSION_FORMULAS
            if name in formulas.ROW_FEATURES
        ],
    )
    return flag_fast_progressors(features, leveling_quartile(players))


def time_features(players: DataFrame) -> DataFrame:
    """Add the lifecycle stage, inactivity measures and an overdue login flag."""
    return row_features(players, formulas.TIME_FORMULAS)


def behavioral_change_features(players: DataFrame) -> DataFrame:
    """Add ``engagement_score`` and ratios that capture imbalances in engagement, spending, playtime and progress."""
    return row_features(
        players, ["engagement_score", *formulas.BEHAVIORAL_CHANGE_FORMULAS]
    )


def risk_indicators(players: DataFrame) -> DataFrame:
    """Add ``engagement_score``, six risk flags, their sum, and ``high_risk`` (three or more flags set)."""
    return row_features(players, ["engagement_score", *formulas.RISK_FORMULAS])


def segment_features(players: DataFrame) -> DataFrame:
    """Add ``engagement_score``, the segment code, and comparisons with segment means computed from the input."""
    return compare_with_segment(
        row_features(players, ["engagement_score"]), segment_profiles(players)
    )


def engineer_features(players: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add all 39 features, using statistics computed from the input, either globally or per ``by`` group.

    Use ``statistics.FeatureStatistics`` instead for inference with a trained model.
    """
    quartiles, profiles, features = run_concurrently(
        players.sparkSession,
        lambda: (
            materialize(leveling_quartiles(players, by))
            if by
            else leveling_quartile(players)
        ),
        lambda: segment_profiles(players, by),
        lambda: row_features(players),
    )
    if by:
        flagged = _derive_features(
            join_lookup(features, quartiles, by), ["fast_progressor"]
        )
    else:
        flagged = flag_fast_progressors(features, quartiles)
    passthrough_columns = [
        identifier(name) for name in players.columns if name not in formulas.FORMULAS
    ]
    return compare_with_segment(flagged, profiles, by).selectExpr(
        *passthrough_columns, *formulas.FORMULAS
    )


def approximate_fast_progressors(players: DataFrame) -> DataFrame:
    """Add ``leveling_speed``, a single-pass ``speed_cutoff`` estimate, and ``fast_progressor`` for speeds above it."""
    speeds = row_features(players, ["leveling_speed"])
    estimate = approximate_quantiles(
        speeds, ["leveling_speed"], {"cutoff": FAST_QUANTILE}
    ).first()
    cutoff = estimate.cutoff if estimate else None
    return flag_fast_progressors(
        speeds.selectExpr("*", f"{double(cutoff)} AS speed_cutoff"), cutoff
    )
