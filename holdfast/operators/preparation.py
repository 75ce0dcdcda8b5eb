"""Prepare engineered features for training: feature selection, missing value imputation and class weighting."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, NumericType

from holdfast.functions.literals import double, identifier, inline_rows, text
from holdfast.functions.numbers import finite_or_null
from holdfast.operators.lookups import join_lookup, materialize
from holdfast.operators.quantiles import exact_quantiles
from holdfast.operators.sketches import approximate_quantiles
from holdfast.schema import HORIZONS, LABELS

# Numeric columns that identify a player or would leak the target.
_NON_FEATURE_COLUMNS = ("player_key", "churn_probability", *LABELS.values())


def numeric_columns(df: DataFrame) -> list[str]:
    """Return the numeric column names in schema order."""
    return [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]


def model_feature_names(features: DataFrame, exclude: Sequence[str] = ()) -> list[str]:
    """Return the numeric feature column names in schema order, including any added by the caller."""
    return [
        name
        for name in numeric_columns(features)
        if name not in (*_NON_FEATURE_COLUMNS, *exclude)
    ]


def select_model_features(
    features: DataFrame, target: str, exclude: Sequence[str] = ()
) -> DataFrame:
    """Select the columns from ``model_feature_names``, followed by the target."""
    return features.selectExpr(
        *map(identifier, [*model_feature_names(features, [*exclude, target]), target])
    )


def finite_or_zero(expr: str) -> str:
    """Build SQL that casts an expression to double and replaces null, NaN and infinite values with 0."""
    return f"coalesce({finite_or_null(expr)}, 0D)"


def _fill(
    df: DataFrame, fill_exprs: dict[str, str], columns: Sequence[str]
) -> DataFrame:
    imputed = {
        name: f"coalesce({finite_or_null(identifier(name))}, {expr})"
        for name, expr in fill_exprs.items()
    }
    return df.selectExpr(
        *(
            f"{imputed.get(name, identifier(name))} AS {identifier(name)}"
            for name in columns
        )
    )


def impute_zero(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Cast the columns to double and replace null and non-finite values with 0, as in training and scoring."""
    return _fill(df, dict.fromkeys(columns, "0D"), df.columns)


def fill_missing_values(
    df: DataFrame,
    columns: Sequence[str],
    fill_values: DataFrame,
    by: Sequence[str] = (),
) -> DataFrame:
    """Cast to double and impute missing values from a lookup table of ``by``, ``column_name`` and ``fill_value``."""
    pivot_exprs = ", ".join(
        f"max(if(column_name = {text(name)}, fill_value, NULL))" for name in columns
    )
    fill_arrays = fill_values.groupBy(*by).agg(
        F.expr(f"array({pivot_exprs}) AS _fills")
    )
    if not by:
        return _fill(
            df,
            dict(zip(columns, map(double, fill_arrays.first()[0]), strict=True)),
            df.columns,
        )
    joined = join_lookup(df, materialize(fill_arrays), by)
    return _fill(
        joined, {name: f"_fills[{i}]" for i, name in enumerate(columns)}, df.columns
    )


def impute_median(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Impute missing values with the exact median of the group's finite values, or null if the group has none."""
    fields = [df.schema[name] for name in columns]
    columns_to_impute = [
        field.name
        for field in fields
        if field.nullable or not isinstance(field.dataType, IntegralType)
    ]
    return fill_missing_values(
        df,
        columns,
        exact_quantiles(df, columns_to_impute or columns, {"fill_value": 0.5}, by),
        by,
    )


def approximate_medians(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Estimate medians for ``fill_missing_values`` in a single pass, with exact counts of valid and missing values."""
    medians = approximate_quantiles(df, columns, {"fill_value": 0.5}, by)
    return medians.select(
        *by,
        "column_name",
        "value_count",
        F.expr("gap_count AS filled_count"),
        "fill_value",
    )


class ClassCounts(NamedTuple):
    """Row counts for each class of a churn label."""

    active: int
    churned: int

    @property
    def positive_weight(self) -> float | None:
        """The weight for churned rows that balances the classes when active rows have a weight of 1."""
        return self.active / self.churned if self.churned else None


def class_counts(
    players: DataFrame, horizons: Sequence[str] = HORIZONS
) -> dict[str, ClassCounts]:
    """Count active and churned players for each horizon in a single pass."""
    exprs = [
        f"array(count_if({LABELS[horizon]} = 0), count_if({LABELS[horizon]} = 1))"
        for horizon in horizons
    ]
    counts = players.selectExpr(*exprs).first()
    return {
        horizon: ClassCounts(*pair)
        for horizon, pair in zip(horizons, counts, strict=True)
    }


def class_weight(horizon: str, positive_weight: float | None) -> str:
    """Build the SQL expression for a row's training weight."""
    return f"if({LABELS[horizon]} = 1, {double(positive_weight)}, 1D)"


def class_weights(players: DataFrame) -> DataFrame:
    """Return one row per player and horizon, with the label and a weight that balances churned and active players."""
    weights = (
        {
            "horizon": text(horizon),
            "churned": LABELS[horizon],
            "weight": class_weight(horizon, counts.positive_weight),
        }
        for horizon, counts in class_counts(players).items()
    )
    return players.selectExpr("player_id", inline_rows(weights))
