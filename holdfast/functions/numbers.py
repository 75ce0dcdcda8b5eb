"""Numeric expressions that treat null, NaN and infinity as missing and never raise under ANSI mode."""

from collections.abc import Mapping, Sequence

from holdfast.functions.literals import double, text


def finite_or_null(value: str) -> str:
    """Cast to double, replacing NaN and infinite values with null. Relies on Spark ordering NaN above infinity."""
    return f"if(abs(double({value})) < double('inf'), double({value}), NULL)"


def ratio_or_null(numerator: str, denominator: str) -> str:
    """Divide, returning null on division by zero or overflow."""
    return finite_or_null(f"try_divide({numerator}, {denominator})")


def ratio_or_zero(numerator: str, denominator: str) -> str:
    """Divide, returning 0 on division by zero or null input."""
    return f"coalesce(try_divide({numerator}, {denominator}), 0D)"


def clip_upper(value: str, upper: float) -> str:
    """Cap the value at ``upper``. Unlike ``least``, this preserves nulls."""
    return f"if({value} > {double(upper)}, {double(upper)}, {value})"


def clip(value: str, lower: float, upper: float) -> str:
    """Clip the value to ``[lower, upper]``, preserving nulls."""
    return f"if({value} < {double(lower)}, {double(lower)}, {clip_upper(value, upper)})"


def flag(condition: str) -> str:
    """Return 1 if the condition is true, or 0 if it is false or null."""
    return f"if({condition}, 1, 0)"


def bin_label(value: str, edges: Sequence[float], labels: Sequence[str]) -> str:
    """Return the label of the value's bin, or null if it is out of range. Bins are ``(lower, upper]`` intervals."""
    cases = " ".join(
        f"WHEN {value} <= {double(edge)} THEN {text(label)}"
        for edge, label in zip(edges[1:], labels, strict=True)
    )
    return f"CASE WHEN {value} <= {double(edges[0])} THEN NULL {cases} END"


def map_lookup(key: str, mapping: Mapping[str, float]) -> str:
    """Look up a string key in ``mapping``, returning null for unknown keys."""
    cases = " ".join(
        f"WHEN {text(name)} THEN {double(value)}" for name, value in mapping.items()
    )
    return f"CASE {key} {cases} END"


def is_probability(value: str) -> str:
    """Check whether the value is in ``[0, 1]``. False for NaN."""
    return f"({value} >= 0 AND {value} <= 1)"


def probability(value: str) -> str:
    """Return the value if it is a valid probability, otherwise null."""
    return f"if({is_probability(value)}, {value}, NULL)"
