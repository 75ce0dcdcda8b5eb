"""Writing Python values and column names into SQL text safely."""

from collections.abc import Iterable, Mapping


def identifier(name: str) -> str:
    """A column name, whatever characters it holds."""
    return "`" + name.replace("`", "``") + "`"


def text(value: str) -> str:
    """A string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def double(value: float | None) -> str:
    """A double literal at full precision. A bare ``0.3`` would be a decimal."""
    return "double(NULL)" if value is None else f"double('{float(value)!r}')"


def column_array(names: Iterable[str]) -> str:
    """The named columns, in order, as one array."""
    return f"array({', '.join(map(identifier, names))})"


def string_array(values: Iterable[str]) -> str:
    """An array of string literals."""
    return f"array({', '.join(map(text, values))})"


def is_in(value: str, choices: Iterable[str]) -> str:
    """Whether a value equals one of the given strings exactly."""
    return f"{value} IN ({', '.join(map(text, choices))})"


def inline_rows(rows: Iterable[Mapping[str, str]]) -> str:
    """A generator that turns each input row into the given rows, each a mapping of column name to expression."""
    structs = (
        ", ".join(f"{value} AS {identifier(name)}" for name, value in row.items())
        for row in rows
    )
    return f"inline(array({', '.join(f'struct({fields})' for fields in structs)}))"
