"""SQL expressions for parsing numbers from strings and checking that values are finite.

These are applied to dozens of columns at a time, so they take and return SQL strings: parsing one
expression needs far fewer JVM calls than building the equivalent tree of ``Column`` objects.

Spark's cast alone is too permissive for dirty data, since it also accepts ``1.5d`` and ``0x1p3``.
Input is therefore validated against a regex first.
"""

from __future__ import annotations

from collections.abc import Iterable

_DECIMAL = r"[+-]?(?:[0-9]++(?:\.[0-9]*+)?|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"
_INTEGER = r"[+-]?[0-9]++"
_NON_FINITE = r"(?i:nan|[+-]?inf(?:inity)?)"


def quoted(name: str) -> str:
    """Quote a column or table name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def literal(value: str | float) -> str:
    """Convert a Python string or number losslessly to a SQL string or double literal."""
    if isinstance(value, str):
        return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    return f"double('{float(value)!r}')"


def _cast_if_matches(text: str, pattern: str, data_type: str) -> str:
    return rf"if({text} RLIKE r'^ *+(?:{pattern}) *+\z', try_cast({text} AS {data_type}), NULL)"


def as_decimal(text: str) -> str:
    """Parse a decimal as a double, allowing an exponent and surrounding spaces; null if invalid."""
    return _cast_if_matches(text, _DECIMAL, "double")


def as_double(text: str) -> str:
    """Parse like :func:`as_decimal`, but also accept ``NaN``, ``inf`` and ``infinity``."""
    return _cast_if_matches(text, f"{_DECIMAL}|{_NON_FINITE}", "double")


def as_integer(text: str) -> str:
    """Parse an optionally signed integer as a bigint; null if invalid or out of range."""
    return _cast_if_matches(text, _INTEGER, "bigint")


def parse_mixed_type(text: str) -> str:
    """Parse into a struct with an integer in ``long`` or any other non-empty text in ``string``."""
    long_value = as_integer(text)
    string_value = f"if({long_value} IS NULL, nullif({text}, ''), NULL)"
    return f"named_struct('long', {long_value}, 'string', {string_value})"


def parse_finite_decimals(texts: str) -> str:
    """Parse a string array as doubles, with null for elements that are not finite decimals."""
    # Fast path: for short strings of only digits and punctuation, the cast is strict enough and
    # can't overflow. This covers nearly every line and needs just one regex match per array.
    is_safe_to_cast = (
        rf"concat_ws('|', {texts}) RLIKE r'^(?:[ -9]{{0,300}}+(?:\||\z))*+\z'"
    )
    numbers = f"transform({texts}, text -> {as_decimal('text')})"
    finite_numbers = f"transform({numbers}, number -> {finite_or_null('number')})"
    return (
        f"if({is_safe_to_cast}, try_cast({texts} AS array<double>), {finite_numbers})"
    )


def is_finite(value: str) -> str:
    """Return SQL that is true for finite numbers, false for NaN and infinities, null for null."""
    return f"(abs(double({value})) < double('inf'))"


def is_null_or_non_finite(value: str) -> str:
    """Return SQL that is true for null, NaN and infinities, and never evaluates to null."""
    return f"({is_finite(value)} IS NOT TRUE)"


def all_finite(columns: Iterable[str]) -> str:
    """Return SQL that is true if all the given columns are finite, otherwise false or null."""
    return "(" + " AND ".join(is_finite(quoted(name)) for name in columns) + ")"


def finite_or_null(value: str) -> str:
    """Return SQL that replaces NaN and infinities with null."""
    return f"if({is_finite(value)}, {value}, NULL)"


def double_array(columns: Iterable[str]) -> str:
    """Return SQL that combines the given columns into an array of doubles."""
    return "array(" + ", ".join(f"double({quoted(name)})" for name in columns) + ")"
