"""Helpers for SQL quoting, missing values, indicators and combining conditions."""

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_column(column: Column | str) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return F.expr(quoted(column)) if isinstance(column, str) else column


def quoted(name: str) -> str:
    """Escape and backtick-quote a column name for use in a SQL expression."""
    return "`" + name.replace("`", "``") + "`"


def text_literal(text: str) -> str:
    """Escape and quote text as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def string_array_literal(strings: Iterable[str]) -> str:
    """Build a SQL array of string literals. Much faster than ``lit`` for long lists."""
    return f"CAST(array({', '.join(map(text_literal, strings))}) AS array<string>)"


def is_finite(name: str) -> Column:
    """Return true for finite numbers, false for NaN and infinities, and null for null."""
    return F.expr(f"abs({quoted(name)}) < double('inf')")


def finite(name: str) -> Column:
    """Cast the column to double, replacing NaN and infinities with null.

    Spark sorts NaN above every number and propagates it through sums, so the operators require
    missing values to be null.
    """
    value_sql = f"double({quoted(name)})"
    return F.expr(f"CASE WHEN abs({value_sql}) < double('inf') THEN {value_sql} END")


def row_hash(names: Iterable[str]) -> Column:
    """Compute a 64-bit hash of the columns that, unlike Spark's, is sensitive to null positions."""
    return F.expr(
        f"xxhash64({', '.join(f'{n}, {n} IS NULL' for n in map(quoted, names))})"
    )


def indicator(condition: Column | str) -> Column:
    """Return 1 where the condition is true and 0 where it is false or null."""
    return F.call_function("if", condition, F.expr("1"), F.expr("0"))


def any_of(conditions: Iterable[Column | str]) -> Column:
    """Combine conditions with three-valued OR. Returns false if there are none."""
    return reduce(operator.or_, [as_column(c) for c in conditions] or [F.lit(False)])


def all_of(conditions: Iterable[Column | str]) -> Column:
    """Combine conditions with three-valued AND. Returns true if there are none."""
    return reduce(operator.and_, [as_column(c) for c in conditions] or [F.lit(True)])
