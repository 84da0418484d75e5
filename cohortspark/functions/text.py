"""String matching for free-text names and codes."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from cohortspark.functions.values import quoted, text_literal


def _any_match(sql_function: str, text_sql: str, patterns: Iterable[str]) -> Column:
    return F.expr(
        " OR ".join(f"{sql_function}({text_sql}, {text_literal(p)})" for p in patterns)
        or "false"
    )


def contains_any(
    column_name: str, terms: Iterable[str], lowered: bool = False
) -> Column:
    """Check whether the column contains any term, ignoring case but not accents or whitespace.

    Set ``lowered`` if the column is already lowercase.
    """
    text_sql = quoted(column_name) if lowered else f"lower({quoted(column_name)})"
    return _any_match("contains", text_sql, (term.lower() for term in terms))


def starts_with_any(column_name: str, prefixes: Iterable[str]) -> Column:
    """Check whether the column starts with any prefix, using exact, case-sensitive matching."""
    return _any_match("startswith", quoted(column_name), prefixes)


def normalise_name(name: Column | str) -> Column:
    """Lowercase the name and trim leading and trailing spaces."""
    return F.trim(F.lower(name))
