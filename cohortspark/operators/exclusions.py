"""Apply and report on exclusion rules stored as nullable boolean columns.

A null flag means that the rule could not be evaluated. It excludes the unit just as a true flag
does, but is not counted as a match for that rule. Every report is computed in a single pass.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortspark.functions.values import quoted


def _passes_sql(flags: Sequence[str]) -> str:
    return " AND ".join(f"({quoted(flag)} IS FALSE)" for flag in flags) or "true"


def passes_exclusions(flags: Sequence[str]) -> Column:
    """Return whether all the given flags are false. The result is never null."""
    return F.expr(_passes_sql(flags))


def apply_exclusions(units: DataFrame, flags: Sequence[str]) -> DataFrame:
    """Filter to the units that pass every rule and drop the flag columns."""
    return units.filter(passes_exclusions(flags)).drop(*flags)


def count_exclusions(
    units: DataFrame, flags: Sequence[str], total: str = "n_units"
) -> DataFrame:
    """Return one row with the unit count and each rule's match count. A unit may match several."""
    flag_counts = [F.count_if(flag).alias(flag) for flag in flags]
    return units.agg(F.count("*").alias(total), *flag_counts)


def attrition(
    units: DataFrame, flags: Sequence[str], weight: str | None = None
) -> DataFrame:
    """Return ``n_remaining`` at each ``step`` as the rules are applied cumulatively.

    Step 0 is the count before any rule. If given, ``weight`` names a column with the number of
    units that each row represents.
    """
    weight_sql = quoted(weight) if weight else "1"
    remaining_sql = ", ".join(
        f"coalesce(sum({weight_sql}) FILTER (WHERE {_passes_sql(flags[:step])}), 0)"
        for step in range(len(flags) + 1)
    )
    counts = units.selectExpr(f"array({remaining_sql}) AS counts")
    return counts.selectExpr("posexplode(counts) AS (step, n_remaining)")


def count_flag_patterns(units: DataFrame, flags: Sequence[str]) -> DataFrame:
    """Return ``n_units`` per ``pattern``, which encodes the flags as 1 (true), 0 (false) or ? (null).

    ``removed_at_step`` is the first rule that the pattern fails, or null if it passes them all.
    """
    flag_codes = [
        F.expr(f"coalesce(string(int({quoted(flag)})), '?')") for flag in flags
    ]
    counts = units.groupBy(F.concat(*flag_codes).alias("pattern")).count()
    return counts.selectExpr(
        "pattern",
        "nullif(regexp_instr(pattern, '[^0]'), 0) AS removed_at_step",
        "count AS n_units",
    )
