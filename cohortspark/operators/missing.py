"""Missing-value profiling and complete-case filtering."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortspark.functions.values import quoted, string_array_literal


def missing_rates(
    units_df: DataFrame, variables: Sequence[str], max_rate: float = 0.2
) -> DataFrame:
    """Return each variable's null count and rate, with ``kept`` true for rates below ``max_rate``.

    ``sort_order`` ranks variables by descending null count, breaking ties by input order.
    """
    entries_sql = ", ".join(
        f"struct(count({quoted(name)}) AS n_observed, {index} AS place)"
        for index, name in enumerate(variables)
    )
    rate_sql = "try_divide(n - entry.n_observed, n)"
    return (
        units_df.selectExpr(
            "count(*) AS n", f"sort_array(array({entries_sql})) AS entries"
        )
        .selectExpr("n", "posexplode(entries) AS (rank, entry)")
        .selectExpr(
            f"{string_array_literal(variables)}[entry.place] AS variable",
            "n - entry.n_observed AS n_missing",
            f"{rate_sql} AS missing_share",
            f"({rate_sql} < {float(max_rate)!r}D) IS TRUE AS kept",
            "rank + 1 AS sort_order",
        )
    )


def get_retained_variables(rates_df: DataFrame) -> list[str]:
    """Return the variables flagged ``kept`` in a ``missing_rates`` report, by ``sort_order``."""
    rows = rates_df.filter("kept").select("sort_order", "variable").collect()
    return [variable for _, variable in sorted(rows)]


def missing_patterns(
    units_df: DataFrame, variables: Sequence[str], *agg_exprs: Column
) -> DataFrame:
    """Aggregate units by ``pattern``, a comma-separated list of their null variables."""
    null_flags_sql = ", ".join(
        f"IF({quoted(name)} IS NULL, '1', '0')" for name in variables
    )
    per_pattern_df = units_df.groupBy(F.expr(f"concat({null_flags_sql}) AS _gaps")).agg(
        *agg_exprs
    )
    names_sql = f"filter({string_array_literal(variables)}, (name, place) -> substr(_gaps, place + 1, 1) = '1')"
    return per_pattern_df.selectExpr(
        f"array_join({names_sql}, ',') AS pattern",
        f"size({names_sql}) AS n_variables",
        "* EXCEPT (_gaps)",
    )


def is_complete(variables: Sequence[str]) -> Column:
    """Return a predicate that is true when all the variables are non-null."""
    return F.expr(
        " AND ".join(f"{quoted(name)} IS NOT NULL" for name in variables) or "true"
    )


def completeness(units_df: DataFrame, variables: Sequence[str]) -> DataFrame:
    """Return a one-row complete-case summary: ``n_units``, ``n_complete`` and ``share_dropped``."""
    counts_df = units_df.agg(
        F.count("*").alias("n_units"),
        F.count_if(is_complete(variables)).alias("n_complete"),
    )
    return counts_df.selectExpr(
        "*", "try_divide(n_units - n_complete, n_units) AS share_dropped"
    )
