"""Data quality metrics: missing values, duplicate keys and join key coverage."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortspark.functions.values import quoted, row_hash, string_array_literal


def profile_columns(df: DataFrame) -> DataFrame:
    """Return each column's position, type and null or NaN count. Blank strings are not missing."""
    missing_counts_sql = ", ".join(
        (
            f"count_if({quoted(name)} IS NULL OR isnan({quoted(name)}))"
            if dtype in ("double", "float")
            else f"count(*) - count({quoted(name)})"
        )
        for name, dtype in df.dtypes
    )
    counts_df = df.selectExpr(
        "count(*) AS n_rows", f"array({missing_counts_sql}) AS gaps"
    )
    return counts_df.selectExpr(
        "n_rows", "posexplode(gaps) AS (place, n_missing)"
    ).selectExpr(
        f"{string_array_literal(df.columns)}[place] AS column_name",
        "place + 1 AS column_order",
        f"{string_array_literal(dtype for _, dtype in df.dtypes)}[place] AS data_type",
        "n_rows",
        "n_missing",
    )


def count_missing_values(df: DataFrame) -> DataFrame:
    """Return the count and fraction of null or NaN values in each column."""
    profile_df = profile_columns(df).drop("column_order", "data_type")
    return profile_df.selectExpr("*", "try_divide(n_missing, n_rows) AS missing_share")


def count_duplicate_keys(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return one row counting distinct keys, duplicate keys and keys with conflicting rows.

    Null equals null and NaN equals NaN. Conflicts are detected by comparing the minimum and maximum
    64-bit row hash per key, so one hash aggregation handles even heavily skewed keys and no other
    column is shuffled. There are no false positives; a conflict is missed with probability 2^-64.
    """
    non_key_cols = [name for name in df.columns if name not in key]
    hashed_df = df.select(
        *key, (row_hash(non_key_cols) if non_key_cols else F.lit(0)).alias("_hash")
    )
    per_key_df = hashed_df.groupBy(*key).agg(
        F.expr("count(*) AS _n"), F.expr("min(_hash) < max(_hash) AS _conflict")
    )
    return per_key_df.selectExpr(
        "coalesce(sum(_n), 0) AS n_rows",
        "count(*) AS n_keys",
        "count_if(_n > 1) AS n_repeated_keys",
        "count_if(_conflict) AS n_conflicting_keys",
        "count_if(_n > 1) = 0 AS is_unique",
    )


def join_key_coverage(
    units_df: DataFrame, tables: Mapping[str, DataFrame], join_key: str
) -> DataFrame:
    """Report unmatched rows, units without a row and the maximum rows per key for each table.

    All tables are counted per key in one shuffle, which avoids a join and skew from hot keys.
    """
    input_dfs = [units_df, *tables.values()]
    key_dfs = [
        df.selectExpr(quoted(join_key), f"{index} AS _side")
        for index, df in enumerate(input_dfs)
    ]
    count_exprs = [
        F.expr(f"count_if(_side = {index}) AS _n{index}")
        for index in range(len(input_dfs))
    ]
    per_key_df = reduce(DataFrame.union, key_dfs).groupBy(join_key).agg(*count_exprs)
    is_null_key = f"{quoted(join_key)} IS NULL"
    reports_sql = ", ".join(
        f"""struct(
            coalesce(sum({count_col}), 0) AS n_rows,
            coalesce(sum({count_col}) FILTER (WHERE _n0 = 0 OR {is_null_key}), 0) AS n_unmatched_rows,
            coalesce(sum(_n0) FILTER (WHERE {count_col} = 0 OR {is_null_key}), 0) AS n_uncovered_units,
            coalesce(max({count_col}), 0) AS max_rows_per_key)"""
        for count_col in per_key_df.columns[2:]
    )
    return (
        per_key_df.selectExpr(f"array({reports_sql}) AS reports")
        .selectExpr("posexplode(reports) AS (place, report)")
        .selectExpr(f"{string_array_literal(tables)}[place] AS table_name", "report.*")
    )
