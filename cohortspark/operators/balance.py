"""Covariate summary statistics and balance diagnostics by treatment arm.

Variables are unpivoted into one column, so a single small aggregation handles any number of
them. Nulls are skipped per variable rather than by dropping the whole unit.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortspark.functions.stats import (
    standardised_difference,
    standardised_share_difference,
)
from cohortspark.functions.values import quoted, string_array_literal
from cohortspark.operators.levels import check_columns, level_counts
from cohortspark.operators.quantiles import select_quantiles
from cohortspark.session import create_small_dataframe
from cohortspark.sources.scratch import materialise


def _unpivot_variables(
    units: DataFrame, variables: Sequence[str], treatment: str
) -> DataFrame:
    values_sql = ", ".join(f"double({quoted(name)})" for name in variables)
    return units.selectExpr(
        f"{quoted(treatment)} AS arm",
        f"posexplode(array({values_sql})) AS (place, value)",
    )


def _variable_name(variables: Sequence[str]) -> Column:
    return F.expr(f"{string_array_literal(variables)}[place] AS variable")


def _sample_variance(expr: str) -> str:
    """Return SQL for the sample variance, forced to exactly 0 for constant values.

    Merging partial variances can otherwise leave a rounding error.
    """
    return f"var_samp({expr}) * int(min({expr}) < max({expr}))"


def balance_table(
    units: DataFrame,
    treatment: str,
    continuous: Sequence[str],
    binary: Sequence[str],
    max_imbalance: float = 0.1,
) -> DataFrame:
    """Compute each variable's arm means and standardised mean difference (treated minus control).

    ``smd`` is scaled using sample variances for continuous variables and p(1 - p) for binary ones.
    ``sort_order`` ranks by descending absolute SMD, with nulls last and ties in input order.
    """
    variables = [*continuous, *binary]
    positions = create_small_dataframe(
        units.sparkSession, zip(range(len(variables))), "place int"
    )
    long_df = _unpivot_variables(units, variables, treatment)
    long_df = long_df.unionByName(positions, allowMissingColumns=True)

    def build_moments(arm: int, name: str) -> list[Column]:
        value = f"IF(arm = {arm}, value, NULL)"
        binary_variance = f"avg({value}) * (1 - avg({value}))"
        variance = f"IF(place < {len(continuous)}, {_sample_variance(value)}, {binary_variance})"
        return [
            F.expr(f"avg({value}) AS mean_{name}"),
            F.expr(f"{variance} AS var_{name}"),
        ]

    stats = long_df.groupBy("place").agg(
        *build_moments(1, "treated"), *build_moments(0, "control")
    )
    smd = standardised_difference(*map(F.col, stats.columns[1:]))
    smd_df = stats.select("*", _variable_name(variables), smd.alias("smd"))
    # There is only one row per variable, so the rows can be ranked within a single array.
    sort_keys = "coalesce(-round(abs(smd), 9), 1), place"
    entry = f"struct({sort_keys}, variable, mean_treated, mean_control, smd)"
    return (
        smd_df.selectExpr(f"sort_array(collect_list({entry})) AS entries")
        .selectExpr("posexplode(entries) AS (rank, entry)")
        .selectExpr(
            "entry.variable",
            "entry.mean_treated",
            "entry.mean_control",
            "entry.smd",
            f"abs(entry.smd) < {float(max_imbalance)!r}D AS balanced",
            "rank + 1 AS sort_order",
        )
    )


def level_balance(
    units: DataFrame, treatment: str, columns: Sequence[str], max_imbalance: float = 0.1
) -> DataFrame:
    """Compute arm counts, proportions and ``smd`` per ``variable`` and ``level``.

    Supports any number of levels. Small per-level differences can add up, so ``balanced`` is based
    on ``variable_smd``, the Mahalanobis distance between the arms' proportions (Yang and Dalton,
    2012). It is null if the arms have no level in common. Units in neither arm are excluded.
    """
    check_columns(units, numeric=[treatment], categorical=columns)
    arm = f"int({quoted(treatment)})"
    arms = {"treated": 1, "control": 0}
    aggs = [
        F.expr(f"count_if({arm} = {value}) AS n_{name}") for name, value in arms.items()
    ]
    counts = materialise(
        level_counts(units.filter(f"{arm} IN (0, 1)"), columns, *aggs).drop("n")
    )

    def with_totals(levels: DataFrame, *agg_exprs: str) -> DataFrame:
        totals = levels.groupBy("variable").agg(*map(F.expr, agg_exprs))
        return levels.join(F.broadcast(totals), "variable")

    shares = with_totals(
        counts, *(f"sum(n_{name}) AS {name}" for name in arms)
    ).selectExpr(
        *counts.columns,
        *(f"try_divide(n_{name}, {name}) AS share_{name}" for name in arms),
    )
    # The indicator covariance is a diagonal minus two outer products, so no inversion is needed.
    distance = (
        "sum(pow(share_treated - share_control, 2) / (share_treated + share_control))"
    )
    overlap = "sum(share_treated * share_control / (share_treated + share_control))"
    smd = standardised_share_difference(F.col("share_treated"), F.col("share_control"))
    return with_totals(
        shares, f"sqrt(try_divide({distance}, {overlap})) AS variable_smd"
    ).select(
        *shares.columns,
        smd.alias("smd"),
        "variable_smd",
        (F.col("variable_smd") < max_imbalance).alias("balanced"),
    )


def compare_balance(before: DataFrame, after: DataFrame) -> DataFrame:
    """Join two balance tables, taking ``balanced`` and ``sort_order`` from ``after``."""
    baseline = before.selectExpr("variable", "smd AS smd_before")
    return baseline.join(after, "variable").selectExpr(
        "variable", "smd_before", "smd AS smd_after", "balanced", "sort_order"
    )


def describe_by_arm(
    units: DataFrame, treatment: str, variables: Sequence[str]
) -> DataFrame:
    """Compute non-null and null counts, mean, SD and exact quartiles per variable and arm."""
    long_df = _unpivot_variables(units, variables, treatment)
    moments = long_df.groupBy("place", "arm").agg(
        F.expr("count(value) AS n"),
        F.expr("count(*) - count(value) AS n_missing"),
        F.expr("avg(value) AS mean"),
        F.expr(f"sqrt({_sample_variance('value')}) AS sd"),
    )
    quartiles = {"q1": 0.25, "median": 0.5, "q3": 0.75}
    quartiles_df = select_quantiles(long_df, "value", quartiles, by=["place", "arm"])
    return moments.join(quartiles_df, ["place", "arm"], "left").select(
        _variable_name(variables),
        F.col("arm").alias(treatment),
        *moments.columns[2:],
        *quartiles,
    )


def outlier_counts(
    units: DataFrame,
    treatment: str,
    variables: Sequence[str],
    iqr_multiplier: float = 3.0,
) -> DataFrame:
    """Compute Tukey's fences and low, high and treated outlier counts per observed variable.

    The fences lie ``iqr_multiplier`` interquartile ranges outside the exact quartiles of the
    pooled arms.
    """
    long_df = _unpivot_variables(units, variables, treatment)
    quartiles_df = select_quantiles(
        long_df, "value", {"q1": 0.25, "q3": 0.75}, by=["place"]
    )
    margin = (F.col("q3") - F.col("q1")) * iqr_multiplier
    # Round so that floating-point error cannot misclassify a value exactly on a fence.
    fences = {
        "low_fence": F.round(F.col("q1") - margin, 9),
        "high_fence": F.round(F.col("q3") + margin, 9),
    }
    # The fences have only one row per variable, so they are safe to broadcast.
    counts = (
        long_df.join(F.broadcast(quartiles_df.withColumns(fences)), "place")
        .groupBy("place", *fences)
        .agg(
            F.expr("min(value) AS lowest"),
            F.expr("max(value) AS highest"),
            F.expr("count_if(value < low_fence) AS n_low"),
            F.expr("count_if(value > high_fence) AS n_high"),
            F.expr(
                "count_if(arm = 1 AND value NOT BETWEEN low_fence AND high_fence) AS n_treated"
            ),
        )
    )
    return counts.select(_variable_name(variables), "*").drop("place")


def category_balance(
    units: DataFrame, facts: DataFrame, treatment: str, *, on: str, category: str
) -> DataFrame:
    """Compute unit counts per arm and the SMD for each category in ``facts``.

    Units are pre-aggregated by the join key ``on`` to avoid a many-to-many join with the facts.
    """
    arm_counts = [
        F.count_if(F.col(treatment) == arm).alias(name)
        for arm, name in ((1, "n_treated"), (0, "n_control"))
    ]
    totals = units.agg(*arm_counts).first().asDict()
    counts = (
        facts.select(on, category)
        .distinct()
        .join(units.groupBy(on).agg(*arm_counts), on)
        .groupBy(category)
        .agg(*(F.sum(name).alias(name) for name in totals))
    )
    shares = [F.try_divide(name, F.lit(total)) for name, total in totals.items()]
    return counts.withColumn("smd", standardised_share_difference(*shares))
