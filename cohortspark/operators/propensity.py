"""Propensity score weighting and discrimination diagnostics."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortspark.functions.stats import ESTIMATE_COLUMNS
from cohortspark.functions.values import indicator, quoted
from cohortspark.operators.measures import aggregate_measures, total
from cohortspark.operators.odds import with_estimates
from cohortspark.operators.ordered import with_running_aggregates


def weighted_odds_ratios(
    units_df: DataFrame, treatment: str, outcome: str, score: str = "pscore"
) -> DataFrame:
    """Estimate a propensity-weighted odds ratio per target ``population`` (Li et al., 2018).

    The populations are ``everyone``, the ``treated``, and the ``overlap`` of units that could be
    in either arm. Intervals use the sandwich variance and treat the scores as known. An effective
    sample size far below an arm's actual size indicates a few extreme weights.
    """
    p, arm_sql = quoted(score), quoted(treatment)
    tilts_sql = f"map('everyone', 1D, 'treated', {p}, 'overlap', {p} * (1 - {p}))"
    weighted_df = units_df.selectExpr(
        "*", f"explode({tilts_sql}) AS (population, _tilt)"
    ).withColumn("_w", F.expr(f"try_divide(_tilt, IF({arm_sql} = 1, {p}, 1 - {p}))"))
    conditions = [
        f"{arm_sql} = {t} AND {quoted(outcome)} = {y}" for t in (1, 0) for y in (1, 0)
    ]
    # For cells a to d, suffix 1 is the sum of weights and suffix 2 is the sum of squared weights.
    agg_exprs = [
        F.expr(
            f"coalesce(sum(pow(_w, {power})) FILTER (WHERE {condition}), 0) AS {cell}{power}"
        )
        for cell, condition in zip("abcd", conditions)
        for power in (1, 2)
    ]
    variance_sql = " + ".join(
        f"try_divide({cell}2, {cell}1 * {cell}1)" for cell in "abcd"
    )
    ratio_sql = "nullif(try_divide(a1 * d1, b1 * c1), 0)"
    return with_estimates(
        weighted_df.groupBy("population").agg(*agg_exprs), ratio_sql, variance_sql
    ).selectExpr(
        "population",
        "try_divide(pow(a1 + b1, 2), a2 + b2) AS effective_treated",
        "try_divide(pow(c1 + d1, 2), c2 + d2) AS effective_control",
        "try_divide(a1, a1 + b1) AS risk_treated",
        "try_divide(c1, c1 + d1) AS risk_control",
        *ESTIMATE_COLUMNS,
    )


def concordance(
    units_df: DataFrame, treatment: str, score: str = "pscore", by: Sequence[str] = ()
) -> DataFrame:
    """Compute the ``c_statistic``: the probability that a treated unit scores above a control.

    Ties count as half. The result is exact and uses running counts ordered by score to avoid
    enumerating pairs.
    """
    arm_counts = {
        name: total(indicator(F.col(treatment) == arm))
        for name, arm in (("n_treated", 1), ("n_control", 0))
    }
    per_score_df = aggregate_measures(units_df, [*by, score], arm_counts)
    ranked_df = with_running_aggregates(
        per_score_df, score, by=by, up_to={"controls_so_far": total("n_control")}
    )
    concordant_sql = "sum(n_treated * (controls_so_far - n_control / 2))"
    return ranked_df.groupBy(*by).agg(
        *(F.sum(name).alias(name) for name in arm_counts),
        F.expr(
            f"try_divide({concordant_sql}, double(sum(n_treated)) * sum(n_control)) AS c_statistic"
        ),
    )
