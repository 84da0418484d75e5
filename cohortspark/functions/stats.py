"""Closed-form statistics as column expressions, so they scale to any number of groups."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from cohortspark.functions.values import quoted

# Standard normal critical value for a two-sided 95% confidence interval.
Z_95 = 1.959963984540054

ESTIMATE_COLUMNS = ("odds_ratio", "ci_low", "ci_high", "p_value")


def two_sided_p(z_column: str) -> Column:
    """Compute the two-sided p-value of a z-score column, to about 12 significant digits.

    Spark has no ``erfc``, so this uses the trapezoid rule of Chiarella and Reichel (1968) with
    step 1/2, which keeps its relative accuracy far into the tail. Near zero, a Taylor series is
    used instead to avoid catastrophic cancellation.
    """
    x = f"(abs({quoted(z_column)}) / sqrt(2))"
    squares = [(k / 2) ** 2 for k in range(1, 14)]
    terms_sql = " + ".join(
        f"{math.exp(-square)!r}D / ({square}D + x * x)" for square in squares
    )
    erfc_sql = f"""
        CASE WHEN x < 1e-3 THEN 1 - 2 / sqrt(pi()) * (x - x * x * x / 3)
             WHEN x > 30 THEN 0D
             ELSE x * exp(-x * x) / pi() * (0.5D / (x * x) + {terms_sql})
                  - IF(x < 2 * pi(), 2 / expm1(4 * pi() * x), 0D)
        END"""
    return F.expr(f"transform(array({x}), x -> {erfc_sql})[0]")


def chi_square_tail(statistic: float, dof: int) -> float:
    """Compute the chi-square survival function with ``dof`` degrees of freedom.

    Evaluates a finite sum of Poisson terms, skipping those far from the largest as they underflow.
    """
    half, shift = statistic / 2, dof % 2 / 2
    if half <= 0:
        return 1.0
    radius = 40 * math.sqrt(half) + 800
    indices = range(max(int(half - radius), 0), min(int(half + radius), dof // 2))
    log_terms = (
        (k + shift) * math.log(half) - half - math.lgamma(k + shift + 1)
        for k in indices
    )
    return min(
        math.fsum(map(math.exp, log_terms))
        + (math.erfc(math.sqrt(half)) if shift else 0),
        1.0,
    )


def standardised_difference(
    mean1: Column, var1: Column, mean0: Column, var0: Column
) -> Column:
    """Compute the standardised mean difference, or null if the pooled variance is zero."""
    return F.try_divide(mean1 - mean0, F.nanvl(F.sqrt((var1 + var0) / 2), F.lit(0.0)))


def standardised_share_difference(p1: Column, p0: Column) -> Column:
    """Compute the standardised difference of a binary variable from its proportion in each arm."""
    return standardised_difference(p1, p1 * (1 - p1), p0, p0 * (1 - p0))
