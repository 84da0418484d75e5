"""The common odds ratio across any number of strata, with a test of homogeneity.

Uses the Mantel-Haenszel (1959) estimator. Its Robins-Breslow-Greenland (1986) variance is valid
both for a few large strata and for many small ones. Units are aggregated into one 2x2 table per
stratum, with map-side partial aggregation, and only sums over those tables reach the driver.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortspark.functions.stats import ESTIMATE_COLUMNS, chi_square_tail
from cohortspark.functions.values import finite, quoted
from cohortspark.operators.levels import check_columns
from cohortspark.operators.odds import cell_counts, with_estimates
from cohortspark.session import create_small_dataframe
from cohortspark.sources.scratch import Scratch

_SUMMARY_SCHEMA = """
    n bigint, n_strata bigint, n_informative bigint, ratio double, variance double,
    heterogeneity double, heterogeneity_p double
"""

# Cells a and b count treated units with and without the event; c and d do the same for controls.
_IS_INFORMATIVE = "least(a + b, c + d, a + c, b + d) > 0"


def common_odds_ratio(
    df: DataFrame, treatment: str, outcome: str, strata: Sequence[str]
) -> DataFrame:
    """Return one row with the odds ratio stratified by ``strata``, treating null as a level.

    Units without a 0/1 treatment and outcome are excluded. Only the ``n_informative`` strata with
    both arms and both outcomes contribute, and all estimates are null if the ratio would be zero
    or infinite. Raises ValueError for an invalid column.

    ``heterogeneity`` is the Breslow-Day statistic with Tarone's correction, and a small
    ``heterogeneity_p`` indicates that the effect differs between strata. Both are null for fewer
    than two informative strata. Unlike the estimate, this test needs a few units in most cells.
    """
    check_columns(df, numeric=[treatment, outcome], categorical=strata)
    stratum = F.struct(F.lit(0).alias("_all"), *map(quoted, strata))
    units_df = df.select(stratum, finite(treatment), finite(outcome)).toDF(
        "stratum", "arm", "event"
    )
    grouped = units_df.filter("arm IN (0, 1) AND event IN (0, 1)").groupBy("stratum")
    cells = (
        n.cast("double").alias(cell)
        for n, cell in zip(cell_counts("arm", "event"), "abcd")
    )
    with Scratch(df.sparkSession) as scratch:
        counts_df = scratch.materialise(grouped.agg(*cells).drop("stratum"))
        pooled, test = _pool_strata(counts_df).first(), (None, None)
        if pooled.ratio and pooled.n_informative > 1:
            statistic = _breslow_day_statistic(
                counts_df.filter(_IS_INFORMATIVE), pooled.ratio
            )
            test = statistic, chi_square_tail(statistic, pooled.n_informative - 1)
    summary_df = create_small_dataframe(
        df.sparkSession, [(*pooled, *test)], _SUMMARY_SCHEMA
    )
    return with_estimates(summary_df, "ratio", "variance").select(
        "n",
        "n_strata",
        "n_informative",
        *ESTIMATE_COLUMNS,
        "heterogeneity",
        "heterogeneity_p",
    )


def _pool_strata(counts_df: DataFrame) -> DataFrame:
    terms_df = counts_df.selectExpr(
        "*", "a + b + c + d AS size", "a * d / size AS harm", "b * c / size AS benefit"
    )
    numerator = "nullif(sum(harm), 0)"
    denominator = "nullif(sum(benefit), 0)"

    def mean_sql(fraction: str) -> str:
        return f"(sum({fraction} * harm) / {numerator} + sum({fraction} * benefit) / {denominator}) / 2"

    return terms_df.selectExpr(
        "coalesce(sum(bigint(size)), 0) AS n",
        "count(*) AS n_strata",
        f"count_if({_IS_INFORMATIVE}) AS n_informative",
        f"{numerator} / {denominator} AS ratio",
        f"{mean_sql('(a + d) / size')} / {numerator} + {mean_sql('(b + c) / size')} / {denominator} AS variance",
    )


def _breslow_day_statistic(counts_df: DataFrame, ratio: float) -> float:
    """Compute the Breslow-Day statistic with Tarone's correction.

    Compares each observed ``a`` with its expected count ``e``, given the common odds ratio and the
    stratum's margins.
    """
    expected_df = counts_df.selectExpr(
        f"{ratio!r}D * (a + b) * (a + c) AS constant",
        f"{ratio!r}D * (2 * a + b + c) + d - a AS linear",
        f"2 * constant / (linear + sqrt(linear * linear - 4 * ({ratio!r}D - 1) * constant)) AS e",
        "a - e AS excess",
        "1 / (1 / e + 1 / (b + excess) + 1 / (c + excess) + 1 / (d - excess)) AS variance",
    )
    statistic_sql = (
        "sum(excess * excess / variance) - pow(sum(excess), 2) / sum(variance)"
    )
    return max(expected_df.selectExpr(statistic_sql).first()[0], 0.0)
