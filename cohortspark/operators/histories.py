"""Weighting for time-varying treatment, following Robins, Hernán and Brumback (2000).

A confounder affected by earlier treatment cannot be adjusted for by regression, since that would
mask part of the effect. Instead, each period is weighted by the inverse probability of the unit's
treatment history. In the weighted population, treatment is independent of the confounders.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortspark.functions.stats import ESTIMATE_COLUMNS
from cohortspark.functions.values import all_of, finite, quoted
from cohortspark.operators.crowding import salted_join
from cohortspark.operators.levels import check_columns
from cohortspark.operators.logistic import Fit, Model, fit_models
from cohortspark.operators.odds import with_estimates
from cohortspark.sources.scratch import materialise

PREVIOUS_TREATMENT = "previous_treatment"

_HISTORY_COLUMNS = (PREVIOUS_TREATMENT, "_is_first", "_log_number")

# In double precision, 1 - p cannot distinguish smaller probabilities from zero.
_MIN_PROBABILITY = 2.0**-53


def add_stabilised_weights(
    periods: DataFrame,
    unit: str,
    period: str,
    treatment: str,
    confounders: Sequence[str],
) -> DataFrame:
    """Add ``previous_treatment``, ``pscore`` and ``weight``, given one row per unit and period.

    The ``confounders`` must be measured before the period's 0/1 ``treatment`` is assigned.
    ``pscore`` is the probability of treatment given the confounders, the previous treatment and
    the number of periods so far. The weight is the cumulative product, over those periods, of the
    probability of the observed treatment without the confounders divided by its probability with
    them. Weights should average about 1.

    A unit's history is truncated before its first period with a missing treatment or confounder.
    Rows with a null unit or period are dropped. Raises ValueError for an invalid column.
    """
    check_columns(periods, [unit, period], [treatment, *confounders])
    key_cols = [F.col(quoted(name)) for name in (unit, period)]
    window = Window.partitionBy(key_cols[0]).orderBy(key_cols[1])
    treated = finite(treatment) == 1
    period_number = F.row_number().over(window)
    is_complete = all_of(finite(name).isNotNull() for name in (treatment, *confounders))
    history = periods.filter(all_of(map(F.isnotnull, key_cols))).withColumns(
        {
            PREVIOUS_TREATMENT: F.lag(treated.cast("int"), default=0).over(window),
            "_is_first": period_number == 1,
            "_log_number": F.ln(period_number),
            "_is_whole": F.bool_and(is_complete).over(window),
        }
    )
    rows = materialise(history.filter("_is_whole"))
    models = [
        Model(treatment, _HISTORY_COLUMNS),
        Model(treatment, (*_HISTORY_COLUMNS, *confounders)),
    ]
    unadjusted, adjusted = fit_models(rows, [quoted(unit), quoted(period)], models)

    def log_probability(fit: Fit) -> Column:
        probability = F.when(treated, fit.probability()).otherwise(
            1 - fit.probability()
        )
        return F.ln(F.greatest(probability, F.lit(_MIN_PROBABILITY)))

    weight = F.exp(
        F.sum(log_probability(unadjusted) - log_probability(adjusted)).over(window)
    )
    weighted = rows.withColumns({"pscore": adjusted.probability(), "weight": weight})
    return weighted.drop("_is_first", "_log_number", "_is_whole")


def pooled_odds_ratio(
    periods: DataFrame,
    unit: str,
    treatment: str,
    outcome: str,
    strata: Sequence[str],
    weight: Column,
) -> DataFrame:
    """Return one row with the weighted Mantel-Haenszel odds ratio, counts and weight statistics.

    Null is treated as a separate stratum. Rows without a 0/1 treatment, a 0/1 outcome or a positive
    weight are dropped. The estimates are null if the ratio would be zero or infinite.

    A unit's periods are correlated, so the variance is cluster-robust: influence is summed per unit
    before squaring. It treats the weights as known and requires most units to be in large strata.
    """
    stratum = F.struct(F.lit(0).alias("_all"), *map(quoted, strata))
    rows = periods.select(
        quoted(unit), stratum, finite(treatment), finite(outcome), weight
    )
    rows = rows.toDF("unit", "stratum", "arm", "event", "w")
    rows = rows.filter("arm IN (0, 1) AND event IN (0, 1) AND w > 0")

    # Cells a to d of the 2x2 table are ordered treated before control, then event before no event.
    cells = zip("abcd", ((1, 1), (1, 0), (0, 1), (0, 0)))
    cell_sums = [
        F.expr(f"sum(IF(arm = {t} AND event = {y}, w, 0D)) AS {n}")
        for n, (t, y) in cells
    ]
    tables = materialise(
        rows.groupBy("stratum")
        .agg(F.count("*").alias("count"), F.sum("w").alias("size"), *cell_sums)
        .selectExpr("*", "a * d / size AS harm", "b * c / size AS benefit")
    )
    totals = tables.select(F.sum("harm"), F.sum("benefit")).first()
    numerator, denominator = (
        f"{total!r}D" if all(totals) else "double(NULL)" for total in totals
    )

    cell_influence = f"""IF(arm = event, IF(arm = 1, d, a) / {numerator},
                                           -IF(arm = 1, c, b) / {denominator})"""
    influence = (
        f"w / size * ({cell_influence} - harm / {numerator} + benefit / {denominator})"
    )
    aggs = (
        "count(*) AS n",
        "sum(w) AS total",
        "max(w) AS most",
        f"sum({influence}) AS influence",
    )
    joined = salted_join(rows, tables.drop("count"), "stratum", counts=tables)
    unit_stats = joined.groupBy("unit").agg(*map(F.expr, aggs))
    summary = unit_stats.selectExpr(
        "count(*) AS n_units",
        "coalesce(sum(n), 0) AS n_periods",
        "sum(total) / sum(n) AS mean_weight",
        "double(max(most)) AS max_weight",
        "nullif(sum(influence * influence), 0) AS variance",
    )
    result = with_estimates(summary, f"{numerator} / {denominator}", "variance")
    return result.select(*summary.columns[:-1], *ESTIMATE_COLUMNS)
