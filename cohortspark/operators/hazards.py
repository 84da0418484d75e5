"""Stratified Cox proportional-hazards regression, using Breslow's method for ties.

Risk sets are nested, so units are range-sorted once, by stratum and descending exit time, and each
risk set is a cumulative sum. Each Newton iteration takes two passes: the first computes the risk
set at the start of each partition, and the second sums the derivatives.

No per-stratum or per-time data is collected to the driver, so any number of either is supported.
A skewed stratum or time is spread across many partitions.

If the initial information matrix is ill-conditioned, the fit restarts on within-stratum differences
between the units at risk, orthogonalised with a tall-skinny QR. This gives the same likelihood
without catastrophic cancellation.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

import numpy as np
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortspark.functions.values import all_of, finite, quoted
from cohortspark.operators import risk_sets
from cohortspark.operators.conditioning import (
    IllConditionedDesign,
    find_well_conditioned_terms,
    compute_orthogonal_bases,
)
from cohortspark.operators.crowding import salted_join
from cohortspark.operators.information import InformationMatrix
from cohortspark.operators.levels import check_columns
from cohortspark.operators.logistic import Estimate
from cohortspark.operators.newton import NewtonSolver
from cohortspark.operators.risk_sets import OPENING, UNIT, RiskSets, LikelihoodSegment
from cohortspark.operators.row_blocks import OrderedBlocks
from cohortspark.session import create_small_dataframe
from cohortspark.sources.scratch import Scratch

# Serialise this module with the tasks, so the executors don't need the package installed.
cloudpickle.register_pickle_by_value(risk_sets)

_RESULT_SCHEMA = """
    term string, coefficient double, std_error double, hazard_ratio double, ci_low double,
    ci_high double, p_value double, converged boolean
"""

# Whether the fit converged to a finite maximum, and the estimates by predictor index.
_FitResult = tuple[bool, dict[int, Estimate]]


def fit_cox_model(
    units: DataFrame,
    key: str,
    time: str,
    event: str,
    predictors: Sequence[str],
    strata: Sequence[str] = (),
    *,
    partitions: int | None = None,
) -> DataFrame:
    """Fit a Cox model to complete cases and return one row per predictor, on its original scale.

    Each combination of the ``strata`` columns has its own baseline hazard, so units are compared
    only within a stratum. Null is treated as a separate level.

    A predictor that is constant or a linear combination of earlier ones, among the units at risk
    in each stratum, is dropped and has null estimates. With no events or no finite maximum,
    ``converged`` is false and all estimates are null. Raises ValueError for an invalid column.
    """
    check_columns(units, [key], [time, event, *predictors], strata)
    terms = [f"x{i}" for i in range(len(predictors))]
    complete = units.filter(
        all_of(finite(name).isNotNull() for name in (time, event, *predictors))
    )
    stratum = F.struct(F.lit(0).alias("_all"), *map(quoted, strata))
    rows = complete.select(
        stratum, quoted(key), finite(time), finite(event) == 1, *map(finite, predictors)
    ).toDF("stratum", "key", "time", "is_event", *terms)

    with Scratch(units.sparkSession) as scratch:
        rows = scratch.materialise(rows)
        with _cache_sorted_timeline(rows, terms, partitions) as (blocks, initial):
            fit = _fit_blocks(blocks, initial, unless_in_doubt=True)
        converged, estimates = fit or _fit_orthogonal(
            rows, terms, initial, partitions, scratch
        )
    report = [
        (name, *vars(estimates.get(i, Estimate())).values(), converged)
        for i, name in enumerate(predictors)
    ]
    return create_small_dataframe(units.sparkSession, report, _RESULT_SCHEMA)


def fit_conditional_logit(
    units: DataFrame,
    key: str,
    response: str,
    predictors: Sequence[str],
    matched_set: str,
) -> DataFrame:
    """Fit a conditional logistic regression for odds ratios within matched sets, such as pairs.

    Only sets with exactly one case among their complete units are used, which includes every
    informative pair. Units with a null set are dropped. The likelihood equals that of a Cox model
    with a single event time, so the rules and output columns of ``fit_cox_model`` apply, with
    ``odds_ratio`` in place of ``hazard_ratio``.
    """
    check_columns(units, [key], [response, *predictors], [matched_set])
    finite_checks = [finite(name).isNotNull() for name in (response, *predictors)]
    complete = units.filter(
        all_of([F.isnotnull(quoted(matched_set)), *finite_checks])
    ).select(
        *map(quoted, dict.fromkeys([key, *predictors])),
        F.col(quoted(matched_set)).alias("_set"),
        (finite(response) == 1).alias("_is_case"),
        F.lit(0).alias("_time"),
    )
    with Scratch(units.sparkSession) as scratch:
        complete = scratch.materialise(complete)
        case_counts = complete.filter("_is_case").groupBy("_set").count()
        eligible = salted_join(
            complete, case_counts.filter("count = 1").select("_set"), "_set"
        )
        fit = fit_cox_model(eligible, key, "_time", "_is_case", predictors, ["_set"])
    return fit.withColumnRenamed("hazard_ratio", "odds_ratio")


def _build_timeline(rows: DataFrame, terms: Sequence[str]) -> DataFrame:
    """Union the unit rows with a marker row per stratum and a row for each of its event times."""
    events = rows.filter("is_event").groupBy("stratum", "time")
    events = events.agg(
        F.count("*").alias("kind"), *(F.avg(name).alias(name) for name in terms)
    )
    stratum_markers = rows.select("stratum", F.lit(OPENING).alias("kind")).distinct()
    units = rows.drop("is_event").withColumn("kind", F.lit(UNIT))
    return units.unionByName(events, True).unionByName(stratum_markers, True)


@contextmanager
def _cache_sorted_timeline(
    rows: DataFrame, terms: Sequence[str], partitions: int | None
) -> Iterator[tuple[OrderedBlocks, RiskSets]]:
    """Yield the sorted timeline as cached blocks, and a ``RiskSets`` with zero coefficients."""
    sort_keys = "stratum", F.desc_nulls_first("time"), "kind", "key"
    blocks = OrderedBlocks(
        _build_timeline(rows, terms), sort_keys, ["kind", *terms], partitions
    )
    try:
        centre, spread = (stat[1:] for stat in blocks.profile()[:2])
        yield blocks, RiskSets(np.zeros(len(terms)), centre, spread, np.eye(len(terms)))
    finally:
        blocks.release()


def _fit_blocks(
    blocks: OrderedBlocks, initial: RiskSets, unless_in_doubt: bool = False
) -> _FitResult | None:
    n_terms = len(initial.position)
    solver = NewtonSolver(initial.position)
    while not solver.done:
        state = initial._replace(position=solver.position)
        sums = blocks.reduce_after(
            state.nobody(), state.lead, state.join, state.summarise, state.combine
        )
        if sums is None:
            break
        totals = LikelihoodSegment.unpacked(sums, n_terms)
        squares = totals.squares.reshape(n_terms, n_terms)
        information = InformationMatrix.of(
            squares - totals.squared_means.reshape(n_terms, n_terms)
        )
        if (
            unless_in_doubt
            and find_well_conditioned_terms(information, squares.diagonal()) is not None
        ):
            return None
        unless_in_doubt = False
        n_events = int(totals.n_events.item())
        log_likelihood = totals.likelihood.item()
        solver.advance(
            n_events, log_likelihood, totals.score, information, squares.diagonal()
        )
    if not solver.converged:
        return False, {}
    transform = (initial.basis / initial.spread).T[np.ix_(solver.free, solver.free)]
    coefs = transform @ solver.position[solver.free]
    std_errors = np.sqrt((transform @ solver.covariance @ transform.T).diagonal())
    return True, dict(
        zip(solver.free, map(Estimate.wald, coefs.tolist(), std_errors.tolist()))
    )


def _fit_orthogonal(
    rows: DataFrame,
    terms: Sequence[str],
    scale: RiskSets,
    partitions: int | None,
    scratch: Scratch,
) -> _FitResult:
    """Fit on orthogonalised differences from each stratum's at-risk unit nearest the centre."""
    first_events = (
        rows.filter("is_event").groupBy("stratum").agg(F.min("time").alias("first"))
    )
    at_risk = scratch.materialise(
        salted_join(rows, first_events, "stratum").filter("time >= first")
    )
    distance = sum(
        F.abs(F.col(name) - centre) / spread
        for name, centre, spread in zip(
            terms, scale.centre.tolist(), scale.spread.tolist()
        )
    )
    anchor = F.min(F.struct(distance.alias("oddness"), *terms)).alias("anchor")
    anchors = scratch.materialise(
        at_risk.groupBy("stratum").agg(anchor, F.expr("count(*) count"))
    )
    magnitudes = anchors.selectExpr(
        *(f"sum(count * abs(anchor.{name})) / sum(count)" for name in terms)
    )
    differences = salted_join(at_risk, anchors, "stratum", counts=anchors).selectExpr(
        "stratum",
        "key",
        "time",
        "is_event",
        *(f"{name} - anchor.{name} {name}" for name in terms),
    )
    with _cache_sorted_timeline(
        scratch.materialise(differences), terms, partitions
    ) as (blocks, initial):
        initial = initial._replace(centre=np.zeros(len(terms)))
        design = IllConditionedDesign(
            initial.units, np.array(magnitudes.first()) / initial.spread, []
        )
        (basis,) = compute_orthogonal_bases(blocks, [design])
        return _fit_blocks(
            blocks,
            initial._replace(basis=0 * initial.basis if basis is None else basis),
        )
