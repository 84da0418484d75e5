"""Logistic regression on numeric predictors and high-cardinality categorical factors.

One-hot indicators are never materialised. A block stores one integer code per row and factor, and
tasks accumulate row weights by level. The cost of a pass is therefore independent of a factor's
cardinality, and the driver never builds a dense square matrix for the largest factor.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortspark.functions.values import all_of, finite, quoted
from cohortspark.operators.conditioning import (
    IllConditionedDesign,
    find_well_conditioned_terms,
    compute_orthogonal_bases,
)
from cohortspark.operators.information import InformationMatrix
from cohortspark.operators.levels import (
    LevelDictionary,
    check_columns,
    level_counts,
    level_of,
)
from cohortspark.operators.logistic import (
    ESTIMATE_FIELDS,
    INTERCEPT,
    Estimate,
    log_odds_to_probability,
    build_unscaling_matrix,
)
from cohortspark.operators.newton import NewtonSolver
from cohortspark.operators.row_blocks import MAX_SUMMARY_VALUES, RowBlocks
from cohortspark.session import create_small_dataframe
from cohortspark.sources.scratch import materialise

# Limits on the cardinality of the largest factor and on the number of remaining (dense) terms.
MAX_LEVELS = 200_000
MAX_DENSE_TERMS = 1000


@dataclass(frozen=True)
class FactorFit:
    """A fitted factor model. See ``fit_factor_model`` for the contents of ``report``.

    A unit's log odds are the SQL expression ``numeric_part`` plus the coefficients of its levels,
    which are stored in ``shifts``.
    """

    report: DataFrame
    converged: bool
    response: str
    numeric_part: str
    shifts: Mapping[str, Mapping[str, float]]

    def scored(self, units: DataFrame, name: str = "pscore") -> DataFrame:
        """Add each unit's fitted probability, or its limit under separation, without a shuffle.

        For an excluded level, the limit is the response shared by all its units. Units with a null
        predictor get null.
        """
        effect_cols = [f"_shift{i}" for i in range(len(self.shifts))]
        for column, (factor, effects) in zip(effect_cols, self.shifts.items()):
            lookup_df = create_small_dataframe(
                units.sparkSession, effects.items(), f"_of string, {column} double"
            )
            join_condition = level_of(factor) == F.col("_of")
            units = units.join(F.broadcast(lookup_df), join_condition, "left").drop(
                "_of"
            )
        fitted = log_odds_to_probability(
            " + ".join([self.numeric_part, *effect_cols]), self.converged
        )
        observed = F.when(
            F.expr(self.numeric_part).isNotNull(), finite(self.response) == 1
        )
        return units.withColumn(name, F.coalesce(fitted, observed.cast("double"))).drop(
            *effect_cols
        )


def fit_factor_model(
    units: DataFrame,
    key: str,
    response: str,
    predictors: Sequence[str],
    factors: Sequence[str],
) -> DataFrame:
    """Fit a logistic regression of ``response == 1`` on the predictors and observed factor levels.

    Units with a null or non-finite response or predictor are dropped. A level with a constant
    response has no finite coefficient, so it is excluded along with its units, repeatedly until no
    such level remains. Indicators follow the predictors, with factors ordered by cardinality. A
    term that is a linear combination of earlier terms is dropped.

    The result has one row per ``term`` and level. ``role`` is numeric, reference, indicator or
    set_aside. ``n`` counts the units used in the fit, or all units of an excluded level. Estimates
    are null for unfitted terms, and for all terms if ``converged`` is false.
    Raises ValueError if a column is missing, has the wrong type or has too many levels.
    """
    return fit_factors(units, key, response, predictors, factors).report


def fit_factors(
    units: DataFrame,
    key: str,
    response: str,
    predictors: Sequence[str],
    factors: Sequence[str],
) -> FactorFit:
    """Fit the same model as ``fit_factor_model`` and return a fit that can also score units."""
    check_columns(units, [key], [response, *predictors], factors)
    units = units.select(
        *map(quoted, dict.fromkeys([key, response, *predictors, *factors]))
    )
    units = units.filter(
        all_of(finite(name).isNotNull() for name in (response, *predictors))
    )
    all_counts, dictionary = _find_informative_levels(units, response, factors)
    encoded = dictionary.coded(units)
    solver, numeric_part, estimates = _fit_encoded(
        encoded, key, response, predictors, dictionary
    )
    level_coefs = iter(solver.position[1 + len(predictors) :].tolist())
    effects = {
        factor: {
            level: next(level_coefs) if code else 0.0
            for code, level in enumerate(levels)
        }
        for factor, levels in dictionary.levels.items()
    }
    report = _build_report(all_counts, dictionary, predictors, solver, estimates)
    return FactorFit(report, solver.converged, response, numeric_part, effects)


def _build_report(
    all_counts: DataFrame,
    dictionary: LevelDictionary,
    predictors: Sequence[str],
    solver: NewtonSolver,
    estimates: Mapping[int, Estimate],
) -> DataFrame:
    terms = [(None, name, "numeric", solver.n) for name in (INTERCEPT, *predictors)]
    references = []
    for factor, levels in dictionary.levels.items():
        counts = list(levels.items())
        references += [(factor, level, "reference", n) for level, n in counts[:1]]
        terms += [(factor, level, "indicator", n) for level, n in counts[1:]]
    rows = [
        (*term, *vars(estimates.get(i, Estimate())).values())
        for i, term in enumerate(terms + references)
    ]
    schema = f"variable string, term string, role string, n bigint, {ESTIMATE_FIELDS}"
    included = create_small_dataframe(all_counts.sparkSession, rows, schema)
    all_levels = all_counts.selectExpr(
        "variable", "level AS term", "'set_aside' AS role", "n"
    )
    report = included.unionByName(
        all_levels.join(included, ["variable", "term"], "anti"), True
    )
    return report.drop("variable").withColumn("converged", F.lit(solver.converged))


def _find_informative_levels(
    units: DataFrame, response: str, factors: Sequence[str]
) -> tuple[DataFrame, LevelDictionary]:
    """Return all level counts, and the levels with both responses among the remaining units."""
    event = finite(response) == 1
    is_mixed = (F.bool_or(event) & F.bool_or(~event)).alias("is_mixed")
    counts = all_counts = materialise(level_counts(units, factors, is_mixed))
    while True:
        dictionary = LevelDictionary.learn(
            counts.filter("is_mixed"), factors, MAX_LEVELS
        )
        if len(factors) < 2 or counts.filter("NOT is_mixed").isEmpty():
            by_cardinality = sorted(
                dictionary.levels.items(), key=lambda item: len(item[1])
            )
            return all_counts, LevelDictionary(dict(by_cardinality))
        counts = materialise(level_counts(dictionary.coded(units), factors, is_mixed))


def _fit_encoded(
    df: DataFrame,
    key: str,
    response: str,
    predictors: Sequence[str],
    dictionary: LevelDictionary,
) -> tuple[NewtonSolver, str, dict[int, Estimate]]:
    """Fit encoded rows and return the solver, numeric terms as SQL and estimates by term index."""
    sizes = [max(len(levels), 1) for levels in dictionary.levels.values()]
    n_terms = 1 + len(predictors) + sum(sizes) - len(sizes)
    width = n_terms - (max(sizes, default=1) - 1)
    if width > MAX_DENSE_TERMS or (width + 2) * n_terms > MAX_SUMMARY_VALUES:
        details = ", ".join(
            f"{name} has {size}" for name, size in zip(dictionary.levels, sizes)
        )
        raise ValueError(f"There are too many levels for one model: {details}.")

    solver = NewtonSolver(np.zeros(n_terms))
    blocks = RowBlocks(df, key, [response, *predictors, *dictionary.code_columns])

    def compute_derivatives(
        read: Callable,
    ) -> tuple[int, float, np.ndarray, InformationMatrix]:
        sums = blocks.reduce(_make_likelihood_aggregator(solver.position, read, sizes))
        offsets = np.cumsum([2, n_terms, width * width, n_terms - width])
        (n, log_likelihood), score, dense, levels, border = np.split(sums, offsets)
        information = InformationMatrix(
            dense.reshape(width, -1), border.reshape(width, -1), levels
        )
        return int(n), log_likelihood, score, information

    try:
        basis = np.eye(1 + len(predictors))
        centre, spread = (stat[1 : len(basis)] for stat in blocks.profile()[:2])
        read = _reader(centre, spread, basis)
        if (
            well_conditioned := find_well_conditioned_terms(
                compute_derivatives(read)[-1].among(range(len(basis)))
            )
        ) is not None:
            design = IllConditionedDesign(
                read, np.append(0.0, centre / spread), well_conditioned
            )
            (orthogonal_basis,) = compute_orthogonal_bases(blocks, [design])
            basis = basis if orthogonal_basis is None else orthogonal_basis
        while not solver.done:
            solver.advance(*compute_derivatives(_reader(centre, spread, basis)))
    finally:
        blocks.release()
    slopes = basis.T @ solver.position[: len(basis)] / np.append(1.0, spread)
    centred = (
        f"(double({quoted(x)}) - {c!r}D)" for x, c in zip(predictors, centre.tolist())
    )
    numeric_part = " + ".join(
        f"{b!r}D * {x}" for b, x in zip(slopes.tolist(), ["1", *centred])
    )
    if not solver.converged:
        return solver, numeric_part, {}

    dense, levels = np.split(solver.free, [len(solver.covariance)])
    transform = np.eye(width)
    transform[: 1 + len(centre), : 1 + len(centre)] = (
        build_unscaling_matrix(centre, spread) @ basis.T
    )
    transform = transform[np.ix_(dense, dense)]
    coefficients = np.append(
        transform @ solver.position[dense], solver.position[levels]
    )
    variances = (transform @ solver.covariance @ transform.T).diagonal()
    std_errors = np.sqrt(np.append(variances, solver.level_variances))
    estimates = map(Estimate.wald, coefficients.tolist(), std_errors.tolist())
    return solver, numeric_part, dict(zip(solver.free, estimates))


def _reader(centre: np.ndarray, spread: np.ndarray, basis: np.ndarray) -> Callable:
    """Return a function that standardises a block's numeric terms and maps them to ``basis``."""

    def read(block):
        scaled = (block[1 : len(basis)] - centre[:, None]) / spread[:, None]
        return basis @ np.vstack([np.ones(block.shape[1]), scaled])

    return read


def _make_likelihood_aggregator(
    position: np.ndarray, read: Callable, sizes: list[int]
) -> Callable:
    """Return a per-block aggregator of row count, log-likelihood, gradient and information."""
    n_numeric = len(position) - sum(sizes) + len(sizes)
    slopes, *effects, _ = np.split(
        position, np.cumsum([n_numeric, *(n - 1 for n in sizes)])
    )

    def aggregate_block(block):
        sign = np.where(block[0] == 1, 1.0, -1.0)
        codes = block[n_numeric:].astype(np.int64)
        x = read(block)
        factor_effects = sum(
            np.append(0.0, effect)[code] for effect, code in zip(effects, codes)
        )
        margin = sign * (slopes @ x + factor_effects)
        exp_term = np.exp(-np.abs(margin))
        residual = sign * np.where(margin >= 0, exp_term, 1.0) / (1 + exp_term)
        weight = exp_term / np.square(1 + exp_term)
        log_likelihood = (np.minimum(margin, 0) - np.log1p(exp_term)).sum()

        weighted_x, scores = x * weight, [x @ residual]
        dense = weighted_x @ x.T
        border = np.empty((n_numeric, 0))
        diagonal = np.empty(0)
        for i, (code, size) in enumerate(zip(codes, sizes)):
            dense = np.block([[dense, border], [border.T, np.diag(diagonal)]])
            cross_terms = [np.bincount(code, values, size) for values in weighted_x]
            for other_code, other_size in zip(codes[:i], sizes):
                pair_weights = np.bincount(
                    other_code * size + code, weight, other_size * size
                )
                cross_terms.extend(pair_weights.reshape(other_size, size)[1:])
            border = np.array(cross_terms)[:, 1:]
            diagonal = np.bincount(code, weight, size)[1:]
            scores.append(np.bincount(code, residual, size)[1:])
        scalars = [len(sign), log_likelihood]
        return np.concatenate(
            [scalars, *scores, dense.ravel(), diagonal, border.ravel()]
        )

    return aggregate_block
