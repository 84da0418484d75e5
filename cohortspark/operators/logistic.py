"""Batched unpenalised logistic regression with Wald inference.

Each Newton iteration is one pass in which the executors sum the gradient and information matrix
of every pending model, so forty models take as many Spark jobs as one. MLlib fits one model per
run, gives no standard errors when a column is redundant, and reports separation as an ordinary
fit; a study needs all three handled.

When those sums cannot determine whether a term is redundant, a QR factorisation of the design
matrix is used instead, and an ill-conditioned model is fitted in the resulting orthogonal basis.
"""

import math
from collections import defaultdict
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from typing import Self

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortspark.functions.stats import Z_95
from cohortspark.functions.values import quoted
from cohortspark.operators.conditioning import (
    IllConditionedDesign,
    find_well_conditioned_terms,
    compute_orthogonal_bases,
)
from cohortspark.operators.information import InformationMatrix
from cohortspark.operators.newton import EXACT_TOLERANCE, SHORT_STEP, NewtonSolver
from cohortspark.operators.row_blocks import Key, RowBlocks
from cohortspark.session import create_small_dataframe

INTERCEPT = "const"

# Index of the intercept column, which tasks append to their blocks.
_INTERCEPT_INDEX = -1

# Under separation, log odds above this magnitude are treated as diverging to infinity.
_DIVERGING_LOG_ODDS = 23


@dataclass(frozen=True)
class Model:
    """A logistic regression of ``response == 1`` on an intercept and the ``predictors``."""

    response: str
    predictors: tuple[str, ...]

    @property
    def terms(self) -> tuple[str, ...]:
        """The intercept followed by the predictors."""
        return (INTERCEPT, *self.predictors)


@dataclass(frozen=True)
class Estimate:
    """Statistics for one term in its original units. All fields are None if it has no estimate."""

    coefficient: float | None = None
    std_error: float | None = None
    odds_ratio: float | None = None
    ci_low: float | None = None
    ci_high: float | None = None
    p_value: float | None = None

    @classmethod
    def wald(cls, coefficient: float, std_error: float) -> Self:
        """Compute a coefficient's odds ratio, 95% confidence interval and two-sided p-value."""
        with np.errstate(over="ignore"):
            odds_ratios = np.exp(coefficient + np.array([0, -Z_95, Z_95]) * std_error)
        p_value = math.erfc(abs(coefficient / std_error) / math.sqrt(2))
        return cls(coefficient, std_error, *odds_ratios.tolist(), p_value)

    @property
    def effect(self) -> tuple[float | None, ...]:
        """The odds ratio, its lower and upper confidence limits, and the p-value."""
        return self.odds_ratio, self.ci_low, self.ci_high, self.p_value


ESTIMATE_FIELDS = ", ".join(f"{name} double" for name in vars(Estimate()))


@dataclass(frozen=True)
class Fit:
    """A model fitted on the ``n`` rows that have no nulls in its columns.

    If the likelihood has no finite maximum, ``converged`` is false and ``estimates`` is empty. A
    term that is a linear combination of earlier ones is dropped and has no estimate. ``position``
    holds the coefficients for predictors centred on ``centres``, and can warm-start a related fit.
    ``last_step`` and ``last_gain`` indicate how far an approximate fit may be from the maximum.
    """

    model: Model
    n: int
    converged: bool
    estimates: Mapping[str, Estimate]
    log_likelihood: float
    position: Mapping[str, float] = field(repr=False)
    centres: Mapping[str, float] = field(repr=False)
    last_step: float = field(repr=False)
    last_gain: float = field(repr=False)

    @property
    def unique(self) -> bool:
        """Whether the maximum is finite and every term has an estimate."""
        return len(self.estimates) == len(self.model.terms)

    def estimate(self, term: str) -> Estimate:
        """Return the term's estimate, or an empty one if the fit is not unique."""
        return self.estimates[term] if self.unique else Estimate()

    def strength(self, term: str) -> tuple[float, float]:
        """Return the term's absolute z-statistic and a bound on its change in later iterations."""
        estimate = self.estimates[term]
        z = abs(estimate.coefficient / estimate.std_error)
        error_bound = self.last_step * (z + math.sqrt(self.last_gain))
        return z, error_bound if self.last_step >= EXACT_TOLERANCE else 0.0

    def probability(self) -> Column:
        """Return the fitted probability, or its limit under separation, as a native expression."""
        log_odds = f"{self.position[INTERCEPT]!r}D" + "".join(
            f" + {self.position[name]!r}D * (double({quoted(name)}) - {self.centres[name]!r}D)"
            for name in self.model.predictors
        )
        return log_odds_to_probability(log_odds, self.converged)

    def table(self, spark: SparkSession) -> DataFrame:
        """Return the estimates as a DataFrame with one row per term."""
        rows = [
            (term, *vars(self.estimates.get(term, Estimate())).values(), self.converged)
            for term in self.model.terms
        ]
        return create_small_dataframe(
            spark, rows, f"term string, {ESTIMATE_FIELDS}, converged boolean"
        )

    def report(self, spark: SparkSession) -> DataFrame:
        """Return the estimates in term order, with the sample size and log-likelihood.

        The estimates and log-likelihood are null unless the fit is unique.
        """
        log_likelihood = self.log_likelihood if self.unique else None
        rows = [
            (term, order, *vars(self.estimate(term)).values(), self.n, log_likelihood)
            for order, term in enumerate(self.model.terms, start=1)
        ]
        schema = f"term string, term_order int, {ESTIMATE_FIELDS}, n bigint, log_likelihood double"
        return create_small_dataframe(spark, rows, schema)


class Design:
    """A cached design matrix for fitting models on any of its columns. Use as a context manager."""

    def __init__(
        self,
        df: DataFrame,
        key: Key,
        columns: Sequence[str],
        partitions: int | None = None,
    ):
        self._columns = list(dict.fromkeys(columns))
        if INTERCEPT in self._columns:
            raise ValueError(
                f"The column name {INTERCEPT} is reserved for the intercept."
            )
        self._blocks = RowBlocks(df, key, self._columns, partitions)
        self._centre, self._spread, self._gappy = self._blocks.profile()
        self._examined: set[Model] = set()
        self._bases: dict[Model, np.ndarray] = {}

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info) -> None:
        self._blocks.release()

    def fit(
        self,
        models: Sequence[Model],
        start: Mapping[str, float] | None = None,
        too_rough: Callable[[list[Fit]], Iterable[Fit]] | None = None,
    ) -> list[Fit]:
        """Fit the models as a batch, optionally warm-starting from an earlier fit's ``position``.

        Passing ``too_rough`` enables early stopping: a fit stops once its maximum is known to be
        finite, unless the callback, which receives all fits after each pass, selects it for another
        step. Raises ``ConvergenceError`` if a fit neither converges nor is shown to diverge.
        """
        start, tolerance = start or {}, SHORT_STEP if too_rough else EXACT_TOLERANCE

        def create_solver(model: Model) -> NewtonSolver:
            warm_start = {} if model in self._bases else start
            coefficients = [
                warm_start.get(term, 0.0) for term in model.terms
            ] * self._scale(model)
            return NewtonSolver(coefficients, tolerance)

        solvers = {model: create_solver(model) for model in models}
        fits, pending = {}, dict(solvers)
        while pending:
            if restarted := {
                model: create_solver(model)
                for model in self._rebase(self._advance(pending))
            }:
                self._advance(restarted)
                solvers, pending = solvers | restarted, pending | restarted
            fits |= {
                model: self._result(model, solver) for model, solver in pending.items()
            }
            to_refine = (
                {fit.model for fit in too_rough(list(fits.values()))}
                if too_rough
                else ()
            )
            pending = {m: s for m, s in solvers.items() if m in to_refine or not s.done}
        return [fits[model] for model in models]

    def _places(self, names: Sequence[str]) -> list[int]:
        return [self._columns.index(name) for name in names]

    def _scale(self, model: Model) -> np.ndarray:
        return np.append(1.0, self._spread[self._places(model.predictors)])

    def _scaler(self, terms: list[int]) -> Callable:
        """Build a function to centre and scale a block's terms. The first term is the intercept."""
        centre = np.append(self._centre, 0.0)[terms, None]
        spread = np.append(self._spread, 1.0)[terms, None]

        def scale_block(block):
            scaled = block[terms]
            scaled[0] = 1.0
            scaled -= centre
            scaled /= spread
            return scaled

        return scale_block

    def _reader(
        self,
        response_idx: int,
        terms: list[int],
        among: list[int],
        basis: np.ndarray | None = None,
    ) -> Callable:
        """Build a function to extract the terms and signed response of a block's complete rows.

        The function takes the raw block and the result of applying ``_scaler(among)`` to it.
        """
        selection = (
            slice(None) if terms == among else [among.index(term) for term in terms]
        )
        incomplete_cols = sorted(self._gappy.intersection([response_idx, *terms]))

        def read_block(block, scaled):
            x = scaled[selection]
            sign = (block[response_idx] == 1) * 2.0 - 1.0
            if incomplete_cols:
                is_complete = np.isfinite(block[incomplete_cols]).all(axis=0)
                x, sign = x[:, is_complete], sign[is_complete]
            return x if basis is None else basis @ x, sign

        return read_block

    def _advance(self, pending: Mapping[Model, NewtonSolver]) -> dict[Model, list[int]]:
        """Advance every pending solver by one step in a single pass over the data.

        Models with the same coefficients and rows, such as the candidates at the start of a
        selection step, are evaluated as one model over the union of their predictors. Returns the
        models that start with an ill-conditioned term, mapped to their well-conditioned terms.
        """
        groups = defaultdict(list)
        for model, solver in pending.items():
            indices = [_INTERCEPT_INDEX, *self._places(model.predictors)]
            nonzero_coefs = frozenset(
                (i, value) for i, value in zip(indices, solver.position) if value
            )
            incomplete_cols = self._gappy.intersection(indices)
            basis_key = model in self._bases and model
            response_idx = self._columns.index(model.response)
            groups[response_idx, nonzero_coefs, basis_key, incomplete_cols].append(
                (indices, model)
            )

        used_indices = (
            idx
            for members in groups.values()
            for indices, _ in members
            for idx in indices
        )
        requests = []
        group_terms = []
        all_terms = list(dict.fromkeys(used_indices))
        for (response_idx, nonzero_coefs, basis_key, _), members in groups.items():
            terms = list(
                dict.fromkeys(idx for indices, _ in members for idx in indices)
            )
            coefficients = np.array(
                [dict(nonzero_coefs).get(term, 0.0) for term in terms]
            )
            read_block = self._reader(
                response_idx, terms, all_terms, self._bases.get(basis_key)
            )
            requests.append((read_block, coefficients))
            group_terms.append(terms)

        sums = self._blocks.reduce(
            _make_likelihood_aggregator(self._scaler(all_terms), requests)
        )
        ill_conditioned = {}
        for terms, members in zip(group_terms, groups.values()):
            k = len(terms)
            (n, log_likelihood), score, information, sums = np.split(
                sums, np.cumsum([2, k, k * k])
            )
            for indices, model in members:
                solver, selection = pending[model], [
                    terms.index(idx) for idx in indices
                ]
                model_information = InformationMatrix.of(
                    information.reshape(k, k)[np.ix_(selection, selection)]
                )
                is_initial = not solver.n or not solver.position.any()
                if (
                    is_initial
                    and model not in self._examined
                    and len(set(selection)) == len(selection)
                ):
                    if (
                        well_conditioned := find_well_conditioned_terms(
                            model_information
                        )
                    ) is not None:
                        ill_conditioned[model] = well_conditioned
                solver.advance(
                    int(n), log_likelihood, score[selection], model_information
                )
        return ill_conditioned

    def _rebase(self, ill_conditioned: Mapping[Model, list[int]]) -> list[Model]:
        """Orthogonalise and return models whose ill-conditioned terms are not simply redundant."""
        if not ill_conditioned:
            return []
        designs = []
        for model, well_conditioned in ill_conditioned.items():
            indices = self._places(model.predictors)
            terms = [_INTERCEPT_INDEX, *indices]
            response_idx = self._columns.index(model.response)
            read_terms = _make_term_reader(
                self._scaler(terms), self._reader(response_idx, terms, terms)
            )
            offsets = np.append(0.0, self._centre[indices] / self._spread[indices])
            designs.append(IllConditionedDesign(read_terms, offsets, well_conditioned))
        self._examined.update(ill_conditioned)
        bases = zip(ill_conditioned, compute_orthogonal_bases(self._blocks, designs))
        self._bases |= {model: basis for model, basis in bases if basis is not None}
        return [model for model in ill_conditioned if model in self._bases]

    def _result(self, model: Model, solver: NewtonSolver) -> Fit:
        scale = self._scale(model)
        centres = self._centre[self._places(model.predictors)]
        from_basis = self._bases.get(model, np.eye(len(scale))).T
        estimates = {}
        if solver.converged:
            transform = build_unscaling_matrix(centres, scale[1:]) @ from_basis
            transform = transform[np.ix_(solver.free, solver.free)]
            coefficients = transform @ solver.position[solver.free]
            std_errors = np.sqrt(
                (transform @ solver.covariance @ transform.T).diagonal()
            )
            for idx, coefficient, std_error in zip(
                solver.free, coefficients, std_errors
            ):
                estimates[model.terms[idx]] = Estimate.wald(
                    float(coefficient), float(std_error)
                )
        return Fit(
            model,
            solver.n,
            solver.converged,
            estimates,
            float(solver.likelihood),
            position=dict(
                zip(model.terms, (from_basis @ solver.position / scale).tolist())
            ),
            centres=dict(zip(model.predictors, centres.tolist())),
            last_step=solver.last_step,
            last_gain=solver.last_gain,
        )


def fit_models(df: DataFrame, key: Key, models: Sequence[Model]) -> list[Fit]:
    """Fit several models on one DataFrame whose rows are identified by ``key``."""
    if not models:
        return []
    columns = [name for model in models for name in (model.response, *model.predictors)]
    with Design(df, key, columns) as design:
        return design.fit(models)


def fit_model(df: DataFrame, key: str, response: str, predictors: Sequence[str]) -> Fit:
    """Fit a single model."""
    return fit_models(df, key, [Model(response, tuple(predictors))])[0]


def log_odds_to_probability(log_odds: str, converged: bool) -> Column:
    """Convert a SQL log-odds expression to a probability, or to its limit if not ``converged``."""
    logistic_expr = f"1 / (1 + exp(-({log_odds})))"
    if converged:
        return F.expr(logistic_expr)
    limit_expr = f"double({log_odds} > 0)"
    return F.expr(
        f"IF(abs({log_odds}) > {_DIVERGING_LOG_ODDS}, {limit_expr}, {logistic_expr})"
    )


def build_unscaling_matrix(centres: np.ndarray, spreads: np.ndarray) -> np.ndarray:
    """Build the matrix that maps coefficients of scaled predictors back to the original scale."""
    transform = np.diag(1 / np.append(1.0, spreads))
    transform[0, 1:] = -centres / spreads
    return transform


def _make_term_reader(scale_block: Callable, read_block: Callable) -> Callable:
    return lambda block: read_block(block, scale_block(block))[0]


def _make_likelihood_aggregator(
    scale_block: Callable, requests: list[tuple[Callable, np.ndarray]]
) -> Callable:
    """Build a block aggregator of each model's row count, log-likelihood, gradient and information.

    Each block is scaled once and shared by all models.
    """

    def aggregate_block(block):
        sums, scaled = [], scale_block(block)
        for read_block, coefficients in requests:
            x, sign = read_block(block, scaled)
            margin = sign * (coefficients @ x)
            exp_term = np.exp(-np.abs(margin))
            residual = sign * np.where(margin >= 0, exp_term, 1.0) / (1 + exp_term)
            weighted = x * (np.sqrt(exp_term) / (1 + exp_term))
            log_likelihood = (np.minimum(margin, 0) - np.log1p(exp_term)).sum()
            sums += [
                [len(sign), log_likelihood],
                x @ residual,
                (weighted @ weighted.T).ravel(),
            ]
        return np.concatenate(sums)

    return aggregate_block
