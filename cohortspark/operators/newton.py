"""Newton's method for a single logistic or Cox likelihood, using aggregates computed by Spark.

Memory use depends only on the number of coefficients. Predictors are assumed to lie in [-1, 1], so
the L1 norm of a step bounds the change in any row's log odds, and a full step with norm below 1
proves that a finite maximum exists.

Large steps with little gain are inconclusive: a single outlier causes such slow progress until its
row is fitted, and only then do the other rows affect the step. Separation is reported when the gain
falls to the level of rounding error, or the information matrix becomes singular, and the likelihood
does not decrease after extrapolating far along the last step.
"""

import math

import numpy as np

from cohortspark.operators.information import InformationMatrix

MAX_PASSES = 500

# The fit has converged once a step changes no row's log odds by more than this.
EXACT_TOLERANCE = 1e-8

# A step norm below this threshold is taken as proof of a finite maximum.
SHORT_STEP = 0.5

# Thresholds on the fraction of a term's information not explained by earlier terms. A term always
# below the first is collinear; one that ends below the second lost its information to separation.
_REDUNDANT_PIVOT = 1e-10
_COLLAPSED_PIVOT = 1e-12

# Per-row gains attributable to rounding error: in general, and once a pivot is near zero.
_GAIN_TOLERANCE = 1e-24
_COLLAPSED_GAIN = 1e-14

# A log-likelihood above this means every row is classified correctly with a margin of at least 1.
_PERFECT_FIT_LOG_LIKELIHOOD = -0.3
_SATURATED_LOG_ODDS = 40.0


class ConvergenceError(ArithmeticError):
    """The solver exceeded ``MAX_PASSES`` without finding a maximum or showing that none exists."""


class NewtonSolver:
    """Solver state for one fit. Call ``advance`` with aggregates at ``position`` until ``done``."""

    def __init__(self, start: np.ndarray, tolerance: float = EXACT_TOLERANCE):
        self.position = start
        self.done = False
        self.converged = False
        self.n = 0
        self.likelihood = -math.inf
        self.free: list[int] = []
        self.covariance = np.empty((0, 0))
        self.level_variances = np.empty(0)
        self.last_step = 0.0
        self.last_gain = 0.0
        self._tolerance = tolerance
        self._passes = 0
        self._is_warm = bool(start.any())
        self._was_idle = False
        self._has_leapt = False
        self._short_gain = math.inf
        self._step = np.zeros_like(start)

    def advance(
        self,
        n_rows: int,
        log_likelihood: float,
        score: np.ndarray,
        information: np.ndarray | InformationMatrix,
        pivot_scales: np.ndarray | None = None,
    ) -> None:
        """Run one iteration, given the log-likelihood, score and information over ``n_rows`` rows.

        If the information is a difference of sums, ``pivot_scales`` is the larger sum's diagonal.
        """
        self.n, self._passes = n_rows, self._passes + 1
        if self._passes > MAX_PASSES:
            raise ConvergenceError(
                f"A model was still undecided after {MAX_PASSES} passes."
            )
        information = InformationMatrix.of(information)
        pivot_scales = information.diagonal() if pivot_scales is None else pivot_scales
        overshot = not log_likelihood >= self.likelihood * (1 + 1e-12)
        if self._is_warm and (overshot or log_likelihood < -n_rows):
            # The warm start fits poorly, possibly misclassifying an outlier, so restart from zero.
            self.position, self.likelihood = np.zeros_like(self.position), -math.inf
            self.free, self._is_warm, self.done, self.converged = (
                [],
                False,
                False,
                False,
            )
        elif overshot:
            self._step = self._step / 2
            self.position = self.position - self._step
        else:
            self.likelihood = log_likelihood
            # Columns with outliers in the same row appear collinear until that row is fitted.
            independent_terms = information.independent(_REDUNDANT_PIVOT * pivot_scales)
            self.free = max(self.free, independent_terms, key=len)
            if self._has_leapt or not self.free:
                self.done, self.converged = True, bool(
                    n_rows and not self.free and not self._is_warm
                )
            elif log_likelihood > _PERFECT_FIT_LOG_LIKELIHOOD:
                self.position, self.done = self.position * _SATURATED_LOG_ODDS, True
            else:
                free_terms = self.free
                self._climb(
                    score[free_terms],
                    information.among(free_terms),
                    pivot_scales[free_terms],
                )

    def _climb(
        self,
        score: np.ndarray,
        information: InformationMatrix,
        pivot_scales: np.ndarray,
    ) -> None:
        step, self.covariance, self.level_variances = solution = information.solve(
            score
        )
        step_norm = solution.length
        gain = abs(step @ score)
        is_full_rank = len(
            information.independent(_COLLAPSED_PIVOT * pivot_scales)
        ) == len(score)
        if is_full_rank and step_norm < SHORT_STEP:
            # With small steps the gain shrinks quadratically until rounding error dominates.
            at_precision_limit = self._short_gain / 2 < gain < _COLLAPSED_GAIN * self.n
            self.done = self.converged = bool(
                step_norm < self._tolerance or at_precision_limit
            )
            self.last_step, self.last_gain = (
                (0.0, 0.0) if at_precision_limit else (step_norm, gain)
            )
            self._short_gain = gain
        else:
            self.done, self.converged, self._short_gain = False, False, math.inf
            is_stalled = gain < self.n * (
                _GAIN_TOLERANCE if is_full_rank else _COLLAPSED_GAIN
            )
            self._has_leapt, self._was_idle = is_stalled and self._was_idle, is_stalled

        max_step = 20 + 2 * np.abs(self.position).max()
        step = step * _SATURATED_LOG_ODDS if self._has_leapt else step
        self._is_warm &= not self._has_leapt
        self._step = np.zeros_like(self.position)
        self._step[self.free] = step * (max_step / max(max_step, np.abs(step).max()))
        self.position = self.position + self._step
