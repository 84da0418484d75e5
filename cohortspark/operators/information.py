"""Information matrix for a regression whose trailing terms may be the levels of one factor.

Levels are mutually exclusive, so their block of the matrix is diagonal. Eliminating it first leaves
a system in the dense terms alone, so time and memory grow only linearly with the number of levels.
"""

from collections.abc import Sequence
from typing import NamedTuple, Self

import numpy as np

_RIDGE = 1e-14


class NewtonSolution(NamedTuple):
    """A Newton step, the covariance of the dense terms and the variance of each level."""

    step: np.ndarray
    covariance: np.ndarray
    level_variances: np.ndarray

    @property
    def length(self) -> float:
        """The step's maximum change in log odds for a row with predictors in [-1, 1]."""
        dense_step, level_step = np.split(np.abs(self.step), [len(self.covariance)])
        return dense_step.sum() + level_step.max(initial=0)


class InformationMatrix(NamedTuple):
    """An information matrix stored in block form.

    ``dense`` is the square block of dense terms, ``border`` is the dense-by-level block, and
    ``levels`` is the diagonal of the level block.
    """

    dense: np.ndarray
    border: np.ndarray
    levels: np.ndarray

    @classmethod
    def of(cls, matrix: np.ndarray | Self) -> Self:
        """Wrap a square array as a matrix with no levels, or return an existing instance as is."""
        if isinstance(matrix, np.ndarray):
            return cls(matrix, np.empty((len(matrix), 0)), np.empty(0))
        return matrix

    def diagonal(self) -> np.ndarray:
        """Return the diagonal of the full matrix."""
        return np.append(self.dense.diagonal(), self.levels)

    def among(self, terms: Sequence[int]) -> Self:
        """Return the submatrix for the given term indices, which must be in ascending order."""
        terms = np.array(terms, int)
        n_dense = len(self.dense)
        dense = terms[terms < n_dense]
        levels = terms[terms >= n_dense] - n_dense
        dense_block = self.dense[np.ix_(dense, dense)]
        border = self.border[np.ix_(dense, levels)]
        return InformationMatrix(dense_block, border, self.levels[levels])

    def independent(self, min_pivots: np.ndarray) -> list[int]:
        """Return indices of terms whose pivots exceed ``min_pivots`` when eliminated in order."""
        n_dense = len(self.dense)
        dense = _find_independent_terms(self.dense, min_pivots[:n_dense])
        levels = (n_dense + np.flatnonzero(self.levels > min_pivots[n_dense:])).tolist()
        if not levels:
            return dense
        submatrix = self.among(dense + levels)
        dense_min_pivots = min_pivots[dense]
        if len(
            _find_independent_terms(submatrix._within_levels(), dense_min_pivots)
        ) == len(dense):
            return dense + levels

        # Some linear combination of the dense terms is constant within each level.
        inverse = _invert_matrix(submatrix.dense)
        independent_levels = []
        for term, cross_info, level_info in zip(
            levels, submatrix.border.T, submatrix.levels
        ):
            slopes = inverse @ cross_info
            pivot = level_info - cross_info @ slopes
            if pivot > min_pivots[term] + dense_min_pivots @ np.square(slopes):
                independent_levels.append(term)
                inverse += np.outer(slopes, slopes / pivot)
        return dense + independent_levels

    def solve(self, score: np.ndarray) -> NewtonSolution:
        """Solve for the Newton step given the score (gradient) vector."""
        dense_score, level_score = np.split(score, [len(self.dense)])
        weights = self._level_weights()
        covariance = _invert_matrix(self._within_levels())
        means = self.border / weights
        step = covariance @ (dense_score - means @ level_score)
        variances = 1 / weights + (means * (covariance @ means)).sum(axis=0)
        return NewtonSolution(
            np.append(step, level_score / weights - step @ means), covariance, variances
        )

    def _level_weights(self) -> np.ndarray:
        return np.maximum(self.levels, 1e-100)

    def _within_levels(self) -> np.ndarray:
        """Return the dense block after eliminating the levels (the Schur complement)."""
        return self.dense - (self.border / self._level_weights()) @ self.border.T


def _invert_matrix(information: np.ndarray) -> np.ndarray:
    """Invert using the sweep operator, as LAPACK's threads can stall for minutes under load."""
    sqrt_diagonal = np.sqrt(np.maximum(information.diagonal(), 1e-100))
    scale = np.outer(sqrt_diagonal, sqrt_diagonal)
    swept = information / scale + _RIDGE * np.eye(len(sqrt_diagonal))
    for term in range(len(sqrt_diagonal)):
        pivot = max(swept[term, term], _RIDGE)
        multipliers = swept[term] / pivot
        swept -= np.outer(swept[term], multipliers)
        swept[term] = swept[:, term] = multipliers
        swept[term, term] = -1 / pivot
    return -swept / scale


def _find_independent_terms(
    information: np.ndarray, min_pivots: np.ndarray
) -> list[int]:
    """Return indices of terms linearly independent of earlier ones, using Gaussian elimination."""
    residual, independent = information.copy(), []
    for term, min_pivot in enumerate(min_pivots):
        pivot = residual[term, term]
        if pivot > min_pivot:
            independent.append(term)
            residual -= np.outer(residual[term], residual[term] / pivot)
    return independent
