"""Orthogonalise nearly collinear design matrices using tall-skinny QR (TSQR).

Forming the Gram matrix squares the condition number, so two columns that share one extreme value,
or differ only in their last digits, become indistinguishable. Instead, each block is reduced to an
R factor by Householder reflections, and stacked R factors are merged in a tree reduction (Demmel
et al., 2012). The final R factor preserves the norms and angles of the full columns, with twice as
many significant digits.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np

from cohortspark.operators.information import InformationMatrix
from cohortspark.operators.row_blocks import RowBlocks

# A term may be collinear if earlier terms leave less than this fraction of its information
# unexplained.
_MIN_RELIABLE_PIVOT = 1e-7

# A residual below this fraction of its operands' magnitude is treated as rounding error.
_ROUNDING_TOLERANCE = 1e-13


class IllConditionedDesign(NamedTuple):
    """A design matrix in which only the ``certain`` terms are known to be linearly independent.

    ``read`` returns a block's matrix, with one row per term. ``offsets`` holds the values
    subtracted from the terms by centring.
    """

    read: Callable[[np.ndarray], np.ndarray]
    offsets: np.ndarray
    certain: list[int]


def find_well_conditioned_terms(
    information: InformationMatrix, scales: np.ndarray | None = None
) -> list[int] | None:
    """Return the terms that are reliably independent, or None if no collinearity is suspected.

    If the information matrix is a difference of sums, ``scales`` is the diagonal of the larger sum.
    """
    scales = information.diagonal() if scales is None else scales
    independent = information.independent(_MIN_RELIABLE_PIVOT * scales)
    return independent if len(independent) < np.count_nonzero(scales) else None


def compute_orthogonal_bases(
    blocks: RowBlocks, designs: Sequence[IllConditionedDesign]
) -> list[np.ndarray | None]:
    """Compute the matrix that orthonormalises each design's terms, in a single Spark job.

    Terms that are linear combinations of earlier terms are excluded and mapped to zero. If this
    applies to every suspect term, the design needs no change of basis and its result is None.
    """
    readers, widths = zip(*((design.read, len(design.offsets)) for design in designs))
    ends = np.cumsum([(width + 2) * width for width in widths])

    def unpack(vector):
        return [
            part.reshape(-1, width)
            for part, width in zip(np.split(vector, ends), widths)
        ]

    def summarise(block):
        """Return each design's per-term non-zero counts and log-magnitude sums, and R factor."""
        parts = []
        for read, width in zip(readers, widths):
            x = read(block)
            logs = np.log(np.abs(np.where(x == 0, 1.0, x)))
            r_factor = np.linalg.qr(
                np.vstack([x.T, np.zeros((width, width))]), mode="r"
            )
            parts += [np.count_nonzero(x, axis=1), logs.sum(axis=1), r_factor.ravel()]
        return np.concatenate(parts)

    def combine(left, right):
        parts = []
        for a, b in zip(unpack(left), unpack(right)):
            parts += [a[:2] + b[:2], np.linalg.qr(np.vstack([a[2:], b[2:]]), mode="r")]
        return np.concatenate(parts, axis=None)

    bases = []
    for summary, design in zip(unpack(blocks.reduce(summarise, combine)), designs):
        (counts, log_sums), columns = summary[:2], summary[2:].T
        offset_norms = np.sqrt(counts.max()) * np.abs(design.offsets)
        magnitudes = np.linalg.norm(columns, axis=1) + offset_norms
        geo_means = np.exp(log_sums / np.maximum(counts, 1))
        terms = _find_independent_columns(columns, magnitudes)
        bases.append(
            None
            if terms == design.certain
            else _compute_basis(columns, terms, geo_means)
        )
    return bases


class _GramSchmidt:
    """Gram-Schmidt residuals and their coefficients (``recipes``) on the original columns."""

    def __init__(self, columns: np.ndarray):
        self._remainders = columns.copy()
        self.recipes = np.eye(len(columns))

    def length(self, term: int) -> float:
        return float(np.linalg.norm(self._remainders[term]))

    def take_out(self, term: int, targets: list[int]) -> None:
        coefficients = (
            self._remainders[targets] @ self._remainders[term] / self.length(term) ** 2
        )
        self._remainders[targets] -= np.outer(coefficients, self._remainders[term])
        self.recipes[targets] -= np.outer(coefficients, self.recipes[term])


def _find_independent_columns(columns: np.ndarray, magnitudes: np.ndarray) -> list[int]:
    gs, independent = _GramSchmidt(columns), []
    for term in range(len(columns)):
        if gs.length(term) > _ROUNDING_TOLERANCE * (
            np.abs(gs.recipes[term]) @ magnitudes
        ):
            independent.append(term)
            gs.take_out(term, list(range(term + 1, len(columns))))
    return independent


def _compute_basis(
    columns: np.ndarray, terms: list[int], geo_means: np.ndarray
) -> np.ndarray:
    """Orthonormalise the terms, pivoting on the largest ratio of residual norm to geometric mean.

    This confines each outlier row to a single new column. In any other order, the outlier would
    spread across all rows of that column and cause their own values to lose precision.
    """
    gs = _GramSchmidt(columns)
    basis = np.zeros_like(columns)
    remaining = list(terms)
    while remaining:
        pivot = max(remaining, key=lambda term: gs.length(term) / geo_means[term])
        remaining.remove(pivot)
        basis[pivot] = gs.recipes[pivot] / gs.length(pivot)
        gs.take_out(pivot, remaining)
    return basis
