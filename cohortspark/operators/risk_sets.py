"""Per-task computation of the Cox partial likelihood over consecutive rows of a timeline.

A timeline lists each stratum's units in descending order of exit time. An ``OPENING`` row starts
the stratum, and the units of each event time are followed by a row with the number of events and
their mean predictors. The risk set of that row is therefore all preceding units in its stratum.

Risks are exponentials and could overflow, so their sums are *scaled*, as in log-sum-exp: the first
element is a log scale factor, and the remaining elements are relative to that scale.
"""

from typing import NamedTuple, Self

import numpy as np

# Row type markers for the first column of a timeline, which otherwise holds an event count.
OPENING, UNIT = -1, 0

_EMPTY_LOG_RISK = -np.finfo(float).max / 4


class LikelihoodSegment(NamedTuple):
    """The contribution of consecutive rows to the log-likelihood and its derivatives.

    The information is ``squares`` minus the ``squared_means`` of the risk sets. Units also add to
    ``squares`` for events in later segments. To compute those cross terms, ``head`` holds the
    scaled hazard before the first ``OPENING`` row, and ``tail`` holds the scaled second moments of
    the units after the last one.
    """

    openings: np.ndarray
    n_events: np.ndarray
    likelihood: np.ndarray
    score: np.ndarray
    squared_means: np.ndarray
    squares: np.ndarray
    head: np.ndarray
    tail: np.ndarray

    @classmethod
    def unpacked(cls, vector: np.ndarray, width: int) -> Self:
        """Unpack a segment with ``width`` predictors from a flat vector of its fields."""
        return cls._make(
            np.split(vector, np.cumsum([1, 1, 1, width, width**2, width**2, 2]))
        )

    def then(self, later: Self) -> Self:
        """Merge this segment with the one that follows it."""
        cross_terms = (
            np.exp(self.tail[0] + later.head[0]) * later.head[1] * self.tail[1:]
        )
        return self._make(map(np.add, self, later))._replace(
            squares=self.squares + later.squares + cross_terms,
            head=(
                self.head if self.openings else _add_scaled_sums(self.head, later.head)
            ),
            tail=(
                later.tail
                if later.openings
                else _add_scaled_sums(self.tail, later.tail)
            ),
        )


class RiskSets(NamedTuple):
    """Evaluates timeline blocks at coefficients expressed in a basis of the scaled predictors."""

    position: np.ndarray
    centre: np.ndarray
    spread: np.ndarray
    basis: np.ndarray

    def units(self, block: np.ndarray) -> np.ndarray:
        """Return the transformed predictors of the block's ``UNIT`` rows."""
        return self._predictors(block[:, block[0] == UNIT])

    def nobody(self) -> np.ndarray:
        """Return the ``lead`` summary of an empty block."""
        return np.concatenate([[0, _EMPTY_LOG_RISK, 0], np.zeros_like(self.position)])

    def lead(self, block: np.ndarray) -> np.ndarray:
        """Return whether a stratum starts in the block, and its last stratum's scaled risk sums."""
        x, max_log_risk, risk = self._last_stratum(block)
        return np.concatenate(
            [[OPENING in block[0], max_log_risk, risk.sum()], x @ risk]
        )

    def join(self, earlier: np.ndarray, later: np.ndarray) -> np.ndarray:
        """Merge the ``lead`` summaries of two consecutive blocks."""
        return (
            later
            if later[0]
            else np.append(earlier[0], _add_scaled_sums(earlier[1:], later[1:]))
        )

    def summarise(self, before: np.ndarray, block: np.ndarray) -> np.ndarray:
        """Return the block's packed ``LikelihoodSegment``, given the ``lead`` of all prior rows."""
        row_types, x = block[0], self._predictors(block)
        linear_predictor = self.position @ x
        log_risk = np.where(row_types == UNIT, linear_predictor, _EMPTY_LOG_RISK)

        # A run is a group of units entering the risk set together. Run 0 represents earlier blocks.
        is_run_start = np.append(
            True, (row_types[1:] == OPENING) | (row_types[:-1] > 0)
        )
        run_starts = np.flatnonzero(is_run_start)
        run_ids = np.cumsum(is_run_start)
        strata = np.append(0, np.cumsum(row_types[run_starts] == OPENING))
        max_log_risks = np.maximum.reduceat(log_risk, run_starts)
        risk = np.exp(log_risk - max_log_risks[run_ids - 1]) * (row_types == UNIT)
        run_sums = np.vstack(
            [
                max_log_risks,
                np.add.reduceat(np.vstack([risk, x * risk]), run_starts, axis=1),
            ]
        )
        at_risk = _cumulative_scaled_sums(
            np.column_stack([before[1:], run_sums]), strata
        )

        event_indices = np.flatnonzero(row_types > 0)
        event_counts = row_types[event_indices]
        risk_sums = at_risk[:, run_ids[event_indices]]
        means = risk_sums[2:] / risk_sums[1]
        hazards = np.repeat([[_EMPTY_LOG_RISK], [0.0]], len(strata), axis=1)
        hazards[:, run_ids[event_indices]] = -risk_sums[0], event_counts / risk_sums[1]
        cum_hazards = _cumulative_scaled_sums(hazards[:, ::-1], strata[::-1])[:, ::-1]
        expected_events = (
            np.exp(log_risk + cum_hazards[0, run_ids]) * cum_hazards[1, run_ids]
        )

        tail_x, tail_max_log_risk, tail_risk = self._last_stratum(block)
        segment = LikelihoodSegment(
            openings=strata[-1],
            n_events=event_counts.sum(),
            likelihood=event_counts
            @ (linear_predictor[event_indices] - risk_sums[0] - np.log(risk_sums[1])),
            score=(x[:, event_indices] - means) @ event_counts,
            squared_means=(means * event_counts) @ means.T,
            squares=(x * expected_events) @ x.T,
            head=cum_hazards[:, 0],
            tail=np.append(tail_max_log_risk, (tail_x * tail_risk) @ tail_x.T),
        )
        return np.concatenate(segment, axis=None)

    def combine(self, earlier: np.ndarray, later: np.ndarray) -> np.ndarray:
        """Merge two consecutive packed segments."""
        first, second = (
            LikelihoodSegment.unpacked(packed, len(self.position))
            for packed in (earlier, later)
        )
        return np.concatenate(first.then(second))

    def _predictors(self, block: np.ndarray) -> np.ndarray:
        scaled = (block[1:] - self.centre[:, None]) / self.spread[:, None]
        return self.basis @ np.where(block[0] == OPENING, 0.0, scaled)

    def _last_stratum(self, block: np.ndarray) -> tuple[np.ndarray, float, np.ndarray]:
        """Return predictors, maximum log risk and relative risks for the last stratum's units."""
        x = self.units(block[:, np.flatnonzero(block[0] == OPENING).max(initial=0) :])
        log_risk = self.position @ x
        max_log_risk = log_risk.max(initial=_EMPTY_LOG_RISK)
        return x, max_log_risk, np.exp(log_risk - max_log_risk)


def _add_scaled_sums(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Add two scaled sums, or two arrays of them element-wise."""
    log_scale = np.maximum(one[0], other[0])
    sums = one[1:] * np.exp(one[0] - log_scale) + other[1:] * np.exp(
        other[0] - log_scale
    )
    return np.concatenate([[log_scale], sums])


def _cumulative_scaled_sums(sums: np.ndarray, strata: np.ndarray) -> np.ndarray:
    """Accumulate scaled sums within each stratum, using a prefix scan with a doubling stride."""
    sums, stride = sums.copy(), 1
    while len(indices := np.flatnonzero(strata[stride:] == strata[:-stride])):
        sums[:, indices + stride] = _add_scaled_sums(
            sums[:, indices], sums[:, indices + stride]
        )
        stride *= 2
    return sums
