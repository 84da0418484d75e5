"""Where to cut the nodes of a regression tree: the arithmetic that a task does on its rows.

A node may cut between any two neighbouring values of a predictor. If it has more than ``MAX_CELLS``
of them, their last bits are ignored until it has not. That gives the same cells whether a node's
rows are seen at once or in parts, and sums are integers, so a cut never depends on where rows lie.
"""

from collections.abc import Sequence
from typing import NamedTuple, Self

import numpy as np

MAX_CELLS = 256


class TreeRows(NamedTuple):
    """Rows as one tree sees them. ``values`` is predictor by row, and ``targets`` are integers."""

    numbers: np.ndarray
    values: np.ndarray
    targets: np.ndarray
    weights: np.ndarray

    def take(self, chosen: np.ndarray) -> Self:
        """Some of the rows."""
        return self._make(part.take(chosen, axis=-1) for part in self)

    def drawn_in_order(self) -> np.ndarray:
        """For each predictor, the rows that have a weight, by its value."""
        drawn = np.flatnonzero(self.weights)
        return drawn[np.argsort(self.values[:, drawn], axis=1)]


class HistogramCells(NamedTuple):
    """Runs of ascending cells, one for each predictor and, within that, each node.

    ``starts`` and ``shifts``, the number of ignored bits, have one entry per run. A cell has the
    values from ``low`` to ``high``, their bootstrap ``weight`` and the ``total`` of their targets.
    """

    starts: np.ndarray
    shifts: np.ndarray
    low: np.ndarray
    high: np.ndarray
    weight: np.ndarray
    total: np.ndarray

    @classmethod
    def merged(cls, parts: Sequence[Self]) -> Self:
        """The cells of one node, no more than it can cut between, from those of parts of it."""
        runs = np.concatenate(
            [np.repeat(np.arange(len(p.starts)), p.sizes()) for p in parts]
        )
        _, shifts, *columns = zip(*parts)
        order = np.lexsort((np.concatenate(columns[0]), runs))
        low, high, weight, total = (np.concatenate(column)[order] for column in columns)
        starts = np.flatnonzero(np.diff(runs[order], prepend=-1))
        borders, shifts = cls(
            starts, np.max(shifts, axis=0), low, high, weight, total
        ).borders()
        firsts = np.union1d(starts, borders + 1)
        sums = (np.add.reduceat(addends, firsts) for addends in (weight, total))
        extent = low[firsts], np.maximum.reduceat(high, firsts)
        return cls(np.searchsorted(firsts, starts), shifts, *extent, *sums)

    def sizes(self) -> np.ndarray:
        """The number of cells in each run."""
        return np.diff(self.starts, append=len(self.low))

    def borders(self) -> tuple[np.ndarray, np.ndarray]:
        """The cells after which a cut is allowed, and the bits that each run ignores for it."""
        bits = self.low.view(np.uint64)
        sizes = self.sizes()
        shifts = self.shifts.copy()
        gaps = bits ^ np.roll(bits, -1)
        gaps[self.starts - 1] = 0
        crowded = sizes > MAX_CELLS
        if crowded.any():
            crowded = np.add.reduceat(gaps > 0, self.starts) >= MAX_CELLS
            own = gaps[np.repeat(crowded, sizes)]
            n_runs = np.count_nonzero(crowded)
            # Clearing the second bit keeps a gap from being rounded up to one bit more.
            _, n_bits = np.frexp((own & ~(own >> 1)).astype(float))
            slots = np.repeat(65 * np.arange(n_runs), sizes[crowded]) + n_bits
            by_width = np.bincount(slots, minlength=65 * n_runs).reshape(-1, 65)[
                :, :0:-1
            ]
            needed = np.count_nonzero(by_width.cumsum(axis=1) >= MAX_CELLS, axis=1)
            shifts[crowded] = np.maximum(shifts[crowded], needed)
        if shifts.any():
            gaps >>= np.repeat(shifts, sizes)
        return np.flatnonzero(gaps > 0), shifts


class NodeSplits(NamedTuple):
    """Per node: rows above the threshold go right, unless the predictor is -1 and it is a leaf."""

    predictors: np.ndarray
    thresholds: np.ndarray
    means: np.ndarray


class SplitCriteria(NamedTuple):
    """When nodes are cut. Sums leave out so many ``spare_bits`` of each target, to fit in 64."""

    max_depth: int | None
    min_leaf: int
    spare_bits: int

    def cells(
        self, rows: TreeRows, order: np.ndarray, starts: np.ndarray
    ) -> HistogramCells:
        """One cell per row, given the rows in ``order`` of node and value for each predictor."""
        n_predictors, n_rows = rows.values.shape
        predictors = np.arange(n_predictors)[:, None]
        values = rows.values.take(order + n_rows * predictors).ravel()
        weights = rows.weights.astype(np.int64)
        totals = weights * (rows.targets >> self.spare_bits)
        sums = (addends.take(order).ravel() for addends in (weights, totals))
        runs = (order.shape[1] * predictors + starts).ravel()
        return HistogramCells(
            runs, np.zeros(len(runs), np.uint8), values, values, *sums
        )

    def decide(
        self,
        cells: HistogramCells,
        lowest: np.ndarray,
        highest: np.ndarray,
        tree: int,
        depth: int,
    ) -> NodeSplits:
        """The cut that most reduces the squared error of each node whose targets still differ.

        Equal cuts go to the first predictor, counting from another one in each tree and level.
        """
        n_nodes, n_cells = len(lowest), len(cells.low)
        # The running totals may wrap around. Their differences within a run are still exact.
        weights, totals = (np.append(0, addends).cumsum() for addends in cells[-2:])
        edges = np.append(cells.starts, n_cells)
        size, total = (
            np.diff(running[edges[: n_nodes + 1]]) for running in (weights, totals)
        )
        means = np.clip((total // size) << self.spare_bits, lowest, highest)

        after = cells.borders()[0] + 1
        runs = np.repeat(
            np.arange(len(cells.starts)), np.diff(np.searchsorted(after, edges))
        )
        nodes = (np.arange(len(cells.starts)) % n_nodes)[runs]
        left, left_total = (
            sums[after] - sums[cells.starts][runs] for sums in (weights, totals)
        )
        left, right = left.astype(float), (size[nodes] - left).astype(float)
        # In this form, swapping the two sides does not even change the rounding.
        gains = np.square(left_total * right - (total[nodes] - left_total) * left) / (
            left * right
        )
        gains[np.minimum(left, right) < self.min_leaf] = -1

        best = np.where((lowest < highest) & (depth != self.max_depth), 0.0, np.inf)
        np.maximum.at(best, nodes, gains)
        tied = np.flatnonzero(gains == best[nodes])
        turns = np.full(n_nodes, n_cells)
        origin = cells.starts[(tree + depth) * n_nodes % len(cells.starts)]
        np.minimum.at(turns, nodes[tied], (after[tied] - origin) % n_cells)
        chosen = (turns + origin) % n_cells
        predictors = (
            np.searchsorted(cells.starts, chosen, side="right") - 1
        ) // n_nodes
        below = cells.high[chosen - 1]
        above = cells.low[chosen]
        thresholds = np.clip(below / 2 + above / 2, below, np.nextafter(above, -np.inf))
        return NodeSplits(np.where(turns < n_cells, predictors, -1), thresholds, means)

    def predictions(self, rows: TreeRows, tree: int, depth: int) -> np.ndarray:
        """Grow the subtree that has all these rows, and give each the mean of its leaf.

        Only the open nodes of one level exist at a time. Rows are sorted once for each predictor,
        and keep that order within their nodes.
        """
        order, moving = rows.drawn_in_order(), np.arange(len(rows.targets))
        nodes = np.zeros_like(moving)
        predictions = np.zeros_like(rows.targets)
        while len(moving):
            starts = np.flatnonzero(np.diff(nodes[order[0]], prepend=-1))
            targets = rows.targets[order[0]]
            extremes = (f.reduceat(targets, starts) for f in (np.minimum, np.maximum))
            verdicts = self.decide(
                self.cells(rows, order, starts), *extremes, tree, depth
            )

            predictors, thresholds, predictions[moving] = (
                part[nodes[moving]] for part in verdicts
            )
            children = 2 * np.cumsum(verdicts.predictors >= 0)
            child = (
                children[nodes[moving]]
                - 2
                + (rows.values[predictors, moving] > thresholds)
            )
            finished = children[-1]
            nodes[moving] = np.where(predictors < 0, finished, child)
            moving, depth = moving[predictors >= 0], depth + 1

            keys = nodes.astype(np.min_scalar_type(finished)).take(order)
            kept = np.argsort(keys, axis=1, kind="stable")[
                :, : np.sum(keys[0] < finished)
            ]
            order = np.take_along_axis(order, kept, axis=1)
        return predictions
