"""Histogram-based regression trees: the computations that each task runs on its own rows.

Bootstrap weights are derived from a hash of each row's key, and targets are integers. Partition
histograms therefore sum exactly to the full table's, so trees don't depend on the partitioning.
"""

import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from itertools import groupby
from typing import NamedTuple, Self

import numpy as np

# Predictors are discretised into 256 quantile bins. A tree splits only at every sixteenth edge to
# keep its histograms small; trees use different start offsets, so a forest covers all edges.
BINS = 256
_STRIDE = 16
_CELLS = BINS // _STRIDE + 1

# CDF of Poisson(1), the distribution of a row's count in a bootstrap sample.
_POISSON_CDF = (
    np.cumsum([1 / (math.e * math.factorial(k)) for k in range(12)]) * 2.0**64
)

# Lookup table from a draw's top 16 bits to its Poisson count, where those bits determine it.
_AMBIGUOUS_COUNT = 255
_POISSON_LOWER_BOUNDS = np.searchsorted(
    _POISSON_CDF, np.arange(2**16 + 1) * 2.0**48
).astype(np.uint8)
_POISSON_LOOKUP = np.where(
    np.diff(_POISSON_LOWER_BOUNDS),
    np.uint8(_AMBIGUOUS_COUNT),
    _POISSON_LOWER_BOUNDS[:-1],
)

# Low-cardinality predictors share a bundle half, up to this many combinations of levels.
_MAX_COMBINATIONS = BINS // _STRIDE

# A packed sum stores the target sum in the low bits and the weight in the high bits. Targets are
# at most 2**32, so neither field overflows up to this weight.
_SUM_BITS = 48
_MAX_WEIGHT = 2 ** (64 - _SUM_BITS) - 1

# Batch sizes for hashing rows and accumulating cells, chosen to fit in the CPU cache.
_HASH_BATCH_ROWS = 16_384
_ACCUMULATE_BATCH_CELLS = 12_000

# Number of cells in one bundle's grid (the joint histogram of its two halves).
_GRID_CELLS = _CELLS**2

# A tree group has one grid for each combination of weights below this limit, provided there are
# enough rows to amortise the cost of summing the grids.
_GROUP_WEIGHT_LEVELS = 4
_ROWS_PER_GRID = 100
_MAX_GROUP_TREES = 3


class TrainingSample(NamedTuple):
    """Training data: key hashes, ``bins`` with one row per predictor, and integer targets.

    ``draws`` holds precomputed bootstrap weights by tree number, packed two rows per byte.
    """

    hashes: np.ndarray
    bins: np.ndarray
    targets: np.ndarray
    draws: Mapping[int, np.ndarray] = {}

    def drawn_for(self, tree_numbers: Iterable[int]) -> Self:
        """Return a copy with these trees' bootstrap weights cached for reuse at every level."""
        pairs = np.resize(self.hashes, (len(self.hashes) + 1) // 2 * 2).reshape(2, -1)
        draws = {}
        for number in tree_numbers:
            draws[number] = np.empty(pairs.shape[1], np.uint8)
            for first in range(0, pairs.shape[1], _HASH_BATCH_ROWS):
                batch = slice(first, first + _HASH_BATCH_ROWS)
                low, high = (
                    _bootstrap_weights(hashes[batch], number) for hashes in pairs
                )
                draws[number][batch] = low + 16 * high
        return self._replace(draws=draws)

    def weights(self, number: int) -> np.ndarray:
        """Return each row's bootstrap weight for the given tree."""
        if (packed := self.draws.get(number)) is None:
            return _bootstrap_weights(self.hashes, number)
        return np.concatenate([packed & 15, packed // 16])[: len(self.targets)]


class Tree(NamedTuple):
    """A complete binary tree, with internal nodes in level order and leaf values in ``means``.

    A row goes right if its bin for the node's predictor is above the node's edge.
    """

    number: int
    predictors: np.ndarray
    edges: np.ndarray
    means: np.ndarray

    @classmethod
    def seedling(cls, number: int, mean: float) -> Self:
        """Create a tree with a single leaf."""
        return cls(
            number, np.empty(0, np.int32), np.empty(0, np.uint8), np.array([mean])
        )

    def leaves_of(self, bins: np.ndarray) -> np.ndarray:
        """Return each row's leaf index, per tree if the arrays of several trees are stacked.

        Evaluates bottom-up: for all rows, each node selects the result of one of its children.
        Vectorised comparison of contiguous bytes is cheaper than a per-row node lookup.
        """
        n_leaves = self.means.shape[-1]
        leaves = np.arange(n_leaves, dtype=np.min_scalar_type(n_leaves - 1))[:, None]
        while (width := leaves.shape[-2] // 2) > 0:
            left = leaves[..., ::2, :]
            right = leaves[..., 1::2, :]
            nodes = slice(width - 1, 2 * width - 1)
            goes_right = (
                bins[self.predictors[..., nodes]] > self.edges[..., nodes, None]
            )
            leaves = left + goes_right.view(np.uint8) * (right - left)
        return np.broadcast_to(
            leaves[..., 0, :], (*self.means.shape[:-1], bins.shape[1])
        )

    def deepened(self, histogram: np.ndarray, min_leaf: int) -> Self:
        """Add one level, choosing each leaf's split over all predictors to minimise squared error.

        A leaf that cannot be split sends all its rows to its left child.
        """
        cumulative = histogram.reshape(-1, _CELLS).cumsum(axis=1).astype(float)
        left_size, left_sum = cumulative.reshape(2, len(self.means), -1)
        size, total = left_size[:, -1:], left_sum[:, -1:]
        mean = np.where(size > 0, total / np.maximum(size, 1), self.means[:, None])
        right_size = size - left_size
        gains = np.square(left_sum - left_size * mean) / np.maximum(
            left_size * right_size, 1
        )
        gains[np.minimum(left_size, right_size) < min_leaf] = 0

        best = np.arange(len(gains)), gains.argmax(axis=1)
        can_split, (predictors, cells) = gains[best] > 0, np.divmod(best[1], _CELLS)
        edges = np.where(
            can_split, (cells + 1) * _STRIDE - 1 - self.number % _STRIDE, BINS - 1
        )
        sums = np.column_stack([left_sum[best], total[:, 0] - left_sum[best]])
        sizes = np.column_stack([left_size[best], right_size[best]])
        return self._replace(
            predictors=np.append(self.predictors, predictors.astype(np.int32)),
            edges=np.append(self.edges, edges.astype(np.uint8)),
            means=np.where(
                can_split[:, None], sums / np.maximum(sizes, 1), mean
            ).ravel(),
        )

    def lighter_leaves(self, parents: np.ndarray) -> np.ndarray:
        """Return the lower-weight leaf of each sibling pair, given their parents' histogram."""
        pairs = np.arange(len(self.means) // 2)
        predictors = self.predictors[-len(pairs) :]
        edges = self.edges[-len(pairs) :].astype(int)
        cumulative = parents.reshape(2, len(pairs), -1, _CELLS)[
            0, pairs, predictors
        ].cumsum(axis=1)
        left_weight = cumulative[pairs, (edges + self.number % _STRIDE) // _STRIDE]
        return 2 * pairs + (2 * left_weight > cumulative[:, -1])


class HistogramBuilder:
    """Builds one sample's split histograms for the trees that share a start offset.

    Accumulating rows into cells dominates the runtime, so predictors are bundled: two
    high-cardinality predictors or eight binary ones per bundle. Each row updates one joint cell per
    bundle, and each predictor's marginal histogram is summed from those afterwards. A row's weight
    and target are packed into one integer, so a single pass sums both. Bundles are processed one
    at a time because a single bundle's cells fit in the CPU cache.

    Rows are routed through a tree as bitsets, and split results are cached across trees. The larger
    the table, the more levels its trees have identical splits for, differing only in bootstrap
    weights. Such trees are grouped, and each row is accumulated once per group.
    """

    def __init__(self, sample: TrainingSample, bundled: "_Bundled", start: int):
        self._sample = sample
        self._addends = bundled.addends
        self._digits = bundled.digits
        self._joint = bundled.joint_cells(start)
        self._own_cells = bundled.own_cells(start)
        self._tests: dict[tuple[int, int], np.ndarray] = {}

    @classmethod
    def for_each(
        cls, sample: TrainingSample, forest: Iterable[Tree]
    ) -> Iterator[tuple[Tree, Self]]:
        """Yield each tree with its builder. Trees that share a builder are consecutive."""

        def get_start_offset(tree: Tree) -> int:
            return tree.number % _STRIDE

        bundled = _Bundled(sample)
        for start, trees in groupby(
            sorted(forest, key=get_start_offset), get_start_offset
        ):
            builder = cls(sample, bundled, start)
            yield from ((tree, builder) for tree in trees)

    def histogram(self, tree: Tree, leaves: np.ndarray) -> np.ndarray:
        """Return stacked bootstrap weights and weighted target sums by leaf, predictor and cell."""
        weights = self._sample.weights(tree.number)
        rows, leaf_ids = _decode_bitsets(self._members(tree, weights > 0)[leaves])
        weights = weights.take(rows)
        addends = self._addends.take(rows)
        histogram = 0
        addends *= weights
        for batch in _split_by_weight_limit(weights, 0, len(rows)):
            grids = self._squares(
                rows[batch], leaf_ids[batch], len(leaves), addends[batch]
            )
            histogram += self._unpacked(grids)
        return histogram

    def histograms(
        self, forest: Sequence[Tree], leaves: np.ndarray
    ) -> Iterable[np.ndarray]:
        """Return the ``histogram`` of each tree. All trees must have identical splits."""
        bitsets = self._members(forest[0], np.ones(len(self._addends), bool))[leaves]
        n_rows, group_size = int(np.bitwise_count(bitsets).sum()), min(
            len(forest), _MAX_GROUP_TREES
        )
        while (
            group_size > 1
            and n_rows < _ROWS_PER_GRID * len(leaves) * _GROUP_WEIGHT_LEVELS**group_size
        ):
            group_size -= 1
        if group_size == 1:
            return (self.histogram(tree, leaves) for tree in forest)

        rows, leaf_ids = _decode_bitsets(bitsets)
        weights = np.stack(
            [self._sample.weights(tree.number).take(rows) for tree in forest]
        )
        histograms = 0
        for batch in _split_by_weight_limit(weights, 0, len(rows)):
            addends = self._addends.take(rows[batch])
            groups = [
                _TreeGroup(
                    weights[first : first + group_size, batch],
                    leaf_ids[batch],
                    len(leaves),
                    addends,
                )
                for first in range(0, len(forest), group_size)
            ]
            grids = np.empty(
                (len(forest), len(self._joint), len(leaves) * _GRID_CELLS), np.uint64
            )
            for bundle, cells in enumerate(self._joint):
                has_all_rows = len(rows) == len(cells)
                cells = (
                    cells[batch]
                    if has_all_rows
                    else cells.take(rows[batch], mode="wrap")
                )
                grids[:, bundle] = [
                    sums for group in groups for sums in group.squares(cells)
                ]
            histograms += np.stack([self._unpacked(tree_grids) for tree_grids in grids])
        return histograms

    def _squares(
        self, rows: np.ndarray, leaf_ids: np.ndarray, n_leaves: int, addends: np.ndarray
    ) -> np.ndarray:
        """Compute packed sums by bundle, leaf and joint cell, batching bundles for small inputs."""
        grids = np.zeros((len(self._joint), n_leaves * _GRID_CELLS), np.uint64)
        step = min(math.ceil(_ACCUMULATE_BATCH_CELLS / max(len(rows), 1)), len(grids))
        offsets = _offsets(
            np.add.outer(np.arange(step) * n_leaves, leaf_ids).ravel(), step * n_leaves
        )
        addends = np.tile(addends, step)
        for first in range(0, len(grids), step):
            batch = slice(first, first + step)
            cells = self._joint[batch].take(rows, axis=1, mode="wrap").ravel()
            _add(
                grids[batch].ravel(),
                cells,
                offsets[: len(cells)],
                addends[: len(cells)],
            )
        return grids

    def _members(self, tree: Tree, row_mask: np.ndarray) -> np.ndarray:
        """Return one bitset per leaf, marking the rows in ``row_mask`` that reach it."""
        bitsets = np.packbits(row_mask)[None]
        splits = zip(tree.predictors.tolist(), tree.edges.tolist())
        while len(bitsets) < len(tree.means):
            children = np.empty((len(bitsets), 2, bitsets.shape[1]), np.uint8)
            for parent, (left, right), split in zip(bitsets, children, splits):
                np.bitwise_and(parent, self._above(*split), out=right)
                np.bitwise_xor(parent, right, out=left)
            bitsets = children.reshape(2 * len(bitsets), -1)
        return bitsets

    def _above(self, predictor: int, edge: int) -> np.ndarray:
        if (predictor, edge) not in self._tests:
            self._tests[predictor, edge] = np.packbits(
                self._sample.bins[predictor] > edge
            )
        return self._tests[predictor, edge]

    def _unpacked(self, squares: np.ndarray) -> np.ndarray:
        """Convert packed sums by bundle, leaf and joint cell into a per-predictor histogram."""
        squares = squares.reshape(len(squares), -1, _CELLS, _CELLS)
        marginals = np.einsum("blij->blj", squares), np.einsum("blij->bli", squares)
        half_sums = np.concatenate(marginals).take(self._digits, axis=0).swapaxes(0, 1)
        packed = np.zeros(half_sums.shape, np.uint64)
        cells = np.add.outer(np.arange(0, packed.size, packed[0].size), self._own_cells)
        np.add.at(packed.ravel(), cells.ravel(), half_sums.ravel())
        return np.stack([packed >> _SUM_BITS, packed & (2**_SUM_BITS - 1)]).view(
            np.int64
        )


class _TreeGroup:
    """Trees that aggregate the same rows, with one grid per leaf and combination of ``weights``.

    The few rows with a weight above the grids' limit take extra passes for the remaining weight.
    """

    def __init__(
        self,
        weights: np.ndarray,
        leaf_ids: np.ndarray,
        n_leaves: int,
        addends: np.ndarray,
    ):
        self._size = len(weights)
        self._n_leaves = n_leaves
        self._passes = []
        rows = slice(None)
        n_grids = n_leaves * _GROUP_WEIGHT_LEVELS**self._size
        while weights.size:
            capped = np.minimum(
                weights, np.full_like(weights, _GROUP_WEIGHT_LEVELS - 1)
            )
            combinations = 0
            for tree_weights in capped:
                combinations = combinations * _GROUP_WEIGHT_LEVELS + tree_weights
            grid_ids = (
                combinations.astype(np.min_scalar_type(n_grids)) * n_leaves
                + leaf_ids[rows]
            )
            self._passes.append((rows, _offsets(grid_ids, n_grids), addends[rows]))
            remaining = (weights > capped).any(axis=0).nonzero()[0]
            rows = remaining if isinstance(rows, slice) else rows[remaining]
            weights = weights.take(remaining, axis=1) - capped.take(remaining, axis=1)

    def squares(self, cells: np.ndarray) -> Iterator[np.ndarray]:
        """Yield each tree's packed sums by leaf and joint cell, given one bundle's row cells."""
        width = self._n_leaves * _GRID_CELLS
        sums = np.zeros(_GROUP_WEIGHT_LEVELS**self._size * width, np.uint64)
        for rows, offsets, addends in self._passes:
            _add(sums, cells[rows], offsets, addends)
        for _ in range(self._size):
            # A row of weight w is in suffix sums 1 to w, so adding them up gives the weighted sum.
            suffix_sums = sums.reshape(_GROUP_WEIGHT_LEVELS, -1)
            for weight in reversed(range(_GROUP_WEIGHT_LEVELS - 1)):
                suffix_sums[weight] += suffix_sums[weight + 1]
            yield suffix_sums[1:].reshape(-1, width).sum(axis=0)
            sums = suffix_sums[0]


def _offsets(grid_ids: np.ndarray, n_grids: int) -> np.ndarray:
    """Return the offset of each given grid in the flattened array."""
    return grid_ids.astype(np.min_scalar_type(n_grids * _GRID_CELLS)) * _GRID_CELLS


def _add(
    sums: np.ndarray, cells: np.ndarray, offsets: np.ndarray, addends: np.ndarray
) -> None:
    np.add.at(sums, (cells + offsets).astype(np.intp), addends)


def _decode_bitsets(bitsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices in disjoint bitsets, and the index of the bitset containing each."""
    rows = np.unpackbits(np.bitwise_or.reduce(bitsets)).view(bool).nonzero()[0]
    set_ids = np.arange(len(bitsets), dtype=np.min_scalar_type(len(bitsets)))
    row_set_ids = np.zeros(8 * bitsets.shape[1], set_ids.dtype)
    for bit in reversed(range((len(bitsets) - 1).bit_length())):
        row_set_ids += row_set_ids
        row_set_ids += np.unpackbits(
            np.bitwise_or.reduce(bitsets[set_ids & 2**bit > 0])
        )
    return rows, row_set_ids.take(rows)


def _split_by_weight_limit(weights: np.ndarray, first: int, end: int) -> list[slice]:
    """Recursively halve a row range until no slice can overflow any tree's packed sums."""
    if weights[..., first:end].sum(axis=-1, dtype=np.uint32).max() <= _MAX_WEIGHT:
        return [slice(first, end)]
    middle = (first + end) // 2
    return _split_by_weight_limit(weights, first, middle) + _split_by_weight_limit(
        weights, middle, end
    )


def add_sibling_histograms(
    leaf_histogram: np.ndarray, leaves: np.ndarray, parents: np.ndarray
) -> np.ndarray:
    """Complete a level's histogram by subtracting the lighter ``leaves`` from their parents."""
    leaf_histogram = leaf_histogram.reshape(2, len(leaves), -1)
    histogram = np.repeat(
        parents.reshape(leaf_histogram.shape) - leaf_histogram, 2, axis=1
    )
    histogram[:, leaves] = leaf_histogram
    return histogram


class _BundleHalf(NamedTuple):
    """Half of a bundle: one byte per row, mapped to cells in the same way as a predictor's bin.

    It holds either one predictor's bin, or several low-cardinality predictors encoded with one cell
    per combination of levels. ``places`` lists the predictor indices, and ``levels`` gives each
    predictor's bin for every such cell.
    """

    values: np.ndarray
    places: list[int]
    levels: list[np.ndarray] | None = None

    @classmethod
    def combining(
        cls, bins: np.ndarray, distinct_bins: Mapping[int, np.ndarray]
    ) -> Self:
        """Encode predictors into one bundle half, given their distinct bins by predictor index."""
        values = np.zeros_like(bins[0])
        combinations = np.arange(_CELLS)
        levels = []
        step = _STRIDE
        for predictor, predictor_levels in distinct_bins.items():
            for level in predictor_levels[1:].tolist():
                values += (bins[predictor] >= level).view(np.uint8) * np.uint8(step)
            combinations, level_indices = np.divmod(combinations, len(predictor_levels))
            levels.append(predictor_levels[level_indices])
            step *= len(predictor_levels)
        return cls(values, list(distinct_bins), levels)


class _Bundled:
    """Data shared by a sample's histogram builders. ``digits`` maps predictors to bundle halves."""

    def __init__(self, sample: TrainingSample):
        bundles = _bundle_predictors(sample.bins)
        self.addends = sample.targets.astype(np.uint64) + np.uint64(2**_SUM_BITS)
        self.digits = np.empty(len(sample.bins), np.intp)
        self._bins = np.tile(np.arange(_CELLS) * _STRIDE, (len(sample.bins), 1))
        for index, half in enumerate(half for side in zip(*bundles) for half in side):
            self.digits[half.places] = index
            if half.levels:
                self._bins[half.places] = half.levels

        shape = len(bundles), len(sample.targets)
        self._first = np.empty(shape, np.uint16)
        # A value's remainder within its cell determines which start offsets shift it to the next.
        self._depths = np.empty((len(bundles), 2, len(sample.targets)), np.uint8)
        for base_cells, remainders, (low, high) in zip(
            self._first, self._depths, bundles
        ):
            base_cells[:] = high.values // _STRIDE * _CELLS
            base_cells += (low.values // _STRIDE).astype(np.uint16)
            remainders[:] = low.values & (_STRIDE - 1), high.values & (_STRIDE - 1)

    def joint_cells(self, start: int) -> np.ndarray:
        """Return each row's joint cell in each bundle for the given start offset."""
        joint = np.empty_like(self._first)
        for cells, base_cells, remainders in zip(joint, self._first, self._depths):
            shifts, high_shifts = (remainders >= _STRIDE - start).view(np.uint8)
            high_shifts *= _CELLS
            shifts += high_shifts
            cells[:] = shifts
            cells += base_cells
        return joint

    def own_cells(self, start: int) -> np.ndarray:
        """Map each predictor's bundle-half cells to flat histogram indices over all predictors."""
        return (self._bins + start) // _STRIDE + _CELLS * np.arange(len(self._bins))[
            :, None
        ]


def _find_low_cardinality_bins(values: np.ndarray) -> np.ndarray | None:
    """Return the distinct bins if there are few enough to share a bundle half, otherwise None.

    The leading rows are checked first, as they are usually enough to decide.
    """
    levels = np.flatnonzero(np.bincount(values[:BINS]))
    if 2 * len(levels) <= _MAX_COMBINATIONS:
        if sum(np.count_nonzero(values == level) for level in levels.tolist()) < len(
            values
        ):
            levels = np.flatnonzero(np.bincount(values))
    return levels if 0 < 2 * len(levels) <= _MAX_COMBINATIONS else None


def _bundle_predictors(bins: np.ndarray) -> list[tuple[_BundleHalf, _BundleHalf]]:
    """Assign each predictor to exactly one bundle half and return the halves in pairs."""
    halves, distinct_bins, groups = [], {}, []
    for predictor, values in enumerate(bins):
        if (levels := _find_low_cardinality_bins(values)) is None:
            halves.append(_BundleHalf(values, [predictor]))
        else:
            distinct_bins[predictor] = levels
    for predictor in sorted(
        distinct_bins, key=lambda predictor: -len(distinct_bins[predictor])
    ):
        limit = _MAX_COMBINATIONS // len(distinct_bins[predictor])
        eligible = (
            group for group in groups if math.prod(map(len, group.values())) <= limit
        )
        if (group := next(eligible, None)) is None:
            groups.append(group := {})
        group[predictor] = distinct_bins[predictor]
    halves += [_BundleHalf.combining(bins, group) for group in groups]
    halves += [_BundleHalf.combining(bins, {})] * (len(halves) % 2)
    return list(zip(halves[::2], halves[1::2]))


def _bootstrap_weights(hashes: np.ndarray, tree: int) -> np.ndarray:
    """Draw each row's Poisson count for this tree, using SplitMix64 seeded with the row's hash."""
    draws = hashes + np.uint64((tree + 1) * 0x9E3779B97F4A7C15 % 2**64)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        draws ^= draws >> shift
        draws *= np.uint64(factor)
    counts = _POISSON_LOOKUP.take((draws >> 48).view(np.int64))
    ambiguous = (counts == _AMBIGUOUS_COUNT).nonzero()[0]
    counts[ambiguous] = np.searchsorted(_POISSON_CDF, draws[ambiguous].astype(float))
    return counts
