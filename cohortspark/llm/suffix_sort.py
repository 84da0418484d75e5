"""Deep-shallow suffix sorting (Manzini and Ferragina, 2004), vectorised across buckets.

Multikey quicksort orders suffixes up to a shallow depth. Groups still tied at that depth tend to
share long prefixes, which would cost quicksort one pass per symbol. Each is sorted with a blind
trie instead, which finds a suffix's position with a single full-string comparison.
"""

import numpy as np

from cohortspark.llm.arrays import (
    bit_length,
    sliding_uint64,
    lengths_to_offsets,
    lengths_to_segment_ids,
    ranges,
)

# Maximum quicksort depth in symbols. Each symbol is an 8-byte word.
SHALLOW_SYMBOLS = 2

_NO_BRANCH = np.iinfo(np.int64).max


class _SuffixSymbols:
    """The first ``depth`` bytes of each suffix of a text, as big-endian words."""

    def __init__(self, text: np.ndarray, depth: int):
        self.count = -(-depth // 8)
        self._words = sliding_uint64(text, ">").astype(np.uint64)
        self._masks = np.full(self.count, 2**64 - 1, np.uint64)
        self._masks[-1] <<= np.uint64(8 * (-depth % 8))

    def at(self, suffixes: np.ndarray, levels: np.ndarray) -> np.ndarray:
        return self._words[suffixes + 8 * levels] & self._masks[levels]


def deep_shallow_sort(
    text: np.ndarray, suffixes: np.ndarray, bucket_sizes: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort each bucket of consecutive ``suffixes`` by their first ``depth`` bytes.

    Suffixes are offsets into ``text`` with at least ``depth`` bytes remaining. Returns the suffix
    array and, for each entry, whether those bytes equal the previous entry's in the same bucket.
    """
    symbols = _SuffixSymbols(text, depth)
    order = suffixes.copy()
    shallow_depth = min(SHALLOW_SYMBOLS, symbols.count)
    starts, sizes = _multikey_quicksort(symbols, order, bucket_sizes, shallow_depth)

    indices = ranges(starts, sizes)
    tied = order[indices]
    ranks = _BlindTries(
        symbols.at(tied, np.arange(shallow_depth, symbols.count)[:, None]), sizes
    ).ranks()
    rank_order = np.argsort(ranks, kind="stable")
    order[indices] = tied[rank_order]
    is_repeat = np.zeros(len(order), bool)
    is_repeat[indices[1:]] = np.diff(ranks[rank_order]) == 0
    return order, is_repeat


def _multikey_quicksort(
    symbols: _SuffixSymbols, order: np.ndarray, sizes: np.ndarray, shallow_depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort ``order`` in place, and return the starts and sizes of the groups that remain tied.

    Each pass does a three-way partition of every active group around a pivot. The partition equal
    to the pivot advances to the next symbol.
    """
    rng = np.random.default_rng(0)
    starts = lengths_to_offsets(sizes)[:-1]
    levels = np.zeros(len(sizes), np.int64)
    tied_starts, tied_sizes = [], []
    while True:
        is_tied = (sizes > 1) & (levels == shallow_depth)
        is_active = (sizes > 1) & (levels < shallow_depth)
        tied_starts.append(starts[is_tied])
        tied_sizes.append(sizes[is_tied])
        starts = starts[is_active]
        sizes = sizes[is_active]
        levels = levels[is_active]
        if not len(sizes):
            return np.concatenate(tied_starts), np.concatenate(tied_sizes)

        indices = ranges(starts, sizes)
        group_ids = lengths_to_segment_ids(sizes)
        suffixes = order[indices]
        keys = symbols.at(suffixes, levels[group_ids])
        pivots = keys[lengths_to_offsets(sizes)[:-1] + rng.integers(sizes)][group_ids]
        partition_ids = 3 * group_ids + (keys >= pivots) + (keys > pivots)
        order[indices] = suffixes[np.argsort(partition_ids, kind="stable")]

        partition_sizes = np.bincount(partition_ids, minlength=3 * len(sizes)).reshape(
            -1, 3
        )
        starts = (
            starts[:, None] + partition_sizes.cumsum(axis=1) - partition_sizes
        ).ravel()
        levels = (levels[:, None] + [0, 1, 0]).ravel()
        sizes = partition_sizes.ravel()


class _BlindTries:
    """One binary blind trie per group of strings. Internal nodes store only their branch bit.

    ``strings`` has one row per symbol and one column per string. With n strings, node i is the leaf
    of string i, and node n + i is the internal node created when it was inserted. ``_edges`` stores
    that node's two children at 2i and 2i + 1, with the root of each trie at the end of the array.
    """

    def __init__(self, strings: np.ndarray, sizes: np.ndarray):
        self._strings = strings
        self._count = count = strings.shape[1]
        group_starts = lengths_to_offsets(sizes)[:-1]
        self._root_edge = 2 * count + lengths_to_segment_ids(sizes)
        self._edges = np.concatenate([np.zeros(2 * count, np.int64), group_starts])
        self._branch_bit = np.full(2 * count, _NO_BRANCH)
        self._leaf_of = np.arange(count)
        pending = np.delete(self._leaf_of, group_starts)
        while len(pending):
            pending = self._insert(pending)

    def ranks(self) -> np.ndarray:
        """Return the left-to-right rank of each string's leaf. Equal strings share a leaf."""
        nodes = self._edges[2 * self._count :]
        while (is_internal := nodes >= self._count).any():
            children = self._edges[
                2 * (nodes[is_internal, None] - self._count) + [0, 1]
            ]
            nodes = np.repeat(nodes, 1 + is_internal)
            nodes[nodes >= self._count] = children.ravel()
        leaf_ranks = np.empty(self._count, np.int64)
        leaf_ranks[nodes] = np.arange(len(nodes))
        return leaf_ranks[self._leaf_of]

    def _insert(self, pending: np.ndarray) -> np.ndarray:
        """Insert one string per edge that needs splitting, and return the strings to retry."""
        leaves = self._edges[self._descend(pending, np.full(len(pending), _NO_BRANCH))]
        differences = self._strings.take(pending, axis=1) ^ self._strings.take(
            leaves, axis=1
        )
        is_new = differences.any(axis=0)
        self._leaf_of[pending[~is_new]] = leaves[~is_new]
        pending = pending[is_new]
        differences = differences[:, is_new]
        if not len(pending):
            return pending

        level = (differences != 0).argmax(axis=0)
        mismatch_bits = 64 * (level + 1) - bit_length(
            differences[level, np.arange(len(pending))]
        )
        edges, selected = np.unique(
            self._descend(pending, mismatch_bits), return_index=True
        )
        string_ids = pending[selected]
        bits = mismatch_bits[selected]
        side = self._bit(string_ids, bits)
        self._branch_bit[self._count + string_ids] = bits
        self._edges[2 * string_ids + side] = string_ids
        self._edges[2 * string_ids + 1 - side] = self._edges[edges]
        self._edges[edges] = self._count + string_ids
        return np.delete(pending, selected)

    def _descend(self, string_ids: np.ndarray, stop_bits: np.ndarray) -> np.ndarray:
        """Walk each string down its trie to a leaf or its stop bit, and return the last edge."""
        edges = self._root_edge[string_ids]
        active = np.arange(len(string_ids))
        while len(active):
            nodes = self._edges[edges[active]]
            can_descend = self._branch_bit[nodes] < stop_bits[active]
            active = active[can_descend]
            nodes = nodes[can_descend]
            side = self._bit(string_ids[active], self._branch_bit[nodes])
            edges[active] = 2 * (nodes - self._count) + side
        return edges

    def _bit(self, string_ids: np.ndarray, bits: np.ndarray) -> np.ndarray:
        return (
            self._strings[bits // 64, string_ids].view(np.int64) >> (63 - bits % 64)
        ) & 1
