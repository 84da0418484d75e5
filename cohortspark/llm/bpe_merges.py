"""Vectorised byte-pair merges over many words, using an index of pair positions."""

import heapq

import numpy as np

from cohortspark.llm.arrays import lengths_to_offsets, run_offsets

_WORD_END = -1
_TOMBSTONE = -2


class MergeTable:
    """Merge rules in rank order, as rows of (left id, right id, merged id)."""

    def __init__(self, rules: np.ndarray):
        self.rules = rules
        creation_ranks = np.full(rules.max(initial=0) + 1, -1)
        np.maximum.at(creation_ranks, rules[:, 2], np.arange(len(rules)))
        if (creation_ranks[rules[:, :2]] >= np.arange(len(rules))[:, None]).any():
            raise ValueError("A merge uses a token that a later merge makes.")
        keys = _pack_pair_keys(rules[:, 0], rules[:, 1])
        self._ranks = np.append(np.argsort(keys), -1)
        self._keys = np.append(np.sort(keys), np.iinfo(np.int64).max)

    def ranks_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merge rank of each pair, or -1 if no rule matches."""
        keys = _pack_pair_keys(left, right)
        indices = np.searchsorted(self._keys, keys)
        return np.where(self._keys[indices] == keys, self._ranks[indices], -1)


def apply_merges(
    symbols: np.ndarray, lengths: np.ndarray, table: MergeTable
) -> tuple[np.ndarray, np.ndarray]:
    """Apply merges to words given as a flat symbol array. Returns token ids and word offsets."""
    index = _PairIndex(
        np.insert(symbols, lengths_to_offsets(lengths), _WORD_END), table
    )
    while index.active_ranks:
        index.merge(heapq.heappop(index.active_ranks))
    remaining = index.symbols[index.symbols != _TOMBSTONE]
    boundaries = np.flatnonzero(remaining == _WORD_END)
    return remaining[remaining != _WORD_END], boundaries - np.arange(len(boundaries))


class _PairIndex:
    """A doubly linked list of symbols, with an index from merge rank to pair start positions.

    A merge only creates pairs of higher rank, so each rank is applied once, to all occurrences.
    Positions invalidated by a merge stay in the index and are skipped when their rank is processed.
    """

    def __init__(self, symbols: np.ndarray, table: MergeTable):
        self.symbols, self._table = symbols, table
        positions = np.arange(len(symbols), dtype=np.int32)
        self._next = positions + 1
        self._previous = positions - 1
        self._occurrences: dict[int, list[np.ndarray]] = {}
        self.active_ranks: list[int] = []
        self._enter(positions[:-1])

    def merge(self, rank: int) -> None:
        left, right, merged = self._table.rules[rank].tolist()
        positions = np.concatenate(self._occurrences.pop(rank))
        positions = positions[
            (self.symbols[positions] == left)
            & (self.symbols[self._next[positions]] == right)
        ]
        if not len(positions):
            return
        if left == right:
            positions = self._without_overlaps(np.unique(positions))
        right_positions = self._next[positions]
        successors = self._next[right_positions]
        self.symbols[positions], self.symbols[right_positions] = merged, _TOMBSTONE
        self._next[positions], self._previous[successors] = successors, positions
        self._enter(np.concatenate([self._previous[positions], positions]))

    def _without_overlaps(self, positions: np.ndarray) -> np.ndarray:
        """Drop overlaps in runs of a repeated symbol by keeping every other pair from the left."""
        indices = np.arange(len(positions))
        continues_run = np.concatenate(
            [[False], self._next[positions[:-1]] == positions[1:]]
        )
        return positions[
            (indices - np.maximum.accumulate(indices * ~continues_run)) % 2 == 0
        ]

    def _enter(self, positions: np.ndarray) -> None:
        """Index the pairs that start at these positions by merge rank."""
        ranks = self._table.ranks_of(
            self.symbols[positions], self.symbols[self._next[positions]]
        )
        entries = np.sort(((ranks << 32) | positions)[ranks >= 0])
        ranks, positions = entries >> 32, entries.astype(np.int32)
        offsets = run_offsets(ranks)
        for rank, start, stop in zip(
            *(x.tolist() for x in (ranks[offsets[:-1]], offsets, offsets[1:]))
        ):
            if rank not in self._occurrences:
                self._occurrences[rank] = []
                heapq.heappush(self.active_ranks, rank)
            self._occurrences[rank].append(positions[start:stop])


def _pack_pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (left.astype(np.int64) << 32) | right
