"""Best-first search over posting lists using sparse tables for range maximum queries.

A document interval maps to one range in each of a query's posting lists. The weighted sum of the
ranges' maximum impacts is an upper bound on the score of any document in the interval. Intervals
with the highest bounds are split at a pivot, the document with the highest weighted impact. The
pivot is scored exactly, and the subintervals on either side return to the frontier with their own
bounds. The search ends when no bound reaches the k-th best score.
"""

from typing import NamedTuple, Self

import numpy as np

from cohortspark.llm.arrays import (
    bit_length,
    lengths_to_offsets,
    lengths_to_segment_ids,
)
from cohortspark.llm.block_search import TopKBuffer

# Number of top intervals split per step, batched to amortise NumPy call overhead.
INTERVALS_PER_STEP = 128

_DOCUMENT_BITS = 32


class SparseTables:
    """Sparse tables that answer a range maximum query on any of several lists in two lookups.

    The lists must be non-negative and concatenated longest first. Level j stores the maximum of
    every window of 2**j values, and covers only the lists of at least that length.
    """

    def __init__(self, values: np.ndarray, lengths: np.ndarray):
        levels = [values]
        max_length = int(lengths.max(initial=0))
        for level in range(1, max_length.bit_length()):
            half = 1 << (level - 1)
            n_windows = lengths[lengths >= 2 * half].sum() - 2 * half + 1
            levels.append(
                np.maximum(levels[-1][:n_windows], levels[-1][half : half + n_windows])
            )
        # Prepend a level of zeros for empty ranges to read from.
        levels.insert(0, np.zeros(len(values) + 1, values.dtype))
        self._cells = np.concatenate(levels)
        level_offsets = lengths_to_offsets(list(map(len, levels)))
        level_by_size = bit_length(np.arange(max_length + 1))
        self._from_start = level_offsets[level_by_size]
        self._from_stop = self._from_start - (1 << level_by_size) // 2

    def highest(self, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
        """Return the maximum of each range, or 0 for an empty range."""
        size = stop - start
        first = start + self._from_start.take(size)
        last = stop + self._from_stop.take(size)
        return np.maximum(self._cells.take(first), self._cells.take(last))


class _PostingIntervals(NamedTuple):
    """A batch of document intervals with their score upper bounds.

    ``start`` and ``stop`` have one row per posting list. ``pivot`` is the document with the highest
    weighted impact in each interval.
    """

    start: np.ndarray
    stop: np.ndarray
    bound: np.ndarray
    pivot: np.ndarray

    def take(self, indices: np.ndarray) -> Self:
        return self._make(field.take(indices, axis=-1) for field in self)

    def plus(self, other: Self) -> Self:
        return self._make(
            np.concatenate(fields, axis=-1) for fields in zip(self, other)
        )


class ImpactLists:
    """Concatenated posting lists, longest first. ``documents`` are sorted indices into ``ids``."""

    def __init__(
        self,
        ids: np.ndarray,
        lengths: np.ndarray,
        documents: np.ndarray,
        impacts: np.ndarray,
    ):
        self._ids = ids
        self._offsets = lengths_to_offsets(lengths)
        self._tables = SparseTables((impacts << _DOCUMENT_BITS) | documents, lengths)
        # A sentinel after the last list keeps every lookup in bounds.
        keys = (lengths_to_segment_ids(lengths) << _DOCUMENT_BITS) | documents
        self._keys = np.append(keys, len(lengths) << _DOCUMENT_BITS)
        self._impacts = np.append(impacts, 0)

    def search(
        self, list_ids: np.ndarray, weights: np.ndarray, top_k: TopKBuffer
    ) -> int:
        """Offer every positive-scoring top-k candidate to ``top_k``; return the number scored."""
        list_ids, n_scored = list_ids[:, None], 0
        frontier = self._bounded(
            self._offsets[list_ids], self._offsets[list_ids + 1], weights
        )
        while len(candidates := np.flatnonzero(frontier.bound >= max(top_k.floor, 1))):
            by_bound = candidates[np.argsort(-frontier.bound[candidates])]
            selected = by_bound[:INTERVALS_PER_STEP]
            deferred = by_bound[INTERVALS_PER_STEP:]
            batch = frontier.take(selected[np.argsort(frontier.pivot[selected])])
            pivot_keys = (list_ids << _DOCUMENT_BITS) | batch.pivot
            positions = np.searchsorted(self._keys, pivot_keys)
            found = self._keys.take(positions) == pivot_keys
            top_k.offer(
                self._ids[batch.pivot],
                weights @ (self._impacts.take(positions) * found),
            )
            subintervals = np.hstack([batch.start, positions + found]), np.hstack(
                [positions, batch.stop]
            )
            frontier = frontier.take(deferred).plus(
                self._bounded(*subintervals, weights)
            )
            n_scored += len(selected)
        return n_scored

    def _bounded(
        self, start: np.ndarray, stop: np.ndarray, weights: np.ndarray
    ) -> _PostingIntervals:
        maxima = self._tables.highest(start, stop)
        term_bounds = (maxima >> _DOCUMENT_BITS) * weights[:, None]
        top_postings = maxima[term_bounds.argmax(axis=0), np.arange(maxima.shape[1])]
        return _PostingIntervals(
            start, stop, term_bounds.sum(axis=0), top_postings % (1 << _DOCUMENT_BITS)
        )
