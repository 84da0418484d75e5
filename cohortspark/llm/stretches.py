"""Split a block of texts into stretches, the units in which windows are shuffled for sorting.

A window is a substring of the minimum duplicate length. Its anchor (minimizer) is the minimum hash
of its shorter substrings, so equal windows have equal anchors. A stretch is a run of consecutive
windows in one document that share an anchor; it is far smaller than its windows stored separately.
"""

from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from cohortspark.llm.arrays import (
    binary_array,
    distinct,
    sliding_uint64,
    first_occurrence_indices,
    lengths_to_offsets,
    lengths_to_segment_ids,
    ranges,
    run_offsets,
    splitmix64_mix,
)

# A stretch has one bit per window in a 64-bit mask.
MAX_WINDOWS = 32

# Bytes hashed per chunk, sized to keep the working set in the CPU cache.
_STRIP = 1 << 15
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class Stretches(NamedTuple):
    """Stretches ordered by position: start offset, window count, row index in the block, anchor."""

    start: np.ndarray
    windows: np.ndarray
    row: np.ndarray
    anchor: np.ndarray

    def take(self, selection: np.ndarray) -> Self:
        """Select stretches by boolean mask or by index."""
        return Stretches(*(column[selection] for column in self))

    def split(self, max_windows: np.ndarray | int) -> tuple[Self, np.ndarray]:
        """Return pieces of at most ``max_windows`` windows, and each piece's parent index."""
        max_windows = np.broadcast_to(max_windows, self.windows.shape)
        counts = -(-self.windows // max_windows)
        parent = lengths_to_segment_ids(counts)
        offsets = ranges(0, counts) * max_windows[parent]
        pieces = self.take(parent)
        windows = np.minimum(pieces.windows - offsets, max_windows[parent])
        return pieces._replace(start=pieces.start + offsets, windows=windows), parent


class DeduplicatedStretches:
    """Stretches deduplicated by content, keeping the first occurrence (lowest ``doc_id``)."""

    def __init__(self, stretches: Stretches, data: np.ndarray, length: int):
        self._all = stretches
        self.texts, self._places = distinct(
            _extract_stretch_bytes(stretches, data, length)
        )
        self.firsts = stretches.take(first_occurrence_indices(self._places))

    def repeated_windows(
        self, distinct_masks: np.ndarray, doc_ids: np.ndarray
    ) -> np.ndarray:
        """Return a bitmask of repeated windows for each original stretch.

        A duplicate of a stretch with a lower ``doc_id`` has every window's bit set. Other stretches
        inherit the mask of their first occurrence.
        """
        is_duplicate = doc_ids[self._all.row] > doc_ids[self.firsts.row][self._places]
        return np.where(
            is_duplicate, (1 << self._all.windows) - 1, distinct_masks[self._places]
        )


class CandidateStretches:
    """A block's potentially repeated ``stretches`` and the distinct pieces ``sent`` to the shards.

    Stretches with a skewed anchor (listed in ``crowded``) are split into single windows, each with
    its own hash as its new anchor.
    """

    def __init__(
        self, stretches: Stretches, crowded: np.ndarray, data: np.ndarray, length: int
    ):
        self.stretches = stretches
        self._distinct = DeduplicatedStretches(stretches, data, length)
        unique = self._distinct.firsts
        is_skewed = np.isin(unique.anchor, crowded)
        pieces, self._parent = unique.split(np.where(is_skewed, 1, unique.windows))
        needs_rehash = is_skewed[self._parent]
        pieces.anchor[needs_rehash] = _hash_windows(
            data, pieces.start[needs_rehash], length
        )
        self._first_window = pieces.start - unique.start[self._parent]
        self.sent = DeduplicatedStretches(pieces, data, length)

    def masks(self, sent_masks: np.ndarray, doc_ids: np.ndarray) -> np.ndarray:
        """Return a bitmask per stretch of the windows that also occur under a lower ``doc_id``."""
        piece_masks = (
            self.sent.repeated_windows(sent_masks, doc_ids) << self._first_window
        )
        distinct_masks = np.bitwise_or.reduceat(
            piece_masks, run_offsets(self._parent)[:-1]
        )
        return self._distinct.repeated_windows(distinct_masks, doc_ids)


def find_stretches(data: np.ndarray, offsets: np.ndarray, length: int) -> Stretches:
    """Return stretches that cover every ``length``-byte window of every text exactly once."""
    n_positions = max(len(data) - length + 1, 0)
    limits = np.maximum(offsets[1:] - length + 1, offsets[:-1])
    is_start = np.zeros(len(data) + 1, bool)
    is_start[offsets] = is_start[limits] = True

    anchors = [np.empty(0, np.uint64)]
    for chunk_start in range(0, n_positions, _STRIP):
        overlap_start = max(chunk_start - 1, 0)
        chunk_end = min(chunk_start + _STRIP, n_positions)
        chunk_anchors = _anchors(data[overlap_start : chunk_end + length - 1], length)
        is_start[overlap_start + 1 : chunk_end] |= (
            chunk_anchors[1:] != chunk_anchors[:-1]
        )
        anchors.append(
            chunk_anchors[chunk_start - overlap_start :][
                is_start[chunk_start:chunk_end]
            ]
        )

    start = np.flatnonzero(is_start[:n_positions])
    row = np.searchsorted(offsets, start, side="right") - 1
    runs = Stretches(
        start,
        np.diff(start, append=n_positions),
        row,
        splitmix64_mix(np.hstack(anchors)),
    )
    return runs.take(start < limits[row]).split(min(MAX_WINDOWS, length))[0]


def _hash_windows(data: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Hash the full contents of each window."""
    hashes = np.zeros(len(starts), np.uint64)
    for offset in range(length):
        hashes = hashes * _HASH_MULTIPLIER + data[starts + offset]
    return splitmix64_mix(hashes)


def _anchors(data: np.ndarray, length: int) -> np.ndarray:
    """Compute the anchor of every window in ``data``.

    The substring width is a trade-off: longer substrings give fewer chance matches, while shorter
    ones give longer stretches.
    """
    width = max(1, length * 3 // 5)
    count = len(data) - width + 1
    words = sliding_uint64(data, "<") << np.uint64(8 * max(8 - width, 0))
    words ^= words >> 29
    hashes = np.zeros(count, np.uint64)
    for offset in (*range(0, width - 8, 8), max(width - 8, 0)):
        hashes += words[offset : offset + count]
        hashes *= _HASH_MULTIPLIER

    covered, hashes_per_window = 1, length - width + 1
    while covered < hashes_per_window:
        step = min(covered, hashes_per_window - covered)
        hashes = np.minimum(hashes[:-step], hashes[step:])
        covered += step
    return hashes


def _extract_stretch_bytes(
    stretches: Stretches, data: np.ndarray, length: int
) -> pa.Array:
    sizes = stretches.windows + length - 1
    width = int(sizes.max(initial=1))
    padded = np.concatenate([data, np.zeros(width, np.uint8)])
    rows = sliding_window_view(padded, width)[stretches.start]
    return binary_array(
        rows[np.tri(width + 1, width, -1, bool)[sizes]], lengths_to_offsets(sizes)
    )
