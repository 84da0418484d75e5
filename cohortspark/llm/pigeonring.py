"""Link 64-bit fingerprints within a Hamming distance using the pigeonring principle.

Split the bits into a ring of m segments. If two fingerprints differ in at most t bits, there is a
starting segment from which every chain of l consecutive segments differs in at most l * t / m bits
(Qin and Xiao, 2018). With m = t + 1, that segment matches and the next differs in at most one bit.

Fingerprints are therefore sharded by each starting segment. Binary search finds candidate pairs on
two-segment chains, longer chains prune them, and only the remaining pairs get a full Hamming check.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortspark.llm.arrays import slice_by_size, lengths_to_segment_ids, ranges

# Larger shards are split into slices of this size. The average shard is 1/16 of this size.
SLICE_ROWS = 1_000_000

# Caps the size of the broadcast table of shard sizes.
_MAX_SHARDS = 4096
_CANDIDATE_BATCH_SIZE = 1 << 20


def find_spanning_edges(
    nodes: DataFrame, max_distance: int, slice_rows: int = SLICE_ROWS
) -> DataFrame:
    """Return edges spanning the connected components of fingerprints within ``max_distance``.

    ``nodes`` has a ``node`` id and a unique ``fingerprint``. Each task emits a spanning forest
    rather than all matching pairs, so it never outputs more edges than it has input rows. Oversized
    shards are split into slices, and each pair of slices is compared in a separate task.
    """
    if not 0 <= max_distance < 64:
        raise ValueError("max_distance must be from 0 to 63.")
    boundaries = _segment_boundaries(max_distance)
    parallelism = nodes.sparkSession.sparkContext.defaultParallelism
    n_shards = min(
        _MAX_SHARDS, max(parallelism, math.ceil(16 * nodes.count() / slice_rows))
    )
    segments = [
        F.shiftrightunsigned(F.shiftleft("fingerprint", start), 64 - (stop - start))
        for start, stop in zip(boundaries, boundaries[1:])
    ]
    shard_ids = F.array(
        *(F.pmod(F.xxhash64(segment), n_shards) for segment in segments)
    )
    sharded = nodes.select(
        "node", "fingerprint", F.posexplode(shard_ids).alias("start", "shard")
    )

    n_slices = F.ceil(F.count("*") / slice_rows).alias("slices")
    shard_sizes = sharded.groupBy("start", "shard").agg(n_slices)
    slice_id = F.pmod(F.xxhash64("fingerprint"), "slices")
    return (
        sharded.join(F.broadcast(shard_sizes), ["start", "shard"])
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("slices") - 1)))
        .withColumns(
            {
                "first": F.least(slice_id, "other"),
                "second": F.greatest(slice_id, "other"),
            }
        )
        .drop("slices", "other")
        .groupBy("start", "shard", "first", "second")
        .applyInArrow(
            lambda tile: _build_spanning_forest(tile, max_distance),
            "node long, other long",
        )
    )


def find_close_pairs(
    fingerprints: np.ndarray, start: int, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of index pairs whose fingerprints are within ``max_distance`` bits.

    Only pairs that pass the chain thresholds from segment ``start`` are included.
    """
    boundaries = _segment_boundaries(max_distance)
    chain_bits = np.cumsum(np.roll(np.diff(boundaries), -start)).tolist()
    rotated = (fingerprints << boundaries[start]) | (
        fingerprints >> 1 >> (63 - boundaries[start])
    )
    order = np.argsort(rotated)
    rotated = rotated[order]
    prefixes = rotated >> (64 - chain_bits[1])
    for left, right in _iter_candidate_pairs(prefixes, chain_bits[1] - chain_bits[0]):
        difference = rotated[left] ^ rotated[right]
        for length, bits in enumerate(chain_bits[2:-1], start=3):
            threshold = length * max_distance // len(chain_bits)
            viable = np.bitwise_count(difference >> (64 - bits)) <= threshold
            left = left[viable]
            right = right[viable]
            difference = difference[viable]
        is_match = np.bitwise_count(difference) <= max_distance
        yield order[left[is_match]], order[right[is_match]]


def _segment_boundaries(max_distance: int) -> list[int]:
    n_segments = max(max_distance + 1, 2)
    return [64 * i // n_segments for i in range(n_segments + 1)]


def _iter_candidate_pairs(
    prefixes: np.ndarray, low_bits: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of index pairs of sorted prefixes that match except for at most one low bit."""
    for mask in (0, *(1 << bit for bit in range(low_bits))):
        starts = (
            np.searchsorted(prefixes, prefixes | mask)
            if mask
            else np.arange(len(prefixes)) + 1
        )
        counts = np.searchsorted(prefixes, prefixes | mask, side="right") - starts
        counts[prefixes & mask != 0] = 0
        for batch in slice_by_size(counts, _CANDIDATE_BATCH_SIZE):
            yield batch.start + lengths_to_segment_ids(counts[batch]), ranges(
                starts[batch], counts[batch]
            )


def _build_spanning_forest(tile: pa.Table, max_distance: int) -> pa.Table:
    """Link each node to the smallest node in its connected component within this tile."""
    tile = tile.sort_by("node")
    nodes = tile["node"].to_numpy()
    fingerprints = tile["fingerprint"].to_numpy().view(np.uint64)
    roots = np.arange(len(nodes))
    for left, right in find_close_pairs(
        fingerprints, tile["start"][0].as_py(), max_distance
    ):
        while (unmerged := roots[left] != roots[right]).any():
            left = roots[left[unmerged]]
            right = roots[right[unmerged]]
            np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
            while (roots[roots] != roots).any():
                roots = roots[roots]
    non_root = nodes[roots] != nodes
    return pa.table({"node": nodes[non_root], "other": nodes[roots][non_root]})
