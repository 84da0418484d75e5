"""Cuckoo filters (Fan et al., 2014): approximate set membership with deletion, 2 bytes per slot."""

import random

import numpy as np
import pyarrow as pa

from cohortspark.llm.arrays import flatten_bytes

KEY_BYTES = 16

_NUM_BUCKETS = 1 << 14
_SLOTS_PER_BUCKET = 4
_MAX_EVICTIONS = 2000

FILTER_BYTES = _NUM_BUCKETS * _SLOTS_PER_BUCKET * 2

# Target keys per filter: a 75% load factor. Insertion only starts to fail above 95%.
CAPACITY = _NUM_BUCKETS * _SLOTS_PER_BUCKET * 3 // 4


class CuckooFilters:
    """Equal-sized cuckoo filters, one per shard, keyed by digests of ``KEY_BYTES`` bytes.

    There are no false negatives. The false positive rate is about 1 in 10,000.
    """

    def __init__(self, data: bytes):
        self._slots = np.frombuffer(data, "<u2").reshape(
            -1, _NUM_BUCKETS, _SLOTS_PER_BUCKET
        )

    def might_contain(self, keys: pa.Array, shards: np.ndarray | int = 0) -> np.ndarray:
        """Check for each key's fingerprint in its two candidate buckets in its shard's filter."""
        buckets, fingerprints = _compute_buckets_and_fingerprints(keys)
        candidates = (
            self._slots[shards, buckets],
            self._slots[shards, _alternate_bucket(buckets, fingerprints)],
        )
        return (np.hstack(candidates) == fingerprints[:, None]).any(axis=1)


def update_filter(data: bytes | None, inserts: pa.Array, deletes: pa.Array) -> bytes:
    """Apply deletes, then inserts, to a filter (empty if None). Deleted keys must be present."""
    slots = (
        np.frombuffer(data or bytes(FILTER_BYTES), "<u2")
        .reshape(_NUM_BUCKETS, _SLOTS_PER_BUCKET)
        .tolist()
    )
    for bucket, fingerprint in np.column_stack(
        _compute_buckets_and_fingerprints(deletes)
    ).tolist():
        entries = (
            slots[bucket]
            if fingerprint in slots[bucket]
            else slots[_alternate_bucket(bucket, fingerprint)]
        )
        entries[entries.index(fingerprint)] = 0
    rng = random.Random(0)
    for bucket, fingerprint in np.column_stack(
        _compute_buckets_and_fingerprints(inserts)
    ).tolist():
        _insert(slots, bucket, fingerprint, rng)
    return np.array(slots, "<u2").tobytes()


def _insert(
    slots: list[list[int]], bucket: int, fingerprint: int, rng: random.Random
) -> None:
    """Insert a fingerprint, evicting entries to their alternate buckets until a slot is free."""
    if 0 not in slots[bucket]:
        bucket = _alternate_bucket(bucket, fingerprint)
    for _ in range(_MAX_EVICTIONS):
        if 0 in slots[bucket]:
            slots[bucket][slots[bucket].index(0)] = fingerprint
            return
        victim = rng.randrange(_SLOTS_PER_BUCKET)
        fingerprint, slots[bucket][victim] = slots[bucket][victim], fingerprint
        bucket = _alternate_bucket(bucket, fingerprint)
    raise OverflowError("A cuckoo filter was given far more keys than its capacity.")


def _compute_buckets_and_fingerprints(keys: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each key's primary bucket and non-zero fingerprint (0 marks an empty slot)."""
    words = (
        flatten_bytes(keys)[0].view("<u4").reshape(-1, KEY_BYTES // 4).astype(np.int64)
    )
    return words[:, 0] % _NUM_BUCKETS, words[:, 1] % 0xFFFF + 1


def _alternate_bucket(bucket, fingerprint):
    return bucket ^ ((fingerprint * 0x9E3779B1 >> 16) % _NUM_BUCKETS)
