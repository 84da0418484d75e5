"""Telling which rows may have a wanted hash, before any of them is shuffled. SQL functions only.

This is a blocked Bloom filter, kept as a table with one 64-bit word per slot. However many hashes
are wanted, it has a fixed number of slots at most, so it can always be broadcast.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# With this much room, one unwanted hash in a thousand passes when five million are wanted.
MAX_BROADCAST_BYTES = 64 << 20

_SLOT_BYTES = 32
_BIT_CHOICES = (40, 46, 52, 58)


def flag_probable_matches(
    rows: DataFrame, wanted: DataFrame, on: str, max_bytes: int
) -> DataFrame:
    """Add ``passes``, which is true if ``wanted`` has the row's hash ``on``, and rarely if not."""
    slot = F.pmod(on, F.lit(max(max_bytes // _SLOT_BYTES, 1)))
    # A shift reads only the lowest six bits of its distance.
    bits = (
        F.expr(f"shiftleft(1L, int(shiftright({on}, {first})))")
        for first in _BIT_CHOICES
    )
    mask = reduce(Column.bitwiseOR, bits)
    words = wanted.groupBy(slot.alias("_slot")).agg(F.bit_or(mask).alias("_word"))
    joined = rows.join(F.broadcast(words), slot == F.col("_slot"), "left")
    passes = F.isnotnull("_word") & (F.col("_word").bitwiseAND(mask) == mask)
    return joined.withColumn("passes", passes).drop("_slot", "_word")


def filter_probable_matches(
    rows: DataFrame, wanted: DataFrame, on: str, max_bytes: int
) -> DataFrame:
    """The rows that pass."""
    return (
        flag_probable_matches(rows, wanted, on, max_bytes)
        .filter("passes")
        .drop("passes")
    )
