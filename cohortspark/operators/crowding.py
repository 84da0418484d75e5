"""Keys that very many units share, such as a placeholder patient or a robot user."""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortspark.functions.values import quoted
from cohortspark.sources.scratch import materialise

# A key is crowded when more units than this share it.
MAX_UNITS_PER_KEY = 64

_MAX_BROADCAST_KEYS = 500_000
_MAX_SALTS = 4096

# In a salted join, a salt takes at least so many rows, and at least one in so many of all rows.
_MIN_ROWS_PER_SALT = 500
_MAX_SALTED_KEYS = 50_000


@dataclass(frozen=True)
class KeySkew:
    """The crowded values of the column ``on``, each with its number of ``_salts``; or None."""

    on: str
    keys: DataFrame | None = None

    @classmethod
    def among(
        cls, units: DataFrame, on: str, max_units: int = MAX_UNITS_PER_KEY
    ) -> Self:
        """Find the crowded keys, in a job over one column. They serve any subset of the units."""
        counts = (
            units.filter(F.isnotnull(on))
            .groupBy(on)
            .count()
            .filter(f"count > {max_units:d}")
        )
        if counts.isEmpty():
            return cls(on)
        salts = F.expr(
            f"least(count DIV {MAX_UNITS_PER_KEY} + 1, {_MAX_SALTS}) AS _salts"
        )
        keys = materialise(counts.select(on, salts))
        return cls(
            on, F.broadcast(keys) if keys.count() <= _MAX_BROADCAST_KEYS else keys
        )

    def split(self, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        """The rows with a crowded key, and the others."""
        return rows.join(self.keys, self.on, "semi"), rows.join(
            self.keys, self.on, "anti"
        )

    def attach(self, units: DataFrame, block: DataFrame, unit: str) -> DataFrame:
        """Left-join a block that is unique on the key. The units of a crowded key are salted."""
        if self.keys is None:
            return units.join(block, self.on, "left")
        return _join_on_salts(
            units, block, self.on, "left", self.keys, F.xxhash64(unit)
        )


def compute_salt_counts(counts: DataFrame, on: str) -> DataFrame:
    """The heavy keys of a table of ``on`` and ``count``, with ``_salts`` in proportion.

    Each holds more than one row in ``_MAX_SALTED_KEYS``, so there are always fewer than that many.
    """
    share = F.sum("count") / _MAX_SALTED_KEYS
    rows_per_salt = counts.select(F.greatest(share, F.lit(_MIN_ROWS_PER_SALT))).scalar()
    salts = F.ceil(F.col("count") / rows_per_salt)
    return counts.select(on, salts.alias("_salts")).filter("_salts > 1")


def salted_join(
    many: DataFrame,
    few: DataFrame,
    on: str,
    how: str = "inner",
    counts: DataFrame | None = None,
) -> DataFrame:
    """An inner or left join in which one key may hold any share of the rows of ``many``.

    A heavy key's rows are dealt to salts by their content, and its rows in ``few`` are copied to
    each salt. Other keys are joined as they are. ``counts`` saves a pass if the number of rows per
    key is known, even roughly: it affects only speed.
    """
    counts = many.groupBy(on).count() if counts is None else counts
    heavy = F.broadcast(compute_salt_counts(counts, on))
    return _join_on_salts(
        many, few, on, how, heavy, F.xxhash64(*map(quoted, many.columns))
    )


def _join_on_salts(
    many: DataFrame,
    few: DataFrame,
    on: str,
    how: str,
    heavy: DataFrame,
    row_hash: Column,
) -> DataFrame:
    salts = F.expr("coalesce(_salts, 1)")
    one_salt = F.pmod(row_hash, salts)
    every_salt = F.explode(F.sequence(F.lit(0), salts - 1))
    salted, copied = (
        rows.join(heavy, on, "left").withColumn("_salt", salt).drop("_salts")
        for rows, salt in ((many, one_salt), (few, every_salt))
    )
    return salted.join(copied, [on, "_salt"], how).drop("_salt")
