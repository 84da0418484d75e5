"""Key lookups that avoid a full table scan.

A ``KeySet`` produces a predicate that is pushed down to the table scan. How much data is skipped
depends on the file layout, which ``write_by_key`` optimises with hash partitioning on the key,
sorted rows in small Parquet pages, and Bloom filters on the other ID columns.
"""

import math
import re
import zlib
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortspark.functions.values import quoted, row_hash
from cohortspark.sources.sieves import BloomFilter

# Maximum keys to inline in the query plan. Larger sets use a range predicate and a Bloom filter.
MAX_LISTED_KEYS = 2000

ROWS_PER_SHARD = 5_000_000

_MAX_SHARDS = 8192
_FILE_OPTIONS = {
    "parquet.block.size": 16 << 20,
    "parquet.page.row.count.limit": 2000,
    "parquet.bloom.filter.adaptive.enabled": True,
}


@dataclass(frozen=True)
class KeySet:
    """A set of non-null keys from an integer ``column``.

    ``values`` holds every key if ``is_listed``, and otherwise only the minimum and maximum.
    """

    column: str
    keys: DataFrame
    values: list[int]
    sieve: BloomFilter | None = None

    @classmethod
    def of(cls, rows: DataFrame, column: str) -> Self:
        """Build a key set from ``rows``, which is scanned repeatedly and should be cheap to read."""
        keys = rows.select(column).dropna()
        summary = keys.select(
            F.approx_count_distinct(column), F.min(column), F.max(column)
        )
        approx_count, *bounds = summary.first()
        # The estimate only affects performance: it skips collecting keys when there are far too many.
        if approx_count <= 2 * MAX_LISTED_KEYS:
            values = sorted(
                value for (value,) in keys.distinct().take(MAX_LISTED_KEYS + 1)
            )
            if len(values) <= MAX_LISTED_KEYS:
                return cls(column, keys, values)
        return cls(column, keys, bounds, BloomFilter.of(keys, [column], approx_count))

    @property
    def is_listed(self) -> bool:
        """Whether the key set is small enough to inline in a query plan."""
        return self.sieve is None

    def narrowed(self, table: DataFrame) -> DataFrame:
        """Prefilter a table by key. False positives may remain unless ``is_listed``."""
        if not self.is_listed:
            in_range = table.filter(F.col(self.column).between(*self.values))
            types_match = (
                dict(table.dtypes)[self.column] == dict(self.keys.dtypes)[self.column]
            )
            return self.sieve.passed(in_range) if types_match else in_range
        if not self.values:
            return table.limit(0)
        for name in table.columns:
            if match := re.fullmatch(
                _shard_column_name(re.escape(self.column), r"(\d+)"), name
            ):
                shards = {
                    zlib.crc32(b"%d" % value) % int(match[1]) for value in self.values
                }
                # Rows unioned onto the stored data have a null shard value.
                table = table.filter(
                    f"{_build_in_predicate(name, sorted(shards))} OR {quoted(name)} IS NULL"
                )
        return table.filter(_build_in_predicate(self.column, self.values))

    def rows_of(self, table: DataFrame) -> DataFrame:
        """Return exactly the rows whose key is in this set."""
        return self.among(self.narrowed(table))

    def among(self, prefiltered: DataFrame) -> DataFrame:
        """Remove false positives from a table already prefiltered by ``narrowed``."""
        if self.is_listed:
            return prefiltered
        matched = prefiltered.join(self.keys.distinct(), self.column, "semi")
        return matched.select(*map(quoted, prefiltered.columns))


def write_by_key(
    table: DataFrame,
    path: str,
    key: str,
    other_ids: Sequence[str] = (),
    rows_per_shard: int = ROWS_PER_SHARD,
) -> None:
    """Write a table to a new directory, optimised for lookups by integer ``key`` or ``other_ids``.

    A table with multiple shards gains a partition column whose name encodes the hash function and
    shard count. Rows for a heavily skewed key are spread across several write tasks.
    """
    shards = min(math.ceil(table.count() / rows_per_shard), _MAX_SHARDS)
    shard = F.crc32(F.col(key).cast("string")) % shards
    shard_cols = {_shard_column_name(key, str(shards)): shard} if shards > 1 else {}
    df = table.withColumns(shard_cols).repartitionByRange(
        *shard_cols, key, row_hash(table.columns)
    )
    bloom_opts = {f"parquet.bloom.filter.enabled#{name}": True for name in other_ids}
    writer = df.sortWithinPartitions(*shard_cols, key).write.options(
        **_FILE_OPTIONS | bloom_opts
    )
    writer.parquet(path, partitionBy=list(shard_cols))


def _shard_column_name(key: str, shards: str) -> str:
    return f"{key}_crc32_mod_{shards}"


def _build_in_predicate(column: str, values: Sequence[int]) -> str:
    return f"{quoted(column)} IN ({', '.join(map(str, values))})"
