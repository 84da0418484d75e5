"""A size-bounded Bloom filter that drops most unmatched rows before a join's shuffle."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortspark.functions.values import quoted
from cohortspark.sources.scratch import materialise

# Each word is 64 bits. Exceeding this key capacity only raises the false positive rate.
_KEYS_PER_WORD = 2
_MAX_WORDS = 1 << 19


@dataclass(frozen=True)
class BloomFilter:
    """A Bloom filter on key columns, stored as a broadcast table of words with three bits per key.

    There are no false negatives, and false positives are rare. Key matching is null-safe.
    """

    columns: Sequence[str]
    n_words: int
    words: DataFrame

    @classmethod
    def of(cls, rows: DataFrame, columns: Sequence[str], n_rows: int) -> Self:
        """Build a filter from the keys in ``rows``.

        ``n_rows`` can be an estimate, since it only affects performance.
        """
        n_words = min(n_rows // _KEYS_PER_WORD + 1, _MAX_WORDS)
        word_index, mask = _compute_word_and_mask(columns, n_words)
        words_df = rows.groupBy(word_index.alias("_word")).agg(
            F.bit_or(mask).alias("_bits")
        )
        return cls(columns, n_words, materialise(words_df))

    def passed(self, table: DataFrame) -> DataFrame:
        """Return rows whose key may be in the filter. Key column types must match the filter's."""
        return self._joined(table, "semi")

    def stopped(self, table: DataFrame) -> DataFrame:
        """Return rows whose key is definitely not in the filter."""
        return self._joined(table, "anti")

    def _joined(self, table: DataFrame, how: str) -> DataFrame:
        word_index, mask = _compute_word_and_mask(self.columns, self.n_words)
        might_contain = (word_index == F.col("_word")) & (
            mask.bitwiseAND(F.col("_bits")) == mask
        )
        return table.join(F.broadcast(self.words), might_contain, how)


def _compute_word_and_mask(
    columns: Sequence[str], n_words: int
) -> tuple[Column, Column]:
    """Return a key's word index and bitmask. Shifts use only the low six bits of the distance."""
    hash_expr = f"xxhash64({', '.join(map(quoted, columns))})"
    bit_exprs = (
        f"shiftleft(1L, int(shiftright({hash_expr}, {offset})))"
        for offset in (40, 46, 52)
    )
    return F.expr(f"pmod({hash_expr}, {n_words:d})"), F.expr(" | ".join(bit_exprs))
