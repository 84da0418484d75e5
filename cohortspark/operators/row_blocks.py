"""Numeric columns cached on the executors as dense matrices, for iterative algorithms."""

import math
from collections.abc import Callable, Sequence
from functools import reduce
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame

from cohortspark.functions.values import quoted
from cohortspark.sources.scratch import checkpoint

_MIN_PARTITION_ROWS = 2_000
_MAX_PARTITION_ROWS = 250_000

# Maximum number of partial results that any task, or the driver, receives.
_FAN_IN = 32

# Maximum summary length, enforced by operators whose summaries grow with their input.
MAX_SUMMARY_VALUES = 2_000_000

_PARTIAL_SCHEMA = "slot bigint, partial binary"

Key = str | Sequence[str]
SummariseFn = Callable[[np.ndarray], np.ndarray]
CombineFn = Callable[[np.ndarray, np.ndarray], np.ndarray]


class RowBlocks:
    """A DataFrame's ``columns`` cached as matrices with one row per column; nulls become NaN.

    Rows are hash-partitioned by their unique ``key`` and partial results are combined in a fixed
    order, so sums don't depend on input order or task completion order. The cache keeps its
    lineage, so a lost executor's blocks are recomputed.

    A composite key is partitioned by its first column only. Rows that share that value stay
    adjacent, so their repeated values compress well in the shuffle.
    """

    def __init__(
        self,
        df: DataFrame,
        key: Key,
        columns: Sequence[str],
        partitions: int | None = None,
    ):
        self._width = len(columns)
        self._partitions = partitions or _partition_count(df)
        keys = [key] if isinstance(key, str) else key
        partitioned_df = df.repartition(self._partitions, keys[0]).sortWithinPartitions(
            *keys
        )
        self._blocks = _packed(partitioned_df, columns).persist()

    def reduce(self, summarise: SummariseFn, combine: CombineFn = np.add) -> np.ndarray:
        """Summarise each block as a vector and tree-reduce the vectors in one Spark job."""
        partials_df = self._partials(lambda _, blocks: map(summarise, blocks), combine)
        vectors = self._gathered(partials_df, combine)
        return (
            reduce(combine, vectors)
            if vectors
            else summarise(np.empty((self._width, 0)))
        )

    def _partials(self, summarise_blocks: Callable, combine: CombineFn) -> DataFrame:
        """Combine the vectors from ``summarise_blocks(partition_id, blocks)`` per partition."""
        width = self._width

        def summarise_partition(batches):
            buffers = (value.as_py() for batch in batches for value in batch.column(0))
            blocks = (np.frombuffer(buffer).reshape(width, -1) for buffer in buffers)
            partition_id = TaskContext.get().partitionId()
            if vectors := list(summarise_blocks(partition_id, blocks)):
                partial = reduce(combine, vectors).tobytes()
                yield pa.record_batch({"slot": [partition_id], "partial": [partial]})

        return self._blocks.mapInArrow(summarise_partition, _PARTIAL_SCHEMA)

    def _gathered(self, partials_df: DataFrame, combine: CombineFn) -> list[np.ndarray]:
        """Merge adjacent partial results down to at most ``_FAN_IN``, then collect in order."""

        def combine_group(group_key, table):
            vectors = map(np.frombuffer, table.sort_by("slot")["partial"].to_pylist())
            partial = reduce(combine, vectors).tobytes()
            return pa.table({"slot": [group_key[0].as_py()], "partial": [partial]})

        n_partials = self._partitions
        while n_partials > _FAN_IN:
            grouped = partials_df.selectExpr(
                "*", f"slot DIV {_FAN_IN} AS parent"
            ).groupBy("parent")
            partials_df = grouped.applyInArrow(combine_group, _PARTIAL_SCHEMA)
            n_partials = math.ceil(n_partials / _FAN_IN)
        return [np.frombuffer(partial) for _, partial in sorted(partials_df.collect())]

    def profile(self) -> tuple[np.ndarray, np.ndarray, frozenset[int]]:
        """Return each column's centre and scale, and the indices of columns with non-finite values.

        The centre and scale map a column into [-1, 1]. The centre only needs to be a typical value,
        so it is the median of the block with the most finite values. A single outlier could shift
        the mean so far that all other values would be indistinguishable after centring.
        """

        def summarise(block):
            rows = []
            for column in block:
                valid = np.sort(column[np.isfinite(column)])
                stats = (
                    valid[[len(valid) // 2, 0, -1]]
                    if len(valid)
                    else (0, np.inf, -np.inf)
                )
                rows.append(
                    [
                        len(valid),
                        stats[0],
                        -stats[1],
                        stats[2],
                        len(column) - len(valid),
                    ]
                )
            return np.array(rows, float).T.ravel()

        def combine(left, right):
            left = left.reshape(5, -1)
            right = right.reshape(5, -1)
            merged = np.maximum(left, right)
            merged[1] = np.where(left[0] >= right[0], left[1], right[1])
            return merged.ravel()

        _, centre, neg_minimum, maximum, missing = self.reduce(
            summarise, combine
        ).reshape(5, -1)
        scale = np.maximum(maximum - centre, centre + neg_minimum)
        return (
            centre,
            np.where(scale > 0, scale, 1.0),
            frozenset(np.flatnonzero(missing).tolist()),
        )

    def release(self) -> None:
        """Unpersist the cached blocks."""
        self._blocks.unpersist()


class OrderedBlocks(RowBlocks):
    """Blocks of consecutive rows for cumulative sums. The sort ``order`` must have no ties.

    Range partition bounds are sampled and could change on recomputation, so the blocks are
    checkpointed. The partition count is capped so that collecting one row-sized vector from each
    partition stays within ``MAX_SUMMARY_VALUES``.
    """

    def __init__(
        self,
        df: DataFrame,
        order: Sequence[Column | str],
        columns: Sequence[str],
        partitions: int | None = None,
    ):
        self._width = len(columns)
        max_partitions = MAX_SUMMARY_VALUES // (self._width + 2)
        self._partitions = min(partitions or _partition_count(df), max_partitions)
        sorted_df = df.repartitionByRange(
            self._partitions, *order
        ).sortWithinPartitions(*order)
        self._blocks = checkpoint(_packed(sorted_df, columns)).persist()

    def reduce_after(
        self,
        initial: np.ndarray,
        block_total: SummariseFn,
        merge: CombineFn,
        summarise: Callable[[np.ndarray, np.ndarray], np.ndarray],
        combine: CombineFn,
    ) -> np.ndarray | None:
        """Like ``reduce``, but run a prefix scan first and call ``summarise(prefix, block)``.

        The prefix is ``initial`` merged with the ``block_total`` of every preceding block, a vector
        about as long as a row. Runs two Spark jobs and returns None if there are no rows.
        """
        totals = sorted(
            self._partials(lambda _, blocks: map(block_total, blocks), merge).collect()
        )
        prefixes = accumulate(
            (np.frombuffer(row.partial) for row in totals), merge, initial=initial
        )
        prefix_by_partition = dict(zip((row.slot for row in totals), prefixes))

        def summarise_with_prefix(partition_id, blocks):
            prefix = prefix_by_partition.get(partition_id)
            for block in blocks:
                yield summarise(prefix, block)
                prefix = merge(prefix, block_total(block))

        vectors = self._gathered(
            self._partials(summarise_with_prefix, combine), combine
        )
        return reduce(combine, vectors) if vectors else None


def _packed(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    def pack_batches(batches):
        for batch in batches:
            matrix = np.stack([c.to_numpy(zero_copy_only=False) for c in batch.columns])
            yield pa.record_batch({"block": [matrix.tobytes()]})

    cast_exprs = (f"double({quoted(name)}) AS c{i}" for i, name in enumerate(columns))
    return df.selectExpr(*cast_exprs).mapInArrow(pack_batches, "block binary")


def _partition_count(df: DataFrame) -> int:
    """Choose a partition count that uses every core while avoiding oversized or tiny partitions."""
    n_rows = df.count()
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return max(
        1,
        math.ceil(n_rows / _MAX_PARTITION_ROWS),
        min(n_cores, n_rows // _MIN_PARTITION_ROWS),
    )
