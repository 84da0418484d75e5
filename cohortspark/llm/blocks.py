"""Corpus-wide lookups for blocks of documents, without shuffling one row per key occurrence.

Documents are hash-partitioned into blocks by id. Each block sends its distinct keys to the shards
that own them, as one request row of arrays per shard. Shards respond with arrays in the same order,
so responses can omit the keys. Block content and order are deterministic, so a block can recompute
its requests in a later job or after an executor failure.

A shard receives each key at most once per block, regardless of how often it occurs.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from cohortspark.llm.arrays import (
    list_array,
    lengths_to_offsets,
    run_offsets,
    to_contiguous_array,
)

# Bytes of text per block. A task needs about thirty times as much memory.
BLOCK_BYTES = 8 << 20

_MIN_BLOCK_BYTES = 256 << 10
_MAX_TASKS = 200_000


def choose_block_count(spark: SparkSession, text_bytes: int, block_bytes: int) -> int:
    """Choose a block count that limits block size and uses all cores, but avoids tiny blocks."""
    parallelism = min(
        spark.sparkContext.defaultParallelism, text_bytes // _MIN_BLOCK_BYTES
    )
    return max(1, math.ceil(text_bytes / block_bytes), parallelism)


def total_text_bytes() -> Column:
    """Sum document sizes in bytes, adding a fixed overhead per document, even if it is empty."""
    return F.coalesce(F.sum(F.octet_length("text").cast("long") + 16), F.lit(0))


def assign_block(num_blocks: Column | int) -> Column:
    """Assign each document to a block by hashing its id."""
    return F.pmod(F.xxhash64("doc_id"), F.lit(num_blocks))


def by_number(rows: DataFrame, column: str, count: int) -> GroupedData:
    """Group by block or shard id, distributing the ``count`` groups evenly across partitions."""
    keyed_df = rows.withColumn(column, F.col(column).cast("int"))
    return keyed_df.repartitionById(min(count, _MAX_TASKS), column).groupBy(column)


def sort_block_rows(documents: pa.Table) -> pa.Table:
    """Sort a block's rows deterministically so that every pass sees the same order."""
    return documents.sort_by([("doc_id", "ascending"), ("text", "ascending")])


def questions(
    block: int, shards: np.ndarray, **columns: pa.Array | np.ndarray
) -> pa.Table:
    """Build one request row per target shard: ``block``, ``shard`` and an item array per column."""
    order = _argsort_by_shard(shards)
    offsets = run_offsets(shards[order])
    shard_ids = shards[order[offsets[:-1]]].astype(np.int32)
    arrays = {
        name: list_array(values.take(order), offsets)
        for name, values in columns.items()
    }
    return pa.table(
        {
            "block": np.full(len(shard_ids), block, np.int32),
            "shard": shard_ids,
            **arrays,
        }
    )


def items(rows: pa.Table, column: str) -> pa.Array:
    """Flatten an array column into a single array of its elements."""
    return to_contiguous_array(rows[column]).flatten()


def count_request_items(requests: pa.Table) -> np.ndarray:
    """Count the items in each request row."""
    return to_contiguous_array(requests.columns[-1]).value_lengths().to_numpy()


def build_responses(requests: pa.Table, **columns: np.ndarray) -> pa.Table:
    """Build one response row per request row, from values in the order returned by ``items``."""
    offsets = lengths_to_offsets(count_request_items(requests))
    arrays = {name: list_array(values, offsets) for name, values in columns.items()}
    return pa.table({"block": requests["block"], "shard": requests["shard"], **arrays})


def gather_responses(
    responses: pa.Table, shards: np.ndarray, column: str
) -> np.ndarray:
    """Return a block's response values in the original order of its requested items."""
    values = items(responses.sort_by("shard"), column).to_numpy()
    if len(values) != len(shards):
        raise RuntimeError("The documents changed between two passes over them.")
    ordered = np.empty_like(values)
    ordered[_argsort_by_shard(shards)] = values
    return ordered


def sum_by_index(indices: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Sum the counts for each index."""
    return np.bincount(indices, counts).astype(np.int64)


def _argsort_by_shard(shards: np.ndarray) -> np.ndarray:
    # Downcast first, because NumPy uses radix sort for narrow integer types.
    return np.argsort(
        shards.astype(np.min_scalar_type(shards.max(initial=0))), kind="stable"
    )
