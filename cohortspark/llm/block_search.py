"""Top-k search over stored blocks, without shuffling the blocks.

Queries are broadcast in size-limited batches, so shuffle volume does not grow with queries times
items. Each batch first searches a sample of the blocks. A query's k-th best score in the sample
becomes its pruning threshold for the remaining blocks, and each task raises it as it scans them.
"""

import math
from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortspark.llm.arrays import lengths_to_segment_ids, to_contiguous_array
from cohortspark.operators.measures import total
from cohortspark.operators.ordered import with_running_aggregates
from cohortspark.session import create_small_dataframe
from cohortspark.sources.scratch import Scratch, materialise

# Target size of a query batch, exceeded by at most one query.
BATCH_BYTES = 32 << 20

_BLOCKS_PER_SAMPLE = 8


class TopKBuffer:
    """Running top ``k`` distinct ids for one query. Scores below ``floor`` are discarded."""

    def __init__(self, k: int, floor: float | None = None):
        self.k = k
        self.floor = -math.inf if floor is None else floor
        self.ids = self.scores = np.empty(0, np.int64)

    def offer(self, ids: np.ndarray, scores: np.ndarray) -> None:
        """Add candidates, keeping the highest score per id and breaking ties by smaller id."""
        is_candidate = ~(scores < self.floor)
        if not is_candidate.any():
            return
        ids = np.append(self.ids, ids[is_candidate])
        scores = np.append(self.scores, scores[is_candidate])
        order = np.lexsort((~ids, scores))[::-1]
        _, first_indices = np.unique(ids[order], return_index=True)
        top_indices = order[np.sort(first_indices)[: self.k]]
        self.ids, self.scores = ids[top_indices], scores[top_indices]
        if len(top_indices) == self.k:
            self.floor = self.scores[-1].item()


# Scores one block (a dict of column values) for a query batch and updates each query's buffer.
SearchFn = Callable[[pa.Table, dict[str, pa.Scalar], list[TopKBuffer]], None]


def search_blocks(
    queries_df: DataFrame,
    blocks_df: DataFrame,
    search_fn: SearchFn,
    k: int,
    score_type: str,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Return the top ``k`` items per query as ``query``, 1-based ``rank``, ``id`` and ``score``.

    ``queries_df`` holds the query id in ``query`` and the row size in ``bytes``. Rows with the same
    id are ranked together. ``blocks_df`` is a stored table with one row per block and the block
    number in ``block``.
    """
    spark = queries_df.sparkSession
    schema = f"query {dict(queries_df.dtypes)['query']}, id long, score {score_type}"

    def search_subset(
        subset_df: DataFrame, query_batch: pa.Table, thresholds: pa.Array
    ) -> DataFrame:
        broadcast = spark.sparkContext.broadcast((query_batch, thresholds))
        try:
            candidates_df = subset_df.mapInArrow(
                lambda batches: _search_partition(
                    search_fn, k, *broadcast.value, batches
                ),
                schema,
            )
            return materialise(_rank_top_k(candidates_df, k))
        finally:
            broadcast.destroy()

    is_sampled = F.pmod("block", F.lit(_BLOCKS_PER_SAMPLE)) == 0
    results = [_rank_top_k(create_small_dataframe(spark, [], schema), k)]
    for query_batch in _iter_query_batches(queries_df, batch_bytes):
        sample_hits_df = search_subset(
            blocks_df.filter(is_sampled), query_batch, pa.nulls(len(query_batch))
        )
        kth_hits = sample_hits_df.filter(F.col("rank") == k).toArrow()
        thresholds = kth_hits["score"].take(
            pc.index_in(query_batch["query"], to_contiguous_array(kth_hits["query"]))
        )
        results += [
            sample_hits_df,
            search_subset(blocks_df.filter(~is_sampled), query_batch, thresholds),
        ]
    return _rank_top_k(reduce(DataFrame.union, results), k)


def _iter_query_batches(queries_df: DataFrame, batch_bytes: int) -> Iterator[pa.Table]:
    cumulative_df = with_running_aggregates(
        queries_df, "query", up_to={"end": total("bytes")}
    )
    batch_column = F.expr(f"(end - bytes) DIV {batch_bytes:d}").alias("batch")
    with Scratch(queries_df.sparkSession) as scratch:
        batched_df = scratch.materialise(
            cumulative_df.select(batch_column, *queries_df.columns)
        )
        for (batch_id,) in batched_df.select("batch").distinct().collect():
            yield batched_df.filter(F.col("batch") == batch_id).toArrow()


def _search_partition(
    search_fn: SearchFn,
    k: int,
    query_batch: pa.Table,
    thresholds: pa.Array,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    buffers = [TopKBuffer(k, threshold) for threshold in thresholds.to_pylist()]
    for batch in batches:
        for row in range(len(batch)):
            search_fn(
                query_batch,
                {name: batch[name][row] for name in batch.column_names},
                buffers,
            )
    counts = [len(buffer.ids) for buffer in buffers]
    if any(counts):
        yield pa.record_batch(
            {
                "query": to_contiguous_array(
                    query_batch["query"].take(lengths_to_segment_ids(counts))
                ),
                "id": np.concatenate([buffer.ids for buffer in buffers]),
                "score": np.concatenate([buffer.scores for buffer in buffers]),
            }
        )


def _rank_top_k(candidates_df: DataFrame, k: int) -> DataFrame:
    scores_df = candidates_df.groupBy("query", "id").agg(F.max("score").alias("score"))
    rank = F.row_number().over(
        Window.partitionBy("query").orderBy(F.desc("score"), "id")
    )
    return scores_df.select("query", rank.alias("rank"), "id", "score").filter(
        F.col("rank") <= k
    )
