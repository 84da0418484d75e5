"""Exact top-k inner product search, using branch-and-bound over dimension-major vectors.

Candidates are partitioned into blocks once, and queries are sent to the blocks in batches. Within a
block, scores accumulate a few dimensions at a time. By Cauchy-Schwarz, the remaining dimensions add
at most the product of the two remaining norms, so a candidate is pruned when this upper bound falls
below the k-th best known score.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from cohortspark.llm.arrays import (
    slice_by_size,
    list_array,
    lengths_to_segment_ids,
    ranges,
    to_contiguous_array,
)
from cohortspark.llm.block_search import BATCH_BYTES, TopKBuffer, search_blocks
from cohortspark.sources.scratch import Scratch

DIMENSIONS_PER_STEP = 16

# Target number of vector components per candidate block.
BLOCK_COMPONENTS = 1 << 21

# Bounds are widened by this fraction of the product of the norms to allow for rounding error.
_ROUNDING_TOLERANCE = 1e-9
_INT64_INFO = np.iinfo(np.int64)


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    *,
    skip_own_id: bool = True,
    block_components: int = BLOCK_COMPONENTS,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Return the top ``k`` inner products per query: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. Ties go to the lower
    ``vec_id``. If both hold integers, scores are exact longs, clamped to the int64 range;
    otherwise they are doubles. Shorter vectors are padded with zeros.

    Rows with a null id or vector, or a null or non-finite component, are dropped. Rows that share
    an id are treated as one item, scored by its best vector. A query without candidates produces
    no rows.
    """
    if k < 1:
        raise ValueError("k must be positive.")
    element_types = [
        df.schema["embedding"].dataType.elementType for df in (queries, candidates)
    ]
    numeric_type = (
        "long"
        if all(isinstance(dtype, IntegralType) for dtype in element_types)
        else "double"
    )
    queries, candidates = _select_valid_vectors(
        queries, numeric_type
    ), _select_valid_vectors(candidates, numeric_type)
    queries = queries.selectExpr(
        "id AS query", "vector", "8L * size(vector) + 32 AS bytes"
    )
    with Scratch(queries.sparkSession) as scratch:
        blocks_df = scratch.materialise(
            _group_into_blocks(candidates, block_components)
        )
        search = partial(_search_block, skip_own_id)
        results_df = search_blocks(
            queries, blocks_df, search, k, numeric_type, batch_bytes
        )
    return results_df.toDF("query_id", "rank", "vec_id", "score")


def _select_valid_vectors(vectors: DataFrame, numeric_type: str) -> DataFrame:
    is_finite = F.forall("embedding", lambda x: F.abs(x.cast("double")) < math.inf)
    return vectors.filter(F.isnotnull("vec_id") & is_finite).select(
        F.col("vec_id").cast("long").alias("id"),
        F.col("embedding").cast(f"array<{numeric_type}>").alias("vector"),
    )


def _group_into_blocks(vectors: DataFrame, block_components: int) -> DataFrame:
    """Pack vectors into ``block``, ``ids``, ``vectors`` rows, with enough blocks for every core."""

    def pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in slice_by_size(
                batch["vector"].value_lengths().to_numpy() + 1, block_components
            ):
                list_columns = [
                    list_array(column, [0, len(column)])
                    for column in batch[chunk].columns
                ]
                block_id = pa.array([TaskContext.get().partitionId()])
                yield pa.record_batch(
                    [block_id, *list_columns], ["block", "ids", "vectors"]
                )

    n_components = vectors.select(F.sum(F.size("vector") + 1)).first()[0] or 0
    n_cores = vectors.sparkSession.sparkContext.defaultParallelism
    partitioned_df = vectors.repartition(
        max(math.ceil(n_components / block_components), n_cores)
    )
    vector_type = dict(vectors.dtypes)["vector"]
    return partitioned_df.mapInArrow(
        pack_blocks, f"block long, ids array<long>, vectors array<{vector_type}>"
    )


def _search_block(
    skip_own_id: bool,
    asked: pa.Table,
    stored: dict[str, pa.Scalar],
    leaders: list[TopKBuffer],
) -> None:
    queries, candidates = to_contiguous_array(asked["vector"]), stored["vectors"].values
    max_lengths = [
        vectors.value_lengths().to_numpy().max(initial=0)
        for vectors in (queries, candidates)
    ]
    queries, columns = (
        _to_dimension_major(vectors, min(max_lengths))
        for vectors in (queries, candidates)
    )
    block = ColumnBlock(stored["ids"].values.to_numpy(), columns)
    for query_id, query, buffer in zip(asked["query"].to_pylist(), queries.T, leaders):
        buffer.offer(
            *block.survivors(
                query, buffer.k, query_id if skip_own_id else None, buffer.floor
            )
        )


def _to_dimension_major(vectors: pa.Array, n_dims: int) -> np.ndarray:
    """Return a matrix with one row per dimension, zero-padded or truncated to ``n_dims`` rows.

    Truncation is safe because dimensions missing from the other operand add nothing to any score.
    """
    lengths = vectors.value_lengths().to_numpy()
    values = vectors.flatten().to_numpy()
    columns = np.zeros((n_dims, len(vectors)), values.dtype)
    dim_indices = ranges(0, lengths)
    in_range = dim_indices < n_dims
    columns[dim_indices[in_range], lengths_to_segment_ids(lengths)[in_range]] = values[
        in_range
    ]
    return columns


def _remaining_norms(columns: np.ndarray) -> np.ndarray:
    """Return the norm of the unprocessed dimensions at the start of each step."""
    squares = np.vstack([columns.astype(float) ** 2, np.zeros(columns.shape[1])])
    return np.sqrt(squares[::-1].cumsum(axis=0)[::-1][::DIMENSIONS_PER_STEP])


class ColumnBlock:
    """Candidate vectors in dimension-major layout: one row of ``columns`` per dimension."""

    def __init__(self, ids: np.ndarray, columns: np.ndarray):
        self._ids, self._columns = ids, columns
        self._remaining = _remaining_norms(columns)
        self._largest_norm = self._remaining[0].max(initial=0)

    def survivors(
        self,
        query: np.ndarray,
        k: int,
        skip: int | None = None,
        floor: float = -math.inf,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and scores of the candidates left after pruning, excluding id ``skip``.

        ``floor`` is a known lower bound on the k-th best score.
        """
        query_norms = _remaining_norms(query[:, None])[:, 0]
        score_bound = query_norms[0] * self._largest_norm
        may_overflow = query.dtype.kind == "i" and score_bound > _INT64_INFO.max / 2
        if may_overflow:
            query = query.astype(object)
        active = np.flatnonzero(self._ids != skip)
        scores = np.zeros(len(active), query.dtype)
        for step, dim_start in enumerate(
            range(0, len(query), DIMENSIONS_PER_STEP), start=1
        ):
            dim_end = dim_start + DIMENSIONS_PER_STEP
            scores += self._products(query, slice(dim_start, dim_end), active)
            if may_overflow:
                continue
            if len(active) > k:
                floor = max(floor, self._floor(query, dim_end, active, scores, k))
            remaining_bound = (
                query_norms[step] * self._remaining[step, active]
                if dim_end < len(query)
                else 0
            )
            unpruned = np.flatnonzero(
                ~(scores + remaining_bound < floor - _ROUNDING_TOLERANCE * score_bound)
            )
            active = active[unpruned]
            scores = scores[unpruned]
        if may_overflow:
            scores = scores.clip(_INT64_INFO.min, _INT64_INFO.max).astype(np.int64)
        return self._ids[active], scores

    def _floor(
        self, query, next_dim: int, active: np.ndarray, scores: np.ndarray, k: int
    ) -> float:
        """Return a lower bound on the k-th best score by fully scoring the current top ``k``.

        Returns negative infinity unless those candidates have ``k`` distinct ids.
        """
        top_indices = np.argpartition(scores, -k)[-k:]
        if len(set(self._ids[active[top_indices]].tolist())) < k:
            return -np.inf
        return (
            scores[top_indices]
            + self._products(query, slice(next_dim, None), active[top_indices])
        ).min()

    def _products(
        self, query: np.ndarray, dimensions: slice, indices: np.ndarray
    ) -> np.ndarray:
        submatrix = self._columns[dimensions].take(indices, axis=1)
        return np.einsum("d,dn->n", query[dimensions], submatrix)
