import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortspark.llm.block_search import TopKBuffer
from cohortspark.llm.queries import nearest_embeddings
from cohortspark.llm.statements import NEAREST_EMBEDDINGS_SQL
from cohortspark.llm.top_k import ColumnBlock, top_k
from cohortspark.session import create_small_dataframe
from tests.compare import assert_matches_sql, assert_rows, get_physical_plan
from tests.metrics import measured


def make_vectors_df(spark, rows, element_type: str):
    df = create_small_dataframe(
        spark, rows, f"vec_id long, embedding array<{element_type}>"
    )
    return df.withColumns({"id": F.lit("clash"), "score": F.lit(0)}).repartition(3)


def brute_force_top_k(queries, candidates, k: int) -> list[tuple]:
    def filter_valid_vectors(rows):
        non_null_rows = [
            (i, v) for i, v in rows if i is not None and v is not None and None not in v
        ]
        return [(i, v) for i, v in non_null_rows if all(map(math.isfinite, v))]

    scores = {}
    for query_id, query in filter_valid_vectors(queries):
        for vec_id, vector in filter_valid_vectors(candidates):
            score = max(
                min(sum(a * b for a, b in zip(query, vector)), 2**63 - 1), -(2**63)
            )
            if vec_id != query_id:
                query_scores = scores.setdefault(query_id, {})
                query_scores[vec_id] = max(score, query_scores.get(vec_id, score))
    return [
        (query_id, rank, *hit)
        for query_id, query_scores in scores.items()
        for rank, hit in enumerate(
            sorted(query_scores.items(), key=lambda x: (-x[1], x[0]))[:k], 1
        )
    ]


@pytest.mark.parametrize(
    ("block_components", "batch_bytes"), [(1 << 21, 1 << 25), (500, 4000)]
)
def test_integer_search_matches_brute_force_with_ties_and_edge_cases(
    spark, block_components, batch_bytes
):
    rng = random.Random(3)
    rows = [(i, [rng.randint(-2, 2) for _ in range(40)]) for i in range(150)]
    rows += (
        [(200 + i, rows[0][1]) for i in range(60)] + [rows[1]] * 6 + [(2, rows[1][1])]
    )
    edge_cases = [
        (300, None),
        (301, [1, None]),
        (302, []),
        (303, [5]),
        (None, [9] * 40),
        (304, [0] * 40),
    ]
    large_values = [
        (305, [2**30 + 1] * 3),
        (306, [2**30 + 2] * 3),
        (307, [0] * 39 + [2**62]),
    ]
    queries, rows = (
        rows[:20] + edge_cases + large_values + [rows[1]],
        rows + edge_cases + large_values,
    )
    actual_df = top_k(
        make_vectors_df(spark, queries, "long"),
        make_vectors_df(spark, rows, "long"),
        5,
        block_components=block_components,
        batch_bytes=batch_bytes,
    )
    assert_rows(actual_df, brute_force_top_k(queries, rows, 5))


def test_float_search_skips_non_finite_vectors(spark):
    rng = random.Random(4)
    rows = [(i, [rng.gauss(0, 1) for _ in range(32)]) for i in range(80)]
    rows += [(90, [math.nan] * 32), (91, [math.inf] * 32), (92, [-math.inf] * 32)]
    vectors_df = make_vectors_df(spark, rows, "double")
    assert_rows(top_k(vectors_df, vectors_df, 3), brute_force_top_k(rows, rows, 3))


@pytest.mark.parametrize("count", [0, 1, 3])
def test_handles_fewer_than_k_candidates(spark, count):
    rows = [(i, [i, 1]) for i in range(count)]
    vectors_df = make_vectors_df(spark, rows, "int")
    assert_rows(top_k(vectors_df, vectors_df, 5), brute_force_top_k(rows, rows, 5))


def test_bounds_prune_most_products_when_leading_dimensions_dominate():
    class CountingColumnBlock(ColumnBlock):
        products = 0

        def _products(self, query, dimensions, candidate_indices):
            self.products += len(query[dimensions]) * len(candidate_indices)
            return super()._products(query, dimensions, candidate_indices)

    columns = (
        np.random.default_rng(5).normal(size=(128, 5000))
        * 0.85 ** np.arange(128)[:, None]
    )
    block = CountingColumnBlock(np.arange(5000), columns)
    top_k_buffer = TopKBuffer(5)
    top_k_buffer.offer(*block.survivors(columns[:, 0], 5))
    assert (
        top_k_buffer.ids.tolist() == np.argsort(-columns[:, 0] @ columns)[:5].tolist()
    )
    assert block.products < 0.15 * columns.size


def test_score_threshold_from_other_blocks_can_prune_entire_block():
    columns = np.random.default_rng(6).normal(size=(64, 500))
    ids, _ = ColumnBlock(np.arange(500), columns).survivors(
        columns[:, 0], 5, skip=0, floor=50
    )
    assert len(ids) == 0


def test_candidates_are_shuffled_once_across_query_batches(spark):
    vector = F.array(*(F.hash("id", F.lit(dimension)) % 99 for dimension in range(4)))
    candidates = spark.range(50_000).select(
        F.col("id").alias("vec_id"), vector.alias("embedding")
    )
    with measured(spark) as metrics:
        assert (
            top_k(candidates.filter("vec_id < 4"), candidates, 2, batch_bytes=1).count()
            == 8
        )
    assert 50_000 <= metrics["shuffleWriteRecords"] < 51_000


def test_query_matches_reference_sql_and_avoids_joins(spark, tiny_data):
    actual_df = nearest_embeddings(spark, tiny_data)
    assert "Join" not in get_physical_plan(
        actual_df
    ) and "Cartesian" not in get_physical_plan(actual_df)
    assert_matches_sql(actual_df, NEAREST_EMBEDDINGS_SQL, tiny_data)
