import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from cohortspark.llm.block_search import TopKBuffer
from cohortspark.llm.lexical_search import Bm25, LexicalIndex
from cohortspark.llm.queries import best_matching_documents
from cohortspark.llm.range_maxima import ImpactLists, SparseTables
from cohortspark.llm.statements import BEST_MATCHING_DOCUMENTS_SQL
from cohortspark.session import create_small_dataframe
from tests.compare import assert_matches_sql, assert_rows
from tests.llm.corpora import (
    ascii_lower,
    documents,
    make_edge_case_rows,
    make_random_text,
    normalize_rows,
)

RNG = random.Random(21)
DUPLICATE_TEXT = make_random_text(RNG, 12)
ROWS = [
    *make_edge_case_rows(),
    *((i, make_random_text(RNG, RNG.randint(1, 80))) for i in range(300)),
    *((i, DUPLICATE_TEXT) for i in range(300, 450)),
    (500, "".join(map(chr, range(300)))),
    (501, "echo " * 70_000),
]
# Synthetic search queries.
ITEMS = [
    *((i, make_random_text(RNG, RNG.randint(1, 30))) for i in range(12)),
    (20, DUPLICATE_TEXT),
    (20, DUPLICATE_TEXT),
    (21, "BA ba, Ba_de"),
    (21, "fi"),
    (22, "ÄB İ echo 0123456789"),
    (23, "unheard"),
    (24, "?!"),
    (25, None),
    (26, make_random_text(RNG, 5000)),
    (None, "go ku"),
]


def make_items_df(spark, items):
    df = create_small_dataframe(spark, items, "item_id long, text string")
    return df.selectExpr("*", "'clash' AS query", "0 AS term", "0 AS weight")


def brute_force_search(rows, items, k: int, k1: int = 12, b: int = 75) -> list[tuple]:
    def count_terms(text):
        return Counter(
            re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text or ""))
        )

    docs = [
        (doc_id, terms)
        for doc_id, text in normalize_rows(rows)
        if (terms := count_terms(text))
    ]
    doc_freqs = Counter(term for _, terms in docs for term in terms)
    total_length = sum(terms.total() for _, terms in docs)
    queries = {}
    results = []
    for item_id, text in set(items):
        queries[item_id] = queries.get(item_id, Counter()) + count_terms(text)
    for item_id, query in queries.items():
        best_scores = {}
        for doc_id, terms in docs:
            length_norm, score = (
                100 - b + b * terms.total() * len(docs) // total_length,
                0,
            )
            for term in query.keys() & terms.keys():
                idf = math.floor(
                    1000 * math.log((2 * len(docs) + 2) / (2 * doc_freqs[term] + 1))
                )
                tf = terms[term]
                score += (
                    query[term] * idf * (10**9 * tf // (1000 * tf + k1 * length_norm))
                )
            best_scores[doc_id] = max(score, best_scores.get(doc_id, 0))
        top_k = sorted(
            (-score, doc_id) for doc_id, score in best_scores.items() if score > 0
        )[:k]
        results += [
            (item_id, rank, doc, -neg_score)
            for rank, (neg_score, doc) in enumerate(top_k, 1)
        ]
    return results


@pytest.mark.parametrize(
    ("segment_bytes", "batch_bytes", "k", "scoring"),
    [
        (1 << 24, 1 << 25, 20, (12, 75)),
        (1500, 4000, 3, (20, 100)),
        (20_000, 1 << 25, 999, (0, 0)),
    ],
)
def test_rankings_match_brute_force(spark, segment_bytes, batch_bytes, k, scoring):
    index = LexicalIndex.build(documents(spark, ROWS), segment_bytes)
    actual = index.search(
        make_items_df(spark, ITEMS), k, Bm25(*scoring), batch_bytes=batch_bytes
    )
    assert_rows(actual, brute_force_search(ROWS, ITEMS, k, *scoring))


@pytest.mark.parametrize(
    ("rows", "items"), [([], ITEMS), ([(1, None), (2, "?")], ITEMS), (ROWS, [])]
)
def test_empty_index_or_query_set_returns_no_rows(spark, rows, items):
    actual = LexicalIndex.build(documents(spark, rows)).search(
        make_items_df(spark, items), 5
    )
    assert (
        actual.columns == ["item_id", "rank", "doc_id", "score"]
        and actual.collect() == []
    )


def test_searches_across_multiple_saved_indexes(spark, tmp_path):
    index_dirs = [str(tmp_path / name) for name in ("old", "new")]
    for index_dir, rows in zip(index_dirs, (ROWS[:100], ROWS[100:])):
        LexicalIndex.build(documents(spark, rows)).save(index_dir)
    actual = LexicalIndex.load(spark, *index_dirs).search(
        make_items_df(spark, ITEMS), 5
    )
    assert_rows(actual, brute_force_search(ROWS, ITEMS, 5))


@pytest.mark.parametrize("segment_bytes", [1 << 24, 1500])
def test_rankings_after_deletes_and_upserts_match_full_rebuild(spark, segment_bytes):
    deleted_ids = [*range(0, 300, 3), *range(300, 440), 500, 500, 12345, None]
    upserts = [
        (1, "unheard echo"),
        (2, None),
        (501, "ba de"),
        (7000, DUPLICATE_TEXT),
        (None, "ba"),
    ]
    index = LexicalIndex.build(documents(spark, ROWS), segment_bytes)
    deletes_df = create_small_dataframe(
        spark, zip(deleted_ids), "doc_id int"
    ).selectExpr("*", "0 AS block")
    updated = index.without(deletes_df).updated(documents(spark, upserts))
    final_rows = [
        row for row in ROWS if row[0] not in {*deleted_ids, *dict(upserts)}
    ] + upserts
    assert_rows(
        updated.search(make_items_df(spark, ITEMS), 20),
        brute_force_search(final_rows, ITEMS, 20),
    )


def test_deletes_none_some_or_all_documents_without_terms(spark):
    docs = documents(spark, [(1, None), (2, "?"), (3, "")]).coalesce(1)
    index = LexicalIndex.build(docs)
    for predicate, expected_ids in (
        ("false", [1, 2, 3]),
        ("doc_id = 2", [1, 3]),
        ("true", []),
    ):
        assert_rows(
            index.without(docs.filter(predicate)).segments.selectExpr("explode(ids)"),
            zip(expected_ids),
        )


def test_sparse_tables_return_maximum_of_every_range():
    lengths = np.array([33, 16, 15, 4, 2, 1, 1])
    values = np.random.default_rng(1).integers(1000, size=lengths.sum())
    ends = lengths.cumsum()
    ranges = [
        (start, stop)
        for offset, end in zip(ends - lengths, ends)
        for start in range(offset, end + 1)
        for stop in range(start, end + 1)
    ]
    actual = SparseTables(values, lengths).highest(*np.array(ranges).T)
    assert actual.tolist() == [
        values[start:stop].max(initial=0) for start, stop in ranges
    ]


def test_score_upper_bounds_prune_most_documents():
    rng, n = np.random.default_rng(2), 50_000
    lengths = np.array([40_000, 9000, 700, 30])
    weights = np.array([200, 1700, 4200, 7400])
    postings = [np.sort(rng.choice(n, length, replace=False)) for length in lengths]
    impacts = [rng.integers(300_000, 900_000, length) for length in lengths]
    scores = np.zeros(n)
    for doc_ids, impact, weight in zip(postings, impacts, weights):
        scores[doc_ids] += weight * impact
    impact_lists = ImpactLists(
        np.arange(n), lengths, np.concatenate(postings), np.concatenate(impacts)
    )
    top_k = TopKBuffer(10)
    assert impact_lists.search(np.arange(4), weights, top_k) < 0.03 * n
    assert top_k.ids.tolist() == np.argsort(-scores)[:10].tolist()


def test_query_matches_reference_sql(spark, small_data):
    actual = best_matching_documents(spark, small_data)
    assert_matches_sql(actual, BEST_MATCHING_DOCUMENTS_SQL, small_data)
