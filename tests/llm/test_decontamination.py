import random
import re

import pytest
from pyspark.sql import functions as F

from cohortspark.llm.decontamination import (
    CHUNK_WORDS,
    find_contamination,
    remove_contaminated,
)
from cohortspark.llm.queries import benchmark_overlap
from cohortspark.llm.statements import BENCHMARK_OVERLAP_SQL
from cohortspark.session import create_small_dataframe
from cohortspark.sources.scratch import Scratch
from tests.compare import assert_matches_sql, assert_rows, get_physical_plan
from tests.llm.corpora import (
    NON_NATIVE_PLAN_PATTERN,
    ascii_lower,
    documents,
    make_edge_case_rows,
    make_random_text,
    normalize_rows,
)
from tests.metrics import measured

# Synthetic benchmark items.
QUESTION = make_random_text(random.Random(11), 30).split()
ITEMS = [
    (1, " ".join(QUESTION)),
    (1, " ".join(QUESTION)),
    (10, " ".join(QUESTION[5:20])),
    (2, "Short item!"),
    (3, "Émigré"),
    (4, "echo " * 12),
    (5, None),
    (6, "?!"),
    (None, "an item without any id"),
]
ROWS = make_edge_case_rows() + [
    (1, " ".join(QUESTION[:9])),
    (2, " ".join(QUESTION[:10])),
    (3, "Before -- " + ",\n".join(QUESTION[3:25]) + " after"),
    (4, " ".join(QUESTION[:9] + ["other"] + QUESTION[10:19])),
    (5, " ".join(reversed(QUESTION))),
    (6, "SHORT_item émigré short"),
    (6, "Émigré, an item without any ID"),
    (7, "echo " * 300),
    (8, "x".join(map(chr, range(300)))),
    (None, " ".join(QUESTION)),
]


def make_benchmark_df(spark, items):
    return create_small_dataframe(spark, items, "item_id long, text string").selectExpr(
        "*", "1 AS window"
    )


def brute_force_contamination(rows, items, containment: float = 1.0) -> list[tuple]:
    def tokenize(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text or ""))

    def is_match(window, span) -> bool:
        shingle_hits = [
            window[i : i + 3] == span[i : i + 3] for i in range(max(len(window) - 2, 1))
        ]
        return sum(shingle_hits) >= containment * len(shingle_hits)

    windows = [
        (item_id, tokenize(text)[i : i + 10])
        for item_id, text in items
        for i in range(max(len(tokenize(text)) - 9, bool(tokenize(text))))
    ]
    results = []
    for doc_id, text in normalize_rows(rows):
        words = tokenize(text)
        hits = set()
        item_ids = set()
        for item_id, window in windows:
            for start in range(len(words) - len(window) + 1):
                if is_match(window, words[start : start + len(window)]):
                    hits.update(range(start, start + len(window)))
                    item_ids.add(item_id)
        results.append(
            (doc_id, len(words), len(hits), sorted(hits), sorted(item_ids - {None}))
        )
    return results


@pytest.mark.parametrize(
    ("containment", "limit"), [(1.0, 1 << 26), (1.0, 0), (0.5, 1 << 26)]
)
def test_contamination_matches_brute_force(spark, containment, limit):
    actual = find_contamination(
        documents(spark, ROWS),
        make_benchmark_df(spark, ITEMS),
        10,
        containment,
        max_broadcast_bytes=limit,
    )
    assert_rows(actual, brute_force_contamination(ROWS, ITEMS, containment))


@pytest.mark.parametrize(("rows", "items"), [([], ITEMS), (ROWS, [])])
def test_handles_empty_corpus_or_benchmark(spark, rows, items):
    actual = find_contamination(documents(spark, rows), make_benchmark_df(spark, items))
    assert_rows(actual, brute_force_contamination(rows, items))


@pytest.mark.parametrize(("containment", "limit"), [(1.0, 1 << 26), (0.5, 0)])
def test_keeps_exactly_the_uncontaminated_rows(spark, containment, limit):
    rows = [*ROWS, (2, "clean beside a copy"), (2, None)]
    docs = documents(spark, rows)
    clean_df = remove_contaminated(
        docs,
        make_benchmark_df(spark, ITEMS),
        10,
        containment,
        max_broadcast_bytes=limit,
    )
    valid_rows = [row for row in rows if row[0] is not None]
    hit_counts = [
        n_hit for _, _, n_hit, *_ in brute_force_contamination(rows, ITEMS, containment)
    ]
    assert_rows(
        clean_df.select("doc_id", "text"),
        [row for row, n in zip(valid_rows, hit_counts) if not n],
    )
    assert clean_df.dtypes == docs.dtypes
    plan = get_physical_plan(clean_df)
    assert "regexp_extract_all" not in plan and not NON_NATIVE_PLAN_PATTERN.search(plan)


def test_finds_matches_across_corpus_and_benchmark_chunk_boundaries(spark):
    words = [f"w{i}" for i in range(2 * CHUNK_WORDS + 3)]
    starts = [
        *range(CHUNK_WORDS - 11, CHUNK_WORDS + 2),
        len(words) - 10,
        len(words) - 3,
    ]
    rows = [(i, "x " * i + " ".join(words[i : i + 10])) for i in starts]
    items = [(1, " ".join(words)), (2, f"x w{CHUNK_WORDS}")]
    actual = find_contamination(documents(spark, rows), make_benchmark_df(spark, items))
    assert_rows(actual, brute_force_contamination(rows, items))


def test_handles_document_with_millions_of_matches(spark):
    docs = documents(spark, [(1, "0 " * 2_000_000 + "end"), (2, "0 " * 9)])
    items = make_benchmark_df(spark, [(7, "0 " * 12), (8, "0 " * 5000)])
    actual = find_contamination(docs, items).drop("hit_words")
    assert_rows(actual, [(1, 2_000_001, 2_000_000, [7, 8]), (2, 9, 0, [])])


def make_numbered_texts(spark, id_col: str, count: int, n_words: int, salt: int):
    """Generate texts that share words only where their ids and salted word positions are equal."""
    words = F.expr(
        f"transform(sequence(1, {n_words}), i -> hex(xxhash64(id, i + {salt})))"
    )
    return spark.range(count).select(
        F.col("id").alias(id_col), F.array_join(words, " ").alias("text")
    )


def test_large_benchmark_shuffles_only_its_shingles_and_candidates(spark):
    docs = make_numbered_texts(spark, "doc_id", 2000, 1000, salt=0)
    items = make_numbered_texts(spark, "item_id", 4000, 70, salt=5000)
    items = items.union(make_numbered_texts(spark, "item_id", 5, 70, salt=100))
    with measured(spark) as metrics:
        actual = find_contamination(docs, items).where("n_hit > 0").collect()
    assert sorted((row.doc_id, row.n_hit) for row in actual) == [
        (doc_id, 70) for doc_id in range(5)
    ]
    assert metrics["shuffleWriteRecords"] < 1.1 * 4000 * 70


def test_short_items_need_no_extra_corpus_scan(spark):
    docs = spark.range(20_000).selectExpr(
        "id AS doc_id", "IF(id = 5, 'Émigré', 'a b c') AS text"
    )
    with measured(spark) as metrics:
        assert (
            sum(
                find_contamination(docs, make_benchmark_df(spark, ITEMS))
                .toPandas()
                .n_hit
            )
            == 1
        )
    assert metrics["inputRecords"] // 20_000 == 3


def test_query_matches_reference_sql_without_python_udfs(
    spark, small_data, monkeypatch
):
    plans = []
    original_materialise = Scratch.materialise

    def record_plan_and_materialise(scratch, df):
        plans.append(get_physical_plan(df))
        return original_materialise(scratch, df)

    monkeypatch.setattr(Scratch, "materialise", record_plan_and_materialise)
    actual = benchmark_overlap(spark, small_data)
    assert plans and not NON_NATIVE_PLAN_PATTERN.search(
        "".join([*plans, get_physical_plan(actual)])
    )
    assert_matches_sql(actual, BENCHMARK_OVERLAP_SQL, small_data)
