import random
from collections import Counter
from dataclasses import replace

import pyarrow as pa
import pytest

from cohortspark.llm import cuckoo
from cohortspark.llm.cuckoo import CuckooFilters, update_filter
from cohortspark.llm.line_dedup import (
    LineIndex,
    LineDedupRule,
    deduplicate_lines,
    restore_text,
)
from cohortspark.llm.queries import frequent_lines
from cohortspark.llm.statements import FREQUENT_LINES_SQL
from tests.compare import assert_matches_sql, assert_rows
from tests.llm.corpora import (
    ascii_lower,
    documents,
    make_edge_case_rows,
    normalize_rows,
)

RULE = LineDedupRule(min_documents=3, min_length=2)

ROWS = make_edge_case_rows() + [
    (1, "Menu\nfirst\n\né\nPAIR\nÄÄ"),
    (2, "  MENU\t\r\nsecond\n\né\npair\npair\nää"),
    (2, "pair\nmenu"),
    (3, "menu\n\né\nää\nmenu\n"),
    (4, "menu"),
    (5, " menu"),
]


def brute_force_line_dedup(
    indexed_rows, input_rows, rule: LineDedupRule = RULE
) -> list[tuple]:
    def normalize(line: str) -> str:
        return ascii_lower(line.strip(" \t\n\x0b\x0c\r"))

    doc_lines = {
        (i, normalize(line))
        for i, text in normalize_rows(indexed_rows)
        for line in text.split("\n")
    }
    doc_freqs = Counter(key for _, key in doc_lines if len(key) >= rule.min_length)
    return [
        (
            i,
            "\n".join(
                line
                for line in lines
                if doc_freqs[normalize(line)] < rule.min_documents
            ),
            len(lines),
        )
        for i, lines in (
            (i, text.split("\n")) for i, text in normalize_rows(input_rows)
        )
    ]


def assert_deduplicates_lines(spark, index: LineIndex, indexed_rows, **options) -> None:
    actual = index.deduplicate(documents(spark, ROWS), **options)
    assert_rows(
        actual.select("doc_id", "text", "n_lines"),
        brute_force_line_dedup(indexed_rows, ROWS),
    )


def collect_nonempty_filters(index: LineIndex) -> dict[int, bytes]:
    return {shard: slots for shard, slots in index.filters.collect() if any(slots)}


@pytest.fixture(scope="module")
def index(spark):
    return LineIndex.empty(spark, RULE).insert(documents(spark, ROWS))


def test_cuckoo_filter_at_capacity_removes_only_deleted_keys():
    rng = random.Random(6)
    keys = pa.array(
        [rng.randbytes(cuckoo.KEY_BYTES) for _ in range(2 * cuckoo.CAPACITY)]
    )
    inserted = keys[: cuckoo.CAPACITY]
    absent = keys[cuckoo.CAPACITY :]
    no_keys = keys[:0]
    full_filter = update_filter(None, inserted, no_keys)
    assert CuckooFilters(full_filter).might_contain(inserted).all()
    assert CuckooFilters(full_filter).might_contain(absent).mean() < 1e-3

    updated_filter = update_filter(full_filter, no_keys, inserted[:20_000])
    assert CuckooFilters(updated_filter).might_contain(inserted[20_000:]).all()
    assert CuckooFilters(updated_filter).might_contain(inserted[:20_000]).mean() < 1e-3
    assert not any(update_filter(updated_filter, no_keys, inserted[20_000:]))


@pytest.mark.parametrize("max_broadcast_bytes", [1 << 25, 0])
def test_deduplication_matches_brute_force(spark, index, max_broadcast_bytes):
    assert index.n_frequent == 1
    assert_deduplicates_lines(
        spark, index, ROWS, max_broadcast_bytes=max_broadcast_bytes
    )


def test_deduplicated_texts_can_be_restored(spark, index):
    deduplicated_df = index.deduplicate(documents(spark, ROWS))
    assert_rows(deduplicated_df.select("doc_id", restore_text()), normalize_rows(ROWS))


def test_upserts_match_full_rebuild_and_can_be_reverted(spark, index, tmp_path):
    batch = [(6, "pair\nnew"), (3, "ää"), (4, "no more")]
    updated = index.insert(documents(spark, batch)).insert(documents(spark, batch))
    assert_deduplicates_lines(
        spark, updated, [row for row in ROWS if row[0] not in (3, 4)] + batch
    )

    updated.save(str(tmp_path / "index"))
    reverted = LineIndex.load(spark, str(tmp_path / "index"))
    reverted = reverted.delete(documents(spark, [(6, None), (77, None)]))
    reverted = reverted.insert(
        documents(spark, [row for row in ROWS if row[0] in (3, 4)])
    )
    assert collect_nonempty_filters(reverted) == collect_nonempty_filters(index)
    assert_deduplicates_lines(spark, reverted, ROWS)


def test_filter_false_positives_do_not_drop_lines(spark, index):
    assert_deduplicates_lines(
        spark, replace(LineIndex.empty(spark, RULE), filters=index.filters), []
    )


def test_filters_are_resharded_when_over_capacity(spark, monkeypatch):
    monkeypatch.setattr(cuckoo, "CAPACITY", 3)
    rows = [(i, "\n".join(f"line {n}" for n in range(i, i + 30))) for i in range(6)]
    index = LineIndex.empty(spark, RULE).insert(documents(spark, rows))
    assert index.shards > LineIndex.shards
    for limit in (1 << 25, 0):
        actual = index.deduplicate(documents(spark, rows), limit).select(
            "doc_id", "text", "n_lines"
        )
        assert_rows(actual, brute_force_line_dedup(rows, rows))


def test_empty_corpus_returns_no_rows(spark):
    assert deduplicate_lines(documents(spark, [])).collect() == []


def test_query_matches_reference_sql(spark, small_data):
    assert_matches_sql(
        frequent_lines(spark, small_data), FREQUENT_LINES_SQL, small_data
    )
