import hashlib
import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cohortspark.llm.corpus import read_table
from cohortspark.llm.queries import repeated_substrings
from cohortspark.llm.substring_dedup import remove_repeated_substrings
from cohortspark.llm.suffix_sort import deep_shallow_sort
from tests.compare import assert_rows
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    make_random_text,
    normalize_rows,
)

BYTE_FRAGMENTS = [b"a", b"b", b"\xff", b"\0", b"a" * 17, b"ab" * 9]


def brute_force_substring_dedup(rows, length: int) -> list[tuple]:
    rows, first_doc_by_substring = (
        sorted((doc_id, text.encode()) for doc_id, text in normalize_rows(rows)),
        {},
    )
    results = []
    for doc_id, text in rows:
        removal_mask = bytearray(len(text))
        for i in range(len(text) - length + 1):
            if first_doc_by_substring.setdefault(text[i : i + length], doc_id) < doc_id:
                removal_mask[i : i + length] = b"\1" * length
        spans = [match.span() for match in re.finditer(b"\1+", removal_mask)]
        deduplicated = bytes(
            byte for byte, is_removed in zip(text, removal_mask) if not is_removed
        )
        results.append((doc_id, len(text), sum(removal_mask), spans, deduplicated))
    return sorted(results)


def run_substring_dedup(spark, rows, length: int, **kwargs) -> list[tuple]:
    results = remove_repeated_substrings(
        documents(spark, rows), length, **kwargs
    ).collect()
    return sorted(
        (*row[:3], list(map(tuple, row.spans)), bytes(row.kept)) for row in results
    )


@settings(max_examples=150, deadline=None)
@given(
    pieces=st.lists(st.sampled_from(BYTE_FRAGMENTS), max_size=40),
    depth=st.integers(1, 60),
    cut=st.floats(0, 1),
)
def test_deep_shallow_sort_orders_suffixes_and_flags_repeats(pieces, depth, cut):
    text = b"".join(pieces)
    count = max(len(text) - depth + 1, 0)
    split_index = int(cut * count)
    order, repeats = deep_shallow_sort(
        np.frombuffer(text, np.uint8),
        np.arange(count),
        np.array([split_index, count - split_index]),
        depth,
    )
    keys = [(i >= split_index, text[i : i + depth]) for i in order]
    assert sorted(order) == list(range(count))
    assert keys == sorted(keys)
    assert repeats.tolist() == [i > 0 and keys[i] == keys[i - 1] for i in range(count)]


@pytest.mark.parametrize(
    ("length", "tuning"),
    [
        (50, {}),
        (50, {"block_bytes": 20_000, "crowded_stretches": 3}),
        (7, {"block_bytes": 50_000}),
    ],
)
def test_substring_dedup_matches_brute_force(spark, length, tuning):
    rng = random.Random(1)
    passage = make_random_text(rng, 100)
    rows = make_edge_case_rows() + [(50, "a" * 50), (51, "ab" * 200), (52, "ba" * 300)]
    for doc_id in range(40):
        start = rng.randrange(200)
        excerpt = passage[start : start + rng.choice([40, 45, 50, 60, 200])]
        rows.append(
            (
                doc_id,
                f"{make_random_text(rng, 10)}{excerpt}{make_random_text(rng, doc_id % 3)}{excerpt}",
            )
        )
    assert run_substring_dedup(
        spark, rows, length, **tuning
    ) == brute_force_substring_dedup(rows, length)


def test_match_requires_min_length_within_single_earlier_document(spark):
    text = "".join(map(chr, range(33, 127)))
    rows = [
        (1, text[:30]),
        (2, text[30:79]),
        (3, text[:80]),
        (4, text[30:]),
        (5, text[31:81]),
    ]
    assert [row[2] for row in run_substring_dedup(spark, rows, 50)] == [0, 0, 0, 50, 50]


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_handles_corpus_without_text(spark, rows):
    assert run_substring_dedup(spark, rows, 50) == [
        (doc_id, 0, 0, [], b"") for doc_id, _ in rows
    ]


def test_query_returns_digests_of_deduplicated_text(spark, tiny_data):
    rows = read_table(spark, tiny_data, "documents").select("doc_id", "text").collect()
    expected = [
        (*counts, len(spans), hashlib.sha256(deduplicated).hexdigest())
        for *counts, spans, deduplicated in brute_force_substring_dedup(rows, 50)
    ]
    assert_rows(repeated_substrings(spark, tiny_data), expected)
