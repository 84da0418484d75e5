import itertools
import random

import numpy as np
import pytest
import xxhash

from cohortspark.llm.components import find_connected_components
from cohortspark.llm.corpus import read_table
from cohortspark.llm.pigeonring import find_close_pairs, find_spanning_edges
from cohortspark.llm.queries import near_duplicates
from cohortspark.llm.simhash import group_near_duplicates
from cohortspark.session import create_small_dataframe
from tests.compare import assert_rows
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    make_random_text,
    split_words,
    normalize_rows,
)


def to_signed_int64(value: int) -> int:
    return value - (value >> 63 << 64)


def reference_simhash(text: str) -> int:
    words = split_words(text)
    shingles = [
        " ".join(words[i : i + 4]) for i in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        (2 * sum(h >> bit & 1 for h in hashes) > len(hashes)) << bit
        for bit in range(64)
    )


def find_pairs_within_distance(
    fingerprints: dict[int, int], distance: int
) -> set[tuple]:
    pairs = itertools.combinations(sorted(fingerprints), 2)
    return {
        (a, b)
        for a, b in pairs
        if ((fingerprints[a] ^ fingerprints[b]) % 2**64).bit_count() <= distance
    }


def find_component_roots(nodes, edges) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components |= dict.fromkeys(merged, merged)
    return {node: min(component) for node, component in components.items()}


def make_clustered_fingerprints(count: int, max_bit_flips: int) -> dict[int, int]:
    rng = random.Random(8)
    fingerprints = [rng.getrandbits(64) for _ in range(10)]
    while len(set(fingerprints)) < count:
        flip_mask = sum(
            1 << bit for bit in rng.sample(range(64), rng.randint(1, max_bit_flips))
        )
        fingerprints.append(rng.choice(fingerprints) ^ flip_mask)
    return dict(enumerate(dict.fromkeys(fingerprints)))


@pytest.mark.parametrize("distance", [0, 1, 3, 4, 9])
def test_pigeonring_filter_finds_all_pairs_within_distance(distance):
    fingerprints = make_clustered_fingerprints(600, distance + 2)
    values = np.array(list(fingerprints.values()), np.uint64)
    actual = {
        (min(pair), max(pair))
        for start in range(distance + 1)
        for left, right in find_close_pairs(values, start, distance)
        for pair in zip(left.tolist(), right.tolist())
    }
    assert actual == find_pairs_within_distance(fingerprints, distance)


def test_splitting_oversized_shards_preserves_connected_components(spark):
    fingerprints = make_clustered_fingerprints(300, 6)
    rows = [(node, to_signed_int64(value)) for node, value in fingerprints.items()]
    edges_df = find_spanning_edges(
        create_small_dataframe(spark, rows, "node long, fingerprint long"), 4, 8
    )
    assert find_component_roots(
        fingerprints, edges_df.collect()
    ) == find_component_roots(fingerprints, find_pairs_within_distance(fingerprints, 4))


def test_connected_components_of_path_and_star_graphs(spark):
    shuffled = random.Random(9).sample(range(100, 160), 60)
    edges = [
        *itertools.pairwise(range(-20, 20)),
        *itertools.pairwise(shuffled),
        (50, 50),
        (1, 0),
    ]
    edges += [(9999, leaf) for leaf in range(1000, 2200)]
    expected = [(n, -20) for n in range(-19, 20)] + [(n, 100) for n in range(101, 160)]
    expected += [(n, 1000) for n in (*range(1001, 2200), 9999)]
    assert_rows(
        find_connected_components(
            create_small_dataframe(spark, edges, "a long, b long")
        ),
        expected,
    )


def test_near_duplicate_groups_match_brute_force(spark):
    rng = random.Random(10)
    text = make_random_text(rng, 400)
    rows = make_edge_case_rows() + [
        (i, f"{text} {make_random_text(rng, i)}") for i in range(25)
    ]
    rows += [(30, "One"), (31, " one\n"), (32, "a b c d e"), (33, "la " * 40_000)]
    fingerprints = {}
    for doc_id, value in sorted(
        (i, to_signed_int64(reference_simhash(t))) for i, t in normalize_rows(rows)
    ):
        fingerprints.setdefault(doc_id, value)
    roots = find_component_roots(
        fingerprints, find_pairs_within_distance(fingerprints, 4)
    )
    assert len({fingerprints[i] for i in range(25) if roots[i] == 0}) > 3
    expected = [
        (doc_id, value, roots[doc_id]) for doc_id, value in fingerprints.items()
    ]
    assert_rows(group_near_duplicates(documents(spark, rows)), expected)


def test_empty_corpus_returns_no_groups(spark):
    assert group_near_duplicates(documents(spark, [])).collect() == []


def test_query_returns_unsigned_hex_fingerprints(spark, tiny_data):
    rows = read_table(spark, tiny_data, "documents").collect()
    fingerprints = {row.doc_id: reference_simhash(row.text) for row in rows}
    roots = find_component_roots(
        fingerprints, find_pairs_within_distance(fingerprints, 4)
    )
    expected = [
        (doc_id, f"{value:016x}", roots[doc_id])
        for doc_id, value in fingerprints.items()
    ]
    assert_rows(near_duplicates(spark, tiny_data), expected)
