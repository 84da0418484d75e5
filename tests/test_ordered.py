import random

import numpy as np
import pytest

from cohortspark.operators.measures import min_measure, total
from cohortspark.operators.ordered import (
    exact_quantiles,
    with_running_aggregates,
    with_descending_rank,
)
from cohortspark.session import create_small_dataframe
from tests.compare import assert_rows


@pytest.mark.parametrize("slices", [1, 7])
def test_running_aggregates_span_slice_boundaries(spark, slices):
    rng = random.Random(2)
    sparse_values = [
        -position if rng.random() < 0.05 else None for position in range(300)
    ]
    rows = [
        (rng.choice([*"aab", None]), p, rng.randrange(9), sparse_values[p])
        for p in range(300)
    ]
    df = create_small_dataframe(
        spark, rows, "grp string, place int, amount int, rare int"
    )
    measures = {
        "up_to": {"so_far": total("amount")},
        "onwards": {"ahead": min_measure("rare")},
    }
    expected = []
    for row in rows:
        group = [other for other in rows if other[0] == row[0]]
        suffix = [
            other[3] for other in group if other[1] >= row[1] and other[3] is not None
        ]
        running_total = sum(other[2] for other in group if other[1] <= row[1])
        expected.append((*row, running_total, min(suffix, default=None)))
    assert_rows(
        with_running_aggregates(df, "place", by=["grp"], slices=slices, **measures),
        expected,
    )


@pytest.mark.parametrize("slices", [None, 5])
def test_quantiles_are_exact(spark, slices):
    rng = random.Random(3)
    groups = {
        "one": [4.0],
        "two": [1.0, 2.0],
        "mostly tied": [5.0] * 200 + [1.0, 9.0],
        "spread": [rng.gauss(0, 1) for _ in range(333)],
    }
    rows = [
        (name, value) for name, values in groups.items() for value in [*values, None]
    ]
    quantiles = {"least": 0, "q1": 0.25, "median": 0.5, "p99": 0.99, "most": 1}
    df = create_small_dataframe(
        spark, [*rows, ("unobserved", None)], "name string, x double"
    )
    assert_rows(
        exact_quantiles(df, "x", quantiles, by=["name"], slices=slices),
        [
            (name, *np.quantile(values, list(quantiles.values())))
            for name, values in groups.items()
        ],
    )


def test_quantiles_handle_weighted_and_empty_input(spark):
    df = create_small_dataframe(spark, [(1, 3), (10, 1), (20, 4)], "x int, n int")
    assert_rows(
        exact_quantiles(df, "x", {"median": 0.5}, weight="n", slices=3), [(15.0,)]
    )
    assert_rows(exact_quantiles(df.limit(0), "x", {"median": 0.5}), [(None,)])


def test_ties_share_a_rank(spark):
    df = create_small_dataframe(
        spark, zip("abcde", [5, 9, 5, 1, 9]), "name string, n int"
    )
    ranked = with_descending_rank(df, "n", "rank")
    assert_rows(ranked.select("name", "rank"), zip("abcde", [3, 1, 3, 5, 1]))
