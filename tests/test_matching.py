import math
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cohortspark.operators.matching import Matching
from cohortspark.session import create_small_dataframe
from tests import brute_force
from tests.compare import assert_rows

UNITS_SCHEMA = "id int, treated int, pscore double"


def collect_matched_pairs(spark, units, caliper, **options):
    matching = Matching(
        create_small_dataframe(spark, units, UNITS_SCHEMA), "id", "treated", **options
    )
    return dict(matching.matched(caliper).select("id", "partner_id").collect())


@pytest.fixture(scope="module")
def studies():
    """Generate small studies with coarsely discretised scores so all kinds of ties are common."""
    rng = random.Random(4)
    return [
        [
            (unit_id, int(rng.random() < treatment_rate), rng.randrange(17) / 16)
            for unit_id in rng.sample(range(-50, 50), rng.randrange(1, 40))
        ]
        for treatment_rate in [0, 1, *(rng.random() for _ in range(60))]
    ]


@pytest.mark.parametrize("slices", [1, 40])
def test_matching_equals_brute_force_search(spark, studies, slices):
    rows = [(study, *unit) for study, units in enumerate(studies) for unit in units]
    df = create_small_dataframe(spark, rows, f"study int, {UNITS_SCHEMA}")
    matching = Matching(df, "id", "treated", by=["study"], slices=slices)
    pairs, nearest = [], []
    for study, units in enumerate(studies):
        pairs += [
            (study, *pair)
            for pair in brute_force.match_within_caliper(*zip(*units), 1 / 8).items()
        ]
        candidates = brute_force.find_nearest_controls(*zip(*units))
        controls = [control for _, control in candidates.values()]
        nearest += [
            (study, u, c, d <= 1 / 8, controls.count(c))
            for u, (d, c) in candidates.items()
        ]
    assert_rows(matching.matched(1 / 8).select("study", "id", "partner_id"), pairs)
    assert_rows(
        matching.nearest_controls(1 / 8).drop("pscore", "control_pscore"), nearest
    )


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.tuples(st.integers(0, 1), st.integers(0, 256)), max_size=60),
    st.integers(0, 32),
)
def test_matching_equals_brute_force_for_arbitrary_scores(spark, draws, width):
    ids = range(len(draws))
    arms = [arm for arm, _ in draws]
    scores = [s / 256 for _, s in draws]
    expected = brute_force.match_within_caliper(ids, arms, scores, width / 256)
    assert (
        collect_matched_pairs(spark, zip(ids, arms, scores), width / 256, slices=4)
        == expected
    )


def test_treated_unit_is_unmatched_when_nearest_control_is_taken(spark):
    units = [(1, 1, 0.500), (2, 1, 0.504), (3, 0, 0.501), (4, 0, 0.510)]
    assert collect_matched_pairs(spark, units, 0.018) == {1: 3, 3: 1}


def test_finds_nearest_control_across_slices_without_controls(spark):
    units = [(0, 0, 0.0), *((unit_id, 1, unit_id / 100) for unit_id in range(1, 100))]
    matching = Matching(
        create_small_dataframe(spark, units, UNITS_SCHEMA), "id", "treated", slices=10
    )
    assert_rows(
        matching.nearest_controls(1).select("control_id", "n_claimants"), [(0, 99)] * 99
    )


def test_excludes_units_with_missing_score_or_treatment(spark):
    units = [(1, 1, None), (2, 0, math.nan), (3, None, 0.5), (4, 1, 0.5), (5, 0, 0.75)]
    assert collect_matched_pairs(spark, units, 0.25) == {4: 5, 5: 4}


def test_reports_every_caliper_even_without_controls(spark):
    df = create_small_dataframe(
        spark, [(1, 1, 0.5, 1), (2, 1, 0.5, 0)], f"{UNITS_SCHEMA}, y int"
    )
    report = Matching(df, "id", "treated", carry=["y"]).compare_calipers(
        [0.00001, 0.5], "y"
    )
    attrition = report.select(
        "caliper", "n_pairs", "n_too_far", "n_outbid", "odds_ratio"
    )
    assert_rows(attrition, [("0.00001", 0, 2, 0, None), ("0.5", 0, 2, 0, None)])
