"""Test the common odds ratio across strata against a published result and limiting cases."""

import math

import pytest

from cohortspark.functions.stats import ESTIMATE_COLUMNS, chi_square_tail
from cohortspark.operators.strata import common_odds_ratio
from cohortspark.session import create_small_dataframe
from tests import brute_force
from tests.compare import assert_rows

# Men admitted and rejected, then women, by department (Bickel, Hammel and O'Connell, 1975).
ADMISSIONS = {
    "A": (512, 313, 89, 19),
    "B": (353, 207, 17, 8),
    "C": (120, 205, 202, 391),
    "D": (138, 279, 131, 244),
    "E": (53, 138, 94, 299),
    None: (22, 351, 24, 317),
}


def run_common_odds_ratio(spark, counts: dict, strata=("a",), more=()):
    cells = (1, 1), (1, 0), (0, 1), (0, 0)
    rows = [
        (key, *cell)
        for key in counts
        for cell, n in zip(cells, counts[key])
        for _ in range(n)
    ]
    units = create_small_dataframe(
        spark, [*rows, *more], "a string, event double, arm int"
    )
    return common_odds_ratio(units, "event", "arm", strata)


def test_matches_published_graduate_admissions_result(spark):
    invalid_rows = [
        ("A", None, 1),
        ("A", math.nan, 0),
        ("B", 2, 1),
        ("nobody", 1, None),
    ]
    result = run_common_odds_ratio(
        spark, ADMISSIONS | {"only men": (3, 4, 0, 0)}, more=invalid_rows
    ).first()
    assert result[:3] == (4533, 7, 6)
    assert result[3:6] == pytest.approx((0.9046968, 0.7719074, 1.0603298), rel=1e-6)
    assert result[7:] == pytest.approx((18.826, 0.002071), rel=1e-3)


def test_equals_crude_odds_ratio_without_strata(spark):
    crude = brute_force.unadjusted_odds_ratio(*map(sum, zip(*ADMISSIONS.values())))
    assert_rows(
        run_common_odds_ratio(spark, ADMISSIONS, ()), [(4526, 1, 1, *crude, None, None)]
    )


@pytest.mark.parametrize(
    ("tables", "sizes"),
    [({}, (0, 0, 0)), ({"x": (2, 0, 1, 1), "y": (1, 1, 0, 2)}, (8, 2, 2))],
)
def test_estimates_are_null_for_empty_input_or_infinite_ratio(spark, tables, sizes):
    assert_rows(run_common_odds_ratio(spark, tables), [(*sizes, *[None] * 6)])


def test_equals_discordant_pair_ratio_for_many_matched_pairs(spark):
    units = spark.range(140_000).selectExpr("id DIV 2 AS pair", "id % 2 AS t")
    units = units.selectExpr("*", "IF(t = 1, pair % 7 < 4, pair % 7 IN (3, 4)) AS y")
    expected = brute_force.wald(math.log(3), math.sqrt(1 / 30_000 + 1 / 10_000))
    result_df = common_odds_ratio(units, "t", "y", ["pair"])
    assert_rows(
        result_df.select("n_informative", *ESTIMATE_COLUMNS), [(40_000, *expected)]
    )


def test_chi_square_tail_matches_five_percent_critical_values():
    critical_values = {
        1: 3.841459,
        2: 5.991465,
        5: 11.070498,
        100: 124.342113,
        1000: 1074.679449,
    }
    for dof, critical_value in critical_values.items():
        assert chi_square_tail(critical_value, dof) == pytest.approx(0.05, rel=1e-6)
    assert chi_square_tail(10**7 - 2 / 3, 10**7) == pytest.approx(0.5, rel=1e-6)
    assert (chi_square_tail(0, 3), chi_square_tail(1e9, 4)) == (1, 0)
