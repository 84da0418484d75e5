"""Test the count, comparison and descriptive statistics operators against hand-computed values."""

import math

import pytest
from pyspark.sql import functions as F

from cohortspark.functions.text import contains_any
from cohortspark.operators import exclusions, missing, odds, quality
from cohortspark.operators.balance import balance_table, describe_by_arm
from cohortspark.operators.features import tag_by_dictionary
from cohortspark.operators.propensity import concordance, weighted_odds_ratios
from cohortspark.session import create_small_dataframe
from tests import brute_force
from tests.compare import assert_rows


def test_null_flag_excludes_unit_but_is_not_counted_as_flagged(spark):
    rows = [(1, False, False), (2, True, True), (3, False, None), (4, False, True)]
    units = create_small_dataframe(spark, rows, "id int, a boolean, b boolean")
    flags = ["a", "b"]
    assert_rows(exclusions.apply_exclusions(units, flags), [(1,)])
    assert_rows(exclusions.count_exclusions(units, flags), [(4, 1, 2)])
    assert_rows(exclusions.attrition(units, flags), [(0, 4), (1, 3), (2, 1)])
    assert_rows(
        exclusions.attrition(units, flags, weight="id"), [(0, 10), (1, 8), (2, 1)]
    )
    patterns = [("00", None, 1), ("11", 1, 1), ("0?", 2, 1), ("01", 2, 1)]
    assert_rows(exclusions.count_flag_patterns(units, flags), patterns)


@pytest.mark.parametrize("max_listed_codes", [10, 0], ids=["as a filter", "as a join"])
def test_dictionary_lookup_matches_on_code_and_version(spark, max_listed_codes):
    entries = [
        ("1", 9, "Bypass"),
        ("1", 10, "Stent"),
        ("2", 10, "bypass, stent"),
        ("3", 9, None),
    ]
    facts = [("1", 9), ("1", 10), ("2", 9), ("2", 10), ("3", 9), (None, 9), ("1", None)]
    tagged = tag_by_dictionary(
        create_small_dataframe(spark, facts, "code string, version int"),
        create_small_dataframe(
            spark, entries, "code string, version int, title string"
        ),
        ["code", "version"],
        {term: contains_any("title", [term]) for term in ("bypass", "stent", "graft")},
        max_listed_codes,
    )
    expected = [("1", 9, True, False), ("1", 10, False, True), ("2", 10, True, True)]
    assert_rows(tagged, [(*row, False) for row in expected])


def test_odds_ratio_for_known_contingency_table_and_zero_cells(spark):
    rows = [
        ("full", 1, 1, 20),
        ("full", 1, 0, 80),
        ("full", 0, 1, 40),
        ("full", 0, 0, 60),
    ]
    rows += [
        ("full", None, 1, 5),
        ("sparse", 1, 1, 3),
        ("sparse", 0, 0, 3),
        ("sparse", 0, 1, 1),
    ]
    units = create_small_dataframe(spark, rows, "name string, t int, y int, n int")
    required_groups = create_small_dataframe(spark, [("absent",)], "name string")
    assert_rows(
        odds.odds_ratios(
            units, "t", "y", by=["name"], groups=required_groups, weight="n"
        ),
        [
            ("full", 200, 20, 80, 40, 60, 0.375, 0.1992082, 0.7059198, 0.002373741),
            ("sparse", 7, 3, 0, 1, 3, *[None] * 4),
            ("absent", 0, 0, 0, 0, 0, *[None] * 4),
        ],
        tolerance=1e-6,
    )


def test_large_cell_counts_do_not_overflow(spark):
    rows = [(1, 1, 6 * 10**9), (1, 0, 10**10), (0, 1, 10**10), (0, 0, 10**10)]
    units = create_small_dataframe(spark, rows, "t int, y int, n bigint")
    assert odds.odds_ratios(
        units, "t", "y", weight="n"
    ).first().odds_ratio == pytest.approx(0.6)


def test_subgroup_requires_both_arms_and_both_outcomes(spark):
    units = create_small_dataframe(spark, [(1, 1), (0, 0), (0, 1)], "t int, y int")
    subgroups = {
        "all": F.lit(True),
        "controls": F.expr("t = 0"),
        "events": F.expr("y = 1"),
    }
    effects = odds.odds_ratios_by_subgroup(units, "t", "y", subgroups)
    assert_rows(effects.select("subgroup", "n", "odds_ratio"), [("all", 3, None)])


def test_balance_skips_nulls_per_variable_and_ranks_undefined_smd_last(spark):
    rows = [(1, 1, 1, 5), (1, 2, 1, None), (1, 3, 0, None), (1, None, 0, None)]
    rows += [(0, 2, 1, 1), (0, 3, 0, 2), (0, 4, None, 3)]
    units = create_small_dataframe(
        spark, rows, "t int, x int, flag int, lonely int"
    ).repartition(3)
    assert_rows(
        balance_table(
            units.withColumn("same", F.lit(0.1)), "t", ["same", "lonely", "x"], ["flag"]
        ),
        [
            ("x", 2.0, 3.0, -1.0, False, 1),
            ("flag", 0.5, 0.5, 0.0, True, 2),
            ("same", 0.1, 0.1, None, None, 3),
            ("lonely", 5.0, 2.0, None, None, 4),
        ],
    )


def test_describe_by_arm_handles_single_value_and_all_null_arms(spark):
    units = create_small_dataframe(spark, [(1, 5), (0, None)], "t int, x int")
    expected = [("x", 1, 1, 0, 5.0, None, 5.0, 5.0, 5.0), ("x", 0, 0, 1, *[None] * 5)]
    assert_rows(describe_by_arm(units, "t", ["x"]), expected)


def test_drops_variable_with_twenty_percent_missing(spark):
    units = create_small_dataframe(
        spark, [(1, None, 1)] + [(1, 1, 1)] * 4, "z int, gappy int, a int"
    )
    rates = missing.missing_rates(units, units.columns)
    expected = [
        ("gappy", 1, 0.2, False, 1),
        ("z", 0, 0.0, True, 2),
        ("a", 0, 0.0, True, 3),
    ]
    assert_rows(rates, expected)
    assert missing.get_retained_variables(rates) == ["z", "a"]
    assert_rows(missing.completeness(units, units.columns), [(5, 4, 0.2)])
    assert_rows(
        missing.missing_rates(units.limit(0), ["z"]), [("z", 0, None, False, 1)]
    )


def test_distinguishes_exact_duplicates_from_key_conflicts(spark):
    rows = [(1, math.nan), (1, math.nan), (None, 1.0), (None, None), (2, 2.0)]
    df = create_small_dataframe(spark, rows, "id int, x double")
    assert_rows(quality.count_duplicate_keys(df, ["id"]), [(5, 3, 2, 1, False)])
    assert_rows(quality.count_missing_values(df), [("id", 5, 2, 0.4), ("x", 5, 3, 0.6)])


def test_quality_checks_handle_empty_table(spark):
    units = create_small_dataframe(spark, [(1,), (1,)], "id int")
    assert_rows(
        quality.count_duplicate_keys(units.limit(0), ["id"]), [(0, 0, 0, 0, True)]
    )
    assert_rows(quality.count_missing_values(units.limit(0)), [("id", 0, 0, None)])
    assert_rows(
        quality.join_key_coverage(units, {"t": units.limit(0)}, "id"),
        [("t", 0, 0, 2, 0)],
    )


@pytest.fixture(scope="module")
def remissions(spark):
    """Weeks in remission in the 6-MP trial (Freireich et al., 1963)."""
    relapsed = [6, 6, 6, 7, 10, 13, 16, 22, 23]
    censored = [6, 9, 10, 11, 17, 19, 20, 25, 32, 32, 34, 35]
    placebo = [1, 1, 2, 2, 3, 4, 4, 5, 5, 8, 8, 8, 8, 11, 11, 12, 12, 15, 17, 22, 23]
    groups = [(1, relapsed, 1), (1, censored, 0), (0, placebo, 1)]
    rows = [(arm, weeks, relapse) for arm, times, relapse in groups for weeks in times]
    return create_small_dataframe(spark, rows, "arm int, weeks int, relapse int")


def test_concordance_counts_ties_as_half(spark):
    units = create_small_dataframe(
        spark, [(1, 0.9), (1, 0.5), (0, 0.5), (0, 0.1)], "t int, pscore double"
    )
    assert_rows(concordance(units, "t"), [(2, 2, 3.5 / 4)])


def test_weighted_odds_ratio_equals_unadjusted_for_constant_propensity(spark):
    rows = [(1, 1, 0.3)] * 2 + [(1, 0, 0.3)] * 8 + [(0, 1, 0.3)] * 4 + [(0, 0, 0.3)] * 6
    units = create_small_dataframe(spark, rows, "t int, y int, pscore double")
    effects = weighted_odds_ratios(units, "t", "y")
    expected = (10.0, 10.0, 0.2, 0.4, *brute_force.unadjusted_odds_ratio(2, 8, 4, 6))
    assert_rows(
        effects, [(name, *expected) for name in ("everyone", "treated", "overlap")]
    )
