import math
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from cohortspark.functions.clinical import egfr
from cohortspark.functions.stats import two_sided_p
from cohortspark.functions.text import contains_any, normalise_name, starts_with_any
from cohortspark.functions.times import (
    calendar_period,
    clock_hours_between,
    elapsed_hours,
)
from cohortspark.functions.values import finite
from cohortspark.session import create_small_dataframe


def evaluate(spark, column, rows, schema):
    return [
        row[0]
        for row in create_small_dataframe(spark, rows, schema).select(column).collect()
    ]


def test_egfr_matches_published_values(spark):
    patients = [
        ("F", 0.7, 50),
        ("M", 0.9, 50),
        ("F", 0.5, 30),
        (None, 1.4, 70),
        ("f", 5.0, 60),
    ]
    null_inputs = [("F", None, 50), ("M", 1.0, None)]
    egfr_col = egfr("creatinine", "age", F.col("gender") == "F")
    schema = "gender string, creatinine double, age double"
    rates = evaluate(spark, egfr_col, patients + null_inputs, schema)
    assert rates[:5] == pytest.approx(
        [105.297601, 104.049013, 129.316960, 54.069852, 12.489783]
    )
    assert rates[5:] == [None, None]


def test_normal_tail_is_accurate_from_zero_to_underflow(spark):
    z_scores = [0.0, 1e-12, 0.0014, 0.0015, 1e300, *(z / 16 for z in range(-590, 590))]
    p_values = evaluate(spark, two_sided_p("z"), zip([*z_scores, None]), "z double")
    expected = [math.erfc(abs(z) / math.sqrt(2)) for z in z_scores]
    assert p_values[:-1] == pytest.approx(expected, rel=1e-12, abs=0)
    assert p_values[-1] is None


@pytest.mark.parametrize(
    "start, end, clock, exact",
    [
        (datetime(2021, 1, 1, 10, 59), datetime(2021, 1, 1, 11, 2), 1, 0.05),
        (datetime(2021, 1, 1, 10, 45), datetime(2021, 1, 2, 10, 15), 24, 23.5),
        (datetime(2021, 3, 14, 1, 30), datetime(2021, 3, 14, 2, 30), 1, 1.0),
        (datetime(2021, 11, 7, 0, 30), datetime(2021, 11, 7, 3, 30), 3, 3.0),
        (datetime(1970, 1, 1, 0, 15), datetime(1969, 12, 31, 23, 45), -1, -0.5),
        (datetime(2021, 1, 1), None, None, None),
    ],
)
def test_hours_ignore_daylight_saving(spark, start, end, clock, exact):
    hours_col = F.struct(clock_hours_between("a", "b"), elapsed_hours("a", "b"))
    schema = "a timestamp_ntz, b timestamp_ntz"
    assert evaluate(spark, hours_col, [(start, end)], schema) == [(clock, exact)]


def test_calendar_periods(spark):
    times = [
        datetime(2022, 3, 31, 23, 59),
        datetime(2022, 4, 1),
        datetime(2022, 12, 31),
        None,
    ]
    quarters = evaluate(spark, calendar_period("t", 3), zip(times), "t timestamp_ntz")
    assert quarters == [202201, 202204, 202210, 0]


def test_finite_replaces_nan_and_infinity_with_null(spark):
    values = [1.5, -1e308, math.nan, math.inf, -math.inf, None]
    assert evaluate(spark, finite("x"), zip(values), "x double") == [
        1.5,
        -1e308,
        *[None] * 4,
    ]


def test_contains_any_matches_terms_literally(spark):
    names = ["RINGER'S", "5% dextrose", "5 dextrose", "a\\b", "Métoprolol", None]
    is_match = contains_any("name", ["Ringer's", "5%", "\\", "metoprolol"])
    expected = [True, True, False, True, False, None]
    assert evaluate(spark, is_match, zip(names), "name string") == expected


def test_prefix_match_is_case_and_whitespace_sensitive(spark):
    codes = ["I109", "i10", " I10"]
    is_match = starts_with_any("code", ["I10"])
    assert evaluate(spark, is_match, zip(codes), "code string") == [True, False, False]


def test_normalise_name_only_lowercases_and_trims_spaces(spark):
    names = zip(["  A  É ", "\tA"])
    assert evaluate(spark, normalise_name("name"), names, "name string") == [
        "a  é",
        "\ta",
    ]
