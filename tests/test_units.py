"""Test the treatment effect analysis on a dataset unrelated to the built-in study."""

from unittest import mock

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from cohortspark.operators import logistic
from cohortspark.plans.analysis.units import analyse_units
from tests import brute_force
from tests.brute_force import cells, unadjusted_odds_ratio
from tests.compare import assert_rows

COVARIATES = ["age", "spend", "noise", "mostly_unknown"]


@pytest.fixture(scope="module")
def accounts():
    rng, n = np.random.default_rng(15), 900
    age, spend, noise = rng.normal([[60], [0], [0]], [[10], [1], [1]], (3, n))
    called = rng.logistic(size=n) < spend
    churned = rng.logistic(size=n) < spend + (age - 60) / 10 - called
    return pd.DataFrame(
        {
            "account": [f"a{i:03d}" for i in range(n)],
            "called": called,
            "churned": np.where(np.arange(n) % 50, churned, np.nan),
            "age": age,
            "spend": np.where(np.arange(n) % 11, spend, np.nan),
            "noise": noise,
            "mostly_unknown": np.where(np.arange(n) % 2, noise, np.nan),
        }
    )


@pytest.fixture(scope="module")
def table(spark, accounts):
    return spark.createDataFrame(
        pa.table({name: accounts[name].tolist() for name in accounts})
    )


def test_supports_custom_key_treatment_and_outcome_columns(table, accounts):
    column_mapping = {"account": "stay_id", "called": "beta_blocker", "churned": "aki"}
    complete_cases = (
        accounts.drop(columns="mostly_unknown").dropna().rename(columns=column_mapping)
    )
    matched = brute_force.matched(complete_cases, COVARIATES[:3])
    selection = brute_force.select_stepwise(
        matched, "aki", ["beta_blocker"], COVARIATES[:3]
    )
    selected_covariates = brute_force.list_selected_by_entry(selection)
    groups = {
        "crude_before": complete_cases,
        "crude_after": matched,
        "Age <65": matched[matched.age < 65],
        "Age >=65": matched[matched.age >= 65],
    }
    expected = [
        (name, len(units), "", *unadjusted_odds_ratio(*cells(units)))
        for name, units in groups.items()
    ]
    adjusted = brute_force.adjusted_odds_ratio(matched, selected_covariates)
    expected.append(
        ("adjusted_after", len(matched), ",".join(selected_covariates), *adjusted)
    )
    assert_rows(
        analyse_units(table, "account", "called", "churned", COVARIATES), expected, 1e-6
    )


def test_adjusted_fit_reuses_design_matrix_from_stepwise_selection(table):
    with mock.patch.object(
        logistic, "RowBlocks", wraps=logistic.RowBlocks
    ) as row_blocks_spy:
        analyse_units(table, "account", "called", "churned", ["spend"])
    assert [call.args[2][0] for call in row_blocks_spy.call_args_list] == [
        "called",
        "churned",
    ]


def test_error_lists_all_missing_columns(table):
    with pytest.raises(ValueError, match="no columns named id, left, income"):
        analyse_units(table, "id", "called", "left", ["age", "income"])
