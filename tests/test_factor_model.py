"""Tests for categorical covariates, compared with a dense one-hot encoded fit."""

from collections import Counter

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from cohortspark.operators import factor_model as factor_module
from cohortspark.operators.factor_model import fit_factor_model
from cohortspark.operators.imputation import ForestSettings
from cohortspark.operators.levels import LevelDictionary, level_counts
from cohortspark.plans.analysis.frames import Analysis
from cohortspark.plans.analysis.units import analyse_units
from cohortspark.plans.spec import AnalysisSpec, StudySpec
from cohortspark.sources.store import TableStore
from tests import brute_force
from tests.compare import assert_rows, rows_of

NULL_ESTIMATES = (None,) * 6
WARDS = ["north", "North", "north ", "süd", "a.b`c'd", "", " is null", None]


@pytest.fixture(scope="module")
def data():
    rng, n = np.random.default_rng(11), 2400
    ward = np.arange(n) % len(WARDS)
    site = rng.integers(40, size=n)
    data = pd.DataFrame({"id": np.arange(n), "x": rng.normal(50, 9, n), "site": site})
    data["t"] = (rng.logistic(size=n) < ward / 4 - 1).astype(int)
    log_odds = (data.x - 50) / 9 + ward / 4 + site / 40 - 0.5 * data.t - 1
    data["y"] = (rng.logistic(size=n) < log_odds).astype(int)
    return data.assign(
        ward=pd.Series(np.array(WARDS, object)[ward], dtype=object), beds=site % 7
    )


def to_spark_df(spark, data):
    return spark.createDataFrame(pa.Table.from_pandas(data, preserve_index=False))


def compute_dense_report(
    data, response, predictors, factors, redundant=()
) -> list[tuple]:
    level_labels = {
        f: pd.Series(
            [f"{f} is null" if pd.isna(v) else f"{f}={v}" for v in data[f]], data.index
        )
        for f in factors
    }
    retained, previous_count = data, None
    while len(retained) != previous_count:
        previous_count = len(retained)
        for levels in level_labels.values():
            retained = retained[
                retained.groupby(levels)[response].transform("nunique") == 2
            ]
    unfitted, terms = [], [
        (name, "numeric", len(retained)) for name in ("const", *predictors)
    ]
    for levels in level_labels.values():
        counts = Counter(levels[retained.index])
        reference, *others = sorted(counts, key=lambda level: (-counts[level], level))
        unfitted += [(reference, "reference", counts[reference])]
        unfitted += [
            (name, "set_aside", n)
            for name, n in Counter(levels).items()
            if not counts[name]
        ]
        terms += [(level, "indicator", counts[level]) for level in others]
        retained = retained.assign(
            **{level: (levels == level).astype(int) for level in others}
        )
    fitted = [term for term in terms if term[0] not in redundant]
    beta, std_errors, _ = brute_force.fit_logit(
        retained, response, [name for name, *_ in fitted[1:]]
    )
    estimates = {
        term: (b, se, *brute_force.wald(b, se))
        for term, b, se in zip(fitted, beta, std_errors)
    }
    return [
        (*term, *estimates.get(term, NULL_ESTIMATES), True) for term in unfitted + terms
    ]


@pytest.mark.parametrize("factors", [[], ["ward"], ["site", "ward"]])
def test_sparse_fit_matches_dense_fit(spark, data, factors):
    result = fit_factor_model(to_spark_df(spark, data), "id", "y", ["t", "x"], factors)
    assert_rows(result, compute_dense_report(data, "y", ["t", "x"], factors), 1e-7)


def test_levels_with_constant_response_are_excluded_iteratively(spark, data):
    columns = {
        "id": [-1, -2, -3, -4],
        "y": [1, 0, 0, 1],
        "site": [90, 90, 91, 91],
        "x": 50,
        "t": 0,
    }
    cascading_rows = pd.DataFrame(columns | {"ward": ["lone", "pair", "north", "pair"]})
    extended = pd.concat([data.drop(columns="beds"), cascading_rows], ignore_index=True)
    result = fit_factor_model(
        to_spark_df(spark, extended), "id", "y", ["x"], ["ward", "site"]
    )
    assert_rows(
        result, compute_dense_report(extended, "y", ["x"], ["ward", "site"]), 1e-7
    )
    assert result.where("role = 'set_aside'").count() == 4


def test_predictor_collinear_with_factor_drops_last_redundant_level(spark, data):
    ranked_sites = sorted(
        range(40), key=lambda site: (-(data.site == site).sum(), str(site))
    )
    dropped_site = [site for site in ranked_sites if site % 7 != ranked_sites[0] % 7][
        -1
    ]
    result = fit_factor_model(
        to_spark_df(spark, data), "id", "y", ["beds", "x"], ["site"]
    )
    assert_rows(
        result,
        compute_dense_report(
            data, "y", ["beds", "x"], ["site"], [f"site={dropped_site}"]
        ),
        1e-7,
    )


def test_nearly_collinear_predictors_are_retained_with_a_factor(spark, data):
    df = to_spark_df(spark, data.assign(close=data.x + 1e-6 * data.t))
    result = fit_factor_model(df, "id", "y", ["x", "close"], ["ward"])
    expected = compute_dense_report(data, "y", ["x", "t"], ["ward"])
    levels = [row for row in expected if row[1] != "numeric"]
    assert_rows(result.where("role != 'numeric'"), levels, 1e-6)
    (slope,) = (row[3] for row in expected if row[0] == "t")
    assert result.where("term = 'close'").first().coefficient == pytest.approx(
        slope / 1e-6
    )


def test_fits_twenty_thousand_levels_without_quadratic_cost(spark):
    """With one event per pair, the estimate is twice the log ratio of the discordant pair counts."""
    units = spark.range(40_000).selectExpr(
        "id", "id DIV 2 AS pair", "id % 2 AS t", "int(t = int(pair % 4 > 0)) AS y"
    )
    result = fit_factor_model(units, "id", "y", ["t"], ["pair"])
    assert result.where("term = 't'").first().coefficient == pytest.approx(
        2 * np.log(3)
    )
    assert result.where("std_error > 0 AND converged").count() == 20_001


def test_estimates_are_null_without_finite_mle(spark):
    units = spark.range(12).selectExpr(
        "id", "id AS x", "int(id > 5) AS y", "id % 2 = 0 AS even"
    )

    def assert_null_estimates(condition: str, n: int, *levels: tuple) -> None:
        terms = [("const", "numeric", n), ("x", "numeric", n), *levels]
        result = fit_factor_model(units.where(condition), "id", "y", ["x"], ["even"])
        assert_rows(result, [(*term, *NULL_ESTIMATES, False) for term in terms])

    assert_null_estimates(
        "true", 12, ("even=false", "reference", 6), ("even=true", "indicator", 6)
    )
    assert_null_estimates(
        "y = 1", 0, ("even=false", "set_aside", 3), ("even=true", "set_aside", 3)
    )
    assert_null_estimates("false", 0)


def test_errors_list_every_invalid_column(spark, data, monkeypatch):
    df = to_spark_df(spark, data).selectExpr("*", "array(1) AS list")
    with pytest.raises(
        ValueError, match=r"named nowhere.*ward is string.*list is array.* t is"
    ):
        fit_factor_model(df, "id", "y", ["t", "ward"], ["nowhere", "list", "t"])
    with pytest.raises(ValueError, match="list is array<int>"):
        analyse_units(df, "id", "t", "y", ["x", "list"])
    with pytest.raises(ValueError, match="note has 2400 levels"):
        analyse_units(
            df.selectExpr("*", "string(id) AS note"), "id", "t", "y", ["note"]
        )
    monkeypatch.setattr(factor_module, "MAX_DENSE_TERMS", 5)
    with pytest.raises(ValueError, match="ward has 8, site has 40"):
        fit_factor_model(df, "id", "y", ["t"], ["site", "ward"])


def test_matching_on_string_covariates_equals_manual_one_hot_encoding(spark, data):
    df = to_spark_df(spark, data)
    result = analyse_units(df, "id", "t", "y", ["x", "ward"])
    indicators = {f"w{index}": (data.id % 8 == index).astype(int) for index in range(7)}
    encoded_df = to_spark_df(spark, data.assign(**indicators))
    expected = analyse_units(encoded_df, "id", "t", "y", ["x", *indicators])
    assert_rows(result.drop("covariates"), rows_of(expected.drop("covariates")), 1e-7)

    level_dictionary = LevelDictionary.learn(level_counts(df, ["ward"]), ["ward"], 8)
    assert {
        "ward=North",
        "ward=north (2)",
        "ward=north ",
    } < level_dictionary.indicators().keys()


def test_categorical_levels_are_included_in_imputation_and_balance(spark, data):
    df = to_spark_df(spark, data.assign(x=data.x.where(data.id % 11 > 0)))
    forest = ForestSettings(trees=2, max_sweeps=1)
    spec = StudySpec(
        analysis=AnalysisSpec("id", "y", ("x",), (), ("ward",), forest=forest)
    )
    matched = Analysis.of_export(df, TableStore(spark), spec, "t").on_imputed
    smd_before, smd_after = (
        {row.variable: abs(row.smd) for row in matched.balance(stays).collect()}
        for stays in (matched.frame, matched.sample)
    )
    assert "ward=a.b`c'd" in smd_after and max(smd_after.values()) < 0.1 < max(
        smd_before.values()
    )
