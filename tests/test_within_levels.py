"""Test matching within factor levels against dense fits and a brute-force search of controls."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from cohortspark.operators.factor_model import fit_factors
from cohortspark.plans.analysis.frames import Analysis
from cohortspark.plans.analysis.units import analyse_units
from cohortspark.plans.spec import AnalysisSpec, StudySpec
from cohortspark.sources.store import TableStore
from tests import brute_force
from tests.compare import assert_rows, get_physical_plan


def make_multisite_stays(n: int, n_sites: int) -> pd.DataFrame:
    """Generate stays confounded by site, with no true treatment effect.

    One site holds about a third of the stays, and higher-risk sites treat more often.
    """
    rng = np.random.default_rng(5)
    site = np.where(rng.random(n) < 1 / 3, 0, rng.integers(1, n_sites, n))
    risk = rng.normal(0, 1.2, n_sites)[site] + (x := rng.normal(size=n)) / 2
    flags = {name: (rng.logistic(risk) > 0) * 1 for name in ("t", "other", "aki")}
    site_names = pd.Series(
        [None if i == 7 else f"site {i}" for i in site], dtype=object
    )
    return pd.DataFrame({"stay_id": np.arange(n), "x": x, "site": site_names, **flags})


def to_spark_df(spark, data):
    return spark.createDataFrame(pa.Table.from_pandas(data, preserve_index=False))


def brute_force_matching(
    stays: pd.DataFrame, treatment: str, predictors, factor: str
) -> pd.DataFrame:
    level_labels = [
        f"{factor} is null" if pd.isna(v) else f"{factor}={v}" for v in stays[factor]
    ]
    stays = stays.assign(
        **{factor: level_labels}, pscore=stays[treatment].astype(float)
    )
    estimable = stays[stays.groupby(factor)[treatment].transform("nunique") == 2]
    indicators = pd.get_dummies(estimable[factor], drop_first=True)
    fit = brute_force.fit_logit(
        estimable.join(indicators), treatment, [*predictors, *indicators]
    )
    stays.loc[estimable.index, "pscore"], matches = fit[2], {}
    for _, level in stays.groupby(factor):
        matches |= brute_force.match_within_caliper(
            level.stay_id, level[treatment], level.pscore, 0.018
        )
    return stays.assign(
        partner_id=np.array(list(map(matches.get, stays.stay_id)), object)
    )


def assert_frames_close(actual, expected: pd.DataFrame) -> None:
    assert_rows(actual, expected[actual.columns].itertuples(index=False), 1e-6)


@pytest.fixture(scope="module")
def data():
    data = make_multisite_stays(1500, 60)
    return data.assign(
        t=data.t.mask(data.site == "site 1", 1).mask(data.site == "site 2", 0)
    )


@pytest.fixture(scope="module")
def analysis(spark, data):
    spec = AnalysisSpec(continuous=("x",), binary=("other",), match_within=("site",))
    df = to_spark_df(spark, data)
    return Analysis.of_export(df, TableStore(spark), StudySpec(analysis=spec), "t")


def test_scores_and_pairs_equal_brute_force(analysis, data):
    matched = analysis.on_complete_cases
    expected = brute_force_matching(data, "t", ["x", "other"], "site")
    assert_frames_close(matched.scores, expected)
    assert_frames_close(matched.matches, paired := expected.dropna(subset="partner_id"))
    assert (
        "site is null" in set(paired.site)
        and not paired.site.str.endswith((" 1", " 2")).any()
    )
    assert matched.propensity_terms().count() == 3 + 60


def test_matching_within_thousands_of_sites_removes_confounding(spark):
    df = to_spark_df(spark, make_multisite_stays(120_000, 3000))
    spec = AnalysisSpec(match_within=("site",))
    effects = analyse_units(df, "stay_id", "t", "aki", ["x", "site"], settings=spec)
    estimates = {row.analysis: row for row in effects.collect()}
    assert estimates["crude_before"].ci_low > 2
    assert estimates["crude_after"].ci_low < 1 < estimates["crude_after"].ci_high


def test_scoring_avoids_shuffle_and_returns_zero_or_one_under_separation(spark):
    units = spark.range(13).selectExpr(
        "id", "nullif(id, 12) x", "int(id > 5) y", "id % 2 AS odd"
    )
    scored = fit_factors(units, "id", "y", ["x"], ["odd"]).scored(units)
    assert scored.columns == [*units.columns, "pscore"]
    assert "hashpartitioning" not in get_physical_plan(scored)
    assert_rows(
        scored.select("y", "pscore").distinct(), [(0, 0.0), (1, 1.0), (1, None)]
    )


def test_error_identifies_invalid_match_within_column(spark, data):
    for column, message in (("age", "listed twice: age"), ("a.b", "'a.b' cannot name")):
        with pytest.raises(ValueError, match=message):
            AnalysisSpec(match_within=(column,))
    for column, message in (
        ("ward", "no columns named ward"),
        ("x", "column x is double"),
    ):
        spec = AnalysisSpec(match_within=(column,))
        with pytest.raises(ValueError, match=message):
            analyse_units(
                to_spark_df(spark, data), "stay_id", "t", "aki", ["other"], None, spec
            )
