"""Tests for categorical covariate balance, using dense one-hot encoding as the reference."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from cohortspark.operators.balance import level_balance
from tests.compare import assert_rows, get_physical_plan


def test_variable_smd_equals_mahalanobis_distance_of_indicators(spark):
    rng = np.random.default_rng(2)
    arm = rng.integers(2, size=900)
    wards = np.array([None, "a", "A", "a ", "", "é", "only treated"], object)
    data = pd.DataFrame({"arm": arm, "ward": wards[rng.integers(6 + arm)]})
    data["night"] = rng.random(900) < 0.3 + 0.2 * arm
    df = spark.createDataFrame(pa.Table.from_pandas(data))
    balance = (
        level_balance(df, "arm", ["ward", "night"])
        .toArrow()
        .to_pandas()
        .set_index("level")
    )

    indicators = pd.get_dummies(data.ward).to_numpy(float)
    treated = indicators[arm == 1]
    control = indicators[arm == 0]
    mean_diff = treated.mean(axis=0) - control.mean(axis=0)
    pooled_cov = (np.cov(treated.T, ddof=0) + np.cov(control.T, ddof=0)) / 2
    assert len(balance) == 9 and not balance.balanced.any()
    distance = np.sqrt(mean_diff @ np.linalg.solve(pooled_cov, mean_diff))
    assert balance.variable_smd["ward is null"] == pytest.approx(distance)
    assert balance.variable_smd["night=true"] == pytest.approx(
        balance.smd["night=true"]
    )


def test_high_cardinality_plan_avoids_windows_and_python(spark):
    df = spark.range(600_000).selectExpr(
        "id % 2 AS arm", "greatest(id DIV 2, 99999) AS ward"
    )
    balance = level_balance(df, "arm", ["ward"])
    assert not any(
        node in get_physical_plan(balance)
        for node in ("Window", "Python", "SinglePartition")
    )
    assert_rows(
        balance.groupBy("variable_smd", "balanced").count(), [(0.0, True, 200_001)]
    )


def test_variable_smd_is_null_for_empty_arm_or_disjoint_levels(spark):
    df = spark.range(9).selectExpr("nullif(id % 3, 2) AS arm", "id % 3 AS ward")
    disjoint = level_balance(df, "arm", ["ward"]).select(
        "level", "n_treated", "variable_smd"
    )
    assert_rows(disjoint, [("ward=0", 0, None), ("ward=1", 3, None)])
    treated_only = level_balance(df.where("arm = 1"), "arm", ["ward"])
    assert_rows(treated_only, [("ward", "ward=1", 3, 0, 1.0, None, None, None, None)])
