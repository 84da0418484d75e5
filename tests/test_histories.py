"""Tests for time-varying treatment weights, using simulated data with a known effect."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from cohortspark.operators.histories import (
    PREVIOUS_TREATMENT,
    pooled_odds_ratio,
    add_stabilised_weights,
)
from cohortspark.operators.row_blocks import RowBlocks
from tests import brute_force
from tests.compare import assert_rows

COLUMN_ROLES = "id", "day", "dosed", ["sick"]
TRUE_ODDS_RATIO = 0.5


@pytest.fixture(scope="module")
def ward():
    """Simulate patient-days where sickness makes both treatment and events more likely.

    Treatment halves the odds of an event and lowers the probability of sickness the next day.
    """
    rng = np.random.default_rng(5)
    ids = np.arange(12_000)
    days = []
    dosed = np.zeros(len(ids))
    for day in range(1, 5):
        sick = rng.random(len(ids)) < 0.5 - 0.2 * dosed
        dosed = rng.logistic(2 * sick + dosed - 1.5) > 0
        event = rng.logistic(2 * sick + np.log(TRUE_ODDS_RATIO) * dosed - 4) > 0
        flags = {"sick": sick * 1.0, "dosed": dosed * 1, "event": event * 1}
        days.append(pd.DataFrame({"id": ids, "day": day, **flags}))
        ids, dosed = ids[~event], dosed[~event]
    return pd.concat(days, ignore_index=True)


def to_spark_df(spark, rows: pd.DataFrame):
    return spark.createDataFrame(pa.Table.from_pandas(rows, preserve_index=False))


def test_weighting_recovers_effect_missed_by_unweighted_estimate(spark, ward):
    patient_days = add_stabilised_weights(to_spark_df(spark, ward), *COLUMN_ROLES)
    unweighted, weighted = (
        pooled_odds_ratio(
            patient_days, "id", "dosed", "event", ["day", PREVIOUS_TREATMENT], weight
        ).first()
        for weight in (F.lit(1), F.col("weight"))
    )
    assert weighted.ci_low < TRUE_ODDS_RATIO < weighted.ci_high < unweighted.ci_low
    assert weighted.mean_weight == pytest.approx(1, abs=0.02)


def test_history_is_truncated_at_first_gap(spark, ward):
    rows = ward[ward.id < 600].sample(frac=1, random_state=1)
    is_gap = (rows.id % 7 == 0) & (rows.day == 2)
    periods = to_spark_df(spark, rows.assign(sick=rows.sick.mask(is_gap, np.inf)))
    null_id_rows = periods.limit(5).withColumn("id", F.lit(None))
    expected = brute_force.compute_history_weights(
        rows[(rows.id % 7 != 0) | (rows.day < 2)], *COLUMN_ROLES
    )
    result = add_stabilised_weights(periods.union(null_id_rows), *COLUMN_ROLES)
    assert_rows(
        result, expected[result.columns].itertuples(index=False), tolerance=1e-6
    )


def test_variance_matches_per_unit_perturbation(spark, ward):
    rows = ward[ward.id < 300].assign(weight=lambda rows: (rows.id + rows.day) % 5 / 2)
    rows["shift"] = [None if unit_id % 3 else "night" for unit_id in rows.id]
    roles = "id", "dosed", "event", ["day", "shift"]
    result = pooled_odds_ratio(to_spark_df(spark, rows), *roles, F.col("weight"))
    assert_rows(
        result,
        [brute_force.mantel_haenszel_odds_ratio(rows[rows.weight > 0], *roles)],
        tolerance=1e-6,
    )


def test_estimates_are_null_without_rows_or_events(spark, ward):
    no_events_df = to_spark_df(spark, ward[:50].assign(event=0))
    roles = ("id", "dosed", "event", ["day"])
    null_estimates = (None,) * 4
    assert_rows(
        pooled_odds_ratio(no_events_df, *roles, F.lit(2)),
        [(50, 50, 2.0, 2.0, *null_estimates)],
    )
    result = pooled_odds_ratio(
        add_stabilised_weights(no_events_df.limit(0), *COLUMN_ROLES),
        *roles,
        F.col("weight"),
    )
    assert_rows(result, [(0, 0, None, None, *null_estimates)])


def test_row_blocks_keep_unit_periods_contiguous(spark):
    periods = spark.range(300).selectExpr("id % 100 AS unit", "id DIV 100 AS period")
    blocks = RowBlocks(periods, ["unit", "period"], ["unit", "period"], partitions=4)
    n_consecutive = blocks.reduce(
        lambda block: np.array([np.sum(np.diff(block[1]) == 1)], float)
    )
    blocks.release()
    assert n_consecutive == [200]
