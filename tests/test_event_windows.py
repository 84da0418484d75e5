import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from cohortspark.operators.crowding import KeySkew
from cohortspark.operators.event_windows import (
    TimeWindow,
    window_contributions,
    window_join,
)
from cohortspark.operators.measures import highest, min_measure, merged, total
from cohortspark.session import create_small_dataframe
from tests.compare import assert_rows

DAY = timedelta(days=1)

WINDOWS = {
    "first hours": (
        lambda: TimeWindow.first_hours("start", 24),
        lambda start, end, time: start and start <= time <= start + DAY,
    ),
    "after": (
        lambda: TimeWindow.after("start", "end"),
        lambda start, end, time: start and end and start < time <= end,
    ),
    "through": (
        lambda: TimeWindow.through("end"),
        lambda start, end, time: end and time <= end,
    ),
    "any time": (TimeWindow, lambda start, end, time: True),
}


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(1)
    origin = datetime(1969, 12, 20)
    units = [
        (-1, 0, None, origin),
        (-2, 0, origin, None),
        (-3, None, origin, origin + DAY),
    ]
    units += [
        (-4, 0, origin, datetime(9999, 12, 31)),
        (-5, 1, origin, datetime(9999, 12, 31)),
    ]
    events = [
        (0, None, "a", 1),
        (None, origin, "a", 1),
        (1, datetime(2500, 1, 1), "a", 1),
    ]
    for unit in range(90):
        key = rng.choice([0, rng.randrange(40)])
        start = origin + rng.uniform(0, 20) * DAY
        end = start + rng.uniform(-1, 9) * DAY
        units.append((unit, key, start, end))
        for boundary in (start, start + DAY, end):
            for offset in (-1, 0, 0, 1):
                time = boundary + timedelta(microseconds=offset)
                events.append((key, time, rng.choice(["a", None]), rng.randrange(1000)))
    return units, events


@pytest.fixture(scope="module")
def frames(spark, rows):
    units, events = rows
    return (
        create_small_dataframe(
            spark, units, "unit int, key int, start timestamp_ntz, end timestamp_ntz"
        ),
        create_small_dataframe(
            spark, events, "key int, time timestamp_ntz, kind string, value int"
        ),
    )


def brute_force_window_join(rows, in_window):
    return [
        (unit, kind, time, value)
        for unit, key, start, end in rows[0]
        for event_key, time, kind, value in rows[1]
        if key is not None and key == event_key and time and in_window(start, end, time)
    ]


@pytest.mark.parametrize("name", WINDOWS)
def test_window_join_matches_brute_force(rows, frames, name):
    make_window, in_window = WINDOWS[name]
    pairs = window_join(*frames, on="key", time="time", window=make_window())
    assert_rows(
        pairs.select("unit", "kind", "time", "value"),
        brute_force_window_join(rows, in_window),
    )


@pytest.mark.parametrize("max_units", [0, 10])
@pytest.mark.parametrize("name", WINDOWS)
def test_tiled_aggregation_matches_brute_force(rows, frames, name, max_units):
    make_window, in_window = WINDOWS[name]
    groups = {}
    for unit, kind, time, value in brute_force_window_join(rows, in_window):
        groups.setdefault((unit, kind), []).append((time, value))
    measures = {
        "n": total(F.lit(1)),
        "first": min_measure(F.struct("time", "value")),
        "top": highest("value"),
    }
    skew = KeySkew.among(frames[0], "key", max_units)
    join_kwargs = {
        "unit": ["unit"],
        "on": skew,
        "time": "time",
        "window": make_window(),
        "by": ["kind"],
    }
    result = merged(window_contributions(*frames, measures, **join_kwargs))
    assert skew.keys is not None
    assert_rows(
        result.select("unit", "kind", "n", "first.value", "top"),
        [
            (*key, len(events), min(events)[1], max(v for _, v in events))
            for key, events in groups.items()
        ],
    )


def test_hot_key_is_aggregated_without_materialising_billions_of_pairs(spark):
    n = 60_000
    timestamp_expr = "TIMESTAMP_NTZ '2024-01-01' + id * INTERVAL 1 SECOND"
    units = spark.range(n).selectExpr("id", "1 AS key", f"{timestamp_expr} AS start")
    events = spark.range(n).selectExpr("1 AS key", f"{timestamp_expr} AS time")
    window = TimeWindow.first_hours("start", 24)
    join_kwargs = {"unit": ["id"], "on": "key", "time": "time", "window": window}
    counts = merged(
        window_contributions(units, events, {"later": total(F.lit(1))}, **join_kwargs)
    )
    assert counts.filter(f"later = {n} - id").count() == n
