"""Range-join events to units (stays, signups, ...) on a join key and a per-unit time window.

Two kinds of skew are handled. A key with many events is salted by event date to spread it across
tasks. A key that also has many units would make the join quadratic, so its events are
pre-aggregated into hierarchical time tiles and each unit reads a bounded number of tiles.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortspark.functions.times import to_microseconds, add_hours
from cohortspark.functions.values import all_of, as_column, quoted
from cohortspark.operators.crowding import KeySkew
from cohortspark.operators.measures import (
    PartialAggregates,
    Measures,
    aggregate_measures,
)

# Events are salted by time buckets of this many days. Smaller buckets would spread a skewed key
# further, but replicate more units to a second salt.
_SPAN_DAYS = 4

# Each tile contains 64 child tiles, down to one microsecond. Ten levels cover 36,000 years.
_TILE_BITS = 6
_TILE_LEVELS = 10
_TILE_SHIFTS = (
    f"explode(sequence(0, {_TILE_BITS * (_TILE_LEVELS - 1)}, {_TILE_BITS})) AS _shift"
)
_MAX_TIME_OFFSET = 2 ** (_TILE_BITS * _TILE_LEVELS) - 1


@dataclass(frozen=True)
class TimeWindow:
    """A time range computed from a unit's columns. The end is always inclusive.

    A bound of None leaves that side unbounded, while a null value makes the window empty. ``slots``
    is the number of salts per key, and therefore also the maximum number of copies that a join
    makes of a unit. It never affects the result.
    """

    start: Column | None = None
    end: Column | None = None
    include_start: bool = True
    slots: int = 8

    @classmethod
    def first_hours(cls, anchor: Column | str, hours: Column | int) -> Self:
        """Create a window from ``anchor`` to ``hours`` hours later, inclusive of both bounds."""
        return cls(as_column(anchor), add_hours(anchor, hours), slots=4096)

    @classmethod
    def between(cls, start: Column | str, end: Column | str) -> Self:
        """Create a window from ``start`` to ``end``, inclusive of both bounds."""
        return cls(as_column(start), as_column(end), slots=64)

    @classmethod
    def after(cls, start: Column | str, end: Column | str) -> Self:
        """Create a window from ``start`` (exclusive) to ``end`` (inclusive)."""
        return replace(cls.between(start, end), include_start=False)

    @classmethod
    def through(cls, end: Column | str) -> Self:
        """Create a window up to and including ``end``, with no lower bound."""
        return cls(end=as_column(end))

    def contains(self, time: Column | str) -> Column:
        """Return whether ``time`` falls within the window. Never true for null."""
        time = as_column(time)
        conditions = []
        if self.start is not None:
            conditions.append(
                time >= self.start if self.include_start else time > self.start
            )
        if self.end is not None:
            conditions.append(time <= self.end)
        return all_of(conditions or [F.isnotnull(time)])


def window_join(
    units: DataFrame,
    events: DataFrame,
    *,
    on: str,
    time: str,
    window: TimeWindow,
    all_events: bool = False,
) -> DataFrame:
    """Join each unit to the events that share its ``on`` key and fall within its window.

    The join key includes a salt (``_slot``) derived from the event date. This spreads out skewed
    keys and avoids comparing a unit with events from other weeks. Adaptive query execution can
    still split an oversized partition, because no later step relies on the join's partitioning.

    With ``all_events``, unmatched events are kept, with nulls for the unit's non-key columns.
    """
    columns = [quoted(name) for name in units.columns]
    max_salt = window.slots - 1
    buckets = f"sequence(0L, {max_salt})"
    if window.start is not None and window.end is not None:
        units = units.withColumns({"_start": window.start, "_end": window.end})
        first = _time_bucket_sql("_start")
        last = _time_bucket_sql("_end")
        buckets = f"IF(_start <= _end, sequence({first}, least({last}, {first} + {max_salt})), NULL)"
    salted_units = units.selectExpr(
        *columns, f"explode({buckets}) AS _span"
    ).selectExpr(*columns, f"pmod(_span, {window.slots}) AS _slot")
    # A non-nullable salt is computed once per event, rather than again for an inferred null check.
    salt = f"coalesce(pmod({_time_bucket_sql(quoted(time))}, {window.slots}), -1)"
    salted_events = events.selectExpr("*", f"{salt} AS _slot")
    salted_units = salted_units.withColumnsRenamed({on: "_key", "_slot": "_unit_slot"})
    join_condition = F.expr(
        f"{quoted(on)} = _key AND _slot = _unit_slot"
    ) & window.contains(time)
    joined = salted_events.join(
        salted_units, join_condition, "left" if all_events else "inner"
    )
    return joined.drop("_key", "_slot", "_unit_slot")


def window_contributions(
    units: DataFrame,
    events: DataFrame,
    measures: Measures,
    *,
    unit: Sequence[str],
    on: str | KeySkew,
    time: str,
    window: TimeWindow,
    by: Sequence[str] = (),
) -> PartialAggregates:
    """Compute partial aggregates of the events in each unit's window, per ``by`` group.

    The ``unit`` columns identify a unit, while ``by`` and the measures may only use event columns.
    ``on`` is the join key, or its ``KeySkew`` if that has already been computed.
    """
    skew = on if isinstance(on, KeySkew) else KeySkew.among(units, on)
    on, keys = skew.on, [*unit, *by]

    def aggregate_via_join(
        units_df: DataFrame, events_df: DataFrame
    ) -> PartialAggregates:
        joined = window_join(units_df, events_df, on=on, time=time, window=window)
        return PartialAggregates.of(joined, keys, measures)

    if skew.keys is None:
        return aggregate_via_join(units, events)
    skewed_units, other_units = skew.split(units)
    skewed_events, other_events = skew.split(events)
    tiles = _aggregate_event_tiles(skewed_events, measures, [on, *by], time)
    probes = _build_tile_probes(skewed_units, [*unit, on], window)
    matched_tiles = probes.join(tiles, [on, "_shift", "_parent"]).filter(
        "_tile BETWEEN _first AND _last"
    )
    partials = aggregate_via_join(other_units, other_events)
    return replace(
        partials, rows=partials.rows.union(matched_tiles.select(*keys, *measures))
    )


def _time_bucket_sql(time: str) -> str:
    return f"(unix_date(date({time})) DIV {_SPAN_DAYS})"


def _aggregate_event_tiles(
    events: DataFrame, measures: Measures, keys: list[str], time: str
) -> DataFrame:
    """Aggregate the measures for every non-empty tile at every level."""
    tiled_events = (
        events.filter(F.isnotnull(time))
        .withColumn("_instant", to_microseconds(time))
        .selectExpr("*", _TILE_SHIFTS)
        .selectExpr("*", "shiftright(_instant, _shift) AS _tile")
    )
    tiles = aggregate_measures(tiled_events, ["_tile", "_shift", *keys], measures)
    return tiles.withColumn("_parent", F.shiftright("_tile", _TILE_BITS))


def _build_tile_probes(
    units: DataFrame, keys: list[str], window: TimeWindow
) -> DataFrame:
    """Return the range of tiles (``_first`` to ``_last``) fully inside each unit's window, per level.

    A tile is only needed if its parent is not fully inside the window, in which case the parent
    contains one of the two timestamps just outside it. Across all levels, these tiles cover the
    window exactly once.
    """
    exclusive_start = F.lit(-_MAX_TIME_OFFSET)
    exclusive_end = F.lit(_MAX_TIME_OFFSET)
    if window.start is not None:
        exclusive_start = to_microseconds(window.start) - int(window.include_start)
    if window.end is not None:
        exclusive_end = to_microseconds(window.end) + 1
    left, right = (
        f"shiftright({bound}, _shift + {_TILE_BITS})"
        for bound in ("_before", "_beyond")
    )
    parents = f"IF({left} = {right}, array({left}), array({left}, {right}))"
    return (
        units.select(
            *dict.fromkeys(keys),
            exclusive_start.alias("_before"),
            exclusive_end.alias("_beyond"),
        )
        .selectExpr("*", _TILE_SHIFTS)
        .withColumn("_first", F.expr("shiftright(_before, _shift) + 1"))
        .withColumn("_last", F.expr("shiftright(_beyond, _shift) - 1"))
        .filter("_first <= _last")
        .selectExpr("*", f"explode({parents}) AS _parent")
    )
