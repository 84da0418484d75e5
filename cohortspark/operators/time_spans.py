"""Time ranges covered by a DataFrame, as filters that can be pushed down to another table's scan."""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortspark.functions.times import to_microseconds, time_of_microsecond
from cohortspark.functions.values import any_of, as_column

# Above this limit, the spans separated by the smallest gaps are merged.
_MAX_SPANS = 16
_MICROS_PER_DAY = 86_400_000_000


@dataclass(frozen=True)
class TimeSpans:
    """Closed intervals in microseconds. An outlying old row adds a span instead of widening one."""

    ranges: list[tuple[int, int]]

    @classmethod
    def of(
        cls, df: DataFrame, start: Column | str, end: Column | str | None = None
    ) -> Self:
        """Build spans covering each row's timestamp or range. Collects one row per calendar day."""
        start_us = to_microseconds(start)
        end_us = to_microseconds(start if end is None else end)
        by_day = df.filter(start_us <= end_us).groupBy(as_column(start).cast("date"))
        day_ranges = sorted(
            row[1:] for row in by_day.agg(F.min(start_us), F.max(end_us)).collect()
        )
        ranges = _joined(day_ranges, _MICROS_PER_DAY)
        if len(ranges) > _MAX_SPANS:
            gaps = sorted(
                later[0] - earlier[1] for earlier, later in zip(ranges, ranges[1:])
            )
            ranges = _joined(ranges, gaps[-_MAX_SPANS])
        return cls(ranges)

    def bounds(self) -> list[tuple[Column, Column]]:
        """Return the inclusive start and end timestamps of each span."""
        return [tuple(map(time_of_microsecond, span)) for span in self.ranges]

    def contain(self, time: str) -> Column:
        """Return a predicate that is true when the ``time`` column falls within any span."""
        return any_of(F.col(time).between(start, end) for start, end in self.bounds())


def _joined(ranges: list[tuple[int, int]], max_gap: int) -> list[tuple[int, int]]:
    """Merge sorted ranges that are at most ``max_gap`` apart."""
    merged = ranges[:1]
    for start, end in ranges[1:]:
        if start - merged[-1][1] <= max_gap:
            merged[-1] = merged[-1][0], max(merged[-1][1], end)
        else:
            merged.append((start, end))
    return merged
