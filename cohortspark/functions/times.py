"""Arithmetic on timestamps without a time zone (``TIMESTAMP_NTZ``).

``date_trunc`` and ``timestampdiff`` convert through the session time zone, which shifts timestamps
that fall in a daylight-saving gap. This module uses only interval arithmetic to avoid that.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from cohortspark.functions.values import as_column

_ORIGIN = "TIMESTAMP_NTZ '0001-01-01 00:00:00'"
_MICROS_PER_HOUR = 3_600_000_000


def _whole_units_between(start: Column | str, end: Column | str, unit: str) -> Column:
    return F.call_function(
        "div", as_column(end) - as_column(start), F.expr(f"INTERVAL 1 {unit}")
    )


def add_hours(time: Column | str, hours: Column | int) -> Column:
    """Add the given number of hours to a timestamp."""
    if isinstance(hours, Column):
        return as_column(time) + F.expr("INTERVAL 1 HOUR") * hours
    return as_column(time) + F.expr(f"INTERVAL {hours:d} HOURS")


def to_microseconds(time: Column | str) -> Column:
    """Convert a timestamp to microseconds since 0001-01-01 00:00:00."""
    return _whole_units_between(F.expr(_ORIGIN), time, "MICROSECOND")


def time_of_microsecond(number: int) -> Column:
    """Convert microseconds to a constant timestamp. Inverse of ``to_microseconds``."""
    return F.expr(f"{_ORIGIN} + INTERVAL 1 MICROSECOND * {number:d}L")


def start_of_day(date: Column | str) -> Column:
    """Convert a date to a timestamp at 00:00."""
    return as_column(date).cast("timestamp_ntz")


def clock_hours_between(start: Column | str, end: Column | str) -> Column:
    """Count hours between timestamps truncated to the hour, so 10:59 to 11:01 gives 1."""
    origin = F.expr(_ORIGIN)
    return _whole_units_between(origin, end, "HOUR") - _whole_units_between(
        origin, start, "HOUR"
    )


def elapsed_hours(start: Column | str, end: Column | str) -> Column:
    """Return the exact duration in fractional hours, negative if ``end`` precedes ``start``."""
    return _whole_units_between(start, end, "MICROSECOND") / _MICROS_PER_HOUR


def calendar_period(time: Column | str, period_months: int) -> Column:
    """Return the start of the timestamp's calendar period as yyyymm, or 0 for null."""
    date = as_column(time).cast("date")
    first_month = F.month(date) - (F.month(date) - 1) % period_months
    return F.coalesce(F.year(date) * 100 + first_month, F.lit(0))
