"""Mergeable aggregates that support partial aggregation.

Merging partial results lets operators spread a hot key over many tasks with exact results, and
lets several sources share a single shuffle.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortspark.functions.values import as_column, indicator


@dataclass(frozen=True)
class Measure:
    """A mergeable aggregate of a per-row ``value`` expression.

    ``merge`` aggregates values across rows, and ``combine`` merges two partial results.
    """

    value: Column
    merge: Callable[[Column | str], Column]
    combine: Callable[[Column | str, Column | str], Column]


Measures = Mapping[str, Measure]


def min_measure(value: Column | str) -> Measure:
    """Return a measure that computes the minimum.

    For ``struct(time, value)`` it selects the earliest time, breaking ties by lowest value.
    """
    return Measure(as_column(value), F.min, F.least)


def highest(value: Column | str) -> Measure:
    """Return a measure that computes the maximum."""
    return Measure(as_column(value), F.max, F.greatest)


def any_measure(condition: Column | str) -> Measure:
    """Return a measure that is 1 if any row satisfies the condition, else 0."""
    return highest(indicator(condition))


def total(value: Column | str) -> Measure:
    """Return a measure that computes the sum."""
    return Measure(
        as_column(value), F.sum, lambda a, b: F.zeroifnull(a) + F.zeroifnull(b)
    )


@dataclass(frozen=True)
class PartialAggregates:
    """Rows of ``keys`` and values of ``measures``, which have yet to be merged per key."""

    rows: DataFrame
    keys: Sequence[str]
    measures: Measures

    @classmethod
    def of(cls, df: DataFrame, keys: Sequence[str], measures: Measures) -> Self:
        """Build partial aggregates by selecting each row's keys and measure values."""
        values = [measure.value for measure in measures.values()]
        return cls(df.select(*keys, *values).toDF(*keys, *measures), keys, measures)


def merged(first: PartialAggregates, *others: PartialAggregates) -> DataFrame:
    """Merge partial aggregates into one row per key. A measure with no input for a key is null.

    All sources share a single aggregation, with partial aggregation before the shuffle.
    """
    union_df, measures = first.rows, dict(first.measures)
    for other in others:
        union_df = union_df.unionByName(other.rows, allowMissingColumns=True)
        measures |= other.measures
    agg_exprs = [measure.merge(name) for name, measure in measures.items()]
    return union_df.groupBy(*first.keys).agg(*agg_exprs).toDF(*first.keys, *measures)


def aggregate_measures(
    df: DataFrame, keys: Sequence[str], measures: Measures
) -> DataFrame:
    """Group by ``keys`` and compute each measure."""
    return merged(PartialAggregates.of(df, keys, measures))
