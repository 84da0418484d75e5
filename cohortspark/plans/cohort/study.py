"""Shared inputs for all study variables: sources, definitions and per-stay time windows."""

from collections.abc import Sequence
from dataclasses import dataclass, field, replace
from functools import cached_property
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortspark.functions.times import add_hours
from cohortspark.functions.values import any_of
from cohortspark.operators.crowding import KeySkew
from cohortspark.operators.event_windows import TimeWindow, window_contributions
from cohortspark.operators.measures import PartialAggregates, Measures
from cohortspark.operators.time_spans import TimeSpans
from cohortspark.plans.spec import DEFAULT, CohortSpec, StudySpec
from cohortspark.sources.tables import Source, Sources

LANDMARK_COLUMN = "landmark_hours"


@dataclass(frozen=True)
class Study:
    """The source tables and cohort definitions of a study.

    If ``landmarks`` is set, it overrides the baseline length in ``spec`` and every stay appears
    once per landmark. A single pass over the events then covers several study designs.
    """

    sources: Sources
    spec: CohortSpec = DEFAULT.cohort
    landmarks: tuple[int, ...] = ()
    carried: tuple[str, ...] = ()
    _crowding: dict[str, KeySkew] = field(default_factory=dict, repr=False)

    @classmethod
    def open(
        cls, spark: SparkSession, source: Source, spec: StudySpec = DEFAULT
    ) -> Self:
        """Create a study from a directory of tables or from existing sources."""
        return cls(Sources.of(spark, source), spec.cohort)

    def replacing(self, **events: DataFrame) -> Self:
        """Return a copy with the given event tables replaced and the same stays."""
        return replace(self, sources=self.sources.replacing(**events))

    def carrying(self, *columns: str) -> Self:
        """Return a copy that passes the given stay columns through every event aggregation.

        This avoids joining aggregates back to the stays when only stays with events are needed.
        """
        return replace(self, carried=columns)

    @property
    def spark(self) -> SparkSession:
        """The session that the sources belong to."""
        return self.sources.spark

    @property
    def unit(self) -> list[str]:
        """The key columns of any per-stay table."""
        return ["stay_id", LANDMARK_COLUMN] if self.landmarks else ["stay_id"]

    @property
    def summary_keys(self) -> list[str]:
        """The grouping keys for event aggregations."""
        return [*self.unit, *self.carried]

    @property
    def landmark_hours(self) -> Column | int:
        """The length of the baseline window in hours."""
        return F.col(LANDMARK_COLUMN) if self.landmarks else self.spec.landmark_hours

    @cached_property
    def landmark(self) -> Column:
        """The timestamp that separates baseline from follow-up."""
        return add_hours("icu_intime", self.landmark_hours)

    @cached_property
    def baseline(self) -> TimeWindow:
        """The window from ICU admission to the landmark, inclusive at both ends."""
        return TimeWindow.first_hours("icu_intime", self.landmark_hours)

    @cached_property
    def follow_up(self) -> TimeWindow:
        """The window from the landmark (exclusive) to ICU discharge (inclusive)."""
        return TimeWindow.after(self.landmark, "icu_outtime")

    def stays(self, *columns: str) -> DataFrame:
        """Read all ICU stays, eligible or not, with their IDs, timestamps and any extra columns."""
        base_columns = ("stay_id", "subject_id", "hadm_id", "icu_intime", "icu_outtime")
        stays = self.sources.read(
            "icustay_detail", *dict.fromkeys(base_columns + columns)
        )
        if self.landmarks:
            return stays.withColumn(
                LANDMARK_COLUMN, F.explode(F.lit(list(self.landmarks)))
            )
        return stays

    def stays_around(self, stays: DataFrame, events: DataFrame, time: str) -> DataFrame:
        """Filter to stays whose baseline or follow-up overlaps the days of the given events.

        For a batch of recent events with a few late-arriving ones, this selects a small fraction
        of all stays, and the filter is pushed down to the scan.
        """
        admit_time = F.col("icu_intime")
        max_hours = max(self.landmarks or [self.spec.landmark_hours])

        def overlaps(start: Column, end: Column) -> Column:
            not_ended = (admit_time >= add_hours(start, -max_hours)) | (
                F.col("icu_outtime") >= start
            )
            return (admit_time <= end) & not_ended

        return stays.filter(
            any_of(overlaps(*span) for span in TimeSpans.of(events, time).bounds())
        )

    def in_baseline(
        self,
        stays: DataFrame,
        events: DataFrame,
        measures: Measures,
        *,
        on: str,
        time: str,
        by: Sequence[str] = (),
    ) -> PartialAggregates:
        """Compute partial aggregates of the events in each stay's baseline window."""
        return window_contributions(
            stays,
            events,
            measures,
            unit=self.summary_keys,
            on=self.crowding_of(on),
            time=time,
            window=self.baseline,
            by=by,
        )

    def attach_admissions(self, stays: DataFrame, admissions: DataFrame) -> DataFrame:
        """Left join admission columns to each stay, leaving nulls where there is no match."""
        return self.crowding_of("hadm_id").attach(stays, admissions, "stay_id")

    def crowding_of(self, on: str) -> KeySkew:
        """Return the skewed values of a join key: patients or admissions with very many stays."""
        if on == "stay_id":
            return KeySkew(on)
        if on not in self._crowding:
            self._crowding[on] = KeySkew.among(
                self.sources.read("icustay_detail", on), on
            )
        return self._crowding[on]
