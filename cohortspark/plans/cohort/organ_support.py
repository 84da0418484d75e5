"""Dialysis and invasive ventilation at baseline."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortspark.functions.values import indicator
from cohortspark.operators.event_windows import TimeWindow, window_join
from cohortspark.operators.measures import (
    PartialAggregates,
    highest,
    min_measure,
    any_measure,
)
from cohortspark.plans.cohort.study import Study


def dialysis(study: Study, stays: DataFrame) -> PartialAggregates:
    """Compute ``rrt_baseline``, which is 1 for active dialysis in the baseline window."""
    support = study.sources.read(
        "organ_support", "stay_id", "charttime", "dialysis_active"
    )
    active_dialysis = support.filter("dialysis_active = 1")
    measures = {"rrt_baseline": highest(F.lit(1))}
    return study.in_baseline(
        stays, active_dialysis, measures, on="stay_id", time="charttime"
    )


def ventilation_start(study: Study) -> PartialAggregates:
    """Compute the earliest invasive ventilation time for each stay.

    Ventilation counts no matter how long before ICU admission it began, so only the earliest start
    is needed and the episodes do not have to be joined to the stays.
    """
    support = study.sources.read(
        "organ_support", "stay_id", "charttime", "ventilation_status"
    )
    episodes = support.filter(
        F.col("ventilation_status") == study.spec.ventilation_status
    )
    return PartialAggregates.of(
        episodes, ["stay_id"], {"ventilation_start": min_measure("charttime")}
    )


def dialysis_and_ventilation(study: Study, stays: DataFrame) -> PartialAggregates:
    """Compute ``dialysis`` and ``ventilation_start`` in one scan, for a single-landmark study."""
    is_dialysis = F.expr("dialysis_active = 1")
    is_ventilation = F.col("ventilation_status") == study.spec.ventilation_status
    support = study.sources.read("organ_support").filter(is_dialysis | is_ventilation)
    joined = window_join(
        stays,
        support,
        on="stay_id",
        time="charttime",
        window=study.baseline,
        all_events=True,
    )
    measures = {
        "rrt_baseline": any_measure(is_dialysis & F.isnotnull("icu_intime")),
        "ventilation_start": min_measure(F.when(is_ventilation, F.col("charttime"))),
    }
    return PartialAggregates.of(joined, ["stay_id"], measures)


def with_ventilation(study: Study, stays: DataFrame) -> DataFrame:
    """Add ``ventilation`` (0/1) to stays that have a ``ventilation_start`` column."""
    started_by_landmark = TimeWindow.through(study.landmark).contains(
        "ventilation_start"
    )
    return stays.withColumn("ventilation", indicator(started_by_landmark))
