"""Acute kidney injury (AKI) before and after the landmark, from KDIGO stage assessments."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortspark.functions.times import clock_hours_between
from cohortspark.operators.event_windows import TimeWindow, window_join
from cohortspark.operators.features import attach
from cohortspark.operators.measures import (
    PartialAggregates,
    highest,
    min_measure,
    merged,
    any_measure,
)
from cohortspark.plans.cohort.study import Study
from cohortspark.plans.spec import OUTCOME

OUTCOME_COLUMNS = (OUTCOME, "first_aki_time", "max_aki_stage", "hours_to_event")


def _is_injury(study: Study) -> Column:
    return F.expr(f"aki_stage >= {study.spec.min_aki_stage:d}")


def aggregate_aki_stages(
    study: Study, stays: DataFrame, injuries_only: bool = False
) -> PartialAggregates:
    """Compute all AKI measures in a single pass over the assessments.

    ``aki_baseline`` is 1 for AKI at baseline. ``first_aki_time`` and ``max_aki_stage`` cover AKI
    during follow-up. ``followed_up`` is 1 for any follow-up assessment, which distinguishes "no
    AKI" from "no data"; callers that don't need it can set ``injuries_only`` to join fewer rows.
    """
    assessments = study.sources.read("kdigo_stages")
    is_aki = _is_injury(study)
    if injuries_only:
        assessments = assessments.filter(is_aki)
    window = TimeWindow.between("icu_intime", F.greatest(study.landmark, "icu_outtime"))
    joined = window_join(
        stays, assessments, on="stay_id", time="charttime", window=window
    )
    joined = joined.withColumns(
        {"injury": is_aki, "late": study.follow_up.contains("charttime")}
    )
    measures = {
        "aki_baseline": any_measure(F.expr("injury AND late IS NOT TRUE")),
        "followed_up": any_measure("late"),
        "first_aki_time": min_measure(F.expr("IF(injury AND late, charttime, NULL)")),
        "max_aki_stage": highest(F.expr("IF(injury AND late, aki_stage, NULL)")),
    }
    return PartialAggregates.of(joined, study.summary_keys, measures)


def with_outcome(study: Study, stays: DataFrame) -> DataFrame:
    """Add the remaining ``OUTCOME_COLUMNS`` to stays with the ``aggregate_aki_stages`` columns.

    ``hours_to_event`` runs from the landmark to AKI onset, or to discharge if there is no AKI.
    """
    end_of_risk = F.coalesce("first_aki_time", "icu_outtime")
    return stays.withColumns(
        {
            OUTCOME: F.expr("int(first_aki_time IS NOT NULL)"),
            "hours_to_event": clock_hours_between(study.landmark, end_of_risk),
        }
    )


def outcome(study: Study, stays: DataFrame, summarised: bool = False) -> DataFrame:
    """Return every stay with its outcome: AKI after the landmark and up to ICU discharge.

    Set ``summarised`` if ``stays`` already has ``first_aki_time`` and ``max_aki_stage``.
    """
    if not summarised:
        stays = attach(
            stays,
            study.unit,
            merged(aggregate_aki_stages(study, stays, injuries_only=True)),
        )
    return with_outcome(study, stays).selectExpr(*study.unit, *OUTCOME_COLUMNS)


def assessment_coverage(study: Study, stays: DataFrame) -> DataFrame:
    """Return each stay's count of follow-up assessment times, the latest time and AKI status."""
    assessments = study.sources.read("kdigo_stages")
    joined = window_join(
        stays, assessments, on="stay_id", time="charttime", window=study.follow_up
    )
    coverage = joined.groupBy(*study.unit).agg(
        F.count_distinct("charttime").alias("n_times"),
        F.max("charttime").alias("last_time"),
        F.when(F.bool_or(_is_injury(study)), "event")
        .otherwise("no_event")
        .alias("status"),
    )
    return attach(stays, study.unit, coverage).selectExpr(
        *study.unit,
        "coalesce(n_times, 0) AS n_times",
        "last_time",
        "coalesce(status, 'no_data') AS status",
    )
