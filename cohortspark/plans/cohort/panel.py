"""Daily follow-up panel (one row per stay and day) for time-varying treatment after the landmark.

Each day is joined only to the events since the previous day, so an event matches at most two days
of a stay. A running window then forward-fills the latest values as of each day's start.
"""

from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortspark.functions.times import to_microseconds, add_hours
from cohortspark.functions.values import indicator
from cohortspark.operators.event_windows import TimeWindow, window_contributions
from cohortspark.operators.measures import PartialAggregates, Measures, highest, merged
from cohortspark.plans.cohort.doses import classify_doses
from cohortspark.plans.cohort.labs import CREATININE, get_finite_lab_results
from cohortspark.plans.cohort.study import Study
from cohortspark.plans.spec import DOSE_SOURCES, OUTCOME
from cohortspark.sources.schemas import STAY_JOIN_KEYS

_DAY_KEY = ["stay_id", "followup_day"]
_MICROS_PER_DAY = 86_400_000_000


def days_at_risk(study: Study, stays: DataFrame) -> DataFrame:
    """Explode each stay into days from the landmark to ``first_aki_time``, or discharge if null.

    A day is included if it starts strictly before that end time. The last day is truncated to it.
    """
    end_time = F.coalesce("first_aki_time", "icu_outtime")
    with_duration = stays.withColumn(
        "_span", to_microseconds(end_time) - to_microseconds(study.landmark)
    )
    day_expr = f"explode(sequence(1, int((_span - 1) DIV {_MICROS_PER_DAY} + 1))) AS followup_day"
    return (
        with_duration.filter("_span > 0")
        .selectExpr("* EXCEPT (_span)", day_expr)
        .withColumn(
            "day_start", add_hours(study.landmark, 24 * (F.col("followup_day") - 1))
        )
        .withColumn("day_end", F.least(add_hours("day_start", 24), end_time))
        .withColumn(OUTCOME, indicator(F.col("day_end") == F.col("first_aki_time")))
    )


def build_daily_panel(
    study: Study, cohort: DataFrame, outcome: DataFrame | None = None
) -> DataFrame:
    """Return the cohort's ``days_at_risk`` with treatment and creatinine as of each day's start.

    ``on_<treatment>`` is 1 if a dose began in the preceding 24 hours, and ``ever_<treatment>`` if
    one began since ICU admission. ``creatinine`` is the latest valid result since admission, with
    ties broken by the lowest value. All three ranges are inclusive, and rows with a null timestamp
    are ignored.

    ``outcome`` can be omitted if the cohort already has ``first_aki_time``.
    """
    if outcome is not None:
        cohort = cohort.join(outcome.select("stay_id", "first_aki_time"), "stay_id")
    days = days_at_risk(study, cohort)
    previous_day_start = add_hours("day_start", -24)
    window_start = F.when(F.col("followup_day") == 1, F.col("icu_intime")).otherwise(
        previous_day_start
    )
    intervals = days.select(
        *_DAY_KEY, "subject_id", "hadm_id", "day_start", window_start.alias("since")
    )
    window = replace(
        TimeWindow.between("since", "day_start"), slots=study.baseline.slots
    )

    def aggregate_by_day(
        source: str, events: DataFrame, time_col: str, measures: Measures
    ) -> PartialAggregates:
        key_skew = study.crowding_of(STAY_JOIN_KEYS[source])
        join_kwargs = {
            "unit": _DAY_KEY,
            "on": key_skew,
            "time": time_col,
            "window": window,
        }
        return window_contributions(intervals, events, measures, **join_kwargs)

    lab_results = get_finite_lab_results(study, CREATININE).filter("valuenum > 0")
    lab_measures = {
        "result": highest(F.expr("struct(charttime, -valuenum AS negated)"))
    }
    aggregates = [aggregate_by_day("labevents", lab_results, "charttime", lab_measures)]
    for source in DOSE_SOURCES:
        if drugs := [
            drug for drug in study.spec.treatment_drugs if source in drug.sources
        ]:
            doses = classify_doses(study.sources, source, drugs)
            aggregates.append(
                aggregate_by_day(
                    source, doses, "starttime", {"last_dose": highest("starttime")}
                )
            )

    running_window = Window.partitionBy("stay_id").orderBy("followup_day")
    treatment = study.spec.treatment
    forward_filled = days.join(merged(*aggregates), _DAY_KEY, "left").withColumns(
        {name: F.max(name).over(running_window) for name in ("result", "last_dose")}
    )
    return forward_filled.select(
        *_DAY_KEY,
        "day_start",
        "day_end",
        OUTCOME,
        indicator(F.col("last_dose") >= previous_day_start).alias(f"on_{treatment}"),
        indicator(F.isnotnull("last_dose")).alias(f"ever_{treatment}"),
        (-F.col("result.negated")).alias("creatinine"),
        F.col("result.charttime").alias("creatinine_time"),
    )
