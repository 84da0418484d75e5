"""Cohort selection: eligibility, baseline kidney function and exclusion rules.

The rules keep only patients who are alive with adequate kidney function at the landmark and are
observed afterwards. This ensures that treatment precedes the outcome for the whole cohort.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortspark.functions.clinical import egfr
from cohortspark.functions.times import clock_hours_between, start_of_day
from cohortspark.functions.values import finite
from cohortspark.operators.exclusions import (
    apply_exclusions,
    attrition,
    count_exclusions,
)
from cohortspark.operators.features import attach
from cohortspark.operators.measures import merged
from cohortspark.plans.cohort.kidneys import aggregate_aki_stages
from cohortspark.plans.cohort.labs import CREATININE, RDW, baseline_labs
from cohortspark.plans.cohort.organ_support import dialysis
from cohortspark.plans.cohort.study import Study
from cohortspark.session import run_together
from cohortspark.sources.schemas import get_study_columns

SELECTION_SOURCES = (
    "icustay_detail",
    "sepsis3",
    "labevents",
    "d_items",
    "organ_support",
    "kdigo_stages",
)

# The exclusion flags, in the order in which the attrition funnel applies them.
EXCLUSIONS = (
    "excl_icu_lt_24h",
    "excl_missing_creat",
    "excl_egfr_lt_15",
    "excl_rrt_baseline",
    "excl_aki_baseline",
    "excl_death_24h",
    "excl_no_aki_measurement",
)

STAY_COLUMNS = (
    "subject_id",
    "hadm_id",
    "stay_id",
    "gender",
    "admission_age",
    "race",
    "icu_intime",
    "icu_outtime",
    "los_icu",
    "hospital_expire_flag",
)
ELIGIBLE_COLUMNS = (*STAY_COLUMNS, "sofa_at_sepsis_onset")
COHORT_COLUMNS = (*ELIGIBLE_COLUMNS, "baseline_creat", "egfr_baseline")

# Columns that the covariate and outcome stages need from the events scanned during selection.
LATER_VALUES = (RDW, "first_aki_time", "max_aki_stage")

# Attrition funnel labels for the source population and the final step.
_POPULATION_CRITERION = "sepsis3_first_stay"
_FINAL_STEP_SUFFIX = " (cohorte final)"


def select_first_stays(study: Study) -> DataFrame:
    """Select the first ICU stay of each adult's first hospital admission.

    Events are joined to these rather than to the eligible stays, which avoids repeating the join
    with the sepsis table in every branch of the query plan.
    """
    return study.stays(
        *STAY_COLUMNS, "dod", "first_icu_stay", "first_hosp_stay"
    ).filter(
        "first_icu_stay AND first_hosp_stay AND NOT isnan(admission_age)"
        f" AND admission_age >= {study.spec.min_age}"
    )


def select_eligible_stays(study: Study) -> DataFrame:
    """Select the first stays that meet the sepsis definition, regardless of onset time."""
    study.sources.check(get_study_columns(["icustay_detail", "sepsis3"]))
    screened = study.sources.read("sepsis3", "stay_id", "sofa_score", "sepsis3")
    sepsis_stays = screened.filter("sepsis3").selectExpr(
        "stay_id", "sofa_score AS sofa_at_sepsis_onset"
    )
    return select_first_stays(study).join(sepsis_stays, "stay_id")


def add_baseline_kidney_function(study: Study, stays: DataFrame) -> DataFrame:
    """Add ``baseline_creat``, ``egfr_baseline`` and their two flags from the first creatinine."""
    creatinine = F.expr(f"{CREATININE}.baseline_creat")
    baseline_egfr = egfr(creatinine, finite("admission_age"), F.expr("gender = 'F'"))
    return stays.withColumns(
        {
            "baseline_creat": creatinine,
            "egfr_baseline": baseline_egfr,
            "excl_missing_creat": F.isnull(creatinine),
            "excl_egfr_lt_15": baseline_egfr < study.spec.min_egfr,
        }
    )


def build_staging_exclusion_flags() -> dict[str, Column]:
    """Build two flags from the ``aggregate_aki_stages`` columns, which are null if unassessed."""
    return {
        "excl_aki_baseline": F.expr("aki_baseline <=> 1"),
        "excl_no_aki_measurement": F.expr("NOT followed_up <=> 1"),
    }


def add_exclusion_flags(study: Study, labs: DataFrame, events: DataFrame) -> DataFrame:
    """Return the eligible stays with all exclusion flags and all columns of both per-stay tables.

    ``labs`` must hold the first creatinine, and ``events`` the merged dialysis and AKI aggregates.
    """
    flags = build_staging_exclusion_flags() | {
        "excl_icu_lt_24h": clock_hours_between("icu_intime", "icu_outtime")
        < study.landmark_hours,
        "excl_rrt_baseline": F.expr("rrt_baseline <=> 1"),
        "excl_death_24h": study.baseline.contains(start_of_day("dod")).eqNullSafe(True),
    }
    stays = attach(select_eligible_stays(study), study.unit, labs, events)
    return add_baseline_kidney_function(study, stays).withColumns(flags)


def build_raw_cohort(study: Study, with_later_values: bool = False) -> DataFrame:
    """Return every eligible stay with its baseline kidney function and exclusion flags.

    Set ``with_later_values`` to also return the ``LATER_VALUES`` columns from the same event scans.
    """
    study.sources.check(get_study_columns(SELECTION_SOURCES))
    stays = select_first_stays(study)
    lab_tests, extra_columns = (
        ([CREATININE, RDW], LATER_VALUES) if with_later_values else ([CREATININE], ())
    )
    labs, events = run_together(
        study.spark,
        [
            lambda: baseline_labs(study, stays, *lab_tests),
            lambda: merged(aggregate_aki_stages(study, stays), dialysis(study, stays)),
        ],
    )
    return add_exclusion_flags(study, labs, events).selectExpr(
        *COHORT_COLUMNS, *EXCLUSIONS, *extra_columns
    )


def select_final_cohort(raw_cohort: DataFrame) -> DataFrame:
    """Filter a raw cohort to the stays that pass every exclusion rule."""
    return apply_exclusions(raw_cohort, EXCLUSIONS)


def count_exclusions_by_rule(raw_cohort: DataFrame) -> DataFrame:
    """Return one row with the raw cohort size and the number of stays flagged by each rule."""
    return count_exclusions(raw_cohort, EXCLUSIONS, total=f"n_{_POPULATION_CRITERION}")


def build_attrition_funnel(
    raw_cohort: DataFrame, weight: str | None = None
) -> DataFrame:
    """Count the stays remaining after each successive exclusion rule, labelled by rule name."""
    criteria = [_POPULATION_CRITERION, *(f"+ {flag}" for flag in EXCLUSIONS)]
    criteria[-1] += _FINAL_STEP_SUFFIX
    criterion = F.get(F.lit(criteria), "step").alias("criterion")
    return attrition(raw_cohort, EXCLUSIONS, weight=weight).select(
        "step", criterion, "n_remaining"
    )
