"""Build the cohort and its variables in a single pass over the source tables.

Building stage by stage scans each large event table twice: once for the cohort or the exposure,
and again for the outcome or the covariates. For jobs that don't need the stage tables, this
module produces the same rows from the same definitions with one scan per table.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from cohortspark.operators.features import fill_nulls_with_zero
from cohortspark.operators.measures import PartialAggregates, merged
from cohortspark.plans.cohort import selection
from cohortspark.plans.cohort.covariates import (
    admission_history,
    covariate_columns,
    with_covariates,
)
from cohortspark.plans.cohort.doses import (
    baseline_doses,
    exposure_columns,
    with_treatment,
)
from cohortspark.plans.cohort.kidneys import (
    OUTCOME_COLUMNS,
    aggregate_aki_stages,
    with_outcome,
)
from cohortspark.plans.cohort.labs import CREATININE, RDW, baseline_labs
from cohortspark.plans.cohort.organ_support import dialysis, dialysis_and_ventilation
from cohortspark.plans.cohort.study import Study
from cohortspark.plans.spec import CohortSpec, DrugClass
from cohortspark.session import run_together
from cohortspark.sources.schemas import HOSPITAL_SCHEMAS, get_study_columns

_IDENTITY_COLUMNS = (
    "subject_id",
    "hadm_id",
    "stay_id",
    "gender",
    "admission_age AS age",
    "race",
    "icu_intime",
    "icu_outtime",
    "los_icu",
)


def analysis_columns(spec: CohortSpec) -> list[str]:
    """Return the expressions that select the analysis table from a cohort with all variables."""
    return [
        *_IDENTITY_COLUMNS,
        *exposure_columns(spec),
        *OUTCOME_COLUMNS,
        *covariate_columns(spec),
    ]


def build_cohort_with_outcome(
    study: Study,
    classes: Sequence[DrugClass] = (),
    lab_names: Sequence[str] = (),
    organ_support_fn: Callable[[Study, DataFrame], PartialAggregates] = dialysis,
) -> DataFrame:
    """Build the cohort with its outcome, 0/1 drug class flags, requested labs and organ support."""
    dose_sources = [source for drug_class in classes for source in drug_class.sources]
    study.sources.check(
        get_study_columns([*selection.SELECTION_SOURCES, *dose_sources])
    )
    stays = selection.select_first_stays(study)
    labs, dose_aggs, renal_aggs = run_together(
        study.spark,
        [
            lambda: baseline_labs(study, stays, CREATININE, *lab_names),
            lambda: baseline_doses(study, stays, classes),
            lambda: [
                aggregate_aki_stages(study, stays),
                organ_support_fn(study, stays),
            ],
        ],
    )
    candidates = selection.add_exclusion_flags(
        study, labs, merged(*renal_aggs, *dose_aggs)
    )
    cohort = fill_nulls_with_zero(
        selection.select_final_cohort(candidates),
        [drug_class.column for drug_class in classes],
    )
    return with_outcome(study, cohort)


def build_cohort_with_treatment(study: Study) -> DataFrame:
    """Build the cohort with its exposure and outcome."""
    return with_treatment(
        study, build_cohort_with_outcome(study, study.spec.treatment_drugs)
    )


def analysis_table(study: Study, *extra_cols: str) -> DataFrame:
    """Build the cohort with its exposure, outcome and covariates, also keeping ``extra_cols``."""
    study.sources.check(get_study_columns(HOSPITAL_SCHEMAS))
    classes = study.spec.treatment_drugs + study.spec.cotreatments
    cohort, history = run_together(
        study.spark,
        [
            lambda: build_cohort_with_outcome(
                study, classes, [RDW], dialysis_and_ventilation
            ),
            lambda: admission_history(study),
        ],
    )
    stays = with_covariates(study, with_treatment(study, cohort), history)
    return stays.selectExpr(*analysis_columns(study.spec), *extra_cols)
