"""Baseline covariates for each stay as of the landmark time.

Each source is reduced to at most one row per stay or admission before joining, to prevent
fan-out. Unrecorded treatments default to 0; all other missing values remain null.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortspark.functions.text import contains_any, starts_with_any
from cohortspark.functions.values import finite, indicator
from cohortspark.operators.features import (
    attach,
    tag_by_dictionary,
    fill_nulls_with_zero,
)
from cohortspark.operators.measures import PartialAggregates, Measures, highest, merged
from cohortspark.plans.cohort.doses import baseline_doses
from cohortspark.plans.cohort.labs import RDW, baseline_labs
from cohortspark.plans.cohort.organ_support import ventilation_start, with_ventilation
from cohortspark.plans.cohort.study import Study
from cohortspark.plans.spec import COTREATMENTS, CohortSpec, DrugClass
from cohortspark.session import run_together
from cohortspark.sources.schemas import get_study_columns

COVARIATE_SOURCES = (
    "first_day_summary",
    "charlson",
    "icd_codes",
    "d_icd_procedures",
    "organ_support",
    "prescriptions",
    "inputevents",
    "labevents",
    "d_items",
)

_IS_DIAGNOSIS = "code_kind = 'diagnosis'"

# Maps each covariate name to its source column in first_day_summary.
_MEASUREMENTS = {
    "weight": "weight_admit",
    "heart_rate": "heart_rate_min",
    "systolic": "sbp_min",
    "diastolic": "dbp_min",
    "respiratory_rate": "resp_rate_min",
    "temperature": "temperature_min",
    "spo2": "spo2_min",
    "creatinine": "creatinine_min",
    "bun": "bun_min",
    "platelet": "platelets_min",
    "wbc": "wbc_min",
    "hemoglobin": "hemoglobin_min",
    "hematocrit": "hematocrit_min",
    "glucose": "glucose_min",
    "calcium": "calcium_min",
    "bicarbonate": "bicarbonate_min",
    "sodium": "sodium_min",
    "potassium": "potassium_min",
    "chloride": "chloride_min",
    "inr": "inr_min",
    "pt": "pt_min",
    "ptt": "ptt_min",
    "urine_output_24h": "urineoutput",
}

# Comorbidities from the charlson table. Diabetes is null if either of its two flags is null.
_COMORBIDITIES = {
    "heart_failure": "congestive_heart_failure",
    "ami": "myocardial_infarct",
    "ckd": "renal_disease",
    "diabetes": "int(bigint(diabetes_without_cc) + diabetes_with_cc > 0)",
    "cci": "charlson_comorbidity_index",
}

# Column order of the covariate table. Study-specific co-treatments are appended after these.
_COLUMN_ORDER = (
    "weight",
    "heart_failure",
    "ami",
    "ckd",
    "diabetes",
    "hypertension",
    "sofa",
    "sapsii",
    "cci",
    "heart_rate",
    "systolic",
    "diastolic",
    "respiratory_rate",
    "temperature",
    "spo2",
    "creatinine",
    "bun",
    "platelet",
    "wbc",
    "rdw",
    "hemoglobin",
    "hematocrit",
    "glucose",
    "calcium",
    "bicarbonate",
    "sodium",
    "potassium",
    "chloride",
    "inr",
    "pt",
    "ptt",
    "urine_output_24h",
    "ventilation",
    "vasopressor",
    "loop_diuretics",
    "nephrotoxic_antibiotics",
    "cabg",
    "insulin",
    "platelet_infusion",
    "egfr",
)


def covariate_columns(spec: CohortSpec) -> list[str]:
    """Return the column names of the covariate table, excluding ``stay_id``."""
    cotreatments = [drug_class.column for drug_class in spec.cotreatments]
    unused = {drug_class.column for drug_class in COTREATMENTS}.difference(cotreatments)
    return [
        name
        for name in dict.fromkeys([*_COLUMN_ORDER, *cotreatments])
        if name not in unused
    ]


def first_day_chart(study: Study) -> DataFrame:
    """Return each stay's weight, severity scores and minimum first-day vitals and lab values."""
    passthrough_cols = ["stay_id", "sofa", "sapsii"]
    chart = study.sources.read("first_day_summary")
    cleaned = chart.select(*passthrough_cols, *map(finite, _MEASUREMENTS.values()))
    return cleaned.toDF(*passthrough_cols, *_MEASUREMENTS)


def comorbidities(study: Study) -> PartialAggregates:
    """Aggregate comorbidity flags and the Charlson Comorbidity Index per admission."""
    measures = {name: highest(F.expr(expr)) for name, expr in _COMORBIDITIES.items()}
    return PartialAggregates.of(study.sources.read("charlson"), ["hadm_id"], measures)


def diagnoses(study: Study) -> DataFrame:
    """Return all diagnoses with a non-null ``icd_code``, along with their ``hadm_id``."""
    codes = study.sources.read("icd_codes", "hadm_id", "code_kind", "icd_code")
    return codes.filter(f"{_IS_DIAGNOSIS} AND icd_code IS NOT NULL")


def diagnosis_groups(study: Study) -> DataFrame:
    """Return ``hadm_id`` and ``code_group`` (the three-character code prefix) per diagnosis."""
    return diagnoses(study).selectExpr("hadm_id", "left(icd_code, 3) AS code_group")


def _hypertension_flag(study: Study) -> Measures:
    is_hypertension = indicator(
        starts_with_any("icd_code", study.spec.hypertension_prefixes)
    )
    return {"hypertension": highest(F.when(F.expr(_IS_DIAGNOSIS), is_hypertension))}


def hypertension(study: Study) -> PartialAggregates:
    """Compute a 0/1 ``hypertension`` flag for each admission with at least one diagnosis."""
    codes = study.sources.read("icd_codes", "hadm_id", "code_kind", "icd_code")
    return PartialAggregates.of(
        codes.filter(_IS_DIAGNOSIS), ["hadm_id"], _hypertension_flag(study)
    )


def bypass_surgery(study: Study, with_hypertension: bool = False) -> PartialAggregates:
    """Set ``cabg`` to 1 for each admission with coronary bypass surgery at any time.

    Set ``with_hypertension`` to also compute ``hypertension`` in the same scan.
    """
    codes = tag_by_dictionary(
        study.sources.read("icd_codes"),
        study.sources.read("d_icd_procedures"),
        ["icd_code", "icd_version"],
        {"is_bypass": contains_any("long_title", study.spec.bypass_terms)},
        keep=[F.expr(_IS_DIAGNOSIS)] if with_hypertension else [],
    )
    flags = {
        "cabg": highest(F.expr("IF(is_bypass AND code_kind = 'procedure', 1, NULL)"))
    }
    if with_hypertension:
        flags |= _hypertension_flag(study)
    return PartialAggregates.of(codes, ["hadm_id"], flags)


def admission_history(study: Study) -> DataFrame:
    """Return all admission-level covariates, one row per admission."""
    return merged(comorbidities(study), bypass_surgery(study, with_hypertension=True))


def recorded_features(study: Study, stays: DataFrame) -> DataFrame:
    """Return every stay with the covariates that are pre-aggregated in the source tables."""
    with_history = study.attach_admissions(stays, comorbidities(study).rows)
    features = attach(with_history, ["stay_id"], first_day_chart(study))
    present = set(features.columns)
    return features.selectExpr(
        "stay_id", *(name for name in _COLUMN_ORDER if name in present)
    )


def with_covariates(study: Study, cohort: DataFrame, history: DataFrame) -> DataFrame:
    """Add the remaining covariates to stays that have RDW, dose and ventilation start columns."""
    # Join the first-day chart last: it is the widest input, and this way it is shuffled only once.
    stays = attach(
        study.attach_admissions(cohort, history), ["stay_id"], first_day_chart(study)
    )
    treatments = [
        "cabg",
        *(drug_class.column for drug_class in study.spec.cotreatments),
    ]
    stays = fill_nulls_with_zero(with_ventilation(study, stays), treatments)
    return stays.withColumnRenamed("egfr_baseline", "egfr")


def baseline_treatments(
    study: Study, cohort: DataFrame, classes: Sequence[DrugClass]
) -> DataFrame:
    """Return ventilation start time and drug class flags for stays with any of these treatments."""
    treatments = merged(
        ventilation_start(study), *baseline_doses(study, cohort, classes)
    )
    return treatments.drop("first_dose_time")


def covariates(study: Study, cohort: DataFrame, summarised: bool = False) -> DataFrame:
    """Return all covariates for every cohort stay.

    Set ``summarised`` if ``cohort`` already has the RDW and ``baseline_treatments`` columns.
    """
    study.sources.check(get_study_columns(COVARIATE_SOURCES))
    tasks = [lambda: admission_history(study)]
    if not summarised:
        tasks += [
            lambda: baseline_labs(study, cohort, RDW),
            lambda: baseline_treatments(study, cohort, study.spec.cotreatments),
        ]
    history, *aggregates = run_together(study.spark, tasks)
    stays = with_covariates(study, attach(cohort, ["stay_id"], *aggregates), history)
    return stays.selectExpr("stay_id", *covariate_columns(study.spec))
