"""Source table schemas, as mappings from column name to Spark type.

A patient (``subject_id``) has admissions (``hadm_id``), which have ICU stays (``stay_id``).
Timestamps have no time zone.
"""

from collections.abc import Iterable

HOSPITAL_SCHEMAS = {
    "icustay_detail": {
        "stay_id": "bigint",
        "subject_id": "bigint",
        "hadm_id": "bigint",
        "gender": "string",
        "race": "string",
        "admission_age": "double",
        "admittime": "timestamp_ntz",
        "dischtime": "timestamp_ntz",
        "icu_intime": "timestamp_ntz",
        "icu_outtime": "timestamp_ntz",
        "los_icu": "double",
        "hospital_expire_flag": "int",
        "dod": "date",
        "first_hosp_stay": "boolean",
        "first_icu_stay": "boolean",
    },
    "sepsis3": {
        "stay_id": "bigint",
        "subject_id": "bigint",
        "sofa_time": "timestamp_ntz",
        "sofa_score": "int",
        "sepsis3": "boolean",
    },
    "first_day_summary": {
        "stay_id": "bigint",
        "weight_admit": "double",
        "sofa": "int",
        "sapsii": "int",
        "heart_rate_min": "double",
        "sbp_min": "double",
        "dbp_min": "double",
        "resp_rate_min": "double",
        "temperature_min": "double",
        "spo2_min": "double",
        "creatinine_min": "double",
        "bun_min": "double",
        "platelets_min": "double",
        "wbc_min": "double",
        "hemoglobin_min": "double",
        "hematocrit_min": "double",
        "glucose_min": "double",
        "calcium_min": "double",
        "bicarbonate_min": "double",
        "sodium_min": "double",
        "potassium_min": "double",
        "chloride_min": "double",
        "inr_min": "double",
        "pt_min": "double",
        "ptt_min": "double",
        "urineoutput": "double",
    },
    "charlson": {
        "hadm_id": "bigint",
        "congestive_heart_failure": "int",
        "myocardial_infarct": "int",
        "renal_disease": "int",
        "diabetes_without_cc": "int",
        "diabetes_with_cc": "int",
        "charlson_comorbidity_index": "int",
    },
    "labevents": {
        "labevent_id": "bigint",
        "subject_id": "bigint",
        "itemid": "bigint",
        "charttime": "timestamp_ntz",
        "storetime": "timestamp_ntz",
        "valuenum": "double",
        "comments": "string",
    },
    "kdigo_stages": {
        "stay_id": "bigint",
        "charttime": "timestamp_ntz",
        "aki_stage": "int",
    },
    "organ_support": {
        "stay_id": "bigint",
        "charttime": "timestamp_ntz",
        "dialysis_active": "int",
        "ventilation_status": "string",
    },
    "prescriptions": {
        "hadm_id": "bigint",
        "starttime": "timestamp_ntz",
        "drug": "string",
    },
    "inputevents": {
        "stay_id": "bigint",
        "itemid": "bigint",
        "starttime": "timestamp_ntz",
    },
    "icd_codes": {
        "hadm_id": "bigint",
        "code_kind": "string",
        "icd_code": "string",
        "icd_version": "int",
    },
    "d_items": {"itemid": "bigint", "label": "string", "linksto": "string"},
    "d_icd_procedures": {
        "icd_code": "string",
        "icd_version": "int",
        "long_title": "string",
    },
}

EVENT_LOG_SCHEMA = {
    "event_id": "bigint",
    "ts": "timestamp_ntz",
    "user_id": "bigint",
    "event_type": "string",
    "value": "double",
    "props": "string",
}

SCHEMAS = HOSPITAL_SCHEMAS | {"events": EVENT_LOG_SCHEMA}

# The row ID column for each stay-related table that has one.
ROW_IDS = {
    "icustay_detail": "stay_id",
    "sepsis3": "stay_id",
    "first_day_summary": "stay_id",
    "charlson": "hadm_id",
    "labevents": "labevent_id",
}

# The key columns of each table. Tables without an ID default to a composite key of all columns.
ROW_KEYS = {name: tuple(schema) for name, schema in HOSPITAL_SCHEMAS.items()} | {
    **{name: (column,) for name, column in ROW_IDS.items()},
    "kdigo_stages": ("stay_id", "charttime"),
    "d_items": ("itemid",),
    "d_icd_procedures": ("icd_code", "icd_version"),
}

# The join key between each table and icustay_detail.
STAY_JOIN_KEYS = {
    "sepsis3": "stay_id",
    "first_day_summary": "stay_id",
    "kdigo_stages": "stay_id",
    "organ_support": "stay_id",
    "inputevents": "stay_id",
    "charlson": "hadm_id",
    "prescriptions": "hadm_id",
    "icd_codes": "hadm_id",
    "labevents": "subject_id",
}

# Declared columns that no study table depends on, so they are optional in a build.
_UNUSED_BY_STUDY = {
    "icustay_detail": ("admittime", "dischtime"),
    "sepsis3": ("subject_id", "sofa_time"),
    "labevents": ("labevent_id", "storetime", "comments"),
    "d_items": ("linksto",),
}


def get_schema_ddl(table: str) -> str:
    """Return a table's declared schema as a DDL string for Spark readers."""
    return ", ".join(f"{column} {dtype}" for column, dtype in SCHEMAS[table].items())


def get_study_columns(tables: Iterable[str]) -> dict[str, list[str]]:
    """Return the columns that a study reads from each of the given tables."""
    return {
        table: [
            name
            for name in SCHEMAS[table]
            if name not in _UNUSED_BY_STUDY.get(table, ())
        ]
        for table in tables
    }
