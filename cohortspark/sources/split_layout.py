"""Adapter for databases that store one table per clinical concept.

Critical-care research databases often have 21 narrow tables where the study declares 12. These
views map them to the study's schemas, so every job can run on them without copying the data.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortspark.session import create_small_dataframe
from cohortspark.sources.schemas import HOSPITAL_SCHEMAS, SCHEMAS, get_schema_ddl
from cohortspark.sources.tables import Sources

# Source tables for first_day_summary (one row per stay) and the columns selected from each.
FIRST_DAY_TABLES = {
    "first_day_weight": ("weight_admit",),
    "first_day_sofa": ("sofa",),
    "sapsii": ("sapsii",),
    "first_day_vitalsign": (
        "heart_rate_min",
        "sbp_min",
        "dbp_min",
        "resp_rate_min",
        "temperature_min",
        "spo2_min",
    ),
    "first_day_lab": (
        "creatinine_min",
        "bun_min",
        "platelets_min",
        "wbc_min",
        "hemoglobin_min",
        "hematocrit_min",
        "glucose_min",
        "calcium_min",
        "bicarbonate_min",
        "sodium_min",
        "potassium_min",
        "chloride_min",
        "inr_min",
        "pt_min",
        "ptt_min",
    ),
    "first_day_urine_output": ("urineoutput",),
}
_OTHER_TABLES = (
    "rrt",
    "ventilation",
    "diagnoses_icd",
    "procedures_icd",
    "d_labitems",
    "complete_blood_count",
)

# RDW is sourced only from complete_blood_count and unioned into labevents with negative ids.
_RDW_ITEM = -1

_NUMERIC_TYPES = {"tinyint", "smallint", "int", "bigint", "float", "double", "decimal"}


def from_split_tables(tables: Sources) -> Sources:
    """Expose narrow tables as study sources, casting numeric columns to their declared types."""

    def load(name: str) -> DataFrame | None:
        df = (
            _VIEW_BUILDERS[name](tables)
            if name in _VIEW_BUILDERS
            else tables.open(name)
        )
        return None if df is None else _cast_numeric_columns(df, SCHEMAS[name])

    table_names = [*HOSPITAL_SCHEMAS, *FIRST_DAY_TABLES, *_OTHER_TABLES]
    return Sources(tables.spark, load, lambda _: tables.version(table_names))


def _open_split_table(tables: Sources, name: str) -> DataFrame:
    tables.check({name: ()})
    return tables.open(name)


def _build_first_day_summary(tables: Sources) -> DataFrame:
    stays = _open_split_table(tables, "icustay_detail").select("stay_id")
    for name, columns in FIRST_DAY_TABLES.items():
        stays = stays.join(
            _open_split_table(tables, name).select("stay_id", *columns),
            "stay_id",
            "left",
        )
    return stays


def _build_organ_support(tables: Sources) -> DataFrame:
    dialysis = _open_split_table(tables, "rrt").select(
        "stay_id", "charttime", "dialysis_active"
    )
    ventilation = _open_split_table(tables, "ventilation").selectExpr(
        "stay_id", "starttime AS charttime", "ventilation_status"
    )
    return dialysis.unionByName(ventilation, allowMissingColumns=True)


def _build_icd_codes(tables: Sources) -> DataFrame:
    diagnoses = _open_split_table(tables, "diagnoses_icd").withColumn(
        "code_kind", F.lit("diagnosis")
    )
    procedures = _open_split_table(tables, "procedures_icd").withColumn(
        "code_kind", F.lit("procedure")
    )
    return diagnoses.unionByName(procedures, allowMissingColumns=True)


def _build_labevents(tables: Sources) -> DataFrame:
    blood_counts = _open_split_table(tables, "complete_blood_count").filter(
        "rdw IS NOT NULL"
    )
    rdw_events = blood_counts.selectExpr(
        "xxhash64(subject_id, charttime, rdw) | shiftleft(1L, 63) AS labevent_id",
        "subject_id",
        f"{_RDW_ITEM} AS itemid",
        "charttime",
        "rdw AS valuenum",
    )
    return _open_split_table(tables, "labevents").unionByName(
        rdw_events, allowMissingColumns=True
    )


def _build_d_items(tables: Sources) -> DataFrame:
    lab_items = _open_split_table(tables, "d_labitems").filter(
        "lower(label) IS DISTINCT FROM 'rdw'"
    )
    return (
        create_small_dataframe(
            tables.spark, [(_RDW_ITEM, "RDW", "labevents")], get_schema_ddl("d_items")
        )
        .union(lab_items.selectExpr("itemid", "label", "'labevents'"))
        .union(
            _open_split_table(tables, "d_items").selectExpr(
                "itemid", "label", "'inputevents'"
            )
        )
    )


_VIEW_BUILDERS = {
    "first_day_summary": _build_first_day_summary,
    "organ_support": _build_organ_support,
    "icd_codes": _build_icd_codes,
    "labevents": _build_labevents,
    "d_items": _build_d_items,
}


def _cast_numeric_columns(df: DataFrame, schema: dict[str, str]) -> DataFrame:
    return df.withColumns(
        {
            name: F.col(name).cast(schema[name])
            for name, dtype in df.dtypes
            if dtype.partition("(")[0] in _NUMERIC_TYPES
            and schema.get(name) in _NUMERIC_TYPES
        }
    )
