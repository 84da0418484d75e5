"""Jobs that build the study tables or compute a single variable for all ICU stays.

``source`` is a directory of Parquet tables or a ``Sources`` object. Jobs write their tables to
``output``, which defaults to a new directory under ``spark.checkpoint.dir``.
"""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortspark.operators.exclusions import count_flag_patterns
from cohortspark.operators.features import attach, fill_nulls_with_zero
from cohortspark.operators.measures import merged
from cohortspark.operators.quality import profile_columns
from cohortspark.plans.cohort import (
    covariates,
    doses,
    kidneys,
    labs,
    organ_support,
    selection,
)
from cohortspark.plans.cohort.panel import build_daily_panel
from cohortspark.plans.cohort.study import Study
from cohortspark.plans.cohort.tables import STAGES, StudyTables
from cohortspark.plans.cohort.timeline import build_event_timeline
from cohortspark.plans.spec import DEFAULT, StudySpec
from cohortspark.sources.keyed import ROWS_PER_SHARD, write_by_key
from cohortspark.sources.publishing import publish
from cohortspark.sources.schemas import (
    HOSPITAL_SCHEMAS,
    STAY_JOIN_KEYS,
    get_study_columns,
)
from cohortspark.sources.store import TableStore
from cohortspark.sources.tables import Source, Sources

# Secondary keys that a refresh uses to look up rows, in addition to each table's stay join key.
_OTHER_IDS = {
    "icustay_detail": ("hadm_id", "subject_id"),
    "labevents": ("labevent_id",),
}


def build_cohort_raw(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    spec: StudySpec = DEFAULT,
) -> DataFrame:
    """Write the eligible stays with their baseline kidney function and exclusion flags."""
    return StudyTables.open(spark, source, output, spec).cohort_raw


def build_cohort(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    spec: StudySpec = DEFAULT,
) -> DataFrame:
    """Write the cohort: the eligible stays that pass all seven exclusion rules."""
    return StudyTables.open(spark, source, output, spec).cohort


def build_exposure(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    spec: StudySpec = DEFAULT,
) -> DataFrame:
    """Write the baseline treatment flag and per-drug flags for each cohort stay."""
    return StudyTables.open(spark, source, output, spec).exposure


def build_outcome(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    spec: StudySpec = DEFAULT,
) -> DataFrame:
    """Write each cohort stay's acute kidney injury (AKI) flag, onset and stage in follow-up."""
    return StudyTables.open(spark, source, output, spec).outcome


def build_covariates(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    spec: StudySpec = DEFAULT,
) -> DataFrame:
    """Write the baseline covariates of each cohort stay, without imputing missing values."""
    tables = StudyTables.open(spark, source, output, spec)
    tables.check_sources()
    return tables.covariates


def build_analysis_table(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    spec: StudySpec = DEFAULT,
) -> DataFrame:
    """Write the wide table used by all statistical analyses, with one row per cohort stay."""
    return StudyTables.open(spark, source, output, spec).analysis_table


def build_study_tables(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    spec: StudySpec = DEFAULT,
) -> DataFrame:
    """Write all six stage tables (resumable) and return stay, event and treated counts."""
    return StudyTables.open(spark, source, output, spec).build()


def publish_study_tables(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    spec: StudySpec = DEFAULT,
    place: str | None = None,
) -> DataFrame:
    """Publish the six stage tables at fixed paths for downstream tools and profile their columns.

    Tables are written as Parquet to ``<place>/<name>``, by default under ``<output>/published``.
    """
    tables = StudyTables.open(spark, source, output, spec)
    tables.build()
    stages = {name: tables.stage(name) for name in STAGES}
    published = publish(spark, stages, place or f"{tables.store.location}/published")
    profiles = [
        profile_columns(df).selectExpr(f"'{name}' AS table_name", "*")
        for name, df in published.items()
    ]
    return reduce(DataFrame.union, profiles)


def catalog_study_tables(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    spec: StudySpec = DEFAULT,
    database: str = "study",
    buckets: int | None = None,
) -> DataFrame:
    """Write the six stages as catalog tables bucketed by stay, and return the analysis table."""
    tables = StudyTables.in_catalog(
        Study.open(spark, source, spec), output, database, buckets
    )
    tables.build()
    return tables.analysis_table


def key_source_tables(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    place: str | None = None,
    rows_per_shard: int = ROWS_PER_SHARD,
) -> DataFrame:
    """Copy the sources into a layout sharded by key, so per-stay lookups avoid a full scan.

    The copy is a regular source directory at ``place``, which defaults to ``<output>/keyed``.
    Return the row and distinct key counts of each non-empty keyed table.
    """
    sources = Sources.of(spark, source)
    keys = {"icustay_detail": "stay_id", **STAY_JOIN_KEYS}
    sources.check(get_study_columns(HOSPITAL_SCHEMAS))
    write = partial(write_by_key, rows_per_shard=rows_per_shard)
    copies = publish(
        spark,
        {f"{name}.parquet": sources.open(name) for name in HOSPITAL_SCHEMAS},
        place or f"{TableStore(spark, output).location}/keyed",
        {
            f"{name}.parquet": partial(
                write, key=key, other_ids=_OTHER_IDS.get(name, ())
            )
            for name, key in keys.items()
        },
    )
    key_dfs = [
        copies[f"{name}.parquet"].selectExpr(f"'{name}'", f"'{key}'", key)
        for name, key in keys.items()
    ]
    written_keys = reduce(DataFrame.union, key_dfs).toDF(
        "table_name", "key_column", "key"
    )
    return written_keys.groupBy("table_name", "key_column").agg(
        F.count("*").alias("n_rows"), F.count_distinct("key").alias("n_keys")
    )


def cohort_event_timeline(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    spec: StudySpec = DEFAULT,
) -> DataFrame:
    """Export all timestamped cohort events in long format, aligned on ICU admission."""
    tables = StudyTables.open(spark, source, output, spec)
    return tables.store.write(
        "timeline", build_event_timeline(tables.study, tables.cohort)
    )


def stay_day_panel(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    spec: StudySpec = DEFAULT,
) -> DataFrame:
    """Write one row per cohort stay and day at risk, with start-of-day treatment and creatinine."""
    tables = StudyTables.open(spark, source, output, spec)
    panel = build_daily_panel(tables.study, tables.cohort, tables.outcome)
    return tables.store.write("stay_day_panel", panel)


def eligible_stays(
    spark: SparkSession, source: Source, spec: StudySpec = DEFAULT
) -> DataFrame:
    """List the source population: septic adults in the first ICU stay of their first admission."""
    return selection.select_eligible_stays(Study.open(spark, source, spec)).select(
        *selection.ELIGIBLE_COLUMNS
    )


def exclusion_counts(
    spark: SparkSession, source: Source, spec: StudySpec = DEFAULT
) -> DataFrame:
    """Count the eligible stays flagged by each exclusion rule, independently of the other rules."""
    return selection.count_exclusions_by_rule(
        selection.build_raw_cohort(Study.open(spark, source, spec))
    )


def attrition_funnel(
    spark: SparkSession, source: Source, spec: StudySpec = DEFAULT
) -> DataFrame:
    """Count the stays that remain as the exclusion rules are applied in sequence."""
    return selection.build_attrition_funnel(
        selection.build_raw_cohort(Study.open(spark, source, spec))
    )


def exclusion_patterns(
    spark: SparkSession, source: Source, spec: StudySpec = DEFAULT
) -> DataFrame:
    """Count stays per combination of exclusion flags, to show the effect of relaxing a rule."""
    raw_cohort = selection.build_raw_cohort(Study.open(spark, source, spec))
    return count_flag_patterns(raw_cohort, selection.EXCLUSIONS).withColumnRenamed(
        "n_units", "n_stays"
    )


def baseline_creatinine(
    spark: SparkSession, source: Source, spec: StudySpec = DEFAULT
) -> DataFrame:
    """Return each stay's first valid creatinine result in the baseline window."""
    study = Study.open(spark, source, spec)
    return labs.first_creatinine(study, study.stays())


def baseline_egfr(
    spark: SparkSession, source: Source, spec: StudySpec = DEFAULT
) -> DataFrame:
    """Estimate the glomerular filtration rate (eGFR) of each stay with a baseline creatinine."""
    study = Study.open(spark, source, spec).carrying("gender", "admission_age")
    creatinine = labs.baseline_labs(study, study.stays(*study.carried), labs.CREATININE)
    with_egfr = selection.add_baseline_kidney_function(study, creatinine).filter(
        "NOT excl_missing_creat"
    )
    return with_egfr.select("stay_id", "baseline_creat", "egfr_baseline")


def baseline_event_flags(
    spark: SparkSession, source: Source, spec: StudySpec = DEFAULT
) -> DataFrame:
    """Flag dialysis, AKI and invasive ventilation at baseline, for every stay."""
    study = Study.open(spark, source, spec)
    stays = study.stays()
    events = merged(
        organ_support.dialysis(study, stays),
        kidneys.aggregate_aki_stages(study, stays, injuries_only=True),
        organ_support.ventilation_start(study),
    )
    flags = ["rrt_baseline", "aki_baseline", "ventilation"]
    flagged = organ_support.with_ventilation(study, attach(stays, ["stay_id"], events))
    return fill_nulls_with_zero(flagged, flags).select("stay_id", *flags)


def followup_coverage(
    spark: SparkSession, source: Source, spec: StudySpec = DEFAULT
) -> DataFrame:
    """Distinguish stays without AKI from stays that were never assessed during follow-up."""
    study = Study.open(spark, source, spec)
    return kidneys.assessment_coverage(study, study.stays())


def hypertension_flag(
    spark: SparkSession, source: Source, spec: StudySpec = DEFAULT
) -> DataFrame:
    """Flag hypertension by diagnosis code for every stay; null if there are no diagnoses."""
    study = Study.open(spark, source, spec)
    stays = study.attach_admissions(
        study.stays(), merged(covariates.hypertension(study))
    )
    return stays.select("stay_id", "hypertension")


def bypass_surgery_flag(
    spark: SparkSession, source: Source, spec: StudySpec = DEFAULT
) -> DataFrame:
    """Flag coronary bypass surgery by procedure title, for every stay."""
    study = Study.open(spark, source, spec)
    stays = study.attach_admissions(
        study.stays(), merged(covariates.bypass_surgery(study))
    )
    return fill_nulls_with_zero(stays, ["cabg"]).select("stay_id", "cabg")


def cotreatment_flags(
    spark: SparkSession, source: Source, spec: StudySpec = DEFAULT
) -> DataFrame:
    """Flag each class of co-treatment started in the baseline window, for every stay."""
    study = Study.open(spark, source, spec)
    return doses.dose_flags(study, study.stays(), study.spec.cotreatments)


def first_day_rdw(
    spark: SparkSession, source: Source, spec: StudySpec = DEFAULT
) -> DataFrame:
    """Return each stay's minimum red-cell distribution width (RDW) in the baseline window."""
    study = Study.open(spark, source, spec)
    return labs.baseline_labs(study, study.stays(), labs.RDW)


def stay_features(spark: SparkSession, source: Source) -> DataFrame:
    """Return each stay's weight, severity scores, first-day vitals and labs, and comorbidities."""
    study = Study.open(spark, source)
    return covariates.recorded_features(study, study.stays())


def first_day_lab_values(
    spark: SparkSession, source: Source, spec: StudySpec = DEFAULT
) -> DataFrame:
    """Return the earliest, minimum and maximum baseline value of every lab test per stay."""
    study = Study.open(spark, source, spec)
    return labs.summarise_baseline_labs(study, study.stays())
