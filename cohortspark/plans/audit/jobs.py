"""Data quality and profiling jobs that run on the full source tables, independent of any cohort."""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortspark.functions.text import contains_any
from cohortspark.functions.values import any_of, is_finite
from cohortspark.operators.crowding import salted_join
from cohortspark.operators.ordered import with_descending_rank
from cohortspark.operators.quality import (
    count_missing_values,
    count_duplicate_keys,
    join_key_coverage,
)
from cohortspark.plans.cohort.doses import get_named_drug_orders
from cohortspark.plans.spec import DEFAULT, INFUSIONS, ORDERS, CohortSpec, StudySpec
from cohortspark.sources.schemas import HOSPITAL_SCHEMAS, ROW_KEYS, STAY_JOIN_KEYS
from cohortspark.sources.scratch import checkpoint
from cohortspark.sources.tables import Source, Sources

# Stay-level event tables, mapped to their timestamp column.
_STAY_EVENT_TIMES = {
    "kdigo_stages": "charttime",
    "organ_support": "charttime",
    "inputevents": "starttime",
}

_LAB_QUANTILES = {"p01": 0.01, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p99": 0.99}


def _profile_all_tables(
    sources: Sources, profile_fn: Callable[[str, DataFrame], DataFrame]
) -> DataFrame:
    sources.check(HOSPITAL_SCHEMAS)
    reports = [
        profile_fn(name, sources.read(name)).selectExpr(f"'{name}' AS table_name", "*")
        for name in HOSPITAL_SCHEMAS
    ]
    return reduce(DataFrame.union, reports)


def source_column_check(spark: SparkSession, source: Source) -> DataFrame:
    """Validate every table against its declared schema, then count missing values per column."""
    return _profile_all_tables(
        Sources.of(spark, source), lambda _, df: count_missing_values(df)
    )


def source_key_check(spark: SparkSession, source: Source) -> DataFrame:
    """Count each table's duplicate and conflicting keys, which would cause join fan-out."""
    sources = Sources.of(spark, source)
    return _profile_all_tables(
        sources, lambda name, df: count_duplicate_keys(df, ROW_KEYS[name])
    )


def source_join_coverage(spark: SparkSession, source: Source) -> DataFrame:
    """Report each table's join key coverage of the ICU stays and its maximum rows per key."""
    sources = Sources.of(spark, source)
    join_keys = sorted(set(STAY_JOIN_KEYS.values()))
    sources.check(
        {"icustay_detail": join_keys}
        | {name: [on] for name, on in STAY_JOIN_KEYS.items()}
    )
    reports = [
        join_key_coverage(
            sources.read("icustay_detail", key),
            {
                name: sources.read(name, key)
                for name, on in STAY_JOIN_KEYS.items()
                if on == key
            },
            key,
        )
        for key in join_keys
    ]
    report = reduce(DataFrame.union, reports)
    return report.withColumnRenamed("n_uncovered_units", "n_uncovered_stays")


def source_timing_check(spark: SparkSession, source: Source) -> DataFrame:
    """Count events by timing relative to their ICU stay; those outside it suggest clock errors."""
    sources = Sources.of(spark, source)
    event_dfs = [
        sources.read(name, "stay_id", time_col).selectExpr(f"'{name}'", "*")
        for name, time_col in _STAY_EVENT_TIMES.items()
    ]
    events = reduce(DataFrame.union, event_dfs).toDF("table_name", "stay_id", "time")
    stays = sources.read("icustay_detail", "stay_id", "icu_intime", "icu_outtime")
    timing = (
        F.when(F.expr("time IS NULL"), "no_time")
        .when(F.expr("(icu_intime <= icu_outtime) IS NOT TRUE"), "no_valid_stay")
        .when(F.expr("time < icu_intime"), "before_admission")
        .when(F.expr("time > icu_outtime"), "after_discharge")
        .otherwise("in_stay")
    )
    joined = salted_join(events, stays, "stay_id", "left")
    return joined.groupBy("table_name", timing.alias("timing")).agg(
        F.count("*").alias("n_rows")
    )


def _get_dose_search_terms(spec: CohortSpec, source: str) -> dict[str, list[str]]:
    """Return the search terms for each drug class that applies to this source."""
    drugs = [drug for drug in spec.treatment_drugs if source in drug.sources]
    cotreatment_terms = {
        c.column: list(c.terms) for c in spec.cotreatments if source in c.sources
    }
    return {
        spec.treatment: [term for drug in drugs for term in drug.terms]
    } | cotreatment_terms


def _match_search_terms(
    texts: DataFrame, source: str, classes: dict[str, list[str]]
) -> DataFrame:
    """Sum ``n_rows`` by ``matched_text``, returning one row per text and matching class."""
    matches = {
        name: contains_any("matched_text", terms) for name, terms in classes.items()
    }
    grouped = texts.filter(any_of(matches.values())).groupBy("matched_text")
    names = F.array_compact(
        F.array(*(F.when(is_match, name) for name, is_match in matches.items()))
    )
    return grouped.agg(F.sum("n_rows").alias("n_rows")).select(
        F.explode(names).alias("term_class"), F.lit(source).alias("source"), "*"
    )


def term_match_audit(
    spark: SparkSession, source: Source, spec: StudySpec = DEFAULT
) -> DataFrame:
    """List each drug name, infusion label and procedure title that matches the search terms."""
    sources = Sources.of(spark, source)
    orders = sources.read(ORDERS, "drug").selectExpr(
        "drug AS matched_text", "1 AS n_rows"
    )

    item_counts = sources.read(INFUSIONS, "itemid").groupBy("itemid").count()
    labelled = item_counts.join(sources.read("d_items", "itemid", "label"), "itemid")
    infusions = labelled.selectExpr("label AS matched_text", "count AS n_rows")

    code_keys = ["icd_code", "icd_version"]
    codes = sources.read("icd_codes", "code_kind", *code_keys).filter(
        "code_kind = 'procedure'"
    )
    code_counts = (
        codes.groupBy(*code_keys)
        .count()
        .join(sources.read("d_icd_procedures"), code_keys)
    )
    procedures = code_counts.selectExpr("long_title AS matched_text", "count AS n_rows")
    return (
        _match_search_terms(orders, ORDERS, _get_dose_search_terms(spec.cohort, ORDERS))
        .union(
            _match_search_terms(
                infusions, INFUSIONS, _get_dose_search_terms(spec.cohort, INFUSIONS)
            )
        )
        .union(
            _match_search_terms(
                procedures, "icd_codes", {"cabg": list(spec.cohort.bypass_terms)}
            )
        )
    )


def drug_frequencies(spark: SparkSession, source: Source) -> DataFrame:
    """Rank all drugs by order count and report the number of distinct admissions for each."""
    orders = get_named_drug_orders(Sources.of(spark, source))
    drug_counts = orders.groupBy("drug_name").agg(
        F.expr("count(*) AS n_orders"),
        F.expr("count(DISTINCT hadm_id) AS n_admissions"),
    )
    return with_descending_rank(checkpoint(drug_counts), "n_orders", "use_rank")


def approx_lab_quantiles(
    spark: SparkSession, source: Source, rank_error: float = 0.001
) -> DataFrame:
    """Compute approximate quantiles per lab test, with relative rank error up to ``rank_error``."""
    sources = Sources.of(spark, source)
    values = sources.read("labevents", "itemid", "valuenum").filter(
        is_finite("valuenum")
    )
    # Use half the error tolerance for the sketch to allow for rounding to integer ranks.
    sketch = F.percentile_approx(
        "valuenum", list(_LAB_QUANTILES.values()), round(2 / rank_error)
    )
    profiles = values.groupBy("itemid").agg(
        F.count("*").alias("n"), sketch.alias("quantiles")
    )
    quantiles = [
        f"quantiles[{index}] AS {name}" for index, name in enumerate(_LAB_QUANTILES)
    ]
    labelled = profiles.join(
        sources.read("d_items", "itemid", "label"), "itemid", "left"
    )
    return labelled.selectExpr("itemid", "label", "n", *quantiles)


def approx_lab_patient_counts(
    spark: SparkSession, source: Source, relative_error: float = 0.015
) -> DataFrame:
    """Estimate distinct patients per lab test and year, to assess study feasibility.

    The sketch has a fixed size and ignores order and duplicates, so patient IDs are never shuffled.
    """
    results = Sources.of(spark, source).read(
        "labevents", "itemid", "charttime", "subject_id"
    )
    return (
        results.filter("charttime IS NOT NULL")
        .groupBy("itemid", F.expr("year(date(charttime)) AS chart_year"))
        .agg(
            F.count("*").alias("n_rows"),
            F.approx_count_distinct("subject_id", relative_error).alias(
                "approx_patients"
            ),
        )
    )
