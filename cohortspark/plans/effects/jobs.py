"""Jobs for unadjusted comparisons of the treatment arms in the full cohort."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortspark.functions.times import elapsed_hours
from cohortspark.functions.values import any_of, indicator
from cohortspark.operators.balance import category_balance
from cohortspark.operators.measures import min_measure, merged
from cohortspark.operators.odds import (
    odds_ratios,
    odds_ratios_by_exposure,
    odds_ratios_by_level,
)
from cohortspark.operators.quantiles import select_quantiles
from cohortspark.operators.survival import kaplan_meier, log_rank_test
from cohortspark.plans.cohort.covariates import diagnosis_groups
from cohortspark.plans.cohort.doses import get_named_drug_orders
from cohortspark.plans.cohort.one_pass import (
    build_cohort_with_outcome,
    build_cohort_with_treatment,
)
from cohortspark.plans.cohort.study import LANDMARK_COLUMN, Study
from cohortspark.plans.spec import (
    DEFAULT,
    INFUSIONS,
    ORDERS,
    OUTCOME,
    DrugClass,
    StudySpec,
)
from cohortspark.session import create_small_dataframe
from cohortspark.sources.scratch import materialise
from cohortspark.sources.tables import Source, Sources


def crude_odds_ratio(
    spark: SparkSession, source: Source, spec: StudySpec = DEFAULT
) -> DataFrame:
    """Estimate the unadjusted association of the treatment with kidney injury."""
    stays = build_cohort_with_treatment(Study.open(spark, source, spec))
    return odds_ratios(stays, spec.cohort.treatment, OUTCOME)


def landmark_sensitivity(
    spark: SparkSession,
    source: Source,
    spec: StudySpec = DEFAULT,
    landmarks: Sequence[int] = (12, 24, 48),
) -> DataFrame:
    """Rebuild cohort, exposure and outcome for several baseline lengths, and compare effects.

    Every stay appears once per landmark, so this needs no more event scans than a single study.
    """
    study = Study(Sources.of(spark, source), spec.cohort, tuple(sorted(set(landmarks))))
    landmarks_df = create_small_dataframe(
        spark, zip(study.landmarks), f"{LANDMARK_COLUMN} int"
    )
    stays = build_cohort_with_treatment(study)
    return odds_ratios(
        stays, spec.cohort.treatment, OUTCOME, by=[LANDMARK_COLUMN], groups=landmarks_df
    )


def exposure_source_sensitivity(
    spark: SparkSession, source: Source, spec: StudySpec = DEFAULT
) -> DataFrame:
    """Compare the crude effect when treatment is defined by orders, infusions, either or both."""
    order_drugs, infusion_drugs = (
        [
            DrugClass(f"{drug.column}_{name}", drug.terms, (name,))
            for drug in spec.cohort.treatment_drugs
            if name in drug.sources
        ]
        for name in (ORDERS, INFUSIONS)
    )
    has_order, has_infusion = (
        any_of(F.col(d.column) == 1 for d in drugs)
        for drugs in (order_drugs, infusion_drugs)
    )
    definitions = {
        ORDERS: has_order,
        INFUSIONS: has_infusion,
        "either": has_order | has_infusion,
        "both": has_order & has_infusion,
    }
    treatment_flags = [
        indicator(is_treated).alias(name) for name, is_treated in definitions.items()
    ]
    cohort = build_cohort_with_outcome(
        Study.open(spark, source, spec), order_drugs + infusion_drugs
    )
    stays = cohort.unpivot(OUTCOME, treatment_flags, "definition", "treated")
    definitions_df = create_small_dataframe(
        spark, zip(definitions), "definition string"
    )
    return odds_ratios(
        stays, "treated", OUTCOME, by=["definition"], groups=definitions_df
    ).drop("n")


def sepsis_onset_sensitivity(
    spark: SparkSession, source: Source, spec: StudySpec = DEFAULT
) -> DataFrame:
    """Estimate the crude effect stratified by sepsis onset time.

    Eligibility ignores onset time, so in some stays sepsis began only after treatment.
    """
    study = Study.open(spark, source, spec)
    onset_phase = (
        F.when(F.expr("sofa_time IS NULL"), "unknown")
        .when(F.expr("sofa_time < icu_intime"), "before_admission")
        .when(study.baseline.contains("sofa_time"), "baseline")
        .otherwise("after_landmark")
    )
    onset_times = study.sources.read("sepsis3", "stay_id", "sofa_time")
    stays = (
        build_cohort_with_treatment(study)
        .join(onset_times, "stay_id")
        .withColumn("onset", onset_phase)
    )
    return odds_ratios(stays, spec.cohort.treatment, OUTCOME, by=["onset"])


def first_dose_timing(
    spark: SparkSession, source: Source, spec: StudySpec = DEFAULT, band_hours: int = 6
) -> DataFrame:
    """Estimate the crude effect by time to first dose, comparing each band with all controls.

    A dose exactly at the landmark belongs to the last band.
    """
    last_band = (spec.cohort.landmark_hours - 1) // band_hours
    band = F.floor(elapsed_hours("icu_intime", "first_dose_time") / band_hours)
    from_hour = (F.when(band > last_band, last_band).otherwise(band) * band_hours).cast(
        "int"
    )
    cohort = build_cohort_with_treatment(Study.open(spark, source, spec))
    stays = materialise(cohort.select(from_hour.alias("from_hour"), OUTCOME))
    treated = stays.filter("from_hour IS NOT NULL")
    controls = stays.filter("from_hour IS NULL")
    return odds_ratios_by_level(treated, controls, "from_hour", OUTCOME)


def drug_wide_screen(
    spark: SparkSession, source: Source, spec: StudySpec = DEFAULT
) -> DataFrame:
    """Estimate the crude effect of every drug ordered in baseline, uncorrected for multiplicity."""
    study = Study.open(spark, source, spec)
    stays = materialise(
        build_cohort_with_outcome(study).select(
            "stay_id", "hadm_id", "icu_intime", OUTCOME
        )
    )
    baseline_orders = study.carrying(OUTCOME).in_baseline(
        stays,
        get_named_drug_orders(study.sources),
        {"first_order": min_measure("starttime")},
        on="hadm_id",
        time="starttime",
        by=["drug_name"],
    )
    return odds_ratios_by_exposure(stays, merged(baseline_orders), "drug_name", OUTCOME)


def diagnosis_balance(
    spark: SparkSession, source: Source, spec: StudySpec = DEFAULT
) -> DataFrame:
    """Measure the imbalance of every three-character ICD category, to find missed confounders."""
    study = Study.open(spark, source, spec)
    treatment_col = spec.cohort.treatment
    stays = materialise(
        build_cohort_with_treatment(study).select("hadm_id", treatment_col)
    )
    groups = diagnosis_groups(study)
    return category_balance(
        stays, groups, treatment_col, on="hadm_id", category="code_group"
    )


def aki_incidence(
    spark: SparkSession, source: Source, spec: StudySpec = DEFAULT
) -> DataFrame:
    """Summarise kidney injury per arm: risk, maximum stage, time at risk, rate and median onset."""
    stays = build_cohort_with_treatment(Study.open(spark, source, spec))
    treatment_col = spec.cohort.treatment
    outcome_counts = materialise(
        stays.groupBy(treatment_col, OUTCOME, "max_aki_stage", "hours_to_event").count()
    )

    def count_stays_sql(condition: str) -> str:
        return f"sum(IF({condition}, count, 0))"

    aki_count_sql = count_stays_sql(f"{OUTCOME} = 1")
    hours_sql = "sum(count * hours_to_event)"
    totals = outcome_counts.groupBy(treatment_col).agg(
        F.expr("sum(count) AS n_stays"),
        F.expr(f"{aki_count_sql} AS n_aki"),
        F.expr(f"{count_stays_sql('max_aki_stage = 1')} AS n_stage_1"),
        F.expr(f"{count_stays_sql('max_aki_stage = 2')} AS n_stage_2"),
        F.expr(f"{count_stays_sql('max_aki_stage >= 3')} AS n_stage_3"),
        F.expr(f"{aki_count_sql} / sum(count) AS risk"),
        F.expr(f"{hours_sql} AS hours_at_risk"),
        F.expr(
            f"try_divide(1000 * {aki_count_sql}, {hours_sql}) AS rate_per_1000_hours"
        ),
    )
    aki_cases = outcome_counts.filter(f"{OUTCOME} = 1")
    quantiles = {"median_hours_to_aki": 0.5}
    median_onset = select_quantiles(
        aki_cases, "hours_to_event", quantiles, by=[treatment_col], weight="count"
    )
    return totals.join(median_onset, treatment_col, "left")


def aki_free_survival(
    spark: SparkSession, source: Source, spec: StudySpec = DEFAULT
) -> DataFrame:
    """Estimate each arm's Kaplan-Meier curve of AKI-free survival after the landmark."""
    stays = build_cohort_with_treatment(Study.open(spark, source, spec))
    curves = kaplan_meier(stays, "hours_to_event", OUTCOME, by=[spec.cohort.treatment])
    return curves.withColumnRenamed("n_events", "n_aki")


def aki_log_rank_test(
    spark: SparkSession, source: Source, spec: StudySpec = DEFAULT
) -> DataFrame:
    """Compare time to kidney injury between arms with a log-rank test, censoring at discharge."""
    stays = build_cohort_with_treatment(Study.open(spark, source, spec))
    return log_rank_test(stays, "hours_to_event", OUTCOME, spec.cohort.treatment)
