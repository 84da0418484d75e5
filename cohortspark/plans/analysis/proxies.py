"""High-dimensional propensity score adjustment (Schneeweiss et al., 2009).

Diagnoses and baseline drug orders serve as proxies for unmeasured confounders. They are ranked by
potential confounding bias using the Bross formula, and the top-ranked proxies are added to the
propensity model.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortspark.functions.text import contains_any
from cohortspark.operators.crowding import salted_join
from cohortspark.operators.measures import min_measure, merged, total
from cohortspark.operators.ordered import with_running_aggregates
from cohortspark.plans.analysis.frames import Analysis
from cohortspark.plans.cohort.covariates import diagnosis_groups
from cohortspark.plans.cohort.doses import get_named_drug_orders
from cohortspark.plans.cohort.study import Study
from cohortspark.session import create_small_dataframe


def estimate_proxy_adjusted_effect(
    study: Study, analysis: Analysis, n_proxies: int, min_per_arm: int
) -> DataFrame:
    """Estimate the matched crude effect on complete cases, with proxies in the propensity model.

    Persists all candidates with their bias and rank, followed by the scores and matched sample.
    """
    stays_df = analysis.complete_in(analysis.kept)
    flag_cols = (analysis.treatment, analysis.outcome)
    admissions_df = analysis.table.select("stay_id", "hadm_id", "icu_intime")
    cohort_df = stays_df.select("stay_id", *flag_cols)
    cohort_admissions_df = cohort_df.join(admissions_df, "stay_id")
    features_df = analysis.stored(
        "proxy_features",
        lambda: _build_proxy_features(study.carrying(*flag_cols), cohort_admissions_df),
    )
    candidates_df = analysis.stored(
        "proxy_candidates",
        lambda: _rank_features(features_df, cohort_df, *flag_cols, min_per_arm),
        min_per_arm,
    )
    top_candidates_df = candidates_df.filter(F.col("rank") <= n_proxies)
    selected = sorted(top_candidates_df.select("rank", "feature").collect())
    ranks_df = F.broadcast(
        create_small_dataframe(analysis.spark, selected, "rank bigint, feature string")
    )
    grouped_by_stay = features_df.join(ranks_df, "feature").groupBy("stay_id")
    stay_proxies_df = grouped_by_stay.agg(F.collect_list("rank").alias("_held"))
    indicators = {
        f"proxy_{r}": F.expr(f"int(array_contains(_held, {r}L) IS TRUE)")
        for r, _ in selected
    }
    proxy_df = (
        stays_df.join(stay_proxies_df, "stay_id", "left")
        .withColumns(indicators)
        .drop("_held")
    )

    proxy_df = analysis.stored("proxy_frame", lambda: proxy_df, selected)
    matched = analysis.match("proxy", proxy_df, [*analysis.kept, *indicators], selected)
    return matched.crude_effect().select(
        F.lit(candidates_df.count()).cast("bigint").alias("n_candidates"),
        F.lit(len(selected)).cast("bigint").alias("n_proxies"),
        "*",
    )


def _build_proxy_features(study: Study, stays_df: DataFrame) -> DataFrame:
    """Return one row per stay and observed ``feature``, excluding the treatment drugs."""
    diagnosis_groups_df = diagnosis_groups(study).distinct()
    diagnoses_df = salted_join(stays_df, diagnosis_groups_df, "hadm_id")
    treatment_terms = [
        term for drug in study.spec.treatment_drugs for term in drug.terms
    ]
    orders_df = get_named_drug_orders(study.sources).filter(
        ~contains_any("drug_name", treatment_terms, lowered=True)
    )
    measures = {"first_order": min_measure("starttime")}
    baseline_drugs = study.in_baseline(
        stays_df, orders_df, measures, on="hadm_id", time="starttime", by=["drug_name"]
    )
    return diagnoses_df.selectExpr(
        *study.summary_keys, "'dx:' || code_group AS feature"
    ).union(
        merged(baseline_drugs).selectExpr(*study.summary_keys, "'rx:' || drug_name")
    )


def _rank_features(
    features_df: DataFrame,
    stays_df: DataFrame,
    treatment: str,
    outcome: str,
    min_per_arm: int,
) -> DataFrame:
    """Rank features by potential confounding bias.

    A feature qualifies if it occurs in at least ``min_per_arm`` stays of each arm, and there are
    outcome events among stays both with and without it.
    """
    count_exprs = [
        F.count_if(F.col(treatment) == 1).alias("n_treated"),
        F.count_if(F.col(treatment) == 0).alias("n_control"),
        F.count_if(F.col(outcome) == 1).alias("n_events"),
    ]
    n_treated, n_control, n_events = stays_df.select(*count_exprs).first()
    n_exposed = F.expr("n_treated + n_control")
    exposed_events = F.col("n_events")
    risk_ratio = (exposed_events / n_exposed) / (
        (n_events - exposed_events) / (n_treated + n_control - n_exposed)
    )
    treated_bias_term, control_bias_term = (
        F.col(name) / arm_size * (F.col("risk_ratio") - 1) + 1
        for name, arm_size in (("n_treated", n_treated), ("n_control", n_control))
    )
    candidates_df = (
        features_df.groupBy("feature")
        .agg(*count_exprs)
        .filter(F.least("n_treated", "n_control") >= max(min_per_arm, 1))
        .filter(exposed_events.between(1, n_events - 1))
        .withColumn("risk_ratio", risk_ratio)
        .withColumn("bias", F.abs(F.log(treated_bias_term / control_bias_term)))
        .withColumn("_order", F.struct(-F.round("bias", 12), "feature"))
    )
    return with_running_aggregates(
        candidates_df, "_order", up_to={"rank": total(F.lit(1))}
    ).drop("_order")
