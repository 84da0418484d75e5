"""Jobs that compute the study's statistics from its analysis table.

Each job reads that table from ``output`` (by default a new directory under
``spark.checkpoint.dir``), building it first if it does not exist. Jobs with the same ``output``
also share the imputed data, propensity scores and matches.

Matching jobs use complete cases unless their name or description says "imputed".
"""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortspark.functions.values import quoted
from cohortspark.operators import odds, propensity
from cohortspark.operators.balance import (
    balance_table,
    compare_balance,
    describe_by_arm,
    level_balance,
    outlier_counts,
)
from cohortspark.operators.deep_forests import forest_predictions
from cohortspark.operators.factor_model import fit_factor_model
from cohortspark.operators.hazards import fit_conditional_logit, fit_cox_model
from cohortspark.operators.imputation import holdout_error
from cohortspark.operators.levels import check_columns
from cohortspark.operators.logistic import fit_model
from cohortspark.operators.missing import missing_patterns
from cohortspark.operators.strata import common_odds_ratio
from cohortspark.plans.analysis import breakdowns, daily, proxies, reports, sensitivity
from cohortspark.plans.analysis.frames import Analysis
from cohortspark.plans.analysis.matched import MatchedAnalysis
from cohortspark.plans.cohort.tables import StudyTables
from cohortspark.plans.spec import DEFAULT, StudySpec
from cohortspark.session import run_together
from cohortspark.sources.tables import Source


def run_study(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    spec: StudySpec = DEFAULT,
) -> DataFrame:
    """Run or resume a full study and list the tables and reports it stored."""
    return reports.store_everything(StudyTables.open(spark, source, output, spec), spec)


def statistical_analysis(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    spec: StudySpec = DEFAULT,
) -> DataFrame:
    """Run the imputed analysis, store its reports, and return the crude and adjusted effects."""
    return reports.store_reports(Analysis.open(spark, source, output, spec))["effects"]


def analysis_frame(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    spec: StudySpec = DEFAULT,
) -> DataFrame:
    """Return treatment, outcome and all covariates as numeric columns, one row per cohort stay."""
    return Analysis.open(spark, source, output, spec).frame


def missingness_report(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    spec: StudySpec = DEFAULT,
) -> DataFrame:
    """Rank the covariates by missing rate and flag those complete enough to impute."""
    return Analysis.open(spark, source, output, spec).missingness()


def missingness_patterns(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    spec: StudySpec = DEFAULT,
) -> DataFrame:
    """Count stays, treated stays and events for each combination of missing covariates."""
    analysis = Analysis.open(spark, source, output, spec)
    return missing_patterns(
        analysis.frame,
        analysis.spec.covariates,
        F.expr("count(*) AS n_stays"),
        F.expr(f"count_if({analysis.treatment} = 1) AS n_treated"),
        F.expr(f"count_if({analysis.outcome} = 1) AS n_{analysis.outcome}"),
    )


def complete_cases(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    spec: StudySpec = DEFAULT,
) -> DataFrame:
    """Filter to stays with every retained covariate present and log how many are dropped."""
    analysis = Analysis.open(spark, source, output, spec)
    analysis.report_completeness(analysis.kept)
    return analysis.complete_in(analysis.kept)


def forest_imputation(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    spec: StudySpec = DEFAULT,
) -> DataFrame:
    """Impute each retained covariate from the others using chained random forests."""
    return Analysis.open(spark, source, output, spec).imputed_frame


def imputation_holdout_error(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    spec: StudySpec = DEFAULT,
    hide_one_in: int = 20,
) -> DataFrame:
    """Compare forest and mean imputation error on held-out values of each imputed covariate."""
    analysis = Analysis.open(spark, source, output, spec)
    missingness_rows = analysis.missingness().collect()
    missing_counts = {
        row.variable: row.n_missing for row in missingness_rows if row.kept
    }
    # Offset the key by the covariate's index so each covariate is masked in different stays.
    holdout_masks = {
        name: F.expr(
            f"({analysis.key} % {hide_one_in:d} + {index}) % {hide_one_in:d} = 0"
        )
        for index, name in enumerate(analysis.spec.covariates, start=1)
        if missing_counts.get(name)
    }
    retained = [name for name in analysis.spec.covariates if name in missing_counts]
    return holdout_error(
        analysis.frame, analysis.key, retained, holdout_masks, analysis.spec.forest
    )


def full_forest_predictions(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    spec: StudySpec = DEFAULT,
    target: str = "ptt",
) -> DataFrame:
    """Predict a covariate from other retained ones with fully grown trees, in- and out-of-bag."""
    analysis = Analysis.open(spark, source, output, spec)
    forest_spec = spec.analysis.forest
    predictors = [name for name in analysis.kept if name != target]
    params = {
        "trees": forest_spec.trees,
        "seed": forest_spec.seed,
        "block_rows": forest_spec.block_rows,
    }
    return forest_predictions(
        analysis.frame, analysis.key, target, predictors, **params
    )


def baseline_characteristics(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    spec: StudySpec = DEFAULT,
) -> DataFrame:
    """Summarise each covariate by arm: counts, mean, standard deviation and exact quartiles."""
    analysis = Analysis.open(spark, source, output, spec)
    return describe_by_arm(analysis.frame, analysis.treatment, analysis.spec.covariates)


def covariate_outliers(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    spec: StudySpec = DEFAULT,
) -> DataFrame:
    """Count outliers in each continuous covariate. The models use these values unchanged."""
    analysis = Analysis.open(spark, source, output, spec)
    return outlier_counts(analysis.frame, analysis.treatment, analysis.spec.continuous)


def balance_before_matching(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    spec: StudySpec = DEFAULT,
) -> DataFrame:
    """Measure covariate balance between arms in the full cohort."""
    analysis = Analysis.open(spark, source, output, spec)
    settings = spec.analysis
    return balance_table(
        analysis.frame,
        analysis.treatment,
        settings.continuous,
        settings.binary,
        settings.max_imbalance,
    )


def categorical_balance(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    spec: StudySpec = DEFAULT,
    categorical: Sequence[str] = (),
) -> DataFrame:
    """Measure balance between arms in the full cohort for each level of the categorical columns."""
    analysis, factors = _load_factor_analysis(spark, source, output, spec, categorical)
    return level_balance(
        analysis.table, analysis.treatment, factors, spec.analysis.max_imbalance
    )


def confounder_screen(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    spec: StudySpec = DEFAULT,
) -> DataFrame:
    """Report which covariates predict the outcome and how each changes the effect estimate."""
    return sensitivity.one_covariate_at_a_time(
        Analysis.open(spark, source, output, spec)
    )


def adjusted_outcome_model(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    spec: StudySpec = DEFAULT,
) -> DataFrame:
    """Regress the outcome on the treatment and all retained covariates, without matching."""
    analysis = Analysis.open(spark, source, output, spec)
    stays_df = analysis.complete_in(analysis.kept)
    predictors = [analysis.treatment, *analysis.kept]
    return fit_model(stays_df, analysis.key, analysis.outcome, predictors).table(spark)


def categorical_outcome_model(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    spec: StudySpec = DEFAULT,
    categorical: Sequence[str] = (),
) -> DataFrame:
    """Regress the outcome on the treatment, all retained covariates and categorical columns.

    ``categorical`` names columns of the analysis table. It defaults to those configured in the
    spec, falling back to race.
    """
    analysis, factors = _load_factor_analysis(spark, source, output, spec, categorical)
    covariates = [name for name in analysis.kept if name not in factors]
    stays_df = analysis.frame_with(covariates, *map(quoted, factors))
    return fit_factor_model(
        stays_df,
        analysis.key,
        analysis.outcome,
        [analysis.treatment, *covariates],
        factors,
    )


def stratified_odds_ratio(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    spec: StudySpec = DEFAULT,
    categorical: Sequence[str] = (),
) -> DataFrame:
    """Pool the full cohort's odds ratio across categorical strata and test for homogeneity."""
    analysis, factors = _load_factor_analysis(spark, source, output, spec, categorical)
    return common_odds_ratio(
        analysis.table, analysis.treatment, analysis.outcome, factors
    )


def aki_hazard_model(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    spec: StudySpec = DEFAULT,
) -> DataFrame:
    """Estimate adjusted hazard ratios for kidney injury, accounting for varying follow-up time."""
    analysis = Analysis.open(spark, source, output, spec)
    time_col = "hours_to_event"
    key = analysis.key
    predictors = [analysis.treatment, *analysis.kept]
    stays_df = analysis.complete_in(analysis.kept).join(
        analysis.table.select(key, time_col), key
    )
    return fit_cox_model(stays_df, key, time_col, analysis.outcome, predictors)


def stratified_hazard_model(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    spec: StudySpec = DEFAULT,
    categorical: Sequence[str] = (),
) -> DataFrame:
    """Estimate adjusted hazard ratios with a Cox model stratified by categorical columns.

    Strata add no terms to the model, so there is no limit on the number of levels.
    """
    analysis, factors = _load_factor_analysis(spark, source, output, spec, categorical)
    covariates = [name for name in analysis.kept if name not in factors]
    time_col = "hours_to_event"
    stays_df = analysis.frame_with(covariates, time_col, *map(quoted, factors))
    predictors = [analysis.treatment, *covariates]
    return fit_cox_model(
        stays_df, analysis.key, time_col, analysis.outcome, predictors, factors
    )


def treatment_history_weights(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    spec: StudySpec = DEFAULT,
) -> DataFrame:
    """Weight each day at risk by the inverse probability of the stay's treatment history so far."""
    return daily.build_weighted_days(
        StudyTables.open(spark, source, output, spec), spec
    )


def marginal_structural_model(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    spec: StudySpec = DEFAULT,
) -> DataFrame:
    """Estimate the effect of time-varying daily treatment, with and without weights."""
    return daily.estimate_daily_effects(
        treatment_history_weights(spark, source, output, spec), spec
    )


def propensity_model(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    spec: StudySpec = DEFAULT,
) -> DataFrame:
    """Return the coefficients of the propensity model."""
    matched = Analysis.open(spark, source, output, spec).on_complete_cases
    return matched.propensity_terms().drop("odds_ratio", "ci_low", "ci_high")


def propensity_scores(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    spec: StudySpec = DEFAULT,
) -> DataFrame:
    """Return each stay's probability of treatment given its covariates."""
    matched = Analysis.open(spark, source, output, spec).on_complete_cases
    return matched.scores.drop(matched.outcome)


def nearest_control(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    spec: StudySpec = DEFAULT,
) -> DataFrame:
    """Find each treated stay's nearest control by score and count the stays competing for it."""
    matched = Analysis.open(spark, source, output, spec).on_complete_cases
    return matched.matching.nearest_controls(spec.analysis.caliper)


def caliper_match(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    spec: StudySpec = DEFAULT,
) -> DataFrame:
    """Match treated stays to controls within the propensity score caliper, without replacement."""
    matched = Analysis.open(spark, source, output, spec).on_complete_cases
    matched.report_matching()
    return matched.matches


def imputed_matching(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    spec: StudySpec = DEFAULT,
) -> DataFrame:
    """Score the full imputed cohort and add each stay's matched partner, if any."""
    matched = Analysis.open(spark, source, output, spec).on_imputed
    matched.report_matching()
    partners_df = matched.matches.select(matched.key, "partner_id")
    return matched.scores.join(partners_df, matched.key, "left")


def within_level_matching(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    spec: StudySpec = DEFAULT,
) -> DataFrame:
    """Score with an intercept per level (e.g. hospital) and match stays within each level.

    Levels come from the ``match_within`` columns, falling back to race.
    """
    matched = _within_levels(spark, source, output, spec)
    matched.report_matching()
    partners_df = matched.matches.select(matched.key, "partner_id")
    return matched.scores.join(partners_df, matched.key, "left")


def within_level_odds_ratio(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    spec: StudySpec = DEFAULT,
) -> DataFrame:
    """Estimate the common odds ratio for stays matched within levels and test for homogeneity."""
    matched = _within_levels(spark, source, output, spec)
    strata_cols = matched.spec.match_within
    return common_odds_ratio(
        matched.matches, matched.treatment, matched.outcome, strata_cols
    )


def balance_after_matching(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    spec: StudySpec = DEFAULT,
) -> DataFrame:
    """Compare each covariate's imbalance before and after matching."""
    matched = Analysis.open(spark, source, output, spec).on_complete_cases
    return compare_balance(
        matched.balance(matched.frame), matched.balance(matched.sample)
    )


def imputed_balance(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    spec: StudySpec = DEFAULT,
) -> DataFrame:
    """Compare each covariate's imbalance before and after matching the imputed cohort."""
    matched = Analysis.open(spark, source, output, spec).on_imputed
    return compare_balance(
        matched.balance(matched.frame), matched.balance(matched.sample)
    )


def propensity_discrimination(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    spec: StudySpec = DEFAULT,
) -> DataFrame:
    """Compute the propensity score's c-statistic. Good matching reduces it to 0.5."""
    matched = Analysis.open(spark, source, output, spec).on_complete_cases
    before_df = matched.scores.selectExpr(
        "'before_matching' AS sample", matched.treatment, "pscore"
    )
    after_df = matched.matches.selectExpr(
        "'after_matching' AS sample", matched.treatment, "pscore"
    )
    return propensity.concordance(
        before_df.union(after_df), matched.treatment, by=["sample"]
    )


def propensity_overlap(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    spec: StudySpec = DEFAULT,
    bins: int = 20,
) -> DataFrame:
    """Count stays by arm and score bin to show where the arms overlap and matching drops stays."""
    return Analysis.open(spark, source, output, spec).on_complete_cases.overlap(bins)


def caliper_sensitivity(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    spec: StudySpec = DEFAULT,
    calipers: Sequence[float] = (0.00001, 0.0001, 0.001, 0.018, 0.05),
) -> DataFrame:
    """Compare pair counts, unmatched stays and effect estimates across calipers."""
    matched = Analysis.open(spark, source, output, spec).on_complete_cases
    comparison_df = matched.matching.compare_calipers(calipers, matched.outcome)
    return comparison_df.drop(*odds.cell_names(matched.outcome))


def matched_odds_ratio(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    spec: StudySpec = DEFAULT,
) -> DataFrame:
    """Estimate the crude treatment effect in the matched sample."""
    return Analysis.open(spark, source, output, spec).on_complete_cases.crude_effect()


def paired_odds_ratio(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    spec: StudySpec = DEFAULT,
) -> DataFrame:
    """Estimate the odds ratio within matched pairs instead of treating stays as independent."""
    matched = Analysis.open(spark, source, output, spec).on_complete_cases
    pair_id = F.least(matched.key, "partner_id")
    return odds.paired_odds_ratio(
        matched.matches, pair_id, matched.treatment, matched.outcome
    )


def paired_outcome_model(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    spec: StudySpec = DEFAULT,
) -> DataFrame:
    """Fit a conditional logistic regression on the matched pairs using the final model's terms."""
    matched = Analysis.open(spark, source, output, spec).on_complete_cases
    pairs_df = matched.sample.withColumn("pair", F.least(matched.key, "partner_id"))
    predictors = [matched.treatment, *matched.selected]
    return fit_conditional_logit(
        pairs_df, matched.key, matched.outcome, predictors, "pair"
    )


def weighted_odds_ratios(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    spec: StudySpec = DEFAULT,
) -> DataFrame:
    """Estimate the effect by propensity score weighting, which retains unmatched stays."""
    matched = Analysis.open(spark, source, output, spec).on_complete_cases
    return propensity.weighted_odds_ratios(
        matched.scores, matched.treatment, matched.outcome
    )


def stepwise_selection(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    spec: StudySpec = DEFAULT,
) -> DataFrame:
    """Select confounders for the adjusted model by bidirectional stepwise selection."""
    return Analysis.open(spark, source, output, spec).on_complete_cases.selection


def stepwise_adjusted_odds_ratio(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    spec: StudySpec = DEFAULT,
) -> DataFrame:
    """Estimate the effect in the matched sample, adjusted for the selected confounders."""
    return Analysis.open(
        spark, source, output, spec
    ).on_complete_cases.selected_effect()


def final_outcome_model(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    spec: StudySpec = DEFAULT,
) -> DataFrame:
    """Return all terms of the adjusted model for the matched sample, in order of entry."""
    return Analysis.open(spark, source, output, spec).on_complete_cases.final_model


def high_dimensional_adjustment(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    spec: StudySpec = DEFAULT,
    n_proxies: int = 100,
    min_per_arm: int = 10,
) -> DataFrame:
    """Estimate the matched effect with top-ranked diagnoses and drugs in the propensity model."""
    tables = StudyTables.open(spark, source, output, spec)
    analysis = Analysis.of_stages(tables, spec)
    return proxies.estimate_proxy_adjusted_effect(
        tables.study, analysis, n_proxies, min_per_arm
    )


def subgroup_odds_ratios(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    spec: StudySpec = DEFAULT,
) -> DataFrame:
    """Estimate the matched crude effect by age, sex, severity and chronic disease."""
    matched = Analysis.open(spark, source, output, spec).on_complete_cases
    return breakdowns.subgroup_effects(
        matched, matched.sample_of(breakdowns.SPLIT_COVARIATES)
    )


def subgroup_interactions(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    spec: StudySpec = DEFAULT,
) -> DataFrame:
    """Test for a treatment-by-subgroup interaction in each binary split of the matched sample."""
    matched = Analysis.open(spark, source, output, spec).on_complete_cases
    sample_df = matched.sample_of(breakdowns.SPLIT_COVARIATES)
    splits = breakdowns.clinical_splits(matched, sample_df)
    return odds.interaction_tests(sample_df, matched.treatment, matched.outcome, splits)


def drug_type_labels(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    spec: StudySpec = DEFAULT,
) -> DataFrame:
    """Label each matched treated stay with its single drug, or as a combination."""
    analysis = Analysis.open(spark, source, output, spec)
    return breakdowns.drug_types(analysis, analysis.on_complete_cases)


def drug_type_odds_ratios(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    spec: StudySpec = DEFAULT,
) -> DataFrame:
    """Estimate the crude effect of each drug type against all matched controls."""
    analysis = Analysis.open(spark, source, output, spec)
    return breakdowns.drug_type_effects(analysis, analysis.on_complete_cases)


def sensitivity_complete_vs_imputed(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    spec: StudySpec = DEFAULT,
) -> DataFrame:
    """Compare the adjusted estimates from complete cases and imputed data."""
    analysis = Analysis.open(spark, source, output, spec)
    matched = analysis.on_complete_cases
    selected, _ = run_together(
        spark, [lambda: matched.selected, lambda: analysis.imputed_frame]
    )
    return sensitivity.complete_against_imputed(analysis, selected)


def cotreatment_effects(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    spec: StudySpec = DEFAULT,
) -> DataFrame:
    """Score, match and estimate the crude effect with each co-treatment as the treatment."""
    analysis = Analysis.open(spark, source, output, spec)
    return sensitivity.other_treatments(
        analysis, [c.column for c in spec.cohort.cotreatments]
    )


def _load_factor_analysis(
    spark: SparkSession,
    source: Source,
    output: str | None,
    spec: StudySpec,
    named: Sequence[str],
) -> tuple[Analysis, list[str]]:
    """Return the analysis without indicator encoding, and the categorical column names.

    The columns come from ``named``, falling back to the spec and then to race.
    """
    factors = list(named or spec.analysis.categorical or ["race"])
    numeric_spec = replace(spec, analysis=replace(spec.analysis, categorical=()))
    analysis = Analysis.open(spark, source, output, numeric_spec)
    check_columns(
        analysis.table,
        [analysis.key, analysis.treatment, analysis.outcome],
        (),
        factors,
    )
    return analysis, factors


def _within_levels(
    spark: SparkSession, source: Source, output: str | None, spec: StudySpec
) -> MatchedAnalysis:
    """Match complete cases within levels of the ``match_within`` columns, falling back to race."""
    strata_cols = spec.analysis.match_within or ("race",)
    other_factors = tuple(
        name for name in spec.analysis.categorical if name not in strata_cols
    )
    settings = replace(
        spec.analysis, categorical=other_factors, match_within=strata_cols
    )
    analysis = Analysis.open(spark, source, output, replace(spec, analysis=settings))
    stays_df = analysis.complete_in(analysis.kept)
    return analysis.match("within_level", stays_df, analysis.kept_by_gaps)
