"""Compare analysis jobs that have no SQL equivalent with single-node reference implementations."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from cohortspark.plans.analysis import jobs
from cohortspark.plans.spec import (
    BINARY_COVARIATES,
    COTREATMENTS,
    DEFAULT,
    AnalysisSpec,
    StudySpec,
)
from cohortspark.plans.statements import prepend_dependencies, load_statement
from cohortspark.sources.store import TableStore
from cohortspark.sources.tables import Sources
from tests import brute_force
from tests.brute_force import cells, unadjusted_odds_ratio
from tests.compare import assert_rows, run_sql

COVARIATES = list(DEFAULT.analysis.covariates)


def assert_close(actual, expected) -> None:
    if isinstance(expected, pd.DataFrame):
        expected = expected[actual.columns].itertuples(index=False)
    assert_rows(actual, expected, tolerance=1e-6)


@pytest.fixture(scope="module")
def output(tmp_path_factory):
    return str(tmp_path_factory.mktemp("study"))


@pytest.fixture(scope="module")
def run(spark, small_data, output):
    return lambda job: job(spark, small_data, output)


@pytest.fixture(scope="module")
def frame(small_data):
    return (
        run_sql(load_statement("analysis_frame"), small_data)
        .sort_by("stay_id")
        .to_pandas()
    )


@pytest.fixture(scope="module")
def kept(frame):
    return [name for name in COVARIATES if frame[name].isna().mean() < 0.2]


@pytest.fixture(scope="module")
def candidates(frame, kept):
    return sorted(kept, key=lambda name: frame[name].count())


@pytest.fixture(scope="module")
def scored(frame, kept):
    complete = frame.dropna(subset=kept)
    return complete.assign(
        pscore=brute_force.fit_logit(complete, "beta_blocker", kept)[2]
    )


@pytest.fixture(scope="module")
def sample(scored, kept):
    return brute_force.matched(scored, kept)


@pytest.fixture(scope="module")
def selection(sample, candidates):
    return brute_force.select_stepwise(sample, "aki", ["beta_blocker"], candidates)


@pytest.fixture(scope="module")
def imputed(run):
    return run(jobs.forest_imputation).toArrow().sort_by("stay_id").to_pandas()


def test_propensity_model_and_scores(run, scored, kept):
    terms = zip(
        ["const", *kept], *brute_force.fit_logit(scored, "beta_blocker", kept)[:2]
    )
    expected = [
        (term, coef, se, brute_force.wald(coef, se)[3], True)
        for term, coef, se in terms
    ]
    assert_close(run(jobs.propensity_model), expected)
    assert_close(run(jobs.propensity_scores), scored)


def test_propensity_model_stays_finite_with_sentinel_source_value(
    spark, small_data, scored, kept
):
    sources = Sources.of(spark, small_data)
    stay_id = scored.stay_id[scored.beta_blocker == 1].min()
    sentinel = F.expr(f"IF(stay_id = {stay_id}, 999999999, inr_min)")
    summary_df = sources.read("first_day_summary").withColumn("inr_min", sentinel)
    model_df = jobs.propensity_model(
        spark, sources.replacing(first_day_summary=summary_df)
    )
    clean_fit = brute_force.fit_logit(
        scored[scored.stay_id != stay_id], "beta_blocker", kept
    )
    assert_close(
        model_df.drop("p_value", "converged"), zip(["const", *kept], *clean_fit[:2])
    )


def test_adjusted_outcome_model(run, scored, kept):
    predictors = ["beta_blocker", *kept]
    terms = zip(
        ["const", *predictors], *brute_force.fit_logit(scored, "aki", predictors)[:2]
    )
    expected = [
        (term, coef, se, *brute_force.wald(coef, se), True) for term, coef, se in terms
    ]
    assert_close(run(jobs.adjusted_outcome_model), expected)


def test_confounder_screen(run, frame):
    expected = []
    for name in COVARIATES:
        observed = frame.dropna(subset=name)
        coef, se, _ = brute_force.fit_logit(observed, "aki", ["beta_blocker", name])
        p_value = brute_force.wald(coef[2], se[2])[3]
        expected.append(
            (name, len(observed), coef[2], se[2], p_value, math.exp(coef[1]))
        )
    assert_close(run(jobs.confounder_screen), expected)


def test_nearest_controls_and_pairs(run, scored, sample):
    nearest = brute_force.find_nearest_controls(
        scored.stay_id, scored.beta_blocker, scored.pscore
    )
    scores = dict(zip(scored.stay_id, scored.pscore))
    controls = [c for _, c in nearest.values()]
    expected = [
        (
            stay,
            scores[stay],
            control,
            scores[control],
            distance <= 0.018,
            controls.count(control),
        )
        for stay, (distance, control) in nearest.items()
    ]
    assert_close(run(jobs.nearest_control), expected)
    assert_close(run(jobs.caliper_match), sample)


def test_caliper_sensitivity(run, scored):
    units = (scored.stay_id, scored.beta_blocker, scored.pscore)
    expected = []
    distances = np.array(
        [distance for distance, _ in brute_force.find_nearest_controls(*units).values()]
    )
    for caliper in ("0.00001", "0.0001", "0.001", "0.018", "0.05"):
        matched = scored[
            scored.stay_id.isin(
                brute_force.match_within_caliper(*units, float(caliper))
            )
        ]
        n_pairs = len(matched) // 2
        n_outside = sum(distances > float(caliper))
        expected.append(
            (
                caliper,
                n_pairs,
                n_outside,
                len(distances) - n_pairs - n_outside,
                *unadjusted_odds_ratio(*cells(matched)),
            )
        )
    assert_close(run(jobs.caliper_sensitivity), expected)


def expected_balance_rows(before, after):
    smds = [
        (
            name,
            *(
                brute_force.smd(df, name, name in BINARY_COVARIATES)
                for df in (before, after)
            ),
        )
        for name in COVARIATES
    ]
    ranked = sorted(smds, key=lambda row: -round(abs(row[2]), 9))
    return [(*row, abs(row[2]) < 0.1, rank) for rank, row in enumerate(ranked, start=1)]


def test_matching_reduces_max_imbalance(run, scored, sample):
    expected = expected_balance_rows(scored, sample)
    assert_close(run(jobs.balance_after_matching), expected)
    assert (
        max(abs(row[2]) for row in expected) < max(abs(row[1]) for row in expected) / 2
    )


def test_overlap_and_discrimination(run, scored, sample):
    arms = [
        df.pscore[df.beta_blocker == arm].to_numpy()
        for df in (scored, sample)
        for arm in (1, 0)
    ]
    counts = [np.bincount((scores * 20).astype(int), minlength=20) for scores in arms]
    assert_close(run(jobs.propensity_overlap), zip(range(20), *counts))
    samples = {"before_matching": arms[:2], "after_matching": arms[2:]}
    expected = [
        (name, len(t), len(c), (t[:, None] > c).mean())
        for name, (t, c) in samples.items()
    ]
    assert_close(run(jobs.propensity_discrimination), expected)


def test_matched_and_paired_odds_ratios(run, sample):
    counts = cells(sample)
    assert_close(
        run(jobs.matched_odds_ratio),
        [(len(sample), *counts, *unadjusted_odds_ratio(*counts))],
    )
    treated = sample[sample.beta_blocker == 1]
    partner_aki = treated.partner_id.map(sample.set_index("stay_id").aki)
    pairs = pd.DataFrame({"own": treated.aki, "aki": partner_aki})
    both, only_treated, only_control, neither = cells(pairs, "own")
    se = math.sqrt(1 / only_treated + 1 / only_control)
    estimates = brute_force.wald(math.log(only_treated / only_control), se)
    expected = (len(treated), both, only_treated, only_control, neither, *estimates)
    assert_close(run(jobs.paired_odds_ratio), [expected])


def test_weighted_odds_ratios(run, scored):
    p = scored.pscore
    is_treated = scored.beta_blocker == 1
    expected = []
    weights = {
        "everyone": np.where(is_treated, 1 / p, 1 / (1 - p)),
        "treated": np.where(is_treated, 1, p / (1 - p)),
        "overlap": np.where(is_treated, 1 - p, p),
    }
    for population, weight in weights.items():
        arms = [(weight[arm], scored.aki[arm]) for arm in (is_treated, ~is_treated)]
        effective_sizes = [w.sum() ** 2 / (w**2).sum() for w, _ in arms]
        risks = [np.average(y, weights=w) for w, y in arms]
        influences = [
            w * (y - r) / (w.sum() * r * (1 - r)) for (w, y), r in zip(arms, risks)
        ]
        log_or = math.log(risks[0] / (1 - risks[0]) * (1 - risks[1]) / risks[1])
        se = np.linalg.norm(np.concatenate(influences))
        expected.append(
            (population, *effective_sizes, *risks, *brute_force.wald(log_or, se))
        )
    assert_close(run(jobs.weighted_odds_ratios), expected)


def test_stepwise_selection_and_adjusted_odds_ratio(run, sample, selection):
    assert_rows(run(jobs.stepwise_selection), selection)
    selected = brute_force.list_selected_by_entry(selection)
    expected = (
        len(sample),
        ",".join(selected),
        *brute_force.adjusted_odds_ratio(sample, selected),
    )
    assert_close(run(jobs.stepwise_adjusted_odds_ratio), [expected])


def test_final_outcome_model_includes_all_terms(run, sample, selection):
    terms = ["beta_blocker", *brute_force.list_selected_by_entry(selection)]
    coefs, std_errors, p = brute_force.fit_logit(sample, "aki", terms)
    log_likelihood = np.log(np.where(sample.aki == 1, p, 1 - p)).sum()
    expected = [
        (
            term,
            order,
            coef,
            se,
            *brute_force.wald(coef, se),
            len(sample),
            log_likelihood,
        )
        for order, (term, coef, se) in enumerate(
            zip(["const", *terms], coefs, std_errors), start=1
        )
    ]
    assert_close(run(jobs.final_outcome_model), expected)


def test_hazard_model(run, scored, kept, small_data):
    event_times = run_sql(load_statement("outcome"), small_data).select(
        ["stay_id", "hours_to_event"]
    )
    survival_df = scored.merge(event_times.to_pandas())
    expected = brute_force.fit_cox(
        survival_df, "hours_to_event", "aki", ["beta_blocker", *kept]
    )
    assert_close(run(jobs.aki_hazard_model), expected)


def test_hazard_model_stratified_by_race(run, scored, kept, small_data):
    table = run_sql(load_statement("analysis_table"), small_data)
    survival_df = scored.merge(
        table.select(["stay_id", "hours_to_event", "race"]).to_pandas()
    )
    expected = brute_force.fit_cox(
        survival_df, "hours_to_event", "aki", ["beta_blocker", *kept], ["race"]
    )
    assert_close(run(jobs.stratified_hazard_model), expected)


def test_outcome_model_stratified_by_matched_pair(run, sample):
    terms = [
        row.term
        for row in run(jobs.final_outcome_model).sort("term_order").collect()[1:]
    ]
    pairs = sample.assign(pair=np.minimum(sample.stay_id, sample.partner_id), now=0)
    discordant = pairs[pairs.groupby("pair").aki.transform("sum") == 1]
    expected = brute_force.fit_cox(discordant, "now", "aki", terms, ["pair"])
    assert_close(run(jobs.paired_outcome_model), expected)


def test_treatment_history_weights_and_marginal_structural_model(
    run, scored, kept, small_data
):
    lagged_sql = """-- uses: cohort, stay_day_panel
        SELECT stay_id, followup_day, on_beta_blocker, aki,
               ln(lag(creatinine, 1, baseline_creat) OVER days / baseline_creat) AS rise
        FROM stay_day_panel JOIN cohort USING (stay_id)
        WINDOW days AS (PARTITION BY stay_id ORDER BY followup_day)"""
    panel = (
        run_sql(prepend_dependencies(lagged_sql), small_data)
        .to_pandas()
        .merge(scored[["stay_id", *kept]])
    )
    column_args = "stay_id", "followup_day", "on_beta_blocker", [*kept, "rise"]
    panel = brute_force.compute_history_weights(panel, *column_args)
    assert_close(run(jobs.treatment_history_weights), panel)

    truncated = panel.weight.clip(*panel.weight.quantile([0.01, 0.99]))
    column_args = (
        "stay_id",
        "on_beta_blocker",
        "aki",
        ["followup_day", "previous_treatment"],
    )
    expected = [
        (
            name,
            *brute_force.mantel_haenszel_odds_ratio(
                panel.assign(weight=weight), *column_args
            ),
        )
        for name, weight in {
            "none": 1.0,
            "stabilised": panel.weight,
            "truncated": truncated,
        }.items()
    ]
    assert_close(run(jobs.marginal_structural_model), expected)


def test_high_dimensional_adjustment(spark, run, output, scored, kept, small_data):
    features_sql = """-- uses: cohort
        SELECT stay_id, 'dx:' || icd_code[:3] AS feature FROM cohort JOIN icd_codes USING (hadm_id)
        WHERE code_kind = 'diagnosis' AND icd_code IS NOT NULL
        UNION SELECT stay_id, 'rx:' || lower(trim(drug, ' '))
        FROM cohort JOIN prescriptions USING (hadm_id)
        WHERE starttime BETWEEN icu_intime AND icu_intime + INTERVAL 1 DAY AND trim(drug, ' ') != ''
          AND NOT regexp_matches(lower(drug), 'labetalol|metoprolol|esmolol')"""
    flags, biases = {}, {}
    for name, group in (
        run_sql(prepend_dependencies(features_sql), small_data)
        .to_pandas()
        .groupby("feature")
    ):
        has_feature = flags[name] = scored.stay_id.isin(group.stay_id)
        arms = has_feature.groupby(scored.beta_blocker)
        risks = scored.aki.groupby(has_feature).mean()
        if arms.sum().min() >= 10 and (risks > 0).sum() == 2:
            control_factor, treated_factor = (
                arms.mean() * (risks[True] / risks[False] - 1) + 1
            )
            biases[name] = abs(math.log(treated_factor / control_factor))
    ranked = sorted(biases, key=lambda name: (-round(biases[name], 12), name))
    stays = pd.concat([scored, pd.DataFrame(flags)], axis=1).assign(one=1)
    independent = list(kept)
    for name in ranked[:100]:
        design_matrix = stays[["one", *independent, name]].to_numpy(float)
        independent += [name] * int(
            np.linalg.matrix_rank(design_matrix) == design_matrix.shape[1]
        )
    counts = cells(brute_force.matched(stays, independent))
    expected = (
        len(ranked),
        len(ranked[:100]),
        sum(counts),
        *counts,
        *unadjusted_odds_ratio(*counts),
    )
    assert_close(run(jobs.high_dimensional_adjustment), [expected])
    stored_df = (
        TableStore(spark, output)
        .read("proxy_candidates")
        .select("rank", "feature", "bias")
    )
    assert_close(
        stored_df, [(rank, name, biases[name]) for rank, name in enumerate(ranked, 1)]
    )


def build_subgroup_masks(sample) -> dict[str, dict[str, pd.Series]]:
    """Return labelled boolean masks for each subgroup split, with the upper group first."""
    comorbidities = sample[["heart_failure", "ami", "ckd", "diabetes"]]
    high_sapsii, high_cci = (
        sample[name] >= sample[name].median() for name in ("sapsii", "cci")
    )
    return {
        "age": {"Age >=65": sample.age >= 65, "Age <65": sample.age < 65},
        "sex": {"Male": sample.gender_male == 1, "Female": sample.gender_male == 0},
        "sapsii": {"SAPSII >= median": high_sapsii, "SAPSII < median": ~high_sapsii},
        "cci": {"CCI >= median": high_cci, "CCI < median": ~high_cci},
        "comorbidity": {
            "Any comorbidity": (comorbidities == 1).any(axis=1),
            "No comorbidities": (comorbidities == 0).all(axis=1),
        },
    }


def expected_subgroup_rows(sample):
    subgroups = (
        item
        for split in build_subgroup_masks(sample).values()
        for item in split.items()
    )
    return [
        (label, sum(mask), *unadjusted_odds_ratio(*cells(sample[mask])))
        for label, mask in subgroups
    ]


def test_subgroup_odds_ratios_and_interactions(run, sample):
    interactions = []
    for split, subgroups in build_subgroup_masks(sample).items():
        is_upper, _ = subgroups.values()
        design_df = sample.assign(
            upper=is_upper, product=is_upper * sample.beta_blocker
        )
        coef, se, _ = brute_force.fit_logit(
            design_df, "aki", ["beta_blocker", "upper", "product"]
        )
        interactions.append(
            (split, *subgroups, len(sample), *brute_force.wald(coef[3], se[3]))
        )
    assert_close(run(jobs.subgroup_odds_ratios), expected_subgroup_rows(sample))
    assert_close(run(jobs.subgroup_interactions), interactions)


def expected_drug_type_rows(sample, source: str):
    names = ["Labetalol", "Metoprolol", "Esmolol", "More than two types"]
    drugs = (
        run_sql(load_statement("exposure"), source)
        .to_pandas()
        .set_index("stay_id")
        .iloc[:, 1:]
    )
    treated_ids = sample.stay_id[sample.beta_blocker == 1]
    flags = drugs.loc[treated_ids].to_numpy()
    drug_types = np.array(names)[
        np.where(flags.sum(axis=1) == 1, flags.argmax(axis=1), 3)
    ]
    return [
        (
            stay_id,
            drug_type,
            sum(drug_types == drug_type),
            *(drug_type == name for name in names),
        )
        for stay_id, drug_type in zip(treated_ids, drug_types)
    ]


def test_drug_types(run, sample, small_data):
    treated, controls = (sample[sample.beta_blocker == arm] for arm in (1, 0))
    labels = expected_drug_type_rows(sample, small_data)
    drug_types = np.array([row[1] for row in labels])
    assert_close(run(jobs.drug_type_labels), labels)
    tables = {
        name: cells(pd.concat([treated[drug_types == name], controls]))
        for name in set(drug_types)
    }
    assert_close(
        run(jobs.drug_type_odds_ratios),
        [(n, *t, *unadjusted_odds_ratio(*t)) for n, t in tables.items()],
    )


def test_cotreatment_effects(run, scored, kept):
    expected = []
    for name in (cotreatment.column for cotreatment in COTREATMENTS):
        matched = brute_force.matched(
            scored, [other for other in kept if other != name], name
        )
        estimates = unadjusted_odds_ratio(*cells(matched, name))
        expected.append((name, int(scored[name].sum()), len(matched) // 2, *estimates))
    assert_close(run(jobs.cotreatment_effects), expected)


def test_imputation_fills_only_retained_covariates(frame, kept, imputed):
    pd.testing.assert_frame_equal(imputed.where(frame.notna()), frame, rtol=1e-12)
    assert imputed[kept].notna().all(axis=None)
    assert imputed.drop(columns=kept).isna().equals(frame.drop(columns=kept).isna())
    ranges = (stays.agg(["min", "max"]) for stays in (imputed, frame))
    pd.testing.assert_frame_equal(*ranges, rtol=1e-12)


def test_forest_imputation_outperforms_mean_on_holdout(run, frame, kept):
    errors = run(jobs.imputation_holdout_error).toArrow()
    expected = []
    for name in (name for name in kept if frame[name].hasnans):
        is_holdout = (frame.stay_id + COVARIATES.index(name) + 1) % 20 == 0
        residuals = frame[name][is_holdout].dropna() - frame[name][~is_holdout].mean()
        expected.append((name, len(residuals), math.sqrt((residuals**2).mean())))
    assert_rows(errors.drop_columns("rmse_forest"), expected)
    assert (
        np.mean(errors["rmse_forest"].to_numpy() / errors["rmse_mean"].to_numpy())
        < 0.85
    )


def test_imputed_matching_and_balance(run, imputed, kept):
    sample = brute_force.matched(imputed, kept)
    scores = brute_force.fit_logit(imputed, "beta_blocker", kept)[2]
    partner_ids = dict(zip(sample.stay_id, sample.partner_id))
    columns = (imputed.stay_id, imputed.beta_blocker, imputed.aki, scores)
    assert_close(
        run(jobs.imputed_matching), zip(*columns, map(partner_ids.get, imputed.stay_id))
    )
    assert_close(run(jobs.imputed_balance), expected_balance_rows(imputed, sample))


def test_adjusted_odds_ratios_on_messy_data(spark, messy_data, tmp_path):
    covariates = ["weight", "heart_rate", "sofa", "gender_male"]
    lenient_spec = AnalysisSpec(
        continuous=tuple(covariates), binary=(), p_enter=0.5, p_remove=0.6
    )
    spec = StudySpec(analysis=lenient_spec)
    frame = (
        run_sql(load_statement("analysis_frame"), messy_data)
        .sort_by("stay_id")
        .to_pandas()
    )
    imputed = jobs.forest_imputation(spark, messy_data, str(tmp_path), spec).toPandas()
    for job, stays in [
        (jobs.stepwise_adjusted_odds_ratio, frame.dropna(subset=covariates)),
        (jobs.statistical_analysis, imputed),
    ]:
        sample = brute_force.matched(stays, covariates)
        selection = brute_force.select_stepwise(
            sample, "aki", ["beta_blocker"], covariates, 0.5, 0.6
        )
        selected = brute_force.list_selected_by_entry(selection)
        expected = [
            (
                len(sample),
                ",".join(selected),
                *brute_force.adjusted_odds_ratio(sample, selected),
            )
        ]
        result_df = job(spark, messy_data, str(tmp_path), spec)
        assert_close(result_df.where("covariates != ''").drop("model"), expected)
