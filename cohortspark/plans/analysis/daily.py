"""The effect of the last 24 hours' treatment on each day's outcome, under time-varying treatment.

Declining kidney function affects prescribing and may itself be caused by earlier doses. Days are
therefore weighted for the baseline covariates and for the creatinine known before that day's doses
began. Discharge is assumed to be non-informative censoring.
"""

from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortspark.functions.values import quoted
from cohortspark.operators.histories import (
    PREVIOUS_TREATMENT,
    pooled_odds_ratio,
    add_stabilised_weights,
)
from cohortspark.operators.missing import is_complete
from cohortspark.operators.quantiles import select_quantiles
from cohortspark.plans.analysis.frames import Analysis
from cohortspark.plans.cohort.panel import build_daily_panel
from cohortspark.plans.cohort.tables import StudyTables
from cohortspark.plans.spec import OUTCOME, StudySpec
from cohortspark.session import run_together
from cohortspark.sources.scratch import materialise

# Truncated weights are clipped to these quantiles.
_TRUNCATION_QUANTILES = {"lowest": 0.01, "highest": 0.99}

_DAY_KEY = ("stay_id", "followup_day")

# Join keys and timestamps needed to derive a stay's follow-up days and their events.
_TIMELINE_COLUMNS = (
    "subject_id",
    "hadm_id",
    "icu_intime",
    "icu_outtime",
    "first_aki_time",
)


def build_weighted_days(tables: StudyTables, spec: StudySpec) -> DataFrame:
    """Return the stored at-risk days for complete cases, with treatment, outcome and weight."""
    analysis = Analysis(
        tables.analysis_table_with_baseline(), tables.store, spec, tables.stamp
    )
    treatment = _daily_treatment_column(spec)

    def build() -> DataFrame:
        complete_df = analysis.frame_with(
            analysis.kept, "baseline_creat", *_TIMELINE_COLUMNS
        ).filter(is_complete([analysis.treatment, analysis.outcome, *analysis.kept]))
        stays_df = complete_df.select(
            "stay_id", "baseline_creat", *map(quoted, analysis.kept)
        )
        cohort_df = materialise(complete_df.select("stay_id", *_TIMELINE_COLUMNS))
        prev_creatinine = F.lag("creatinine").over(
            Window.partitionBy("stay_id").orderBy("followup_day")
        )
        panel_df = build_daily_panel(tables.study, cohort_df)
        days_df = panel_df.select(
            *_DAY_KEY, treatment, OUTCOME, prev_creatinine.alias("earlier_creatinine")
        )
        log_ratio = F.zeroifnull(
            F.ln(F.col("earlier_creatinine") / F.col("baseline_creat"))
        )
        days_df = days_df.join(stays_df, "stay_id").withColumn(
            "creatinine_rise", log_ratio
        )
        weighted_df = add_stabilised_weights(
            days_df, *_DAY_KEY, treatment, [*analysis.kept, "creatinine_rise"]
        )
        return weighted_df.select(
            *_DAY_KEY, treatment, PREVIOUS_TREATMENT, OUTCOME, "pscore", "weight"
        )

    return analysis.stored("treatment_history_weights", build)


def estimate_daily_effects(days_df: DataFrame, spec: StudySpec) -> DataFrame:
    """Estimate the odds ratio, stratified by follow-up day and previous treatment.

    Takes the output of ``build_weighted_days`` and returns one row per ``weighting``: none,
    stabilised and truncated. Truncation accepts a little residual confounding to reduce the
    variance caused by a few extreme weights.
    """
    bounds = select_quantiles(days_df, "weight", _TRUNCATION_QUANTILES).first() or (
        None,
        None,
    )
    lower_bound, upper_bound = map(F.lit, bounds)
    weightings = {
        "none": F.lit(1.0),
        "stabilised": F.col("weight"),
        "truncated": F.least(F.greatest("weight", lower_bound), upper_bound),
    }

    def estimate_effect(name: str, weight: Column) -> DataFrame:
        columns = (
            "stay_id",
            _daily_treatment_column(spec),
            OUTCOME,
            ["followup_day", PREVIOUS_TREATMENT],
        )
        return pooled_odds_ratio(days_df, *columns, weight).select(
            F.lit(name).alias("weighting"), "*"
        )

    effect_dfs = run_together(
        days_df.sparkSession,
        [partial(estimate_effect, *item) for item in weightings.items()],
    )
    column_renames = {"n_units": "n_stays", "n_periods": "n_days"}
    return reduce(DataFrame.union, effect_dfs).withColumnsRenamed(column_renames)


def _daily_treatment_column(spec: StudySpec) -> str:
    return f"on_{spec.cohort.treatment}"
