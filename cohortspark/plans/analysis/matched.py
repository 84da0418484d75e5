"""Effect estimation on complete data: scoring, matching, variable selection and regression."""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortspark.functions.stats import ESTIMATE_COLUMNS
from cohortspark.operators.balance import balance_table
from cohortspark.operators.factor_model import FactorFit, fit_factors
from cohortspark.operators.levels import level_of
from cohortspark.operators.logistic import Fit, fit_model
from cohortspark.operators.matching import Matching
from cohortspark.operators.odds import odds_ratios
from cohortspark.operators.stepwise import (
    Selection,
    select_stepwise,
    get_selected_variables,
)
from cohortspark.plans.spec import AnalysisSpec
from cohortspark.session import create_small_dataframe
from cohortspark.sources.scratch import materialise

log = logging.getLogger(__name__)

_ADJUSTED_EFFECT_SCHEMA = "n bigint, covariates string, odds_ratio double, ci_low double, ci_high double, p_value double"


@dataclass(frozen=True)
class MatchedAnalysis:
    """A propensity-score-matched analysis of the stays in ``frame``.

    ``confounders`` must be non-null in ``frame``, and their order breaks ties in stepwise
    selection. ``stored`` persists intermediate tables by name so each is computed only once.
    """

    frame: DataFrame
    treatment: str
    confounders: Sequence[str]
    spec: AnalysisSpec
    stored: Callable[[str, Callable[[], DataFrame]], DataFrame]

    @property
    def key(self) -> str:
        """The name of the column that identifies a stay."""
        return self.spec.key

    @property
    def outcome(self) -> str:
        """The name of the outcome column."""
        return self.spec.outcome

    @cached_property
    def propensity_model(self) -> Fit:
        """The logistic regression of treatment on the confounders, with terms in spec order."""
        return fit_model(self.frame, self.key, self.treatment, self._predictors)

    @property
    def _predictors(self) -> list[str]:
        ordered_names = dict.fromkeys([*self.spec.covariates, *self.confounders])
        return [name for name in ordered_names if name in self.confounders]

    def propensity_terms(self) -> DataFrame:
        """Return one row per term of the propensity model."""
        return self.propensity_model.table(self.frame.sparkSession)

    @cached_property
    def scores(self) -> DataFrame:
        """The treatment, outcome and propensity score (``pscore``) for each stay."""
        return self.stored("scores", self._scored)

    def _scored(self) -> DataFrame:
        pscore = self.propensity_model.probability().alias("pscore")
        return self.frame.select(self.key, self.treatment, self.outcome, pscore)

    @cached_property
    def matching(self) -> Matching:
        """The candidate matches between treated stays and their nearest controls."""
        strata_cols = self.spec.match_within
        return Matching(
            self.scores, self.key, self.treatment, by=strata_cols, carry=[self.outcome]
        )

    @cached_property
    def matches(self) -> DataFrame:
        """The propensity scores of the matched stays, with ``partner_id``."""
        return self.stored("matches", lambda: self.matching.matched(self.spec.caliper))

    @cached_property
    def sample(self) -> DataFrame:
        """The matched stays with all their covariates."""

        def build_sample() -> DataFrame:
            return self.frame.join(
                self.matches.drop(self.treatment, self.outcome), self.key
            )

        return self.stored("matched_sample", build_sample)

    def sample_of(self, covariates: Sequence[str]) -> DataFrame:
        """Return matched stays' treatment, outcome and any requested covariates in the spec."""
        available_cols = [name for name in covariates if name in self.spec.covariates]
        matched_df = self.frame.join(self.matches, self.key, "semi")
        return materialise(
            matched_df.select(self.treatment, self.outcome, *available_cols)
        )

    @cached_property
    def _stepwise(self) -> Selection:
        column_args = self.key, self.outcome, [self.treatment], self.confounders
        return select_stepwise(
            self.sample, *column_args, self.spec.p_enter, self.spec.p_remove
        )

    @cached_property
    def _selection_tables(self) -> tuple[DataFrame, DataFrame]:
        """The selection history and final model, stored together as both need a full selection."""
        spark = self.frame.sparkSession
        return (
            self.stored("selection", lambda: self._stepwise.course),
            self.stored("final_model", lambda: self._stepwise.fit.report(spark)),
        )

    @property
    def selection(self) -> DataFrame:
        """The history of stepwise confounder selection on the matched sample."""
        return self._selection_tables[0]

    @property
    def final_model(self) -> DataFrame:
        """All terms of the final model from stepwise selection."""
        return self._selection_tables[1]

    @cached_property
    def selected(self) -> list[str]:
        """The confounders in the adjusted model, in order of entry."""
        return get_selected_variables(self.selection)

    def report_matching(self) -> DataFrame:
        """Log and return counts of matched pairs and of available treated stays and controls."""
        matched_df = self.matches.selectExpr(f"{self.treatment} AS matched_arm")
        available_df = self.scores.selectExpr(f"{self.treatment} AS arm")
        counts_df = available_df.unionByName(
            matched_df, allowMissingColumns=True
        ).selectExpr(
            "count_if(matched_arm = 1)", "count_if(arm = 1)", "count_if(arm = 0)"
        )
        row = counts_df.first()
        log.info("Matched %d pairs among %d treated stays and %d controls.", *row)
        schema = "n_pairs bigint, n_treated bigint, n_control bigint"
        return create_small_dataframe(self.frame.sparkSession, [row], schema)

    def balance(self, stays_df: DataFrame) -> DataFrame:
        """Compute balance in ``stays_df`` for all candidate covariates, used in matching or not."""
        covariate_groups = self.spec.continuous, self.spec.binary
        return balance_table(
            stays_df, self.treatment, *covariate_groups, self.spec.max_imbalance
        )

    def overlap(self, n_bins: int = 20) -> DataFrame:
        """Count total and matched stays per arm in equal-width propensity score bins."""
        bins_df = create_small_dataframe(
            self.frame.sparkSession, zip(range(n_bins)), "score_bin int"
        )
        bin_expr = f"int(least(floor(pscore * {n_bins}), {n_bins - 1})) AS score_bin"
        scored_df = self.scores.selectExpr(bin_expr, f"{self.treatment} AS arm")
        matched_df = self.matches.selectExpr(
            bin_expr, f"{self.treatment} AS matched_arm"
        )
        combined_df = scored_df.unionByName(matched_df, True).unionByName(bins_df, True)
        return combined_df.groupBy("score_bin").agg(
            F.expr("count_if(arm = 1) AS n_treated"),
            F.expr("count_if(arm = 0) AS n_control"),
            F.expr("count_if(matched_arm = 1) AS n_treated_matched"),
            F.expr("count_if(matched_arm = 0) AS n_control_matched"),
        )

    def crude_effect(self) -> DataFrame:
        """Estimate the crude odds ratio in the matched sample, ignoring the pairing."""
        return odds_ratios(self.matches, self.treatment, self.outcome)

    def adjusted_effect(self, covariates: Sequence[str]) -> DataFrame:
        """Estimate the odds ratio in the matched sample, adjusted for the given covariates."""
        fit = fit_model(
            self.sample, self.key, self.outcome, [self.treatment, *covariates]
        )
        row = (fit.n, ",".join(covariates), *fit.estimate(self.treatment).effect)
        return create_small_dataframe(
            self.frame.sparkSession, [row], _ADJUSTED_EFFECT_SCHEMA
        )

    def selected_effect(self) -> DataFrame:
        """Return the final model's odds ratio, adjusted for the selected confounders."""
        treatment_term_df = self.final_model.filter(F.col("term") == self.treatment)
        covariates_col = F.lit(",".join(self.selected)).alias("covariates")
        return treatment_term_df.select("n", covariates_col, *ESTIMATE_COLUMNS)

    def effects(self) -> DataFrame:
        """Return one effect per ``model``: crude before and after matching, and adjusted."""
        before_matching_df = odds_ratios(self.frame, self.treatment, self.outcome)
        effects_by_model = {
            "crude_before": before_matching_df.withColumn("covariates", F.lit("")),
            "crude_after": self.crude_effect().withColumn("covariates", F.lit("")),
            "adjusted_after": self.selected_effect(),
        }
        effect_dfs = [
            effect_df.selectExpr(
                f"'{name}' AS model", "n", "covariates", *ESTIMATE_COLUMNS
            )
            for name, effect_df in effects_by_model.items()
        ]
        return reduce(DataFrame.union, effect_dfs)


@dataclass(frozen=True)
class MatchedWithinLevels(MatchedAnalysis):
    """A matched analysis with exact matching on the ``match_within`` columns.

    ``levels`` holds these columns for each key. Scores and matches include them as level labels.
    If a level occurs in only one arm, its stays score 0 or 1 and remain unmatched.
    """

    levels: DataFrame

    @cached_property
    def _placed(self) -> DataFrame:
        return materialise(self.frame.join(self.levels, self.key))

    @cached_property
    def propensity_model(self) -> FactorFit:
        """The regression of treatment on the confounders, with an intercept for each level."""
        factors = self.spec.match_within
        return fit_factors(
            self._placed, self.key, self.treatment, self._predictors, factors
        )

    def propensity_terms(self) -> DataFrame:
        """Return one row per term and level of the propensity model."""
        return self.propensity_model.report.drop("role", "n")

    def _scored(self) -> DataFrame:
        level_cols = (
            level_of(column).alias(column) for column in self.spec.match_within
        )
        scored_df = self.propensity_model.scored(self._placed)
        return scored_df.select(
            self.key, *level_cols, self.treatment, self.outcome, "pscore"
        )
