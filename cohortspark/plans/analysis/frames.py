"""Input datasets for the analysis: the numeric frame, its complete cases and its imputed copy."""

import hashlib
import logging
import uuid
from collections.abc import Callable, Sequence
from dataclasses import replace
from functools import cached_property
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from cohortspark.functions.values import finite, quoted
from cohortspark.operators.imputation import impute_by_forests
from cohortspark.operators.levels import LevelDictionary, check_columns, level_counts
from cohortspark.operators.missing import (
    completeness,
    is_complete,
    get_retained_variables,
    missing_rates,
)
from cohortspark.plans.analysis.matched import MatchedAnalysis, MatchedWithinLevels
from cohortspark.plans.cohort.tables import StudyTables
from cohortspark.plans.spec import DEFAULT, AnalysisSpec, StudySpec
from cohortspark.sources.store import TableStore
from cohortspark.sources.tables import Source

log = logging.getLogger(__name__)

# Limit cardinality: each level adds a column to matching and a candidate fit to stepwise selection.
MAX_MATCHED_LEVELS = 200


class Analysis:
    """Statistical analysis of one table, with intermediate results persisted in a store.

    ``stamp`` is a fingerprint of the table's content. Without it, no earlier results are reused.
    ``treatment`` overrides the cohort's treatment column.
    """

    def __init__(
        self,
        table: DataFrame,
        store: TableStore,
        spec: StudySpec = DEFAULT,
        stamp: str = "",
        treatment: str | None = None,
    ):
        self.table, self.spec = _with_indicators(table, spec.analysis)
        self.store = store
        self.spark = store.spark
        self.key = spec.analysis.key
        self.treatment = treatment or spec.cohort.treatment
        self.outcome = spec.analysis.outcome
        self.treatment_drugs = spec.cohort.treatment_drugs
        self._stamp = f"{stamp or uuid.uuid4().hex} {spec.cohort!r}"

    @classmethod
    def open(
        cls,
        spark: SparkSession,
        source: Source,
        output: str | None,
        spec: StudySpec = DEFAULT,
    ) -> Self:
        """Create an analysis from the table in ``output``, building the table first if needed."""
        return cls.of_stages(StudyTables.open(spark, source, output, spec), spec)

    @classmethod
    def of_stages(cls, tables: StudyTables, spec: StudySpec = DEFAULT) -> Self:
        """Create an analysis from the final stage table."""
        return cls(tables.analysis_table_alone(), tables.store, spec, tables.stamp)

    @classmethod
    def of_export(
        cls,
        table: DataFrame,
        store: TableStore,
        spec: StudySpec = DEFAULT,
        treatment: str | None = None,
    ) -> Self:
        """Create an analysis from an external table, which may encode missing values as NaN."""
        cleaned_cols = {
            name: finite(name)
            for name, dtype in table.dtypes
            if dtype in ("double", "float")
        }
        return cls(table.withColumns(cleaned_cols), store, spec, treatment=treatment)

    def stored(
        self, name: str, build: Callable[[], DataFrame], *inputs: object
    ) -> DataFrame:
        """Load or build a table that depends only on the analysis table, spec and ``inputs``."""
        return self.store.ensure(name, self._stamp_with(self.spec, *inputs), build)

    def _stamp_with(self, *settings: object) -> str:
        return hashlib.sha256(f"{self._stamp} {settings!r}".encode()).hexdigest()

    @cached_property
    def frame(self) -> DataFrame:
        """Treatment, outcome and covariates (cast to double) from the stored analysis table."""
        return self.frame_with(self.spec.covariates)

    def frame_with(self, covariates: Sequence[str], *extra_exprs: str) -> DataFrame:
        """Build the frame with only these covariates plus ``extra_exprs`` on the analysis table."""
        table = self.table
        flag_cols = [self.treatment, self.outcome]
        if "gender" in table.columns and "gender_male" not in table.columns:
            table = table.selectExpr("*", "string(gender) <=> 'M' AS gender_male")
        check_columns(table, [self.key], numeric=[*flag_cols, *covariates])
        return table.selectExpr(
            quoted(self.key),
            *(f"int({name}) AS {name}" for name in map(quoted, flag_cols)),
            *(f"double({name}) AS {name}" for name in map(quoted, covariates)),
            *extra_exprs,
        )

    def missingness(self) -> DataFrame:
        """Return each covariate's missing rate and whether it is low enough to retain."""
        return missing_rates(
            self.frame, self.spec.covariates, self.spec.max_missing_share
        )

    @cached_property
    def kept_by_gaps(self) -> list[str]:
        """The retained covariates in descending order of missing rate."""
        retained = get_retained_variables(self.missingness())
        dropped = [name for name in self.spec.covariates if name not in retained]
        log.info("Covariates dropped for their gaps: %s.", ", ".join(dropped) or "none")
        return retained

    @cached_property
    def kept(self) -> list[str]:
        """The retained covariates in spec order."""
        return [name for name in self.spec.covariates if name in self.kept_by_gaps]

    def complete_in(self, covariates: Sequence[str]) -> DataFrame:
        """Return stays with no missing values in treatment, outcome or the given covariates."""
        return self.frame.filter(
            is_complete([self.treatment, self.outcome, *covariates])
        )

    def report_completeness(self, covariates: Sequence[str]) -> None:
        """Log the number of stays ``complete_in`` retains and the percentage it drops."""
        counts_df = completeness(
            self.frame, [self.treatment, self.outcome, *covariates]
        )
        n_stays, n_complete, dropped_fraction = counts_df.first()
        dropped_pct = 100 * (dropped_fraction or 0)
        log.info(
            "Complete cases: %d of %d stays, %.1f%% dropped.",
            n_complete,
            n_stays,
            dropped_pct,
        )

    @cached_property
    def imputed_frame(self) -> DataFrame:
        """The frame with each retained covariate's missing values imputed from the others.

        This is the most expensive step, so it is reused when only downstream settings change.
        """
        return self.store.ensure(
            "imputed_frame",
            self._stamp_with(
                self.spec.covariates, self.spec.max_missing_share, self.spec.forest
            ),
            lambda: impute_by_forests(
                self.frame, self.key, self.kept, self.spec.forest
            ),
        )

    def match(
        self, prefix: str, df: DataFrame, confounders: Sequence[str], *inputs: object
    ) -> MatchedAnalysis:
        """Create a matched analysis that persists its tables via ``stored`` under ``prefix``."""

        def load_or_build(table_name: str, build: Callable[[], DataFrame]) -> DataFrame:
            return self.stored(f"{prefix}_{table_name}", build, *confounders, *inputs)

        args = df, self.treatment, confounders, self.spec, load_or_build
        if self.spec.match_within:
            return MatchedWithinLevels(*args, self.levels)
        return MatchedAnalysis(*args)

    @property
    def levels(self) -> DataFrame:
        """The key and exact-match columns for each stay."""
        required_cols = [self.key, self.treatment, self.outcome]
        check_columns(self.table, required_cols, categorical=self.spec.match_within)
        return self.table.select(quoted(self.key), *self.spec.match_within)

    @cached_property
    def on_complete_cases(self) -> MatchedAnalysis:
        """The deterministic matched analysis of stays with every retained covariate present."""
        return self.match("complete", self.complete_in(self.kept), self.kept_by_gaps)

    @cached_property
    def on_imputed(self) -> MatchedAnalysis:
        """The matched analysis of all stays after imputation (the study's primary analysis)."""
        return self.match("imputed", self.imputed_frame, self.kept_by_gaps)


def _with_indicators(
    table: DataFrame, spec: AnalysisSpec
) -> tuple[DataFrame, AnalysisSpec]:
    """Encode categorical columns as binary indicators and return the updated table and spec."""
    if not spec.categorical:
        return table, spec
    check_columns(table, [spec.key, spec.outcome], categorical=spec.categorical)
    counts = level_counts(table, spec.categorical)
    indicators = LevelDictionary.learn(
        counts, spec.categorical, MAX_MATCHED_LEVELS
    ).indicators()
    return table.withColumns(indicators), replace(
        spec, binary=(*spec.binary, *indicators), categorical=()
    )
