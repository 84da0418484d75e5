"""The stored stage tables of a study.

    cohort_raw -> cohort -> exposure, outcome, covariates -> analysis_table

Accessing a table builds any missing dependencies. Each table has a version stamp derived from its
definitions and source files, so an interrupted run resumes at the first unfinished stage, while a
change to the definitions or sources triggers a full rebuild. Deliveries recorded in the store are
treated as part of the sources.
"""

import hashlib
import logging
import uuid
from collections.abc import Callable
from functools import cached_property, partial
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from cohortspark import __version__
from cohortspark.operators.features import attach
from cohortspark.plans.cohort import one_pass, selection
from cohortspark.plans.cohort.covariates import baseline_treatments, covariates
from cohortspark.plans.cohort.doses import exposure
from cohortspark.plans.cohort.kidneys import outcome
from cohortspark.plans.cohort.labs import RDW
from cohortspark.plans.cohort.study import Study
from cohortspark.plans.spec import DEFAULT, OUTCOME, StudySpec
from cohortspark.session import run_together
from cohortspark.sources.catalog import CatalogStore, compute_bucket_count
from cohortspark.sources.deliveries import Delivery, DeliveryLog, Part
from cohortspark.sources.schemas import HOSPITAL_SCHEMAS, get_study_columns
from cohortspark.sources.scratch import Scratch
from cohortspark.sources.store import TableStore
from cohortspark.sources.tables import Source

log = logging.getLogger(__name__)

STAGES = ("cohort_raw", "cohort", "exposure", "outcome", "covariates", "analysis_table")


class StudyTables:
    """The stage tables of one study in one store. Each stage property reads from the store."""

    def __init__(self, study: Study, store: TableStore):
        self._as_released = study
        self.store = store
        self.spark = store.spark

    @classmethod
    def open(
        cls,
        spark: SparkSession,
        source: Source,
        output: str | None,
        spec: StudySpec = DEFAULT,
    ) -> Self:
        """Open the tables in the ``output`` directory, or in a new scratch directory if None."""
        return cls(Study.open(spark, source, spec), TableStore(spark, output))

    @classmethod
    def in_catalog(
        cls,
        study: Study,
        output: str | None,
        database: str,
        num_buckets: int | None = None,
    ) -> Self:
        """Open the stages as tables in a catalog database, bucketed by ``stay_id``.

        By default, the bucket count is derived from the number of stays.
        """
        num_buckets = (
            compute_bucket_count(study.stays().count())
            if num_buckets is None
            else num_buckets
        )
        return cls(
            study,
            CatalogStore(study.spark, output, database, STAGES, "stay_id", num_buckets),
        )

    @cached_property
    def _release(self) -> str:
        """The source version. Random for scratch runs, which have no earlier state to compare."""
        if self.store.is_scratch:
            return uuid.uuid4().hex
        return self._as_released.sources.version(HOSPITAL_SCHEMAS)

    @cached_property
    def deliveries(self) -> DeliveryLog:
        """The log of changes received since the sources were released."""
        return DeliveryLog(self.store, self._as_released.sources, self._release)

    @cached_property
    def study(self) -> Study:
        """The study with all deliveries applied to its sources."""
        return Study(self.deliveries.corrected_sources(), self._as_released.spec)

    @property
    def stamp(self) -> str:
        """A fingerprint of the code version, definitions, sources and deliveries."""
        return self._stamp_with(self.deliveries.parts)

    def stamp_without(self, delivery: Delivery) -> str:
        """Return the version stamp with the given delivery excluded."""
        return self._stamp_with(self.deliveries.parts - delivery.parts)

    def _stamp_with(self, parts: set[Part]) -> str:
        inputs = (
            f"{__version__} {self._as_released.spec!r} {self._release} {sorted(parts)}"
        )
        return hashlib.sha256(inputs.encode()).hexdigest()

    def receive(self, delivery: Delivery) -> None:
        """Add a delivery to the sources. Stored tables are stale until they are refreshed."""
        self.deliveries.receive(delivery)
        for cached_attr in ("study", *STAGES):
            vars(self).pop(cached_attr, None)

    def stage(self, name: str) -> DataFrame:
        """Return one of the ``STAGES`` by name."""
        if name not in STAGES:
            raise ValueError(f"{name} is not one of the stages {', '.join(STAGES)}.")
        return getattr(self, name)

    def stored(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        """Read or build a table that depends only on this study's sources and definitions."""
        return self.store.ensure(name, self.stamp, build)

    @cached_property
    def cohort_raw(self) -> DataFrame:
        """All eligible stays with their exclusion flags."""
        return self.stored("cohort_raw", lambda: selection.build_raw_cohort(self.study))

    @cached_property
    def cohort(self) -> DataFrame:
        """The stays that pass every exclusion rule."""
        return self.stored(
            "cohort", lambda: selection.select_final_cohort(self.cohort_raw)
        )

    @cached_property
    def exposure(self) -> DataFrame:
        """Each cohort stay's treatment."""
        return self.stored("exposure", lambda: exposure(self.study, self.cohort))

    @cached_property
    def outcome(self) -> DataFrame:
        """Each cohort stay's outcome."""
        return self.stored("outcome", lambda: outcome(self.study, self.cohort))

    @cached_property
    def covariates(self) -> DataFrame:
        """Each cohort stay's baseline covariates."""
        return self.stored("covariates", lambda: covariates(self.study, self.cohort))

    @cached_property
    def analysis_table(self) -> DataFrame:
        """Cohort, exposure, outcome and covariates joined on ``stay_id``."""
        return self.stored("analysis_table", self.joined_stages)

    def analysis_table_alone(self) -> DataFrame:
        """Read the analysis table, or build it in one pass without storing other stages."""
        return self.stored(
            "analysis_table", lambda: one_pass.analysis_table(self.study)
        )

    def analysis_table_with_baseline(self) -> DataFrame:
        """Return the analysis table with ``baseline_creat``, in one pass if no cohort is stored."""
        if self.store.stamp("cohort") == self.stamp:
            baselines = self.cohort.select("stay_id", "baseline_creat")
            return self.analysis_table.join(baselines, "stay_id")
        name = "analysis_table_with_baseline"
        return self.stored(
            name, lambda: one_pass.analysis_table(self.study, "baseline_creat")
        )

    def check_sources(self) -> None:
        """Validate the sources to fail fast before anything is written."""
        self.study.sources.check(get_study_columns(HOSPITAL_SCHEMAS))

    def build(self) -> DataFrame:
        """Store all stages and selection reports, validate row counts, and return the totals."""
        self.check_sources()
        self._store_from_shared_scans()
        raw_cohort, cohort = self.cohort_raw, self.cohort
        *_, exclusion_counts, funnel_steps, cohort_size = run_together(
            self.spark,
            [
                self._variables,
                lambda: self.stored(
                    "exclusion_counts",
                    lambda: selection.count_exclusions_by_rule(raw_cohort),
                ).first(),
                lambda: self.stored(
                    "attrition_funnel",
                    lambda: selection.build_attrition_funnel(raw_cohort),
                ).collect(),
                cohort.count,
            ],
        )
        log.info("Stays hit by each exclusion rule: %s", exclusion_counts.asDict())
        for step, criterion, n_remaining in sorted(funnel_steps):
            log.info("Funnel step %d, %s: %d stays", step, criterion, n_remaining)
        if max(funnel_steps).n_remaining != cohort_size:
            raise RuntimeError(
                f"The funnel ends at {max(funnel_steps).n_remaining} stays, "
                f"but the stored cohort has {cohort_size}."
            )
        if self.analysis_table.count() != cohort_size:
            raise RuntimeError(
                "Repeated source keys have multiplied rows; run source_key_check."
            )
        treatment = self.study.spec.treatment
        return self.analysis_table.selectExpr(
            "count(*) AS n_final",
            f"sum({OUTCOME}) AS n_{OUTCOME}",
            f"sum({treatment}) AS n_{treatment}",
        )

    def joined_stages(self) -> DataFrame:
        """Join the stages into the analysis table. Bucketed stages are joined without a shuffle."""
        self.check_sources()
        self._store_from_shared_scans()
        stays = self.cohort
        for stage in self._variables():
            stays = stays.join(stage, "stay_id")
        return stays.selectExpr(*one_pass.analysis_columns(self.study.spec))

    def _store_from_shared_scans(self) -> None:
        """Store the first five stages from one scan of each large event table.

        If the raw cohort is already stored, the remaining stages are built on demand instead.
        """
        if "cohort_raw" in vars(self) or self.store.stamp("cohort_raw") == self.stamp:
            return
        study = self.study

        def store_stage(
            name: str, build: Callable[..., DataFrame], stays: DataFrame
        ) -> DataFrame:
            return self.stored(name, lambda: build(study, stays, summarised=True))

        with Scratch(self.spark) as scratch:
            raw_cohort = scratch.materialise(
                selection.build_raw_cohort(study, with_later_values=True)
            )
            self.cohort_raw = self.stored(
                "cohort_raw", lambda: raw_cohort.drop(*selection.LATER_VALUES)
            )
            self.stage("cohort")
            # Rows with a duplicate stay_id share aggregates, even with rows that are later excluded.
            if not raw_cohort.groupBy("stay_id").count().filter("count > 1").isEmpty():
                return
            cohort = selection.select_final_cohort(raw_cohort)
            drug_classes = study.spec.treatment_drugs + study.spec.cotreatments
            baselines = cohort.select(
                "stay_id", "hadm_id", "icu_intime", "egfr_baseline", RDW
            )
            treatments = baseline_treatments(study, cohort, drug_classes)
            with_treatments = scratch.materialise(
                attach(baselines, ["stay_id"], treatments)
            )
            self.exposure, self.outcome, self.covariates = run_together(
                self.spark,
                [
                    partial(store_stage, "exposure", exposure, with_treatments),
                    partial(store_stage, "outcome", outcome, cohort),
                    partial(store_stage, "covariates", covariates, with_treatments),
                ],
            )

    def _variables(self) -> list[DataFrame]:
        """Load or build the three stages that depend only on the cohort. Store the cohort first."""
        stage_loaders = [
            lambda: self.exposure,
            lambda: self.outcome,
            lambda: self.covariates,
        ]
        return run_together(self.spark, stage_loaders)
