"""Incremental updates of study variables from event streams.

Micro-batches use the same definitions as the batch study. The results are per-stay minima and
maxima, so each batch only appends its partial aggregates. These are merged on read, giving the
same table regardless of event order, batch boundaries or duplicates.
"""

import json
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cohortspark.operators.features import fill_nulls_with_zero
from cohortspark.operators.measures import merged
from cohortspark.plans.cohort import selection
from cohortspark.plans.cohort.doses import baseline_doses
from cohortspark.plans.cohort.kidneys import (
    OUTCOME_COLUMNS,
    aggregate_aki_stages,
    with_outcome,
)
from cohortspark.plans.cohort.labs import first_creatinine
from cohortspark.plans.cohort.study import Study
from cohortspark.plans.spec import OUTCOME
from cohortspark.session import create_small_dataframe
from cohortspark.sources.scratch import Scratch
from cohortspark.sources.store import TableStore
from cohortspark.streaming.feeds import for_each_batch, create_empty_batch

CREATININE = "live_baseline_creatinine"
EXPOSURE_TABLE = "live_exposure"
OUTCOME_TABLE = "live_outcome"
FLAGS_TABLE = "live_exclusion_flags"
FUNNEL_TABLE = "live_attrition_funnel"

_FUNNEL_SCHEMA = "step int, criterion string, n_remaining bigint"


@dataclass(frozen=True)
class LiveStudy:
    """Streaming jobs for one study. Static tables come from the study's sources.

    Each batch is joined only to stays that overlap its dates, and writes only the affected stays.
    ``every`` is the trigger interval; without it a job processes the available data and terminates.
    """

    study: Study
    store: TableStore
    every: str | None = None

    def read(self, name: str) -> DataFrame:
        """Read a live table as of the last committed batch."""
        return self.store.read(name)

    def track_creatinine(self, lab_results: DataFrame) -> StreamingQuery:
        """Track each stay's baseline creatinine; a late arrival charted earlier replaces it."""
        study = self.study
        columns = ("charttime", "baseline_creat")

        def aggregate_batch(batch: DataFrame) -> DataFrame:
            stays = self._stays_around(batch, "charttime")
            return first_creatinine(study.replacing(labevents=batch), stays)

        merge_exprs = [
            f"min(struct({', '.join(columns)})).{name} AS {name}" for name in columns
        ]
        return self._track(CREATININE, lab_results, aggregate_batch, merge_exprs)

    def track_exposure(self, orders: DataFrame, infusions: DataFrame) -> StreamingQuery:
        """Track drug exposure flags and the first dose time for each treated stay."""
        drugs = self.study.spec.treatment_drugs
        flag_columns = [drug.column for drug in drugs]
        doses = orders.withColumn("is_order", F.lit(True)).unionByName(
            infusions.withColumn("is_order", F.lit(False)), allowMissingColumns=True
        )

        def aggregate_batch(batch: DataFrame) -> DataFrame:
            study = self.study.replacing(
                prescriptions=batch.filter("is_order"),
                inputevents=batch.filter("NOT is_order"),
            )
            stays = self._stays_around(batch, "starttime")
            exposure = fill_nulls_with_zero(
                merged(*baseline_doses(study, stays, drugs)), flag_columns
            )
            return exposure.select("stay_id", "first_dose_time", *flag_columns)

        merge_exprs = _build_agg_exprs("min", "first_dose_time") + _build_agg_exprs(
            "max", *flag_columns
        )
        return self._track(EXPOSURE_TABLE, doses, aggregate_batch, merge_exprs)

    def track_outcome(self, assessments: DataFrame) -> StreamingQuery:
        """Track the outcome of each stay assessed during follow-up."""
        study = self.study.carrying("icu_intime", "icu_outtime")

        def aggregate_batch(batch: DataFrame) -> DataFrame:
            stays = self._stays_around(batch, "charttime")
            aki_summary = merged(
                aggregate_aki_stages(study.replacing(kdigo_stages=batch), stays)
            )
            outcomes = with_outcome(study, aki_summary.filter("followed_up = 1"))
            return outcomes.select("stay_id", *OUTCOME_COLUMNS)

        # AKI onset precedes discharge, so a new AKI event can only shorten the time at risk.
        merge_exprs = _build_agg_exprs("max", OUTCOME, "max_aki_stage")
        merge_exprs += _build_agg_exprs("min", "first_aki_time", "hours_to_event")
        return self._track(OUTCOME_TABLE, assessments, aggregate_batch, merge_exprs)

    def track_funnel(self, assessments: DataFrame) -> StreamingQuery:
        """Update the attrition funnel as assessments change cohort membership.

        The five criteria that don't depend on assessments are evaluated once, on the first run.
        Each batch then adjusts the counts for stays whose exclusion flags changed. The counts are
        stored in the flags table's stamp, so both are committed atomically.
        """
        study = self.study.carrying("icu_intime", "icu_outtime", *selection.EXCLUSIONS)
        flag_exprs = {
            "excl_aki_baseline": "excl_aki_baseline OR aki_baseline = 1",
            "excl_no_aki_measurement": "excl_no_aki_measurement AND followed_up = 0",
        }

        def write_funnel() -> None:
            steps = json.loads(self.store.stamp(FLAGS_TABLE))
            self.store.write(
                FUNNEL_TABLE,
                create_small_dataframe(
                    self.store.spark, steps, _FUNNEL_SCHEMA
                ).coalesce(1),
            )

        def process_batch(batch: DataFrame) -> None:
            stays = study.stays_around(self.store.read(FLAGS_TABLE), batch, "charttime")
            aki_summary = merged(
                aggregate_aki_stages(study.replacing(kdigo_stages=batch), stays)
            )
            changed = aki_summary.filter(
                " OR ".join(f"{flag} != ({expr})" for flag, expr in flag_exprs.items())
            )
            with Scratch(self.store.spark) as scratch:
                before = scratch.materialise(changed)
                after = before.withColumns(
                    {flag: F.expr(expr) for flag, expr in flag_exprs.items()}
                )
                signed_rows = after.withColumn("sign", F.lit(1)).union(
                    before.withColumn("sign", F.lit(-1))
                )
                steps = json.loads(self.store.stamp(FLAGS_TABLE))
                for step, _, delta in selection.build_attrition_funnel(
                    signed_rows, weight="sign"
                ).collect():
                    steps[step][-1] += delta
                updates = after.select(study.summary_keys)
                self.store.upsert(
                    FLAGS_TABLE, updates, "stay_id", stamp=json.dumps(steps)
                )
            write_funnel()

        self.store.pin(FLAGS_TABLE, definitions=self.study.spec)
        if not self.store.exists(FUNNEL_TABLE):
            raw_cohort = selection.build_raw_cohort(
                self.study.replacing(kdigo_stages=create_empty_batch(assessments))
            )
            with Scratch(self.store.spark) as scratch:
                flags = scratch.materialise(raw_cohort.select(study.summary_keys))
                steps = sorted(selection.build_attrition_funnel(flags).collect())
                self.store.write(
                    FLAGS_TABLE, flags.orderBy("icu_intime"), json.dumps(steps)
                )
            write_funnel()
        return for_each_batch(
            assessments, process_batch, self.store, FUNNEL_TABLE, self.every
        )

    def _stays_around(self, batch: DataFrame, time: str) -> DataFrame:
        return self.study.stays_around(self.study.stays(), batch, time)

    def _track(
        self,
        name: str,
        stream: DataFrame,
        aggregate_batch: Callable[[DataFrame], DataFrame],
        merge_exprs: list[str],
    ) -> StreamingQuery:
        """Append each batch's partial aggregates; ``merge_exprs`` combine them per stay."""

        def process_batch(batch: DataFrame) -> None:
            self.store.accumulate(name, aggregate_batch(batch), "stay_id", merge_exprs)

        self.store.pin(name, definitions=self.study.spec)
        if not self.store.exists(name):
            self.store.write(name, aggregate_batch(create_empty_batch(stream)))
        return for_each_batch(stream, process_batch, self.store, name, self.every)


def _build_agg_exprs(agg_func: str, *columns: str) -> list[str]:
    return [f"{agg_func}({name}) AS {name}" for name in columns]
