"""Incremental refresh of the stage tables from deliveries of source inserts, updates and deletes.

A stay's rows depend only on its own records. The stays affected by a delivery are therefore
recomputed as a separate small study using the regular definitions, and only changed rows are
written. The delivery itself is saved in the store, which changes the study's version stamp:
anything not refreshed here, such as the reports, becomes stale and is rebuilt on demand.

The affected stays' records are read by key, which skips most data in sources with a suitable layout.
"""

from collections.abc import Callable, Iterable, Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortspark.functions.values import quoted, text_literal
from cohortspark.operators.measures import highest
from cohortspark.operators.time_spans import TimeSpans
from cohortspark.plans.cohort.selection import select_eligible_stays
from cohortspark.plans.cohort.study import Study
from cohortspark.plans.cohort.tables import STAGES, StudyTables
from cohortspark.session import run_together, create_small_dataframe
from cohortspark.sources.deliveries import Delivery
from cohortspark.sources.keyed import KeySet
from cohortspark.sources.schemas import ROW_IDS, STAY_JOIN_KEYS, get_study_columns
from cohortspark.sources.scratch import materialise, scratch_scope
from cohortspark.sources.store import TableStore
from cohortspark.sources.tables import Sources

CHANGE_LOG = "change_log"

_CHANGE_LOG_SCHEMA = (
    "table_name string, stay_id bigint, action string, changed_columns string"
)

# Timestamp columns of events that only count from a stay's admission to its landmark or discharge.
_EVENT_TIME_COLUMNS = {
    "labevents": "charttime",
    "kdigo_stages": "charttime",
    "prescriptions": "starttime",
    "inputevents": "starttime",
}


def refresh(
    tables: StudyTables,
    delivery: Delivery | Mapping[str, DataFrame],
    through: str = STAGES[-1],
) -> DataFrame:
    """Apply a delivery (or new rows by table) to every stored stage and return the change log.

    If needed, the ``through`` stage and its dependencies are first built without the delivery.
    The log has one row per stage and changed stay: ``table_name``, ``stay_id``, ``action`` and,
    for updates, ``changed_columns``. It is written before any stage is modified, so an interrupted
    refresh resumes with the same log. Reapplying a delivery returns an empty log.
    """
    incoming = delivery if isinstance(delivery, Delivery) else Delivery.of(delivery)
    delivery = tables.deliveries.numbered(incoming)
    if tables.deliveries.parts.isdisjoint(delivery.parts):
        tables.stage(through)
    previous_stamp = tables.stamp_without(delivery)
    stages = [name for name in STAGES if tables.store.stamp(name) == previous_stamp]
    tables.receive(delivery)
    changes = create_small_dataframe(tables.spark, [], _CHANGE_LOG_SCHEMA)
    if stages and delivery.parts:
        with scratch_scope(tables.spark):
            changes = _rebuild_stages(
                tables, stages, _find_affected_stays(tables, delivery)
            )
    tables.stage(through)
    return changes


def refresh_sequentially(
    tables: StudyTables, deliveries: Iterable[Delivery]
) -> DataFrame:
    """Store all stages, apply each delivery, and return the logs with a 1-based ``arrival`` index.

    Numbered deliveries are idempotent and order-independent: the tables end up as if each had been
    applied once, in sequence number order.
    """
    for name in reversed(STAGES):
        tables.stage(name)
    logs = [
        create_small_dataframe(tables.spark, [], f"arrival int, {_CHANGE_LOG_SCHEMA}")
    ]
    for arrival, delivery in enumerate(deliveries, start=1):
        # Materialise each log, because the store keeps only the latest one.
        logs.append(
            materialise(
                refresh(tables, delivery).selectExpr(f"{arrival} AS arrival", "*")
            )
        )
    return reduce(DataFrame.union, logs)


def _find_affected_stays(tables: StudyTables, delivery: Delivery) -> KeySet:
    """Return the IDs of stays linked to any current or previous version of the delivered rows.

    In tables with one row per stay, rows that the delivery leaves unchanged are ignored.
    """
    study = tables.study

    def find_stays_for_table(name: str) -> DataFrame:
        join_key = STAY_JOIN_KEYS.get(name, "stay_id")
        time_col = _EVENT_TIME_COLUMNS.get(name)
        if join_key == "stay_id" and name in ROW_IDS:
            return tables.deliveries.differences(name, delivery)
        if join_key == "stay_id":
            return tables.deliveries.all_versions(name, delivery, join_key)
        if time_col is None:
            versions = tables.deliveries.all_versions(name, delivery, join_key)
            return KeySet.of(versions, join_key).rows_of(study.stays())
        versions = materialise(
            tables.deliveries.all_versions(name, delivery, join_key, time_col)
        )
        candidates = KeySet.of(versions, join_key).narrowed(study.stays())
        candidate_study = Study(
            study.sources.replacing(icustay_detail=candidates), study.spec
        )
        measures = {"touched": highest(F.lit(1))}
        return candidate_study.in_baseline(
            candidates, versions, measures, on=join_key, time=time_col
        ).rows

    affected_dfs = run_together(
        tables.spark, [partial(find_stays_for_table, name) for name in delivery.changes]
    )
    ids = reduce(DataFrame.union, (df.select("stay_id") for df in affected_dfs))
    return KeySet.of(materialise(ids.distinct()), "stay_id")


class _StageSubset(StudyTables):
    """Temporary stage tables for a subset of stays, valid within the current scratch scope.

    ``eligibility_sources`` holds the tables used to select the eligible ``stays`` from ``ids``.
    """

    def __init__(
        self,
        tables: StudyTables,
        ids: KeySet,
        eligibility_sources: dict[str, DataFrame],
        stays: DataFrame,
    ):
        study = tables.study
        deliveries = tables.deliveries
        end_time = F.greatest(study.landmark, "icu_outtime")
        spans, *parent_key_sets = run_together(
            study.spark,
            [
                partial(TimeSpans.of, stays, "icu_intime", end_time),
                partial(KeySet.of, stays, "hadm_id"),
                partial(KeySet.of, stays, "subject_id"),
            ],
        )
        key_sets = {key_set.column: key_set for key_set in (ids, *parent_key_sets)}

        def load_source(name: str) -> DataFrame | None:
            if name in eligibility_sources:
                return eligibility_sources[name]
            if name not in STAY_JOIN_KEYS:
                return study.sources.open(name)
            # Records are only ever joined to the stays, so extra rows from other stays are harmless.
            table = deliveries.corrected(name, key_sets[STAY_JOIN_KEYS[name]].narrowed)
            if table is not None and name in _EVENT_TIME_COLUMNS:
                return table.filter(spans.contain(_EVENT_TIME_COLUMNS[name]))
            return table

        super().__init__(
            Study(Sources(study.spark, load_source), study.spec),
            TableStore(study.spark),
        )

    def stored(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        return materialise(build())


def _recompute_stage_rows(
    tables: StudyTables, stages: list[str], ids: KeySet
) -> dict[str, DataFrame]:
    """Recompute each stage's rows for the given stays from the current sources.

    Stages contain only eligible stays, so eligibility is resolved before any events are read.
    """
    read_corrected = partial(tables.deliveries.corrected, narrow=ids.narrowed)
    eligibility_sources = {
        "icustay_detail": materialise(ids.among(read_corrected("icustay_detail"))),
        "sepsis3": materialise(
            read_corrected("sepsis3").select(get_study_columns(["sepsis3"])["sepsis3"])
        ),
    }
    stays = select_eligible_stays(
        Study(Sources.from_frames(tables.spark, eligibility_sources), tables.study.spec)
    )
    stays = materialise(
        stays.select("subject_id", "hadm_id", "icu_intime", "icu_outtime")
    )
    if stays.isEmpty():
        return {name: tables.store.read(name).limit(0) for name in stages}
    subset = _StageSubset(tables, ids, eligibility_sources, stays)
    return {name: subset.stage(name) for name in reversed(stages)}


def _rebuild_stages(tables: StudyTables, stages: list[str], ids: KeySet) -> DataFrame:
    """Update each stage's rows for the given stays and return the stored change log."""
    store = tables.store
    new_dfs = _recompute_stage_rows(tables, stages, ids)

    def diff_stages() -> DataFrame:
        old_dfs = {
            name: ids.among(store.read_narrowed(name, ids.narrowed)) for name in stages
        }
        return reduce(
            DataFrame.union,
            (_build_change_log(name, old_dfs[name], new_dfs[name]) for name in stages),
        )

    def apply_changes(name: str) -> None:
        stage_changes = changes.filter(F.col("table_name") == name)
        upserts = new_dfs[name].join(stage_changes, "stay_id", "semi")
        store.upsert(
            name,
            upserts,
            "stay_id",
            stage_changes.filter("action = 'delete'"),
            tables.stamp,
        )

    changes = store.ensure(CHANGE_LOG, tables.stamp, diff_stages)
    run_together(tables.spark, [partial(apply_changes, name) for name in stages])
    return changes


def _build_change_log(
    table_name: str, old_df: DataFrame, new_df: DataFrame
) -> DataFrame:
    """Build the change log for one stage. Comparisons are null-safe, and NaN equals NaN."""
    changed_columns_sql = ", ".join(
        f"IF(old.{quoted(name)} <=> new.{quoted(name)}, NULL, {text_literal(name)})"
        for name in new_df.columns
    )
    joined = old_df.alias("old").join(
        new_df.alias("new"), F.expr("old.stay_id = new.stay_id"), "full"
    )
    return joined.selectExpr(
        f"{text_literal(table_name)} AS table_name",
        "coalesce(new.stay_id, old.stay_id) AS stay_id",
        """CASE WHEN old.stay_id IS NULL THEN 'insert'
                WHEN new.stay_id IS NULL THEN 'delete' ELSE 'update' END AS action""",
        f"IF(action = 'update', concat_ws(',', {changed_columns_sql}), '') AS changed_columns",
    ).filter("action != 'update' OR changed_columns != ''")
