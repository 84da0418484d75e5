"""Streaming ingestion of lab results."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cohortspark.functions.times import calendar_period
from cohortspark.functions.values import is_finite
from cohortspark.plans.cohort.late_labs import is_late
from cohortspark.session import run_together
from cohortspark.sources.store import PERIOD, TableStore
from cohortspark.streaming.feeds import for_each_batch, create_empty_batch

RECEIVED_TABLE = "received_labs"
QUARANTINE_TABLE = "received_labs_quarantine"


def ingest_labs(
    stream: DataFrame,
    store: TableStore,
    every: str | None = None,
    period_months: int = 12,
) -> StreamingQuery:
    """Ingest and deduplicate lab results, regardless of how late they arrive.

    Results with a null ``charttime`` are quarantined. Shorter periods make deduplication cheaper.
    """
    store.pin(RECEIVED_TABLE, period_months=period_months)

    def process_batch(batch: DataFrame) -> None:
        results = batch.withColumn(
            PERIOD, calendar_period("charttime", period_months)
        ).persist()
        valid = results.filter("charttime IS NOT NULL")
        quarantined = results.filter("charttime IS NULL")
        run_together(
            store.spark,
            [
                lambda: store.insert_new(RECEIVED_TABLE, valid, "labevent_id"),
                lambda: store.insert_new(QUARANTINE_TABLE, quarantined, "labevent_id"),
            ],
        )
        results.unpersist()

    if not (store.exists(RECEIVED_TABLE) and store.exists(QUARANTINE_TABLE)):
        process_batch(create_empty_batch(stream))
    return for_each_batch(stream, process_batch, store, RECEIVED_TABLE, every)


def summarize_daily_intake(store: TableStore) -> DataFrame:
    """Count total, finite-valued and late-reported results per chart date."""
    return (
        store.read(RECEIVED_TABLE)
        .groupBy(F.expr("date(charttime) AS chart_date"))
        .agg(
            F.count("*").alias("n_results"),
            F.count_if(is_finite("valuenum")).alias("n_valued"),
            F.count_if(is_late()).alias("n_late"),
        )
    )
