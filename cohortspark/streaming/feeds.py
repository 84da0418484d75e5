"""Helpers for reading event streams and processing them in micro-batches.

The jobs in this package keep their state in stored tables instead of Spark's state store. Results
can arrive arbitrarily late and must still count, so no watermark could expire that state. In a
table it uses no executor memory and can be queried. Every update is idempotent, so replaying a
batch after a restart neither loses nor duplicates data.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from cohortspark.functions.values import quoted
from cohortspark.sources.schemas import get_schema_ddl
from cohortspark.sources.store import TableStore


def read_feed(
    spark: SparkSession, table: str, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream Parquet files from a folder using the table's declared schema."""
    options = {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
    return (
        spark.readStream.schema(get_schema_ddl(table))
        .options(**options)
        .parquet(folder)
    )


def create_empty_batch(stream: DataFrame) -> DataFrame:
    """Create an empty batch with the stream's schema, used to create tables on the first run."""
    columns = (
        f"CAST(NULL AS {dtype}) AS {quoted(name)}" for name, dtype in stream.dtypes
    )
    return stream.sparkSession.sql(f"SELECT {', '.join(columns)} WHERE false")


def for_each_batch(
    stream: DataFrame,
    process_batch: Callable[[DataFrame], None],
    store: TableStore,
    name: str,
    every: str | None = None,
) -> StreamingQuery:
    """Run ``process_batch`` on each micro-batch, resuming from the checkpoint for ``name``.

    With a trigger interval such as ``every="5 minutes"``, the query runs until stopped. Without
    one, it processes all available data and terminates.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        stream.writeStream.foreachBatch(lambda batch, _: process_batch(batch))
        .option("checkpointLocation", f"{store.location}/_progress/{name}")
        .trigger(**trigger)
        .start()
    )
