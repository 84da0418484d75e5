"""Publish tables to stable paths as plain Parquet directories that any tool can read."""

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from cohortspark.session import run_together
from cohortspark.sources.files import Folder


def publish(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    output_dir: str,
    writers: Mapping[str, Callable[[DataFrame, str], None]] | None = None,
) -> dict[str, DataFrame]:
    """Overwrite ``<output_dir>/<name>`` with each table and read the published tables back.

    All tables are written to staging directories first and then renamed, so a partially written
    table is never visible. This requires a file system with atomic directory renames. Previous
    versions are moved to ``_replaced``, not deleted. ``writers`` overrides the writer per table.
    """
    folder = Folder(spark, output_dir)
    staging = {name: folder.new_subfolder(f"_draft-{name}") for name in tables}
    writers = dict.fromkeys(tables, _write_parquet) | dict(writers or {})
    writes = [
        partial(writers[name], tables[name], folder.path(staging[name]))
        for name in tables
    ]
    run_together(spark, writes)
    existing_names = folder.names("")
    for name, staging_dir in staging.items():
        if name in existing_names:
            folder.move(name, folder.new_subfolder(f"_replaced/{name}"))
        folder.move(staging_dir, name)
    return {name: spark.read.parquet(folder.path(name)) for name in tables}


def _write_parquet(table: DataFrame, path: str) -> None:
    table.write.parquet(path)
