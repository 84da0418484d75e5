"""Versioned Parquet tables with atomic commits.

Spark's overwrite mode deletes a table before it writes the new one, and cannot replace a table
that the job is reading. Here every write goes to a new folder under ``<store>/<table>/`` and is
committed by a numbered manifest under ``_versions/`` that lists the table's folders. If a job
fails mid-write, the previous version stays current. Each table supports one writer at a time.

Updates are merge-on-read: each writes only its own rows. Folders are compacted once several of
similar size accumulate, so a row is rewritten only when that doubles the size of its folder. Each
table must use a single update mode: append, accumulate or upsert.
"""

import json
import logging
from collections.abc import Callable, Iterable, Sequence
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortspark.functions.values import quoted
from cohortspark.session import create_small_dataframe
from cohortspark.sources.files import Folder
from cohortspark.sources.scratch import new_scratch_path

log = logging.getLogger(__name__)

# Tables with this integer column are partitioned by it, so a lookup only scans the calendar
# period that the row belongs to.
PERIOD = "period"

_UNPARTITIONED = "all"
_SETTINGS_FILE = "_settings.txt"
_FOLDERS_PER_COMPACTION = 8

# A folder holds base rows or change records for earlier folders. Changes have two extra columns.
_ROWS, _CHANGES = "data", "changes"
_CHANGE_COLUMNS = "_version int, _deleted boolean"

_Periods = Iterable[int] | None


@dataclass(frozen=True)
class _VersionManifest:
    """Metadata for one table version. ``folders`` lists each partition's folders, oldest first."""

    table: str
    number: int
    schema: str
    stamp: str
    folders: dict[str, list[str]]
    key: str = ""
    merges: list[str] = field(default_factory=list)

    @property
    def file(self) -> str:
        return f"{self.table}/_versions/{self.number:010d}.json"

    @property
    def paths(self) -> set[str]:
        return {self.file}.union(*self.folders.values())

    def folders_of(self, periods: _Periods = None) -> list[str]:
        partitions = self.folders if periods is None else map(str, periods)
        return [
            folder for period in partitions for folder in self.folders.get(period, ())
        ]


class TableStore:
    """Named tables in a folder; by default a new one under ``spark.checkpoint.dir``."""

    def __init__(self, spark: SparkSession, location: str | None = None):
        self.spark = spark
        self.is_scratch = location is None
        self.location = str(location or new_scratch_path(spark, "tables")).rstrip("/")
        self._folder = Folder(spark, self.location)
        self._superseded: dict[str, set[str]] = {}

    def exists(self, name: str) -> bool:
        """Return whether the table has a committed version."""
        return self._current(name) is not None

    def names(self) -> list[str]:
        """List the names of all committed tables."""
        return [name for name in self._folder.names("") if self.exists(name)]

    def stamp(self, name: str) -> str | None:
        """Return the latest commit's metadata string, or None if the table does not exist."""
        manifest = self._current(name)
        return manifest and manifest.stamp

    def create_views(self) -> None:
        """Register each table's current snapshot as a temporary view with the same name."""
        for name in self.names():
            self.read(name).createOrReplaceTempView(name)

    def locations(self, name: str) -> list[str]:
        """Return the table's current Parquet folders, including uncompacted changes."""
        return [
            self._folder.path(folder) for folder in self._require(name).folders_of()
        ]

    def read(self, name: str, periods: _Periods = None) -> DataFrame:
        """Read the latest version of the table, optionally limited to the given periods."""
        manifest = self._require(name)
        return self._resolved(manifest, manifest.folders_of(periods))

    def read_narrowed(
        self, name: str, narrow: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Read the table, applying the key filter ``narrow`` before merging changes.

        Base rows and changes are scanned once and merged in a single shuffle, which a downstream
        join on the key can reuse.
        """
        manifest = self._require(name)
        change_folders = [
            folder for folder in manifest.folders_of() if _is_change_folder(folder)
        ]
        base_folders = [
            folder for folder in manifest.folders_of() if folder not in change_folders
        ]
        rows = self._resolved(manifest, base_folders, narrow)
        if not change_folders:
            return rows
        changes = narrow(
            self._scan(f"{manifest.schema}, {_CHANGE_COLUMNS}", change_folders)
        )
        # Base rows have a null version, so they sort last and never supersede each other.
        key_window = Window.partitionBy(manifest.key).orderBy(F.desc("_version"))
        n_newer = F.count("_version").over(
            key_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        history = rows.unionByName(changes, allowMissingColumns=True).withColumn(
            "_newer", n_newer
        )
        current = history.filter("_newer = 0 AND _deleted IS NOT TRUE")
        return current.select(*map(quoted, rows.columns))

    def write(self, name: str, rows: DataFrame, stamp: str = "") -> DataFrame:
        """Atomically overwrite the table and return the stored rows."""
        previous = self._current(name)
        schema = ", ".join(f"{quoted(column)} {dtype}" for column, dtype in rows.dtypes)
        manifest = self._with_rows(
            _VersionManifest(name, 0, schema, stamp, {}), rows, _ROWS
        )
        self._commit(manifest, previous)
        return self._resolved(manifest, manifest.folders_of())

    def ensure(
        self, name: str, stamp: str, build: Callable[[], DataFrame]
    ) -> DataFrame:
        """Return the stored table if its stamp matches; otherwise build and write it."""
        if self.stamp(name) == stamp:
            log.info("Table %s is up to date.", name)
            return self.read(name)
        log.info("Building table %s.", name)
        return self.write(name, build(), stamp)

    def pin(self, name: str, **settings: object) -> None:
        """Record a table's settings on first use, and raise if later settings differ.

        Rows built with different definitions or partitioning cannot be merged.
        """
        path = f"{name}/{_SETTINGS_FILE}"
        serialized = repr(settings)
        if _SETTINGS_FILE not in self._folder.names(name):
            self._folder.create_text(path, serialized)
        elif (pinned := self._folder.read_text(path)) != serialized:
            raise ValueError(
                f"Table {name} in {self.location} was started with {pinned}."
            )

    def append(self, name: str, rows: DataFrame, stamp: str = "") -> None:
        """Append rows to an existing table."""
        self._update(self._require(name), rows, _ROWS, stamp=stamp)

    def accumulate(
        self, name: str, rows: DataFrame, key: str, merges: Sequence[str]
    ) -> None:
        """Append partial aggregates, which are merged by key on read.

        ``merges`` holds one SQL aggregate per non-key column, aliased to that column's name. Each
        must give the same result however the partial aggregates are grouped.
        """
        self._update(self._require(name), rows, _ROWS, key=key, merges=list(merges))

    def upsert(
        self,
        name: str,
        rows: DataFrame,
        key: str,
        gone: DataFrame | None = None,
        stamp: str = "",
    ) -> None:
        """Upsert rows by key and delete the keys listed in ``gone``.

        Keys must be non-null, and the table must be unpartitioned.
        """
        manifest = self._require(name)
        changes = rows.withColumn("_deleted", F.lit(False))
        if PERIOD in rows.columns:
            raise ValueError(
                f"Table {name} is split into periods and can only be added to."
            )
        if gone is not None:
            tombstones = gone.select(key, F.lit(True).alias("_deleted"))
            changes = changes.unionByName(tombstones, allowMissingColumns=True)
        changes = changes.withColumn("_version", F.lit(manifest.number))
        self._update(manifest, changes, _CHANGES, key=key, stamp=stamp)

    def insert_new(self, name: str, rows: DataFrame, key: str) -> None:
        """Deduplicate rows by key and insert those not already in the table.

        Rows with the same key must share a period. The lookup scans only the key column of the
        affected partitions, within the range of the incoming keys.
        """
        if not self.exists(name):
            self.write(name, rows.dropDuplicates([key]))
            return
        periods, min_key, max_key = rows.agg(
            F.collect_set(PERIOD), F.min(key), F.max(key)
        ).first()
        if periods:
            existing = self.read(name, periods).filter(
                F.col(key).between(min_key, max_key)
            )
            self.append(
                name,
                rows.dropDuplicates([key]).join(existing.select(key), key, "left_anti"),
            )

    def _current(self, name: str) -> _VersionManifest | None:
        files = [
            file
            for file in self._folder.names(f"{name}/_versions")
            if file.endswith(".json")
        ]
        if not files:
            return None
        return _VersionManifest(
            **json.loads(self._folder.read_text(f"{name}/_versions/{files[-1]}"))
        )

    def _require(self, name: str) -> _VersionManifest:
        manifest = self._current(name)
        if manifest is None:
            raise FileNotFoundError(f"No finished table {name} in {self.location}.")
        return manifest

    def _resolved(
        self,
        manifest: _VersionManifest,
        folders: list[str],
        narrow: Callable[[DataFrame], DataFrame] = lambda rows: rows,
    ) -> DataFrame:
        """Read the given folders, merging partial aggregates or applying change records."""
        change_folders = [folder for folder in folders if _is_change_folder(folder)]
        rows = self._scan(
            manifest.schema,
            [folder for folder in folders if folder not in change_folders],
        )
        rows, columns = narrow(rows), [quoted(column) for column in rows.columns]
        if manifest.merges:
            return (
                rows.groupBy(manifest.key)
                .agg(*map(F.expr, manifest.merges))
                .select(*columns)
            )
        if not change_folders:
            return rows
        changes = narrow(self._latest_changes(manifest, change_folders))
        unchanged = rows.join(changes, manifest.key, "left_anti").select(*columns)
        return unchanged.union(changes.filter("NOT _deleted").select(*columns))

    def _latest_changes(
        self, manifest: _VersionManifest, folders: list[str]
    ) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(manifest.key).orderBy(F.desc("_version"))
        )
        changes = self._scan(f"{manifest.schema}, {_CHANGE_COLUMNS}", folders)
        return changes.withColumn("_age", row_number).filter("_age = 1").drop("_age")

    def _scan(self, schema: str, folders: list[str]) -> DataFrame:
        if not folders:
            return create_small_dataframe(self.spark, [], schema)
        paths = map(self._folder.path, folders)
        return self.spark.read.schema(schema).parquet(*paths, recursiveFileLookup=True)

    def _update(
        self, previous: _VersionManifest, rows: DataFrame, kind: str, **settings
    ) -> None:
        manifest = uncompacted = self._with_rows(
            replace(previous, **settings), rows, kind
        )
        for period, folders in uncompacted.folders.items():
            if (
                folders != previous.folders.get(period)
                and len(folders) >= _FOLDERS_PER_COMPACTION
            ):
                manifest = self._compacted(manifest, period)
        self._commit(manifest, uncompacted)

    def _compacted(self, manifest: _VersionManifest, period: str) -> _VersionManifest:
        """Apply size-tiered compaction to one partition.

        Merge the longest run of its newest folders in which none exceeds half their total size.
        """
        folders = manifest.folders[period]
        sizes = [self._folder.size(folder) for folder in folders]
        for start in range(len(folders) - _FOLDERS_PER_COMPACTION + 1):
            if 2 * max(sizes[start:]) <= sum(sizes[start:]):
                retained = replace(
                    manifest, folders=manifest.folders | {period: folders[:start]}
                )
                if _is_change_folder(folders[start]):
                    changes = self._latest_changes(manifest, folders[start:])
                    return self._with_rows(
                        retained, changes.hint("rebalance"), _CHANGES
                    )
                rows = self._resolved(manifest, folders[start:])
                return self._with_rows(retained, rows.hint("rebalance"), _ROWS)
        return manifest

    def _with_rows(
        self, manifest: _VersionManifest, rows: DataFrame, kind: str
    ) -> _VersionManifest:
        """Write rows to a new folder and return a manifest with its partition paths appended."""
        folder = self._folder.new_subfolder(f"{manifest.table}/{kind}")
        target, written = self._folder.path(folder), {_UNPARTITIONED: folder}
        if PERIOD in rows.columns:
            rows.withColumn("part", F.col(PERIOD)).write.partitionBy("part").parquet(
                target
            )
            partitions = [
                name for name in self._folder.names(folder) if name.startswith("part=")
            ]
            written = {
                part.removeprefix("part="): f"{folder}/{part}" for part in partitions
            }
        else:
            self._write_files(manifest.table, rows, target)
        updated = {
            part: [*manifest.folders.get(part, ()), path]
            for part, path in written.items()
        }
        return replace(manifest, folders=manifest.folders | updated)

    def _write_files(self, name: str, rows: DataFrame, target: str) -> None:
        rows.write.parquet(target)

    def _commit(
        self, manifest: _VersionManifest, previous: _VersionManifest | None
    ) -> None:
        manifest = replace(manifest, number=previous.number + 1 if previous else 1)
        self._folder.create_text(manifest.file, json.dumps(asdict(manifest)))

        # Delete superseded files so long-running streams do not accumulate them. The previous
        # version is retained for active readers, and files from earlier runs are never deleted.
        for path in self._superseded.get(manifest.table, ()):
            self._folder.remove_if_own(path)
        self._superseded[manifest.table] = (
            previous.paths - manifest.paths if previous else set()
        )


def _is_change_folder(folder: str) -> bool:
    return folder.split("/")[1].startswith(_CHANGES)
