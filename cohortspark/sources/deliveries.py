"""Incremental changes to a source release, persisted in a store and merged on read.

A delivery is a batch of changes with a sequence number. For each source row, the highest-numbered
delivery that references it takes precedence, so the result depends on which deliveries have been
received and not on their arrival order.

Tables with an ID column are upserted by ID. In other tables, all columns together form the row key:
delivered rows are appended to the release, a delete removes all matching rows, and an update is a
delete plus an insert.
"""

import hashlib
import json
from collections.abc import Callable, Mapping
from dataclasses import dataclass, replace
from functools import partial, reduce
from typing import NamedTuple, Self

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortspark.functions.values import row_hash
from cohortspark.session import run_together
from cohortspark.sources.keyed import MAX_LISTED_KEYS, KeySet
from cohortspark.sources.schemas import (
    ROW_IDS,
    SCHEMAS,
    STAY_JOIN_KEYS,
    get_study_columns,
)
from cohortspark.sources.sieves import BloomFilter
from cohortspark.sources.store import TableStore
from cohortspark.sources.tables import Sources

_PREFIX = "delivered_"

# Splitting a table with a Bloom filter takes two scans. A study uses only a few lab tests, and
# shuffling those results for a subset of patients is cheaper than a second full scan.
_NOT_SPLIT = {"labevents"}


class DeliveryError(ValueError):
    """Raised when a delivery targets an unsupported table or reuses another delivery's number."""


@dataclass(frozen=True)
class Delivery:
    """A change batch. ``changes`` maps each changed table to its rows, with a ``_deleted`` flag.

    If ``number`` is omitted, the delivery is sequenced after all received deliveries. If its
    ``digest`` matches the latest of those, it is treated as a retry of that delivery.
    """

    changes: Mapping[str, DataFrame]
    deletes_from: frozenset[str]
    digest: str
    number: int | None = None

    @classmethod
    def of(
        cls,
        upserts: Mapping[str, DataFrame] | None = None,
        deletions: Mapping[str, DataFrame] | None = None,
        number: int | None = None,
    ) -> Self:
        """Build a delivery from per-table ``upserts`` and ``deletions``, which need only row keys.

        Deletions are applied first, so a row that appears in both is retained.
        """
        upserts, deletions = upserts or {}, deletions or {}
        inputs = {**upserts, **deletions}
        if unsupported := inputs.keys() - {"icustay_detail", *STAY_JOIN_KEYS}:
            raise DeliveryError(
                f"A delivery cannot hold {', '.join(sorted(unsupported))}."
            )
        if not inputs:
            return cls({}, frozenset(), "", number)
        spark = next(iter(inputs.values())).sparkSession
        Sources.from_frames(spark, upserts).check(get_study_columns(upserts))
        Sources.from_frames(spark, deletions).check(
            {name: _get_row_key_columns(name) for name in deletions}
        )

        def build_changes(name: str) -> DataFrame:
            dfs = (
                [_conform_to_schema(name, upserts[name], False)]
                if name in upserts
                else []
            )
            if name in deletions:
                dfs.append(
                    _conform_to_schema(
                        name, deletions[name].select(*_get_row_key_columns(name)), True
                    )
                )
            return reduce(DataFrame.union, dfs)

        changes = {name: build_changes(name) for name in sorted(inputs)}
        summaries = run_together(
            spark, [partial(_summarize_changes, df) for df in changes.values()]
        )
        non_empty = {
            name: row
            for name, row in zip(changes, summaries)
            if row.content is not None
        }
        checksums = " ".join(f"{name}:{row.content}" for name, row in non_empty.items())
        return cls(
            {name: changes[name] for name in non_empty},
            frozenset(name for name, row in non_empty.items() if row.deletes),
            hashlib.sha256(checksums.encode()).hexdigest()[:32],
            number,
        )

    @property
    def parts(self) -> set["Part"]:
        """The per-table log entries recorded once this delivery is numbered and received."""
        delivery_key = self.number, self.digest
        return {
            Part(*delivery_key, name, name in self.deletes_from)
            for name in self.changes
        }


class Part(NamedTuple):
    """Log entry for a delivery's changes to one source ``table``."""

    number: int
    digest: str
    table: str
    deletes: bool


class DeliveryLog:
    """Change log for one release. A later release is assumed to include it and starts a new log."""

    def __init__(self, store: TableStore, sources: Sources, release: str):
        self._store = store
        self._sources = sources
        self._release = release
        self._parts: dict[str, list[Part]] = {}
        for table in store.names():
            if table.startswith(_PREFIX):
                stored_release, *parts = json.loads(store.stamp(table))
                if stored_release == release:
                    self._parts[table.removeprefix(_PREFIX)] = [
                        Part(*part) for part in parts
                    ]

    @property
    def parts(self) -> set[Part]:
        """All delivery parts received so far."""
        return set().union(*self._parts.values())

    def numbered(self, delivery: Delivery) -> Delivery:
        """Validate a delivery against the release and return it with its sequence number set."""
        self._sources.check(
            {name: _get_row_key_columns(name) for name in delivery.deletes_from}
        )
        digests = {part.number: part.digest for part in self.parts}
        if delivery.number is None:
            latest = max(digests, default=0)
            return replace(
                delivery, number=latest + (digests.get(latest) != delivery.digest)
            )
        if digests.get(delivery.number, delivery.digest) != delivery.digest:
            raise DeliveryError(
                f"Delivery {delivery.number} has been received with other rows."
            )
        return delivery

    def receive(self, delivery: Delivery) -> None:
        """Persist a numbered delivery, skipping any parts that are already stored."""

        def write_part(part: Part) -> None:
            parts = [*self._parts.get(part.table, ()), part]
            df = delivery.changes[part.table].selectExpr(
                "*", f"{part.number:d}L AS _delivery"
            )
            write = (
                self._store.append if part.table in self._parts else self._store.write
            )
            write(_PREFIX + part.table, df, json.dumps([self._release, *parts]))
            self._parts[part.table] = parts

        new_parts = delivery.parts - self.parts
        run_together(
            self._store.spark, [partial(write_part, part) for part in new_parts]
        )

    def corrected_sources(self) -> Sources:
        """Return the release's sources with all deliveries received so far applied."""
        parts_by_table = dict(self._parts)

        def load_table(name: str) -> DataFrame | None:
            df = self._sources.open(name)
            if df is None or name not in parts_by_table:
                return df
            return _apply_changes(
                df, self._store.read(_PREFIX + name), parts_by_table[name]
            )

        return (
            Sources(self._sources.spark, load_table)
            if parts_by_table
            else self._sources
        )

    def corrected(
        self, name: str, narrow: Callable[[DataFrame], DataFrame]
    ) -> DataFrame | None:
        """Read one table with its changes applied, filtering with ``narrow`` before shuffling."""
        df = self._sources.open(name)
        if df is None or name not in self._parts:
            return None if df is None else narrow(df)
        return _apply_changes(
            df, self._store.read(_PREFIX + name), self._parts[name], narrow
        )

    def differences(self, name: str, delivery: Delivery) -> DataFrame:
        """Return the rows that a received delivery adds to or removes from a table with an ID.

        Unchanged rows and rows superseded by a higher-numbered delivery are excluded.
        """
        key = ROW_IDS[name]
        base = self._sources.open(name)
        changes = self._received(name, delivery)
        if base is None or key not in base.columns:
            return changes.drop("_deleted")
        ids = KeySet.of(changes, key)
        base, change_log = map(ids.narrowed, (base, self._store.read(_PREFIX + name)))
        # Base rows have no delivery number and sort last. Where this delivery is the latest for an
        # ID, its rows (_age = 1) replace the previous version (_age = 2).
        latest_first = Window.partitionBy(key).orderBy(F.desc("_delivery"))
        history = base.unionByName(change_log, allowMissingColumns=True).withColumns(
            {
                "_decides": F.first("_delivery").over(latest_first) == delivery.number,
                "_age": F.dense_rank().over(latest_first),
            }
        )
        versions = history.filter("_decides AND _age <= 2 AND _deleted IS NOT TRUE")
        diff = versions.groupBy(*SCHEMAS[name]).agg(
            F.expr("sum(IF(_age = 1, 1, -1)) AS _sign")
        )
        return diff.filter("_sign != 0").drop("_sign")

    def all_versions(self, name: str, delivery: Delivery, *columns: str) -> DataFrame:
        """Select ``columns`` from every version of the rows that a received delivery references."""
        changes = self._received(name, delivery)
        key = ROW_IDS.get(name)
        if set(columns) <= set(_get_row_key_columns(name)):
            return changes.select(*columns)
        ids = KeySet.of(changes, key)
        other_changes = self._store.read(_PREFIX + name).filter(
            f"_delivery != {delivery.number:d}"
        )
        dfs = self._sources.open(name), other_changes
        other_versions = [
            ids.rows_of(df).select(*columns) for df in dfs if key in df.columns
        ]
        return reduce(DataFrame.union, other_versions, changes.select(*columns))

    def _received(self, name: str, delivery: Delivery) -> DataFrame:
        """Read a delivery's changes to a table from the store, to avoid recomputing them."""
        change_log = self._store.read(_PREFIX + name)
        return change_log.filter(f"_delivery = {delivery.number:d}").drop("_delivery")


def _get_row_key_columns(name: str) -> list[str]:
    return [ROW_IDS[name]] if name in ROW_IDS else list(SCHEMAS[name])


def _conform_to_schema(name: str, df: DataFrame, is_deleted: bool) -> DataFrame:
    """Cast to the declared schema and add ``_deleted``. Missing optional columns become null."""
    values = {
        column: column if column in df.columns else "NULL" for column in SCHEMAS[name]
    }
    casts = (f"CAST({v} AS {SCHEMAS[name][c]}) AS {c}" for c, v in values.items())
    return df.selectExpr(*casts, f"{is_deleted} AS _deleted")


def _summarize_changes(changes: DataFrame):
    checksum = F.sum(row_hash(changes.columns).cast("decimal(38)"))
    return changes.select(
        checksum.alias("content"), F.bool_or("_deleted").alias("deletes")
    ).first()


def _apply_changes(
    release: DataFrame,
    changes: DataFrame,
    parts: list[Part],
    narrow: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Merge the latest changes into a release table, dropping deleted and superseded rows.

    If ``narrow`` is given, the result is valid only within the current scratch scope.
    """
    name = parts[0].table
    key_columns = _get_row_key_columns(name)
    has_id = name in ROW_IDS
    same_key = " AND ".join(
        f"{c} {'=' if has_id else '<=>'} _named_{c}" for c in key_columns
    )

    def get_latest(changes_df: DataFrame) -> DataFrame:
        aliased_keys = [
            F.col(column).alias(f"_named_{column}") for column in key_columns
        ]
        return changes_df.groupBy(*aliased_keys).agg(
            F.max("_delivery").alias("_newest")
        )

    def anti_join(df: DataFrame, changes_df: DataFrame) -> DataFrame:
        unchanged = None
        can_split = narrow and name not in _NOT_SPLIT
        if can_split and (n_changes := changes_df.count()) > MAX_LISTED_KEYS:
            bloom_filter = BloomFilter.of(changes_df, key_columns, n_changes)
            if set(changes_df.select(*key_columns).dtypes) <= set(df.dtypes):
                df, unchanged = bloom_filter.passed(df), bloom_filter.stopped(df)
        df = df.join(get_latest(changes_df), F.expr(same_key), "anti")
        return df if unchanged is None else df.union(unchanged)

    upserts = changes.filter("NOT _deleted")
    if narrow:
        release = narrow(release)
        upserts = narrow(upserts)
    if len(parts) > 1:
        upserts = upserts.join(
            get_latest(changes), F.expr(f"{same_key} AND _newest > _delivery"), "anti"
        )
    if has_id and ROW_IDS[name] in release.columns:
        release = anti_join(release, changes)
    elif any(part.deletes for part in parts):
        release = anti_join(release, changes.filter("_deleted"))
    return release.unionByName(
        upserts.drop("_deleted", "_delivery"), allowMissingColumns=True
    )
