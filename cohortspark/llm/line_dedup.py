"""Incremental line-level deduplication: remove lines that occur in many documents of a corpus.

The index stores the exact document frequency of each line. Lines that reach the threshold are also
inserted into sharded cuckoo filters. Most lines miss the filters and need no further lookup; hits
are verified against the counts, so a false positive never drops a line.

All operations are reversible: deleting documents decrements the counts and updates the filters,
and each cleaned text is returned with its dropped lines.
"""

import hashlib
import math
import zlib
from collections.abc import Iterator
from dataclasses import asdict, dataclass, replace
from functools import partial
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortspark.llm import cuckoo
from cohortspark.llm.arrays import slice_by_bytes
from cohortspark.llm.corpus import texts
from cohortspark.llm.cuckoo import KEY_BYTES, CuckooFilters, update_filter
from cohortspark.operators.crowding import salted_join
from cohortspark.session import create_small_dataframe
from cohortspark.sources.scratch import Scratch, materialise

# Filters are broadcast up to this total size. Above it, lines are shuffled by shard instead.
MAX_BROADCAST_BYTES = 32 << 20

_LINES_PER_PROBE = 1_000_000
_SLICE_BYTES = 4 << 20

_REFERENCES_SCHEMA = "doc_id long, key binary"
_FILTERS_SCHEMA = "shard long, slots binary"
_SETTINGS_SCHEMA = "min_documents long, min_length long, shards long, n_frequent long"
_CLEANED_SCHEMA = (
    "text string, n_lines long, dropped array<struct<position: long, line: string>>"
)


@dataclass(frozen=True)
class LineDedupRule:
    """Thresholds for dropping a line.

    A line is dropped if its key has at least ``min_length`` code points and occurs in at least
    ``min_documents`` documents. The key is the line with leading and trailing ASCII whitespace
    stripped and A-Z lowercased. Keys are stored as 128-bit BLAKE2 digests.
    """

    min_documents: int = 10
    min_length: int = 1

    def key(self, line: bytes) -> bytes | None:
        """Return the digest of a line's key, or None if the key is shorter than ``min_length``."""
        key = line.strip().lower()
        if (
            len(key) < 4 * self.min_length
            and len(key.decode(errors="replace")) < self.min_length
        ):
            return None
        return hashlib.blake2b(key, digest_size=KEY_BYTES).digest()


@dataclass(frozen=True)
class LineIndex:
    """An immutable index of which documents contain which lines. Updates return a new index.

    ``references`` (``doc_id``, ``key``, ``count``) and ``counts`` (``key``, ``count``) store signed
    deltas, so an update writes only its own changes. ``save`` compacts them. ``filters`` has one
    row per shard; together they contain the ``n_frequent`` keys that reach the threshold.
    """

    rule: LineDedupRule
    references: DataFrame
    counts: DataFrame
    filters: DataFrame
    shards: int = 8
    n_frequent: int = 0

    @classmethod
    def empty(cls, spark: SparkSession, rule: LineDedupRule = LineDedupRule()) -> Self:
        """Create an empty index."""
        if rule.min_documents < 1:
            raise ValueError("min_documents must be positive.")
        schemas = (
            f"{_REFERENCES_SCHEMA}, count long",
            "key binary, count long",
            _FILTERS_SCHEMA,
        )
        return cls(
            rule, *(create_small_dataframe(spark, [], schema) for schema in schemas)
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Self:
        """Load an index written by ``save``."""
        *rule_args, shards, n_frequent = spark.read.parquet(
            f"{folder}/settings"
        ).first()
        table_names = ("references", "counts", "filters")
        tables = [spark.read.parquet(f"{folder}/{name}") for name in table_names]
        return cls(LineDedupRule(*rule_args), *tables, shards, n_frequent)

    def save(self, folder: str) -> None:
        """Write the index to a new folder. A partially written index cannot be loaded."""
        _sum_net_counts(self.references, "doc_id", "key").write.parquet(
            f"{folder}/references"
        )
        _sum_net_counts(self.counts, "key").write.parquet(f"{folder}/counts")
        self.filters.write.parquet(f"{folder}/filters")
        settings = [(*asdict(self.rule).values(), self.shards, self.n_frequent)]
        spark = self.counts.sparkSession
        create_small_dataframe(spark, settings, _SETTINGS_SCHEMA).write.parquet(
            f"{folder}/settings"
        )

    def insert(self, docs: DataFrame) -> Self:
        """Upsert documents by ``doc_id``. This is idempotent, so a batch can safely be replayed.

        A line counts once per ``doc_id``, even if it repeats within or across that id's rows.
        """
        new_references = (
            self._keys_of(docs).distinct().withColumn("count", F.lit(1).cast("long"))
        )
        return self._with_entries(new_references.union(self._reversals(texts(docs))))

    def delete(self, docs: DataFrame) -> Self:
        """Delete documents by ``doc_id``. Unknown ids are ignored."""
        return self._with_entries(self._reversals(docs))

    def frequent_keys(self, among: DataFrame | None = None) -> DataFrame:
        """Return each ``key`` that reaches the threshold, with its exact document ``count``."""
        counts = (
            self.counts if among is None else self.counts.join(among, "key", "semi")
        )
        return _sum_net_counts(counts, "key").filter(
            F.col("count") >= self.rule.min_documents
        )

    def deduplicate(
        self, docs: DataFrame, max_broadcast_bytes: int = MAX_BROADCAST_BYTES
    ) -> DataFrame:
        """Drop every occurrence of the frequent lines from ``docs``, which need not be indexed.

        Each output row has ``doc_id``; ``text``, the remaining lines joined by newlines;
        ``n_lines``, the original line count; the ``dropped`` lines with their zero-based positions;
        and the ``original`` row as a struct. A null or empty text counts as one empty line. Long
        texts and lines are not truncated.
        """
        candidates = materialise(self._filter_hits(docs, max_broadcast_bytes))
        frequent_keys = self.frequent_keys(among=candidates.select("key").distinct())
        confirmed_hits = salted_join(candidates, frequent_keys.select("key"), "key")
        keys_to_drop = confirmed_hits.groupBy("doc_id").agg(
            F.collect_list("key").alias("keys")
        )
        rule = self.rule

        @F.arrow_udf(_CLEANED_SCHEMA)
        def drop_lines(text: pa.Array, keys: pa.Array) -> pa.Array:
            chunks = slice_by_bytes(text, _SLICE_BYTES)
            return pa.concat_arrays(
                [
                    _drop_matching_lines(text[chunk], keys[chunk], rule)
                    for chunk in chunks
                ]
            )

        cleaned = drop_lines(F.coalesce("original.text", F.lit("")), "keys")
        return (
            texts(docs, F.struct("*").alias("original"))
            .join(keys_to_drop, "doc_id", "left")
            .select("doc_id", cleaned.alias("cleaned"), "original")
            .select("doc_id", "cleaned.*", "original")
        )

    def _keys_of(self, docs: DataFrame) -> DataFrame:
        return texts(docs).mapInArrow(
            partial(_extract_line_keys, rule=self.rule), _REFERENCES_SCHEMA
        )

    def _shard(self) -> Column:
        return (F.crc32("key") % self.shards).alias("shard")

    def _reversals(self, docs: DataFrame) -> DataFrame:
        """Return negative deltas that cancel all existing references of ``docs``."""
        existing_references = self.references.join(
            docs.select("doc_id"), "doc_id", "semi"
        )
        return _sum_net_counts(existing_references, "doc_id", "key").withColumn(
            "count", -F.col("count")
        )

    def _with_entries(self, deltas: DataFrame) -> Self:
        """Append ``deltas`` and update the filters for keys that cross the threshold."""
        deltas = materialise(deltas)
        threshold = self.rule.min_documents
        count_deltas = materialise(_sum_net_counts(deltas, "key"))
        old_counts = _sum_net_counts(
            self.counts.join(count_deltas, "key", "semi"), "key"
        ).toDF("key", "before")
        crossings = (
            count_deltas.join(old_counts, "key", "left")
            .fillna({"before": 0})
            .filter(
                (F.col("before") >= threshold)
                != (F.col("before") + F.col("count") >= threshold)
            )
            .select("key", (F.col("count") > 0).alias("enters"))
        )
        with Scratch(deltas.sparkSession) as scratch:
            crossings = scratch.materialise(crossings)
            net_change = crossings.select(
                F.count_if("enters") - F.count_if(~F.col("enters"))
            ).first()[0]
            index = replace(
                self,
                references=self.references.union(deltas),
                counts=self.counts.union(count_deltas),
                n_frequent=self.n_frequent + net_change,
            )
            if index.n_frequent > index.shards * cuckoo.CAPACITY:
                return index._resharded()
            return index._with_crossings(crossings)

    def _resharded(self) -> Self:
        """Rebuild the filters from the counts, with capacity for twice as many frequent keys."""
        shards = math.ceil(2 * self.n_frequent / cuckoo.CAPACITY)
        keys_to_insert = self.frequent_keys().select("key", F.lit(True).alias("enters"))
        return replace(
            self, shards=shards, filters=self.filters.limit(0)
        )._with_crossings(keys_to_insert)

    def _with_crossings(self, crossings: DataFrame) -> Self:
        by_shard = crossings.select("*", self._shard()).groupBy("shard")
        filters = by_shard.cogroup(self.filters.groupBy("shard")).applyInArrow(
            _update, _FILTERS_SCHEMA
        )
        return replace(self, filters=materialise(filters))

    def _filter_hits(self, docs: DataFrame, max_broadcast_bytes: int) -> DataFrame:
        """Return the line keys that match their shard's filter. May include false positives."""
        if self.shards * cuckoo.FILTER_BYTES <= max_broadcast_bytes:
            slots_by_shard = dict(self.filters.collect())
            empty_slots = bytes(cuckoo.FILTER_BYTES)
            slots = b"".join(
                slots_by_shard.get(shard, empty_slots) for shard in range(self.shards)
            )
            broadcast_slots = docs.sparkSession.sparkContext.broadcast(slots)
            rule = self.rule
            return texts(docs).mapInArrow(
                lambda batches: _probe_all_shards(
                    _extract_line_keys(batches, rule), broadcast_slots.value
                ),
                _REFERENCES_SCHEMA,
            )

        # Salt each shard to bound the group size, even if all of its lines share one hot key.
        lines = materialise(self._keys_of(docs).select("*", self._shard()))
        n_salts = math.ceil((lines.count() + 1) / (self.shards * _LINES_PER_PROBE))
        all_salts = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n_salts - 1)))
        return (
            lines.withColumn("part", F.pmod(F.xxhash64("doc_id", "key"), n_salts))
            .groupBy("shard", "part")
            .cogroup(
                self.filters.withColumn("part", all_salts).groupBy("shard", "part")
            )
            .applyInArrow(_probe_shard, _REFERENCES_SCHEMA)
        )


def deduplicate_lines(
    docs: DataFrame, rule: LineDedupRule = LineDedupRule()
) -> DataFrame:
    """Index a corpus and remove its frequent lines; see ``LineIndex.deduplicate``."""
    return LineIndex.empty(docs.sparkSession, rule).insert(docs).deduplicate(docs)


def restore_text() -> Column:
    """Reconstruct the original text of a ``deduplicate`` row from its kept and dropped lines."""
    all_positions = F.sequence(F.lit(0).cast("long"), F.col("n_lines") - 1)
    retained_lines = F.zip_with(
        F.array_except(all_positions, "dropped.position"),
        F.split("text", "\n"),
        lambda position, line: F.struct(position.alias("position"), line.alias("line")),
    )
    lines = F.filter(
        F.concat(retained_lines, "dropped"), lambda line: line["position"].isNotNull()
    )
    return F.array_join(F.sort_array(lines)["line"], "\n")


def _sum_net_counts(deltas: DataFrame, *group_cols: str) -> DataFrame:
    return (
        deltas.groupBy(*group_cols)
        .agg(F.sum("count").alias("count"))
        .filter(F.col("count") != 0)
    )


def _extract_line_keys(
    batches: Iterator[pa.RecordBatch], rule: LineDedupRule
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        doc_ids, keys = [], []
        for doc_id, text in zip(
            batch["doc_id"].to_pylist(), batch["text"].cast(pa.binary())
        ):
            distinct_keys = set(map(rule.key, text.as_py().split(b"\n"))) - {None}
            doc_ids += [doc_id] * len(distinct_keys)
            keys += sorted(distinct_keys)
        columns = pa.array(doc_ids, pa.int64()), pa.array(keys, pa.binary())
        yield pa.record_batch(list(columns), names=["doc_id", "key"])


def _update(group: tuple, crossings: pa.Table, stored: pa.Table) -> pa.Table:
    keys, is_insert = crossings.sort_by("key").select(["key", "enters"]).columns
    old_slots = stored["slots"][0].as_py() if len(stored) else None
    slots = update_filter(
        old_slots, keys.filter(is_insert), keys.filter(pc.invert(is_insert))
    )
    return pa.table({"shard": [group[0].as_py()], "slots": [slots]})


def _probe_all_shards(
    batches: Iterator[pa.RecordBatch], slots: bytes
) -> Iterator[pa.RecordBatch]:
    filters = CuckooFilters(slots)
    shards = len(slots) // cuckoo.FILTER_BYTES
    for batch in batches:
        checksums = np.fromiter(map(zlib.crc32, batch["key"].to_pylist()), np.int64)
        yield batch.filter(filters.might_contain(batch["key"], checksums % shards))


def _probe_shard(lines: pa.Table, stored: pa.Table) -> pa.Table:
    lines = lines.select(["doc_id", "key"])
    if not len(stored):
        return lines.slice(0, 0)
    return lines.filter(
        CuckooFilters(stored["slots"][0].as_py()).might_contain(lines["key"])
    )


def _drop_matching_lines(
    doc_texts: pa.Array, keys: pa.Array, rule: LineDedupRule
) -> pa.Array:
    rows = []
    for text, frequent_keys in zip(
        doc_texts.cast(pa.binary()).to_pylist(), keys.to_pylist()
    ):
        lines, frequent_keys = text.split(b"\n"), set(frequent_keys or ())
        dropped_lines = {
            i: line
            for i, line in enumerate(lines)
            if frequent_keys and rule.key(line) in frequent_keys
        }
        cleaned_text = b"\n".join(
            line for i, line in enumerate(lines) if i not in dropped_lines
        )
        rows.append((cleaned_text, len(lines), list(dropped_lines.items())))

    def build_result_type(text_type: pa.DataType) -> pa.DataType:
        dropped_type = pa.list_(pa.struct({"position": pa.int64(), "line": text_type}))
        return pa.struct(
            {"text": text_type, "n_lines": pa.int64(), "dropped": dropped_type}
        )

    return pa.array(rows, build_result_type(pa.binary())).view(
        build_result_type(pa.string())
    )
