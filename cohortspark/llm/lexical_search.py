"""Exact BM25 ranking over a document-partitioned inverted index.

Each task indexes its input as size-bounded segments, so building requires no shuffle and even the
most common term has a short posting list per segment. Document frequencies and lengths are summed
over the whole corpus. Scores are integers, so results do not depend on the partitioning.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortspark.llm import arrays
from cohortspark.llm.block_search import BATCH_BYTES, TopKBuffer, search_blocks
from cohortspark.llm.corpus import select_utf8_texts, extract_words
from cohortspark.llm.range_maxima import ImpactLists
from cohortspark.operators.crowding import salted_join
from cohortspark.sources.scratch import Scratch, materialise

# Bytes of text per segment. Indexing a segment takes about 15 times this much memory.
SEGMENT_BYTES = 16 << 20

_SEGMENTS_SCHEMA = """
    block long, n_documents long, n_terms long, ids array<long>, lengths array<long>,
    terms array<string>, holders array<long>, documents binary, frequencies binary
"""

# Lowercases A-Z and replaces every non-alphanumeric ASCII byte with a space.
_NORMALISATION_TABLE = bytes(
    b if b > 127 or chr(b).isalnum() else 32 for b in range(256)
).lower()


@dataclass(frozen=True)
class Bm25:
    """Fixed-point BM25 scoring, with ``k1`` in tenths and ``b`` in percent."""

    k1_tenths: int = 12
    b_percent: int = 75

    def __post_init__(self):
        if self.k1_tenths < 0 or not 0 <= self.b_percent <= 100:
            raise ValueError(
                "k1 must not be negative, and b must lie between 0 and 100 percent."
            )

    def weight(self, doc_freq: Column, n_documents: int) -> Column:
        """Return a term's inverse document frequency (IDF), in thousandths."""
        return F.floor(1000 * F.ln(float(2 * n_documents + 2) / (2 * doc_freq + 1)))

    def damping(
        self, doc_lengths: np.ndarray, n_documents: int, n_terms: int
    ) -> np.ndarray:
        """Return each document's length norm for the impact denominator, in thousandths."""
        scaled_lengths = (
            doc_lengths.astype(object) * (self.b_percent * n_documents) // n_terms
        )
        return self.k1_tenths * (100 - self.b_percent + scaled_lengths.astype(np.int64))

    def impacts(self, term_freqs: np.ndarray, length_norms: np.ndarray) -> np.ndarray:
        """Return saturated term frequencies, in millionths."""
        return 1_000_000_000 * term_freqs // (1000 * term_freqs + length_norms)


@dataclass(frozen=True)
class LexicalIndex:
    """An inverted index. Each row of ``segments`` stores the posting lists of one segment."""

    segments: DataFrame

    @classmethod
    def build(cls, docs: DataFrame, segment_bytes: int = SEGMENT_BYTES) -> Self:
        """Index each text in full. Terms are runs of letters, digits and non-ASCII characters.

        Texts that are null, empty or have no terms are excluded from statistics and results. A
        text larger than ``segment_bytes`` is not split; it gets a segment of about its own size.
        """
        segments = select_utf8_texts(docs).mapInArrow(
            partial(_segments, segment_bytes), _SEGMENTS_SCHEMA
        )
        return cls(materialise(segments))

    @classmethod
    def load(cls, spark: SparkSession, *folders: str) -> Self:
        """Load the indexes that ``save`` wrote to ``folders`` as one combined index."""
        return cls(spark.read.schema(_SEGMENTS_SCHEMA).parquet(*folders))

    def save(self, folder: str) -> None:
        """Write the index to a new folder."""
        self.segments.write.parquet(folder)

    def without(self, docs: DataFrame) -> Self:
        """Return a new index without the ``doc_id`` values in ``docs``, leaving this one unchanged.

        Reads no text and rewrites only the affected segments. Statistics and rankings match those
        of a full rebuild. Unknown, null and duplicate ids are safe to pass.
        """
        block_docs = self.segments.select("block", F.explode("ids").alias("doc_id"))
        block_docs = block_docs.join(
            docs.selectExpr("bigint(doc_id) AS doc_id").distinct(), "doc_id", "semi"
        )
        deletes = materialise(
            block_docs.groupBy("block").agg(F.collect_set("doc_id").alias("gone"))
        )
        purged = materialise(
            self.segments.join(deletes, "block").mapInArrow(
                _purge_deleted_documents, _SEGMENTS_SCHEMA
            )
        )
        return type(self)(
            self.segments.join(deletes, "block", "anti").unionByName(purged)
        )

    def updated(self, docs: DataFrame, segment_bytes: int = SEGMENT_BYTES) -> Self:
        """Return a new index with ``docs`` upserted, replacing all matches on ``doc_id``."""
        new_segments = self.build(docs, segment_bytes).segments
        retained_segments = self.without(
            new_segments.select(F.explode("ids").alias("doc_id"))
        ).segments
        return type(self)(retained_segments.unionByName(new_segments))

    def search(
        self,
        items: DataFrame,
        k: int,
        scoring: Bm25 = Bm25(),
        *,
        batch_bytes: int = BATCH_BYTES,
    ) -> DataFrame:
        """Return each item's top ``k`` matches as ``item_id``, ``rank``, ``doc_id``, ``score``.

        ``items`` needs ``item_id`` and ``text``; other columns are ignored. Terms are weighted by
        their frequency in the item. Only positive scores are returned, so an item with no indexed
        terms yields no rows. Items are deduplicated, different texts with the same id are combined
        into one query, and null is a valid id.

        Ties are broken by ascending ``doc_id``. Rows that share a ``doc_id`` count separately in
        the statistics but are returned once, with their highest score.
        """
        if k < 1:
            raise ValueError("k must be positive.")
        totals = self.segments.select(F.sum("n_documents"), F.sum("n_terms")).first()
        n_documents, n_terms = (total or 0 for total in totals)
        with Scratch(items.sparkSession) as scratch:
            terms = scratch.materialise(_count_query_terms(items))
            doc_freqs = scratch.materialise(self._holders_of(terms))
            weight = F.col("count") * scoring.weight(F.col("holders"), n_documents)
            queries = _group_terms_by_query(
                salted_join(terms, doc_freqs, "term").withColumn("weight", weight)
            )
            search_fn = partial(_search_segment, scoring, n_documents, n_terms)
            results = search_blocks(
                queries, self.segments, search_fn, k, "long", batch_bytes
            )
        return results.toDF("item_id", "rank", "doc_id", "score")

    def _holders_of(self, terms: DataFrame) -> DataFrame:
        """Return the document frequency (``holders``) of each given term found in the index."""
        segment_terms = self.segments.selectExpr(
            "inline(arrays_zip(terms, holders)) AS (term, holders)"
        )
        matched_terms = segment_terms.join(
            terms.select("term").distinct(), "term", "semi"
        )
        return matched_terms.groupBy("term").agg(F.sum("holders").alias("holders"))


def _count_query_terms(items: DataFrame) -> DataFrame:
    """Count the occurrences of each ``term`` in each ``query``."""
    texts = items.select(
        F.col("item_id").alias("query"), F.make_valid_utf8("text").alias("text")
    )
    terms = texts.distinct().select(
        "query", F.explode(extract_words("text")).alias("term")
    )
    return terms.groupBy("query", "term").count()


def _group_terms_by_query(weighted_terms: DataFrame) -> DataFrame:
    return weighted_terms.groupBy("query").agg(
        F.collect_list(F.struct("term", "weight")).alias("terms"),
        F.sum(F.octet_length("term") + 32).alias("bytes"),
    )


def _segments(
    segment_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in arrays.slice_by_bytes(batch["text"], segment_bytes):
            yield _build_segment(
                batch["doc_id"][chunk].to_numpy(), batch["text"][chunk]
            )


def _build_segment(doc_ids: np.ndarray, texts: pa.Array) -> pa.RecordBatch:
    terms, term_doc_keys, doc_lengths = _occurrences(texts)
    term_doc_keys.sort()
    run_offsets = arrays.run_offsets(term_doc_keys)
    term_indices, doc_indices = np.divmod(term_doc_keys[run_offsets[:-1]], len(doc_ids))
    return _packed(
        doc_ids,
        doc_lengths,
        terms,
        np.bincount(term_indices),
        doc_indices,
        np.diff(run_offsets),
    )


def _purge_deleted_documents(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Rewrite segments without the ids in their ``gone`` column, dropping any that become empty."""
    for batch in batches:
        for row_index in range(len(batch)):
            segment = {name: batch[name][row_index] for name in batch.column_names}
            doc_ids, deleted_ids, doc_lengths, doc_freqs = (
                segment[name].values.to_numpy()
                for name in ("ids", "gone", "lengths", "holders")
            )
            if not (doc_mask := ~np.isin(doc_ids, deleted_ids)).any():
                continue
            doc_indices, term_freqs = _decode_postings(segment, doc_freqs.sum())
            posting_mask = doc_mask[doc_indices]
            term_indices, doc_freqs = np.unique(
                arrays.lengths_to_segment_ids(doc_freqs)[posting_mask],
                return_counts=True,
            )
            terms = segment["terms"].values.take(term_indices)
            new_doc_indices = np.cumsum(doc_mask) - 1
            postings = (
                new_doc_indices[doc_indices[posting_mask]],
                term_freqs[posting_mask],
            )
            yield _packed(
                doc_ids[doc_mask], doc_lengths[doc_mask], terms, doc_freqs, *postings
            )


def _packed(
    doc_ids: np.ndarray,
    doc_lengths: np.ndarray,
    terms: pa.Array,
    doc_freqs: np.ndarray,
    doc_indices: np.ndarray,
    term_freqs: np.ndarray,
) -> pa.RecordBatch:
    list_columns = {
        "ids": doc_ids,
        "lengths": doc_lengths,
        "terms": terms,
        "holders": doc_freqs,
    }
    return pa.record_batch(
        {
            "block": arrays.splitmix64_mix(doc_ids[:1].view(np.uint64)).view(np.int64),
            "n_documents": [np.count_nonzero(doc_lengths)],
            "n_terms": [doc_lengths.sum()],
            **{
                name: arrays.list_array(values, [0, len(values)])
                for name, values in list_columns.items()
            },
            "documents": [_downcast_to_bytes(doc_indices)],
            "frequencies": [_downcast_to_bytes(term_freqs)],
        }
    )


def _occurrences(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Tokenise ``texts`` and return the distinct terms, their occurrences and tokens per text.

    Each occurrence is encoded as ``term_index * len(texts) + doc_index``.
    """
    data, offsets = arrays.flatten_bytes(texts)
    normalised = arrays.binary_array(
        data.tobytes().translate(_NORMALISATION_TABLE), offsets
    ).view(pa.string())
    normalised = pc.ascii_trim_whitespace(normalised)
    tokens = pc.ascii_split_whitespace(
        pc.if_else(pc.equal(normalised, ""), None, normalised)
    )
    doc_lengths = tokens.value_lengths().fill_null(0).to_numpy().astype(np.int64)
    terms, term_indices = arrays.distinct(tokens.flatten())
    return (
        terms,
        term_indices * np.int64(len(texts))
        + arrays.lengths_to_segment_ids(doc_lengths),
        doc_lengths,
    )


def _downcast_to_bytes(values: np.ndarray) -> bytes:
    return values.astype(np.min_scalar_type(values.max(initial=0))).tobytes()


def _decode_postings(segment: dict[str, pa.Scalar], count: int) -> list[np.ndarray]:
    """Decode a segment's document indices and term frequencies, keeping their stored dtypes.

    ``count`` is the total number of postings in the segment.
    """
    buffers = (segment[name].as_buffer() for name in ("documents", "frequencies"))
    return [
        np.frombuffer(buffer, f"u{buffer.size // count if count else 1}")
        for buffer in buffers
    ]


def _search_segment(
    scoring: Bm25,
    n_documents: int,
    n_terms: int,
    queries: pa.Table,
    segment: dict[str, pa.Scalar],
    leaders: list[TopKBuffer],
) -> None:
    query_terms = arrays.to_contiguous_array(queries["terms"])
    terms, weights = query_terms.flatten().flatten()
    term_indices = pc.index_in(terms, segment["terms"].values).fill_null(-1).to_numpy()
    match_positions = np.flatnonzero(term_indices >= 0)
    if not len(match_positions):
        return
    doc_freqs = segment["holders"].values.to_numpy()
    matched_terms, list_indices = np.unique(
        term_indices[match_positions], return_inverse=True
    )
    longest_first = np.argsort(-doc_freqs[matched_terms])
    matched_terms = matched_terms[longest_first]
    list_indices = np.argsort(longest_first)[list_indices]

    offsets = arrays.lengths_to_offsets(doc_freqs)
    posting_indices = arrays.ranges(offsets[matched_terms], doc_freqs[matched_terms])
    doc_indices, term_freqs = (
        values[posting_indices].astype(np.int64)
        for values in _decode_postings(segment, offsets[-1])
    )
    length_norms = scoring.damping(
        segment["lengths"].values.to_numpy(), n_documents, n_terms
    )
    impacts = scoring.impacts(term_freqs, length_norms[doc_indices])
    impact_lists = ImpactLists(
        segment["ids"].values.to_numpy(), doc_freqs[matched_terms], doc_indices, impacts
    )

    weights = weights.to_numpy()[match_positions]
    query_offsets = np.searchsorted(
        match_positions,
        arrays.lengths_to_offsets(query_terms.value_lengths().to_numpy()),
    )
    for top_k, start, end in zip(leaders, query_offsets, query_offsets[1:]):
        if start < end:
            impact_lists.search(list_indices[start:end], weights[start:end], top_k)
