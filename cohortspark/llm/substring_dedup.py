"""Deduplicate substrings across documents using a suffix array sharded across tasks.

Runs in three passes, each over blocks of bounded size:

1. Count anchors. A window whose anchor occurs once in the corpus cannot repeat and is skipped.
2. Shuffle the remaining windows, grouped into stretches, to their anchor's shard. Each shard builds
   a suffix array by deep-shallow sorting, which makes equal windows adjacent.
3. Remove the windows that also occur in a document with a lower ``doc_id``.

Hashes are used only for partitioning. Duplicates are confirmed by comparing bytes.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortspark.llm.arrays import (
    binary_array,
    bit_length,
    slice_by_size,
    flatten_bytes,
    list_array,
    lengths_to_offsets,
    lengths_to_segment_ids,
    ranges,
    run_offsets,
    sorted_distinct,
)
from cohortspark.llm.blocks import (
    BLOCK_BYTES,
    gather_responses,
    choose_block_count,
    assign_block,
    by_number,
    sort_block_rows,
    items,
    questions,
    build_responses,
    total_text_bytes,
    sum_by_index,
)
from cohortspark.llm.corpus import freeing_shuffles, texts
from cohortspark.llm.stretches import CandidateStretches, find_stretches
from cohortspark.llm.suffix_sort import deep_shallow_sort
from cohortspark.sources.scratch import materialise

# Anchors with more stretches than this are skewed, so their windows are rehashed across all shards.
ANCHOR_SKEW_THRESHOLD = 10_000

_STRETCHES_PER_SORT = 4096

_ANCHORS_SCHEMA = "block int, shard int, anchor array<int>, count array<int>"
_STRETCHES_SCHEMA = (
    "block int, shard int, anchor array<int>, doc_id array<long>, text array<binary>"
)
_RESPONSES_SCHEMA = "block int, shard int, value array<long>"
_RESULT_SCHEMA = """
    doc_id long, n_bytes long, n_removed long, spans array<struct<start: long, end: long>>,
    kept binary
"""


def remove_repeated_substrings(
    docs: DataFrame,
    min_bytes: int = 50,
    *,
    block_bytes: int = BLOCK_BYTES,
    crowded_stretches: int = ANCHOR_SKEW_THRESHOLD,
) -> DataFrame:
    """Remove every substring of ``min_bytes`` bytes that also occurs under a lower ``doc_id``.

    Returns, for each row, ``doc_id``, ``n_bytes``, ``n_removed``, the maximal removed ``spans`` as
    half-open UTF-8 byte ranges, and the ``kept`` bytes. A span may split a multi-byte character.

    Matches are found in the original input and never cross document boundaries. Repeats within one
    document, or between rows that share a ``doc_id``, are preserved. Nothing is removed from null
    or empty texts or those shorter than ``min_bytes``, and very long texts are searched in full.
    The keyword-only arguments affect only speed and memory use.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be positive.")
    spark, texts_df = docs.sparkSession, texts(docs)
    n_blocks = choose_block_count(
        spark, texts_df.select(total_text_bytes()).first()[0], block_bytes
    )
    by_block, by_shard = (
        partial(by_number, column=c, count=n_blocks) for c in ("block", "shard")
    )
    blocks = by_block(texts_df.withColumn("block", assign_block(n_blocks)))
    make_deduplicator = partial(
        _BlockDeduplicator, length=min_bytes, shards=n_blocks, crowded=crowded_stretches
    )

    with freeing_shuffles(spark):
        anchors_df = blocks.applyInArrow(
            lambda documents: make_deduplicator(documents).anchors(), _ANCHORS_SCHEMA
        )
        counts_df = materialise(
            by_shard(anchors_df).applyInArrow(_count_anchors, _RESPONSES_SCHEMA)
        )
        stretches_df = blocks.cogroup(by_block(counts_df)).applyInArrow(
            lambda documents, responses: make_deduplicator(documents).shared_stretches(
                responses
            ),
            _STRETCHES_SCHEMA,
        )
        masks_df = materialise(
            by_shard(stretches_df).applyInArrow(
                lambda requests: _find_repeats(requests, min_bytes), _RESPONSES_SCHEMA
            )
        )
    responses_df = counts_df.withColumn("is_mask", F.lit(False)).union(
        masks_df.select("*", F.lit(True))
    )
    return blocks.cogroup(by_block(responses_df)).applyInArrow(
        lambda documents, responses: make_deduplicator(documents).without_repeats(
            responses
        ),
        _RESULT_SCHEMA,
    )


class _BlockDeduplicator:
    """Per-block logic for each of the three deduplication passes."""

    def __init__(self, documents: pa.Table, length: int, shards: int, crowded: int):
        documents = sort_block_rows(documents)
        self._length = length
        self._shards = shards
        self._crowded = crowded
        self._number = documents["block"][0].as_py()
        self._doc_ids = documents["doc_id"].to_numpy()
        self._data, self._offsets = flatten_bytes(documents["text"])
        self._stretches = find_stretches(self._data, self._offsets, length)
        anchors, self._anchor_of = sorted_distinct(pa.array(self._stretches.anchor))
        self._anchors = anchors.to_numpy()

    def anchors(self) -> pa.Table:
        counts = np.bincount(self._anchor_of).astype(np.int32)
        return self._ask(self._anchors, count=counts)

    def shared_stretches(self, counts: pa.Table) -> pa.Table:
        pieces = self._candidates(counts).sent
        return self._ask(
            pieces.firsts.anchor,
            doc_id=self._doc_ids[pieces.firsts.row],
            text=pieces.texts,
        )

    def without_repeats(self, responses: pa.Table) -> pa.Table:
        is_mask = responses["is_mask"].to_numpy()
        candidates = self._candidates(responses.filter(~is_mask))
        shards = self._shard_of(candidates.sent.firsts.anchor)
        masks = candidates.masks(
            gather_responses(responses.filter(is_mask), shards, "value"), self._doc_ids
        )

        # All windows in a stretch overlap, so the first and last repeated windows cover the rest.
        matched = candidates.stretches.take(masks != 0)
        masks = masks[masks != 0]
        starts = matched.start + bit_length(masks & -masks) - 1
        return self._cut(
            matched.row, starts, matched.start + bit_length(masks) - 1 + self._length
        )

    def _candidates(self, counts: pa.Table) -> CandidateStretches:
        corpus_counts = gather_responses(counts, self._shard_of(self._anchors), "value")
        shared = self._stretches.take(corpus_counts[self._anchor_of] > 1)
        skewed_anchors = self._anchors[corpus_counts > self._crowded]
        return CandidateStretches(shared, skewed_anchors, self._data, self._length)

    def _cut(self, rows: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Table:
        """Merge sorted byte ranges that overlap or are adjacent, and remove them from the texts."""
        is_boundary = np.ones(len(rows) + 1, bool)
        is_boundary[1:-1] = (rows[1:] != rows[:-1]) | (starts[1:] > ends[:-1])
        rows = rows[is_boundary[:-1]]
        starts = starts[is_boundary[:-1]]
        ends = ends[is_boundary[1:]]

        sizes = np.diff(self._offsets)
        doc_offsets = self._offsets[rows]
        n_removed = np.bincount(rows, ends - starts, len(sizes)).astype(np.int64)
        spans = pa.StructArray.from_arrays(
            [starts - doc_offsets, ends - doc_offsets], ["start", "end"]
        )
        segment_sizes = np.diff(
            np.column_stack([starts, ends]).ravel(), prepend=0, append=len(self._data)
        )
        kept_bytes = self._data[
            np.repeat(np.arange(len(segment_sizes)) % 2 == 0, segment_sizes)
        ]
        return pa.table(
            {
                "doc_id": self._doc_ids,
                "n_bytes": sizes,
                "n_removed": n_removed,
                "spans": list_array(
                    spans, lengths_to_offsets(np.bincount(rows, minlength=len(sizes)))
                ),
                "kept": binary_array(kept_bytes, lengths_to_offsets(sizes - n_removed)),
            }
        )

    def _ask(self, anchors: np.ndarray, **columns) -> pa.Table:
        # An anchor's high 32 bits select the shard, and only its low 32 bits are sent.
        # A collision just adds extra windows to a sort.
        low_bits = anchors.astype(np.int32)
        return questions(
            self._number, self._shard_of(anchors), anchor=low_bits, **columns
        )

    def _shard_of(self, anchors: np.ndarray) -> np.ndarray:
        return (anchors >> 32) % self._shards


def _count_anchors(asked: pa.Table) -> pa.Table:
    _, anchor_indices = sorted_distinct(items(asked, "anchor"))
    return build_responses(
        asked,
        value=sum_by_index(anchor_indices, items(asked, "count").to_numpy())[
            anchor_indices
        ],
    )


def _find_repeats(asked: pa.Table, length: int) -> pa.Table:
    """Return a bitmask per requested stretch of the windows also found under a lower ``doc_id``."""
    anchors, doc_ids = (items(asked, name).to_numpy() for name in ("anchor", "doc_id"))
    strings = items(asked, "text")
    anchor_order = np.argsort(anchors)
    bucket_offsets = run_offsets(anchors[anchor_order])
    masks = np.zeros(len(anchors), np.int64)
    for chunk in slice_by_size(np.diff(bucket_offsets), _STRETCHES_PER_SORT):
        offsets = bucket_offsets[chunk.start : chunk.stop + 1]
        indices = anchor_order[offsets[0] : offsets[-1]]
        masks[indices] = _compute_repeat_masks(
            strings.take(indices), doc_ids[indices], offsets - offsets[0], length
        )
    return build_responses(asked, value=masks)


def _compute_repeat_masks(
    strings: pa.Array, doc_ids: np.ndarray, bucket_offsets: np.ndarray, length: int
) -> np.ndarray:
    text, offsets = flatten_bytes(strings)
    window_counts = np.diff(offsets) - length + 1
    bucket_sizes = np.diff(lengths_to_offsets(window_counts)[bucket_offsets])
    suffixes, is_repeat = deep_shallow_sort(
        text, ranges(offsets[:-1], window_counts), bucket_sizes, length
    )

    stretch_ids = lengths_to_segment_ids(np.diff(offsets))[suffixes]
    min_doc_ids = np.minimum.reduceat(doc_ids[stretch_ids], np.flatnonzero(~is_repeat))
    in_later_doc = doc_ids[stretch_ids] > min_doc_ids[np.cumsum(~is_repeat) - 1]
    return sum_by_index(stretch_ids, in_later_doc << (suffixes - offsets[stretch_ids]))
