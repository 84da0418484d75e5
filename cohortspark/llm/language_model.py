"""Score documents with an n-gram model smoothed by deleted interpolation (Jelinek-Mercer).

A token's probability interpolates a uniform distribution with the maximum-likelihood estimates of
every order. The weights depend on the count of its longest known context. They are learned by
expectation-maximisation on training documents that are held out of the counts for that purpose.

N-grams are never pruned or collected into one table: each block of documents looks up its own
n-grams in sharded counts, one order per job. Unigrams are keyed by the word itself and longer
n-grams by 64-bit fingerprints, each with a collision probability near (number of n-grams) / 2^64.
"""

from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortspark.llm.arrays import (
    distinct,
    lengths_to_offsets,
    splitmix64_mix,
    representative_indices,
    sorted_distinct,
    to_contiguous_array,
)
from cohortspark.llm.blocks import (
    BLOCK_BYTES,
    gather_responses,
    choose_block_count,
    assign_block,
    by_number,
    sort_block_rows,
    count_request_items,
    items,
    questions,
    build_responses,
    total_text_bytes,
    sum_by_index,
)
from cohortspark.llm.corpus import freeing_shuffles, texts
from cohortspark.llm.mixture import assign_context_buckets, learn_weights
from cohortspark.sources.scratch import Scratch, materialise

# All documents in a block have the same role.
_ROLES = _RETAINED, _DELETED, _UNSEEN = range(3)

_COUNTS_SCHEMA = """
    block int, shard int, total array<long>, retained array<long>,
    role int, n_distinct long, n_total long
"""
_EVENTS_SCHEMA = "bucket long, count long, estimates array<double>"
_SCORES_SCHEMA = """
    doc_id long, trained boolean, n_tokens long, n_known long, base_score double, score double
"""


class CorpusSize(NamedTuple):
    """The document count, token count and vocabulary size of a corpus."""

    documents: int
    tokens: int
    vocabulary: int


@dataclass(frozen=True)
class ScoredCorpus:
    """Document scores, with the training set size and the learned interpolation weights.

    ``scores`` has one row per input row: ``doc_id``; ``trained``; ``n_tokens``; ``n_known``, the
    number of tokens seen in training; ``score``, the log10 probability of the text; and
    ``base_score``, the same under an add-one unigram model. See ``mixture.learn_weights`` for the
    layout of ``weights``.
    """

    scores: DataFrame
    training: CorpusSize
    weights: np.ndarray


def score_documents(
    docs: DataFrame,
    train: Column,
    order: int = 3,
    held_out_fraction: float = 0.05,
    *,
    block_bytes: int = BLOCK_BYTES,
) -> ScoredCorpus:
    """Fit the model on rows where ``train`` is true, and score every row.

    Text is split on ASCII whitespace, A-Z is lowercased, and an end token is appended, so an empty
    or null text has one token. Rows are not deduplicated. ``held_out_fraction`` of the training
    documents is used to tune the weights, then added back to the counts for scoring. With no
    training rows, every text has probability 1. Very long texts are not truncated.

    A training document is scored with counts that include its own n-grams, so it scores far higher
    than an unseen one. Only compare scores within the same group.
    """
    if order < 1 or not 0 <= held_out_fraction < 1:
        raise ValueError(
            "order must be positive, and deleted_share at least 0 and below 1."
        )
    spark = docs.sparkSession
    unit_hash = F.pmod(F.xxhash64("doc_id", F.lit("deleted")), 2**20) / 2**20
    role = F.when(
        train, F.when(unit_hash < held_out_fraction, _DELETED).otherwise(_RETAINED)
    )
    df = texts(docs, role.otherwise(_UNSEEN).alias("role"))
    role_stats = df.groupBy("role").agg(F.count("*"), total_text_bytes()).collect()
    sizes = dict.fromkeys(_ROLES, (0, 0)) | {role: size for role, *size in role_stats}
    block_counts = [
        choose_block_count(spark, sizes[role][1], block_bytes) for role in _ROLES
    ]
    offset, num_blocks = (
        F.lit(values)[F.col("role")]
        for values in (lengths_to_offsets(block_counts).tolist(), block_counts)
    )
    df, shards = df.withColumn("block", offset + assign_block(num_blocks)), sum(
        block_counts
    )

    with freeing_shuffles(spark), Scratch(spark) as scratch:
        # The highest order has the largest shuffle, so run it before any counts use disk space.
        counts = reduce(
            DataFrame.union,
            [_lookup_ngram_counts(df, n, shards) for n in range(order, 0, -1)],
        )
        training_size, retained_size = _compute_corpus_sizes(
            counts, sizes[_RETAINED][0], sizes[_DELETED][0]
        )
        events = _cogroup_with_counts(
            df.filter(_has_role(_DELETED)),
            counts.filter(_has_role(_DELETED)).withColumnRenamed("retained", "count"),
            lambda block, responses: block.held_out_events(
                responses, order, retained_size
            ),
            shards,
            _EVENTS_SCHEMA,
        )
        weights = learn_weights(scratch.materialise(events), order)
    scores = _cogroup_with_counts(
        df,
        counts.withColumnRenamed("total", "count"),
        lambda block, responses: block.scores(responses, order, training_size, weights),
        shards,
        _SCORES_SCHEMA,
    )
    return ScoredCorpus(scores, training_size, weights)


def _has_role(role: int) -> Column:
    return F.col("role") == role


def _lookup_ngram_counts(df: DataFrame, order: int, shards: int) -> DataFrame:
    """Look up the training counts of each block's distinct n-grams of the given order."""
    key_type = "binary" if order == 1 else "long"
    requests = by_number(df, "block", shards).applyInArrow(
        lambda documents: _TokenBlock(documents, shards).questions(order),
        f"role int, block int, shard int, key array<{key_type}>, count array<int>",
    )
    counts = materialise(
        by_number(requests, "shard", shards).applyInArrow(_sum_counts, _COUNTS_SCHEMA)
    )
    return counts.withColumn("order", F.lit(order))


def _sum_counts(asked: pa.Table) -> pa.Table:
    """Sum counts per key with and without held-out documents, and add per-row partial totals."""
    keys = items(asked, "key")
    _, inverse = (sorted_distinct if pa.types.is_integer(keys.type) else distinct)(keys)
    lengths = count_request_items(asked)
    roles = asked["role"].to_numpy()
    counts = items(asked, "count").to_numpy() * np.repeat(roles != _UNSEEN, lengths)
    is_held_out = np.repeat(roles == _DELETED, lengths)
    total = sum_by_index(inverse, counts)
    retained = sum_by_index(inverse, counts * ~is_held_out)

    distinct_flags = np.zeros(len(inverse), np.int64)
    distinct_flags[representative_indices(inverse)] = total > 0
    starts = lengths_to_offsets(lengths)[:-1]
    return (
        build_responses(
            asked, total=total[inverse], retained=retained[inverse] * is_held_out
        )
        .append_column("role", asked["role"])
        .append_column("n_distinct", [np.add.reduceat(distinct_flags, starts)])
        .append_column("n_total", [np.add.reduceat(counts, starts, dtype=np.int64)])
    )


def _compute_corpus_sizes(
    counts: DataFrame, num_retained: int, num_held_out: int
) -> tuple[CorpusSize, CorpusSize]:
    """Return the sizes of the full training set and its retained subset.

    Both use the same vocabulary size, so they have the same uniform probability.
    """
    totals = counts.filter(F.col("order") == 1).select(
        F.sum("n_distinct"),
        F.sum("n_total"),
        F.sum(F.when(_has_role(_RETAINED), F.col("n_total"))),
    )
    vocab_size, total_tokens, retained_tokens = (value or 0 for value in totals.first())
    return (
        CorpusSize(num_retained + num_held_out, total_tokens, vocab_size),
        CorpusSize(num_retained, retained_tokens, vocab_size),
    )


def _cogroup_with_counts(
    df: DataFrame, counts: DataFrame, func, shards: int, schema: str
) -> DataFrame:
    grouped_counts = by_number(
        counts.select("block", "shard", "order", "count"), "block", shards
    )
    return (
        by_number(df, "block", shards)
        .cogroup(grouped_counts)
        .applyInArrow(
            lambda documents, responses: func(
                _TokenBlock(documents, shards), responses
            ),
            schema,
        )
    )


class _TokenBlock:
    """The tokens of a block of documents, flattened into one sequence."""

    def __init__(self, documents: pa.Table, shards: int):
        documents = sort_block_rows(documents)
        self._number = documents["block"][0].as_py()
        self._shards = shards
        self._role = documents["role"][0]
        self._doc_ids = documents["doc_id"]
        # A trailing space makes the split emit one empty string, which serves as the end token.
        padded = pc.binary_join_element_wise(
            documents["text"].cast(pa.string()), "", " "
        )
        tokens = to_contiguous_array(
            pc.ascii_split_whitespace(pc.ascii_ltrim_whitespace(pc.ascii_lower(padded)))
        )
        self._lengths = tokens.value_lengths().to_numpy().astype(np.int64)
        self._starts = lengths_to_offsets(self._lengths)[:-1]
        self._words, self._word_of = distinct(tokens.flatten().cast(pa.binary()))
        hashes = map(
            xxhash.xxh3_64_intdigest, self._words.to_numpy(zero_copy_only=False)
        )
        self._word_hashes = np.fromiter(hashes, np.uint64, len(self._words))

    def questions(self, order: int) -> pa.Table:
        keys, shards, inverse = self._grams(order)
        counts = np.bincount(inverse).astype(np.int32)
        requests = questions(self._number, shards, key=keys, count=counts)
        return requests.add_column(0, "role", pa.repeat(self._role, len(requests)))

    def held_out_events(
        self, responses: pa.Table, order: int, size: CorpusSize
    ) -> pa.Table:
        """Return the context bucket, count and probability estimates of each distinct n-gram."""
        buckets, estimates = self._estimates(self._counts(responses, order), size)
        *_, inverse = self._grams(order)
        indices = representative_indices(inverse)
        flat = np.column_stack([estimate[indices] for estimate in estimates]).ravel()
        lists = pa.FixedSizeListArray.from_arrays(flat, order + 1).cast(
            pa.list_(pa.float64())
        )
        return pa.table(
            {
                "bucket": buckets[indices],
                "count": np.bincount(inverse),
                "estimates": lists,
            }
        )

    def scores(
        self, responses: pa.Table, order: int, size: CorpusSize, weights: np.ndarray
    ) -> pa.Table:
        counts = self._counts(responses, order)
        buckets, estimates = self._estimates(counts, size)
        interpolated = sum(
            weights[buckets, i] * estimate for i, estimate in enumerate(estimates)
        )
        add_one = (counts[0] + 1) / (size.tokens + size.vocabulary + 1)
        return pa.table(
            {
                "doc_id": self._doc_ids,
                "trained": np.full(len(self._starts), self._role.as_py() != _UNSEEN),
                "n_tokens": self._lengths,
                "n_known": np.add.reduceat(counts[0] > 0, self._starts, dtype=np.int64),
                "base_score": np.add.reduceat(np.log10(add_one), self._starts),
                "score": np.add.reduceat(np.log10(interpolated), self._starts),
            }
        )

    def _grams(self, order: int) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        """Return distinct n-grams, their shards, and the index of the one ending at each token."""
        if order == 1:
            return self._words, self._word_hashes % self._shards, self._word_of
        fingerprints = hashes = self._word_hashes[self._word_of]
        for _ in range(order - 1):
            fingerprints = (
                splitmix64_mix(self._previous(fingerprints, at_start=1)) + hashes
            )
        keys, inverse = sorted_distinct(pa.array(fingerprints.view(np.int64)))
        return keys, keys.to_numpy().view(np.uint64) % self._shards, inverse

    def _counts(self, responses: pa.Table, order: int) -> list[np.ndarray]:
        """Return the count of the n-gram ending at each token, for every order."""
        counts = []
        for n in range(1, order + 1):
            _, shards, inverse = self._grams(n)
            order_responses = responses.filter(pc.equal(responses["order"], n))
            counts.append(gather_responses(order_responses, shards, "count")[inverse])
        return counts

    def _estimates(
        self, counts: list[np.ndarray], size: CorpusSize
    ) -> tuple[np.ndarray, list[np.ndarray]]:
        """Return each token's context bucket and its uniform and per-order probability estimates.

        A context is the (n-1)-gram ending at the previous token. Every word has a successor, so a
        context's count equals its count as an n-gram.
        """
        context_counts = [np.broadcast_to(size.tokens, counts[0].shape)]
        context_counts += [
            self._previous(lower, at_start=size.documents) for lower in counts[:-1]
        ]
        uniform = np.broadcast_to(1 / (size.vocabulary + 1), counts[0].shape)
        mle_probs = [
            count / np.maximum(total, 1) for count, total in zip(counts, context_counts)
        ]
        return assign_context_buckets(context_counts), [uniform, *mle_probs]

    def _previous(self, values: np.ndarray, at_start: int) -> np.ndarray:
        shifted = np.roll(values, 1)
        shifted[self._starts] = at_start
        return shifted
