import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortspark.llm.language_model import score_documents
from cohortspark.llm.mixture import NUM_LOG2_BINS, learn_weights
from cohortspark.llm.queries import language_model_scores
from cohortspark.session import create_small_dataframe
from tests.compare import assert_rows
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    make_random_text,
    split_words,
    normalize_rows,
)

START, END = object(), object()


class ReferenceModel:
    """In-memory reference implementation of the n-gram model with given interpolation weights."""

    def __init__(self, train_texts: list[str], order: int, weights: np.ndarray):
        self.order, self.weights = order, weights
        ngrams = [ngram for text in train_texts for ngram in self.grams(text)]
        self.counts = Counter(ngram[i:] for ngram in ngrams for i in range(order))
        self.contexts = Counter(ngram[i:-1] for ngram in ngrams for i in range(order))
        self.vocabulary = {ngram[-1] for ngram in ngrams}

    def grams(self, text: str) -> list[tuple]:
        tokens = [START] * (self.order - 1) + split_words(text) + [END]
        return list(zip(*(tokens[i:] for i in range(self.order))))

    def probability(self, ngram: tuple) -> float:
        suffixes = [
            ngram[-n:] for n in range(1, self.order + 1) if self.contexts[ngram[-n:-1]]
        ]
        log2_bin = (
            self.contexts[suffixes[-1][:-1]].bit_length() - 1
            if len(suffixes) > 1
            else 0
        )
        estimates = [
            self.counts[suffix] / self.contexts[suffix[:-1]] for suffix in suffixes
        ]
        estimates.insert(0, 1 / (len(self.vocabulary) + 1))
        return sum(
            w * p
            for w, p in zip(
                self.weights[len(suffixes) * NUM_LOG2_BINS + log2_bin], estimates
            )
        )

    def scores(self, text: str) -> tuple:
        counts = [self.counts[ngram[-1:]] for ngram in self.grams(text)]
        denominator = self.contexts[()] + len(self.vocabulary) + 1
        base_score = sum(math.log10((count + 1) / denominator) for count in counts)
        score = sum(math.log10(self.probability(ngram)) for ngram in self.grams(text))
        return len(counts), sum(map(bool, counts)), base_score, score


@pytest.mark.parametrize(("order", "block_bytes"), [(3, 30_000), (1, 1 << 20)])
def test_scores_match_reference_model(spark, order, block_bytes):
    rng = random.Random(2)
    rows = make_edge_case_rows() + [
        (i, f"once upon a time {make_random_text(rng, 50)}") for i in range(60)
    ]
    train_filter = F.when(F.col("doc_id") != 3, F.col("doc_id") % 4 != 0)
    result = score_documents(
        documents(spark, rows), train_filter, order, 0.3, block_bytes=block_bytes
    )

    rows = [
        (doc_id, doc_id != 3 and doc_id % 4 != 0, text)
        for doc_id, text in normalize_rows(rows)
    ]
    reference = ReferenceModel(
        [text for _, is_train, text in rows if is_train], order, result.weights
    )
    assert_rows(
        result.scores,
        [(i, is_train, *reference.scores(text)) for i, is_train, text in rows],
    )
    assert result.training[1:] == (reference.contexts[()], len(reference.vocabulary))
    for context in [(START, START), ("once", "upon"), ("unseen", "a"), ("a", "unseen")]:
        ngrams = [
            (*context, token)[-order:] for token in [*reference.vocabulary, "unseen"]
        ]
        assert sum(map(reference.probability, ngrams)) == pytest.approx(1)


def test_learn_weights_recovers_true_mixture_weights(spark):
    bucket = 2 * NUM_LOG2_BINS + 3
    estimates = np.array([[0.9, 0.05, 0.05], [0.05, 0.9, 0.05], [0.05, 0.05, 0.9]])
    true_weights = np.array([0.1, 0.3, 0.6])
    rows = [
        (bucket, round(1e6 * row @ true_weights), row.tolist()) for row in estimates
    ]
    events = create_small_dataframe(
        spark, rows, "bucket long, count long, estimates array<double>"
    )
    weights = learn_weights(events, order=2)
    assert weights[bucket] == pytest.approx(true_weights, abs=0.005)
    assert weights[bucket + 1].tolist() == weights[bucket].tolist()
    assert weights[NUM_LOG2_BINS].tolist() == [0.5, 0.5, 0]


@pytest.mark.parametrize("rows", [[], [(1, "two words"), (2, None)]])
def test_log_probability_is_zero_without_training_rows(spark, rows):
    result = score_documents(documents(spark, rows), F.lit(False))
    assert [(row.n_known, row.score) for row in result.scores.collect()] == [
        (0, 0.0)
    ] * len(rows)


def test_model_outperforms_unigram_baseline_on_held_out_documents(spark, small_data):
    rows = language_model_scores(spark, small_data).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 7 == 2) for row in rows
    )
    assert rows[0].train_tokens == sum(row.n_tokens for row in rows if not row.held_out)
    gains = [row.score - row.base_score for row in rows if row.held_out]
    assert np.mean(np.array(gains) > 0) > 0.9
