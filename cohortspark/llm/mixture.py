"""Learn mixture weights per context-frequency bucket with expectation-maximisation (EM)."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortspark.session import create_small_dataframe

# Contexts of each length are bucketed by the log2 of their count.
NUM_LOG2_BINS = 64

# EM stops when an iteration improves the per-token log-likelihood by at most this many nats.
CONVERGENCE_TOLERANCE = 1e-4


def assign_context_buckets(context_counts: Sequence[np.ndarray]) -> np.ndarray:
    """Assign each token a bucket from the counts of its contexts of 0, 1, ... words.

    The bucket encodes the number of n-gram orders with an observed context, and the log2 count of
    the longest observed context.
    """
    buckets = np.where(context_counts[0] > 0, NUM_LOG2_BINS, 0)
    for n_orders, counts in enumerate(context_counts[1:], start=2):
        buckets = np.where(
            counts > 0, n_orders * NUM_LOG2_BINS + np.frexp(counts)[1] - 1, buckets
        )
    return buckets


def learn_weights(events: DataFrame, order: int) -> np.ndarray:
    """Fit weights that maximise held-out likelihood, using one aggregation per EM iteration.

    ``events`` has ``bucket``, ``count`` and ``estimates`` (the floor probability, then one per
    order). The result has one row per bucket and one column per estimate. Orders with an unseen
    context get weight 0 so that probabilities sum to 1. A pseudo-count of one keeps all other
    weights positive. Empty buckets inherit the weights of the next lower-frequency bucket.
    """
    orders_seen = np.arange((order + 1) * NUM_LOG2_BINS) // NUM_LOG2_BINS
    prior = (np.arange(order + 1) <= orders_seen[:, None]) / (orders_seen[:, None] + 1)
    weights, prev_log_likelihood = prior, -np.inf
    while True:
        expected_counts, log_likelihood = _expectation_step(events, weights)
        weights = (expected_counts + prior) / (
            expected_counts.sum(axis=1, keepdims=True) + 1
        )
        if (
            log_likelihood - prev_log_likelihood
            <= CONVERGENCE_TOLERANCE * expected_counts.sum()
        ):
            break
        prev_log_likelihood = log_likelihood
    for bucket in np.flatnonzero(~expected_counts.any(axis=1)):
        if bucket % NUM_LOG2_BINS:
            weights[bucket] = weights[bucket - 1]
    return weights


def _expectation_step(
    events: DataFrame, weights: np.ndarray
) -> tuple[np.ndarray, float]:
    """Return the expected event counts per bucket and estimate, and the total log-likelihood."""
    weights_df = create_small_dataframe(
        events.sparkSession,
        enumerate(weights.tolist()),
        "bucket long, weights array<double>",
    )
    terms = [
        F.col("weights")[i] * F.col("estimates")[i] for i in range(weights.shape[1])
    ]
    mixture_prob, count = sum(terms), F.col("count")
    bucket_sums = (
        events.join(F.broadcast(weights_df), "bucket")
        .groupBy("bucket")
        .agg(
            F.sum(count * F.log(mixture_prob)),
            *(F.sum(count * term / mixture_prob) for term in terms)
        )
    )
    expected_counts = np.zeros_like(weights)
    log_likelihood = 0.0
    for bucket, bucket_log_likelihood, *component_counts in sorted(
        bucket_sums.collect()
    ):
        expected_counts[bucket] = component_counts
        log_likelihood += bucket_log_likelihood
    return expected_counts, log_likelihood
