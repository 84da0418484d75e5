"""Toxicity scoring with gradient-boosted trees over dense features and isotonic calibration.

The lexicon used for the features is learned from the same labels as the trees. To avoid target
leakage, each training text's features use an out-of-fold version of the lexicon. One fold is also
held out from tree training for calibration.
"""

import math
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortspark.llm.arrays import list_array, slice_by_bytes
from cohortspark.llm.corpus import freeing_shuffles, texts, select_utf8_texts
from cohortspark.llm.toxicity_features import (
    FEATURE_NAMES,
    Lexicon,
    extract_features,
    count_document_frequencies,
)
from cohortspark.session import create_small_dataframe
from cohortspark.sources.scratch import Scratch

FOLDS = 5

# The minimum number of toxic texts a term must appear in, and the z-score for the Wilson lower
# bound on its toxic rate.
_MIN_SUPPORT = 3
_WILSON_Z = 2.0

_BOOSTING_PARAMS = {
    "stepSize": 0.1,
    "minInstancesPerNode": 3,
    "maxBins": 128,
    "seed": 0,
}
_CALIBRATION_FOLD = 0
_SLICE_BYTES = 8 << 20


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted scorer. If trained on fewer than two classes, it always predicts ``base_rate``."""

    base_rate: float
    lexicon: Lexicon | None = None
    trees: GBTClassificationModel | None = None
    calibration: IsotonicRegressionModel | None = None

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Self:
        """Load a model written by ``save``."""
        base_rate, terms, weights = spark.read.parquet(f"{folder}/lexicon").first()
        if terms is None:
            return cls(base_rate)
        return cls(
            base_rate,
            _build_lexicon(terms, weights),
            GBTClassificationModel.load(f"{folder}/trees"),
            IsotonicRegressionModel.load(f"{folder}/calibration"),
        )

    def save(self, folder: str) -> None:
        """Write the model to a new folder. A partially written model cannot be loaded."""
        row = (self.base_rate, None, None)
        if self.trees is not None:
            self.trees.save(f"{folder}/trees")
            self.calibration.save(f"{folder}/calibration")
            row = (
                self.base_rate,
                self.lexicon.terms.to_pylist(),
                self.lexicon.weights.tolist(),
            )
        schema = "base_rate double, terms array<string>, weights array<array<double>>"
        create_small_dataframe(SparkSession.active(), [row], schema).write.parquet(
            f"{folder}/lexicon"
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id``, ``score`` from 0 to 1 and ``original`` row as a struct.

        The score depends only on the full text. Null and empty texts get the same score.
        """
        texts_df = select_utf8_texts(docs, F.struct("*").alias("original"))
        if self.trees is None:
            return texts_df.select(
                "doc_id", F.lit(self.base_rate).alias("score"), "original"
            )
        features_df = texts_df.withColumn(
            "features", _build_feature_vector(self.lexicon, F.lit(FOLDS))
        )
        scored_df = self.calibration.transform(_with_raw_score(self.trees, features_df))
        return scored_df.select("doc_id", "score", "original")


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_training_rows: int = 200_000,
    n_trees: int = 30,
    depth: int = 3,
) -> ToxicityModel:
    """Fit a model on ``labels`` (``doc_id``, ``toxic``) and the matching texts in ``docs``.

    At most ``max_training_rows`` labelled documents are sampled, by a hash of their id. This bounds
    the size of the id broadcast, the training set and the lexicon, which keeps every qualifying
    term. Labels other than 0 and 1 are ignored, and conflicting labels resolve to 1. The corpus
    texts are scanned once; all later steps use only the sample.
    """
    valid_labels_df = (
        labels.filter(F.col("toxic").cast("double").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max(F.col("toxic").cast("int")).alias("label"))
        .join(docs.select("doc_id"), "doc_id", "semi")
    )
    with Scratch(docs.sparkSession) as scratch:
        examples = _build_training_examples(
            docs, _drawn(valid_labels_df, max_training_rows, scratch), scratch
        )
        label_counts = np.zeros((2, FOLDS), np.int64)
        for label, fold, count in examples.groupBy("label", "fold").count().collect():
            label_counts[label, fold] = count
        base_rate = float(label_counts[1].sum() / max(label_counts.sum(), 1))
        if not np.delete(label_counts, _CALIBRATION_FOLD, axis=1).any(axis=1).all():
            return ToxicityModel(base_rate)

        lexicon = learn_lexicon(examples, base_rate)
        features_df = examples.withColumn(
            "features", _build_feature_vector(lexicon, F.col("fold"))
        ).drop("text")
        features_df = _drawn(features_df, max_training_rows, scratch)
        is_holdout = F.col("fold") == _CALIBRATION_FOLD
        classifier = GBTClassifier(maxIter=n_trees, maxDepth=depth, **_BOOSTING_PARAMS)
        trees = classifier.fit(features_df.filter(~is_holdout))
        calibration = calibrate(_with_raw_score(trees, features_df.filter(is_holdout)))
    return ToxicityModel(base_rate, lexicon, trees, calibration)


def _drawn(df: DataFrame, limit: int, scratch: Scratch) -> DataFrame:
    """Sample up to ``limit`` rows, in an order independent of the input partitioning.

    Rows are prefiltered by hash so that only about twice the limit need to be sorted.
    """
    df = scratch.materialise(df)
    sample_key = F.pmod(F.xxhash64("doc_id"), 2**53) / 2**53
    candidates_df = df.filter(sample_key * df.count() < 2 * limit + 100)
    return scratch.materialise(candidates_df.orderBy(sample_key, "doc_id").limit(limit))


def _build_training_examples(
    docs: DataFrame, sample: DataFrame, scratch: Scratch
) -> DataFrame:
    """Materialise the sampled texts with ``label`` and ``fold``, compacted into a few files."""
    labelled_df = texts(docs).join(F.broadcast(sample), "doc_id")
    # Duplicate texts share a fold, so they cannot leak into each other's out-of-fold lexicon.
    fold = F.pmod(F.xxhash64("text"), FOLDS).alias("fold")
    with freeing_shuffles(docs.sparkSession):
        return scratch.materialise(
            select_utf8_texts(labelled_df, F.col("label"), fold).hint("rebalance")
        )


def learn_lexicon(examples: DataFrame, base_rate: float) -> Lexicon:
    """Learn all terms strongly associated with toxicity from ``text``, ``label`` and ``fold``.

    Version f of the lexicon excludes fold f; the last version uses all folds.
    """

    def count_terms(batches):
        for batch in batches:
            for chunk in slice_by_bytes(batch["text"], _SLICE_BYTES):
                yield count_document_frequencies(
                    batch["text"][chunk], batch["group"][chunk].to_numpy(), 2 * FOLDS
                )

    def count_docs(label: int, excluded_fold: int) -> Column:
        folds = (fold for fold in range(FOLDS) if fold != excluded_fold)
        return F.expr(" + ".join(f"counts[{label * FOLDS + fold}]" for fold in folds))

    weights = [
        _term_weight(count_docs(1, fold), count_docs(0, fold), base_rate)
        for fold in range(FOLDS + 1)
    ]
    term_rows = (
        examples.select("text", (F.col("label") * FOLDS + F.col("fold")).alias("group"))
        .mapInArrow(count_terms, "term string, counts array<long>")
        .groupBy("term")
        .agg(
            F.array(*(F.sum(F.col("counts")[i]) for i in range(2 * FOLDS))).alias(
                "counts"
            )
        )
        .filter(count_docs(1, FOLDS) >= _MIN_SUPPORT)
        .select("term", F.array(*weights).alias("weights"))
        .filter(F.array_max("weights") > 0)
        .collect()
    )
    term_rows.sort()
    return _build_lexicon(
        [row.term for row in term_rows], [row.weights for row in term_rows]
    )


def _build_lexicon(terms: list[str], weights: list[list[float]]) -> Lexicon:
    return Lexicon(
        pa.array(terms, pa.string()), np.array(weights).reshape(-1, FOLDS + 1)
    )


def _term_weight(n_toxic: Column, n_clean: Column, base_rate: float) -> Column:
    """Return the Wilson lower bound on a term's toxic rate.

    Returns 0 unless the term has enough support and the bound is well above ``base_rate``.
    """
    z = _WILSON_Z
    n_texts = F.greatest(n_toxic + n_clean, F.lit(1))
    margin = z * F.sqrt(n_toxic * (n_clean / n_texts) + z * z / 4)
    lower_bound = (n_toxic + z * z / 2 - margin) / (n_texts + z * z)
    return F.when(
        (n_toxic >= _MIN_SUPPORT) & (lower_bound > math.sqrt(base_rate)), lower_bound
    ).otherwise(0.0)


def _build_feature_vector(lexicon: Lexicon, version: Column) -> Column:
    @F.arrow_udf("array<double>")
    def compute_features(text: pa.Array, versions: pa.Array) -> pa.Array:
        chunks = slice_by_bytes(text, _SLICE_BYTES)
        features = [
            extract_features(text[chunk], lexicon, versions[chunk].to_numpy())
            for chunk in chunks
        ]
        return list_array(
            np.vstack(features).ravel(), np.arange(len(text) + 1) * len(FEATURE_NAMES)
        )

    return array_to_vector(compute_features("text", version))


def _with_raw_score(trees: GBTClassificationModel, features_df: DataFrame) -> DataFrame:
    return trees.transform(features_df).withColumn(
        "raw", vector_to_array("probability")[1]
    )


def calibrate(scored_df: DataFrame) -> IsotonicRegressionModel:
    """Fit an isotonic regression from ``raw`` score to ``label``.

    The endpoints (0, 0) and (1, 1) are added to stabilise the fit where data is sparse.
    """
    endpoints_df = create_small_dataframe(
        scored_df.sparkSession, [(0.0, 0), (1.0, 1)], "raw double, label int"
    )
    points_df = scored_df.select("raw", "label").union(endpoints_df)
    return IsotonicRegression(featuresCol="raw", predictionCol="score").fit(points_df)
