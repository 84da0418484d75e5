"""Tests for toxicity scoring. The insults are synthetic test data."""

import math
import random
import re
import string
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from cohortspark.llm.corpus import read_table
from cohortspark.llm.queries import classify_toxicity, toxicity_scores
from cohortspark.llm.toxicity import FOLDS, calibrate, fit_toxicity, learn_lexicon
from cohortspark.llm.toxicity_features import (
    FEATURE_NAMES,
    SECOND_PERSON_WORDS,
    SEED_WORDS,
    Lexicon,
    extract_features,
)
from cohortspark.session import create_small_dataframe
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    make_random_text,
    normalize_rows,
)


def make_labels_df(spark, rows):
    return create_small_dataframe(spark, rows, "doc_id long, toxic int").selectExpr(
        "*", "'clash' AS text"
    )


def collect_features(*texts: str) -> list[dict]:
    lexicon = Lexicon(pa.array(["grub ", "wretch"]), np.array([[0.9], [0.5]]))
    rows = extract_features(pa.array(texts), lexicon, np.zeros(len(texts), int))
    return [dict(zip(FEATURE_NAMES, row)) for row in rows]


def read_word(spelling: str) -> tuple[str, bool]:
    """Return the normalized word and whether it was obfuscated."""
    word = spelling.lower().strip(re.sub("[@$]", "", string.punctuation) + "¡¿«»„“”‘’…")
    shape = "".join("a" if char.isalpha() else char for char in word)
    obfuscation_match = re.search(r"a[0-9@$!*]+a|^[0-9@$]aaa|^a[._-]a[._-]", shape)
    if not (obfuscation_match or re.search(r"([a-z])\1\1", word)):
        return word, False
    substitutions = dict(zip("013457@$!", "oieastasi")) | dict.fromkeys(".-_*", "")
    return (
        re.sub(r"(.)\1\1+", r"\1", "".join(substitutions.get(c, c) for c in word)),
        True,
    )


def get_word_terms(word: str) -> set[str]:
    return {word, *(word[:length] + " " for length in range(3, 8))}


def brute_force_features(text: str, lexicon: dict[str, float]) -> list[float]:
    raw_words = text.split() or [""]
    words, obfuscation_flags = zip(*map(read_word, raw_words))
    weights = [
        max(lexicon.get(term, 0) for term in get_word_terms(word)) for word in words
    ]
    pronoun_positions = [
        i for i, word in enumerate(words) if word in SECOND_PERSON_WORDS
    ]
    insult_positions = [
        i for i, word in enumerate(words) if weights[i] or word in SEED_WORDS
    ]
    distances = [
        min((abs(i - j) for j in pronoun_positions), default=math.inf)
        for i in insult_positions
    ]
    n_words = len(words)
    n_bytes = max(len(text.encode()), 1)
    features = {
        "seed_density": sum(word in SEED_WORDS for word in words) / n_words,
        "lexicon_density": sum(weight > 0 for weight in weights) / n_words,
        "weighted_density": sum(weights) / n_words,
        "strong_density": sum(weight >= 0.75 for weight in weights) / n_words,
        "lexicon_mass": sum(weights),
        "strongest_term": max(weights),
        "second_person_rate": len(pronoun_positions) / n_words,
        "second_person_proximity": 1 / (1 + min(distances, default=math.inf)),
        "addressed_density": sum(distance <= 5 for distance in distances) / n_words,
        "capital_rate": sum("A" <= c <= "Z" for c in text) / n_bytes,
        "shouting_rate": sum(
            s.isupper() and len(w) > 1 for s, w in zip(raw_words, words)
        )
        / n_words,
        "exclamation_rate": sum(c in "!?" for c in text) / n_bytes,
        "punctuation_rate": sum(c in string.punctuation for c in text) / n_bytes,
        "obfuscation_rate": sum(obfuscation_flags) / n_words,
    }
    return [features[name] for name in FEATURE_NAMES]


def test_features_match_brute_force():
    rng = random.Random(15)
    trigger_words = "you ¡Tú! DU idiot, 1D10T! stuuupid m.o.r.o.n $cum sh*t Grubby «wretch» É A 1984 ?!"
    vocabulary = trigger_words.split() + make_random_text(rng, 30).split()
    texts = [
        rng.choice(" \n").join(rng.choices(vocabulary, k=i % 40)) for i in range(300)
    ]
    terms = ["grub ", "wretch", "wre "]
    weights = np.array([[0.9, 0], [0.5, 0.75], [0.6, 0.1]])
    actual = extract_features(
        pa.array(texts), Lexicon(pa.array(terms), weights), np.arange(300) % 2
    )
    for i, text in enumerate(texts):
        lexicon = dict(zip(terms, weights[:, i % 2]))
        assert actual[i] == pytest.approx(brute_force_features(text, lexicon))


def test_lexicon_contains_all_qualifying_terms_with_per_fold_weights(spark):
    rng = random.Random(16)
    toxic_text = " ".join(
        "".join(rng.choices(string.ascii_lowercase, k=8)) for _ in range(5000)
    )
    rows = [
        (f"{make_random_text(rng, 20)} {toxic_text * (i < 9)}", int(i < 12), i % FOLDS)
        for i in range(100)
    ]
    examples_df = create_small_dataframe(
        spark, rows, "text string, label int, fold int"
    ).repartition(3)
    lexicon = learn_lexicon(examples_df, base_rate=0.12)
    assert len(lexicon.terms) > 25_000

    doc_terms = [
        {t for word in row[0].split() for t in get_word_terms(read_word(word)[0])}
        for row in rows
    ]
    for held_out_fold, fold_weights in enumerate(lexicon.weights.T):
        train_rows = [
            (terms, label)
            for terms, (_, label, fold) in zip(doc_terms, rows)
            if fold != held_out_fold
        ]
        doc_freq = Counter(term for terms, _ in train_rows for term in terms)
        expected = {}
        for term, toxic_count in Counter(
            t for terms, label in train_rows if label for t in terms
        ).items():
            n = doc_freq[term]
            p = toxic_count / doc_freq[term]
            lower_bound = (p + 2 / n - 2 * math.sqrt(p * (1 - p) / n + 1 / n**2)) / (
                1 + 4 / n
            )
            if toxic_count >= 3 and lower_bound > math.sqrt(0.12):
                expected[term] = lower_bound
        actual = {
            term: w for term, w in zip(lexicon.terms.to_pylist(), fold_weights) if w
        }
        assert actual == pytest.approx(expected)


def test_calibration_matches_isotonic_regression_minimax_formula(spark):
    rng = random.Random(17)
    points = [
        (raw, int(rng.random() < raw**2))
        for raw in sorted(rng.random() for _ in range(60))
    ]
    model = calibrate(
        create_small_dataframe(spark, points, "raw double, label int").repartition(3)
    )
    labels = [0, *(label for _, label in points), 1]
    for index, (raw, _) in enumerate(points, start=1):
        ends = range(index + 1, len(labels) + 1)
        expected = max(
            min(np.mean(labels[i:end]) for end in ends) for i in range(index + 1)
        )
        assert model.predict(raw) == pytest.approx(expected)


def test_lexicon_densities_count_words_and_stems():
    (features,) = collect_features("Grubbiest wretch, said nobody")
    assert (features["lexicon_density"], features["strong_density"]) == (0.5, 0.25)
    assert (features["lexicon_mass"], features["strongest_term"]) == (1.4, 0.9)


def test_obfuscated_words_are_detected_and_counted():
    (features,) = collect_features("1d10t stuuupid m.o.r.o.n $cum in 1984 or so")
    assert features["seed_density"] == features["obfuscation_rate"] == 0.5


def test_proximity_does_not_cross_document_boundaries():
    near, far, pronoun_only, insult_only = collect_features(
        "you idiot", "idiot a b c d e f you", "you", "idiot"
    )
    proximities = [
        features["second_person_proximity"]
        for features in (near, far, pronoun_only, insult_only)
    ]
    assert proximities == [1 / 2, 1 / 8, 0, 0]
    assert (near["addressed_density"], far["addressed_density"]) == (0.5, 0)


def test_uppercase_and_punctuation_rates_and_empty_text():
    shouting, empty = collect_features("GO home!?,", "")
    rates = [
        shouting[f"{name}_rate"]
        for name in ("capital", "shouting", "exclamation", "punctuation")
    ]
    assert rates == [0.2, 0.5, 0.2, 0.3]
    assert not any(empty.values())


def test_model_learns_unknown_insults_and_scores_edge_case_rows(spark):
    rng = random.Random(12)
    labels = [(i, int(i % 5 == 0)) for i in range(400)]
    rows = [
        (i, make_random_text(rng, 40) + f" wretch{make_random_text(rng, 1)}" * toxic)
        for i, toxic in labels
    ]
    labels += [(900, None), (901, 0), (905, 7), (5, 0), (None, 1), (123456, 1)]
    docs = documents(spark, rows + make_edge_case_rows())
    model = fit_toxicity(
        docs, make_labels_df(spark, labels), max_training_rows=300, n_trees=4
    )

    unseen = make_edge_case_rows(seed=1) + [
        (1, make_random_text(rng, 30) + " WRETCHEDLY")
    ]
    scores = [
        (row.doc_id, row.score)
        for row in model.score(documents(spark, unseen)).collect()
    ]
    assert sorted(doc_id for doc_id, _ in scores) == sorted(
        i for i, _ in normalize_rows(unseen)
    )
    assert [doc_id for doc_id, score in scores if score >= 0.5] == [1]
    assert all(0 <= score <= 1 for _, score in scores)
    assert model.score(documents(spark, [])).collect() == []


@pytest.mark.parametrize(
    ("marks", "score"), [([], 0.0), ([(1, 0)], 0.0), ([(1, 1), (2, 1)], 1.0)]
)
def test_single_class_labels_produce_constant_score(spark, marks, score):
    docs = documents(spark, [(1, "some text"), (2, None)])
    scored_df = fit_toxicity(docs, make_labels_df(spark, marks)).score(docs)
    assert [row.score for row in scored_df.collect()] == [score, score]


def test_held_out_labels_do_not_leak_into_training(spark):
    labels = [(i, int(zlib.crc32(b"%d" % i) % 5 == 0)) for i in range(100)]
    docs = documents(
        spark, [(i, f"text {i}" + " wretch" * toxic) for i, toxic in labels]
    )
    predictions = classify_toxicity(docs, make_labels_df(spark, labels)).collect()
    assert sorted((row.doc_id, row.held_out, row.score) for row in predictions) == [
        (doc_id, held_out, 0.0) for doc_id, held_out in labels
    ]


def test_held_out_accuracy_and_calibration(spark, large_data):
    labels_df = read_table(spark, large_data, "labels")
    rows = (
        toxicity_scores(spark, large_data)
        .where("held_out")
        .join(labels_df, "doc_id")
        .toPandas()
    )
    # Some low-quality texts are labelled toxic but have no toxic content, so measure recall on prose only.
    assert rows.predicted[(rows.toxic == 1) & (rows.quality == 1)].mean() >= 0.95
    assert rows.toxic[rows.predicted == 1].mean() >= 0.95
    assert ((rows.score - rows.toxic) ** 2).mean() < 0.01


def test_fit_reads_each_document_text_once(spark):
    read_count = spark.sparkContext.accumulator(0)

    @F.udf
    def generate_text_and_count(doc_id):
        read_count.add(1)
        return f"note {doc_id} for {'you idiot' if doc_id % 2 else 'a friend'}"

    ids_df = spark.range(60, numPartitions=2).toDF("doc_id")
    docs = ids_df.withColumn("text", generate_text_and_count("doc_id"))
    model = fit_toxicity(
        docs, ids_df.withColumn("toxic", F.col("doc_id") % 2), n_trees=2
    )
    assert model.trees is not None and read_count.value == 60
