"""Tests for concept pattern matching, compared with a brute-force reference."""

import random
from collections import Counter, defaultdict

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from cohortspark.cli import main
from cohortspark.operators.concepts import concept_counts
from cohortspark.plans.cohort.concept_sets import concept_features
from cohortspark.plans.cohort.study import Study
from cohortspark.plans.statements import load_statement
from cohortspark.session import create_small_dataframe
from tests.compare import assert_matches_sql, assert_rows, get_physical_plan
from tests.hospital import make_messy_hospital

CONCEPT_SETS = [
    *(("code", "pressure", code) for code in ("401", "I1", "I10", "I10", " I", None)),
    *(("code", "anything", code) for code in ("", "4", "%", "I1.")),
    *(
        ("term", "blocker", term)
        for term in ("olol", "lol", "labetalol", "ESMOLOL", "métopro")
    ),
    *(
        ("term", "odd", term)
        for term in (" + ", "x", "x" * 60 + " amik", "x" * 60 + "y", "\t")
    ),
    ("term", "pressure", "epinephrine"),
    ("term", None, "aspirin"),
    (None, "nothing", "aspirin"),
]


@pytest.mark.parametrize("anywhere", [False, True])
def test_ten_thousand_patterns_match_brute_force_in_one_scan(spark, anywhere):
    rng = random.Random(9)
    no_broadcast_spark = spark.newSession()
    no_broadcast_spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")

    def random_text(min_length, max_length):
        return "".join(
            rng.choices("abC é\U0001f48a", k=rng.randint(min_length, max_length))
        )

    facts = [
        (rng.randrange(40), random_text(0, 70), rng.randint(1, 3)) for _ in range(150)
    ] * 2
    patterns = [(f"c{rng.randrange(500)}", random_text(2, 9)) for _ in range(10_000)]
    row_counts = Counter()
    matched_patterns = defaultdict(set)
    for unit, text, n in facts:
        is_match = text.__contains__ if anywhere else text.startswith
        matches = [
            (concept, pattern) for concept, pattern in patterns if is_match(pattern)
        ]
        row_counts.update({(unit, concept): n for concept, _ in matches})
        for concept, pattern in matches:
            matched_patterns[unit, concept].add(pattern)

    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    facts_df = create_small_dataframe(
        no_broadcast_spark, [*facts, (1, None, 1)], "unit int, text string, n_rows long"
    )
    patterns_df = create_small_dataframe(
        no_broadcast_spark, patterns, "concept string, pattern string"
    )
    result = concept_counts(
        facts_df.mapInArrow(count_rows, facts_df.schema),
        patterns_df,
        ["unit"],
        anywhere,
    )
    assert_rows(
        result,
        [(*key, row_counts[key], len(matched_patterns[key])) for key in row_counts],
    )
    assert rows_read.value == len(facts) + 1
    assert not any(
        operator in get_physical_plan(result)
        for operator in ("NestedLoop", "Cartesian", "Python")
    )


def test_concepts_command_matches_reference_sql(spark, tmp_path):
    source = make_messy_hospital().write(tmp_path / "source")
    sets_path = f"{source}/concept_sets.parquet"
    result_path = str(tmp_path / "result")
    pq.write_table(
        pa.table(list(zip(*CONCEPT_SETS)), ["kind", "concept", "pattern"]), sets_path
    )
    main(
        f"concepts {sets_path} --sets-format parquet --source {source} --save {result_path}".split()
    )
    result = spark.read.parquet(result_path)
    assert_matches_sql(result, load_statement("concept_features"), source)
    assert result.select("kind", "concept").distinct().count() == 5


def test_empty_and_invalid_concept_sets(spark, tiny_data):
    study = Study.open(spark, tiny_data)
    concept_sets = create_small_dataframe(
        spark, [("lab", "a", "b")], "kind string, concept string, pattern string"
    )
    assert_rows(concept_features(study, concept_sets.limit(0)), [])
    with pytest.raises(ValueError, match="'lab'"):
        concept_features(study, concept_sets)
    with pytest.raises(ValueError, match="pattern"):
        concept_features(study, concept_sets.drop("pattern"))
