"""Tests for the corpus pipeline. All documents, insults and benchmark passages are synthetic."""

import os
import random
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from cohortspark.llm.queries import VOCABULARY_FILE
from cohortspark.session import create_small_dataframe
from cohortspark.sources.scratch import materialise, get_checkpoint_dir
from tests.llm.corpora import documents, make_random_text

RNG = random.Random(13)
QUESTION = make_random_text(RNG, 15)
ARTICLE = make_random_text(RNG, 3000)
BANNER = "Subscribe to our newsletter"
CLEAN = {i: make_random_text(RNG, 60) for i in range(100)}
TOXIC = {i: f"{make_random_text(RNG, 50)} you stupid idiot" for i in range(100, 130)}
ROWS = [
    *((i, f"{text}\n{BANNER}" if i < 12 else text) for i, text in CLEAN.items()),
    *TOXIC.items(),
    (200, ARTICLE),
    (200, ARTICLE),
    (201, ARTICLE),
    (202, f"{ARTICLE} indeed"),
    (203, f"{make_random_text(RNG, 40)} {QUESTION} {make_random_text(RNG, 40)}"),
    (204, None),
    (205, ""),
    (206, BANNER),
    (None, make_random_text(RNG, 30)),
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("corpus")
    labels = [(i, int(i in TOXIC)) for i in range(125)]
    create_small_dataframe(spark, labels, "doc_id long, toxic int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    benchmark_df = create_small_dataframe(
        spark, [(1, QUESTION)], "item_id long, text string"
    )
    benchmark_df.write.parquet(f"{data_dir}/benchmark.parquet")
    documents(spark, []).write.parquet(f"{data_dir}/documents.parquet")
    return str(data_dir)


def test_filter_stages_remove_expected_documents_and_preserve_schema(spark, folder):
    docs = documents(spark, ROWS).withColumn("n_chars", F.length("text").cast("long"))
    input_dtypes = docs.dtypes
    removed_ids = []
    ids_before = {row[0] for row in ROWS}
    *filter_stages, (_, tokenize) = corpus_pipeline.STAGES
    for _, stage in filter_stages:
        docs = materialise(stage(spark, docs, folder))
        ids_after = {row.doc_id for row in docs.collect()}
        removed_ids.append(ids_before - ids_after)
        ids_before = ids_after
        assert docs.dtypes == input_dtypes
    assert removed_ids == [{*TOXIC, None}, set(), {201, 202, 205, 206}, {203}]

    expected = [(i, text, len(text)) for i, text in (CLEAN | {200: ARTICLE}).items()]
    actual = sorted(docs.select("doc_id", "text", "n_chars").collect())
    assert actual == [*expected, (204, None, None)]
    tokenized_rows = tokenize(spark, docs, folder).collect()
    assert sorted(row.doc_id for row in tokenized_rows) == sorted(ids_before)
    assert [row.doc_id for row in tokenized_rows if not row.token_ids] == [204]


def test_stages_process_long_documents_without_truncation(spark, folder):
    rng = random.Random(14)
    prefix_text, duplicate_text = (
        " ".join(rng.choices(ARTICLE.split(), k=300_000)) for _ in range(2)
    )
    long_rows = [
        (300, f"{prefix_text} {QUESTION}"),
        (301, f"{duplicate_text}\n{BANNER}"),
        (302, duplicate_text),
    ]
    docs = documents(spark, [*ROWS[:130], *long_rows])
    for _, stage in corpus_pipeline.STAGES:
        docs = materialise(stage(spark, docs, folder))
    (retained_row,) = docs.filter("doc_id >= 300").collect()
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    )
    assert retained_row.doc_id == 301
    assert (
        retained_row.token_ids
        == tokenizer.encode(duplicate_text, add_special_tokens=False).ids
    )


def test_run_on_empty_corpus_cleans_up_intermediate_tables(spark, folder):
    checkpoint_dir = Path(get_checkpoint_dir(spark).removeprefix("file:"))
    tables_before = set(checkpoint_dir.rglob("table-*"))
    assert corpus_pipeline.run(spark, folder).collect() == []
    assert len(set(checkpoint_dir.rglob("table-*")) - tables_before) == 1


def test_run_resumes_after_failure_and_restarts_when_input_changes(
    spark, tmp_path, monkeypatch
):
    started_stages, failing_stages = [], {"second"}

    def make_stage(name):
        def drop_matching_docs(spark, docs, sf_dir):
            started_stages.append(name)
            failure_check = F.assert_true(F.lit(name not in failing_stages), "stopped")
            return docs.filter(F.isnull(failure_check) & (F.col("text") != name))

        return name, drop_matching_docs

    def run_and_collect_ids():
        started_stages.clear()
        result = corpus_pipeline.run(spark, str(tmp_path), work=str(tmp_path / "work"))
        return sorted(row.doc_id for row in result.collect())

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", list(map(make_stage, ["first", "second", "last"]))
    )
    input_path = f"{tmp_path}/documents.parquet"
    documents(spark, [(1, "first"), (2, "second"), (3, "stays")]).write.parquet(
        input_path
    )
    with pytest.raises(Exception, match="stopped"):
        run_and_collect_ids()
    failing_stages.clear()
    assert run_and_collect_ids() == [3] and started_stages == ["second", "last"]
    documents(spark, [(4, "late")]).write.parquet(input_path, mode="append")
    assert run_and_collect_ids() == [3, 4] and started_stages == [
        "first",
        "second",
        "last",
    ]
