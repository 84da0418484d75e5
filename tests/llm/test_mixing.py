import random
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from cohortspark.llm.mixing import (
    assign_cyclic_weights,
    mix_sources,
    count_document_words,
)
from cohortspark.llm.queries import source_mixture
from cohortspark.session import create_small_dataframe
from tests.compare import assert_rows, rows_of
from tests.llm.corpora import documents, make_edge_case_rows, split_words

RNG = random.Random(31)
ROWS = [
    *(
        (i, RNG.choice(["web"] * 3 + ["books", None]), RNG.randint(1, 60))
        for i in range(150)
    ),
    *((200 + i, "rare", 10) for i in range(3)),
    *[(210, "books", 25)] * 2,
    (211, "books", 900),
    (212, "web", 0),
    (213, "web", None),
    (214, "unweighted", 50),
    (215, "blank", 0),
    (None, "web", 40),
]
WEIGHTS = {
    "web": 1.0,
    "books": 2.0,
    None: 0.5,
    "rare": 3.0,
    "blank": 1.0,
    "absent": 9.0,
}


def run_mix_sources(spark, rows, weights, *args, partitions: int = 3, **kwargs):
    sizes_df = create_small_dataframe(
        spark, rows, "doc_id long, source string, size int"
    ).repartition(partitions)
    sizes_df = sizes_df.selectExpr(
        "*", "0 AS row", "0 AS queue", "0 AS weight", "0 AS taken"
    )
    weights_df = create_small_dataframe(
        spark, weights.items(), "source string, weight double"
    )
    return mix_sources(sizes_df, weights_df, *args, **kwargs)


def compute_expected_targets(
    sizes: dict, weights: dict, budget: int, epochs: int
) -> dict:
    targets, uncapped = dict.fromkeys(sizes, 0.0), {
        name for name in sizes if weights.get(name)
    }
    while uncapped:
        remaining_budget = budget - sum(
            targets[name] for name in sizes if name not in uncapped
        )
        for name in uncapped:
            targets[name] = (
                remaining_budget * weights[name] / sum(map(weights.get, uncapped))
            )
        over_cap = {name for name in uncapped if targets[name] > epochs * sizes[name]}
        if not over_cap:
            break
        targets |= {name: float(epochs * sizes[name]) for name in over_cap}
        uncapped -= over_cap
    return targets


def simulate_schedule(
    spark, budget: int, epochs: int, packet_tokens: int
) -> list[tuple]:
    """Simulate weighted fair queueing: always send the head packet with the earliest finish time."""
    doc_epochs = [
        (*row, epoch) for row in ROWS if row[0] is not None for epoch in range(epochs)
    ]
    doc_epochs = create_small_dataframe(
        spark, doc_epochs, "doc_id long, source string, size int, epoch int"
    )
    queues = {name: [] for name in WEIGHTS}
    sent_tokens = Counter()
    schedule = []
    for row in doc_epochs.orderBy(
        "epoch", F.xxhash64("doc_id", "epoch", F.lit(0))
    ).collect():
        for offset in range(0, row.size or 0, packet_tokens):
            packet_row = (
                row.doc_id,
                offset,
                min(packet_tokens, row.size - offset),
                row.size,
                row.epoch,
            )
            queues.get(row.source, []).append(packet_row)

    def finish_time_key(name) -> tuple:
        return (
            (sent_tokens[name] + queues[name][0][2]) / WEIGHTS[name],
            name is None,
            name,
        )

    while sent_tokens.total() < budget and any(queues.values()):
        finish_time, _, name = min(
            finish_time_key(name) for name in queues if queues[name]
        )
        doc_id, offset, tokens, size, epoch = queues[name].pop(0)
        tokens = min(tokens, budget - sent_tokens.total())
        schedule.append(
            (
                sent_tokens.total(),
                doc_id,
                offset,
                tokens,
                name,
                size,
                epoch,
                finish_time,
            )
        )
        sent_tokens[name] += tokens
    return schedule


@pytest.mark.parametrize(
    ("budget", "epochs", "packet"),
    [(5000, 3, 100), (700, 1, 10**9), (10**12, 2, 1024), (0, 1, 5)],
)
def test_mix_matches_fair_queueing_simulation(spark, budget, epochs, packet):
    mix = run_mix_sources(spark, ROWS, WEIGHTS, budget, epochs, packet_tokens=packet)
    schedule = simulate_schedule(spark, budget, epochs, packet)
    assert_rows(mix.schedule, schedule)

    sizes, sampled_tokens = Counter(), Counter()
    for _, source, size in ROWS[:-1]:
        sizes[source] += size or 0
    for _, doc_id, _, tokens, *_ in schedule:
        sampled_tokens[doc_id] += tokens
    targets = compute_expected_targets(sizes, WEIGHTS, budget, epochs)
    assert_rows(
        mix.targets, [(s, WEIGHTS.get(s, 0.0), sizes[s], targets[s]) for s in sizes]
    )
    doc_totals_df = mix.documents.groupBy("doc_id", "source_size", "target").sum(
        "taken"
    )
    assert_rows(
        doc_totals_df,
        {
            (i, sizes[name], targets[name], sampled_tokens[i])
            for i, name, _ in ROWS[:-1]
        },
    )
    assert mix.documents.count() == len(ROWS) - 1


def test_mix_depends_on_seed_but_not_row_order_or_partitioning(spark):
    baseline = rows_of(run_mix_sources(spark, ROWS, WEIGHTS, 2000).schedule)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    try:
        assert (
            rows_of(
                run_mix_sources(spark, ROWS[::-1], WEIGHTS, 2000, partitions=7).schedule
            )
            == baseline
        )
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert (
        rows_of(run_mix_sources(spark, ROWS, WEIGHTS, 2000, seed=1).schedule)
        != baseline
    )


@pytest.mark.parametrize(("rows", "weights"), [([], WEIGHTS), ([(1, "web", 5)], {})])
def test_schedule_is_empty_without_documents_or_weights(spark, rows, weights):
    mix = run_mix_sources(spark, rows, weights)
    assert mix.schedule.collect() == []
    assert_rows(mix.documents, [(*row, 5, 0.0, 0) for row in rows])


def test_word_counts_cover_full_text(spark):
    counts_df = count_document_words(
        documents(spark, make_edge_case_rows()).withColumn("source", F.lit("web"))
    )
    assert_rows(
        counts_df,
        [(i, "web", len(split_words(text or ""))) for i, text in make_edge_case_rows()],
    )


def test_weights_cycle_in_code_point_order_with_nulls_last(spark):
    sources = ["", "B", "a", "￿", "\U0001f600", None]
    docs = create_small_dataframe(spark, zip(sources * 2), "source string")
    assert_rows(
        assign_cyclic_weights(docs, (1, 2, 3, 4)), zip(sources, [1, 2, 3, 4, 1, 2])
    )


def test_full_table_mix_meets_source_targets_within_tolerance(spark, small_data):
    sizes, sampled_tokens = Counter(), Counter()
    for row in pq.read_table(f"{small_data}/documents.parquet").to_pylist():
        sizes[row["source"]] += len(split_words(row["text"] or ""))
    weights = {name: 1 + index % 3 for index, name in enumerate(sorted(sizes))}
    targets = compute_expected_targets(sizes, weights, sizes.total(), 3)
    for row in source_mixture(spark, small_data).collect():
        assert row.source_size == sizes[row.source] and 0 <= row.taken <= 3 * row.size
        assert row.target == pytest.approx(targets[row.source])
        sampled_tokens[row.source] += row.taken
    assert sampled_tokens.total() == sizes.total()
    assert all(abs(sampled_tokens[name] - targets[name]) <= 1024 for name in sizes)


def test_chunks_reconstruct_original_texts_in_each_epoch(spark):
    rows = [row for row in make_edge_case_rows() if row[0] not in (905, 906)] + [
        (1, "two\n\nlines \n")
    ]
    docs = documents(spark, rows).withColumn(
        "source", F.expr("IF(doc_id % 2 = 0, 'even', NULL)")
    )
    sizes_df = count_document_words(docs)
    mix = mix_sources(
        sizes_df, assign_cyclic_weights(sizes_df, [1, 2]), 10**9, 2, packet_tokens=7
    )
    chunks_by_doc_epoch = {}
    for chunk in sorted(mix.texts(docs.union(docs)).collect()):
        chunks_by_doc_epoch.setdefault((chunk.doc_id, chunk.epoch), []).append(
            chunk.text
        )
    non_blank_rows = [
        (doc_id, text) for doc_id, text in rows if doc_id and split_words(text or "")
    ]
    expected = {
        (doc_id, epoch): text for doc_id, text in non_blank_rows for epoch in (0, 1)
    }
    assert {
        key: "".join(chunks) for key, chunks in chunks_by_doc_epoch.items()
    } == expected
