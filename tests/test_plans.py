"""Tests for the physical plan properties that the jobs rely on to scale."""

import re

import pytest
from pyspark.sql import functions as F

from cohortspark.operators.crowding import compute_salt_counts, salted_join
from cohortspark.operators.matching import Matching
from cohortspark.operators.ordered import exact_quantiles
from cohortspark.operators.quality import count_duplicate_keys
from cohortspark.plans.analysis.jobs import treatment_history_weights
from cohortspark.plans.cohort import one_pass
from cohortspark.plans.cohort.study import Study
from cohortspark.plans.cohort.tables import STAGES, StudyTables
from cohortspark.plans.cohort.timeline import build_event_timeline
from cohortspark.plans.effects.jobs import landmark_sensitivity
from tests.compare import assert_rows, get_physical_plan


@pytest.fixture(scope="module")
def large(spark):
    """Return a session with automatic broadcast joins disabled to simulate large tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


def find_table_scans(table: str, plan: str) -> list[str]:
    return [node for node in plan.split("\n\n") if f"/{table}.parquet" in node]


@pytest.fixture(scope="module")
def analysis_plan(large, tiny_data):
    return get_physical_plan(one_pass.analysis_table(Study.open(large, tiny_data)))


def test_each_large_table_is_scanned_once(large, tiny_data, analysis_plan):
    for plan in (
        analysis_plan,
        get_physical_plan(landmark_sensitivity(large, tiny_data)),
    ):
        for table in ("labevents", "kdigo_stages", "prescriptions", "inputevents"):
            assert len(find_table_scans(table, plan)) == 1
    for table in ("icd_codes", "organ_support"):
        assert len(find_table_scans(table, analysis_plan)) == 1


def test_duplicate_key_check_does_not_shuffle_comments_column(large, tiny_data):
    labs_df = Study.open(large, tiny_data).sources.read("labevents")
    nodes = get_physical_plan(count_duplicate_keys(labs_df, ["labevent_id"])).split(
        "\n\n"
    )
    exchanges = [node for node in nodes if re.match(r"\(\d+\) Exchange", node)]
    assert len(exchanges) == 2 and not any("comments" in node for node in exchanges)
    assert "SortAggregate" not in nodes[0]


def test_salts_only_hot_keys_in_proportion_to_row_count(large):
    events = large.range(60_000).selectExpr(
        "id", "IF(id < 50000, 1, IF(id < 55000, 2, id)) AS key"
    )
    assert_rows(
        compute_salt_counts(events.groupBy("key").count(), "key"), [(1, 100), (2, 10)]
    )
    joined = salted_join(events, large.range(2, 56_000).toDF("key"), "key", "left")
    assert re.search(r"hashpartitioning\(key#\d+L, _salt", get_physical_plan(joined))
    assert_rows(joined.select(F.count("*"), F.count_distinct("id")), [(60_000, 60_000)])


def test_timeline_salts_every_event_join(large, tiny_data):
    study = Study.open(large, tiny_data)
    plan = get_physical_plan(build_event_timeline(study, study.stays()), "simple")
    assert len(re.findall(r"SortMergeJoin \[\w+#\d+L, _salt", plan)) == 5


def test_lab_scan_pushes_down_item_filter_and_prunes_comments(analysis_plan):
    (scan,) = find_table_scans("labevents", analysis_plan)
    assert re.search(r"PushedFilters: .*In\(itemid", scan)
    assert "comments" not in scan


def test_analysis_plan_avoids_broadcast_cartesian_and_python_nodes(analysis_plan):
    assert not re.search(
        "Broadcast|Cartesian|Python|InArrow|SinglePartition", analysis_plan
    )


def test_every_window_is_partitioned_or_ordered_by_slice(large):
    df = large.range(1000).selectExpr(
        "id", "int(id % 2) AS treated", "id / 1000 AS pscore"
    )
    matched = Matching(df, "id", "treated", slices=4).matched(0.1)
    medians = exact_quantiles(df, "pscore", {"median": 0.5}, by=["treated"], slices=4)
    for plan in (
        get_physical_plan(matched, "simple"),
        get_physical_plan(medians, "simple"),
    ):
        windows = re.findall(r"windowspecdefinition\((.*?)specifiedwindowframe", plan)
        assert windows and all("_slice" in window for window in windows)
        assert not re.search("Join|Cartesian|SinglePartition", plan)


def test_duplicate_events_trigger_aqe_skew_join(spark, tiny_data):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.forceOptimizeSkewedJoin", "false")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "16k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "16k")
    study = Study.open(session, tiny_data)
    duplicates = session.range(2_000_000, numPartitions=8).selectExpr(
        "1L", "TIMESTAMP_NTZ '2022-01-01 00:00:00'", "1"
    )
    skewed = study.replacing(
        kdigo_stages=study.sources.read("kdigo_stages").union(duplicates)
    )
    cohort = one_pass.build_cohort_with_outcome(skewed).select("stay_id")
    cohort.collect()
    assert "SortMergeJoin(skew=true)" in get_physical_plan(cohort, "simple")


def test_daily_weights_reuse_stored_stages_without_building_new_ones(
    spark, tiny_data, tmp_path
):
    direct_dir, staged_dir = (str(tmp_path / name) for name in ("direct", "staged"))
    weights = treatment_history_weights(spark, tiny_data, direct_dir).collect()
    stored_names = StudyTables.open(spark, tiny_data, direct_dir).store.names()
    assert weights and not set(STAGES).intersection(stored_names)

    tables = StudyTables.open(spark, tiny_data, staged_dir)
    tables.stage("cohort")
    assert_rows(
        treatment_history_weights(spark, tiny_data, staged_dir), weights, tolerance=1e-6
    )
    assert not tables.store.exists("analysis_table_with_baseline")
