"""Tests for incrementally refreshing stage tables and publishing them for downstream consumers."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from cohortspark.plans.cohort.jobs import publish_study_tables
from cohortspark.plans.cohort.late_labs import merge_lab_results
from cohortspark.plans.cohort.refresh import refresh
from cohortspark.plans.cohort.tables import STAGES, StudyTables
from cohortspark.plans.statements import load_statement
from cohortspark.sources.publishing import publish
from cohortspark.sources.schemas import HOSPITAL_SCHEMAS, get_schema_ddl
from tests.compare import assert_matches_sql, assert_rows, run_sql
from tests.hospital import CREATININE, Hospital, hours_after, make_messy_hospital
from tests.metrics import measured
from tests.stopping import stopped_before_finishing


def change_log(old_source: str, new_source: str) -> list[tuple]:
    """Return the row-level diff between the stage tables built from two source directories."""
    log = []
    for name in STAGES:
        old, new = (
            {
                row["stay_id"]: row
                for row in run_sql(load_statement(name), source).to_pylist()
            }
            for source in (old_source, new_source)
        )
        log += [(name, stay, "insert", "") for stay in new.keys() - old.keys()]
        log += [(name, stay, "delete", "") for stay in old.keys() - new.keys()]
        for stay in old.keys() & new.keys():
            if changed_cols := [
                c for c in new[stay] if repr(old[stay][c]) != repr(new[stay][c])
            ]:
                log.append((name, stay, "update", ",".join(changed_cols)))
    return log


def to_spark_df(spark, hospital: Hospital, table: str):
    return spark.createDataFrame(hospital.table(table), get_schema_ddl(table))


def test_resumed_refresh_matches_full_rebuild_and_logs_every_change(
    spark, messy_data, tmp_path
):
    initial = make_messy_hospital()
    incremental = Hospital()
    table_names = [name for name in HOSPITAL_SCHEMAS if not name.startswith("d_")]
    for offset, name in enumerate(table_names):
        incremental.rows[name] = initial.rows[name][offset::12]
        del initial.rows[name][offset::12]
    source = initial.write(tmp_path / "source")
    output = str(tmp_path / "output")
    batch = {name: to_spark_df(spark, incremental, name) for name in table_names}

    with stopped_before_finishing("covariates/_versions/0000000002"):
        refresh(StudyTables.open(spark, source, output), batch)
    expected = change_log(source, messy_data)
    assert {action for _, _, action, _ in expected} == {"insert", "update", "delete"}
    assert_rows(refresh(StudyTables.open(spark, source, output), batch), expected)

    files = set(Path(output).rglob("*"))
    tables = StudyTables.open(spark, source, output)
    assert_rows(refresh(tables, batch), [])
    for name in STAGES:
        assert_matches_sql(tables.stage(name), load_statement(name), messy_data)
        _, changes_path = tables.store.locations(name)
        assert spark.read.parquet(changes_path).count() == sum(
            row[0] == name for row in expected
        )
    assert set(Path(output).rglob("*")) == files


def test_late_lab_results_propagate_to_cohort_and_downstream_tables(spark, tmp_path):
    hospital = Hospital()
    output = str(tmp_path / "output")
    late_results = {
        1: (2, 0.9),
        2: (2, 9.0),
        3: (2, 1.2),
        4: (9, 9.0),
        5: (5, 0.8),
        6: (2, 0.0),
    }
    for stay in late_results:
        hospital.stay(stay, creatinine=None if stay == 1 else 1.0)
    source = hospital.write(tmp_path / "source")
    for stay, (hours, value) in late_results.items():
        hospital.lab(
            stay, CREATININE, hours_after(hours), value, reported=hours_after(99)
        )
    hospital.lab(1, CREATININE, hours_after(3), 9.0, reported=hours_after(200))
    late_df = to_spark_df(spark, hospital, "labevents").filter("storetime IS NOT NULL")
    batch1, batch2 = (late_df.filter(f"labevent_id {op} 11") for op in ("<", "="))

    tables = StudyTables.open(spark, source, output)
    tables.stored(
        "report", lambda: tables.cohort.select(F.min("stay_id").alias("first"))
    )
    assert_rows(
        merge_lab_results(tables, batch1).drop("egfr_baseline"),
        [
            (1, "insert", None, 0.9),
            (2, "delete", 1.0, None),
            (3, "update", 1.0, 1.2),
            (4, "unchanged", 1.0, 1.0),
            (5, "update", 1.0, 0.8),
            (6, "unchanged", 1.0, 1.0),
        ],
    )
    assert_rows(
        merge_lab_results(tables, batch2).select("action").distinct(), [("unchanged",)]
    )

    reopened = StudyTables.open(spark, source, output)
    full_source = hospital.write(tmp_path / "all")
    assert_rows(
        reopened.stored("report", lambda: reopened.cohort.select(F.min("stay_id"))),
        [(1,)],
    )
    for name in ("cohort", "outcome"):
        assert_matches_sql(reopened.stage(name), load_statement(name), full_source)


def test_refresh_skips_events_for_newly_ineligible_stays(spark, tmp_path):
    hospital, n_results = Hospital(), 5000
    for stay in (1, 2):
        hospital.stay(stay)
    for _ in range(n_results):
        hospital.lab(1, CREATININE, hours_after(6), 1.0)
    tables = StudyTables.open(spark, hospital.write(tmp_path), None)
    tables.stage("cohort")
    no_sepsis_df = to_spark_df(spark, hospital, "sepsis3").withColumn(
        "sepsis3", F.lit(False)
    )
    with measured(spark) as metrics:
        log = refresh(
            tables, {"sepsis3": no_sepsis_df.filter("stay_id = 1")}, through="cohort"
        )
    assert_rows(log, [(name, 1, "delete", "") for name in ("cohort_raw", "cohort")])
    assert_rows(tables.cohort.select("stay_id"), [(2,)])
    assert metrics["inputRecords"] < n_results


def test_refresh_rejects_lookup_table_updates(spark, tiny_data):
    with pytest.raises(ValueError, match="d_items"):
        refresh(StudyTables.open(spark, tiny_data, None), {"d_items": spark.range(1)})


def test_published_stages_are_readable_by_name_as_plain_parquet(
    spark, messy_data, tmp_path
):
    inventory = publish_study_tables(spark, messy_data, place=str(tmp_path))
    expected = []
    for name in STAGES:
        table = pq.read_table(tmp_path / name)
        assert_matches_sql(table, load_statement(name), messy_data)
        for position, column in enumerate(table.column_names, start=1):
            n_missing = table[column].is_null(nan_is_null=True).to_pylist().count(True)
            expected.append((name, column, position, len(table), n_missing))
    assert_rows(inventory.drop("data_type"), expected)
    types = (
        inventory.filter("table_name = 'outcome'")
        .orderBy("column_order")
        .select("data_type")
    )
    assert (
        " ".join(dtype for (dtype,) in types.collect())
        == "bigint int timestamp_ntz int bigint"
    )


def test_publish_replaces_tables_atomically(spark, tmp_path):
    publish(spark, {"a": spark.range(3), "b": spark.range(3)}, str(tmp_path))
    failing_df = spark.range(100).selectExpr(
        "IF(id = 99, raise_error('stop'), id) AS id"
    )
    with pytest.raises(PySparkException):
        publish(spark, {"a": spark.range(9), "b": failing_df}, str(tmp_path))
    assert [len(pq.read_table(tmp_path / name)) for name in "ab"] == [3, 3]
    assert publish(spark, {"a": spark.range(0)}, str(tmp_path))["a"].collect() == []
