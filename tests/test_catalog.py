"""Tests for bucketed stage tables in the Spark session catalog."""

from pathlib import Path

import pytest

from cohortspark.plans.cohort.jobs import catalog_study_tables
from cohortspark.plans.cohort.study import Study
from cohortspark.plans.cohort.tables import STAGES, StudyTables
from cohortspark.plans.statements import load_statement
from cohortspark.sources.catalog import CatalogStore, compute_bucket_count
from cohortspark.sources.store import TableStore
from tests.compare import assert_matches_sql, assert_rows, get_physical_plan
from tests.stopping import stopped_before_finishing


def test_bucketed_stages_join_without_shuffle_and_preserve_rows(
    spark, messy_data, tmp_path
):
    session = spark.newSession()
    output = str(tmp_path)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    analysis_df = catalog_study_tables(
        session, messy_data, output, database="icu", buckets=4
    )
    assert_matches_sql(analysis_df, load_statement("analysis_table"), messy_data)
    assert {table.name for table in session.catalog.listTables("icu")} == set(STAGES)

    # Tables dropped from the catalog are re-registered from the existing files.
    session.sql("DROP DATABASE icu CASCADE")
    files_before = set(tmp_path.rglob("*"))
    tables = StudyTables.in_catalog(Study.open(session, messy_data), output, "icu", 4)
    tables.build()
    assert set(tmp_path.rglob("*")) == files_before

    joins = " ".join(f"JOIN icu.{name} USING (stay_id)" for name in STAGES[2:5])
    for joined_df in (
        tables.joined_stages(),
        session.sql(f"SELECT * FROM icu.cohort {joins}"),
    ):
        plan = get_physical_plan(joined_df)
        assert plan.count("Bucketed: true") == 4 and "Exchange" not in plan
    for name in STAGES:
        assert_matches_sql(
            session.table(f"icu.{name}"), load_statement(name), messy_data
        )
        (location,) = tables.store.locations(name)
        assert len(list(Path(location.removeprefix("file:")).glob("*.parquet"))) == 4
    assert "1 out of 4" in get_physical_plan(
        session.table("icu.cohort").filter("stay_id = 7").distinct()
    )


def test_catalog_reflects_only_committed_changes(spark, tmp_path):
    def make_units_df(*range_args, value):
        return spark.range(*range_args).selectExpr(f"{value} AS value", "id")

    def open_store(buckets=2):
        return CatalogStore(spark, str(tmp_path), "kept", ["units"], "id", buckets)

    TableStore(spark, tmp_path).write("units", make_units_df(3, value=0), "plain")
    assert_rows(
        open_store().ensure("units", "plain", pytest.fail), [(0, 0), (0, 1), (0, 2)]
    )

    open_store().upsert(
        "units", make_units_df(2, 4, value=1), "id", gone=spark.range(1)
    )
    with stopped_before_finishing("units"):
        open_store().write("units", make_units_df(9, value=2))
    assert_rows(spark.table("kept.units"), [(0, 1), (1, 2), (1, 3)])

    assert_rows(open_store(5).read("units").filter("id = 3"), [(1, 3)])
    open_store(5).write("units", make_units_df(0, value="'text'"))
    assert spark.table("kept.units").dtypes[0] == ("value", "string")
    assert_rows(spark.table("kept.units"), [])


def test_does_not_overwrite_unrelated_table(spark):
    spark.range(3).write.saveAsTable("default.precious")
    with pytest.raises(ValueError, match="precious"):
        CatalogStore(spark, None, "default", ["precious"], "id", 2)
    assert spark.table("default.precious").count() == 3


def test_bucket_count_scales_with_table_size_in_powers_of_two():
    assert [compute_bucket_count(n) for n in (0, 10**7, 10**9, 10**12)] == [
        8,
        16,
        1024,
        65_536,
    ]
