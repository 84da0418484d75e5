"""Tests for key lookups and data skipping on sharded tables."""

import re
import zlib

import pytest
from pyspark.sql import functions as F

from cohortspark.plans.cohort.jobs import key_source_tables
from cohortspark.plans.cohort.refresh import refresh
from cohortspark.plans.cohort.tables import StudyTables
from cohortspark.plans.statements import load_statement
from cohortspark.session import create_small_dataframe
from cohortspark.sources import keyed
from cohortspark.sources.keyed import KeySet, write_by_key
from cohortspark.sources.schemas import STAY_JOIN_KEYS
from tests.compare import assert_matches_sql, assert_rows, rows_of, run_sql
from tests.metrics import measured


@pytest.fixture(scope="module")
def events(spark):
    """Return skewed events: one hot key has a third of the rows, and a few keys are null."""
    key_expr = "CASE WHEN id % 3 = 0 THEN 5 WHEN id > 9 THEN id % 20011 - 10000 END"
    return spark.range(300_000).selectExpr(
        f"{key_expr} AS unit", "xxhash64(id) AS event"
    )


@pytest.fixture(scope="module")
def laid_out(spark, events, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("keyed") / "events")
    write_by_key(events, path, "unit", ["event"], rows_per_shard=20_000)
    return spark.read.parquet(path)


@pytest.mark.parametrize("most_listed", [2, 100])
@pytest.mark.parametrize("wanted", [[], [None], [-9999, 5, 5, 77, None, 2**40]])
def test_key_lookup_matches_semi_join(
    spark, events, laid_out, wanted, most_listed, monkeypatch
):
    monkeypatch.setattr(keyed, "MAX_LISTED_KEYS", most_listed)
    keys_df = create_small_dataframe(spark, zip(wanted), "unit long")
    late_df = spark.sql("SELECT 77L AS unit")
    actual = KeySet.of(keys_df, "unit").rows_of(laid_out.unionByName(late_df, True))
    expected = events.unionByName(late_df, True).join(keys_df, "unit", "semi")
    aggregates = F.count("*"), F.bit_xor("event")
    actual, expected = (
        df.groupBy("unit").agg(*aggregates) for df in (actual, expected)
    )
    assert_rows(actual, rows_of(expected))


@pytest.mark.parametrize("column, most_rows", [("unit", 4000), ("event", 40_000)])
def test_lookup_by_key_or_secondary_id_scans_few_rows(
    spark, events, laid_out, column, most_rows
):
    keys = KeySet.of(events.filter("event = xxhash64(1000L)"), column)
    with measured(spark) as metrics:
        assert keys.rows_of(laid_out).collect()
    assert metrics["inputRecords"] <= most_rows


def test_single_stay_refresh_reads_one_shard_per_source(spark, small_data, tmp_path):
    source_dir = tmp_path / "sources"
    key_source_tables(spark, small_data, place=str(source_dir), rows_per_shard=2000)
    tables = StudyTables.open(spark, str(source_dir), str(tmp_path / "output"))
    assert_matches_sql(
        tables.analysis_table, load_statement("analysis_table"), small_data
    )
    stay = tables.cohort.orderBy(F.desc("stay_id")).first()
    new_weight_sql = (
        "SELECT * REPLACE (12.5::DOUBLE AS weight_admit) FROM first_day_summary"
    )
    updates = run_sql(f"{new_weight_sql} WHERE stay_id = {stay.stay_id}", small_data)

    # Corrupt all other shards so that the test fails if any of them is read.
    corrupted_tables = set()
    for file in source_dir.glob("*/*=*/*.parquet"):
        key, n_shards, shard = re.fullmatch(
            r"(\w+)_crc32_mod_(\d+)=(\d+)", file.parent.name
        ).groups()
        if zlib.crc32(b"%d" % stay[key]) % int(n_shards) != int(shard):
            file.write_bytes(b"spoilt")
            corrupted_tables.add(file.parents[1].stem)
    assert corrupted_tables == {"icustay_detail", *STAY_JOIN_KEYS}
    changed_stages = ("covariates", "analysis_table")
    expected = [(name, stay.stay_id, "update", "weight") for name in changed_stages]
    assert_rows(
        refresh(tables, {"first_day_summary": spark.createDataFrame(updates)}), expected
    )
