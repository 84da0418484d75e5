from pathlib import Path

import pyarrow.dataset as ds
import pytest
from pyspark.errors import PySparkException

from cohortspark.session import create_small_dataframe
from cohortspark.sources import store as store_module
from cohortspark.sources.store import TableStore
from tests.compare import assert_rows, get_physical_plan


@pytest.fixture
def rows(spark):
    return lambda *values: create_small_dataframe(
        spark, values, "id int, value string, period int"
    )


def test_failed_write_preserves_previous_table_version(spark, rows, tmp_path):
    store = TableStore(spark, tmp_path)
    failing_df = spark.range(100).selectExpr(
        "IF(id = 99, raise_error('stop'), id) AS id"
    )
    with pytest.raises(PySparkException):
        store.write("t", failing_df)
    assert not store.exists("t")
    with pytest.raises(FileNotFoundError):
        store.read("t")
    store.write("t", rows((1, "a", 1)))
    with pytest.raises(PySparkException):
        store.write("t", failing_df)
    assert_rows(TableStore(spark, tmp_path).read("t"), [(1, "a", 1)])


def test_table_is_reused_only_when_fingerprint_matches(spark, rows):
    store = TableStore(spark)
    store.ensure("t", "first", lambda: rows((1, "a", 1)))
    assert_rows(store.ensure("t", "first", lambda: rows((2, "b", 1))), [(1, "a", 1)])
    assert_rows(store.ensure("t", "second", lambda: rows((2, "b", 2))), [(2, "b", 2)])


def test_upsert_writes_only_changed_rows(spark, tmp_path):
    store = TableStore(spark, tmp_path)
    store.write("t", spark.range(1000).selectExpr("id", "'old' AS value"))
    (base_path,) = store.locations("t")
    store.upsert(
        "t",
        spark.sql("SELECT 1L AS id, 'new' AS value"),
        "id",
        gone=spark.range(3, 1000),
    )
    assert_rows(
        TableStore(spark, tmp_path).read("t"), [(0, "old"), (1, "new"), (2, "old")]
    )
    store.upsert("t", spark.sql("SELECT 5L AS id, 'back' AS value"), "id")
    assert store.locations("t")[0] == base_path
    assert spark.read.parquet(store.locations("t")[-1]).count() == 1


@pytest.mark.parametrize(
    "size", [3, 50_000], ids=["into the table", "among the changes"]
)
def test_compaction_keeps_latest_row_per_key(spark, size, monkeypatch):
    monkeypatch.setattr(store_module, "_FOLDERS_PER_COMPACTION", 3)
    store = TableStore(spark)
    store.write("t", spark.range(size).selectExpr("id", "0 AS step").coalesce(1))
    (base_path,), expected = store.locations("t"), dict.fromkeys(range(3), 0)
    for step in range(1, 8):
        upsert_id, delete_id = step % 3, (step * step) % 3
        df = spark.sql(
            f"SELECT {upsert_id}L AS id, {step} AS step WHERE {upsert_id} != {delete_id}"
        )
        store.upsert("t", df, "id", gone=spark.range(delete_id, delete_id + 1))
        expected = {
            k: v for k, v in (expected | {upsert_id: step}).items() if k != delete_id
        }
        assert_rows(store.read("t").filter("id < 3"), expected.items())
    assert len(store.locations("t")) <= 3
    assert (base_path in store.locations("t")) == (size > 3)


def test_partial_aggregates_are_merged_on_read(spark, monkeypatch):
    monkeypatch.setattr(store_module, "_FOLDERS_PER_COMPACTION", 3)
    store = TableStore(spark)
    store.write("t", spark.sql("SELECT 1 AS id, 5 AS top"))
    for key, value in [(1, 9), (2, 1), (1, 7)]:
        store.accumulate(
            "t", spark.sql(f"SELECT {key} id, {value} top"), "id", ["max(top) AS top"]
        )
    assert_rows(store.read("t"), [(1, 9), (2, 1)])


def test_insert_new_deduplicates_by_key(spark, rows):
    store = TableStore(spark)
    for ids in ([], [1, 1], [1, 2], [], [2, 3]):
        store.insert_new("t", rows(*((key, "x", 1) for key in ids)), "id")
    assert_rows(store.read("t").select("id"), [(1,), (2,), (3,)])


def test_write_amplification_is_bounded_over_many_appends(spark, tmp_path):
    def make_batch(start: int, size: int):
        return spark.range(start, start + size, numPartitions=1).selectExpr(
            "id", "1 AS period"
        )

    store, row_counts = TableStore(spark, tmp_path), {}
    store.write("t", make_batch(-1_000_000, 1_000_000))
    (base_path,) = store.locations("t")
    for batch_id in range(100):
        store.append("t", make_batch(5000 * batch_id, 5000))
        first_path, *delta_paths = store.locations("t")
        row_counts |= {
            p: ds.dataset(p).count_rows() for p in {*delta_paths} - {*row_counts}
        }
        assert first_path == base_path and len(delta_paths) < 16
    assert sum(row_counts.values()) < 4 * 500_000
    assert store.read("t").distinct().count() == store.read("t").count() == 1_500_000


def test_pinned_table_rejects_different_settings(spark, tmp_path):
    for _ in range(2):
        TableStore(spark, tmp_path).pin("t", period_months=1)
    with pytest.raises(ValueError, match="was started with {'period_months': 1}"):
        TableStore(spark, tmp_path).pin("t", period_months=12)


def test_run_cleans_up_only_its_own_stale_versions(spark, rows, tmp_path):
    previous_run = TableStore(spark, tmp_path)
    current_run = TableStore(spark, tmp_path)
    version_paths = []
    for store in (previous_run, current_run, current_run, current_run):
        store.write("t", rows((1, "a", 1)))
        version_paths += store.locations("t")
    assert [Path(path).exists() for path in version_paths] == [True, False, True, True]


def test_filtered_read_scans_updates_once_and_preserves_duplicate_and_null_keys(
    spark, tmp_path
):
    def make_df(*records):
        return create_small_dataframe(spark, records, "id long, value string")

    store = TableStore(spark, tmp_path)
    store.write("t", make_df(*[(key, "old") for key in (None, 1, 2, 3, 4, 9)] * 2))
    store.upsert(
        "t", make_df((2, "new"), (2, "new"), (3, "new")), "id", make_df((4, None))
    )
    store.upsert(
        "t", make_df((4, None), (5, "new"), (9, "new")), "id", make_df((3, None))
    )
    store.upsert("t", make_df(), "id")
    result_df = store.read_narrowed("t", lambda df: df.filter("id IS DISTINCT FROM 9"))
    assert get_physical_plan(result_df, "simple").count("FileScan") == 2
    assert_rows(
        result_df, [(None, "old"), (1, "old")] * 2 + [(2, "new"), (4, None), (5, "new")]
    )
