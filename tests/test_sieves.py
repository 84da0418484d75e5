"""Rows that cannot match a join key are filtered out before the shuffle."""

from cohortspark.session import run_together
from cohortspark.sources import sieves
from cohortspark.sources.deliveries import Delivery, DeliveryLog
from cohortspark.sources.keyed import KeySet
from cohortspark.sources.sieves import BloomFilter
from cohortspark.sources.store import TableStore
from cohortspark.sources.tables import Sources
from tests.compare import assert_rows, get_physical_plan
from tests.metrics import measured


def test_large_sparse_key_set_prefilters_with_few_false_positives(spark):
    df = spark.range(100_000)
    keys = KeySet.of(df.filter("id % 20 = 0"), "id")
    assert not keys.is_listed and 5000 <= keys.narrowed(df).count() < 6000
    assert keys.rows_of(df).count() == 5000


def test_large_key_set_is_scanned_twice_regardless_of_table_count(spark):
    keys_df = spark.range(20_000).selectExpr("nullif(id DIV 2, 0) AS id")
    with measured(spark) as metrics:
        keys = KeySet.of(keys_df, "id")
        results = run_together(spark, [lambda: keys.rows_of(spark.range(50_000))] * 3)
    assert metrics["inputRecords"] == 2 * 20_000
    assert results[0].count() == 9999


def test_saturated_bloom_filter_has_no_false_negatives(spark, monkeypatch):
    monkeypatch.setattr(sieves, "_MAX_WORDS", 4)
    df = spark.range(1000).selectExpr("nullif(id, 0) AS id")
    keys_df = df.filter("id IS NULL OR id < 100")
    bloom_filter = BloomFilter.of(keys_df, ["id"], 100)
    assert bloom_filter.stopped(keys_df).isEmpty()
    assert_rows(bloom_filter.passed(df).union(bloom_filter.stopped(df)), df.collect())


def test_filtered_read_applies_all_corrections(spark):
    columns = (
        "id stay_id",
        "CAST(NULL AS timestamp_ntz) charttime",
        "int(id % 3) aki_stage",
    )
    stages = spark.range(9000).selectExpr(*columns)
    log = DeliveryLog(
        TableStore(spark), Sources.from_frames(spark, {"kdigo_stages": stages}), ""
    )
    log.receive(Delivery.of({}, {"kdigo_stages": stages.filter("aki_stage = 1")}, 1))
    corrected_df = log.corrected(
        "kdigo_stages", lambda df: df.filter("stay_id % 2 = 0")
    )
    assert_rows(
        corrected_df.select("stay_id"), [(n,) for n in range(0, 9000, 2) if n % 3 != 1]
    )


def make_lab_results(spark, n_rows: int, subject_id_expr: str):
    """Build lab results that each appear twice, with a null ID for the first result."""
    return spark.range(n_rows).selectExpr(
        "nullif(id DIV 2, 0) labevent_id",
        f"CAST({subject_id_expr} AS bigint) subject_id",
        "1L itemid",
        "CAST(NULL AS timestamp_ntz) charttime",
        "1D valuenum",
    )


def test_bulk_lab_corrections_scan_release_once(spark):
    release = Sources.from_frames(
        spark, {"labevents": make_lab_results(spark, 9000, "2")}
    )
    log = DeliveryLog(TableStore(spark), release, "")
    log.receive(
        Delivery.of({"labevents": make_lab_results(spark, 6000, "id DIV 2 % 2")}, {}, 1)
    )
    corrected_df = log.corrected("labevents", lambda df: df.filter("subject_id > 0"))
    assert get_physical_plan(corrected_df, "simple").count("Range (0, 9000") == 1
    expected = [(None, 2), *((n, 1) for n in range(1, 3000, 2))]
    expected += [(n, 2) for n in range(3000, 4500)]
    assert_rows(corrected_df.select("labevent_id", "subject_id"), expected * 2)


def test_version_lookup_does_not_recompute_ingested_delivery(spark):
    release = Sources.from_frames(spark, {"labevents": make_lab_results(spark, 6, "1")})
    log = DeliveryLog(TableStore(spark), release, "")
    log.receive(Delivery.of({"labevents": make_lab_results(spark, 6, "NULL")}, {}, 2))
    updates_df = make_lab_results(spark, 9000, "IF(id < 4, 3, 4)").filter(
        "subject_id = 3"
    )
    delivery = Delivery.of({"labevents": updates_df}, {}, 1)
    log.receive(delivery)
    with measured(spark) as metrics:
        versions = log.all_versions("labevents", delivery, "labevent_id", "subject_id")
        assert_rows(versions, [(None, 3), (1, 3), (1, 1), (1, None)] * 2)
    assert metrics["inputRecords"] < 9000
