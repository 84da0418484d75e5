"""Tests for detecting which rows in a delivery actually change the data."""

from cohortspark.session import create_small_dataframe
from cohortspark.sources.deliveries import Delivery, DeliveryLog
from cohortspark.sources.schemas import SCHEMAS, get_schema_ddl
from cohortspark.sources.store import TableStore
from cohortspark.sources.tables import Sources
from tests.compare import assert_rows, get_physical_plan


def test_differences_exclude_unchanged_and_superseded_rows(spark):
    def make_sepsis_df(sepsis_expr: str):
        values = {"stay_id": "id", "sepsis3": sepsis_expr}
        fields = SCHEMAS["sepsis3"].items()
        columns = (
            f"CAST({values.get(name, 'NULL')} AS {dtype}) {name}"
            for name, dtype in fields
        )
        return spark.range(6).selectExpr(*columns)

    release = Sources.from_frames(spark, {"sepsis3": make_sepsis_df("id < 2")})
    log = DeliveryLog(TableStore(spark), release, "")
    all_septic = make_sepsis_df("true")
    log.receive(
        Delivery.of({"sepsis3": make_sepsis_df("false").filter("stay_id = 5")}, {}, 2)
    )
    late_delivery = Delivery.of(
        {"sepsis3": all_septic.filter("stay_id > 0")}, {"sepsis3": all_septic}, 1
    )
    log.receive(late_delivery)
    changed = log.differences("sepsis3", late_delivery).select("stay_id").distinct()
    assert_rows(changed, [(0,), (2,), (3,), (4,)])


def test_differences_handle_duplicate_and_null_ids_in_one_scan(spark):
    def make_tables(*scores):
        rows = [(stay, None, None, score, None) for stay, score in scores]
        return {
            "sepsis3": create_small_dataframe(spark, rows, get_schema_ddl("sepsis3"))
        }

    release = make_tables(
        (1, 0), (1, 0), (2, 0), (2, 0), (3, None), (4, 0), (5, 0), (None, 0)
    )
    log = DeliveryLog(TableStore(spark), Sources.from_frames(spark, release), "")
    log.receive(Delivery.of(make_tables((5, 7)), make_tables((4, 0)), -1))
    rows = make_tables(
        (1, 0), (2, 0), (2, 0), (3, None), (4, 0), (5, 0), (6, 0), (None, 1)
    )
    latest_delivery = Delivery.of(rows, make_tables((9, 0)), 0)
    log.receive(latest_delivery)
    changed = log.differences("sepsis3", latest_delivery).select(
        "stay_id", "sofa_score"
    )
    assert get_physical_plan(changed, "simple").count("FileScan") == 1
    assert_rows(changed, [(1, 0), (4, 0), (5, 0), (5, 7), (6, 0)])
