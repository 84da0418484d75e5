"""Tests for sequence-numbered deliveries of upserts and deletes arriving in any order."""

import random
from itertools import product

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from cohortspark.cli import main
from cohortspark.plans.cohort.refresh import refresh, refresh_sequentially
from cohortspark.plans.cohort.tables import STAGES, StudyTables
from cohortspark.plans.statements import load_statement
from cohortspark.session import create_small_dataframe
from cohortspark.sources.deliveries import Delivery, DeliveryError, DeliveryLog
from cohortspark.sources.schemas import get_schema_ddl
from cohortspark.sources.store import TableStore
from cohortspark.sources.tables import SchemaError, Sources
from tests.compare import assert_matches_sql, assert_rows
from tests.hospital import Hospital, hours_after
from tests.stopping import stopped_before_finishing
from tests.test_refresh import change_log, to_spark_df


def test_highest_sequence_number_wins_regardless_of_arrival_order(spark):
    """After each arrival, the sources match a replay of the received deliveries in sequence order."""
    rng = random.Random(4)
    events = list(product((1, 2), (None, hours_after(1)), (None, 1)))
    release = {
        "sepsis3": [(i, i, None, 0, True) for i in range(6)],
        "kdigo_stages": events[:5] * 2,
    }
    payloads = {
        number: (
            [(i, i, None, number, None) for i in rng.sample(range(8), 3)],
            rng.sample(range(8), 2),
            rng.sample(events, 3),
            rng.sample(events, 2),
        )
        for number in (1, 2, 5, 9)
    }

    def make_df(name, rows):
        return create_small_dataframe(spark, rows, get_schema_ddl(name))

    store = TableStore(spark)
    sources = Sources.from_frames(
        spark, {name: make_df(name, release[name]) for name in release}
    )
    received = set()
    for number in (5, 1, 9, 1, 2):
        sepsis_upserts, sepsis_deletes, kdigo_inserts, kdigo_deletes = payloads[number]
        rows = {
            name: make_df(name, new_rows)
            for name, new_rows in zip(release, (sepsis_upserts, kdigo_inserts))
        }
        deleted_ids = create_small_dataframe(spark, zip(sepsis_deletes), "stay_id long")
        deletions = {
            "sepsis3": deleted_ids,
            "kdigo_stages": make_df("kdigo_stages", kdigo_deletes),
        }
        log = DeliveryLog(store, sources, "first release")
        log.receive(log.numbered(Delivery.of(rows, deletions, number)))

        received.add(number)
        by_id, base_events, added_events = (
            {row[0]: row for row in release["sepsis3"]},
            events[:5] * 2,
            set(),
        )
        for sepsis_upserts, sepsis_deletes, kdigo_inserts, kdigo_deletes in map(
            payloads.get, sorted(received)
        ):
            by_id = {i: row for i, row in by_id.items() if i not in sepsis_deletes}
            by_id |= {row[0]: row for row in sepsis_upserts}
            base_events = [row for row in base_events if row not in kdigo_deletes]
            added_events = added_events.difference(kdigo_deletes).union(kdigo_inserts)
        assert_rows(log.corrected_sources().read("sepsis3"), by_id.values())
        assert_rows(
            log.corrected_sources().read("kdigo_stages"), [*base_events, *added_events]
        )

    with pytest.raises(DeliveryError, match="Delivery 5"):
        log.numbered(Delivery.of(rows, number=5))
    with pytest.raises(SchemaError, match="kdigo_stages.charttime"):
        Delivery.of(deletions={"kdigo_stages": deleted_ids})
    assert not DeliveryLog(store, sources, "second release").parts


def test_correction_identical_to_an_earlier_one_is_applied(spark, tmp_path):
    hospital = Hospital()
    for stay in (1, 2):
        hospital.stay(stay)
    tables = StudyTables.open(
        spark, hospital.write(tmp_path / "source"), str(tmp_path / "output")
    )
    first_stay = to_spark_df(spark, hospital, "sepsis3").filter("stay_id = 1")
    values = False, True, False, False
    corrections = [
        {"sepsis3": first_stay.withColumn("sepsis3", F.lit(value))} for value in values
    ]
    actions = enumerate(["delete", "insert", "delete"], start=1)
    assert_rows(
        refresh_sequentially(tables, map(Delivery.of, corrections)),
        [
            (arrival, name, 1, action, "")
            for arrival, action in actions
            for name in STAGES
        ],
    )
    hospital.rows["sepsis3"][0]["sepsis3"] = False
    corrected = hospital.write(tmp_path / "corrected")
    for name in STAGES:
        assert_matches_sql(tables.store.read(name), load_statement(name), corrected)


def test_deleted_and_reassigned_rows_refresh_affected_stays(spark, tmp_path):
    hospital = Hospital()
    output = str(tmp_path / "output")
    delivery_dir = tmp_path / "delivery"
    for stay in range(1, 7):
        hospital.stay(stay, creatinine=None if stay == 6 else 1.0)
    hospital.rows["kdigo_stages"] += [
        {"stay_id": 4, "charttime": hours_after(30), "aki_stage": 2}
    ] * 2
    source = hospital.write(tmp_path / "source")

    (delivery_dir / "deleted").mkdir(parents=True)
    hospital.rows["labevents"][2]["subject_id"] = 6
    files = {
        "deleted/icustay_detail": hospital.table("icustay_detail")[:1].select(
            ["stay_id"]
        ),
        "deleted/labevents": hospital.table("labevents")[1:2].select(["labevent_id"]),
        "deleted/kdigo_stages": hospital.table("kdigo_stages")[-1:],
        "labevents": hospital.table("labevents")[2:3],
    }
    for name, rows in files.items():
        pq.write_table(rows, delivery_dir / f"{name}.parquet")
    del hospital.rows["icustay_detail"][0], hospital.rows["labevents"][1]
    del hospital.rows["kdigo_stages"][-2:]
    corrected = hospital.write(tmp_path / "corrected")

    command = (
        f"refresh {delivery_dir} --number 7 --source {source} --output {output}".split()
    )
    with stopped_before_finishing("delivered_labevents"):
        main(command)
    main(command)
    tables = StudyTables.open(spark, source, output)
    expected = change_log(source, corrected)
    assert {stay for _, stay, *_ in expected} == {1, 2, 3, 4, 6}
    assert_rows(tables.store.read("change_log"), expected)
    for name in STAGES:
        assert tables.store.stamp(name) == tables.stamp
        assert_matches_sql(tables.store.read(name), load_statement(name), corrected)
    assert tables.store.read("delivered_kdigo_stages").count() == 1
    assert_rows(refresh(tables, Delivery.of()), [])
