"""Tests that stages built together share source scans and match stages built individually."""

from cohortspark.plans.cohort.jobs import publish_study_tables
from cohortspark.plans.cohort.tables import STAGES, StudyTables
from tests.compare import assert_rows
from tests.hospital import ESMOLOL, RDW, Hospital, hours_after
from tests.metrics import measured


def test_publish_scans_each_large_event_table_once(spark, tmp_path):
    hospital, n_events = Hospital(), 2000
    hospital.stay(1)
    hospital.stay(None)
    for _ in range(n_events):
        hospital.lab(1, RDW, hours_after(1), 14.0)
        hospital.add("kdigo_stages", 1, hours_after(30), 2)
        hospital.add("prescriptions", 1, hours_after(1), "Furosemide")
        hospital.add("inputevents", 1, ESMOLOL, hours_after(1))
    hospital.add("prescriptions", 1, hours_after(1), None)
    with measured(spark) as metrics:
        publish_study_tables(
            spark, hospital.write(tmp_path / "source"), place=str(tmp_path)
        )
    assert metrics["inputRecords"] < 5 * n_events
    published = spark.read.parquet(str(tmp_path / "analysis_table"))
    actual = published.select(
        "stay_id", "rdw", "max_aki_stage", "loop_diuretics", "bb_esmolol"
    )
    assert_rows(actual, [(1, 14.0, 2, 1, 1)])


def test_events_do_not_leak_from_excluded_row_with_same_stay_id(spark, tmp_path):
    hospital = Hospital()
    hospital.stay(1)
    died_early = {
        "subject_id": 2,
        "icu_outtime": hours_after(200),
        "dod": hours_after(24).date(),
    }
    hospital.add("icustay_detail", **hospital.rows["icustay_detail"][0] | died_early)
    hospital.lab(2, RDW, hours_after(1), 14.0)
    hospital.add("kdigo_stages", 1, hours_after(100), 3)
    tables = StudyTables.open(spark, hospital.write(tmp_path), None)
    assert_rows(
        tables.analysis_table.select("stay_id", "rdw", "max_aki_stage"),
        [(1, None, None)],
    )
    assert tables.cohort_raw.count() == 2


def test_empty_sources_produce_empty_stages(spark, tmp_path):
    tables = StudyTables.open(spark, Hospital().write(tmp_path), None)
    assert all(tables.stage(name).isEmpty() for name in reversed(STAGES))
