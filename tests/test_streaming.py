"""Each streaming job processes partial input, is interrupted, replays its last batch and resumes."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from cohortspark.plans.cohort.study import Study
from cohortspark.plans.statements import prepend_dependencies, load_statement
from cohortspark.sources.files import Folder
from cohortspark.sources.store import TableStore
from cohortspark.streaming import labs, stays
from cohortspark.streaming.feeds import read_feed
from cohortspark.streaming.stays import LiveStudy
from tests.compare import assert_matches_sql, assert_rows, get_physical_plan
from tests.hospital import Hospital, hours_after


@pytest.fixture
def run_interrupted(spark, messy_data, tmp_path, monkeypatch):
    def write_input_files(
        tables: list[str], name: str, start: float, fraction: float
    ) -> None:
        for table in tables:
            rows = pq.read_table(Path(messy_data, f"{table}.parquet"))
            batch = rows.slice(int(start * len(rows)), int(fraction * len(rows)))
            (tmp_path / table).mkdir(exist_ok=True)
            pq.write_table(batch, tmp_path / table / f"{name}.parquet")

    def fail_after_write(*args, create_text=Folder.create_text) -> None:
        create_text(*args)
        raise InterruptedError

    def run(start_job, *tables: str) -> LiveStudy:
        def process_available() -> LiveStudy:
            study = LiveStudy(
                Study.open(spark, messy_data), TableStore(spark, tmp_path / "store")
            )
            streams = [
                read_feed(spark, table, str(tmp_path / table), 1) for table in tables
            ]
            start_job(study, *streams).awaitTermination()
            return study

        write_input_files(tables, "first", 0.0, 0.4)
        process_available()
        write_input_files(tables, "overlapping", 0.3, 0.4)
        with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
            patch.setattr(Folder, "create_text", fail_after_write)
            process_available()
        write_input_files(tables, "rest", 0.6, 1.0)
        return process_available()

    return run


def test_lab_results_are_ingested_exactly_once(run_interrupted, messy_data):
    def ingest(study, stream):
        return labs.ingest_labs(stream, study.store)

    store = run_interrupted(ingest, "labevents").store
    for table, condition in [
        (labs.RECEIVED_TABLE, "NOT NULL"),
        (labs.QUARANTINE_TABLE, "NULL"),
    ]:
        ids_sql = (
            f"SELECT DISTINCT labevent_id FROM labevents WHERE charttime IS {condition}"
        )
        assert_matches_sql(store.read(table).select("labevent_id"), ids_sql, messy_data)
    daily_counts_sql = """
        SELECT charttime::DATE AS chart_date, count(*) AS n_results,
               count(*) FILTER (isfinite(valuenum)) AS n_valued,
               count(*) FILTER (storetime > charttime + INTERVAL 1 DAY) AS n_late
        FROM (SELECT DISTINCT * FROM labevents WHERE charttime IS NOT NULL) GROUP BY ALL"""
    assert_matches_sql(labs.summarize_daily_intake(store), daily_counts_sql, messy_data)


def test_streaming_creatinine_matches_batch(run_interrupted, messy_data):
    study = run_interrupted(LiveStudy.track_creatinine, "labevents")
    assert_matches_sql(
        study.read(stays.CREATININE), load_statement("baseline_creatinine"), messy_data
    )


def test_streaming_exposure_matches_batch(run_interrupted, messy_data):
    study = run_interrupted(LiveStudy.track_exposure, "prescriptions", "inputevents")
    exposure_sql = """-- uses: baseline_doses
        SELECT stay_id, min(starttime) AS first_dose_time,
               max(name LIKE '%labetalol%')::INT AS bb_labetalol,
               max(name LIKE '%metoprolol%')::INT AS bb_metoprolol,
               max(name LIKE '%esmolol%')::INT AS bb_esmolol
        FROM baseline_doses WHERE regexp_matches(name, 'labetalol|metoprolol|esmolol')
        GROUP BY stay_id"""
    assert_matches_sql(
        study.read(stays.EXPOSURE_TABLE), prepend_dependencies(exposure_sql), messy_data
    )


def test_streaming_outcome_matches_batch(run_interrupted, messy_data):
    study = run_interrupted(LiveStudy.track_outcome, "kdigo_stages")
    assert_matches_sql(
        study.read(stays.OUTCOME_TABLE), load_statement("assessed_outcome"), messy_data
    )


def test_streaming_funnel_matches_batch(run_interrupted, messy_data):
    study = run_interrupted(LiveStudy.track_funnel, "kdigo_stages")
    assert_matches_sql(
        study.read(stays.FUNNEL_TABLE), load_statement("attrition_funnel"), messy_data
    )


def test_late_arriving_assessment_excludes_previously_included_stay(spark, tmp_path):
    hospital = Hospital()
    input_dir = tmp_path / "feed"
    for stay_id in range(20):
        hospital.stay(stay_id, assessed=False)
    input_dir.mkdir()
    study = LiveStudy(
        Study.open(spark, hospital.write(tmp_path / "source")), TableStore(spark)
    )
    for hours, stage, cohort_size in [(30, 0, 1), (3, 2, 0)]:
        batch = Hospital()
        batch.add("kdigo_stages", 1, hours_after(hours), stage)
        pq.write_table(batch.table("kdigo_stages"), input_dir / f"{hours}.parquet")
        study.track_funnel(
            read_feed(spark, "kdigo_stages", str(input_dir))
        ).awaitTermination()
        assert (
            study.read(stays.FUNNEL_TABLE).filter("step = 7").first().n_remaining
            == cohort_size
        )
    row_counts = [
        spark.read.parquet(path).count()
        for path in study.store.locations(stays.FLAGS_TABLE)
    ]
    assert row_counts == [20, 1, 1]


def test_candidate_stays_are_pruned_to_batch_time_range(spark, tmp_path):
    hospital = Hospital()
    intervals = [
        (-24, None),
        (-500, 0),
        (10, 11),
        (-24.001, -1),
        (10.001, 99),
        (-500, -0.001),
    ]
    for stay_id, (start, end) in enumerate(intervals):
        outtime = None if end is None else hours_after(end)
        hospital.stay(
            stay_id, assessed=False, icu_intime=hours_after(start), icu_outtime=outtime
        )
    for charttime in (hours_after(0), hours_after(10), None):
        hospital.add("kdigo_stages", 0, charttime, 0)
    study = Study.open(spark, hospital.write(tmp_path))
    candidates = study.stays_around(
        study.stays(), study.sources.read("kdigo_stages"), "charttime"
    )
    assert_rows(candidates.select("stay_id"), [(0,), (1,), (2,)])


def test_very_late_row_does_not_select_intervening_stays(spark, tmp_path):
    hospital = Hospital()
    for week in range(60):
        hospital.stay(
            week,
            icu_intime=hours_after(168 * week),
            icu_outtime=hours_after(168 * week + 72),
        )
    study = Study.open(spark, hospital.write(tmp_path))
    for weeks in ([0, 59], [*range(20), *range(40, 60)]):
        batch = study.stays().filter(F.col("stay_id").isin(weeks))
        candidates = study.stays_around(study.stays(), batch, "icu_outtime").select(
            "stay_id"
        )
        assert_rows(candidates, zip(weeks))
        assert "LessThanOrEqual(icu_intime" in get_physical_plan(candidates)
