"""Tests for jobs that abort or are rerun on changed inputs."""

from dataclasses import replace

import pytest

from cohortspark.plans.cohort.jobs import build_cohort, build_study_tables
from cohortspark.plans.spec import DEFAULT, StudySpec
from tests.compare import assert_rows
from tests.hospital import Hospital


def test_rebuilds_tables_when_source_or_spec_changes(spark, tmp_path):
    hospital = Hospital()
    output = str(tmp_path / "output")
    hospital.stay(1)
    assert build_cohort(spark, hospital.write(tmp_path / "source"), output).count() == 1
    hospital.stay(2, admission_age=70.0)
    source = hospital.write(tmp_path / "source")
    assert build_cohort(spark, source, output).count() == 2
    elderly_spec = StudySpec(replace(DEFAULT.cohort, min_age=65))
    assert_rows(
        build_cohort(spark, source, output, elderly_spec).select("stay_id"), [(2,)]
    )


def test_build_fails_on_duplicate_source_key(spark, tmp_path):
    hospital = Hospital()
    hospital.stay(1)
    hospital.add("first_day_summary", 1, 70.0)
    hospital.add("first_day_summary", 1, 80.0)
    with pytest.raises(RuntimeError, match="multiplied rows"):
        build_study_tables(spark, hospital.write(tmp_path))
