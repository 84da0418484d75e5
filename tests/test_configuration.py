"""Tests for study configuration and the command-line interface."""

import json
import shutil

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from cohortspark.cli import JOBS, main
from cohortspark.plans.analysis.jobs import statistical_analysis
from cohortspark.plans.spec import DEFAULT, StudySpec
from cohortspark.plans.statements import load_statement
from cohortspark.sources.store import TableStore
from tests.compare import assert_matches_sql, assert_rows, rows_of, run_sql
from tests.hospital import CREATININE, Hospital

DIURETIC_STUDY = {
    "cohort": {
        "landmark_hours": 48,
        "treatment": "diuretic",
        "treatment_drugs": [
            {
                "column": "furosemide",
                "terms": ["Furosemide"],
                "sources": ["prescriptions"],
            }
        ],
        "cotreatments": [{"column": "metoprolol", "terms": ["metoprolol"]}],
    },
    "analysis": {
        "continuous": ["age", "weight", "sofa"],
        "binary": ["metoprolol"],
        "caliper": 0.1,
        "subgroup_age": 70,
        "forest": {"trees": 8, "max_sweeps": 1},
    },
}


def test_spec_round_trips_through_json():
    custom = StudySpec.from_json(json.dumps(DIURETIC_STUDY))
    assert StudySpec.from_json("{}") == DEFAULT != custom
    assert all(
        StudySpec.from_json(spec.to_json()) == spec for spec in (DEFAULT, custom)
    )


@pytest.mark.parametrize(
    "settings, message",
    [
        ({"cohort": {"landmark": 12}}, "Unknown settings in study.cohort: landmark"),
        ({"cohort": {"landmark_hours": "12"}}, "landmark_hours must be of type int"),
        ({"cohort": {"landmark_hours": 0}}, "must be positive"),
        ({"cohort": {"bypass_terms": "bypass"}}, "must be a list"),
        ({"cohort": {"treatment": "insulin"}}, "Column names repeat"),
        ({"analysis": {"binary": ["age"]}}, "listed twice"),
        ({"analysis": {"forest": {"trees": 0}}}, "trees must be at least 1"),
    ],
)
def test_invalid_settings_raise_descriptive_errors(settings, message):
    with pytest.raises(ValueError, match=message):
        StudySpec.from_json(json.dumps(settings))


def test_list_command_prints_jobs_with_descriptions(capsys):
    main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(JOBS)
    assert all(line.endswith(".") for line in lines)


def test_custom_study_runs_from_config_file(spark, tiny_data, tmp_path, capsys):
    (tmp_path / "study.json").write_text(json.dumps(DIURETIC_STUDY))
    path_options = (
        f"--source {tiny_data} --output {tmp_path}/tables --save {tmp_path}/result"
    )
    main(f"run run_study {path_options} --config {tmp_path}/study.json".split())

    row_counts = dict(spark.read.parquet(f"{tmp_path}/result").collect())
    landmarks = run_sql(load_statement("landmark_sensitivity"), tiny_data)
    cohort_sizes = dict(row[:2] for row in rows_of(landmarks))
    assert (row_counts["cohort"], row_counts["balance_after"]) == (cohort_sizes[48], 4)
    TableStore(spark, tmp_path / "tables").create_views()
    assert spark.table("exposure").columns == ["stay_id", "diuretic", "furosemide"]
    subgroups = spark.sql("SELECT subgroup FROM subgroup_odds_ratios")
    assert_rows(subgroups, [("Age <70",), ("Age >=70",)])
    assert spark.sql("SELECT * FROM effects WHERE odds_ratio > 0").count() == 3
    main(f"show effects --output {tmp_path}/tables".split())
    assert "adjusted_after" in capsys.readouterr().out


def test_analyse_command_recovers_known_effect_from_exported_table(spark, tmp_path):
    rng, n = np.random.default_rng(8), 20_000
    sofa, noise = rng.normal(size=(2, n))
    treated = (rng.logistic(size=n) < 1.5 * sofa).astype(int)
    columns = {
        "case": np.arange(n),
        "beta_blocker": treated,
        "died": (rng.logistic(size=n) < 1.5 * sofa + np.log(0.5) * treated).astype(int),
        "sofa": sofa,
        "noise": np.where(rng.random(n) < 0.1, np.nan, noise),
    }
    pq.write_table(pa.table(columns), tmp_path / "export.parquet")
    roles = {
        "key": "case",
        "outcome": "died",
        "continuous": ["noise", "sofa"],
        "binary": [],
    }
    (tmp_path / "study.json").write_text(json.dumps({"analysis": roles}))
    options = f"--output {tmp_path}/tables --config {tmp_path}/study.json"
    main(f"analyse {tmp_path}/export.parquet {options}".split())

    effects = TableStore(spark, tmp_path / "tables").read("effects")
    adjusted, _, confounded = sorted(effects.collect())
    assert confounded.ci_low > 1
    assert (
        adjusted.covariates.startswith("sofa")
        and adjusted.ci_low < 0.5 < adjusted.ci_high
    )


def test_track_command_writes_live_outcomes(spark, tiny_data, tmp_path):
    (tmp_path / "kdigo_stages").mkdir()
    shutil.copy(f"{tiny_data}/kdigo_stages.parquet", tmp_path / "kdigo_stages")
    main(
        f"track outcome --source {tiny_data} --feeds {tmp_path} --output {tmp_path}/live".split()
    )
    outcomes = TableStore(spark, tmp_path / "live").read("live_outcome")
    assert_matches_sql(outcomes, load_statement("assessed_outcome"), tiny_data)


def test_empty_cohort_returns_null_estimates(spark, tmp_path):
    effects = statistical_analysis(spark, Hospital().write(tmp_path))
    models = ("crude_before", "crude_after", "adjusted_after")
    assert_rows(effects, [(model, 0, "", None, None, None, None) for model in models])
