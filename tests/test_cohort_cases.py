"""Edge-case tests for cohort definitions, using one hand-built stay per case."""

from datetime import date, datetime

import pytest

from cohortspark.plans.cohort.tables import StudyTables
from tests.hospital import CREATININE, ESMOLOL, PLATELETS, RDW, Hospital, hours_after

CASE_NAMES = """plain minor adult readmitted not_septic several_results no_result boundary_hours
    died_same_day died_next_day injured_at_landmark injured_at_discharge unassessed worsening
    two_drugs dose_too_late hypertensive other_diagnosis bypass same_code_other_version
    ventilated_before wrong_source"""
CASE_IDS = {name: index for index, name in enumerate(CASE_NAMES.split())}


def make_case_hospital() -> Hospital:
    hospital = Hospital()
    intime = datetime(2021, 1, 1, 10, 59)
    overrides = {
        "minor": {"admission_age": 17.0},
        "adult": {"admission_age": 18.0},
        "readmitted": {"first_icu_stay": False},
        "not_septic": {"septic": False},
        "no_result": {"creatinine": None},
        "unassessed": {"assessed": False},
        "boundary_hours": {
            "icu_intime": intime,
            "icu_outtime": datetime(2021, 1, 2, 10, 1),
        },
        "died_same_day": {"icu_intime": intime, "dod": date(2021, 1, 1)},
        "died_next_day": {"icu_intime": intime, "dod": date(2021, 1, 2)},
    }
    for name, stay_id in CASE_IDS.items():
        hospital.stay(stay_id, **overrides.get(name, {}))
    for hours, value in [(-1, 2.0), (1, 0.0), (2, None), (3, 1.3), (3, 1.1), (4, 0.8)]:
        hospital.lab(CASE_IDS["several_results"], CREATININE, hours_after(hours), value)
        hospital.lab(CASE_IDS["several_results"], RDW, hours_after(hours), value)
    hospital.add("kdigo_stages", CASE_IDS["injured_at_landmark"], hours_after(24), 1)
    hospital.add("kdigo_stages", CASE_IDS["injured_at_discharge"], hours_after(72), 1)
    hospital.add("kdigo_stages", CASE_IDS["worsening"], hours_after(50), 3)
    hospital.add("kdigo_stages", CASE_IDS["worsening"], hours_after(30), 1)
    hospital.add(
        "prescriptions", CASE_IDS["two_drugs"], hours_after(0), "METOPROLOL Tartrate"
    )
    hospital.add("inputevents", CASE_IDS["two_drugs"], ESMOLOL, hours_after(24))
    hospital.add(
        "prescriptions", CASE_IDS["dose_too_late"], hours_after(24.001), "Labetalol"
    )
    hospital.add("prescriptions", CASE_IDS["wrong_source"], hours_after(2), "Dopamine")
    hospital.add("inputevents", CASE_IDS["wrong_source"], PLATELETS, hours_after(2))
    hospital.add("icd_codes", CASE_IDS["hypertensive"], "diagnosis", "I10", 10)
    hospital.add("icd_codes", CASE_IDS["other_diagnosis"], "diagnosis", "I16", 10)
    hospital.add("icd_codes", CASE_IDS["bypass"], "procedure", "3611", 9)
    hospital.add(
        "icd_codes", CASE_IDS["same_code_other_version"], "procedure", "3611", 10
    )
    hospital.add("d_icd_procedures", "3611", 9, "Coronary artery bypass")
    hospital.add("d_icd_procedures", "3611", 10, "Drainage")
    hospital.add(
        "organ_support",
        CASE_IDS["ventilated_before"],
        hours_after(-500),
        None,
        "InvasiveVent",
    )
    return hospital


@pytest.fixture(scope="module")
def stays(spark, tmp_path_factory):
    """Return eligible stays by case name, with exclusion flags and, if included, study variables."""
    tables = StudyTables.open(
        spark, make_case_hospital().write(tmp_path_factory.mktemp("cases")), None
    )
    rows_by_case = {}
    for df in (tables.cohort_raw, tables.analysis_table):
        for row in df.toArrow().to_pylist():
            rows_by_case.setdefault(list(CASE_IDS)[row["stay_id"]], {}).update(row)
    return rows_by_case


def test_eligibility_and_cohort_membership(stays):
    assert set(CASE_IDS) - set(stays) == {"minor", "readmitted", "not_septic"}
    assert {name for name, row in stays.items() if "aki" not in row} == {
        "no_result",
        "boundary_hours",
        "died_same_day",
        "died_next_day",
        "injured_at_landmark",
        "unassessed",
    }


@pytest.mark.parametrize(
    "name, expected",
    [
        (
            "plain",
            {
                "aki": 0,
                "first_aki_time": None,
                "max_aki_stage": None,
                "hours_to_event": 48,
            },
        ),
        (
            "plain",
            {"hypertension": None, "diabetes": None, "cabg": 0, "ventilation": 0},
        ),
        ("several_results", {"baseline_creat": 1.1, "rdw": 0.0}),
        (
            "no_result",
            {
                "egfr_baseline": None,
                "excl_egfr_lt_15": None,
                "excl_missing_creat": True,
            },
        ),
        ("boundary_hours", {"excl_icu_lt_24h": False}),
        ("died_same_day", {"excl_death_24h": False}),
        ("died_next_day", {"excl_death_24h": True}),
        ("injured_at_landmark", {"excl_aki_baseline": True}),
        ("injured_at_discharge", {"aki": 1, "hours_to_event": 48}),
        ("unassessed", {"excl_no_aki_measurement": True}),
        (
            "worsening",
            {
                "first_aki_time": hours_after(30),
                "hours_to_event": 6,
                "max_aki_stage": 3,
            },
        ),
        (
            "two_drugs",
            {"beta_blocker": 1, "bb_labetalol": 0, "bb_metoprolol": 1, "bb_esmolol": 1},
        ),
        ("dose_too_late", {"beta_blocker": 0}),
        ("wrong_source", {"vasopressor": 0, "platelet_infusion": 1}),
        ("hypertensive", {"hypertension": 1}),
        ("other_diagnosis", {"hypertension": 0}),
        ("bypass", {"cabg": 1, "hypertension": None}),
        ("same_code_other_version", {"cabg": 0}),
        ("ventilated_before", {"ventilation": 1}),
    ],
)
def test_derived_columns_match_definitions(stays, name, expected):
    assert {column: stays[name][column] for column in expected} == expected
