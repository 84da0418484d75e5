"""Row-by-row builders for small source tables. All patients and records are synthetic."""

import math
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from cohortspark.sources.schemas import SCHEMAS

CREATININE, RDW, ESMOLOL, PLATELETS = 1, 2, 3, 4

# 02:30 on the next day falls in the daylight saving gap of the test session's time zone.
ADMISSION_TIME = datetime(2021, 3, 13, 2, 30)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def hours_after(hours: float, start: datetime = ADMISSION_TIME) -> datetime:
    return start + timedelta(hours=hours)


class Hospital:
    def __init__(self):
        self.rows = {table: [] for table in SCHEMAS}
        self.add("d_items", CREATININE, "Creatinine", "labevents")
        self.add("d_items", RDW, "RDW", "labevents")
        self.add("d_items", ESMOLOL, "Esmolol drip", "inputevents")
        self.add("d_items", PLATELETS, "Platelets", "inputevents")

    def add(self, table: str, *values, **named_values) -> None:
        self.rows[table].append(dict(zip(SCHEMAS[table], values)) | named_values)

    def lab(
        self, subject_id: int, item_id: int, drawn_at, value, reported=None
    ) -> None:
        self.add(
            "labevents",
            len(self.rows["labevents"]),
            subject_id,
            item_id,
            drawn_at,
            reported,
            value,
        )

    def stay(
        self, stay: int, creatinine=1.0, assessed=True, septic=True, **overrides
    ) -> None:
        """Add an ICU stay; by default it is cohort-eligible, lasts 72 hours and has equal ids."""
        defaults = {
            "stay_id": stay,
            "subject_id": stay,
            "hadm_id": stay,
            "gender": "M",
            "admission_age": 50.0,
            "icu_intime": ADMISSION_TIME,
            "icu_outtime": hours_after(72),
            "first_hosp_stay": True,
            "first_icu_stay": True,
        }
        self.add("icustay_detail", **defaults | overrides)
        self.add("sepsis3", stay, stay, ADMISSION_TIME, 4, septic)
        if creatinine is not None:
            self.lab(stay, CREATININE, hours_after(5), creatinine)
        if assessed:
            self.add("kdigo_stages", stay, hours_after(24.1), 0)

    def table(self, name: str) -> pa.Table:
        schema = pa.schema(
            {column: _ARROW_TYPES[dtype] for column, dtype in SCHEMAS[name].items()}
        )
        return pa.Table.from_pylist(self.rows[name], schema)

    def write(self, output_dir: Path) -> str:
        output_dir.mkdir(exist_ok=True)
        for name in self.rows:
            pq.write_table(self.table(name), output_dir / f"{name}.parquet")
        return str(output_dir)


_TABLES_WITH_DUPLICATES = [
    "labevents",
    "kdigo_stages",
    "prescriptions",
    "inputevents",
    "icd_codes",
    "events",
]
_EDGE_CASE_NUMBERS = [None, math.nan, math.inf, -math.inf, 0.0, -1.0]
_LABELS = [
    "CREATININE",
    "Creatinine ",
    "rdw",
    None,
    "NorEpinephrine",
    "Insulin",
    "Labetalol",
]
_DRUGS = [
    *[
        "METOPROLOL Tartrate",
        " labetalol ",
        "Métoprolol",
        "esmolol + insulin",
        "Furosemide",
    ],
    *[
        "Vancomycin",
        "vanco mycin",
        "Dopamine",
        "Aspirin",
        "aspirin",
        "\taspirin",
        "",
        "  ",
        None,
    ],
    "x" * 3000 + " Amikacin",
]
_CODES = ["4019", "I10", "I159", "I16", "i10", " I10", "40", "3611", "0210", "", None]
EDGE_CASE_PROPS = [
    *[None, "", "{}", '{"k": "30"}', '{"k": 30.5}', '{"k": null}', '[{"k": 30}]'],
    *[
        "{'k': 30}",
        '{"k": 30',
        '{"k": 30, "x": }',
        '{"k": 30} and more',
        '{"x": [], "k": 30}',
    ],
    *[
        '{"k":20},7',
        '{"k":20},{"k":1}',
        '{"k":20},null',
        '{"k":20}]',
        '{"k": 30.0}',
        '{"k": 3e1}',
    ],
    *(f'{{"k": {k}}}' for k in (2**64, -(2**64), 10**50)),
]


def make_messy_hospital(n_stays: int = 300) -> Hospital:
    """Generate tables with nulls, NaNs, duplicates and events on every window boundary.

    The data is skewed: one patient has a third of the stays.
    """
    rng, hospital = random.Random(7), Hospital()

    def maybe_replace(default, replacements=(None,), probability=0.03):
        return rng.choice(replacements) if rng.random() < probability else default

    def sample_time(start: datetime, end: datetime):
        boundary = rng.choice(
            [start, end, *(hours_after(h, start) for h in (12, 24, 48))]
        )
        boundary += timedelta(microseconds=rng.choice([-1, 0, 1]))
        random_time = hours_after(rng.uniform(-6, rng.choice([20, 90])), start)
        return maybe_replace(maybe_replace(random_time, [boundary], 0.3))

    for item_id, label in enumerate(_LABELS, start=5):
        hospital.add(
            "d_items", item_id, label, "labevents" if item_id < 9 else "inputevents"
        )
    hospital.add(
        "d_icd_procedures", "3611", 9, "(Aorto)Coronary Artery Bypass of one artery"
    )
    hospital.add("d_icd_procedures", "3611", 10, "Coronary  artery bypass")
    hospital.add("d_icd_procedures", "0210", 10, None)

    for stay_id in range(-5, n_stays - 5):
        subject_id = 0 if stay_id % 3 == 0 else stay_id
        hadm_id = 0 if stay_id % 4 == 0 else stay_id
        base_time = rng.choice(
            [ADMISSION_TIME, datetime(1969, 12, 29, 23, 59, 59), datetime(2180, 11, 3)]
        )
        start = hours_after(
            rng.choice([0, 24, rng.uniform(0, 900), rng.uniform(0, 900)]), base_time
        )
        end = hours_after(
            maybe_replace(rng.uniform(30, 200), [-3, 23.2, 24, 12_000], 0.15), start
        )
        hospital.add(
            "icustay_detail",
            stay_id,
            subject_id,
            hadm_id,
            gender=maybe_replace(rng.choice("FM"), ["f", "m", None], 0.1),
            race=maybe_replace("OTHER"),
            admission_age=maybe_replace(
                rng.uniform(18, 90), [17.9, 18.0, *_EDGE_CASE_NUMBERS], 0.1
            ),
            icu_intime=maybe_replace(start),
            icu_outtime=maybe_replace(end),
            dod=maybe_replace(
                None, [hours_after(h, start).date() for h in (0, 24, 48)], 0.1
            ),
            first_hosp_stay=maybe_replace(True, [False, None]),
            first_icu_stay=maybe_replace(True, [False, None]),
        )
        if maybe_replace(True):
            septic = maybe_replace(True, [False, None])
            hospital.add(
                "sepsis3", stay_id, subject_id, sample_time(start, end), 3, septic
            )
        if maybe_replace(True):
            values = [
                maybe_replace(round(rng.gauss(50, 9)), _EDGE_CASE_NUMBERS)
                for _ in range(23)
            ]
            hospital.add(
                "first_day_summary",
                stay_id,
                values[0],
                stay_id % 9,
                maybe_replace(30),
                *values[1:],
            )
        if hadm_id == stay_id and maybe_replace(True):
            hospital.add(
                "charlson",
                hadm_id,
                *(maybe_replace(rng.randrange(2)) for _ in range(6)),
            )
        for _ in range(rng.randrange(22)):
            value = maybe_replace(
                round(rng.lognormvariate(0, 0.8), 1), _EDGE_CASE_NUMBERS, 0.15
            )
            item_id = rng.choice([1, 1, 1, 2, 2, 5, 6, 7, 8, 99])
            drawn_at = sample_time(start, end)
            reported_at = drawn_at and maybe_replace(
                hours_after(rng.choice([1, 1, 24, 25]), drawn_at)
            )
            hospital.lab(subject_id, item_id, drawn_at, value, reported_at)
        for _ in range(rng.randrange(12)):
            time = sample_time(start, end)
            risk = 0.4 if time and time > hours_after(24, start) else 0.03
            hospital.add(
                "kdigo_stages",
                stay_id,
                time,
                maybe_replace(0, [1, 2, 3, 4, None], risk),
            )
        for _ in range(rng.randrange(4)):
            status = rng.choice(
                ["InvasiveVent", "invasivevent", "NonInvasiveVent", None]
            )
            dialysis = maybe_replace(0, [1, None], 0.1)
            item_id = rng.choice([3, 4, 8, 9, 10, 11, 99])
            hospital.add(
                "organ_support", stay_id, sample_time(start, end), dialysis, status
            )
            hospital.add("inputevents", stay_id, item_id, sample_time(start, end))
            hospital.add(
                "prescriptions", hadm_id, sample_time(start, end), rng.choice(_DRUGS)
            )
            record_type = rng.choice(
                ["diagnosis", "diagnosis", "procedure", "Diagnosis"]
            )
            code = rng.choice(_CODES)
            version = rng.choice([9, 10, None])
            hospital.add("icd_codes", hadm_id, record_type, code, version)

        hours = maybe_replace(rng.randrange(5, 80), [11, 12, -40, 2**62], 0.1)
        props = maybe_replace(f'{{"k": {hours}}}', EDGE_CASE_PROPS, 0.2)
        hospital.add(
            "events",
            stay_id,
            maybe_replace(start),
            maybe_replace(subject_id),
            "signup",
            1.0,
            props,
        )
        for _ in range(rng.randrange(14)):
            record_type = rng.choice(
                ["view", "view", "purchase", "click", "error", "View", None]
            )
            value = maybe_replace(
                rng.expovariate(1 / 30), [5.0, 25.0, 150.0, *_EDGE_CASE_NUMBERS], 0.2
            )
            time = sample_time(start, hours_after(12 + min(hours, 99), start))
            hospital.add(
                "events", stay_id, time, maybe_replace(subject_id), record_type, value
            )

    for table in _TABLES_WITH_DUPLICATES:
        rows = hospital.rows[table]
        rows += rng.choices(rows, k=len(rows) // 10)
        rng.shuffle(rows)
    return hospital
