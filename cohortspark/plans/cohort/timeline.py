"""All timestamped events of the stays in one table, for case review and designing new variables."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortspark.functions.times import elapsed_hours
from cohortspark.functions.values import finite
from cohortspark.operators.crowding import salted_join
from cohortspark.plans.cohort.study import Study
from cohortspark.sources.schemas import STAY_JOIN_KEYS

# The (timestamp, label, value) columns of each event table.
_EVENT_COLUMNS = {
    "labevents": ("charttime", "itemid", "valuenum"),
    "prescriptions": ("starttime", "drug", None),
    "inputevents": ("starttime", "itemid", None),
    "kdigo_stages": ("charttime", None, "aki_stage"),
    "organ_support": ("charttime", "ventilation_status", "dialysis_active"),
}


def _get_stay_events(study: Study, stays: DataFrame, table: str) -> DataFrame:
    time_col, label_col, value_col = _EVENT_COLUMNS[table]
    join_key = STAY_JOIN_KEYS[table]
    events = study.sources.read(
        table, *filter(None, (join_key, time_col, label_col, value_col))
    )
    stay_times = stays.select(
        *dict.fromkeys(["stay_id", join_key, "icu_intime", "icu_outtime"])
    )
    joined = salted_join(events.filter(F.isnotnull(time_col)), stay_times, join_key)
    if label_col == "itemid":
        joined = joined.join(
            study.sources.read("d_items", "itemid", "label"), "itemid", "left"
        )
        label_col = "label"
    return joined.selectExpr(
        "stay_id",
        "icu_intime",
        "icu_outtime",
        f"'{table}' AS source",
        f"{time_col} AS event_time",
        f"string({label_col or 'NULL'}) AS label",
        f"double({value_col or 'NULL'}) AS value",
    )


def build_event_timeline(study: Study, stays: DataFrame) -> DataFrame:
    """Return one row per stay and timestamped event of any source, relative to ICU admission."""
    events = reduce(
        DataFrame.union,
        (_get_stay_events(study, stays, table) for table in _EVENT_COLUMNS),
    )
    phase = (
        F.when(F.expr("event_time < icu_intime"), "before")
        .when(study.baseline.contains("event_time"), "baseline")
        .when(study.follow_up.contains("event_time"), "follow_up")
        .otherwise("after")
    )
    return events.select(
        "stay_id",
        "source",
        "event_time",
        elapsed_hours("icu_intime", "event_time").alias("hours_from_admission"),
        phase.alias("phase"),
        "label",
        finite("value").alias("value"),
    )
