"""Baseline lab values. Results are joined by patient, so one result may match several stays."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortspark.functions.values import is_finite
from cohortspark.operators.features import tag_by_dictionary
from cohortspark.operators.measures import highest, min_measure, merged, total
from cohortspark.plans.cohort.study import Study

# A struct of ``charttime`` and ``baseline_creat``: the first positive result, lowest on ties.
CREATININE = "first_creat"
# The minimum red-cell distribution width.
RDW = "rdw"

_MIN_VALUE_EXPRESSIONS = {
    CREATININE: "IF(valuenum > 0, struct(charttime, valuenum AS baseline_creat), NULL)",
    RDW: "valuenum",
}


def get_finite_lab_results(study: Study, *lab_names: str) -> DataFrame:
    """Return the finite results for ``lab_names``, with a boolean ``is_<name>`` column per test.

    A test may be listed under several items, whose labels differ in case.
    """
    labels = {CREATININE: study.spec.creatinine_label, RDW: study.spec.rdw_label}
    return tag_by_dictionary(
        study.sources.read(
            "labevents", "subject_id", "itemid", "charttime", "valuenum"
        ),
        study.sources.read("d_items", "itemid", "label"),
        ["itemid"],
        {f"is_{name}": F.lower("label") == labels[name].lower() for name in lab_names},
    ).filter(is_finite("valuenum"))


def baseline_labs(study: Study, stays: DataFrame, *lab_names: str) -> DataFrame:
    """Return the requested baseline values (``CREATININE``, ``RDW``) for stays with a result."""
    results = get_finite_lab_results(study, *lab_names)
    measures = {
        name: min_measure(
            F.expr(f"IF(is_{name}, {_MIN_VALUE_EXPRESSIONS[name]}, NULL)")
        )
        for name in lab_names
    }
    return merged(
        study.in_baseline(stays, results, measures, on="subject_id", time="charttime")
    )


def first_creatinine(study: Study, stays: DataFrame) -> DataFrame:
    """Return ``charttime`` and ``baseline_creat`` for stays with a valid baseline creatinine."""
    creatinine = baseline_labs(study, stays, CREATININE).filter(
        f"{CREATININE} IS NOT NULL"
    )
    return creatinine.selectExpr(*study.summary_keys, f"{CREATININE}.*")


def summarise_baseline_labs(study: Study, stays: DataFrame) -> DataFrame:
    """Return the count, earliest, minimum and maximum of baseline results per stay and lab item."""
    columns = ("labevent_id", "subject_id", "itemid", "charttime", "valuenum")
    results = (
        study.sources.read("labevents", *columns)
        .filter(is_finite("valuenum"))
        .distinct()
    )
    result_struct = F.expr(
        "struct(charttime AS earliest_time, valuenum AS earliest_value)"
    )
    measures = {
        "n_results": total(F.lit(1)),
        "earliest": min_measure(result_struct),
        "lowest_value": min_measure("valuenum"),
        "highest_value": highest("valuenum"),
    }
    aggregates = study.in_baseline(
        stays, results, measures, on="subject_id", time="charttime", by=["itemid"]
    )
    return merged(aggregates).selectExpr(
        *aggregates.keys, "n_results", "earliest.*", "lowest_value", "highest_value"
    )
