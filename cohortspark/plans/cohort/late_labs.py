"""Update a stored cohort with late-arriving lab results.

A late creatinine result can be a stay's only one, which may add the stay to the cohort. It can
also precede the current baseline result, which changes the eGFR and may exclude the stay.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortspark.functions.times import add_hours
from cohortspark.plans.cohort.refresh import refresh
from cohortspark.plans.cohort.tables import StudyTables


def is_late(hours: int = 24) -> Column:
    """Return whether a lab result was reported more than ``hours`` after collection; never null."""
    return (F.col("storetime") > add_hours("charttime", hours)).eqNullSafe(True)


def merge_lab_results(tables: StudyTables, lab_results: DataFrame) -> DataFrame:
    """Merge new lab results and return the resulting change for each cohort stay.

    Stored downstream stages are also refreshed. If interrupted at any point, rerun with the same
    results to complete the merge.
    """
    before = tables.cohort
    refresh(tables, {"labevents": lab_results}, through="cohort")
    return _diff_baseline_labs(before, tables.cohort)


def _diff_baseline_labs(before: DataFrame, after: DataFrame) -> DataFrame:
    old = before.selectExpr("stay_id", "baseline_creat AS old_creat")
    return old.join(after, "stay_id", "full").selectExpr(
        "stay_id",
        """CASE WHEN old_creat IS NULL THEN 'insert'
                WHEN baseline_creat IS NULL THEN 'delete'
                WHEN old_creat != baseline_creat THEN 'update'
                ELSE 'unchanged' END AS action""",
        "old_creat",
        "baseline_creat",
        "egfr_baseline",
    )
