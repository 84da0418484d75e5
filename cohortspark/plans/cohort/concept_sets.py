"""Derive study variables from a table of diagnosis codes and drug terms.

A ``code`` pattern is a prefix match on the diagnoses of a stay's admission, regardless of ICD
version or time. A ``term`` is a substring match on the lowercased drug names of baseline doses.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortspark.operators.concepts import concept_counts
from cohortspark.operators.crowding import salted_join
from cohortspark.operators.measures import merged, total
from cohortspark.plans.cohort.covariates import diagnoses
from cohortspark.plans.cohort.study import Study
from cohortspark.plans.spec import INFUSIONS, ORDERS
from cohortspark.session import run_together
from cohortspark.sources.scratch import materialise
from cohortspark.sources.tables import SchemaError

CODE, TERM = "code", "term"

_CONCEPT_SET_COLUMNS = ("kind", "concept", "pattern")


def concept_features(study: Study, concept_sets: DataFrame) -> DataFrame:
    """Return ``n_rows`` and ``n_patterns`` for each stay, ``kind`` and ``concept`` with a match.

    ``concept_sets`` can be any size and needs string columns ``kind``, ``concept`` and ``pattern``.
    Patterns are literal, so terms must be lowercase. Rows with nulls are dropped and the rest are
    deduplicated; duplicate source rows all count. An unknown kind raises ``SchemaError``.
    """
    if missing := [
        name
        for name in _CONCEPT_SET_COLUMNS
        if (name, "string") not in concept_sets.dtypes
    ]:
        raise SchemaError(
            f"The concept sets lack the text columns {', '.join(missing)}."
        )
    patterns = materialise(
        concept_sets.select(*_CONCEPT_SET_COLUMNS).dropna().distinct()
    )
    if unknown := patterns.filter(~F.col("kind").isin(CODE, TERM)).first():
        raise SchemaError(
            f"The kind {unknown.kind!r} of a concept is neither {CODE} nor {TERM}."
        )

    def count_matches(kind: str, count_fn) -> DataFrame:
        counts = count_fn(study, patterns.filter(F.col("kind") == kind)).withColumn(
            "kind", F.lit(kind)
        )
        return counts.select("stay_id", "kind", "concept", "n_rows", "n_patterns")

    tasks = [
        partial(count_matches, CODE, _count_diagnosis_concepts),
        partial(count_matches, TERM, _count_dose_concepts),
    ]
    return DataFrame.union(*run_together(study.spark, tasks))


def _count_diagnosis_concepts(study: Study, patterns: DataFrame) -> DataFrame:
    """Count matches per admission before joining to stays, to avoid a many-to-many join."""
    codes = diagnoses(study).groupBy("hadm_id", F.col("icd_code").alias("text"))
    code_counts = codes.agg(F.count("*").alias("n_rows"))
    counts = concept_counts(code_counts, patterns, ["hadm_id"], anywhere=False)
    return salted_join(study.stays().select("stay_id", "hadm_id"), counts, "hadm_id")


def _count_dose_concepts(study: Study, patterns: DataFrame) -> DataFrame:
    count_in_baseline = partial(
        study.in_baseline, measures={"n_rows": total(F.lit(1))}, time="starttime"
    )
    orders = study.sources.read(ORDERS).selectExpr(
        "hadm_id", "starttime", "lower(drug) AS text"
    )
    order_counts = merged(
        count_in_baseline(study.stays(), orders, on="hadm_id", by=["text"])
    )
    infusions = study.sources.read(INFUSIONS)
    item_counts = merged(
        count_in_baseline(study.stays(), infusions, on="stay_id", by=["itemid"])
    )
    labels = study.sources.read("d_items", "itemid", "label").withColumn(
        "text", F.lower("label")
    )
    infusion_counts = item_counts.join(labels, "itemid").select(*order_counts.columns)
    return concept_counts(
        order_counts.union(infusion_counts), patterns, ["stay_id"], anywhere=True
    )
