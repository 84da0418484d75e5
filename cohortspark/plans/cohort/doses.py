"""Drugs started in the baseline window: the study treatment and the co-treatments.

Orders are admission-level and identify the drug in free text. Infusions are stay-level and
identify it through the item dictionary.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame

from cohortspark.functions.text import contains_any, normalise_name
from cohortspark.operators.features import (
    attach,
    tag_by_dictionary,
    tag_by_terms,
    fill_nulls_with_zero,
)
from cohortspark.operators.measures import (
    PartialAggregates,
    min_measure,
    merged,
    any_measure,
)
from cohortspark.plans.cohort.study import Study
from cohortspark.plans.spec import (
    DOSE_SOURCES,
    INFUSIONS,
    ORDERS,
    CohortSpec,
    DrugClass,
)
from cohortspark.session import run_together
from cohortspark.sources.schemas import STAY_JOIN_KEYS
from cohortspark.sources.tables import Sources


def get_named_drug_orders(sources: Sources) -> DataFrame:
    """Return orders with a non-blank drug name, normalised into ``drug_name``."""
    orders = sources.read(ORDERS).filter("trim(drug) != ''")
    return orders.withColumn("drug_name", normalise_name("drug")).drop("drug")


def classify_doses(
    sources: Sources, source: str, classes: Sequence[DrugClass]
) -> DataFrame:
    """Return the doses in ``source`` that match any drug class, with a boolean column per class."""
    terms = {drug_class.column: drug_class.terms for drug_class in classes}
    if source == ORDERS:
        return tag_by_terms(sources.read(ORDERS), "drug", terms)
    tags = {name: contains_any("label", terms[name]) for name in terms}
    items = sources.read("d_items", "itemid", "label")
    return tag_by_dictionary(sources.read(INFUSIONS), items, ["itemid"], tags)


def baseline_doses(
    study: Study, stays: DataFrame, classes: Sequence[DrugClass]
) -> list[PartialAggregates]:
    """Compute a 0/1 flag per class and the overall ``first_dose_time`` from each relevant source.

    Each source is scanned once for all classes, and only matching doses are joined.
    """

    def aggregate_source(source: str) -> PartialAggregates:
        source_classes = [
            drug_class for drug_class in classes if source in drug_class.sources
        ]
        measures = {"first_dose_time": min_measure("starttime")}
        measures |= {
            drug_class.column: any_measure(drug_class.column)
            for drug_class in source_classes
        }
        doses = classify_doses(study.sources, source, source_classes)
        return study.in_baseline(
            stays, doses, measures, on=STAY_JOIN_KEYS[source], time="starttime"
        )

    source_names = [
        name
        for name in DOSE_SOURCES
        if any(name in drug_class.sources for drug_class in classes)
    ]
    return run_together(
        study.spark, [partial(aggregate_source, name) for name in source_names]
    )


def dose_flags(
    study: Study,
    stays: DataFrame,
    classes: Sequence[DrugClass],
    summarised: bool = False,
) -> DataFrame:
    """Return every stay with a 0/1 flag per drug class.

    Set ``summarised`` if ``stays`` already has the merged ``baseline_doses`` columns.
    """
    columns = [drug_class.column for drug_class in classes]
    if classes and not summarised:
        stays = attach(
            stays, study.unit, merged(*baseline_doses(study, stays, classes))
        )
    return fill_nulls_with_zero(stays, columns).selectExpr(*study.unit, *columns)


def exposure_columns(spec: CohortSpec) -> list[str]:
    """Return the treatment column name, followed by the column name of each treatment drug."""
    return [spec.treatment, *(drug.column for drug in spec.treatment_drugs)]


def with_treatment(study: Study, stays: DataFrame) -> DataFrame:
    """Add the treatment flag, which is 1 if any of the existing treatment drug flags is 1."""
    treatment_col, *drug_cols = exposure_columns(study.spec)
    return stays.selectExpr(
        "*", f"greatest(0, {', '.join(drug_cols)}) AS {treatment_col}"
    )


def exposure(study: Study, stays: DataFrame, summarised: bool = False) -> DataFrame:
    """Return every stay with a 0/1 treatment flag and the ``dose_flags`` of each treatment drug."""
    flags = with_treatment(
        study, dose_flags(study, stays, study.spec.treatment_drugs, summarised)
    )
    return flags.selectExpr(*study.unit, *exposure_columns(study.spec))
