"""Domain-agnostic treatment effect analysis for any table of observational units."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortspark.plans.analysis import breakdowns
from cohortspark.plans.analysis.frames import Analysis
from cohortspark.plans.spec import DEFAULT, AnalysisSpec, StudySpec
from cohortspark.sources.store import TableStore


def analyse_units(
    table: DataFrame,
    key: str,
    treatment: str,
    outcome: str,
    covariates: Sequence[str],
    output: str | None = None,
    settings: AnalysisSpec = DEFAULT.analysis,
) -> DataFrame:
    """Screen the covariates, match the complete cases and return one row per effect estimate.

    The result contains the crude effect before and after matching, the adjusted effect, and the
    effect in each subgroup whose required covariates are available. Treatment and outcome must be
    0 or 1, and the key must be unique. String covariates and those configured as categorical are
    encoded as indicators for matching. Pairs match exactly on the ``settings.match_within``
    columns. No other columns are read. Raises ValueError if a column is missing or invalid.
    """
    covariates = [name for name in covariates if name not in settings.match_within]
    categorical_cols = {
        *settings.categorical,
        *(c for c, dtype in table.dtypes if dtype == "string"),
    }
    analysis_spec = replace(
        settings,
        key=key,
        outcome=outcome,
        continuous=tuple(name for name in covariates if name not in categorical_cols),
        binary=(),
        categorical=tuple(name for name in covariates if name in categorical_cols),
    )
    store = TableStore(table.sparkSession, output)
    spec = StudySpec(analysis=analysis_spec)
    matched = Analysis.of_export(table, store, spec, treatment).on_complete_cases
    overall_df = matched.effects().withColumnRenamed("model", "analysis")
    subgroups_df = breakdowns.subgroup_effects(matched, matched.sample)
    subgroups_df = subgroups_df.withColumnRenamed("subgroup", "analysis")
    return overall_df.unionByName(subgroups_df.withColumn("covariates", F.lit("")))
