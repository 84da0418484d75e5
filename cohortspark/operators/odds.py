"""Crude odds ratios from two-by-two contingency tables.

A logistic regression on the treatment alone has a closed-form solution, so a single aggregation
produces estimates for any number of groups without fitting a model.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortspark.functions.stats import ESTIMATE_COLUMNS, Z_95, two_sided_p
from cohortspark.functions.values import quoted, string_array_literal


def cell_names(outcome: str) -> list[str]:
    """Return the four cell column names, treated before control and event before no event."""
    return [
        f"{arm}_{prefix}{outcome}"
        for arm in ("treated", "control")
        for prefix in ("", "no_")
    ]


def cell_counts(
    treatment: str, outcome: str, weight: str | None = None
) -> list[Column]:
    """Build aggregates that count the four cells, ignoring null treatments and outcomes."""
    arm_sql = quoted(treatment)
    event_sql = quoted(outcome)
    weight_sql = quoted(weight) if weight else "1"
    conditions = [
        f"{arm_sql} = {t} AND {event_sql} = {y}" for t in (1, 0) for y in (1, 0)
    ]
    return [
        F.expr(
            f"coalesce(sum({weight_sql}) FILTER (WHERE {condition}), 0) AS {quoted(name)}"
        )
        for condition, name in zip(conditions, cell_names(outcome))
    ]


def with_estimates(df: DataFrame, ratio_sql: str, variance_sql: str) -> DataFrame:
    """Add an odds ratio, its 95 percent Wald interval and its p-value.

    The ratio and the variance of its logarithm are SQL expressions, null where undefined.
    """
    return (
        df.selectExpr(
            "*", f"{ratio_sql} AS odds_ratio", f"sqrt({variance_sql}) AS _error"
        )
        .selectExpr(
            "*",
            f"exp(ln(odds_ratio) - {Z_95}D * _error) AS ci_low",
            f"exp(ln(odds_ratio) + {Z_95}D * _error) AS ci_high",
            "ln(odds_ratio) / _error AS _z",
        )
        .withColumn("p_value", two_sided_p("_z"))
        .drop("_error", "_z")
    )


def _null_if_zero(cell: str) -> str:
    return f"double(nullif({quoted(cell)}, 0))"


def _log_variance(cells: Sequence[str]) -> str:
    return " + ".join(f"1 / {_null_if_zero(cell)}" for cell in cells)


def with_odds_ratio(counts_df: DataFrame, outcome: str) -> DataFrame:
    """Add odds ratio estimates from the four cell counts; all are null if any count is zero."""
    a, b, c, d = map(_null_if_zero, cell_names(outcome))
    return with_estimates(
        counts_df, f"({a} * {d}) / ({b} * {c})", _log_variance(cell_names(outcome))
    )


def odds_ratios(
    units_df: DataFrame,
    treatment: str,
    outcome: str,
    *,
    by: Sequence[str] = (),
    groups: DataFrame | None = None,
    weight: str | None = None,
) -> DataFrame:
    """Return ``n``, the four cell counts and the estimates, overall or per ``by`` group.

    ``groups`` lists values of ``by`` to include in the result even if they have no units.
    """
    if groups is not None:
        units_df = units_df.unionByName(groups, allowMissingColumns=True)
    counts_df = units_df.groupBy(*by).agg(*cell_counts(treatment, outcome, weight))
    cell_cols = [quoted(name) for name in cell_names(outcome)]
    totals_df = counts_df.selectExpr(
        *map(quoted, by), f"{' + '.join(cell_cols)} AS n", *cell_cols
    )
    return with_odds_ratio(totals_df, outcome)


def odds_ratios_by_subgroup(
    units_df: DataFrame, treatment: str, outcome: str, subgroups: Mapping[str, Column]
) -> DataFrame:
    """Return estimates for each ``subgroup`` with both arms and outcomes. Subgroups may overlap."""
    memberships = F.array(
        *(F.when(condition, label) for label, condition in subgroups.items())
    )
    labels = F.explode(F.array_compact(memberships.cast("array<string>"))).alias(
        "subgroup"
    )
    members_df = units_df.select(treatment, outcome, labels)
    a, b, c, d = map(quoted, cell_names(outcome))
    has_nonzero_margins = f"least({a} + {b}, {c} + {d}, {a} + {c}, {b} + {d}) > 0"
    return odds_ratios(members_df, treatment, outcome, by=["subgroup"]).filter(
        has_nonzero_margins
    )


def interaction_tests(
    units_df: DataFrame,
    treatment: str,
    outcome: str,
    splits: Mapping[str, Mapping[str, Column]],
) -> DataFrame:
    """Test whether the effect differs between the two disjoint subgroups of each ``split``.

    The estimate is the second subgroup's odds ratio divided by the first's, which corresponds to
    the interaction term of a logistic model.
    """
    split_conditions = {
        name: list(subgroups.values()) for name, subgroups in splits.items()
    }
    contrast_codes = [
        F.when(first, -1).when(second, 1) for first, second in split_conditions.values()
    ]
    exploded_codes = F.posexplode(F.array(*contrast_codes).cast("array<int>")).alias(
        "place", "side"
    )
    members_df = units_df.select(treatment, outcome, exploded_codes).filter(
        "side IS NOT NULL"
    )
    contrasts_df = (
        odds_ratios(members_df, treatment, outcome, by=["place", "side"])
        .groupBy("place")
        .agg(
            F.sum("n").alias("n"),
            F.expr(
                "IF(count(odds_ratio) = 2, exp(sum(side * ln(odds_ratio))), NULL) AS _ratio"
            ),
            F.expr(f"sum({_log_variance(cell_names(outcome))})").alias("_variance"),
        )
    )
    labels = {
        "split": list(splits),
        "subgroup": [second for _, second in splits.values()],
        "compared_with": [first for first, _ in splits.values()],
    }
    label_exprs = [
        f"{string_array_literal(values)}[place] AS {column}"
        for column, values in labels.items()
    ]
    estimates_df = with_estimates(contrasts_df, "_ratio", "_variance")
    return estimates_df.selectExpr(*label_exprs, "n", *ESTIMATE_COLUMNS)


def paired_odds_ratio(
    units_df: DataFrame, pair_key: Column, treatment: str, outcome: str
) -> DataFrame:
    """Return one row with the conditional odds ratio, estimated from discordant matched pairs."""
    outcome_exprs = [
        F.max(F.when(F.col(treatment) == arm, F.col(outcome))).alias(name)
        for arm, name in ((1, "treated"), (0, "control"))
    ]
    counts_df = (
        units_df.groupBy(pair_key)
        .agg(*outcome_exprs)
        .selectExpr(
            "count(*) AS n_pairs",
            "count_if(treated = 1 AND control = 1) AS n_both",
            "count_if(treated = 1 AND control = 0) AS n_treated_only",
            "count_if(treated = 0 AND control = 1) AS n_control_only",
            "count_if(treated = 0 AND control = 0) AS n_neither",
        )
    )
    discordant_cols = ["n_treated_only", "n_control_only"]
    ratio_sql = " / ".join(map(_null_if_zero, discordant_cols))
    return with_estimates(counts_df, ratio_sql, _log_variance(discordant_cols))


def odds_ratios_by_exposure(
    units_df: DataFrame, exposed_df: DataFrame, exposure: str, outcome: str
) -> DataFrame:
    """Compare the units that have each exposure with all other units.

    ``exposed_df`` has one row per unit and exposure, with the unit's outcome. Control counts are
    derived by subtracting from the totals, which avoids a cross join of units and exposures.
    """
    n_events, n_non_events = (F.count_if(F.col(outcome) == value) for value in (1, 0))
    total_events, total_non_events = units_df.agg(n_events, n_non_events).first()
    a, b, c, d = cell_names(outcome)
    exposed_counts_df = exposed_df.groupBy(exposure).agg(
        n_events.alias(a), n_non_events.alias(b)
    )
    counts_df = exposed_counts_df.withColumns(
        {c: total_events - F.col(a), d: total_non_events - F.col(b)}
    )
    return with_odds_ratio(counts_df, outcome)


def odds_ratios_by_level(
    treated_df: DataFrame, controls_df: DataFrame, level: str, outcome: str
) -> DataFrame:
    """Compare the treated units of each level, such as a drug type, with all the controls."""
    n_events, n_non_events = (F.count_if(F.col(outcome) == value) for value in (1, 0))
    a, b, c, d = cell_names(outcome)
    control_counts = (
        controls_df.agg(n_events.alias(c), n_non_events.alias(d)).first().asDict()
    )
    counts_df = treated_df.groupBy(level).agg(n_events.alias(a), n_non_events.alias(b))
    counts_df = counts_df.withColumns(
        {name: F.lit(n).cast("bigint") for name, n in control_counts.items()}
    )
    return with_odds_ratio(counts_df, outcome)
