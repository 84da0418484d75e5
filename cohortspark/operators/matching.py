"""One-to-one nearest-neighbour matching on a score, within a caliper and without replacement.

Each treated unit selects its nearest control, and each control is assigned to the closest treated
unit that selected it. There is no fallback to the next-nearest control, so matching takes a sort
and two aggregations rather than a sequential search. All ties are broken by lowest id. There is no
cross join of candidates, and units are aggregated by score first, so tied scores add no cost.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortspark.functions.values import is_finite
from cohortspark.operators.measures import highest, min_measure
from cohortspark.operators.odds import cell_names, with_odds_ratio
from cohortspark.operators.ordered import with_running_aggregates
from cohortspark.session import create_small_dataframe

# One control can be the nearest to most treated units, so the join key is salted to avoid skew.
_NUM_SALTS = 1024


class Matching:
    """Nearest-control candidates for treated units, used to derive matches for any caliper.

    Units are matched separately within each ``by`` group. The ``carry`` columns are passed
    through to the result. Units without a finite score are excluded.
    """

    def __init__(
        self,
        units_df: DataFrame,
        key: str,
        treatment: str,
        score: str = "pscore",
        *,
        by: Sequence[str] = (),
        carry: Sequence[str] = (),
        slices: int | None = None,
    ):
        self._units = units_df.filter(is_finite(score))
        self._key = key
        self._treatment = treatment
        self._score = score
        self._by = list(by)
        # Pack each unit into a struct that sorts by score, then id.
        row_struct = F.struct(key, treatment, *carry, score).alias("row")
        unit_struct = F.struct(
            F.col(score).alias("score"), F.col(key).alias("id"), row_struct
        )
        is_treated = F.col(treatment) == 1
        is_control = F.col(treatment) == 0
        # At each score, only the treated unit and the control with the lowest ids can be matched.
        per_score_df = self._units.groupBy(*by, score).agg(
            F.min(F.when(is_treated, unit_struct)).alias("_treated"),
            F.min(F.when(is_control, unit_struct)).alias("_control"),
            F.count_if(is_treated).alias("_n_treated"),
        )
        neighbours_df = with_running_aggregates(
            per_score_df,
            score,
            by=by,
            up_to={"_below": highest("_control")},
            onwards={"_above": min_measure("_control")},
            slices=slices,
        )
        nearest = F.least(
            _candidate_control("_below"), _candidate_control("_above")
        ).alias("_nearest")
        self._claims = (
            neighbours_df.filter("_n_treated > 0")
            .select(*by, score, "_treated", "_n_treated", nearest)
            .selectExpr(
                "*", "_nearest.control AS _control", "_nearest.distance AS _distance"
            )
        )

    def matched(self, caliper: float) -> DataFrame:
        """Return one row per matched unit, with ``partner_id``. The caliper is inclusive."""
        valid_df = self._claims.filter(F.col("_distance") <= caliper)
        pairs_df = valid_df.groupBy(*self._by, "_control").agg(
            _nearest_treated_unit().alias("_treated")
        )
        member_structs = [
            F.struct(
                F.col(f"{unit_col}.row"), F.col(f"{partner_col}.id").alias("partner_id")
            )
            for unit_col, partner_col in (
                ("_treated", "_control"),
                ("_control", "_treated"),
            )
        ]
        matched_df = pairs_df.select(*self._by, F.inline(F.array(*member_structs)))
        return matched_df.select(*self._by, "row.*", "partner_id")

    def nearest_controls(self, caliper: float) -> DataFrame:
        """Return each treated unit with its nearest control, even if outside the caliper.

        ``n_claimants`` is the number of treated units that share that nearest control.
        """
        candidates_df = self._claims.filter("_control IS NOT NULL").withColumns(
            {
                "control_id": F.col("_control.id"),
                "_salt": F.pmod(F.xxhash64("_treated.id"), _NUM_SALTS),
            }
        )
        control_keys = [*self._by, "control_id"]
        total_across_salts = F.sum(F.sum("_n_treated")).over(
            Window.partitionBy(*control_keys)
        )
        counts_df = candidates_df.groupBy(*control_keys, "_salt").agg(
            total_across_salts.alias("n_claimants")
        )
        treated_df = self._units.filter(F.col(self._treatment) == 1)
        return (
            treated_df.select(*self._by, self._key, self._score)
            .join(
                candidates_df.join(counts_df, [*control_keys, "_salt"]),
                [*self._by, self._score],
            )
            .select(
                *self._by,
                self._key,
                self._score,
                "control_id",
                F.col("_control.score").alias(f"control_{self._score}"),
                (F.col("_distance") <= caliper).alias("within_caliper"),
                "n_claimants",
            )
        )

    def compare_calipers(self, calipers: Sequence[float], outcome: str) -> DataFrame:
        """Report pair counts, unmatched treated units by reason and crude odds ratios per caliper.

        ``outcome`` must be one of the ``carry`` columns. Counts are summed across ``by`` groups.
        """
        labels = [
            np.format_float_positional(caliper, trim="-")
            for caliper in sorted(set(calipers))
        ]
        within_caliper = F.col("_distance") <= F.col("caliper").cast("double")
        # Null out controls beyond the caliper, so those candidates fall into one unmatched group.
        per_control_df = (
            self._claims.withColumn("caliper", F.explode(F.lit(labels)))
            .withColumn("_control", F.when(within_caliper, F.col("_control")))
            .groupBy("caliper", *self._by, "_control")
            .agg(
                _nearest_treated_unit().alias("_treated"),
                F.sum("_n_treated").alias("_n"),
            )
        )
        is_matched = F.isnotnull("_control")
        n_candidates = F.zeroifnull("_n")
        cell_exprs = [
            F.count_if(is_matched & (F.col(arm_col)["row"][outcome] == value))
            for arm_col in ("_treated", "_control")
            for value in (1, 0)
        ]
        calipers_df = create_small_dataframe(
            per_control_df.sparkSession, zip(labels), "caliper string"
        )
        totals_df = (
            per_control_df.unionByName(calipers_df, allowMissingColumns=True)
            .groupBy("caliper")
            .agg(
                F.count_if(is_matched).alias("n_pairs"),
                F.sum(F.when(is_matched, 0).otherwise(n_candidates)).alias("n_too_far"),
                F.sum(F.when(is_matched, n_candidates - 1).otherwise(0)).alias(
                    "n_outbid"
                ),
                *(
                    cell.alias(name)
                    for cell, name in zip(cell_exprs, cell_names(outcome))
                ),
            )
        )
        return with_odds_ratio(totals_df, outcome)


def _candidate_control(neighbour_col: str) -> Column:
    """Return a neighbouring control as a struct that sorts by distance, then id; null if absent."""
    control = F.col(neighbour_col)
    distance = F.abs(F.col("_treated.score") - control["score"])
    fields = (
        distance.alias("distance"),
        control["id"].alias("id"),
        control.alias("control"),
    )
    return F.when(control.isNotNull(), F.struct(*fields))


def _nearest_treated_unit() -> Column:
    return F.min(F.struct("_distance", "_treated.id", "_treated"))["_treated"]
