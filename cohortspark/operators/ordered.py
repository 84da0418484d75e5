"""Running aggregates, ranks and exact quantiles over groups too large for one task.

A plain window sorts each group in a single task. Here the rows are range-partitioned into slices
of similar size. Each partition is scanned independently and then combined with the aggregate of
the preceding partitions, so the only per-group window runs over one row per partition.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortspark.operators.measures import Measures, aggregate_measures, total
from cohortspark.sources.scratch import checkpoint


def with_running_aggregates(
    rows: DataFrame,
    order: str,
    *,
    by: Sequence[str] = (),
    up_to: Measures | None = None,
    onwards: Measures | None = None,
    slices: int | None = None,
) -> DataFrame:
    """Add running aggregates per group over preceding (``up_to``) and following (``onwards``) rows.

    Both include the current row. ``order`` must be unique within a group, so aggregate ties first.
    ``slices`` is the partition count; by default adaptive execution chooses it from the data size.
    """
    up_to = dict(up_to or {})
    onwards = dict(onwards or {})
    partitioned_df = rows.repartitionByRange(*([slices] if slices else []), *by, order)
    # Range bounds are sampled, so checkpoint to keep the partitions consistent across both reads.
    checkpointed_df = checkpoint(
        partitioned_df.withColumns({"_slice": F.spark_partition_id(), "_all": F.lit(0)})
    )
    group_cols = list(by) or ["_all"]

    local_exprs, offset_exprs = {}, {}
    for measures, direction in ((up_to, F.asc), (onwards, F.desc)):
        local_window = Window.partitionBy(*group_cols, "_slice").orderBy(
            direction(order)
        )
        local_window = local_window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        offset_window = Window.partitionBy(*group_cols).orderBy(direction("_slice"))
        offset_window = offset_window.rowsBetween(Window.unboundedPreceding, -1)
        for name, measure in measures.items():
            local_exprs[name] = measure.merge(measure.value).over(local_window)
            offset_exprs[f"_carried_{name}"] = measure.merge(name).over(offset_window)

    measures = up_to | onwards
    n_partitions = checkpointed_df.rdd.getNumPartitions()
    if n_partitions <= 1:
        return checkpointed_df.withColumns(local_exprs).select(*rows.columns, *measures)
    summaries_df = aggregate_measures(
        checkpointed_df, [*group_cols, "_slice"], measures
    ).withColumns(offset_exprs)
    # Union the offsets into their partitions as extra rows to avoid a join and its shuffle.
    partition_window = Window.partitionBy(*group_cols, "_slice")
    offsets_df = summaries_df.select(
        *group_cols, "_slice", *offset_exprs, F.lit(True).alias("_extra")
    )
    return (
        checkpointed_df.unionByName(offsets_df, allowMissingColumns=True)
        .repartitionById(n_partitions, "_slice")
        .withColumns(
            {name: F.max(name).over(partition_window) for name in offset_exprs}
        )
        .filter("_extra IS NULL")
        .withColumns(local_exprs)
        .withColumns(
            {name: m.combine(name, f"_carried_{name}") for name, m in measures.items()}
        )
        .select(*rows.columns, *measures)
    )


def exact_quantiles(
    rows: DataFrame,
    value_col: str,
    quantiles: Mapping[str, float],
    *,
    by: Sequence[str] = (),
    weight: str | None = None,
    slices: int | None = None,
) -> DataFrame:
    """Compute one column per named quantile, using linear interpolation and ignoring nulls.

    ``weight`` optionally names a column of frequency weights. Spark's ``percentile`` gives the
    same results but holds each group's values in one task.
    """
    values_df = rows.filter(F.isnotnull(value_col)).withColumn(
        "_value", F.col(value_col).cast("double")
    )
    counts_df = aggregate_measures(
        values_df, [*by, "_value"], {"count": total(weight or F.lit(1))}
    )
    ranked_df = with_running_aggregates(
        counts_df,
        "_value",
        by=by,
        up_to={"_at_most": total("count")},
        onwards={"_at_least": total("count")},
        slices=slices,
    ).selectExpr("*", "_at_most + _at_least - count - 1 AS _last_place")

    def build_quantile_sql(probability: float) -> str:
        index_sql = f"({float(probability)!r}D * _last_place)"
        lower_sql, upper_sql = (
            f"min(_value) FILTER (WHERE _at_most > {round_fn}({index_sql}))"
            for round_fn in ("floor", "ceil")
        )
        return f"{lower_sql} + ({upper_sql} - {lower_sql}) * max({index_sql} % 1)"

    agg_exprs = [
        F.expr(build_quantile_sql(probability)).alias(name)
        for name, probability in quantiles.items()
    ]
    return ranked_df.groupBy(*by).agg(*agg_exprs)


def with_descending_rank(rows: DataFrame, value_col: str, rank_col: str) -> DataFrame:
    """Add a descending rank, with ties handled as in SQL ``RANK``. Values must be non-null.

    ``rows`` is read twice, so persist it first if it is expensive to compute.
    """
    counts_df = rows.groupBy(value_col).agg(F.count("*").alias("_tied"))
    ranks_df = with_running_aggregates(
        counts_df, value_col, onwards={"_at_least": total("_tied")}
    )
    ranks_df = ranks_df.select(
        value_col, F.expr("_at_least - _tied + 1").alias(rank_col)
    )
    return rows.join(ranks_df, value_col).select(*rows.columns, rank_col)
