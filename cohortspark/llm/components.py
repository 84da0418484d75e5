"""Distributed connected components, computed without collecting the graph to the driver."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortspark.operators.crowding import salted_join
from cohortspark.sources.scratch import Scratch, materialise


def find_connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each non-root ``node`` of a two-column edge list to ``root``, its component's minimum.

    In each iteration a node takes its smallest neighbour as parent, that edge is redirected to the
    grandparent, and every other edge moves to the parents of its endpoints. The edge count never
    grows, and paths shrink geometrically until only stars remain. High-degree nodes are salted in
    both joins, and each iteration is materialised to shared storage.
    """
    with Scratch(edge_list.sparkSession) as scratch:
        edges = scratch.materialise(
            _edges(edge_list, *map(F.col, edge_list.columns), F.lit(True))
        )
        while not edges.filter("moved").isEmpty():
            edges = scratch.materialise(_contract_edges(edges.drop("moved")))
        return materialise(
            edges.select(F.col("high").alias("node"), F.col("low").alias("root"))
        )


def _edges(df: DataFrame, src: Column, dst: Column, changed: Column) -> DataFrame:
    """Return distinct edges directed from ``high`` to ``low``, excluding self-loops."""
    endpoints = F.greatest(src, dst).alias("high"), F.least(src, dst).alias("low")
    return df.filter(src != dst).groupBy(*endpoints).agg(F.max(changed).alias("moved"))


def _contract_edges(edges: DataFrame) -> DataFrame:
    parents = edges.groupBy("high").agg(F.min("low"))
    joined = edges
    for key in ("high", "low"):
        parent_lookup = parents.toDF(key, f"{key}_parent")
        joined = salted_join(
            joined, parent_lookup, key, "left", counts=edges.groupBy(key).count()
        )
    is_parent_edge = F.col("low") == F.col("high_parent")
    return _edges(
        joined,
        F.when(is_parent_edge, F.col("high")).otherwise(F.col("high_parent")),
        F.coalesce("low_parent", "low"),
        ~is_parent_edge | F.isnotnull("low_parent"),
    )
