"""Random forests of any depth with out-of-bag predictions, based on PLANET (Panda et al., 2009).

A fully grown tree is as large as its training data, so trees are never stored. Instead, all rows,
in-bag and out-of-bag, are routed down the tree as it grows and are assigned the mean of their leaf.

Rows are packed into blocks, which are stored once. A node larger than a block is split using
histogram summaries merged by Spark. Only those few splits are collected to the driver, and tasks
replay them to find each row's node. Once a node is small enough, its rows are shuffled to a single
task that grows the remaining subtree locally. Both paths choose the same splits, so results are
bit-identical for any block size.
"""

import math
import sys
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortspark.functions.values import finite, quoted
from cohortspark.operators import cuts
from cohortspark.operators.cuts import HistogramCells, SplitCriteria, TreeRows
from cohortspark.operators.levels import check_columns
from cohortspark.operators.measures import total
from cohortspark.operators.ordered import with_running_aggregates
from cohortspark.sources.scratch import checkpoint, materialise

# Pickle these modules by value so the executors don't need the package installed.
for _module in (cuts, sys.modules[__name__]):
    cloudpickle.register_pickle_by_value(_module)

# With multiple blocks, trees are trained in batches (waves) capped at this many trees and open nodes.
_WAVE_TREES, _WAVE_NODES = 25, 500_000

# Maximum number of summaries that a task merges for one node.
_FAN_IN = 128

# Bootstrap draws are divided recursively between halves of the table, down to this many rows.
_BOOTSTRAP_ROWS = 4096

# A row's position in a tree is encoded as 4 * (node ID or leaf mean) + one of these states.
_OPEN, _GATHERED, _IN_LEAF = range(3)

_BLOCK_SCHEMA = "block int, numbers binary, values binary, targets binary"
_SUMMARY_SCHEMA = (
    "tree long, node long, slot long, n long, extremes array<long>, cells array<binary>"
)
_SPLIT_SCHEMA = "tree long, node long, predictor long, threshold double, end long"
_ROW_CHUNK_SCHEMA = "tree long, place long, parts array<binary>"
_PREDICTION_SCHEMA = "number long, total long, n_oob long, oob_total long"
_CELL_TYPES = np.int64, np.uint8, float, float, np.int64, np.int64
_ROW_TYPES = np.int64, float, np.int64, np.uint8


def forest_predictions(
    units: DataFrame,
    key: str,
    target: str,
    predictors: Sequence[str],
    *,
    trees: int = 100,
    seed: int = 42,
    max_depth: int | None = None,
    min_leaf: int = 1,
    block_rows: int = 100_000,
) -> DataFrame:
    """Fit a random forest regressor and return its predictions for each unit.

    The result has the unique ``key``, ``observed``, ``prediction``, ``n_oob`` and ``oob_prediction``.

    Each tree is trained on a full-size bootstrap sample of the units with a finite target. By
    default, nodes are split by squared error until the target or all predictors are constant in
    each leaf. ``prediction`` averages all trees, while ``oob_prediction`` averages the ``n_oob``
    trees that did not sample the unit. Missing predictor values are imputed with the mean. If no
    target is observed, both predictions are null.
    """
    check_columns(units, [key], [target, *predictors])
    if (
        min(trees, min_leaf, block_rows) < 1
        or (max_depth or 0) < 0
        or target in predictors
    ):
        raise ValueError(
            "Sizes must be positive, and the target cannot be its own predictor."
        )
    rows = materialise(_add_row_numbers(units, key, target, predictors))
    target_stats = (
        F.count("*"),
        F.count("observed"),
        F.min("observed"),
        F.max("observed"),
    )
    n_rows, n_observed, low, high = rows.select(*target_stats).first()
    if n_observed:
        bits = min(52, 62 - trees.bit_length())
        criteria = SplitCriteria(
            max_depth, min_leaf, max(0, bits + n_observed.bit_length() - 62)
        )
        scale = (high - low) / 2**bits or 1.0
        quantised_target = F.zeroifnull(
            F.rint((F.col("observed") - low) / scale).cast("long")
        )
        blocks = _packed(
            rows.withColumn("target", quantised_target), n_rows, block_rows
        )
        forest = _Grove(criteria, seed % 2**64, n_observed, block_rows)
        rows = rows.join(
            _sum_predictions(blocks, math.ceil(n_rows / block_rows), forest, trees),
            "number",
        )
    else:
        null_total = F.lit(None).cast("long")
        scale, rows = 1.0, rows.withColumns(
            {"total": null_total, "oob_total": null_total}
        )
        rows = rows.withColumn("n_oob", F.lit(trees))

    def dequantise_mean(quantised_sum, count):
        value = F.lit(low).cast("double") + scale * F.try_divide(quantised_sum, count)
        return F.when(value > F.lit(high), F.lit(high)).otherwise(value)

    return rows.select(
        F.col("key").alias(key),
        "observed",
        dequantise_mean("total", F.lit(trees)).alias("prediction"),
        F.col("n_oob").cast("int"),
        dequantise_mean("oob_total", "n_oob").alias("oob_prediction"),
    )


def bootstrap_counts(seed: int, tree: int, n: int, first: int, stop: int) -> np.ndarray:
    """Count how often each row in ``[first, stop)`` appears in a bootstrap sample of ``n`` rows."""
    counts = np.zeros(stop - first, np.uint8)
    ranges = [(0, n, n)]
    while ranges:
        start, end, draws = ranges.pop()
        if start < stop and first < end:
            rng = np.random.default_rng([seed, tree, start, end])
            middle = (start + end) // 2
            if end - start > _BOOTSTRAP_ROWS:
                left_draws = rng.binomial(draws, (middle - start) / (end - start))
                ranges += [
                    (start, middle, left_draws),
                    (middle, end, draws - left_draws),
                ]
            else:
                sample = rng.integers(start, end, draws)
                np.add.at(
                    counts,
                    sample[(first <= sample) & (sample < stop)] - first,
                    np.uint8(1),
                )
    return counts


def _add_row_numbers(
    units: DataFrame, key: str, target: str, predictors: Sequence[str]
) -> DataFrame:
    """Build each unit's imputed ``values`` and row ``number`` (observed units first, then by key)."""
    rows = units.select(
        F.col(quoted(key)).alias("key"),
        finite(target).alias("observed"),
        F.array(*map(finite, predictors) if predictors else [F.lit(0.0)]).alias(
            "values"
        ),
    )
    exploded = rows.select(F.posexplode("values"))
    stats = (
        exploded.groupBy("pos").agg(F.avg("col"), F.min("col"), F.max("col")).collect()
    )
    fill_values = [
        # Round the mean, because its last digits depend on the order of summation.
        0.0 if mean is None else min(max(float(f"{mean:.9g}"), low), high)
        for _, mean, low, high in sorted(stats)
    ]
    imputed = F.zip_with(
        "values", F.lit(fill_values), lambda value, fill: F.coalesce(value, fill)
    )
    rows = rows.withColumns(
        {"values": imputed, "order": F.struct(F.isnull("observed"), "key")}
    )
    numbered = with_running_aggregates(rows, "order", up_to={"count": total(F.lit(1))})
    return numbered.selectExpr("key", "observed", "values", "count - 1 AS number")


def _packed(rows: DataFrame, n_rows: int, block_rows: int) -> DataFrame:
    def serialise_block(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("number")
        values = (
            rows["values"].combine_chunks().flatten().to_numpy().reshape(len(rows), -1)
        )
        # Adding zero normalises -0.0 to 0.0, so that both have the same bit pattern.
        arrays = rows["number"].to_numpy(), values.T + 0.0, rows["target"].to_numpy()
        serialised = {
            name: [array.tobytes()] for name, array in zip(TreeRows._fields, arrays)
        }
        return pa.table({"block": rows["block"][:1], **serialised})

    block_expr = f"int(number DIV {block_rows:d}) AS block"
    with_block_ids = rows.selectExpr(block_expr, "number", "values", "target")
    partitioned = with_block_ids.repartitionById(
        math.ceil(n_rows / block_rows), "block"
    )
    return partitioned.groupBy("block").applyInArrow(serialise_block, _BLOCK_SCHEMA)


def _sum_predictions(
    blocks: DataFrame, n_blocks: int, forest: "_Grove", n_trees: int
) -> DataFrame:
    """Sum the predictions of all trees, and of the out-of-bag trees, for each row ``number``."""

    def sum_by_row(df: DataFrame) -> DataFrame:
        return df.groupBy("number").agg(*(F.sum(c).alias(c) for c in df.columns[1:]))

    if n_blocks == 1:
        assignments = _assign_trees_to_blocks(blocks, 1, range(n_trees))
        return materialise(
            sum_by_row(assignments.mapInArrow(forest.grow_in_place, _PREDICTION_SCHEMA))
        )

    blocks, batch_sums = checkpoint(blocks), []
    batch_size = max(1, min(_WAVE_TREES, _WAVE_NODES // (2 * n_blocks)))
    for start in range(0, n_trees, batch_size):
        assignments = _assign_trees_to_blocks(
            blocks, n_blocks, range(start, min(start + batch_size, n_trees))
        )
        partial_forest = _split_large_nodes(assignments, n_blocks, forest)
        small_nodes = assignments.mapInArrow(
            partial_forest.pieces, _ROW_CHUNK_SCHEMA
        ).groupBy("tree", "place")
        subtree_predictions = small_nodes.applyInArrow(
            lambda pieces: forest.finish(pieces), _PREDICTION_SCHEMA
        )
        leaf_predictions = assignments.mapInArrow(
            partial_forest.leaf_votes, _PREDICTION_SCHEMA
        )
        batch_sums.append(
            materialise(sum_by_row(subtree_predictions.union(leaf_predictions)))
        )
    return sum_by_row(reduce(DataFrame.union, batch_sums))


def _assign_trees_to_blocks(
    blocks: DataFrame, n_blocks: int, trees: range
) -> DataFrame:
    """Add the ``trees`` to train to each block.

    If cores would otherwise be idle, replicate the blocks and divide the trees among the replicas.
    """
    n_cores = blocks.sparkSession.sparkContext.defaultParallelism
    n_replicas = max(1, min(n_cores // n_blocks, len(trees)))
    tree_groups = F.lit([list(trees[i::n_replicas]) for i in range(n_replicas)]).cast(
        "array<array<long>>"
    )
    replicas = blocks.select("*", F.posexplode(tree_groups).alias("crew", "trees"))
    if n_replicas > 1:
        replicas = replicas.repartitionById(
            n_blocks * n_replicas, F.col("block") * n_replicas + F.col("crew")
        )
    return replicas.drop("crew")


def _split_large_nodes(blocks: DataFrame, n_blocks: int, forest: "_Grove") -> "_Grove":
    """Split level by level until every row is in a leaf or a node small enough to grow locally."""
    depth, has_open_nodes = 0, True
    while has_open_nodes:
        summaries = blocks.mapInArrow(forest.summarise, _SUMMARY_SCHEMA)
        n_slots = n_blocks
        while n_slots > _FAN_IN:
            summaries = summaries.withColumn("slot", F.expr(f"slot DIV {_FAN_IN}"))
            summaries = summaries.groupBy("tree", "node", "slot").applyInArrow(
                _merge_node_summaries, _SUMMARY_SCHEMA
            )
            n_slots = math.ceil(n_slots / _FAN_IN)
        nodes = summaries.withColumn("depth", F.lit(depth)).groupBy("tree", "node")
        splits = sorted(
            nodes.applyInArrow(
                lambda group: forest.judge(group), _SPLIT_SCHEMA
            ).collect()
        )

        splits_by_tree = {}
        for tree, tree_splits in groupby(splits, lambda split: split.tree):
            _, _, predictors, thresholds, final_positions = map(
                np.array, zip(*tree_splits)
            )
            left = 8 * (np.cumsum(predictors >= 0) - 1) + _OPEN
            splits_by_tree[tree] = (
                predictors,
                thresholds,
                np.where(predictors < 0, final_positions, [left, left + 4]),
            )
        forest = replace(forest, levels=(*forest.levels, splits_by_tree))
        depth = depth + 1
        has_open_nodes = any(split.predictor >= 0 for split in splits)
    return forest


@dataclass(frozen=True)
class _Grove:
    """Executor-side training steps, with the forest's settings and its splits so far (``levels``)."""

    growth: SplitCriteria
    seed: int
    n_observed: int
    block_rows: int
    levels: tuple[dict, ...] = ()

    def grow_in_place(self, batches):
        for _, tree, rows, _ in self._bags(batches):
            yield _to_prediction_batch(rows, self.growth.predictions(rows, tree, 0))

    def summarise(self, batches):
        for block, tree, rows, positions in self._bags(batches):
            summaries = []
            for position, node_rows in _group_rows_by_position(rows, positions, _OPEN):
                order, target_bounds, histograms = node_rows.drawn_in_order(), [], []
                if order.size:
                    target_bounds = [
                        f(node_rows.targets[order[0]]) for f in (np.min, np.max)
                    ]
                    histograms = [
                        self.growth.cells(node_rows, order, np.zeros(1, np.int64))
                    ]
                key = tree, position // 4, block["block"]
                summaries.append(
                    _build_node_summary(
                        key, len(node_rows.numbers), target_bounds, histograms
                    )
                )
            if summaries:
                yield from pa.concat_tables(summaries).combine_chunks().to_batches()

    def judge(self, parts: pa.Table) -> pa.Table:
        """Return a node's split, or the final position (``end``) of its rows if it is not split."""
        (node,), depth = (
            _merge_node_summaries(parts).to_pylist(),
            parts["depth"][0].as_py(),
        )
        split = -1, 0.0, 4 * (depth << 32 | node["node"]) + _GATHERED
        if node["n"] > self.block_rows:
            cells = _cells(node["cells"])
            target_bounds = np.reshape(node["extremes"], (2, 1))
            best = self.growth.decide(cells, *target_bounds, node["tree"], depth)
            split = best.predictors[0], best.thresholds[0], 4 * best.means[0] + _IN_LEAF
        cells = [[value] for value in (node["tree"], node["node"], *split)]
        return pa.table(cells, ["tree", "node", "predictor", "threshold", "end"])

    def pieces(self, batches):
        for _, tree, rows, positions in self._bags(batches):
            chunks = [
                {
                    "tree": tree,
                    "place": position,
                    "parts": list(map(_compress, node_rows)),
                }
                for position, node_rows in _group_rows_by_position(
                    rows, positions, _GATHERED
                )
            ]
            if chunks:
                yield pa.RecordBatch.from_pylist(chunks)

    def finish(self, pieces: pa.Table) -> pa.Table:
        fields = zip(
            *(
                _deserialise_rows(map(_decompress, chunk))
                for chunk in pieces["parts"].to_pylist()
            )
        )
        rows = TreeRows._make(np.concatenate(arrays, axis=-1) for arrays in fields)
        tree = pieces["tree"][0].as_py()
        depth = pieces["place"][0].as_py() // 4 >> 32
        return pa.table(
            _to_prediction_batch(rows, self.growth.predictions(rows, tree, depth))
        )

    def leaf_votes(self, batches):
        for _, _, rows, positions in self._bags(batches):
            in_leaf = np.flatnonzero(positions % 4 == _IN_LEAF)
            yield _to_prediction_batch(rows.take(in_leaf), positions[in_leaf] // 4)

    def _bags(self, batches) -> Iterator[tuple[dict, int, TreeRows, np.ndarray]]:
        """Yield each block and tree, with the bootstrap-weighted rows and their tree positions."""
        for block in _blocks(batches):
            first, last = np.frombuffer(block["numbers"], np.int64)[[0, -1]]
            for tree in block["trees"]:
                weights = bootstrap_counts(
                    self.seed, tree, self.n_observed, first, last + 1
                )
                rows = _deserialise_rows(
                    [block["numbers"], block["values"], block["targets"], weights]
                )
                yield block, tree, rows, self._places(tree, rows)

    def _places(self, tree: int, rows: TreeRows) -> np.ndarray:
        positions = np.full_like(rows.numbers, _OPEN)
        for splits_by_tree in self.levels:
            if len(active := np.flatnonzero(positions % 4 == _OPEN)):
                predictors, thresholds, children = (
                    array[..., positions[active] // 4] for array in splits_by_tree[tree]
                )
                positions[active] = np.where(
                    rows.values[predictors, active] <= thresholds, *children
                )
        return positions


def _blocks(batches) -> Iterator[dict]:
    return (
        batch.slice(row, 1).to_pylist()[0]
        for batch in batches
        for row in range(len(batch))
    )


def _deserialise_rows(parts: Iterable[bytes]) -> TreeRows:
    row_numbers, values, *rest = map(np.frombuffer, parts, _ROW_TYPES)
    return TreeRows(row_numbers, values.reshape(-1, len(row_numbers)), *rest)


def _compress(part: np.ndarray) -> bytes:
    """Compress an array with zstd.

    Every row is shuffled once per tree, and the shuffle codec compresses measurement data poorly.
    """
    return pa.compress(part.tobytes(), "zstd", asbytes=True)


def _decompress(part: bytes) -> bytes:
    return pa.input_stream(pa.py_buffer(part), compression="zstd").read()


def _group_rows_by_position(
    rows: TreeRows, positions: np.ndarray, state: int
) -> Iterator[tuple[int, TreeRows]]:
    indices = np.flatnonzero(positions % 4 == state)
    indices = indices[np.argsort(positions[indices], kind="stable")]
    unique_positions, starts = np.unique(positions[indices], return_index=True)
    return zip(unique_positions.tolist(), map(rows.take, np.split(indices, starts[1:])))


def _cells(parts: Sequence[bytes]) -> HistogramCells:
    return HistogramCells._make(map(np.frombuffer, parts, _CELL_TYPES))


def _build_node_summary(
    key: tuple, n: int, target_bounds: list[int], histograms: list[HistogramCells]
) -> pa.Table:
    """Summarise a node by its row count ``n`` and its in-bag target range and histograms."""
    bounds = [min(target_bounds), max(target_bounds)] if histograms else []
    serialised = (
        [array.tobytes() for array in HistogramCells.merged(histograms)]
        if histograms
        else []
    )
    list_columns = pa.array([bounds], pa.list_(pa.int64())), pa.array(
        [serialised], pa.list_(pa.binary())
    )
    names = ["tree", "node", "slot", "n", "extremes", "cells"]
    return pa.table([*([value] for value in (*key, n)), *list_columns], names)


def _merge_node_summaries(parts: pa.Table) -> pa.Table:
    rows = parts.to_pylist()
    return _build_node_summary(
        (rows[0]["tree"], rows[0]["node"], rows[0]["slot"]),
        sum(row["n"] for row in rows),
        [target for row in rows for target in row["extremes"]],
        [_cells(row["cells"]) for row in rows if row["cells"]],
    )


def _to_prediction_batch(rows: TreeRows, predictions: np.ndarray) -> pa.RecordBatch:
    out_of_bag = (rows.weights == 0).astype(np.int64)
    columns = [rows.numbers, predictions, out_of_bag, predictions * out_of_bag]
    return pa.record_batch(columns, ["number", "total", "n_oob", "oob_total"])
