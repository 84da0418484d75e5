"""Distributed training of one random forest on all rows of a table stored as blocks.

Every tree is trained on every block. At each level, tasks sum split histograms over their blocks,
Spark aggregates them by tree, and only the totals and chosen splits are collected. Only the smaller
of two sibling leaves is counted; the other's histogram is derived by subtraction from the parent.
Trees with identical splits so far are batched. If there are fewer blocks than cores, the blocks are
replicated to several task groups (the ``crew`` column), each of which trains a subset of the trees.

Training rows and bootstrap samples are drawn once per forest and cached across levels. The two
halves of the forest are trained concurrently, so one builds histograms while the other selects
splits.

A single-block table needs no aggregation, so its tasks train all levels in one job. The resulting
trees are bit-for-bit identical.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Row

from cohortspark.operators.trees import (
    TrainingSample,
    HistogramBuilder,
    Tree,
    add_sibling_histograms,
)

# Maximum number of partial histograms that one task merges per tree.
_FAN_IN = 128

# Batch trees for prediction so that their total leaves times the row count fills the CPU cache.
_MAX_PREDICTION_CELLS = 2**19

_ROOT = np.zeros(1, np.int64)

_SAMPLE_COLUMNS = ("crew", "n_predictors", "bins", "targets")
_SAMPLE_SCHEMA = "crew long, n_predictors long, bins binary, targets binary"
_HISTOGRAM_SCHEMA = "tree long, slot long, histogram binary"
_TREE_SCHEMA = "number long, predictors binary, edges binary, means binary"


@dataclass(frozen=True)
class ForestTrainer:
    """Trains on ``n_blocks`` blocks, replicated per task group, in ``partitions`` partitions."""

    n_blocks: int
    crews: int
    partitions: int
    n_trees: int
    depth: int
    min_leaf: int

    def train(
        self,
        blocks: DataFrame,
        read_sample: Callable[[dict], TrainingSample],
        mean: float,
        run_jobs: Callable,
    ) -> list[Tree]:
        """Train and return the trees. An empty tree predicts ``mean``.

        ``read_sample`` converts a row of ``blocks`` to a training sample. ``run_jobs`` takes
        functions that launch Spark jobs, calls them concurrently and returns a list of results.
        """
        forest = [Tree.seedling(tree_id, mean) for tree_id in range(self.n_trees)]
        if self.n_blocks == 1:
            return _deserialise_trees(
                blocks.mapInArrow(
                    self._grower(forest, read_sample), _TREE_SCHEMA
                ).collect()
            )
        # The cache is columnar, so each half reads only its own bootstrap samples.
        draw_cols = [f"draws_{half}" for half in range(self._n_halves)]
        schema = ", ".join([_SAMPLE_SCHEMA, *(f"{name} binary" for name in draw_cols)])
        samples = blocks.mapInArrow(
            self._sampler(read_sample, draw_cols), schema
        ).persist()

        def train_half(half: int) -> list[Tree]:
            trees = forest[half :: self._n_halves]
            parents = {}
            half_samples = samples.select(*_SAMPLE_COLUMNS, draw_cols[half])
            for _ in range(self.depth):
                trees, parents = self._next_level(half_samples, trees, parents)
            return trees

        try:
            samples.count()
            halves = run_jobs(
                [partial(train_half, half) for half in range(self._n_halves)]
            )
        finally:
            samples.unpersist()
        return sorted(
            (tree for half in halves for tree in half), key=lambda tree: tree.number
        )

    @property
    def _n_halves(self) -> int:
        """The number of sub-forests to train concurrently.

        With several task groups, each has too little work to justify the overhead of extra jobs.
        """
        return min(2, self.n_trees) if self.crews == 1 else 1

    def _numbers(self, crew: int) -> range:
        return range(crew, self.n_trees, self.crews)

    def _share(self, crew: int, forest: list[Tree]) -> list[Tree]:
        return [tree for tree in forest if tree.number % self.crews == crew]

    def _drawn(self, batches, read_sample) -> Iterator[tuple[int, TrainingSample]]:
        """Yield each block's task group and its sample, bootstrapped for that group's trees."""
        for batch in batches:
            for i in range(len(batch)):
                (block,) = batch.slice(i, 1).to_pylist()
                yield block["crew"], read_sample(block).drawn_for(
                    self._numbers(block["crew"])
                )

    def _sampler(self, read_sample, names: list[str]) -> Callable:
        def serialise_samples(batches):
            for crew, (_, bins, targets, draws) in self._drawn(batches, read_sample):
                ordered_draws, step = list(draws.values()), self._n_halves
                halves = [b"".join(ordered_draws[half::step]) for half in range(step)]
                row = crew, len(bins), bins.tobytes(), targets.tobytes(), *halves
                yield pa.record_batch(
                    [[value] for value in row], [*_SAMPLE_COLUMNS, *names]
                )

        return serialise_samples

    def _stored(
        self, batches, forest: list[Tree]
    ) -> Iterator[tuple[int, TrainingSample]]:
        """Deserialise the cached ``_drawn`` output for one sub-forest, omitting unneeded hashes."""
        for batch in batches:
            for crew, n_predictors, *parts in zip(*batch.columns):
                bins, targets, draws = (
                    np.frombuffer(p.as_buffer(), np.uint8) for p in parts
                )
                tree_ids = [tree.number for tree in self._share(crew.as_py(), forest)]
                draws = dict(zip(tree_ids, draws.reshape(len(tree_ids), -1)))
                bins = bins.reshape(n_predictors.as_py(), -1)
                yield crew.as_py(), TrainingSample(
                    np.empty(0, np.uint64), bins, targets.view(float), draws
                )

    def _tallies(
        self, batches, read_sample, forest: list[Tree]
    ) -> Iterator[tuple[Tree, HistogramBuilder]]:
        for crew, sample in self._drawn(batches, read_sample):
            yield from HistogramBuilder.for_each(sample, self._share(crew, forest))

    def _grower(self, forest: list[Tree], read_sample) -> Callable:
        def train_trees(batches):
            for tree, builder in self._tallies(batches, read_sample, forest):
                histogram = builder.histogram(tree, _ROOT)
                for _ in range(self.depth - 1):
                    tree = tree.deepened(histogram, self.min_leaf)
                    leaves = tree.lighter_leaves(histogram)
                    histogram = add_sibling_histograms(
                        builder.histogram(tree, leaves), leaves, histogram
                    )
                yield _serialise_tree(tree.deepened(histogram, self.min_leaf))

        return train_trees

    def _next_level(
        self, samples: DataFrame, forest: list[Tree], parents: dict[int, np.ndarray]
    ) -> tuple[list[Tree], dict[int, np.ndarray]]:
        """Grow one level and return the trees and split histograms (empty at the last level)."""
        trees_by_id = {tree.number: tree for tree in forest}
        smaller_leaves = {
            n: trees_by_id[n].lighter_leaves(sums) for n, sums in parents.items()
        }
        is_last = len(forest[0].means) == 2 ** (self.depth - 1)

        def build_histograms(batches):
            sums = {}
            for crew, sample in self._stored(batches, forest):
                for tree_id, histogram in _iter_histograms(
                    sample, self._share(crew, forest), smaller_leaves
                ):
                    sums[tree_id] = histogram + sums.get(tree_id, 0)
            for tree_id, histogram in sums.items():
                yield _serialise_histogram(
                    tree_id, TaskContext.get().partitionId(), histogram
                )

        def merge_histograms(key, parts):
            return pa.table(
                _serialise_histogram(
                    key[0].as_py(), key[1].as_py(), _sum_histograms(parts)
                )
            )

        def split_leaves(key, parts):
            tree = trees_by_id[key[0].as_py()]
            histogram = _sum_histograms(parts)
            if (leaves := smaller_leaves.get(tree.number)) is not None:
                histogram = add_sibling_histograms(
                    histogram, leaves, parents[tree.number]
                )
            table = pa.table(_serialise_tree(tree.deepened(histogram, self.min_leaf)))
            return table.append_column(
                "histogram", [[b"" if is_last else histogram.tobytes()]]
            )

        parts, n_slots = (
            samples.mapInArrow(build_histograms, _HISTOGRAM_SCHEMA),
            self.partitions,
        )
        while n_slots > _FAN_IN:
            parts = parts.selectExpr("*", f"slot DIV {_FAN_IN} AS parent")
            parts = parts.groupBy("tree", "parent").applyInArrow(
                merge_histograms, _HISTOGRAM_SCHEMA
            )
            n_slots = math.ceil(n_slots / _FAN_IN)
        rows = (
            parts.groupBy("tree")
            .applyInArrow(split_leaves, f"{_TREE_SCHEMA}, histogram binary")
            .collect()
        )
        return _deserialise_trees(rows), {
            row.number: np.frombuffer(row.histogram, np.int64) for row in rows
        }


def predict(forest: list[Tree], bins: np.ndarray) -> np.ndarray:
    """Return each row's mean prediction across trees. All trees must have the same depth."""
    sums = np.zeros(bins.shape[1])
    batch_size = math.ceil(
        _MAX_PREDICTION_CELLS / (len(forest[0].means) * max(len(sums), 1))
    )
    for start in range(0, len(forest), batch_size):
        stacked = Tree(*map(np.stack, zip(*forest[start : start + batch_size])))
        for means, leaves in zip(stacked.means, stacked.leaves_of(bins)):
            sums += means.take(leaves)
    return sums / len(forest)


def _iter_histograms(
    sample: TrainingSample, forest: list[Tree], leaves: dict[int, np.ndarray]
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each tree's ID and the histogram of its ``leaves``, defaulting to the root."""

    def split_key(tree: Tree) -> list[bytes]:
        tree_leaves = leaves.get(tree.number, _ROOT)
        return [array.tobytes() for array in (tree.predictors, tree.edges, tree_leaves)]

    for builder, pairs in groupby(
        HistogramBuilder.for_each(sample, forest), itemgetter(1)
    ):
        for _, group in groupby(
            sorted((tree for tree, _ in pairs), key=split_key), split_key
        ):
            trees = list(group)
            histograms = builder.histograms(trees, leaves.get(trees[0].number, _ROOT))
            yield from zip((tree.number for tree in trees), histograms)


def _serialise_histogram(tree: int, slot: int, histogram: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch(
        {"tree": [tree], "slot": [slot], "histogram": [histogram.tobytes()]}
    )


def _sum_histograms(parts: pa.Table) -> np.ndarray:
    return sum(np.frombuffer(part.as_buffer(), np.int64) for part in parts["histogram"])


def _serialise_tree(tree: Tree) -> pa.RecordBatch:
    return pa.record_batch(
        [[tree.number], *([part.tobytes()] for part in tree[1:])], Tree._fields
    )


def _deserialise_trees(rows: list[Row]) -> list[Tree]:
    dtypes = (np.int32, np.uint8, np.float64)
    return [
        Tree(n, *map(np.frombuffer, buffers, dtypes)) for n, *buffers in sorted(rows)
    ]
