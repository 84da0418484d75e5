from unittest import mock

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import functions as F

from cohortspark.operators import forests, imputation, trees
from cohortspark.operators.imputation import (
    ForestSettings,
    holdout_error,
    impute_by_forests,
)
from cohortspark.session import create_small_dataframe
from tests.compare import assert_rows, rows_of

VARIABLES = ["a", "b", "noise", "linear", "curved", "flag"]


@pytest.fixture(scope="module")
def truth():
    rng, n = np.random.default_rng(6), 3000
    a, b, noise, jitter = rng.normal(size=(4, n))
    columns = [a, b, noise, 100 + 3 * a + 0.3 * jitter, np.abs(b), (a + b > 0) * 1.0]
    return pd.DataFrame({"id": np.arange(n), **dict(zip(VARIABLES, columns))})


@pytest.fixture(scope="module")
def gappy(truth):
    rng = np.random.default_rng(7)
    masked = truth.assign(ignored=truth.noise)
    for name, missing_rate in [
        ("linear", 0.05),
        ("curved", 0.19),
        ("flag", 0.1),
        ("ignored", 0.5),
    ]:
        masked[name] = masked[name].mask(rng.random(len(masked)) < missing_rate)
    return masked


@pytest.fixture(scope="module")
def frame(spark, gappy):
    return spark.createDataFrame(pa.Table.from_pandas(gappy))


def impute(df, **settings):
    imputed = impute_by_forests(df, "id", VARIABLES, ForestSettings(**settings))
    return imputed.toArrow().sort_by("id").to_pandas()


def rmse(predicted, actual):
    return np.sqrt(np.mean(np.square(predicted - actual)))


def test_imputes_missing_values_from_related_columns(frame, gappy, truth):
    imputed = impute(frame)
    pd.testing.assert_frame_equal(imputed.where(gappy.notna()), gappy, check_exact=True)
    assert imputed.ignored.equals(gappy.ignored)
    for name in ("linear", "curved", "flag"):
        missing = gappy[name].isna()
        assert imputed[name].between(gappy[name].min(), gappy[name].max()).all()
        assert (
            rmse(imputed[name][missing], truth[name][missing]) < 0.6 * truth[name].std()
        )
    assert not imputed.flag.isin([0, 1]).all()


def test_accuracy_is_comparable_to_mllib_random_forest(spark, truth, gappy):
    missing = gappy.curved.isna()
    df = spark.createDataFrame(pa.Table.from_pandas(truth.assign(curved=gappy.curved)))
    feature_cols = [name for name in VARIABLES if name != "curved"]
    features_df = VectorAssembler(
        inputCols=feature_cols, outputCol="features"
    ).transform(df)
    forest = RandomForestRegressor(
        labelCol="curved", maxDepth=7, minInstancesPerNode=5, seed=1
    )
    model = forest.setNumTrees(100).fit(features_df.dropna().coalesce(1))
    mllib = (
        model.transform(features_df)
        .select("id", "prediction")
        .toArrow()
        .sort_by("id")
        .to_pandas()
    )
    actual = truth.curved[missing]
    assert rmse(impute(df).curved[missing], actual) < 1.2 * rmse(
        mllib.prediction[missing], actual
    )


def test_result_depends_on_seed_but_not_row_order(frame):
    imputed = impute(frame, trees=9)
    assert imputed.equals(
        impute(frame.repartition(3).sortWithinPartitions("noise"), trees=9)
    )
    assert not imputed.equals(impute(frame, trees=9, seed=1))


def test_result_is_identical_across_block_sizes(frame, monkeypatch):
    monkeypatch.setattr(forests, "_FAN_IN", 4)
    settings = {"trees": 5, "max_depth": 3, "max_sweeps": 1}
    assert impute(frame, **settings).equals(impute(frame, block_rows=1100, **settings))


def test_trains_one_forest_across_all_blocks(spark):
    """Targets differ by 100 between the two blocks, and no predictor distinguishes the blocks."""
    df = spark.range(180_000).selectExpr("id", "pmod(xxhash64(id, 42), 2) AS half")
    df = df.selectExpr("*", "id % 7 AS x", "IF(id % 10 = 0, NULL, 100 * half + x) AS y")
    settings = ForestSettings(trees=8, max_depth=3, max_sweeps=1)
    imputed = impute_by_forests(df, "id", ["x", "y"], settings).where("id % 10 = 0")
    by_predictor = imputed.groupBy("x").agg(
        F.count_distinct("half"), F.min("y"), F.max("y")
    )
    for x, n_blocks, min_y, max_y in by_predictor.collect():
        assert n_blocks == 2 and min_y == max_y == pytest.approx(50 + x, abs=1.5)


def test_later_variables_train_on_previously_imputed_values(spark):
    """Column "first" is null wherever "last" is observed, so training needs its imputed values."""
    df = spark.range(3000).selectExpr(
        "id",
        "CASE WHEN id >= 2990 THEN 1 - id % 2 WHEN id >= 900 THEN id % 2 END AS first",
        "id % 2 AS x",
        "IF(id < 600, 10 * (id % 2), NULL) AS last",
    )
    settings = ForestSettings(trees=16, max_depth=1, max_sweeps=1)
    imputed = impute_by_forests(df, "id", ["first", "x", "last"], settings).where(
        "id >= 2990"
    )
    assert_rows(imputed.select("x", F.round("last")).distinct(), [(0, 10.0), (1, 0.0)])


def test_handles_tiny_and_degenerate_tables(spark):
    rows = [(1, 1, 7.0, None), (2, None, 7.0, None), (3, 4, None, None)]
    df = create_small_dataframe(
        spark, rows, "id int, x int, constant double, unobserved double"
    )
    imputed = rows_of(impute_by_forests(df, "id", ["x", "constant", "unobserved"]))
    assert [row[2:] for row in imputed] == [(7.0, None)] * 3 and 1 <= imputed[1][1] <= 4
    assert (
        1
        <= rows_of(impute_by_forests(df, "id", ["x"], ForestSettings(trees=3)))[1][1]
        <= 4
    )
    assert_rows(impute_by_forests(df, "id", []), rows)
    assert_rows(impute_by_forests(df.limit(0), "id", ["x"]), [])


def test_holdout_values_are_scored_but_excluded_from_training(frame, gappy):
    masks = {
        "linear": F.expr("id % 10 = 0"),
        "noise": F.expr("id % 10 = 1"),
        "a": F.lit(False),
    }
    errors = {
        row.variable: row
        for row in holdout_error(frame, "id", VARIABLES, masks).collect()
    }
    holdout = gappy.linear[gappy.id % 10 == 0].dropna()
    train = gappy.linear[gappy.id % 10 != 0]
    assert set(errors) == {"linear", "noise"}
    assert errors["linear"].n_hidden == len(holdout)
    assert errors["linear"].rmse_mean == pytest.approx(rmse(train.mean(), holdout))
    assert errors["linear"].rmse_forest < 0.5 * errors["linear"].rmse_mean
    assert errors["noise"].rmse_forest > 0.98 * errors["noise"].rmse_mean


def test_deep_trees_have_lower_rmse_than_shallow_trees(frame, gappy, truth):
    settings = {"trees": 16, "max_sweeps": 1, "min_leaf": 2}
    deep = impute(frame, max_depth=20, **settings)
    shallow = impute(frame, max_depth=3, **settings)
    pd.testing.assert_frame_equal(deep.where(gappy.notna()), gappy, check_exact=True)
    for name in ("linear", "curved", "flag"):
        assert rmse(deep[name], truth[name]) < 0.8 * rmse(shallow[name], truth[name])
        assert deep[name].between(gappy[name].min(), gappy[name].max()).all()


@pytest.mark.parametrize("number", [0, 7, 31])
def test_bundled_predictor_histograms_match_reference(number):
    rng, n = np.random.default_rng(number), 200_000
    bins = np.stack(
        [rng.integers(k, size=n) * (255 // k) for k in (255, 2, 2, 5, 99, 1, 17)]
    )
    hashes = rng.integers(2**64, size=n, dtype=np.uint64)
    targets = rng.integers(2**32, size=n)
    sample = trees.TrainingSample(hashes, bins.astype(np.uint8), targets.astype(float))
    tree = trees.Tree(
        number, np.array([0, 1, 4]), np.array([90, 5, 255], np.uint8), np.zeros(4)
    )
    ((_, builder),) = trees.HistogramBuilder.for_each(sample, [tree])

    draws = hashes + np.uint64((number + 1) * 0x9E3779B97F4A7C15 % 2**64)
    draws = (draws ^ (draws >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    draws = (draws ^ (draws >> 27)) * np.uint64(0x94D049BB133111EB)
    weights = np.searchsorted(trees._POISSON_CDF, draws.astype(float))
    expected = np.zeros((2, 4, len(bins), 17), np.int64)
    leaves = tree.leaves_of(sample.bins)
    for predictor_idx, buckets in enumerate((bins + number % 16) // 16):
        np.add.at(expected[0], (leaves, predictor_idx, buckets), weights)
        np.add.at(expected[1], (leaves, predictor_idx, buckets), weights * targets)
    assert np.array_equal(builder.histogram(tree, np.array([1, 2, 3])), expected[:, 1:])
    assert len(trees._bundle_predictors(sample.bins)) < len(bins) / 2


def test_histogram_sums_are_exact_with_max_targets_in_one_bucket():
    n = 300_001
    hashes = np.random.default_rng(3).integers(2**64, size=n, dtype=np.uint64)
    sample = trees.TrainingSample(
        hashes, np.zeros((1, n), np.uint8), np.full(n, 2.0**32)
    )
    weights = trees._bootstrap_weights(hashes, 5)
    tree = trees.Tree.seedling(5, 0.0)
    bootstrapped = sample.drawn_for([5])._replace(hashes=hashes[:0])
    assert np.array_equal(bootstrapped.weights(5), weights)
    ((_, builder),) = trees.HistogramBuilder.for_each(bootstrapped, [tree])
    count = int(weights.sum())
    assert builder.histogram(tree, np.array([0]))[:, 0, 0, 0].tolist() == [
        count,
        count * 2**32,
    ]


def test_training_forest_halves_concurrently_gives_same_result(spark, frame):
    settings = {"trees": 5, "max_depth": 3, "max_sweeps": 1}
    block_rows = frame.count() // spark.sparkContext.defaultParallelism // 2
    with mock.patch.object(
        imputation, "run_together", wraps=imputation.run_together
    ) as spy:
        partitioned = impute(frame, block_rows=block_rows, **settings)
    assert [len(call.args[1]) for call in spy.call_args_list] == [2, 2, 2]
    assert partitioned.equals(impute(frame, **settings))


def make_random_tree(rng, number, depth, n_predictors):
    predictors, thresholds = rng.integers(
        [[n_predictors], [256]], size=(2, 2**depth - 1)
    )
    return trees.Tree(
        number, predictors, thresholds.astype(np.uint8), rng.random(2**depth)
    )


@pytest.mark.parametrize(
    "n, depth", [(0, 2), (1, 3), (1001, 7), (300_003, 1), (40_005, 5)]
)
def test_per_leaf_histograms_match_reference(n, depth):
    rng = np.random.default_rng(n)
    cardinalities = (256, 256, 9, 8, 3, 3, 2, 2, 2, 2, 1, 40)
    bins = np.stack(
        [rng.permutation(256)[rng.integers(k, size=n)] for k in cardinalities]
    )
    hashes = rng.integers(2**64, size=n, dtype=np.uint64)
    targets = rng.integers(2**32, size=n)
    sample = trees.TrainingSample(hashes, bins.astype(np.uint8), targets.astype(float))
    forest = [
        make_random_tree(rng, number, depth, len(bins)) for number in (0, 1, 15, 31)
    ]
    for tree, builder in trees.HistogramBuilder.for_each(sample, forest):
        weights = sample.weights(tree.number)
        leaves = tree.leaves_of(sample.bins)
        expected = np.zeros((2, 2**depth, len(bins), 17), np.int64)
        for predictor_idx, buckets in enumerate((bins + tree.number % 16) // 16):
            np.add.at(expected[0], (leaves, predictor_idx, buckets), weights)
            np.add.at(expected[1], (leaves, predictor_idx, buckets), weights * targets)
        for leaf_ids in (np.arange(2**depth), np.arange(1, 2**depth, 2)):
            assert np.array_equal(
                builder.histogram(tree, leaf_ids), expected[:, leaf_ids]
            )


def test_splits_shared_across_trees_are_evaluated_once():
    thresholds = []

    class SpyArray(np.ndarray):
        def __gt__(self, threshold):
            thresholds.append(threshold)
            return np.asarray(self) > threshold

    bins = np.random.default_rng(4).integers(256, size=(2, 999), dtype=np.uint8)
    sample = trees.TrainingSample(
        np.arange(999, dtype=np.uint64), bins.view(SpyArray), np.ones(999)
    )
    tree = trees.Tree(
        0, np.array([0, 1, 1]), np.array([127, 63, 63], np.uint8), np.zeros(4)
    )
    for tree, builder in trees.HistogramBuilder.for_each(
        sample, [tree._replace(number=n) for n in (0, 16, 32)]
    ):
        builder.histogram(tree, np.array([0, 3]))
    assert thresholds == [127, 63]


@pytest.mark.parametrize(
    "n, depth", [(0, 1), (999, 0), (3001, 0), (30_001, 3), (250_003, 1)]
)
def test_batched_tree_histograms_match_reference(n, depth):
    rng = np.random.default_rng(n)
    cardinalities = (256, 256, 9, 3, 2, 2, 1, 40)
    bins = np.stack(
        [rng.permutation(256)[rng.integers(k, size=n)] for k in cardinalities]
    )
    hashes = rng.integers(2**64, size=n, dtype=np.uint64)
    targets = 2**32 - rng.integers(99, size=n)
    sample = trees.TrainingSample(hashes, bins.astype(np.uint8), targets.astype(float))
    template, other = (make_random_tree(rng, 3, depth, len(bins)) for _ in range(2))
    forest = [
        other,
        *(template._replace(number=number) for number in (4, *range(19, 150, 16))),
    ]
    leaf_ids = {tree.number: np.arange(2**depth) for tree in forest} | {
        35: np.array([0])
    }

    histograms = dict(forests._iter_histograms(sample, forest, leaf_ids))
    assert histograms.keys() == leaf_ids.keys()
    for tree in forest:
        weights = sample.weights(tree.number)
        leaves = tree.leaves_of(sample.bins)
        expected = np.zeros((2, 2**depth, len(bins), 17), np.int64)
        for predictor_idx, buckets in enumerate((bins + tree.number % 16) // 16):
            np.add.at(expected[0], (leaves, predictor_idx, buckets), weights)
            np.add.at(expected[1], (leaves, predictor_idx, buckets), weights * targets)
        assert np.array_equal(
            histograms[tree.number], expected[:, leaf_ids[tree.number]]
        )


def test_rows_are_accumulated_once_per_tree_batch():
    rng, n = np.random.default_rng(8), 50_000
    bins = rng.integers(256, size=(2, n), dtype=np.uint8)
    sample = trees.TrainingSample(
        rng.integers(2**64, size=n, dtype=np.uint64), bins, np.ones(n)
    )
    forest = [trees.Tree.seedling(number, 0.0) for number in (0, 16, 32)]
    with mock.patch.object(trees, "_add", wraps=trees._add) as spy:
        assert len(list(forests._iter_histograms(sample, forest, {}))) == 3
    # Without batching, each of the three bootstrap samples would add 63% of the rows.
    assert n <= sum(len(call.args[1]) for call in spy.call_args_list) < 1.1 * n


def test_batched_and_unbatched_trees_impute_same_values(spark):
    parallelism = spark.sparkContext.defaultParallelism
    df = spark.range(min(8000 * parallelism, 100_000)).selectExpr(
        "id",
        "id % 101 AS a",
        "id % 2 AS b",
        "IF(id % 13 = 0, NULL, a + 9 * b + id % 7) AS y",
    )
    settings = {"trees": 50, "max_depth": 3, "max_sweeps": 1}
    baseline, partitioned = (
        impute_by_forests(
            df, "id", ["a", "b", "y"], ForestSettings(**settings, **overrides)
        )
        for overrides in ({}, {"block_rows": df.count() // parallelism})
    )
    assert partitioned.toArrow().sort_by("id").equals(baseline.toArrow().sort_by("id"))


def test_each_forest_half_reads_only_its_cached_bootstrap_column(spark, frame):
    next_level = forests.ForestTrainer._next_level
    schemas = []

    def record_scan_schema(trainer, samples, *args):
        plan = samples._jdf.queryExecution().sparkPlan()
        schemas.append(plan.collectLeaves().head().schema().simpleString())
        return next_level(trainer, samples, *args)

    block_rows = frame.count() // spark.sparkContext.defaultParallelism // 2
    settings = ForestSettings(trees=2, max_depth=1, max_sweeps=1, block_rows=block_rows)
    with mock.patch.object(forests.ForestTrainer, "_next_level", record_scan_schema):
        impute_by_forests(frame, "id", ["a", "linear"], settings)
    assert len(set(schemas)) == 2 and all(
        schema.count("draws") == 1 for schema in schemas
    )


@pytest.mark.parametrize("n, depth", [(0, 3), (1, 1), (500, 6), (700, 8)])
def test_batched_prediction_matches_per_tree_traversal(n, depth):
    rng = np.random.default_rng(depth)
    bins = rng.integers(256, size=(5, n), dtype=np.uint8)
    forest = [make_random_tree(rng, number, depth, len(bins)) for number in range(64)]

    def predict_row(tree, row):
        node = 0
        while node < len(tree.edges):
            node = 2 * node + 1 + (row[tree.predictors[node]] > tree.edges[node])
        return tree.means[node - len(tree.edges)]

    expected = [
        sum(predict_row(tree, row) for tree in forest) / len(forest) for row in bins.T
    ]
    leaves_of = trees.Tree.leaves_of
    with mock.patch.object(
        trees.Tree, "leaves_of", autospec=True, side_effect=leaves_of
    ) as spy:
        assert forests.predict(forest, bins).tolist() == expected
    assert spy.call_count < len(forest) / 2


def test_low_missing_rate_defers_checkpoint_without_changing_result(spark, monkeypatch):
    columns = [f"x{i}" for i in range(6)]
    exprs = [
        f"IF(id % 97 = {i}, NULL, id % {7 + i} + id % 5) AS x{i}" for i in range(6)
    ]
    df = spark.range(1000).selectExpr("id", *exprs)
    settings = ForestSettings(trees=3, max_depth=2, max_sweeps=1)
    with mock.patch.object(
        imputation, "checkpoint", wraps=imputation.checkpoint
    ) as spy:
        imputed = rows_of(impute_by_forests(df, "id", columns, settings))
    # One checkpoint for the packed blocks and one for the imputed values at the end of the sweep.
    assert spy.call_count == 2
    monkeypatch.setattr(imputation, "_FORESTS_PER_CHECKPOINT", 1)
    assert sorted(rows_of(impute_by_forests(df, "id", columns, settings))) == sorted(
        imputed
    )
