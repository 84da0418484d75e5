"""Tests for fully grown random forests, compared with recursively built reference trees."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from cohortspark.operators import deep_forests
from cohortspark.operators.cuts import (
    MAX_CELLS,
    HistogramCells,
    SplitCriteria,
    TreeRows,
)
from cohortspark.operators.deep_forests import bootstrap_counts, forest_predictions
from cohortspark.plans.analysis.jobs import full_forest_predictions
from cohortspark.plans.spec import StudySpec
from cohortspark.session import create_small_dataframe
from tests.compare import assert_rows

PREDICTORS = ["a", "b", "flag"]


@pytest.fixture(scope="module")
def data():
    """Generate data where a third of the rows share predictor values and one has an extreme outlier."""
    rng, n = np.random.default_rng(8), 2400
    a = rng.normal(size=n)
    b = rng.integers(40, size=n) / 4
    a[::3], b[::3], a[1] = 0.25, 10.0, 1e12
    y = np.sin(2 * a) + b / 3 + 0.1 * rng.normal(size=n)
    columns = {"id": np.arange(n), "a": a, "b": b, "flag": (b > 4) * 1.0}
    return pd.DataFrame(columns | {"y": np.where(rng.random(n) < 0.1, np.nan, y)})


def predict(spark, data, **settings) -> pd.DataFrame:
    df = spark.createDataFrame(pa.Table.from_pandas(data, preserve_index=False))
    predictions = forest_predictions(df, "id", "y", PREDICTORS, **settings)
    return predictions.toArrow().sort_by("id").to_pandas()


def reference_tree_predictions(
    x, y, weights, feature_offset: int, max_depth: float, min_leaf: int
) -> np.ndarray:
    def weighted_sse(mask):
        return np.sum(
            weights[mask] * (y[mask] - np.average(y[mask], weights=weights[mask])) ** 2
        )

    in_bag = weights > 0
    best_split = None
    best_error = np.inf
    for values in (
        np.roll(x, -feature_offset, axis=0)
        if max_depth and len(set(y[in_bag])) > 1
        else ()
    ):
        distinct = np.unique(values[in_bag])
        for left in (
            values <= threshold for threshold in (distinct[:-1] + distinct[1:]) / 2
        ):
            if min(weights[left].sum(), weights[~left].sum()) >= min_leaf:
                if (
                    split_error := weighted_sse(left) + weighted_sse(~left)
                ) < best_error - 1e-11:
                    best_split, best_error = left, split_error
    predictions = np.full(len(y), np.average(y, weights=weights))
    for mask in () if best_split is None else (best_split, ~best_split):
        child_data = x[:, mask], y[mask], weights[mask]
        predictions[mask] = reference_tree_predictions(
            *child_data, feature_offset + 1, max_depth - 1, min_leaf
        )
    return predictions


@pytest.mark.parametrize("max_depth, min_leaf", [(None, 1), (4, 7)])
def test_predictions_match_reference_trees(spark, data, max_depth, min_leaf):
    sample = data[:240].sort_values("y", key=pd.isna, kind="stable")
    x = sample[PREDICTORS].to_numpy().T
    y = sample.y.fillna(0).to_numpy()
    counts = np.array(
        [bootstrap_counts(42, tree, sample.y.count(), 0, 240) for tree in range(9)]
    )
    limits = max_depth or np.inf, min_leaf
    tree_preds = np.array(
        [
            reference_tree_predictions(x, y, 1.0 * counts[tree], tree, *limits)
            for tree in range(9)
        ]
    )

    result = predict(
        spark, sample, trees=9, max_depth=max_depth, min_leaf=min_leaf
    ).loc[sample.id]
    oob_preds = np.ma.array(tree_preds, mask=counts > 0).mean(axis=0).filled(np.nan)
    assert list(result.n_oob) == list((counts == 0).sum(axis=0))
    assert list(result.prediction) == pytest.approx(tree_preds.mean(axis=0))
    assert list(result.oob_prediction) == pytest.approx(oob_preds, nan_ok=True)


@pytest.mark.parametrize("max_depth, fan_in, wave", [(20, 128, 25), (2, 2, 2)])
def test_predictions_are_identical_across_block_sizes(
    spark, data, max_depth, fan_in, wave, monkeypatch
):
    monkeypatch.setattr(deep_forests, "_FAN_IN", fan_in)
    monkeypatch.setattr(deep_forests, "_WAVE_TREES", wave)
    expected = predict(spark, data, trees=3, max_depth=max_depth)
    assert expected.equals(
        predict(spark, data[::-1], trees=3, max_depth=max_depth, block_rows=700)
    )


def test_blocks_are_checkpointed_once_regardless_of_depth(spark, data, monkeypatch):
    checkpoints = []
    monkeypatch.setattr(
        deep_forests, "checkpoint", lambda df: checkpoints.append(df) or df
    )
    assert len(predict(spark, data, trees=1, max_depth=2, block_rows=1200)) == len(data)
    assert len(checkpoints) == 1


def test_node_histogram_is_bounded_and_independent_of_partitioning():
    rng = np.random.default_rng(1)
    criteria = SplitCriteria(None, 1, 0)
    n = 5000
    values = np.stack(
        [rng.normal(size=n), rng.lognormal(0, 30, n), np.arange(n) % 300.0]
    )
    rows = TreeRows(
        np.arange(n), values, rng.integers(99, size=n), np.ones(n, np.uint8)
    )

    def build_histogram(indices):
        subset = rows.take(indices)
        return HistogramCells.merged(
            [criteria.cells(subset, subset.drawn_in_order(), np.zeros(1, int))]
        )

    expected = build_histogram(rows.numbers)
    merged = HistogramCells.merged(
        list(map(build_histogram, np.split(rows.numbers, [1, 90, 400])))
    )
    assert all(map(np.array_equal, expected, merged))
    assert all(MAX_CELLS / 2 <= size <= MAX_CELLS for size in expected.sizes())


def test_bootstrap_sample_size_equals_row_count():
    n = 50_000
    boundaries = [0, 1, 4097, 30_000, 50_100]
    counts = bootstrap_counts(1, 2, n, 0, 50_100)
    chunks = [
        bootstrap_counts(1, 2, n, *span) for span in zip(boundaries, boundaries[1:])
    ]
    assert counts[:n].sum() == counts.sum() == n and np.array_equal(
        np.concatenate(chunks), counts
    )
    assert np.mean(counts[:n] == 0) == pytest.approx(1 / np.e, abs=0.01)
    assert not np.array_equal(counts, bootstrap_counts(1, 3, n, 0, 50_100))


def test_tiny_and_degenerate_tables(spark):
    rows = [("p", 5.0, None, None), ("q", float("nan"), None, float("inf"))]
    df = create_small_dataframe(
        spark, rows, "number string, values double, block double, target double"
    )

    def fit_predict(units, target, predictors):
        return forest_predictions(units, "number", target, predictors, trees=4)

    expected = [("p", 5.0, 5.0, 0, None), ("q", None, 5.0, 4, 5.0)]
    assert_rows(fit_predict(df, "values", ["block", "target"]), expected)
    assert_rows(
        fit_predict(df, "block", []), [(key, None, None, 4, None) for key in "pq"]
    )
    assert_rows(fit_predict(df.limit(0), "values", ["block"]), [])
    with pytest.raises(ValueError, match="elsewhere"):
        fit_predict(df, "values", ["elsewhere"])


def test_spec_supports_unlimited_depth():
    spec = StudySpec.from_json('{"analysis": {"forest": {"max_depth": null}}}')
    assert (
        spec.analysis.forest.max_depth is None
        and StudySpec.from_json(spec.to_json()) == spec
    )


def test_fully_grown_trees_predict_in_bag_stays_exactly(spark, small_data):
    stays = full_forest_predictions(spark, small_data).toArrow().to_pandas()
    labelled = stays.dropna()
    expected_sums = (
        100 - labelled.n_oob
    ) * labelled.observed + labelled.n_oob * labelled.oob_prediction
    assert list(100 * labelled.prediction) == pytest.approx(
        list(expected_sums), rel=1e-12
    )
    assert 35 < labelled.n_oob.mean() < 39 and set(
        stays.n_oob[stays.observed.isna()]
    ) == {100}
    assert np.mean(
        (labelled.oob_prediction - labelled.observed) ** 2
    ) < labelled.observed.var(ddof=0)
    assert stays.prediction.between(
        labelled.observed.min(), labelled.observed.max()
    ).all()
