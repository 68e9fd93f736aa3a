"""Test histogram-based gradient boosting against MLlib's GBTClassifier."""

import pickle
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml.classification import GBTClassifier

from loanlens.models import boosting, histograms
from loanlens.models.training import (
    DesignMatrix,
    build_gbt_classifier,
    fit_boosted,
    predict,
)
from loanlens.settings import TrainingSettings

SETTINGS = TrainingSettings(trees=10, depth=3, min_leaf_rows=40, bundle_size=4)


@pytest.fixture(scope="module")
def design(spark):
    loans = spark.range(5000).selectExpr(
        "id",
        "hash(id, 1) / 2e9 AS x",
        "pmod(hash(id, 2), 7) AS y",
        "nullif(string(pmod(hash(id, 3), 11)), '4') AS kind",
        "string(pmod(hash(id, 4), 3)) AS job",
        "int(x * (y - 2) / 3 + nvl(int(kind) % 3, 2) / 2 + hash(id, 5) / 1e9 > 1) AS target",
    )
    return DesignMatrix.build(
        loans, "id", ["x", "y", "kind", "job"], SETTINGS, loans.id % 5 == 0
    )


def log_odds(model, design):
    scores = predict(model, design.rows).select("id", "log_odds").toPandas()
    return scores.sort_values("id")["log_odds"]


@pytest.mark.parametrize("bundle_size", [1, 4])
def test_trees_match_mllib_without_calling_gbt_fit(design, bundle_size, monkeypatch):
    design = replace(
        design, preprocessor=replace(design.preprocessor, bundle_size=bundle_size)
    )
    features_col = design.preprocessor.tree_input
    train_df = design.training.withMetadata(
        features_col, design.preprocessor.vectors[features_col].metadata()
    )
    expected = build_gbt_classifier(SETTINGS).setFeaturesCol(features_col).fit(train_df)

    monkeypatch.setattr(GBTClassifier, "fit", None)
    actual = fit_boosted(design, SETTINGS)
    np.testing.assert_allclose(
        log_odds(actual, design), log_odds(expected, design), atol=1e-8
    )
    importances = [model.featureImportances.toArray() for model in (actual, expected)]
    np.testing.assert_allclose(*importances, atol=1e-8)


def test_deep_trees_are_independent_of_task_block_and_pass_sizes(design, monkeypatch):
    deep_settings = replace(SETTINGS, trees=2, depth=8, min_leaf_rows=2)
    baseline = fit_boosted(design, deep_settings)
    assert baseline.trees[0].numNodes > 2 * histograms.SMALL_TREE_NODES
    monkeypatch.setattr(histograms, "TASK_ROWS", 1000)
    monkeypatch.setattr(histograms, "BLOCK_ROWS", 700)
    monkeypatch.setattr(histograms, "SMALL_TREE_NODES", 2)
    monkeypatch.setattr(boosting, "PASS_CELLS", 1000)
    assert (
        log_odds(fit_boosted(design, deep_settings), design).tolist()
        == log_odds(baseline, design).tolist()
    )


def test_binned_rows_stay_compact_with_high_cardinality_features():
    rows = {
        "target": [0, 1],
        "indices": [[0], [0, 100_000]],
        "numbers": [[-1.0], [1.0]],
    }
    batch = pa.record_batch(rows | {"draws": [[255], [3]]})
    [binned_batch] = histograms._bin_batches([np.zeros(1)], [100_000], [batch])
    columns = pickle.loads(binned_batch["piece"][0].as_py())
    assert [column.tolist() for column in columns] == [
        [0, 1],
        [0, 100_000],
        [-1, 1],
        [255, 3],
    ]
    assert sum(column.itemsize for column in columns) == 7


def test_bundled_columns_produce_per_column_histograms():
    rng = np.random.default_rng(0)
    n_bins = [32, 32, 1, 5, 70_000, 3, 4]
    assert histograms._bundle_columns(n_bins, 4096) == [[0, 1, 2], [3], [4], [5, 6]]
    binned_columns = [rng.integers(0, n, 20_000, np.min_scalar_type(n)) for n in n_bins]
    signs = rng.choice(np.array([-1, 1], np.int8), 20_000)
    block = [*binned_columns, signs, np.ones(20_000, np.uint8), np.zeros(20_000)]
    actual = histograms._compute_block_histograms([], 0, [], [0], n_bins, 1.0, block)
    for sums, weights in zip(actual[:, 0], (np.abs(signs), signs)):
        column_histograms = [
            np.bincount(column, weights, n) for column, n in zip(binned_columns, n_bins)
        ]
        np.testing.assert_array_equal(
            sums, np.concatenate([[weights.sum()], *column_histograms])
        )


def test_counts_and_residuals_are_summed_exactly_in_single_pass():
    weights = 1 + 1j * np.array([2.0**51, 1, -3, 5])
    sums = histograms._weighted_histogram(
        np.array([0, 0, 1, 1]), 2, np.uint8([255, 255, 255, 0]), 256, weights
    )
    assert sums[:, [0, 255]].tolist() == [[0, 2 + (2**51 + 1) * 1j], [1 + 5j, 1 - 3j]]
