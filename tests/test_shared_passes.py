"""Tests for fitting multiple boosted models in shared passes over the data."""

from dataclasses import replace

import numpy as np
import pytest

from loanlens.jobs.training import train_best_model
from loanlens.models import boosting, histograms
from loanlens.models.training import (
    BOOSTED,
    DesignMatrix,
    fit_boosted,
    fit_per_design,
    predict,
)
from loanlens.runtime import checkpoint_table
from loanlens.settings import TrainingSettings
from tests.support import collect_sorted

SETTINGS = TrainingSettings(trees=9, depth=2, folds=2)


@pytest.fixture(scope="module")
def loans(spark):
    return spark.range(3000).selectExpr(
        "id",
        "hash(id, 1) / 2e9 AS x",
        "string(pmod(hash(id, 2), 3)) AS job",
        "int(abs(x) + hash(id, 3) / 9e9 > 0.5) AS target",
    )


@pytest.fixture
def passes(monkeypatch):
    """Record the number of models processed in each histogram pass."""
    model_counts = []
    original_histograms = histograms.BinnedRows.histograms

    def spy_histograms(self, requests):
        model_counts.append(len(requests))
        return original_histograms(self, requests)

    monkeypatch.setattr(histograms.BinnedRows, "histograms", spy_histograms)
    return model_counts


def scores(model, design):
    return collect_sorted(predict(model, design.rows).select("id", "log_odds"))


def test_cross_validation_and_refit_share_data_passes(loans, passes, tmp_path):
    _, best = train_best_model(loans, "id", str(tmp_path), SETTINGS)
    assert best.model.name == BOOSTED
    assert passes == [SETTINGS.folds + 1] * SETTINGS.trees * SETTINGS.depth
    standalone_model = fit_boosted(best.design, SETTINGS)
    assert scores(best.model.classifier, best.design) == scores(
        standalone_model, best.design
    )


def test_joint_fit_matches_separate_fits_for_different_designs(
    loans, passes, monkeypatch
):
    settings = replace(SETTINGS, trees=2, depth=4)
    designs = [DesignMatrix.build(loans, "id", ["job"], held_out=loans.id % 4 == 0)]
    designs += [DesignMatrix.build(loans, "id", ["x", "job"])] * 2
    expected = [scores(fit_boosted(design, settings), design) for design in designs[:2]]
    monkeypatch.setattr(histograms, "TASK_ROWS", 5000)
    monkeypatch.setattr(boosting, "PASS_CELLS", 60)
    passes.clear()
    assert list(map(scores, fit_per_design(BOOSTED, designs, settings), designs)) == [
        *expected,
        expected[1],
    ]
    assert {1, 3} <= set(passes)


def test_binned_rows_have_truncated_lineage(loans):
    source = histograms.TrainingInput(
        DesignMatrix.build(loans, "id", ["job"]).rows, 3000, [], [3]
    )
    with histograms.BinnedRows([source], SETTINGS) as binned:
        checkpointed = checkpoint_table(loans).rdd.coalesce(1).map(len)
        actual, expected = (
            rdd.toDebugString().count(b"RDD[") for rdd in (binned._blocks, checkpointed)
        )
    assert actual == expected


def test_margins_are_updated_incrementally_and_cached_deserialized(
    spark, loans, monkeypatch
):
    n_splits_evaluated = spark.sparkContext.accumulator(0)
    original_descend = histograms._descend

    def spy_descend(splits, codes, n_rows):
        n_splits_evaluated.add(len(splits))
        return original_descend(splits, codes, n_rows)

    monkeypatch.setattr(histograms, "_descend", spy_descend)
    source = histograms.TrainingInput(
        DesignMatrix.build(loans, "id", ["job"]).rows, 3000, [], [3]
    )
    splits = [histograms.NodeSplit(0, 1, 0, codes=(1,))]
    node_values = np.array([0, 1, -2]) / 256
    with histograms.BinnedRows(
        [source], replace(SETTINGS, trees=121, subsample=1.0)
    ) as binned:
        for n_trees in range(1, 121):
            binned.add([(splits, node_values)])
            if n_trees % 8 == 0:
                sums = binned.histograms({0: histograms.HistogramRequest([], [0])})[0]
        assert n_splits_evaluated.value <= 2 * 120
        assert binned._scored.getStorageLevel().deserialized
    residual = "(8 * target - 4) / (1 + exp((4 * target - 2) * IF(job = '0', -240, 120) / 256))"
    expected = loans.selectExpr("count(*)", f"sum({residual})").first()
    assert sums[:, 0, 0] * [1, source.unit] == pytest.approx(list(expected))
