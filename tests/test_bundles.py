"""Test gradient boosting on one-hot indicators bundled into categorical features."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql.functions import array, col, lit, unwrap_udt
from loanlens.models.trained import TrainedModel
from loanlens.models.training import BOOSTED, DesignMatrix, fit_boosted, predict
from loanlens.models.vectors import VectorLayout
from loanlens.runtime import create_small_table
from loanlens.settings import TrainingSettings
from loanlens.sources.tables import read_table
from tests.support import roc_auc


def test_bundle_encodes_active_indicator(spark):
    layout = VectorLayout(n_numbers=1, widths=[5, 2], bundle_size=2)
    slots_df = create_small_table(
        spark, [([0, 5],), ([3, None],), ([4, 6],)], "slots array<int>"
    )
    vectors = slots_df.select(layout.vector(array(lit(-0.5)), col("slots"))).collect()
    assert [row[0].toArray().tolist() for row in vectors] == [
        [-0.5, 1, 0, 0, 1],
        [-0.5, 0, 2, 0, 0],
        [-0.5, 0, 0, 1, 2],
    ]
    assert layout.first_slots == [0, 1, 3, 5, 6]
    nominal_attrs = layout.metadata()["ml_attr"]["attrs"]["nominal"]
    assert [feature["num_vals"] for feature in nominal_attrs] == [3, 3, 2, 3]


def test_bundling_preserves_all_categories_at_high_cardinality(spark):
    loans = spark.range(100_000).selectExpr(
        "id",
        "lpad(id, 5, '0') AS employer",
        "int(id IN (3, 50001, 50003, 99999)) AS target",
    )
    settings = TrainingSettings(bundle_size=1023, trees=1, depth=3, subsample=1)
    design = DesignMatrix.build(loans, "id", ["employer"], settings)
    classifier = TrainedModel.fit(BOOSTED, design, settings).classifier

    assert (
        design.preprocessor.encoder.widths == {"employer": 100_000}
        and classifier.numFeatures == 98
    )
    assert design.rows.select(unwrap_udt("_bundles")).distinct().count() == 100_000
    flagged_ids = (
        predict(classifier, design.rows)
        .filter("probability > 0.5")
        .select("id")
        .collect()
    )
    assert sorted(flagged_ids) == [(3,), (50_001,), (50_003,), (99_999,)]


def test_min_leaf_rows_prevents_overfitting_on_bundles(spark):
    loans = spark.range(400).selectExpr(
        "id", "string(id) AS name", "int(hash(id) > 0) AS target"
    )
    settings = TrainingSettings(bundle_size=100, trees=1, subsample=1)
    design = DesignMatrix.build(loans, "id", ["name"], settings)
    depths = [
        fit_boosted(design, replace(settings, min_leaf_rows=min_rows)).trees[0].depth
        for min_rows in (1, 100)
    ]
    assert depths == [4, 0]
