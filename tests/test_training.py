"""Tests for the invariants and holdout accuracy of fitted models."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark import SparkContext
from pyspark.ml.functions import vector_to_array
from pyspark.sql.functions import col

from loanlens.jobs import training as jobs
from loanlens.models.preprocessing import Preprocessor
from loanlens.models.trained import TrainedModel
from loanlens.models.training import (
    BOOSTED,
    LOGISTIC,
    DesignMatrix,
    fit_logistic,
    predict,
)
from loanlens.operators import encoding
from loanlens.plans import features
from loanlens.schema import FIELDS
from loanlens.sources.tables import read_deduplicated, read_table
from loanlens.sources.versions import VersionStore
from tests.support import (
    SMALL_SETTINGS,
    assert_same_rows,
    roc_auc,
    sample_dir,
    collect_sorted,
)


def to_dense_matrix(df, id_column="loan_id"):
    rows = (
        df.orderBy(id_column)
        .select(vector_to_array(col("features")), "target")
        .collect()
    )
    return np.array([row[0] for row in rows]), np.array([row[1] for row in rows])


@pytest.fixture(scope="module")
def odd_loans(spark, odd_dir):
    return read_table(spark, odd_dir, "loan_book", "loan_id", *FIELDS, "target")


@pytest.fixture(scope="module")
def logistic(odd_loans, tmp_path_factory):
    output_dir = str(tmp_path_factory.mktemp("logistic"))
    return jobs.train_model(LOGISTIC, odd_loans, "loan_id", output_dir)


def assert_minimizes_the_objective(coefficients, inputs, labels, c_value):
    """Assert the loss is near the minimum found by Newton's method. The intercept comes first."""
    inputs = np.column_stack([np.ones(len(inputs)), inputs])
    sample_weights = c_value * len(labels) / (2 * np.bincount(labels)[labels])
    penalty_mask = np.arange(inputs.shape[1]) > 0

    def objective(beta):
        losses = np.logaddexp(0, (1 - 2 * labels) * (inputs @ beta))
        return 0.5 * np.sum(beta[penalty_mask] ** 2) + sample_weights @ losses

    beta_opt = np.zeros(inputs.shape[1])
    for _ in range(25):
        p = 1 / (1 + np.exp(-inputs @ beta_opt))
        gradient = inputs.T @ (sample_weights * (p - labels)) + penalty_mask * beta_opt
        hessian = inputs.T * (sample_weights * p * (1 - p)) @ inputs + np.diag(
            penalty_mask * 1.0
        )
        beta_opt -= np.linalg.solve(hessian, gradient)
    assert (
        objective(beta_opt)
        <= objective(np.asarray(coefficients))
        <= 1.0001 * objective(beta_opt)
    )


@pytest.mark.parametrize("c_value", [0.01, 10.0])
def test_logistic_fit_minimizes_regularized_loss_on_edge_case_rows(logistic, c_value):
    model = fit_logistic(
        logistic.design, replace(SMALL_SETTINGS.training, c_value=c_value)
    )
    coefficients = [model.intercept, *model.coefficients]
    assert_minimizes_the_objective(
        coefficients, *to_dense_matrix(logistic.design.rows), c_value
    )


def test_single_class_training_data_is_rejected(odd_loans):
    with pytest.raises(ValueError, match="both repaid and defaulted"):
        DesignMatrix.build(odd_loans.filter("target = 0"), "loan_id", FIELDS)


def test_held_out_rows_do_not_leak_into_preprocessing(spark):
    rows = [(1, 0, 1.0, 10.0, "a"), (2, 1, 3.0, 30.0, None), (3, 0, 3.0, None, "a")]
    rows += [(4, 1, 3.0, 9e9, "b")]
    loans = spark.createDataFrame(
        rows, "loan_id int, target int, x double, y double, kind string"
    )
    design = DesignMatrix.build(
        loans, "loan_id", ["x", "y", "kind"], held_out=col("loan_id") == 4
    )
    feature_names = ["num__x", "num__y", "cat__kind_a", "cat__kind_nan"]
    assert collect_sorted(design.preprocessor.slot_names()) == list(
        enumerate(feature_names)
    )
    assert list(map(design.preprocessor.column_of, range(4))) == [
        "x",
        "y",
        "kind",
        "kind",
    ]
    assert design.preprocessor.scaler.moments["y"] == (
        20.0,
        pytest.approx(np.std([10, 30, 20])),
    )
    assert design.class_rows == (2, 1)
    assert to_dense_matrix(design.held_out)[0][0, 2:].tolist() == [0, 0]


def test_min_category_rows_excludes_rare_categories(odd_loans):
    settings = replace(SMALL_SETTINGS.training, min_category_rows=60)
    design = DesignMatrix.build(
        odd_loans, "loan_id", ["housing", "foreign_worker"], settings
    )
    assert design.preprocessor.encoder.widths == {"housing": 1, "foreign_worker": 1}


def test_boosted_trees_separate_rare_categories_by_label(spark):
    loans = spark.range(30_000).selectExpr(
        "id",
        "IF(id < 8, IF(id % 2 = 1, 'bad', 'good') || id, 'usual') AS kind",
        "int(id % 2) AS target",
    )
    design = DesignMatrix.build(loans, "id", ["kind"])
    single_tree_settings = replace(
        SMALL_SETTINGS.training, trees=1, depth=8, subsample=1
    )
    model = TrainedModel.fit(BOOSTED, design, single_tree_settings)
    rare_rows = predict(model.classifier, design.rows).filter("id < 8").collect()
    assert len(rare_rows) == 8 and all(
        abs(row.probability - row.target) < 0.2 for row in rare_rows
    )


def test_seeded_boosted_trees_are_deterministic_regardless_of_parallelism(
    spark, monkeypatch
):
    loans = read_table(spark, sample_dir("sf0.01"), "loan_book")

    def fit_and_predict(cores):
        monkeypatch.setattr(SparkContext, "defaultParallelism", cores)
        design = DesignMatrix.build(
            loans.repartition(cores), "loan_id", ["age", "income", "housing"]
        )
        model = TrainedModel.fit(
            BOOSTED, design, replace(SMALL_SETTINGS.training, trees=3)
        )
        return predict(model.classifier, design.rows).select("loan_id", "probability")

    assert_same_rows(fit_and_predict(cores=1), fit_and_predict(cores=5))


def test_large_vocabulary_is_stored_as_table_and_not_broadcast(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(encoding, "BROADCAST_BYTES", 1000)
    loans = spark.range(9000).selectExpr(
        "id",
        "IF(id % 3 = 0, NULL, lpad(id, 4, '0') || repeat('x', 2000)) AS purpose",
        "'own' AS housing",
        "int(id % 2) AS target",
    )
    matrix_entries = jobs.build_feature_matrix(loans, "id", str(tmp_path))
    assert collect_sorted(matrix_entries.filter("id IN (3, 4)")) == [
        (3, 6000, "cat__purpose_nan", 1.0),
        (3, 6001, "cat__housing_own", 1.0),
        (4, 2, "cat__purpose_0004" + "x" * 2000, 1.0),
        (4, 6001, "cat__housing_own", 1.0),
    ]
    assert (tmp_path / "preprocessing.json").stat().st_size < 1000

    encoded_df = (
        Preprocessor.load(spark, str(tmp_path))
        .transform(loans)
        .select("id", "features")
    )
    assert "SortMergeJoin" in encoded_df._jdf.queryExecution().executedPlan().toString()
    stored_df = spark.read.parquet(f"{tmp_path}/matrix").select("id", "features")
    for df in (encoded_df, stored_df):
        indices_by_id = {
            row_id: vector.indices.tolist() for row_id, vector in df.collect()
        }
        assert indices_by_id == {
            n: [n - 1 - n // 3 if n % 3 else 6000, 6001] for n in range(9000)
        }


@pytest.mark.parametrize("inputs", [["age", "income"], ["housing", "purpose"]])
def test_model_supports_numeric_only_or_categorical_only_features(
    odd_loans, tmp_path, inputs
):
    loans = odd_loans.select("loan_id", *inputs, "target")
    training_result = jobs.train_model(LOGISTIC, loans, "loan_id", str(tmp_path))
    assert jobs.reload_checked(training_result, loans, "loan_id").name == LOGISTIC


def test_single_row_score_after_reload_matches_batch_score(spark, odd_dir, logistic):
    applications = read_deduplicated(spark, odd_dir, "applications")
    scored_df = logistic.model.score(applications)
    assert collect_sorted(scored_df.drop("probability")) == collect_sorted(applications)
    assert (
        scored_df.filter("probability BETWEEN 0 AND 1").count() == applications.count()
    )

    expected = scored_df.filter("income IS NULL AND housing = 'boat'").first()
    single_row_df = applications.filter(
        col("application_id") == expected.application_id
    )
    rescored = TrainedModel.load(spark, logistic.store).score(single_row_df).first()
    assert rescored.probability == pytest.approx(expected.probability, abs=1e-12)


def test_reload_ignores_uncommitted_model_and_detects_score_mismatch(
    spark, odd_loans, logistic, tmp_path
):
    store = str(tmp_path)
    logistic.model.preprocessor.save(VersionStore(spark, store).folder(0))
    with pytest.raises(FileNotFoundError, match="No trained model"):
        TrainedModel.load(spark, store)

    other_model = TrainedModel.fit(
        LOGISTIC, logistic.design, replace(SMALL_SETTINGS.training, c_value=0.1)
    )
    assert other_model.save(spark, store) == 1
    with pytest.raises(RuntimeError, match="differently"):
        jobs.reload_checked(replace(logistic, store=store), odd_loans, "loan_id")


def test_model_is_not_committed_when_preprocessor_save_fails(
    spark, logistic, tmp_path, monkeypatch
):
    def raise_disk_full(*_):
        raise OSError("The disk is full")

    monkeypatch.setattr(Preprocessor, "save", raise_disk_full)
    with pytest.raises(OSError, match="disk is full"):
        TrainedModel.fit_into(str(tmp_path), LOGISTIC, logistic.design)
    assert VersionStore(spark, str(tmp_path)).latest() is None
