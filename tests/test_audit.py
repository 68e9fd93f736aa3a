"""Test the audit trail against the exact logistic model, and its rejection of unsupported models."""

from dataclasses import replace

import numpy as np
import pyarrow.parquet as pq
import pytest
from loanlens.jobs.training import train_model
from loanlens.models.audit import Auditor
from loanlens.models.trained import TrainedModel
from loanlens.models.training import BOOSTED, LOGISTIC
from loanlens.schema import CATEGORICAL_COLUMNS, FIELDS, NUMERIC_COLUMNS
from loanlens.settings import TrainingSettings
from loanlens.sources.tables import read_deduplicated, read_table, stream_table
from loanlens.streaming import audit
from tests.exact_logistic import ExactLogistic
from tests.support import collect_sorted


@pytest.fixture(scope="module")
def loans(spark, odd_dir):
    return read_table(spark, odd_dir, "loan_book", "loan_id", *FIELDS, "target")


@pytest.fixture(scope="module")
def trained(loans, tmp_path_factory):
    output_dir = str(tmp_path_factory.mktemp("audited"))
    return train_model(
        LOGISTIC, loans, "loan_id", output_dir, TrainingSettings(tolerance=1e-9)
    )


def test_audit_trail_matches_reference_model(spark, odd_dir, loans, trained):
    applications_df = read_deduplicated(spark, odd_dir, "applications")
    auditor = Auditor.of(TrainedModel.load(spark, trained.store))
    audit_trail = auditor.trail(applications_df, ["application_id"]).toPandas()
    actual = audit_trail.pivot(index="application_id", columns="feature")
    applications_pdf = (
        applications_df.toPandas().set_index("application_id").sort_index()
    )
    loans_pdf = loans.orderBy("loan_id").toPandas()
    reference = ExactLogistic(loans_pdf, NUMERIC_COLUMNS, CATEGORICAL_COLUMNS)

    assert len(audit_trail) == len(applications_pdf) * len(FIELDS)
    for name in NUMERIC_COLUMNS:
        assert (
            actual["origin", name]
            == np.where(applications_pdf[name].isna(), "filled", "given")
        ).all()
    for name in CATEGORICAL_COLUMNS:
        is_seen = applications_pdf[name].map(repr).isin(loans_pdf[name].map(repr))
        assert (actual["origin", name] == np.where(is_seen, "given", "unseen")).all()
    assert set(audit_trail["origin"]) == {"given", "filled", "unseen"}

    imputed = reference.filled(applications_pdf).reindex(columns=sorted(FIELDS))
    np.testing.assert_allclose(actual["used_value"], imputed)
    expected = reference.attributions(applications_pdf).reindex(
        columns=sorted(FIELDS), fill_value=0
    )
    np.testing.assert_allclose(actual["attribution"], expected, rtol=1e-3, atol=1e-3)
    np.testing.assert_allclose(
        audit_trail["base_value"], reference.log_odds(loans_pdf).mean(), atol=1e-3
    )

    log_odds = actual["attribution"].sum(axis=1) + auditor.base_value
    np.testing.assert_allclose(actual["log_odds", "age"], log_odds, atol=1e-7)
    predictions = (
        trained.model.score(applications_df).orderBy("application_id").toPandas()
    )
    np.testing.assert_allclose(
        (1 + np.tanh(log_odds / 2)) / 2, predictions["probability"], atol=1e-7
    )


def test_all_null_training_feature_is_listed_with_null_value(spark, tmp_path):
    schema = "id int, target int, known double, never double"
    train_df = spark.createDataFrame([(1, 0, 1.0, None), (2, 1, 3.0, None)], schema)
    model = TrainedModel.load(
        spark, train_model(LOGISTIC, train_df, "id", str(tmp_path)).store
    )
    applications_df = spark.createDataFrame(
        [(7, None, None, 5.0), (8, None, 2.0, None)], schema
    )
    assert [
        row[:5]
        for row in collect_sorted(Auditor.of(model).trail(applications_df, ["id"]))
    ] == [
        (7, "known", "filled", 2.0, 0.0),
        (7, "never", "given", None, 0.0),
        (8, "known", "given", 2.0, 0.0),
        (8, "never", "filled", None, 0.0),
    ]


def test_rejects_missing_or_boosted_model(spark, odd_dir, trained, tmp_path):
    request_stream = stream_table(spark, odd_dir, "scoring_requests")
    with pytest.raises(FileNotFoundError, match="No trained model"):
        audit.audit_requests(str(tmp_path), request_stream, str(tmp_path))
    with pytest.raises(ValueError, match="needs a LogisticRegression"):
        Auditor.of(replace(trained.model, name=BOOSTED))
