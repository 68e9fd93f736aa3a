"""Tests for cleaning and feature engineering on schemas that differ from the lender's."""

import json

import numpy as np
import pandas as pd
import pytest

from loanlens.operators import cleaning
from loanlens.operators.features import FeatureModel, skew_screen
from loanlens.plans.features import engineered_loan_book
from loanlens.schema import LOAN_NUMERIC_COLUMNS
from loanlens.settings import ExtractSettings, FeatureSettings
from tests.support import sample_dir, sample_table, collect_sorted


@pytest.fixture
def accounts(spark):
    rows = [
        (10, 800, 21, 16000, 100, 1000),
        (20, 4000, 35, 40000, 900, 3000),
        (30, 6000, 44, 24000, 7000, 4000),
        (40, 50000, 70, 20000, 0, 0),
    ]
    columns = ["duration", "credit_amount", "age", "income", "balance", "credit_limit"]
    return spark.createDataFrame(rows, columns)


def column(df, name):
    return [row[name] for row in df.orderBy("duration").collect()]


def test_deduplicates_before_parsing_numbers(spark):
    rows = [("12", "bad"), ("12", "bad"), ("12.0", "bad"), ("abc", "Bad"), (None, None)]
    raw_df = spark.createDataFrame(rows, ["Loan.Duration", "class"])
    cleaned_df = cleaning.clean_table(
        raw_df, ExtractSettings(numbers=("Loan.Duration", "absent"))
    )
    assert cleaned_df.dtypes == [("loan_duration", "double"), ("target", "int")]
    assert collect_sorted(cleaned_df) == [(None, 0), (None, 0), (12.0, 1), (12.0, 1)]


def test_deduplication_treats_nan_as_null_and_keeps_lowest_id(spark):
    rows = [(3, float("nan"), 1), (2, None, 1), (1, None, 0), (4, 0.0, 1)]
    df = spark.createDataFrame(rows, "id bigint, income double, target int")
    assert collect_sorted(cleaning.clean_table(df, id_column="id")) == [
        rows[2],
        rows[1],
        rows[3],
    ]


def test_preserves_existing_target_column(spark):
    raw_df = spark.createDataFrame([("bad", 0)], "class string, target int")
    assert collect_sorted(cleaning.clean_table(raw_df)) == [("bad", 0)]


def test_missing_label_column_raises(accounts):
    with pytest.raises(ValueError, match="no label"):
        cleaning.clean_table(accounts)


def test_column_name_collision_raises(spark):
    df = spark.createDataFrame([(1, 2)], ["CreditAmount", "credit amount"])
    with pytest.raises(ValueError, match="'credit_amount'"):
        cleaning.snake_case_columns(df)


def test_derives_features_from_income_and_account_columns(accounts):
    features_df = FeatureModel.fit(accounts).transform(accounts)
    assert column(features_df, "dti_ratio") == [0.05, 0.1, 0.25, 1.0]
    assert column(features_df, "utilization_ratio") == [0.1, 0.3, 1.5, None]
    assert column(features_df, "loan_burden") == [0.5, 2.0, 7.5, 100.0]
    assert column(features_df, "age_group") == ["18-25", "26-35", "36-45", "55+"]


def test_restored_model_applies_fitted_median_to_single_row(accounts):
    fitted = FeatureModel.fit(accounts.drop("income"))
    restored = FeatureModel.from_state(json.loads(json.dumps(fitted.state())))
    assert restored == fitted
    assert column(
        restored.transform(accounts.where("duration = 20")), "loan_burden"
    ) == [16.0]


def test_zero_median_falls_back_to_one_or_yields_null(spark):
    loans = spark.createDataFrame([(1, 0), (2, 0), (3, 5)], ["duration", "amount"])
    model = FeatureModel.fit(
        loans, FeatureSettings(derive=("loan_burden", "burden_unfilled"))
    )
    assert column(model.transform(loans), "loan_burden") == [0, 0, 15]
    assert column(model.transform(loans), "burden_unfilled") == [None] * 3


def test_features_without_inputs_are_skipped_and_reported(accounts):
    model = FeatureModel.fit(accounts.select("credit_amount", "age"), with_logs=False)
    assert model.report() == [
        ("age_group", True, "age=age"),
        ("dti_ratio", False, "no column for income"),
        ("utilization_ratio", False, "balance and limit would both be credit_amount"),
        ("loan_burden", False, "no column for duration"),
    ]


def test_configured_inputs_override_defaults_and_accept_string_columns(accounts):
    loans = accounts.selectExpr("*", "IF(age < 40, '8000', 'unknown') AS salary")
    settings = FeatureSettings(
        derive=("dti_ratio",), inputs={"dti_ratio": {"income": "salary"}}
    )
    features_df = FeatureModel.fit(loans, settings, with_logs=False).transform(loans)
    assert column(features_df, "dti_ratio") == [0.1, 0.5, None, None]


@pytest.mark.parametrize(
    ("settings", "message"),
    [
        (FeatureSettings(derive=("luck",)), "Unknown feature"),
        (
            FeatureSettings(inputs={"dti_ratio": {"wage": "income"}}),
            "no input called wage",
        ),
        (FeatureSettings(inputs={"dti_ratio": {"income": "wage"}}), "lacks wage"),
    ],
)
def test_invalid_feature_settings_raise(accounts, settings, message):
    with pytest.raises(ValueError, match=message):
        FeatureModel.fit(accounts, settings)


def test_skewness_is_bias_corrected(spark):
    rows = [(1, 0.1, 1), (2, 0.1, 2), (3, 0.1, None), (4, 0.1, None), (100, 0.1, None)]
    df = spark.createDataFrame(rows, "tail int, constant double, few int")
    assert collect_sorted(skew_screen(df, df.columns)) == [
        ("constant", 5, 0.0, False),
        ("few", 2, None, False),
        ("tail", 5, pytest.approx(pd.Series([1, 2, 3, 4, 100]).skew()), True),
    ]


def test_loan_book_adds_log_feature_for_each_skewed_column(spark):
    loans = sample_table("sf0.01", "loan_book").to_pandas()
    skewed_columns = [
        name for name in LOAN_NUMERIC_COLUMNS if abs(loans[name].skew()) > 2
    ]
    features = engineered_loan_book(spark, sample_dir("sf0.01")).toPandas()
    derived_columns = ["dti_ratio", "utilization_ratio", "loan_burden", "age_group"]
    assert skewed_columns and len(features) == len(loans)
    assert list(features) == [
        *loans,
        *derived_columns,
        *(f"log_{name}" for name in skewed_columns),
    ]
    for name in skewed_columns:
        np.testing.assert_allclose(
            features[f"log_{name}"], np.log1p(features[name].clip(lower=0))
        )
