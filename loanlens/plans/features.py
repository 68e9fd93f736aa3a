"""Feature engineering queries for loans and applications."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import size

from loanlens.jobs import preparation, training
from loanlens.operators import encoding, features
from loanlens.operators.features import FeatureModel
from loanlens.operators.folds import with_folds
from loanlens.operators.imputation import NeighbourImputer
from loanlens.operators.reshape import unpivot_columns
from loanlens.operators.scaling import StandardScaler
from loanlens.runtime import scratch_folder
from loanlens.schema import (
    CATEGORICAL_COLUMNS,
    LABEL,
    LOAN_NUMERIC_COLUMNS,
    NUMERIC_COLUMNS,
)
from loanlens.settings import FeatureSettings
from loanlens.sources.tables import read_deduplicated, read_table

# Maximum ratio of an approximate donor's distance to that of the true fifth-nearest neighbour.
DONOR_TOLERANCE = 1.4


def lending_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each loan's debt-to-income ratio, credit utilization, loan burden and age group."""
    loans = read_table(spark, data_dir, "loan_book")
    model = FeatureModel.fit(loans, with_logs=False)
    return model.transform(loans).select("loan_id", *model.names)


def payment_burdens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive burden features that don't need income: monthly, and relative to the median loan."""
    loans = read_table(spark, data_dir, "loan_book")
    feature_names = ("monthly_burden", "loan_burden", "burden_unfilled")
    model = FeatureModel.fit(
        loans, FeatureSettings(feature_names, burden_by_median=True), with_logs=False
    )
    burdens = model.transform(loans).select("loan_id", *feature_names)
    return burdens.withColumnRenamed("loan_burden", "burden_filled")


def skew_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the loan book's numeric columns that are skewed enough to need a log transform."""
    loans = read_table(spark, data_dir, "loan_book", *LOAN_NUMERIC_COLUMNS)
    return features.skew_screen(loans, LOAN_NUMERIC_COLUMNS)


def engineered_loan_book(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the loan book with all ratios, age groups and log transforms of skewed columns."""
    loans = read_table(spark, data_dir, "loan_book")
    return FeatureModel.fit(loans.drop("loan_id", LABEL)).transform(loans)


def fitted_application_features(
    spark: SparkSession, data_dir: str, output: str = ""
) -> DataFrame:
    """Fit the feature model on the loan book, save and reload it, and transform applications."""
    output = output or scratch_folder(spark, "features")
    settings = FeatureSettings(
        derive=("dti_ratio", "loan_burden"), burden_by_median=True
    )
    loans = read_table(spark, data_dir, "loan_book", "loan_id", *NUMERIC_COLUMNS)
    preparation.fit_features(loans, "loan_id", output, settings)

    model = preparation.load_features(spark, output)
    features_df = model.transform(
        read_deduplicated(spark, data_dir, "applications", *NUMERIC_COLUMNS)
    )
    long_df = unpivot_columns(features_df, model.names, ["application_id"])
    return long_df.withColumnRenamed("value", "feature_value")


def knn_impute_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute the loan book's missing numeric values using exact KNN (k=5)."""
    loans = read_table(spark, data_dir, "loan_book")
    imputations = NeighbourImputer.fit(loans, "loan_id", LOAN_NUMERIC_COLUMNS).explain(
        loans, "loan_id"
    )
    return imputations.select(
        "loan_id", "feature", "imputed", size("donor_ids").alias("n_donors")
    )


def knn_impute_applications_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing numeric application values from loans using approximate KNN (k=5)."""
    imputer = NeighbourImputer.fit(
        read_table(spark, data_dir, "loan_book"), "loan_id", NUMERIC_COLUMNS
    )
    applications = read_deduplicated(spark, data_dir, "applications", *NUMERIC_COLUMNS)
    return imputer.explain(applications, "application_id", DONOR_TOLERANCE)


def indexed_application_fills(
    spark: SparkSession, data_dir: str, output: str = ""
) -> DataFrame:
    """Save the loans as a spatial index, and use it for exact KNN imputation of applications."""
    output = output or scratch_folder(spark, "donors")
    imputer = NeighbourImputer.fit(
        read_table(spark, data_dir, "loan_book"), "loan_id", NUMERIC_COLUMNS
    )
    indexed_imputer = NeighbourImputer.load(spark, output, imputer.save(output))
    return indexed_imputer.explain(
        read_deduplicated(spark, data_dir, "applications", *NUMERIC_COLUMNS),
        "application_id",
    )


def standardize_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute application z-scores using the loan book's means and standard deviations."""
    scaler = StandardScaler.fit(
        read_table(spark, data_dir, "loan_book"), NUMERIC_COLUMNS
    )
    z_scores = [scaler.z_score(name).alias(f"z_{name}") for name in NUMERIC_COLUMNS]
    return read_deduplicated(spark, data_dir, "applications", *NUMERIC_COLUMNS).select(
        "application_id", *z_scores
    )


def one_hot_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a one-hot index to every categorical value in the loan book."""
    return encoding.vocabulary(
        read_table(spark, data_dir, "loan_book"), CATEGORICAL_COLUMNS
    )


def one_hot_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each application's active one-hot indices. Values unseen in training are ignored."""
    applications = read_table(spark, data_dir, "applications")
    vocabulary = one_hot_vocabulary(spark, data_dir)
    return encoding.active_slots(
        applications, "application_id", CATEGORICAL_COLUMNS, vocabulary
    )


def feature_matrix(spark: SparkSession, data_dir: str, output: str = "") -> DataFrame:
    """Build and save the loan book's feature matrix, and return one row per loan and feature."""
    loans = read_table(spark, data_dir, "loan_book")
    return training.build_feature_matrix(
        loans, "loan_id", output or scratch_folder(spark, "matrix")
    )


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the loans to five shuffled folds, stratified by label."""
    return with_folds(
        read_table(spark, data_dir, "loan_book", "loan_id", LABEL), "loan_id"
    )
