"""Data profiling queries for the loan book and the production feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, lit

from loanlens.functions.calendar import utc_day, utc_week
from loanlens.operators import cleaning, comoments, profiling
from loanlens.runtime import scratch_folder
from loanlens.schema import (
    CATEGORICAL_COLUMNS,
    LABEL,
    LOAN_NUMERIC_COLUMNS,
    NUMERIC_COLUMNS,
)
from loanlens.sources.storage import write_table
from loanlens.sources.tables import read_deduplicated, read_table


def dedup_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate loans on all columns except the ID, and count the occurrences of each."""
    return cleaning.deduplicate_rows(
        read_table(spark, data_dir, "loan_book"), "loan_id"
    )


def missing_value_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls per loan book column, and test whether missingness is associated with default."""
    loans = read_table(spark, data_dir, "loan_book")
    return cleaning.missing_value_audit(
        loans, LOAN_NUMERIC_COLUMNS + CATEGORICAL_COLUMNS
    )


def unlabelled_missing_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls per column of the production feed, which has no label for an association test."""
    applications = read_deduplicated(spark, data_dir, "applications")
    return cleaning.missing_value_audit(applications, applications.columns)


def dataset_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the loan book's size, default rate, null values and duplicate rows."""
    return profiling.overview(read_table(spark, data_dir, "loan_book").drop("loan_id"))


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count, share and class weight of repaid and defaulted loans."""
    return profiling.class_balance(read_table(spark, data_dir, "loan_book"))


def class_balance_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each loan a sample weight that balances the two classes in training."""
    return profiling.with_class_weights(
        read_table(spark, data_dir, "loan_book", "loan_id", LABEL)
    )


def numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics, with exact quartiles, for each numeric loan book column."""
    loans = read_table(spark, data_dir, "loan_book", *LOAN_NUMERIC_COLUMNS, LABEL)
    return profiling.numeric_summary(loans, loans.columns)


def category_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct values per categorical column in the training and production data."""
    train_counts, production_counts = (
        profiling.cardinality(
            read_table(spark, data_dir, name, *CATEGORICAL_COLUMNS), CATEGORICAL_COLUMNS
        ).select(lit(name).alias("table_name"), "*")
        for name in ("loan_book", "applications")
    )
    return train_counts.union(production_counts)


def class_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute density histograms of each numeric column for repaid and defaulted loans."""
    return profiling.class_histograms(
        read_table(spark, data_dir, "loan_book"), LOAN_NUMERIC_COLUMNS
    )


def correlation_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations of the loan book's numeric columns, including the label."""
    loans = read_table(spark, data_dir, "loan_book", *LOAN_NUMERIC_COLUMNS, LABEL)
    return profiling.correlation_pairs(loans, loans.columns)


def rolled_up_correlations(
    spark: SparkSession, data_dir: str, output: str = ""
) -> DataFrame:
    """Save the feed's daily co-moments, and roll them up into weekly and quarterly correlations."""
    applications = read_deduplicated(
        spark, data_dir, "applications", "received_at", *NUMERIC_COLUMNS
    )
    daily_df = applications.withColumn("day", utc_day("received_at"))
    output = output or scratch_folder(spark, "comoments")
    daily_comoments = write_table(
        comoments.summarize(daily_df, NUMERIC_COLUMNS, ["day"]),
        output,
        "daily_comoments",
    )
    exploded_df = daily_comoments.withColumn("span", explode(lit(["week", "quarter"])))
    period_comoments = comoments.merge(
        exploded_df.selectExpr("*", "trunc(day, span) AS since"), ["span", "since"]
    )
    return comoments.correlations(period_comoments, ["span", "since"])


def segment_default_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten values with the highest default rate for each categorical column."""
    return profiling.segment_default_rates(
        read_table(spark, data_dir, "loan_book"), CATEGORICAL_COLUMNS
    )


def age_group_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count loans and defaults per age group."""
    return profiling.age_group_counts(read_table(spark, data_dir, "loan_book"))


def branch_quartiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quartiles per branch and numeric column, in one pass over the feed."""
    applications = read_deduplicated(
        spark, data_dir, "applications", "branch_id", *NUMERIC_COLUMNS
    )
    branch_applications = applications.filter(col("branch_id").isNotNull())
    return profiling.approximate_quartiles(
        branch_applications, NUMERIC_COLUMNS, ["branch_id"]
    )


def weekly_cardinality_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct applicants and categorical values, per week received and cumulatively."""
    columns = ("applicant_id", *CATEGORICAL_COLUMNS)
    applications = read_deduplicated(
        spark, data_dir, "applications", "received_at", *columns
    )
    weekly_df = applications.withColumn("week_start", utc_week("received_at"))
    estimates = profiling.approximate_cardinality(weekly_df, columns, "week_start")
    return estimates.withColumnRenamed("distinct_in_period", "distinct_in_week")
