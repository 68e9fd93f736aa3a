"""Queries that monitor the production feed and model scores for drift and data quality issues."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, posexplode, try_divide

from loanlens.functions.calendar import utc_month, utc_week
from loanlens.jobs import monitoring
from loanlens.jobs.publishing import publish_if_valid
from loanlens.operators import drift, encoding, quality
from loanlens.operators.reshape import unpivot_columns
from loanlens.runtime import scratch_folder
from loanlens.schema import (
    CATEGORICAL_COLUMNS,
    FIELDS,
    LOAN_NUMERIC_COLUMNS,
    NUMERIC_COLUMNS,
)
from loanlens.sources.tables import read_deduplicated, read_table

FEATURE_KEYS = ["feature"]


def monitoring_report_job(
    spark: SparkSession, data_dir: str, output: str = ""
) -> DataFrame:
    """Write the feed's drift and data quality report, and return the ranked drift table."""
    loans = read_table(spark, data_dir, "loan_book")
    applications = read_table(spark, data_dir, "applications")
    output = output or scratch_folder(spark, "monitoring")
    return monitoring.monitor(loans, applications, output)["drift"]


def psi_bin_edges(spark: SparkSession, data_dir: str, output: str = "") -> DataFrame:
    """Fit and save the loan book's decile bins as the drift baseline, and return the bin edges."""
    loans = read_table(spark, data_dir, "loan_book")
    output = output or scratch_folder(spark, "monitoring")
    baseline = monitoring.store_baseline(loans, LOAN_NUMERIC_COLUMNS, output)
    return baseline.select("feature", posexplode("edges").alias("edge_no", "edge"))


def psi_bin_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the share of values in each PSI bin between the feed and the loan book."""
    loans = read_table(spark, data_dir, "loan_book", *NUMERIC_COLUMNS)
    applications = read_table(spark, data_dir, "applications", *NUMERIC_COLUMNS)
    return drift.bin_shares(drift.feature_drift(loans, applications), FEATURE_KEYS)


def feature_drift_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's PSI using approximate deciles to avoid sorting the baseline."""
    loans = unpivot_columns(read_table(spark, data_dir, "loan_book"), NUMERIC_COLUMNS)
    applications = unpivot_columns(
        read_table(spark, data_dir, "applications"), NUMERIC_COLUMNS
    )
    baseline = drift.sketch_baseline(loans, FEATURE_KEYS)
    drift_df = drift.measure(applications, baseline, FEATURE_KEYS, rounded=False)
    return drift_df.filter("n_baseline > 0 AND n_current > 0").select(
        "feature",
        "n_baseline",
        "n_current",
        col("quantiles").alias("deciles"),
        "psi",
        drift.verdict(col("psi"))["status"].alias("status"),
    )


def week_over_week_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect sudden drift in the feed by comparing each week with the previous week."""
    applications = read_deduplicated(
        spark, data_dir, "applications", "submitted_at", *NUMERIC_COLUMNS
    )
    timestamped_df = applications.filter(col("submitted_at").isNotNull())
    weekly_df = timestamped_df.withColumn("week_start", utc_week("submitted_at"))
    drift_df = drift.with_verdict(drift.week_over_week(weekly_df, NUMERIC_COLUMNS))
    return drift_df.select(
        "week_start", "feature", "n_baseline", "n_current", "psi", "status"
    )


def branch_drift_open_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each branch's drift from the loan book, including out-of-range values."""
    baseline = drift.feature_baseline(
        read_table(spark, data_dir, "loan_book"), NUMERIC_COLUMNS
    )
    applications = read_deduplicated(
        spark, data_dir, "applications", "branch_id", *NUMERIC_COLUMNS
    )
    long_df = unpivot_columns(
        applications.filter(col("branch_id").isNotNull()),
        NUMERIC_COLUMNS,
        ["branch_id"],
    )
    drift_df = drift.measure(
        long_df, baseline, FEATURE_KEYS, ["branch_id"], open_ended=True
    )
    return drift.with_verdict(
        drift_df.filter("n_baseline > 0 AND n_current > 0")
    ).select(
        "branch_id",
        "feature",
        "n_current",
        try_divide("n_outside", "n_current").alias("out_of_range_share"),
        "psi",
        "status",
    )


def score_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly PSI of each model's scores, using its first month as the baseline."""
    history = read_deduplicated(spark, data_dir, "score_history", "scored_at", "score")
    monthly_scores = history.select(
        "model_name",
        utc_month("scored_at").alias("month_start"),
        col("score").alias("value"),
    )
    drift_df = drift.drift_from_first_period(
        monthly_scores, ["model_name"], "month_start"
    )
    return drift.with_verdict(drift_df).selectExpr(
        "model_name", "month_start", "n_current AS n_scores", "psi", "status"
    )


def quality_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the feed's data quality issues: missing values, duplicates and negative values."""
    return quality.list_issues(
        quality.check(read_table(spark, data_dir, "applications"), FIELDS)
    )


def quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed's overall data quality result, which passes unless an issue is critical."""
    return quality.check(read_table(spark, data_dir, "applications"), FIELDS).drop(
        "issues"
    )


def daily_quality_gate(
    spark: SparkSession, data_dir: str, output: str = ""
) -> DataFrame:
    """Accept or quarantine each daily batch based on data quality, and return the check results."""
    applications = read_table(spark, data_dir, "applications")
    output = output or scratch_folder(spark, "deliveries")
    return monitoring.validate_daily_batches(applications, output).drop("issues")


def publish_feed_job(spark: SparkSession, data_dir: str, output: str = "") -> DataFrame:
    """Write the feed, publish it only if the write's metrics pass validation, and list issues."""
    applications = read_table(spark, data_dir, "applications")
    result = publish_if_valid(
        applications, output or scratch_folder(spark, "feed"), FIELDS
    )
    validation_df = result.verdict.withColumn("is_published", lit(result.is_published))
    return quality.list_issues(validation_df, ["is_published"])


def publish_loan_book_job(
    spark: SparkSession, data_dir: str, output: str = ""
) -> DataFrame:
    """Write the loan book, publish it if valid, and return the write's missing value metrics."""
    loans = read_table(spark, data_dir, "loan_book")
    output = output or scratch_folder(spark, "loan-book")
    return publish_if_valid(
        loans, output, LOAN_NUMERIC_COLUMNS + CATEGORICAL_COLUMNS
    ).missing_values


def unseen_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find categorical values in the feed that were unseen in training, so models ignore them."""
    loans = read_table(spark, data_dir, "loan_book")
    applications = read_deduplicated(
        spark, data_dir, "applications", *CATEGORICAL_COLUMNS
    )
    return encoding.unseen_categories(loans, applications, CATEGORICAL_COLUMNS)
