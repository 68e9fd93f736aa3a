"""Streaming jobs that maintain the weekly drift and data quality tables.

The aggregates have only a few rows per week, so each micro-batch publishes a full snapshot. This
lets late-arriving rows update past weeks and removes issues that no longer apply.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    lit,
    sha2,
    struct,
    to_json,
    unhex,
)
from pyspark.sql.streaming import StreamingQuery

from loanlens.functions.calendar import utc_week
from loanlens.operators import drift, quality
from loanlens.operators.reshape import unpivot_columns
from loanlens.schema import FIELDS, NUMERIC_COLUMNS
from loanlens.sources.versions import publish, read_current
from loanlens.streaming.runner import deduplicate_stream, start, stateful

WEEK_COLUMN = "week_start"

DRIFT_SCHEMA = (
    "week_start date, feature string, n_current bigint, psi double, status string"
)
ISSUE_SCHEMA = (
    "week_start date, issue_type string, column_name string, severity string, "
    "n_affected bigint, n_rows bigint"
)


def track_weekly_drift(
    training_df: DataFrame,
    applications_df: DataFrame,
    output_dir: str,
    columns: Sequence[str] = NUMERIC_COLUMNS,
    interval: str | None = None,
) -> list[StreamingQuery]:
    """Maintain the versioned `drift` table, comparing each submission week to the training data.

    The first run computes and saves the baseline; later runs reuse it.
    """
    spark = applications_df.sparkSession
    if read_current(spark, f"{output_dir}/baseline") is None:
        publish(
            drift.feature_baseline(training_df, columns), f"{output_dir}/baseline", 0
        )
    # Small enough to broadcast: one row per monitored column.
    baseline_df = broadcast(read_current(spark, f"{output_dir}/baseline"))

    dated_df = applications_df.select(
        "application_id", utc_week("submitted_at").alias(WEEK_COLUMN), *columns
    )
    deduped_df = deduplicate_stream(
        dated_df.filter(col(WEEK_COLUMN).isNotNull()), "application_id"
    )
    counts_df = drift.count_bins(
        unpivot_columns(deduped_df, columns, [WEEK_COLUMN]),
        baseline_df,
        ["feature"],
        [WEEK_COLUMN],
    )

    @stateful
    def publish_drift(batch_df: DataFrame, batch_id: int) -> None:
        drift_df = drift.with_verdict(drift.compare(batch_df, baseline_df, ["feature"]))
        report_df = drift_df.select(
            WEEK_COLUMN, "feature", "n_current", "psi", "status"
        )
        publish(report_df, f"{output_dir}/drift", batch_id)

    return [
        start(
            counts_df,
            publish_drift,
            f"{output_dir}/checkpoints/drift",
            interval,
            mode="complete",
        )
    ]


def track_weekly_quality(
    applications_df: DataFrame,
    output_dir: str,
    columns: Sequence[str] = FIELDS,
    interval: str | None = None,
) -> list[StreamingQuery]:
    """Maintain the versioned `issues` table of raw data quality issues by week received.

    A week's duplicate count is its total rows minus its distinct rows. The deduplication state
    stores only a hash of each distinct row.
    """
    dated_df = applications_df.select(
        utc_week("received_at").alias(WEEK_COLUMN), *columns
    )
    hashes_df = deduplicate_stream(
        dated_df.select(WEEK_COLUMN, _row_hash(dated_df).alias("_form")), "_form"
    )
    events_df = dated_df.withColumn("_rows", lit(1)).unionByName(
        hashes_df.withColumn("_rows", lit(0)), allowMissingColumns=True
    )
    metrics_df = events_df.groupBy(WEEK_COLUMN).agg(
        count("_form").alias("n_distinct"),
        *quality.field_tallies(dated_df, columns, "_rows"),
    )

    @stateful
    def publish_issues(batch_df: DataFrame, batch_id: int) -> None:
        issues_df = quality.list_issues(
            quality.verdicts(batch_df, columns, [WEEK_COLUMN]), [WEEK_COLUMN, "n_rows"]
        )
        report_df = issues_df.select(
            WEEK_COLUMN, "issue_type", "column_name", "severity", "n_affected", "n_rows"
        )
        publish(report_df, f"{output_dir}/issues", batch_id)

    return [
        start(
            metrics_df,
            publish_issues,
            f"{output_dir}/checkpoints/issues",
            interval,
            mode="complete",
        )
    ]


def _row_hash(df: DataFrame) -> Column:
    """Return a SHA-256 hash of each row. Adding zero normalizes -0.0 to 0.0 so they hash alike."""
    normalized_columns = [
        (col(name) + 0.0).alias(name) if dtype == "double" else name
        for name, dtype in df.dtypes
    ]
    return unhex(sha2(to_json(struct(*normalized_columns)), 256))
