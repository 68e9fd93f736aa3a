"""Jobs that monitor production data for drift and data quality issues."""

from collections.abc import Sequence
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from loanlens.functions.calendar import utc_day
from loanlens.operators import drift, quality
from loanlens.runtime import (
    broadcast_if_small,
    collect_at_most,
    run_concurrently,
    checkpoint_table,
)
from loanlens.schema import FIELDS
from loanlens.sources.storage import (
    claim_table,
    list_names,
    require_path,
    write_table,
    write_tables,
)
from loanlens.sources.versions import VersionStore, publish, read_current

DAY_COLUMN = "received_day"
MAX_DAYS = 100_000


def store_baseline(
    training: DataFrame, columns: Sequence[str], output: str
) -> DataFrame:
    """Write each feature's bin edges and counts to `baseline` for later drift checks."""
    return write_table(drift.feature_baseline(training, columns), output, "baseline")


def report_drift(training: DataFrame, current: DataFrame, output: str) -> DataFrame:
    """Rank the numeric features shared by both tables by drift and write the result to `drift`."""
    return write_table(
        drift.ranked_drift(drift.feature_drift(training, current)), output, "drift"
    )


def report_drift_from_baseline(
    baseline_dir: str, current: DataFrame, output: str
) -> DataFrame:
    """Like `report_drift`, but use the output of `store_baseline` instead of the training data."""
    spark = current.sparkSession
    baseline = spark.read.parquet(
        require_path(spark, f"{baseline_dir}/baseline", "drift baseline")
    )
    baseline_features = [row.feature for row in baseline.select("feature").collect()]
    columns = [name for name in baseline_features if name in current.columns]
    drift_df = drift.drift_from_baseline(baseline, current, columns)
    return write_table(drift.ranked_drift(drift_df), output, "drift")


def report_quality(
    current: DataFrame,
    output: str,
    columns: Sequence[str] = FIELDS,
    as_of: datetime | None = None,
) -> dict[str, DataFrame]:
    """Write a table's data quality `issues` and a one-row `summary` with the pass/fail result."""
    result = checkpoint_table(quality.check(current, columns))
    summary = result.select(
        "n_rows",
        lit(len(columns)).alias("n_columns"),
        "n_issues",
        "passed",
        lit(as_of or datetime.now(UTC)).alias("reported_at"),
    )
    return write_tables(output, issues=quality.list_issues(result), summary=summary)


def monitor(
    training: DataFrame,
    current: DataFrame,
    output: str,
    columns: Sequence[str] = FIELDS,
    as_of: datetime | None = None,
) -> dict[str, DataFrame]:
    """Write the full monitoring report: `drift`, `issues` and `summary`."""
    drift_df, quality_tables = run_concurrently(
        current.sparkSession,
        [
            partial(report_drift, training, current, output),
            partial(report_quality, current, output, columns, as_of),
        ],
    )
    return {"drift": drift_df} | quality_tables


def validate_daily_batches(
    applications: DataFrame, output: str, columns: Sequence[str] = FIELDS
) -> DataFrame:
    """Validate each daily batch and write it to `accepted` or `quarantine`, partitioned by day.

    Only partitions for the days in `applications` are overwritten, so pass complete days. The
    versioned `verdicts` table holds each day's latest result and issues. Returns the results of
    this run.
    """
    spark = applications.sparkSession
    dated_df = applications.withColumn(DAY_COLUMN, utc_day("received_at"))
    results = broadcast_if_small(quality.check(dated_df, columns, [DAY_COLUMN]))
    passed = dict(
        collect_at_most(
            results.select(DAY_COLUMN, "passed"), MAX_DAYS, "days in one run"
        )
    )

    def write_partitions(table_name: str, is_valid: bool) -> None:
        path = claim_table(spark, output, table_name)
        df = dated_df.join(
            results.filter(col("passed") == is_valid), DAY_COLUMN, "left_semi"
        )
        # Rebalancing writes one file for a small partition and splits a large one across tasks.
        writer = (
            df.hint("rebalance", DAY_COLUMN)
            .write.mode("overwrite")
            .partitionBy(DAY_COLUMN)
        )
        writer.option("partitionOverwriteMode", "dynamic").parquet(path)
        # Clear stale partitions: a day whose result changed has no new rows to overwrite them.
        excluded_partitions = {
            f"{DAY_COLUMN}={day}" for day in passed if passed[day] != is_valid
        }
        for stale_partition in excluded_partitions.intersection(
            list_names(spark, path)
        ):
            applications.limit(0).write.mode("overwrite").parquet(
                f"{path}/{stale_partition}"
            )

    run_concurrently(
        spark,
        [
            partial(write_partitions, "accepted", True),
            partial(write_partitions, "quarantine", False),
        ],
    )
    _upsert_validation_results(results, f"{output}/verdicts")
    return results


def _upsert_validation_results(results: DataFrame, root: str) -> None:
    spark = results.sparkSession
    if (existing_df := read_current(spark, root)) is not None:
        results = results.unionByName(
            existing_df.join(results, DAY_COLUMN, "left_anti")
        )
    publish(results, root, VersionStore(spark, root).unused())
