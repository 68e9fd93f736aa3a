"""Tests for metrics collected on write and the data quality gate that uses them."""

import pyarrow as pa

from loanlens.jobs.publishing import publish_if_valid
from loanlens.sources.versions import read_current
from tests.support import collect_sorted

COLUMNS = ["age", "the income"]


def test_readers_see_latest_valid_version(spark, tmp_path):
    def publish(*ages):
        df = spark.createDataFrame(
            [(age, 1.0) for age in ages], "age int, `the income` double"
        )
        result = publish_if_valid(df, str(tmp_path), COLUMNS, count_repeats=False)
        current_df = read_current(spark, f"{tmp_path}/table")
        return (
            result.version,
            result.is_published,
            current_df and collect_sorted(current_df.select("age")),
        )

    assert publish(-1) == (0, False, None)
    assert publish(30, 30) == (1, True, [(30,), (30,)])
    assert publish(40, None) == (2, False, [(30,), (30,)])
    assert spark.read.parquet(f"{tmp_path}/table/v00000002").count() == 2


def test_empty_table_passes_validation(spark, tmp_path):
    loans = spark.range(9).selectExpr("id AS age", "1D AS `the income`", "0 AS target")
    for empty_df in (loans.limit(0), loans.filter("age > 99").distinct()):
        result = publish_if_valid(empty_df, str(tmp_path), COLUMNS)
        assert result.is_published and result.missing_values.isEmpty()
