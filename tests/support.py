"""Helpers for building small tables and comparing results."""

import math
import os
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from pathlib import Path
from typing import Any, NamedTuple

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from loanlens.schema import TABLE_SCHEMAS
from loanlens.settings import Settings, TrainingSettings

# A small model keeps training fast. The assertions hold for any number of trees and folds.
SMALL_SETTINGS = Settings(training=TrainingSettings(trees=20, folds=3))

# Disable AQE coalescing so that small shuffles span multiple partitions, as large ones do.
NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", "UTC"),
}


@contextmanager
def configured(spark: SparkSession, conf: Mapping[str, str]) -> Iterator[None]:
    """Temporarily set Spark session config values, unsetting them on exit."""
    try:
        for key, value in conf.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key in conf:
            spark.conf.unset(key)


class RecordedAction(NamedTuple):
    """A Spark action's name, optimized plan and codegen `hugeMethodLimit` at call time."""

    name: str
    plan: str
    method_limit: str | None


@contextmanager
def recorded_actions(spark: SparkSession) -> Iterator[list[RecordedAction]]:
    """Record every DataFrame collect, checkpoint and Parquet write."""
    actions, dataframe_cls = [], type(spark.range(0))

    def wrap_action(name: str, method: Any) -> Any:
        def wrapper(self: Any, *args: Any, **kwargs: Any) -> Any:
            df = self if isinstance(self, DataFrame) else self._df
            limit = df.sparkSession.conf.get("spark.sql.codegen.hugeMethodLimit", None)
            actions.append(
                RecordedAction(
                    name, df._jdf.queryExecution().optimizedPlan().toString(), limit
                )
            )
            return method(self, *args, **kwargs)

        return wrapper

    with pytest.MonkeyPatch.context() as patch:
        for cls, name in (
            (dataframe_cls, "collect"),
            (dataframe_cls, "checkpoint"),
            (DataFrameWriter, "parquet"),
        ):
            patch.setattr(cls, name, wrap_action(name, getattr(cls, name)))
        yield actions


def sample_dir(scale_factor: str) -> str:
    """Return the sample data directory for a scale factor, such as `sf0.01`."""
    return f"{os.environ['TEST_DATA_DIR']}/{scale_factor}"


def sample_table(scale_factor: str, name: str) -> pa.Table:
    return pq.read_table(f"{sample_dir(scale_factor)}/{name}.parquet")


def arrow_table(name: str, rows: Iterable[Mapping[str, Any]]) -> pa.Table:
    """Build an Arrow table with the named table's schema. Columns missing from a row are null."""
    schema = pa.schema(
        {column: ARROW_TYPES[dtype] for column, dtype in TABLE_SCHEMAS[name].items()}
    )
    return pa.Table.from_pylist(list(rows), schema)


def append_table_file(
    data_dir: Path, name: str, rows: pa.Table | Iterable[Mapping[str, Any]]
) -> str:
    """Append a Parquet part file to a table in `data_dir` and return the data directory."""
    table_dir = data_dir / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    table = rows if isinstance(rows, pa.Table) else arrow_table(name, rows)
    pq.write_table(
        table, table_dir / f"part-{len(list(table_dir.iterdir())):03d}.parquet"
    )
    return str(data_dir)


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run a SQL statement in DuckDB against the tables in `data_dir`."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.read_parquet(str(files)).create_view(name)
        return pa.table(connection.sql(statement))


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows match, ignoring row order and float rounding."""
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert _normalized_schema(actual) == _normalized_schema(
        expected
    ), f"{_normalized_schema(actual)} != {_normalized_schema(expected)}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for got, wanted in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert got == wanted or all(map(_is_close, got, wanted)), f"{got} != {wanted}"


def collect_sorted(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame as sorted tuples, with nulls first."""
    return sorted(
        map(tuple, df.collect()), key=lambda row: [(v is not None, v) for v in row]
    )


def roc_auc(labels: Iterable[int], scores: Iterable[float]) -> float:
    """Compute ROC AUC with the Mann-Whitney rank-sum formula, using average ranks for ties."""
    is_default = np.asarray(labels) == 1
    n_defaults = is_default.sum()
    n_repaid = (~is_default).sum()
    rank_sum = pd.Series(np.asarray(scores)).rank()[is_default].sum()
    return (rank_sum - n_defaults * (n_defaults + 1) / 2) / (n_defaults * n_repaid)


def production_auc(scores: pd.DataFrame) -> float:
    """Compute ROC AUC for scored sample applications, using their latest outcomes as labels."""
    outcomes = sample_table("sf0.01", "loan_outcomes").to_pandas()
    latest_outcomes = (
        outcomes.sort_values(["reported_at", "report_id"])
        .groupby("application_id")
        .tail(1)
    )
    labelled_scores = scores.merge(latest_outcomes, on="application_id")
    return roc_auc(labelled_scores["class"] == "bad", labelled_scores["probability"])


def _normalized_schema(table: pa.Table) -> list[tuple[str, str]]:
    def normalize_type(dtype: pa.DataType) -> str:
        if pa.types.is_list(dtype):
            return f"list of {dtype.value_type}"
        return "timestamp" if pa.types.is_timestamp(dtype) else str(dtype)

    return [(column.name, normalize_type(column.type)) for column in table.schema]


def _sorted_rows(table: pa.Table) -> list[tuple]:
    sortable = [
        column for column in table.schema if not pa.types.is_nested(column.type)
    ]
    sort_keys = sorted(sortable, key=lambda column: pa.types.is_floating(column.type))
    sorted_table = table.sort_by([(column.name, "ascending") for column in sort_keys])
    columns = [
        c.cast(pa.int64()) if pa.types.is_timestamp(c.type) else c
        for c in sorted_table.columns
    ]
    return list(zip(*(column.to_pylist() for column in columns)))


def _is_close(got: Any, wanted: Any) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-11)
    return got == wanted
