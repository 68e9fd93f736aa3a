"""I/O helpers for result tables and small state files on any Spark-supported file system."""

import json
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from loanlens.runtime import run_concurrently


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether the path is a directory."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.isDirectory(hadoop_path)


def is_parquet(path: str) -> bool:
    """Return whether a file or directory path has a `.parquet` extension."""
    return path.rstrip("/").endswith(".parquet")


def require_path(spark: SparkSession, path: str, description: str) -> str:
    """Return the path if it exists, or raise FileNotFoundError naming the missing input."""
    if not exists(spark, path):
        raise FileNotFoundError(f"No {description} at {path}")
    return path


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return a directory's sorted entry names, or an empty list if it does not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(entry.getPath().getName() for entry in fs.listStatus(hadoop_path))


def fingerprint_input(spark: SparkSession, path: str) -> list:
    """Return the file count and a hash of paths, sizes and modification times to detect changes."""
    files_df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    summary_df = files_df.selectExpr(
        "count(*)", "bit_xor(xxhash64(path, length, modificationTime))"
    )
    return list(summary_df.first())


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file via a temp file and rename, so readers never see a partial write."""
    hadoop = spark._jvm.org.apache.hadoop.fs
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    temp_path = hadoop_path.suffix(".draft")
    stream = fs.create(temp_path, True)
    try:
        stream.write(content)
    finally:
        stream.close()
    if not fs.rename(temp_path, hadoop_path):
        options = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
        options[0] = hadoop.Options.Rename.OVERWRITE
        context = hadoop.FileContext.getFileContext(fs.getUri(), fs.getConf())
        context.rename(temp_path, hadoop_path, options)


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read a small file written by `write_bytes`."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def write_json(spark: SparkSession, path: str, value: Any) -> None:
    """Write a value, such as fitted state or progress metadata, as JSON."""
    write_bytes(spark, path, json.dumps(value, indent=1).encode("utf-8"))


def read_json(spark: SparkSession, path: str) -> Any:
    """Read a JSON file written by `write_json`."""
    return json.loads(read_bytes(spark, path))


def claim_table(spark: SparkSession, folder: str, name: str) -> str:
    """Mark a result table as owned by loanlens and return its path.

    Raises FileExistsError if the path has files but no ownership marker. The marker is created
    before the first write, so a rerun can overwrite even a partially written table.
    """
    path = f"{folder}/{name}"
    fs, marker_path = _get_filesystem_and_path(spark, f"{folder}/_{name}.table")
    if not fs.exists(marker_path):
        if list_names(spark, path):
            raise FileExistsError(
                f"{path} was not written by loanlens, so it is not replaced"
            )
        fs.create(marker_path, True).close()
    return path


def write_table(df: DataFrame, folder: str, name: str) -> DataFrame:
    """Write or overwrite a named table in an output directory, then read it back."""
    path = claim_table(df.sparkSession, folder, name)
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_tables(folder: str, **tables: DataFrame) -> dict[str, DataFrame]:
    """Write independent tables concurrently and return the stored DataFrames by name."""
    spark = next(iter(tables.values())).sparkSession
    write_tasks = [
        partial(write_table, df, folder, name) for name, df in tables.items()
    ]
    return dict(zip(tables, run_concurrently(spark, write_tasks)))


def _get_filesystem_and_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
