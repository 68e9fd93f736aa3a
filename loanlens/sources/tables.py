"""Read the lender's Parquet tables with their declared schemas, converting NaN to null."""

from pyspark.sql import DataFrame, SparkSession

from loanlens.operators.cleaning import nan_to_null
from loanlens.schema import DEDUP_KEYS, TABLE_SCHEMAS, to_ddl
from loanlens.sources.storage import is_folder, require_path

BATCH_BYTES = 8 << 30


def table_path(data_dir: str, name: str) -> str:
    """Return a table's path under `data_dir`, which may be a Parquet file or a directory."""
    return f"{data_dir}/{name}.parquet"


def read_parquet(spark: SparkSession, path: str, name: str, *columns: str) -> DataFrame:
    """Read `path` with the schema of table `name`, selecting `columns` (all by default)."""
    schema = {
        column: TABLE_SCHEMAS[name][column] for column in columns or TABLE_SCHEMAS[name]
    }
    df = spark.read.schema(to_ddl(schema)).parquet(
        require_path(spark, path, f"{name} table")
    )
    return nan_to_null(df.selectExpr(*schema))


def read_table(
    spark: SparkSession, data_dir: str, name: str, *columns: str
) -> DataFrame:
    """Read a table from `data_dir` without deduplicating it."""
    return read_parquet(spark, table_path(data_dir, name), name, *columns)


def read_deduplicated(
    spark: SparkSession, data_dir: str, name: str, *columns: str
) -> DataFrame:
    """Read a table's deduplication key and the requested columns, dropping duplicate rows.

    Only these columns are shuffled, and partial aggregation reduces duplicates before the shuffle.
    """
    selected_columns = dict.fromkeys(
        DEDUP_KEYS[name] + (columns or tuple(TABLE_SCHEMAS[name]))
    )
    return read_table(spark, data_dir, name, *selected_columns).distinct()


def stream_table(
    spark: SparkSession, data_dir: str, name: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Read a table as a file stream, with a soft limit of `batch_bytes` per micro-batch."""
    path = require_path(spark, table_path(data_dir, name), f"{name} table")
    if not is_folder(spark, path):
        # The file source requires a directory or glob, so match a single file with a glob.
        path = table_path(data_dir, "{" + name + "}")
    reader = spark.readStream.schema(to_ddl(TABLE_SCHEMAS[name])).option(
        "maxBytesPerTrigger", batch_bytes
    )
    return nan_to_null(reader.parquet(path).select(*TABLE_SCHEMAS[name]))
