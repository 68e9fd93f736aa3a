"""Shared streaming helpers for query lifecycle, deduplication and idempotent writes."""

import threading
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.streaming import StreamingQuery

from loanlens.runtime import register_pickle_by_value, create_small_table
from loanlens.sources.storage import claim_table, exists

register_pickle_by_value(__name__)

BatchHandler = Callable[[DataFrame, int], None]

# State grows with every new ID, so store it on disk. Explicit session settings take precedence.
ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_QUERY_START_LOCK = threading.Lock()


def start(
    stream_df: DataFrame,
    handle: BatchHandler,
    checkpoint_dir: str,
    interval: str | None = None,
    mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls `handle` on every micro-batch, resuming from `checkpoint_dir`.

    With a trigger `interval` such as "1 minute", the query runs indefinitely. Otherwise it stops
    after processing the available data. Batches may be replayed after a failure, so `handle` must
    be idempotent.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = (
        stream_df.writeStream.outputMode(mode).foreachBatch(handle).trigger(**trigger)
    )
    with _use_rocksdb_state(stream_df.sparkSession):
        return writer.option("checkpointLocation", checkpoint_dir).start()


def await_all(queries: Sequence[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    try:
        while not all([query.awaitTermination(1) for query in queries]):
            pass
    finally:
        for query in queries:
            query.stop()


def deduplicate_stream(stream_df: DataFrame, key: str) -> DataFrame:
    """Deduplicate by `key` without a watermark, so arbitrarily late duplicates are dropped.

    Spark's streaming deduplication has no partial aggregation and would send all rows for a key to
    one task. Each Arrow batch is therefore deduplicated before the shuffle. Only the key column is
    transferred from the JVM to Python.
    """

    @arrow_udf("boolean")
    def is_first_in_batch(keys: pa.Array) -> pa.Array:
        return pc.equal(pc.index_in(keys, keys), pa.array(np.arange(len(keys))))

    return stream_df.filter(is_first_in_batch(key)).dropDuplicates([key])


def append_batch(
    df: DataFrame,
    output_dir: str,
    name: str,
    batch_id: int,
    partition_by: Sequence[str] = (),
) -> None:
    """Write a micro-batch to its own `batch_id` partition, which is overwritten on replay."""
    path = claim_table(df.sparkSession, output_dir, name)
    df.write.mode("overwrite").partitionBy(*partition_by).parquet(
        f"{path}/batch_id={batch_id}"
    )


def read_appended(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read the `schema` columns of an `append_batch` table. Empty before the first batch."""
    empty_df = create_small_table(spark, [], schema)
    if not exists(spark, path):
        return empty_df
    return spark.read.schema(schema).parquet(path).select(empty_df.columns)


def stateful(handle: BatchHandler) -> BatchHandler:
    """Wrap `handle` so that each micro-batch is cached and fully materialized first.

    Evaluating a batch updates the state store. Evaluation must therefore not be repeated for each
    action in the handler, or skipped when a replayed batch has already been written.
    """

    def handle_materialized(batch_df: DataFrame, batch_id: int) -> None:
        try:
            batch_df.persist().write.format("noop").mode("append").save()
            handle(batch_df, batch_id)
        finally:
            batch_df.unpersist()

    return handle_materialized


@contextmanager
def _use_rocksdb_state(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply the RocksDB state store defaults. A query copies them when it starts."""
    with _QUERY_START_LOCK:
        unset_keys = [
            key for key in ROCKSDB_STATE_CONF if spark.conf.get(key, None) is None
        ]
        try:
            for key in unset_keys:
                spark.conf.set(key, ROCKSDB_STATE_CONF[key])
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)
