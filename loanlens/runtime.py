"""Spark session setup, shared scratch storage and execution helpers used by the operators."""

import pickle
import sys
import tempfile
import threading
import uuid
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import wraps
from typing import ParamSpec, TypeVar

import pyarrow as pa
from pyspark import Broadcast, cloudpickle, inheritable_thread_target
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, octet_length, struct, to_json
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

P = ParamSpec("P")
T = TypeVar("T")

BROADCAST_BYTES = 64 << 20
MAX_CONCURRENT_ACTIONS = 12
# The JVM does not JIT-compile methods larger than this.
MAX_COMPILED_METHOD_BYTES = 8000

HUGE_METHOD_LIMIT_KEY = "spark.sql.codegen.hugeMethodLimit"
SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}
_SESSION_CONF_LOCK = threading.RLock()
_JOB_COUNT_LOCK = threading.Lock()
_limited_jobs: Counter[SparkSession] = Counter()


def get_session(
    app_name: str = "loanlens", conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with defaults tuned for these jobs. Any other session works too."""
    settings = SESSION_DEFAULTS | dict(conf or {})
    spark = SparkSession.builder.appName(app_name).config(map=settings).getOrCreate()
    sc = spark.sparkContext
    if (
        sc.master.startswith("local")
        and spark.conf.get(SHUFFLE_PARTITIONS_KEY, None) is None
    ):
        spark.conf.set(SHUFFLE_PARTITIONS_KEY, sc.defaultParallelism)
    return spark


@contextmanager
def session_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily override a session config value, and restore it on exit.

    A lock is held throughout, so no thread restores a value while another relies on the override.
    """
    with _SESSION_CONF_LOCK:
        previous_value = spark.conf.get(name, None)
        spark.conf.set(name, value)
        try:
            yield
        finally:
            if previous_value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, previous_value)


def in_small_methods(job: Callable[P, T]) -> Callable[P, T]:
    """Decorate a job to keep its generated methods small enough for JIT compilation.

    Whole-stage codegen fuses a stage into one method. With a few dozen columns, that method gets
    so large that the JVM only interprets it, which is several times slower. Setting
    `HUGE_METHOD_LIMIT_KEY` disables whole-stage codegen for just those stages.

    The limit applies to the session of the job's first SparkSession or DataFrame argument, until
    the last decorated job in that session finishes. A limit set by the caller is left unchanged.
    """

    @wraps(job)
    def wrapper(*args: P.args, **kwargs: P.kwargs) -> T:
        all_args = (*args, *kwargs.values())
        spark_or_df = next(
            arg for arg in all_args if isinstance(arg, (SparkSession, DataFrame))
        )
        spark = (
            spark_or_df.sparkSession
            if isinstance(spark_or_df, DataFrame)
            else spark_or_df
        )
        with _JOB_COUNT_LOCK:
            if (
                manages_limit := spark in _limited_jobs
                or spark.conf.get(HUGE_METHOD_LIMIT_KEY, None) is None
            ):
                spark.conf.set(HUGE_METHOD_LIMIT_KEY, MAX_COMPILED_METHOD_BYTES)
                _limited_jobs[spark] += 1
        try:
            return job(*args, **kwargs)
        finally:
            if manages_limit:
                with _JOB_COUNT_LOCK:
                    _limited_jobs[spark] -= 1
                    if not _limited_jobs[spark]:
                        del _limited_jobs[spark]
                        spark.conf.unset(HUGE_METHOD_LIMIT_KEY)

    return wrapper


def shared_folder(spark: SparkSession) -> str:
    """Return the directory for checkpoints and scratch tables, accessible to all executors."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="loanlens-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique directory path on shared storage."""
    return f"{shared_folder(spark)}/{purpose}-{uuid.uuid4().hex}"


def checkpoint_table(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to shared storage, so it survives executor loss."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


def checkpoint_and_aggregate(
    df: DataFrame, **aggregations: Column
) -> tuple[DataFrame, Row]:
    """Checkpoint a DataFrame, and return it with global aggregates of the checkpointed rows."""
    checkpointed_df = checkpoint_table(df)
    return (
        checkpointed_df,
        checkpointed_df.agg(
            *(expr.alias(name) for name, expr in aggregations.items())
        ).collect()[0],
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Checkpoint the lookup side of a join, and broadcast it if its measured size is small enough.

    A larger DataFrame gets a sort-merge join hint, leaving AQE to split skewed partitions.
    """
    row_bytes = octet_length(to_json(struct("*")))
    checkpointed_df, stats = checkpoint_and_aggregate(df, n_bytes=F.sum(row_bytes))
    if (stats["n_bytes"] or 0) <= BROADCAST_BYTES:
        return broadcast(checkpointed_df)
    return checkpointed_df.hint("merge")


def collect_at_most(df: DataFrame, max_rows: int, description: str) -> list[Row]:
    """Collect a small DataFrame to the driver, raising ValueError if it exceeds `max_rows`."""
    rows = df.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        raise ValueError(f"There are more than {max_rows:,} {description}")
    return rows


def create_small_table(
    spark: SparkSession, rows: Sequence[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame via Arrow, so reading it needs no Python workers."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema))


def spread(df: DataFrame) -> DataFrame:
    """Repartition up to the default parallelism. Inputs with enough partitions aren't shuffled."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism) if df.rdd.getNumPartitions() < parallelism else df
    )


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently, and return their results in input order."""
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def register_pickle_by_value(*module_names: str) -> None:
    """Register modules to be pickled by value, so executors don't need them installed."""
    for name in module_names:
        cloudpickle.register_pickle_by_value(sys.modules[name])


def broadcast_with_code(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast a small object with cloudpickle, to support classes that are pickled by value."""
    return spark.sparkContext.broadcast(_PickledByValue(value))


class _PickledByValue:
    def __init__(self, value: object) -> None:
        self.pickled = cloudpickle.dumps(value)

    def __reduce__(self) -> tuple:
        return pickle.loads, (self.pickled,)
