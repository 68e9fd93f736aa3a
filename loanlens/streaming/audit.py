"""Streaming job that writes an audit trail explaining each score from a saved model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from loanlens.jobs.scoring import ENTRY_KEY, screen_requests
from loanlens.models.audit import AUDIT_TRAIL_SCHEMA, Auditor
from loanlens.models.trained import TrainedModel
from loanlens.streaming.runner import (
    append_batch,
    deduplicate_stream,
    read_appended,
    start,
    stateful,
)


def audit_requests(
    model_dir: str, requests_df: DataFrame, output_dir: str, interval: str | None = None
) -> list[StreamingQuery]:
    """Log each accepted request to `trail` exactly once, and write rejected ones to `quarantine`.

    Loads the latest model in `model_dir` once, and raises if there is none. Each micro-batch reads
    only the imputation donors near its applications with missing values. Restarting with the same
    `output_dir` resumes from the checkpoint.
    """
    auditor = Auditor.of(TrainedModel.load(requests_df.sparkSession, model_dir))

    @stateful
    def audit_batch(batch_df: DataFrame, batch_id: int) -> None:
        accepted_df, rejected_df = screen_requests(batch_df)
        append_batch(rejected_df, output_dir, "quarantine", batch_id)
        append_batch(
            auditor.trail(accepted_df, ENTRY_KEY), output_dir, "trail", batch_id
        )

    deduped_df = deduplicate_stream(requests_df, "request_id")
    return [start(deduped_df, audit_batch, f"{output_dir}/checkpoints/trail", interval)]


def read_audit_trail(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the trail written by `audit_requests`, with one row per request entry and `feature`."""
    schema = f"request_id bigint, entry_no int, {AUDIT_TRAIL_SCHEMA}"
    return read_appended(spark, f"{output_dir}/trail", schema)
