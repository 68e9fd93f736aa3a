"""Write-audit-publish: audit a table while writing it, and publish it only if it passes."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from loanlens.functions.text import quoted
from loanlens.operators.watching import write_watched
from loanlens.sources.storage import write_tables
from loanlens.sources.versions import VersionStore


@dataclass(frozen=True)
class PublishResult:
    """The table version written, whether it was published, and its audit results."""

    version: int
    is_published: bool
    verdict: DataFrame
    missing_values: DataFrame


def publish_if_valid(
    df: DataFrame, output: str, columns: Sequence[str], count_repeats: bool = True
) -> PublishResult:
    """Write a new version of `table` and publish it unless the audit finds a critical issue.

    The input is read once: nulls and negative values are counted during the write. A failed version
    is retained for inspection, and `read_current` continues to return the last published one.
    Duplicate rows only produce a warning. Counting them requires a shuffle of the written rows;
    set `count_repeats=False` to skip it. Each version's audit results are saved under `audits`.
    """
    spark = df.sparkSession
    store = VersionStore(spark, f"{output}/table")
    version = store.unused()
    write_result = write_watched(df, store.folder(version), columns)
    distinct_df = write_result.rows.select(*map(quoted, columns)).distinct()
    audit_tables = write_tables(
        VersionStore(spark, f"{output}/audits").folder(version),
        verdict=write_result.verdict(distinct_df.count() if count_repeats else None),
        missing_values=write_result.missing_value_audit(),
    )
    if passed := audit_tables["verdict"].first().passed:
        store.complete(version, schema=df.schema.jsonValue())
    return PublishResult(version, passed, **audit_tables)
