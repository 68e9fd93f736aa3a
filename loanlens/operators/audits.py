"""Data quality audits of what CSV export and JSON request ingestion keeps, changes and drops."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_position,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    get,
    lit,
    posexplode,
    sha2,
    struct,
    to_json,
    unhex,
    when,
)

from loanlens.functions.lending import default_flag
from loanlens.functions.numbers import parse_number
from loanlens.operators.reshape import unpivot_columns
from loanlens.runtime import checkpoint_and_aggregate
from loanlens.settings import ExtractSettings
from loanlens.sources import extract, requests


def infer_column_schema(lines: DataFrame) -> DataFrame:
    """Return the raw and normalized name, null count and inferred type of each column per file.

    Integer columns with nulls are reported as `float`, as a dataframe library would load them.
    """
    column_no = (col("index") + 1).alias("column_no")
    columns_df = (
        extract.header_names(lines)
        .select("*", posexplode("names").alias("index", "column_name"))
        .select(
            "file_name",
            column_no,
            get("raw_names", "index").alias("raw_name"),
            "column_name",
            (array_position("names", col("column_name")) < column_no).alias(
                "is_shadowed"
            ),
        )
    )
    value = col("value")
    counts_df = (
        extract.parse_lines(lines)
        .filter(col("status").isin(extract.RECORD, extract.UNLABELLED))
        .select("file_name", posexplode("fields").alias("index", "value"))
        .groupBy("file_name", column_no)
        .agg(
            count(value).alias("n_present"),
            count_if(value.isNull()).alias("n_null"),
            count(parse_number(value)).alias("n_numbers"),
            count_if(value.rlike("[.eE]")).alias("n_fractional"),
        )
    )
    inferred_type = (
        when(expr("n_numbers < n_present OR n_present + n_null = 0"), "text")
        .when(expr("n_null = 0 AND n_fractional = 0"), "integer")
        .otherwise("float")
    )
    profile_df = columns_df.join(counts_df, ["file_name", "column_no"], "left").fillna(
        0
    )
    return profile_df.withColumn("inferred_type", inferred_type).drop(
        "n_numbers", "n_fractional"
    )


def load_audit(
    lines: DataFrame, settings: ExtractSettings = ExtractSettings()
) -> DataFrame:
    """Count the blank, malformed, unlabelled, duplicate and retained lines in each file."""
    parsed_df = extract.parse_lines(lines, settings)
    headers_df = lines.filter(col("line_no") == 1).select("file_name")
    label_flags_df = extract.header_names(lines).select(
        "file_name", array_contains("names", settings.class_column).alias("is_labelled")
    )
    # Parse once for both the status and duplicate counts. Records are keyed by a content hash, and
    # all other lines by their file name.
    status = col("status")
    key = when(status == extract.RECORD, to_json("record")).otherwise(col("file_name"))
    by_digest = parsed_df.groupBy(
        "file_name", "status", unhex(sha2(key, 256)).alias("digest")
    )
    stats_df = by_digest.agg(
        count("*").alias("n"), F.min("line_id").alias("first")
    ).selectExpr(
        "file_name",
        "status",
        "n",
        "row_number() OVER (PARTITION BY status, digest ORDER BY first) = 1 AS is_first",
    )
    for file_info_df in (headers_df, label_flags_df):
        stats_df = stats_df.unionByName(file_info_df, allowMissingColumns=True)

    def count_lines(condition: Column) -> Column:
        return F.sum(when(condition, col("n")).otherwise(0))

    n_kept = count_if((status == extract.RECORD) & col("is_first"))
    return stats_df.groupBy("file_name").agg(
        (count_if("is_labelled") > 0).alias("is_labelled"),
        count_lines(status.isNotNull()).alias("n_lines"),
        count_lines(status == extract.BLANK).alias("n_blank"),
        count_lines(status == extract.MALFORMED).alias("n_malformed"),
        count_lines(status == extract.UNLABELLED).alias("n_unlabelled"),
        (count_lines(status == extract.RECORD) - n_kept).alias("n_repeated"),
        n_kept.alias("n_kept"),
    )


def coercion_audit(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Summarize numeric parsing per string column, including the most common unparseable value."""
    zero_counts_df = df.sparkSession.range(1).select(
        explode(lit(list(columns))).alias("column_name"), lit(0).alias("n")
    )
    counts_df = (
        unpivot_columns(df, columns, name="column_name", kind="string")
        .groupBy("column_name", "value")
        .agg(count("*").alias("n"))
        .unionByName(zero_counts_df, allowMissingColumns=True)
        .withColumn("number", parse_number(col("value")))
    )
    is_null = col("value").isNull()
    is_parsed = col("number").isNotNull()
    is_unparsed = ~is_null & ~is_parsed
    frequency_sort_key = when(is_unparsed, struct(-col("n"), "value"))
    return counts_df.groupBy("column_name").agg(
        F.sum(col("n") * is_null.cast("int")).alias("n_null"),
        F.sum(col("n") * is_parsed.cast("int")).alias("n_parsed"),
        F.sum(col("n") * is_unparsed.cast("int")).alias("n_unparsed"),
        F.min("number").alias("min_value"),
        F.max("number").alias("max_value"),
        F.min(frequency_sort_key)["value"].alias("top_unparsed"),
    )


def label_audit(
    records: DataFrame, settings: ExtractSettings = ExtractSettings()
) -> DataFrame:
    """Report the label assigned to each class value, to reveal misspelt default classes."""
    class_text = coalesce(col(settings.class_column), lit("")).alias("class_text")
    counts_df = records.groupBy(class_text).agg(
        count("*").alias("n_records"), count_distinct("file_name").alias("n_files")
    )
    counts_df, totals = checkpoint_and_aggregate(
        counts_df, n_records=F.sum("n_records")
    )
    return counts_df.select(
        "class_text",
        default_flag(col("class_text"), settings.default_class).alias("target"),
        "n_records",
        "n_files",
        (col("n_records") / lit(totals["n_records"])).alias("share"),
    )


def request_acceptance(entries: DataFrame, group_columns: Sequence[str]) -> DataFrame:
    """Count requests by outcome, where one invalid entry rejects the whole batch.

    `entries` comes from `parse_entries`. `entries_lost` counts the valid applications in rejected
    batches.
    """
    kind = (
        when(requests.is_batch(), requests.BATCH)
        .otherwise(requests.SINGLE)
        .alias("kind")
    )
    request_stats_df = entries.groupBy(
        *group_columns, kind, "request_id", "n_entries"
    ).agg(count_if(requests.is_invalid()).alias("n_invalid"))
    n_entries = col("n_entries")
    n_invalid = col("n_invalid")
    is_rejected = n_invalid > 0
    is_accepted = n_entries.isNotNull() & ~is_rejected
    return request_stats_df.groupBy(*group_columns, "kind").agg(
        count("*").alias("n_requests"),
        count_if(n_entries.isNull()).alias("n_malformed"),
        count_if(is_rejected).alias("n_rejected"),
        count_if(is_accepted).alias("n_accepted"),
        F.sum(when(is_accepted, n_entries).otherwise(0)).alias("entries_accepted"),
        F.sum(n_invalid).alias("entries_invalid"),
        F.sum(when(is_rejected, n_entries - n_invalid).otherwise(0)).alias(
            "entries_lost"
        ),
    )
