"""Shared helpers for corpus operators: tokenization, carried columns and checkpointing."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    lit,
    regexp_extract_all,
    sequence,
    size,
    struct,
    when,
)

from loanlens.functions.text import quoted
from loanlens.runtime import checkpoint_table, scratch_folder, session_setting
from loanlens.sources.storage import write_table

WHITESPACE_CHARS = r"\x20\x09-\x0D"
WORD_PATTERN = f"[^{WHITESPACE_CHARS}]+"


def words(text: Column) -> Column:
    """Split text into words on ASCII whitespace. Null text yields an empty array."""
    return regexp_extract_all(coalesce(text, lit("")), lit(WORD_PATTERN), 0)


def word_count(text: Column) -> Column:
    """Count the `words` in a text."""
    return size(words(text)).cast("long")


def pack_carry_columns(
    df: DataFrame, carry: Sequence[str], **inputs: Column
) -> DataFrame:
    """Select an operator's inputs and pack the `carry` columns into the `carried` struct.

    This prevents name collisions between the caller's columns and intermediate columns.
    """
    carried = struct(*(col(quoted(name)) for name in carry)).alias("carried")
    return df.select(carried, *(column.alias(name) for name, column in inputs.items()))


def unpack_carry_columns(df: DataFrame, *outputs: str) -> DataFrame:
    """Select the carried columns, then the `outputs`, which replace any of the same name."""
    reserved = {name.lower() for name in outputs}
    names = [
        name
        for name in df.schema["carried"].dataType.names
        if name.lower() not in reserved
    ]
    return df.select(*(col("carried")[name].alias(name) for name in names), *outputs)


def index_array(length: Column) -> Column:
    """Return the array 0, 1, ..., length - 1, or an empty array if `length` is not positive."""
    return when(length > 0, sequence(lit(0), length - 1)).otherwise(array())


def words_with_whitespace(text: Column) -> Column:
    """Split text into words, preserving whitespace so that concatenating them restores the text."""
    return regexp_extract_all(
        text, lit(f"\\G[{WHITESPACE_CHARS}]*+{WORD_PATTERN}[{WHITESPACE_CHARS}]*"), 0
    )


def word_span(text: Column, start: Column, length: Column) -> Column:
    """Return the substring covering `length` words from the 0-based word index `start`."""
    return array_join(
        F.slice(words_with_whitespace(text), start.cast("int") + 1, length.cast("int")),
        "",
    )


def checkpoint_and_release(df: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame and let Spark clean up its upstream shuffle files immediately."""
    cleanup_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    with session_setting(df.sparkSession, cleanup_key, "true"):
        return checkpoint_table(df.select("*"))


def materialize_to_parquet(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame as Parquet on shared storage, so that readers can prune columns."""
    return write_table(df, scratch_folder(df.sparkSession, "corpus"), "table")
