"""Expressions over CSV lines, fields and column names."""

import json
import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    concat,
    from_json,
    length,
    lit,
    lower,
    regexp_extract_all,
    replace,
    split,
    transform,
    when,
)

# Missing-value markers that spreadsheets and dataframe libraries write to CSV.
MISSING_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "NULL",
    "null",
    "None",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# In a column name, a new word starts at each uppercase letter and after each separator.
_WORD_PATTERN = "[A-Z][a-z0-9]*|[a-z0-9]+"

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_CSV_FIELD_PATTERN = '"(?:[^"]++|"")*+"|[^,"]*+'


def snake_case(name: Column) -> Column:
    """Normalize header text: `CreditAmount` and `Credit amount` both become `credit_amount`."""
    return lower(array_join(regexp_extract_all(name, lit(_WORD_PATTERN), 0), "_"))


def snake_case_name(name: str) -> str:
    """Apply the `snake_case` normalization to a DataFrame column name."""
    return "_".join(re.findall(_WORD_PATTERN, name)).lower()


def quoted(name: str) -> str:
    """Backtick-quote a column name so that dots and spaces are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def string_array(values: Iterable[str]) -> Column:
    """Build a constant string array of any length, sent to the JVM as a single literal."""
    return from_json(lit(json.dumps(list(values))), "array<string>")


def split_csv_line(line: Column) -> Column:
    """Split a CSV line into unquoted fields. Return null if it has a stray or unclosed quote.

    Spark's built-in CSV parser silently repairs such lines, which would accept truncated records.
    """
    terminated = concat(line, lit(","))
    fields = regexp_extract_all(terminated, lit(f"({_CSV_FIELD_PATTERN}),"), 1)
    return when(~line.contains('"'), split(line, ",")).when(
        terminated.rlike(rf"\A(?:(?:{_CSV_FIELD_PATTERN}),)++\z"),
        transform(fields, _unquote),
    )


def null_if_missing(field: Column) -> Column:
    """Replace an empty field or a missing-value marker with null."""
    return when(~field.isin(*MISSING_TOKENS), field)


def parse_boolean(field: Column) -> Column:
    """Parse `true` or `false`, ignoring case. Other values, including `yes` and `1`, yield null."""
    return when(field.rlike(r"\A(?i:true|false)\z"), field.cast("boolean"))


def _unquote(field: Column) -> Column:
    inner = field.substr(lit(2), length(field) - 2)
    return when(field.startswith('"'), replace(inner, lit('""'), lit('"'))).otherwise(
        field
    )
