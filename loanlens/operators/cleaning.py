"""Loan data cleaning: deduplication, numeric casts, label encoding and column renaming."""

from collections import Counter
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count_if, expr, lit, when

from loanlens.functions.lending import default_flag
from loanlens.functions.numbers import parse_number
from loanlens.functions.text import quoted, snake_case_name
from loanlens.operators.reshape import unpivot_columns
from loanlens.schema import LABEL
from loanlens.settings import ExtractSettings

# Missingness is considered informative when the gap in default rates exceeds this threshold.
INFORMATIVE_GAP = 0.05


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null, since Spark sorts NaN above every number."""
    return df.selectExpr(
        *(
            (
                f"nanvl({quoted(name)}, NULL) AS {quoted(name)}"
                if dtype in ("double", "float")
                else quoted(name)
            )
            for name, dtype in df.dtypes
        )
    )


def deduplicate_rows(df: DataFrame, id_column: str) -> DataFrame:
    """Deduplicate on all non-ID columns, keeping the lowest ID and the group size as `n_rows`."""
    value_columns = [quoted(name) for name in df.columns if name != id_column]
    deduplicated_df = df.groupBy(*value_columns).agg(
        F.min(id_column).alias(id_column), F.count("*").alias("n_rows")
    )
    return deduplicated_df.select(id_column, "n_rows", *value_columns)


def parse_double(df: DataFrame, name: str) -> Column:
    """Convert a column to double, parsing strings and casting other types."""
    column = col(quoted(name))
    return (
        parse_number(column)
        if dict(df.dtypes)[name] == "string"
        else column.cast("double")
    )


def cast_numeric_columns(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Cast `columns` to double. Invalid values become null; missing columns are skipped."""
    return df.withColumns(
        {name: parse_double(df, name) for name in columns if name in df.columns}
    )


def encode_label(
    df: DataFrame, settings: ExtractSettings = ExtractSettings(), label: str = LABEL
) -> DataFrame:
    """Replace the class column with a 0/1 label, unless a separate label column already exists."""
    has_label = label in df.columns and label != settings.class_column
    if has_label or settings.class_column not in df.columns:
        return df
    loan_class = col(quoted(settings.class_column)).cast("string")
    other_columns = [
        quoted(name) for name in df.columns if name != settings.class_column
    ]
    return df.select(
        *other_columns, default_flag(loan_class, settings.default_class).alias(label)
    )


def snake_case_columns(df: DataFrame) -> DataFrame:
    """Rename all columns to snake case. Raise `ValueError` if the new names collide."""
    names = [snake_case_name(name) for name in df.columns]
    if duplicates := [name for name, count in Counter(names).items() if count > 1]:
        raise ValueError(
            f"Several columns would be named {', '.join(map(repr, duplicates))}"
        )
    return df.toDF(*names)


def normalize_table(
    df: DataFrame, settings: ExtractSettings = ExtractSettings(), label: str = LABEL
) -> DataFrame:
    """Parse numbers, encode the label and rename columns. `settings` uses the original names."""
    result_df = snake_case_columns(
        encode_label(cast_numeric_columns(df, settings.numbers), settings, label)
    )
    if label not in result_df.columns:
        raise ValueError(
            f"The table has no label: neither {label!r} nor {settings.class_column!r}"
        )
    return result_df


def clean_table(
    df: DataFrame,
    settings: ExtractSettings = ExtractSettings(),
    id_column: str | None = None,
    label: str = LABEL,
) -> DataFrame:
    """Deduplicate, then normalize. Rows that differ only by `12` versus `12.0` are both kept."""
    df = nan_to_null(df)
    deduplicated_df = (
        deduplicate_rows(df, id_column).drop("n_rows") if id_column else df.distinct()
    )
    return normalize_table(deduplicated_df, settings, label)


def missing_value_audit(
    df: DataFrame, columns: Sequence[str], label: str = LABEL
) -> DataFrame:
    """For each column with nulls, count them and compare default rates of null and non-null rows.

    The `pattern` is MNAR (missing not at random) if the rates differ by more than five percentage
    points, and MCAR (missing completely at random) otherwise. Without a label column, the rates
    are omitted and `pattern` reports that there is no target to test.
    """
    labels = [label] if label in df.columns else []
    null_checks = [f"{quoted(name)} IS NULL AS {quoted(name)}" for name in columns]
    flags_df = df.selectExpr(*labels, *null_checks)
    by_column = unpivot_columns(
        flags_df, columns, labels, "column_name", "boolean"
    ).groupBy("column_name")
    is_missing = col("value")
    aggregations = [
        F.count("*").alias("n_rows"),
        count_if(is_missing).alias("n_missing"),
    ]
    if labels:
        aggregations.append(avg(when(is_missing, col(label))).alias("rate_missing"))
        aggregations.append(avg(when(~is_missing, col(label))).alias("rate_present"))
    return build_missing_audit(by_column.agg(*aggregations))


def build_missing_audit(counts_df: DataFrame) -> DataFrame:
    """Build the audit from `n_missing`, `n_rows` and optional default rates per `column_name`."""
    columns = [
        "column_name",
        "n_missing",
        expr("100 * n_missing / n_rows").alias("missing_pct"),
    ]
    missing_df = counts_df.filter(col("n_missing") > 0)
    if "rate_missing" not in counts_df.columns:
        return missing_df.select(
            *columns, lit("MCAR (no target to test)").alias("pattern")
        )
    gap = F.abs(col("rate_missing") - col("rate_present"))
    pattern = when(gap > INFORMATIVE_GAP, "MNAR").otherwise("MCAR")
    rate_columns = ["rate_missing", "rate_present", gap.alias("rate_gap")]
    return missing_df.select(*columns, *rate_columns, pattern.alias("pattern"))
