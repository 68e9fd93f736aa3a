"""Helpers to select columns by type and unpivot them to long format for single-pass processing."""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode_outer, lit
from pyspark.sql.types import NumericType, StringType

from loanlens.functions.text import quoted


def numeric_columns(df: DataFrame, exclude: Collection[str] = ()) -> list[str]:
    """Return the names of the numeric columns, in schema order."""
    return _columns_of_type(df, NumericType, exclude)


def text_columns(df: DataFrame, exclude: Collection[str] = ()) -> list[str]:
    """Return the names of the string columns, in schema order."""
    return _columns_of_type(df, StringType, exclude)


def unpivot_columns(
    df: DataFrame,
    columns: Sequence[str],
    id_columns: Sequence[str] = (),
    name: str = "feature",
    kind: str = "double",
) -> DataFrame:
    """Unpivot `columns` into rows of the ID columns, the source column name and its `value`."""
    if not columns:
        placeholders = {name: lit(""), "value": lit(None).cast(kind)}
        return df.withColumns(placeholders).select(*id_columns, *placeholders).limit(0)
    cast_exprs = [
        f"CAST({quoted(column)} AS {kind}) AS {quoted(column)}" for column in columns
    ]
    quoted_ids = [quoted(column) for column in id_columns]
    return df.selectExpr(*quoted_ids, *cast_exprs).unpivot(
        quoted_ids, None, name, "value"
    )


def with_null_row(df: DataFrame) -> DataFrame:
    """Append an all-null row, so even an empty DataFrame yields a group per unpivoted column."""
    null_exprs = [f"NULL AS {quoted(name)}" for name in df.columns]
    return df.union(df.sparkSession.range(0, 1, 1, 1).selectExpr(*null_exprs))


def with_pushdown_barrier(df: DataFrame, name: str, expression: Column) -> DataFrame:
    """Add an expensive column that downstream filters can use without recomputing it.

    Catalyst pushes a filter below a projection by inlining the expression into the predicate. It
    can't do so with the output of a generator.
    """
    return df.withColumn(name, explode_outer(array(expression)))


def _columns_of_type(df: DataFrame, kind: type, exclude: Collection[str]) -> list[str]:
    return [
        field.name
        for field in df.schema
        if isinstance(field.dataType, kind) and field.name not in exclude
    ]
