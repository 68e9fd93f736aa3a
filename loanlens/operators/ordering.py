"""Exact order statistics over groups of any size.

A window sorts each group in a single task, and `percentile` holds a group's values in memory.
These operators range-partition each group instead, so a skewed group is spread over many tasks.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    collect_list,
    count,
    expr,
    from_json,
    lit,
    size,
    sort_array,
    struct,
    to_json,
)
from pyspark.sql.types import ArrayType

from loanlens.functions.text import quoted
from loanlens.runtime import SHUFFLE_PARTITIONS_KEY, checkpoint_table

# Ranges are hashed to partitions, so several per partition are needed to balance the load.
RANGES_PER_PARTITION = 4
MIN_RANGE_ROWS = 256
MAX_RANGES = 1 << 15
SAMPLE_PER_RANGE = 16


def running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str | Column],
    count_cols: Sequence[str],
) -> DataFrame:
    """Add the inclusive running sum `<count>_so_far` and `<count>_total` per group of `keys`.

    `order_by` sorts ascending, nulls first, and must be unique within a group. Rows are shuffled
    once, by range. Each range is summed independently, starting from a seed row that holds the
    total of the preceding ranges.
    """
    ranged_df = _with_range_ids(checkpoint_table(df), [*map(quoted, keys), *order_by])
    sum_exprs = [expr(f"sum({name}) AS {name}") for name in count_cols]
    partition_sql = f"PARTITION BY {', '.join(map(quoted, keys))}" if keys else ""
    seeds_df = (
        ranged_df.groupBy(*keys, "_range")
        .agg(*sum_exprs)
        .selectExpr(
            *map(quoted, keys),
            "_range",
            "true AS _seed",
            *(
                f"sum({name}) OVER ({partition_sql}) AS {name}_total"
                for name in count_cols
            ),
            *(
                f"sum({name}) OVER ({partition_sql} ORDER BY _range) - {name} AS {name}"
                for name in count_cols
            ),
        )
    )
    running_window = (
        Window.partitionBy(*keys, "_range")
        .orderBy(asc_nulls_last("_seed"), *order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    running_sums = {
        f"{name}_so_far": F.sum(name).over(running_window) for name in count_cols
    }
    totals = {
        f"{name}_total": F.max(f"{name}_total").over(running_window)
        for name in count_cols
    }
    return (
        ranged_df.unionByName(seeds_df, allowMissingColumns=True)
        .withColumns(running_sums | totals)
        .filter("_seed IS NULL")
        .drop("_range", "_seed")
    )


def row_numbers(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str | Column],
    output_col: str,
) -> DataFrame:
    """Add a zero-based row number within each group."""
    numbered_df = running_totals(
        df.withColumn("_row", lit(1)), keys, order_by, ["_row"]
    )
    return numbered_df.select(*df.columns, (col("_row_so_far") - 1).alias(output_col))


def value_counts(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count occurrences of each distinct non-null `value` per group, as `n`."""
    non_null_df = df.filter(col("value").isNotNull())
    return non_null_df.groupBy(*keys, "value").agg(count("*").alias("n"))


def group_quantile_neighbours(
    counts_df: DataFrame, keys: Sequence[str], parts: int
) -> GroupedData:
    """Group the one or two `value_counts` rows that bracket quantile k / parts, by `keys` and `k`.

    The quantile p lies at position (n - 1) * p of the sorted values, a `fraction` of the way from
    the lower row to the upper. Positions use integer arithmetic to avoid rounding errors.
    """
    ranked_df = running_totals(counts_df, keys, ["value"], ["n"])
    position_sql = "(n_total - 1) * k"
    return (
        ranked_df.selectExpr("*", f"explode(sequence(0, {parts})) AS k")
        .filter(
            f"{position_sql} > (n_so_far - n - 1) * {parts} AND {position_sql} < n_so_far * {parts}"
        )
        .selectExpr("*", f"{position_sql} % {parts} / {parts} AS fraction")
        .repartition(*keys)
        .groupBy(*keys, "n_total", "k", "fraction")
    )


def exact_quantiles(counts_df: DataFrame, keys: Sequence[str], parts: int) -> DataFrame:
    """Compute each group's interpolated `quantiles` at 0, 1 / parts, ..., 1 from `value_counts`."""
    quantiles_df = group_quantile_neighbours(counts_df, keys, parts).agg(
        expr("min(value) + (max(value) - min(value)) * fraction AS quantile")
    )
    return quantiles_df.groupBy(*keys).agg(
        expr("sort_array(collect_list(quantile)) AS quantiles")
    )


def with_bucket_index(
    df: DataFrame, output_col: str, value_col: str, edges_col: str, max_edges: int
) -> DataFrame:
    """Add the number of entries <= `value_col` in ascending array `edges_col`, by binary search."""
    df = df.withColumn(output_col, lit(0))
    for bit in reversed(range(max_edges.bit_length())):
        next_index_sql = f"{output_col} + {1 << bit}"
        step_sql = f"IF(get({edges_col}, {next_index_sql} - 1) <= {value_col}, {next_index_sql}, {output_col})"
        df = df.withColumn(output_col, expr(step_sql))
    return df


def _with_range_ids(
    checkpointed_df: DataFrame, order_by: Sequence[str | Column]
) -> DataFrame:
    """Add `_range` from sampled boundaries, inlined as literals so retries are deterministic."""
    n_rows = checkpointed_df.count()
    target_ranges = RANGES_PER_PARTITION * int(
        checkpointed_df.sparkSession.conf.get(SHUFFLE_PARTITIONS_KEY)
    )
    n_ranges = min(target_ranges, n_rows // MIN_RANGE_ROWS, MAX_RANGES)
    if n_ranges < 2:
        return checkpointed_df.withColumn("_range", lit(0))
    fields = (col(column) if isinstance(column, str) else column for column in order_by)
    sort_key = struct(*(field.alias(f"field_{i}") for i, field in enumerate(fields)))
    keyed_df = checkpointed_df.withColumn("_place", sort_key)
    sampled_df = keyed_df.select("_place").sample(
        SAMPLE_PER_RANGE * n_ranges / n_rows, seed=0
    )
    sorted_keys = sort_array(collect_list("_place"))
    boundaries = F.filter(sorted_keys, lambda _, i: (i + 1) % SAMPLE_PER_RANGE == 0)
    boundaries_json, n_edges = sampled_df.agg(
        to_json(boundaries), size(boundaries)
    ).first()
    edges = from_json(
        lit(boundaries_json), ArrayType(keyed_df.schema["_place"].dataType)
    )
    keyed_df = keyed_df.withColumn("_edges", edges)
    return with_bucket_index(keyed_df, "_range", "_place", "_edges", n_edges).drop(
        "_place", "_edges"
    )
