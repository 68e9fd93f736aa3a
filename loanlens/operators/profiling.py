"""Data profiling operators. The number of scans is independent of the number of columns."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    avg,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    desc,
    expr,
    floor,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    least,
    lit,
    map_from_entries,
    posexplode,
    row_number,
    size,
    stddev_samp,
    struct,
    try_divide,
    when,
)

from loanlens.functions.lending import age_group
from loanlens.functions.text import quoted
from loanlens.operators import comoments
from loanlens.operators.ordering import exact_quantiles, value_counts
from loanlens.operators.reshape import (
    unpivot_columns,
    numeric_columns,
    text_columns,
    with_null_row,
)
from loanlens.schema import LABEL
from loanlens.settings import AGE_EDGES, AGE_LABELS

# These give a quartile rank error of 0.1% and a distinct-count standard error of about 0.8%.
QUARTILE_ACCURACY = 1000
SKETCH_BITS = 14


def overview(df: DataFrame, label_col: str = LABEL) -> DataFrame:
    """Return one row with table size, default rate, and null and duplicate counts. Drop ids first."""
    quoted_cols = [quoted(name) for name in df.columns]
    null_count_sql = " + ".join(f"int({name} IS NULL)" for name in quoted_cols)
    distinct_df = df.groupBy(*quoted_cols).agg(count("*").alias("_copies"))
    n_rows = coalesce(F.sum("_copies"), lit(0))
    return distinct_df.agg(
        n_rows.alias("n_rows"),
        lit(len(quoted_cols)).alias("n_columns"),
        lit(len(numeric_columns(df))).alias("n_numeric"),
        lit(len(text_columns(df))).alias("n_categorical"),
        try_divide(F.sum(col("_copies") * col(label_col)), n_rows).alias(
            "default_rate"
        ),
        expr(f"coalesce(sum(_copies * ({null_count_sql})), 0)").alias("null_cells"),
        (n_rows - count("*")).alias("duplicate_rows"),
    )


def class_balance(df: DataFrame, label_col: str = LABEL) -> DataFrame:
    """Compute the row count, share and balanced class `weight` for each class of a 0/1 label."""
    sizes_df = df.agg(
        array(*(count_if(col(label_col) == value) for value in (0, 1))).alias("sizes")
    )
    n_rows = col("sizes")[0] + col("sizes")[1]
    n_classes = size(array_remove("sizes", 0))
    classes_df = sizes_df.select(
        "sizes", posexplode("sizes").alias(label_col, "class_rows")
    )
    return classes_df.filter(col("class_rows") > 0).select(
        label_col,
        "class_rows",
        try_divide("class_rows", n_rows).alias("class_share"),
        try_divide(n_rows, n_classes * col("class_rows")).alias("weight"),
    )


def with_class_weights(df: DataFrame, label_col: str = LABEL) -> DataFrame:
    """Broadcast join the `class_balance` statistics, which have at most two rows, on the label."""
    return df.join(broadcast(class_balance(df, label_col)), label_col).select(
        *df.columns, "class_rows", "class_share", "weight"
    )


def completeness(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count each column's non-null and null values."""
    counts_df = df.selectExpr(
        "count(*) AS _rows",
        *(f"count({name}) AS {name}" for name in map(quoted, columns)),
    )
    return counts_df.unpivot("_rows", None, "column_name", "n_present").select(
        "column_name", "n_present", (col("_rows") - col("n_present")).alias("n_null")
    )


def numeric_summary(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute each column's count, mean, sample standard deviation, min, max and exact quartiles."""
    values_df = unpivot_columns(with_null_row(df), columns, name="column_name")
    moments_df = values_df.groupBy("column_name").agg(
        count("value").alias("n_present"),
        avg("value").alias("mean"),
        stddev_samp("value").alias("std_dev"),
    )
    quartiles_df = exact_quantiles(
        value_counts(values_df, ["column_name"]), ["column_name"], parts=4
    )
    stat_names = ("min_value", "q1", "median", "q3", "max_value")
    return moments_df.join(quartiles_df, "column_name", "left").select(
        *moments_df.columns,
        *(col("quantiles")[k].alias(name) for k, name in enumerate(stat_names)),
    )


def cardinality(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the exact number of distinct non-null values in each string column."""
    values_df = unpivot_columns(
        with_null_row(df), columns, name="column_name", kind="string"
    )
    return values_df.groupBy("column_name").agg(
        count_distinct("value").alias("n_distinct")
    )


def class_histograms(
    df: DataFrame, columns: Sequence[str], n_bins: int = 30, label_col: str = LABEL
) -> DataFrame:
    """Compute a density histogram per column and class, binned over that class's value range."""
    keys = ["feature", label_col]
    values_df = unpivot_columns(df, columns, [label_col]).filter(
        col("value").isNotNull()
    )
    padding = when(F.min("value") == F.max("value"), 0.5).otherwise(0.0)
    # Safe to broadcast: the label is binary, so there are at most two rows per column.
    ranges_df = (
        values_df.filter(col(label_col).isin(0, 1))
        .groupBy(*keys)
        .agg(
            (F.min("value") - padding).alias("lo"),
            (F.max("value") + padding).alias("hi"),
        )
    )
    lo, span = col("lo"), col("hi") - col("lo")
    bin_index = least(
        floor(try_divide(n_bins * (col("value") - lo), span)), lit(n_bins - 1)
    )
    histograms_df = (
        values_df.join(broadcast(ranges_df), keys)
        .groupBy(*keys, "lo", "hi", bin_index.cast("int").alias("bin_no"))
        .agg(count("*").alias("n"))
        .groupBy(*keys, "lo", "hi")
        .agg(
            F.sum("n").alias("n_class"),
            map_from_entries(collect_list(struct("bin_no", "n"))).alias("bins"),
        )
    )
    bin_no = col("bin_no")
    n_values = coalesce(col("bins")[bin_no], lit(0))
    return histograms_df.withColumn(
        "bin_no", expr(f"explode(sequence(0, {n_bins - 1}))")
    ).select(
        *keys,
        bin_no,
        (lo + bin_no * span / n_bins).alias("bin_start"),
        (lo + (bin_no + 1) * span / n_bins).alias("bin_end"),
        n_values.alias("n_values"),
        try_divide(n_values, col("n_class") * (span / n_bins)).alias("density"),
    )


def correlation_pairs(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the Pearson correlation of each column pair, over rows where both are non-null.

    `column_a` is the later of the two in `columns`. A constant column has a null correlation.
    """
    return comoments.correlations(comoments.summarize(with_null_row(df), columns))


def segment_default_rates(
    df: DataFrame, columns: Sequence[str], top_n: int = 10, label_col: str = LABEL
) -> DataFrame:
    """Return each string column's `top_n` values by default rate, along with the overall rate."""
    segments_df = (
        unpivot_columns(df, columns, [label_col], "column_name", "string")
        .filter(col("value").isNotNull())
        .groupBy("column_name", col("value").alias("segment"))
        .agg(count("*").alias("n_loans"), avg(label_col).alias("default_rate"))
    )
    # Spark also applies the rank limit before the shuffle, so high cardinality cannot overload a task.
    rank_window = Window.partitionBy("column_name").orderBy(
        desc("default_rate"), "segment"
    )
    ranked_df = segments_df.withColumn("rank_no", row_number().over(rank_window))
    return ranked_df.filter(col("rank_no") <= top_n).select(
        "column_name",
        "rank_no",
        "segment",
        "n_loans",
        "default_rate",
        df.agg(avg(label_col)).scalar().alias("overall_rate"),
    )


def age_group_counts(
    df: DataFrame,
    age_col: str = "age",
    edges: Sequence[float] = AGE_EDGES,
    labels: Sequence[str] = AGE_LABELS,
    label_col: str = LABEL,
) -> DataFrame:
    """Count loans and defaults in each age group, including empty groups."""
    bucketed_df = df.select(
        age_group(col(age_col), edges, labels).alias("group"), label_col
    )
    count_exprs = [
        struct(
            lit(group_no).alias("group_no"),
            lit(name).alias("age_group"),
            count_if(col("group") == name).alias("n_loans"),
            count_if((col("group") == name) & (col(label_col) == 1)).alias(
                "n_defaults"
            ),
        )
        for group_no, name in enumerate(labels, start=1)
    ]
    counts_df = bucketed_df.agg(array(*count_exprs).alias("groups")).select(
        inline("groups")
    )
    return counts_df.withColumn("default_rate", try_divide("n_defaults", "n_loans"))


def approximate_quartiles(
    df: DataFrame, columns: Sequence[str], keys: Sequence[str]
) -> DataFrame:
    """Compute count, min, max and approximate quartiles per column and group in one pass."""
    sketch_exprs = [
        expr(
            f"struct(count({name}) AS n_present, double(min({name})) AS min_value,"
            f" double(max({name})) AS max_value, percentile_approx(double({name}),"
            f" array(0.25, 0.5, 0.75), {QUARTILE_ACCURACY}) AS quartiles) AS {name}"
        )
        for name in map(quoted, columns)
    ]
    stats_df = (
        df.groupBy(*keys)
        .agg(*sketch_exprs)
        .unpivot(list(keys), None, "feature", "stats")
    )
    quartiles = col("stats.quartiles")
    return stats_df.filter(col("stats.n_present") > 0).select(
        *keys,
        "feature",
        "stats.n_present",
        "stats.min_value",
        *(quartiles[k].alias(name) for k, name in enumerate(("q1", "median", "q3"))),
        "stats.max_value",
    )


def approximate_cardinality(
    df: DataFrame, columns: Sequence[str], period_col: str
) -> DataFrame:
    """Estimate each column's per-period and cumulative distinct counts by merging HLL sketches."""
    # Hash values first, because the sketch ignores empty strings.
    sketch_exprs = [
        expr(
            f"struct(count({name}) AS n_present, hll_sketch_agg(IF({name} IS NULL, NULL,"
            f" xxhash64({name})), {SKETCH_BITS}) AS sketch) AS {name}"
        )
        for name in map(quoted, columns)
    ]
    stats_df = (
        df.groupBy(period_col)
        .agg(*sketch_exprs)
        .unpivot(period_col, None, "column_name", "stats")
    )
    running_window = Window.partitionBy("column_name").orderBy(period_col)
    return stats_df.select(
        period_col,
        "column_name",
        "stats.n_present",
        hll_sketch_estimate("stats.sketch").alias("distinct_in_period"),
        hll_sketch_estimate(hll_union_agg("stats.sketch").over(running_window)).alias(
            "distinct_to_date"
        ),
    )
