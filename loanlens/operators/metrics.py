"""Ranking and classification metrics for loan scores.

The operators take any DataFrame with a score and a 0/1 label, grouped by `keys`. Rows where
either is null must be removed first, with `select_labelled_scores`.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    inline,
    lit,
    min_by,
    posexplode,
    reverse,
    stddev_pop,
    struct,
    transform,
    try_divide,
    when,
)

from loanlens.functions.numbers import safe_divide
from loanlens.operators.ordering import running_totals, with_bucket_index
from loanlens.runtime import broadcast_if_small, checkpoint_table
from loanlens.schema import LABEL

METRICS = ("roc_auc", "recall", "f1")
DEFAULT_THRESHOLD = 0.5

# Number of evenly spaced quantiles per class, and the sketch accuracy (inverse rank error). The
# approximate ROC AUC has an error of at most 1 / QUANTILES + 2 / SKETCH_ACCURACY = 0.0012.
QUANTILES = 1000
SKETCH_ACCURACY = 10_000


def select_labelled_scores(
    scored_df: DataFrame, score_col: str = "score", label_col: str = LABEL
) -> DataFrame:
    """Copy the score and label to `score` and `target`, and drop rows where either is null."""
    aliased_df = scored_df.withColumns({"score": col(score_col), LABEL: col(label_col)})
    return aliased_df.filter(col("score").isNotNull() & col(LABEL).isNotNull())


def class_counts(scored_df: DataFrame, keys: Sequence[str | Column]) -> DataFrame:
    """Count each group's `defaults` and `repaid` loans."""
    return scored_df.groupBy(*keys).agg(
        count_if(col(LABEL) == 1).alias("defaults"),
        count_if(col(LABEL) == 0).alias("repaid"),
    )


def confusion_counts(
    predicted: Column, actual: Column, weight: Column | int = 1
) -> list[Column]:
    """Build `tp`, `fp`, `fn` and `tn` aggregates from a boolean prediction and a 0/1 label."""
    conditions = {
        "tp": predicted & (actual == 1),
        "fp": predicted & (actual == 0),
        "fn": ~predicted & (actual == 1),
        "tn": ~predicted & (actual == 0),
    }
    return [
        F.sum(when(condition, weight).otherwise(0)).alias(name)
        for name, condition in conditions.items()
    ]


def recall_and_f1(scored_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute recall and F1 for defaults, where a score above 0.5 predicts a default."""
    count_exprs = confusion_counts(col("score") > DEFAULT_THRESHOLD, col(LABEL))
    counts_df = scored_df.groupBy(*keys).agg(count("*").alias("n_rows"), *count_exprs)
    return counts_df.select("*", *_recall_and_f1(col("tp"), col("fp"), col("fn")))


def ranking_metrics(scored_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute each group's class counts, exact ROC AUC, and recall and F1 at a 0.5 threshold.

    Tied scores get half credit. The AUC is null if either class is absent.
    """
    defaults = col("defaults")
    repaid = col("repaid")
    above_threshold = (col("score") > DEFAULT_THRESHOLD).cast("int")
    tp = F.sum(defaults * above_threshold)
    fp = F.sum(repaid * above_threshold)
    return (
        _cumulative_counts_by_score(scored_df, keys)
        .groupBy(*keys)
        .agg(
            F.sum(defaults).alias("n_defaults"),
            F.sum(repaid).alias("n_repaid"),
            _roc_auc_expr(),
            *_recall_and_f1(tp, fp, F.sum(defaults) - tp),
        )
    )


def approximate_roc_auc(scored_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Estimate ROC AUC in one pass, by ranking quantiles of the two classes against each other.

    Unlike fixed bins, quantiles preserve the error bound even for tightly clustered scores.
    """
    probabilities = ", ".join(f"{(k + 0.5) / QUANTILES}D" for k in range(QUANTILES))
    sketches_df = scored_df.groupBy(*keys, LABEL).agg(
        count("*").alias("n_class"),
        expr(
            f"percentile_approx(score, array({probabilities}), {SKETCH_ACCURACY})"
        ).alias("scores"),
    )
    is_default = col(LABEL) == 1
    counts_df = (
        sketches_df.select(*keys, LABEL, "n_class", explode("scores").alias("score"))
        .groupBy(*keys, "score")
        .agg(
            count_if(is_default).alias("defaults"),
            count_if(~is_default).alias("repaid"),
            F.max(when(is_default, col("n_class")).otherwise(0)).alias("n_defaults"),
            F.max(when(~is_default, col("n_class")).otherwise(0)).alias("n_repaid"),
        )
    )
    score_window = Window.partitionBy(*keys).orderBy("score")
    return (
        counts_df.withColumn("repaid_so_far", F.sum("repaid").over(score_window))
        .groupBy(*keys)
        .agg(
            F.max("n_defaults").alias("n_defaults"),
            F.max("n_repaid").alias("n_repaid"),
            _roc_auc_expr(),
        )
    )


def precision_recall_curve(scored_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute precision and recall at every distinct score, plus the zero-recall endpoint."""
    tp = expr("defaults_total - defaults_so_far + defaults")
    fp = expr("repaid_total - repaid_so_far + repaid")
    point = struct(
        (col("points_so_far") - 1).alias("point_no"),
        col("score").alias("threshold"),
        *precision_and_recall(tp, fp, col("defaults_total")),
    )
    endpoint = expr(
        "struct(points_total AS point_no, double(NULL) AS threshold, 1D AS precision, 0D AS recall)"
    )
    is_last = col("points_so_far") == col("points_total")
    points = when(is_last, array(point, endpoint)).otherwise(array(point))
    return _cumulative_counts_by_score(scored_df, keys).select(*keys, inline(points))


def approximate_precision_recall(
    scored_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Compute exact precision and recall at 100 approximate thresholds, one per 1% of recall."""
    # Negate scores so they ascend with recall, as the sketch and binary search use ascending order.
    negated_df = scored_df.withColumn("negated", -col("score"))
    probabilities = ", ".join(f"{percent / 100}D" for percent in range(1, 101))
    thresholds_df = (
        negated_df.filter(col(LABEL) == 1)
        .groupBy(*keys)
        .agg(
            expr(
                f"percentile_approx(negated, array({probabilities}), {SKETCH_ACCURACY}) AS cuts"
            )
        )
        .select(
            *keys, reverse(transform("cuts", lambda x: 0.0 - x)).alias("thresholds")
        )
    )
    thresholds_df = broadcast_if_small(thresholds_df)
    bucketed_df = with_bucket_index(
        scored_df.join(thresholds_df, list(keys)), "reached", "score", "thresholds", 100
    )
    counts_df = class_counts(
        bucketed_df, [*keys, (101 - col("reached")).alias("recall_pct")]
    )
    grid_df = thresholds_df.select(
        *keys, posexplode("thresholds").alias("index", "threshold")
    )
    grid_df = grid_df.withColumn("recall_pct", 100 - col("index"))

    group_window = Window.partitionBy(*keys)
    tp, fp = (
        F.sum(name).over(group_window.orderBy("recall_pct"))
        for name in ("defaults", "repaid")
    )
    return grid_df.join(counts_df, [*keys, "recall_pct"], "left").select(
        *keys,
        "recall_pct",
        "threshold",
        *precision_and_recall(tp, fp, F.sum("defaults").over(group_window)),
    )


def precision_and_recall(tp: Column, fp: Column, n_defaults: Column) -> list[Column]:
    """Build precision and recall expressions. Recall is 1.0 when there are no defaults."""
    return [
        safe_divide(tp, tp + fp).alias("precision"),
        safe_divide(tp, n_defaults, 1.0).alias("recall"),
    ]


def confusion_matrix(cost_curve_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Unpivot each row of a cost curve into the four cells of its confusion matrix."""
    stack_sql = """stack(4,
        0, 0, n_repaid - false_positives,
        0, 1, false_positives,
        1, 0, false_negatives,
        1, 1, n_defaults - false_negatives) AS (actual, predicted, n_rows)"""
    stacked_df = cost_curve_df.select(*keys, "threshold", expr(stack_sql))
    return stacked_df.select(*keys, "actual", "predicted", "threshold", "n_rows")


def classification_report(cost_curve_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute per-class and average precision, recall and F1 for each row of a cost curve."""
    fn = col("false_negatives")
    fp = col("false_positives")
    n_defaults = col("n_defaults")
    n_repaid = col("n_repaid")
    tp = n_defaults - fn
    tn = n_repaid - fp
    n_rows = n_defaults + n_repaid
    repaid_metrics = (
        safe_divide(tn, tn + fn),
        safe_divide(tn, n_repaid),
        safe_divide(2 * tn, 2 * tn + fn + fp),
    )
    default_metrics = (
        safe_divide(tp, tp + fp),
        safe_divide(tp, n_defaults),
        safe_divide(2 * tp, 2 * tp + fn + fp),
    )

    # Every row of the report is a weighted mean of the two classes.
    stack_sql = """stack(4,
        '0', 1L, 0L, n_repaid,
        '1', 0L, 1L, n_defaults,
        'macro avg', 1L, 1L, n_repaid + n_defaults,
        'weighted avg', n_repaid, n_defaults, n_repaid + n_defaults) AS (label, w0, w1, support)"""
    w0, w1 = col("w0"), col("w1")
    metric_exprs = [
        ((w0 * repaid_metric + w1 * default_metric) / (w0 + w1)).alias(name)
        for name, repaid_metric, default_metric in zip(
            ("precision", "recall", "f1"), repaid_metrics, default_metrics
        )
    ]
    return cost_curve_df.select("*", expr(stack_sql)).select(
        *keys, "label", *metric_exprs, "support", ((tp + tn) / n_rows).alias("accuracy")
    )


def compare_models(
    folds_df: DataFrame, key: str, on_tie: str | Column, *extra_aggs: Column
) -> DataFrame:
    """Aggregate `ranking_metrics` over each model's folds, and flag the highest mean ROC AUC."""
    metric_exprs = [
        agg_func(metric).alias(f"{metric}_{name}")
        for metric in METRICS
        for name, agg_func in (("mean", avg), ("std", stddev_pop))
    ]
    models_df = checkpoint_table(
        folds_df.groupBy(key).agg(
            count("*").cast("int").alias("n_folds"), *metric_exprs, *extra_aggs
        )
    )
    # Round so that equal fold metrics still tie, regardless of floating-point summation order.
    sort_key = struct(-F.round(coalesce("roc_auc_mean", lit(0.0)), 12), on_tie)
    return models_df.withColumn(
        "is_best", col(key) == models_df.agg(min_by(key, sort_key)).scalar()
    )


def _cumulative_counts_by_score(scored_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    counts_df = class_counts(scored_df, [*keys, "score"]).withColumn("points", lit(1))
    return running_totals(counts_df, keys, ["score"], ["defaults", "repaid", "points"])


def _roc_auc_expr() -> Column:
    """Build ROC AUC from the Mann-Whitney U. Uses doubles, as pair counts can overflow 64 bits."""
    u_statistic = F.sum(col("defaults") * (col("repaid_so_far") - col("repaid") / 2))
    return try_divide(
        u_statistic, F.sum("defaults").cast("double") * F.sum("repaid")
    ).alias("roc_auc")


def _recall_and_f1(tp: Column, fp: Column, fn: Column) -> list[Column]:
    return [
        safe_divide(tp, tp + fn).alias("recall"),
        safe_divide(2 * tp, 2 * tp + fp + fn).alias("f1"),
    ]
