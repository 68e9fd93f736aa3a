"""Queries that evaluate historical model scores against observed defaults."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from loanlens.functions.calendar import utc_month, utc_quarter
from loanlens.functions.decisions import decision_columns
from loanlens.operators import metrics, performance, thresholds
from loanlens.schema import LABEL
from loanlens.sources.tables import read_deduplicated

MODEL_KEYS = ["model_name"]
MODEL_MONTH_KEYS = ["model_name", "month_start"]
PRIMARY_MODEL = "linear_v1"
FALSE_NEGATIVE_COSTS = (1, 2, 5, 10, 20)


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's exact ROC AUC."""
    metrics_df = metrics.ranking_metrics(
        _read_labelled_scores(spark, data_dir), MODEL_KEYS
    )
    return metrics_df.select(*MODEL_KEYS, "n_defaults", "n_repaid", "roc_auc")


def roc_auc_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each model's ROC AUC per quarter, without sorting the scores."""
    scores = _read_labelled_scores(spark, data_dir, "scored_at")
    quarterly_scores = scores.withColumn("quarter_start", utc_quarter("scored_at"))
    return metrics.approximate_roc_auc(quarterly_scores, [*MODEL_KEYS, "quarter_start"])


def monthly_recall_f1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's monthly recall and F1 at a threshold of 0.5."""
    return metrics.recall_and_f1(
        _read_monthly_scores(spark, data_dir), MODEL_MONTH_KEYS
    ).drop("tn")


def select_best_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare models over the months in which they saw both classes, and flag the best one."""
    monthly_metrics = metrics.ranking_metrics(
        _read_monthly_scores(spark, data_dir), MODEL_MONTH_KEYS
    )
    fold_metrics = monthly_metrics.filter(col("roc_auc").isNotNull())
    return metrics.compare_models(fold_metrics, "model_name", on_tie="model_name")


def threshold_cost_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's misclassification counts and cost at 90 decision thresholds."""
    return thresholds.cost_curve(
        _read_labelled_scores(spark, data_dir), MODEL_KEYS
    ).drop("n_defaults", "n_repaid")


def optimal_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each model's minimum-cost threshold for each of five false negative costs."""
    thresholds_df = thresholds.cost_sensitivity(
        _read_labelled_scores(spark, data_dir), MODEL_KEYS, FALSE_NEGATIVE_COSTS
    )
    return thresholds_df.selectExpr(
        *MODEL_KEYS,
        "fn_cost",
        "threshold",
        "cost AS min_cost",
        "false_negatives",
        "false_positives"
    )


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's confusion matrix at its minimum-cost threshold."""
    thresholds_df = thresholds.optimal_threshold(
        _read_labelled_scores(spark, data_dir), MODEL_KEYS
    )
    return metrics.confusion_matrix(thresholds_df, MODEL_KEYS)


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report precision, recall and F1 per class at each model's minimum-cost threshold."""
    thresholds_df = thresholds.optimal_threshold(
        _read_labelled_scores(spark, data_dir), MODEL_KEYS
    )
    return metrics.classification_report(thresholds_df, MODEL_KEYS)


def precision_recall_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's precision and recall at every distinct score."""
    return metrics.precision_recall_curve(
        _read_labelled_scores(spark, data_dir), MODEL_KEYS
    )


def precision_recall_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate each model's precision-recall curve for plotting, in recall steps of 1%."""
    return metrics.approximate_precision_recall(
        _read_labelled_scores(spark, data_dir), MODEL_KEYS
    )


def operating_point(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the point on each model's precision-recall curve nearest its minimum-cost threshold."""
    return thresholds.operating_point(
        _read_labelled_scores(spark, data_dir), MODEL_KEYS
    )


def branch_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune a threshold per branch, and report the savings over the model's global threshold."""
    thresholds_df = thresholds.segment_thresholds(
        _read_labelled_scores(spark, data_dir, "branch_id"), MODEL_KEYS, "branch_id"
    )
    return thresholds_df.withColumnsRenamed(
        {"segment_threshold": "branch_threshold", "segment_cost": "branch_cost"}
    )


def holdout_threshold_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate thresholds out of time: tune on all prior months and measure cost on the next."""
    return thresholds.out_of_time_check(
        _read_monthly_scores(spark, data_dir), MODEL_KEYS, "month_start"
    )


def risk_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each historical score to a decision and a risk band."""
    scores = read_deduplicated(spark, data_dir, "score_history", "score").dropna(
        subset="score"
    )
    return scores.select("case_id", *MODEL_KEYS, *decision_columns(col("score")))


def risk_band_default_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the observed default rate per model and risk band."""
    history = read_deduplicated(spark, data_dir, "score_history", "score", LABEL)
    return performance.risk_band_outcomes(history, MODEL_KEYS)


def challenger_swap_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which decisions each challenger model would change, and the cost impact."""
    history = read_deduplicated(spark, data_dir, "score_history", "score", LABEL)
    return performance.swap_sets(history, PRIMARY_MODEL)


def _read_labelled_scores(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    history = read_deduplicated(
        spark, data_dir, "score_history", "score", LABEL, *columns
    )
    return metrics.select_labelled_scores(history)


def _read_monthly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read_labelled_scores(spark, data_dir, "scored_at").withColumn(
        "month_start", utc_month("scored_at")
    )
