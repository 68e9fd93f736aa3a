"""Queries that ingest applications, score them with the saved models and explain the scores."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from loanlens.functions.calendar import utc_month
from loanlens.functions.decisions import (
    adverse_action_reasons,
    has_valid_required_fields,
    prediction,
)
from loanlens.functions.numbers import snap_to_zero, sigmoid
from loanlens.jobs import scoring
from loanlens.models.explanation import (
    estimate_importance,
    mean_magnitude,
    rank_importance,
)
from loanlens.models.scorecard import Scorecard, load_scorecard
from loanlens.models.trees import Explainer, TreeEnsemble
from loanlens.operators import audits, performance
from loanlens.runtime import checkpoint_table, scratch_folder
from loanlens.sources.requests import is_batch, parse_entries
from loanlens.sources.storage import write_table
from loanlens.sources.tables import read_deduplicated, read_table, table_path

ID_COLUMN = "application_id"

# Allowed error of an importance estimate: relative_error * true value + absolute_error.
IMPORTANCE_TOLERANCES = {"relative_error": 0.05, "absolute_error": 0.002}


def parse_requests(spark: SparkSession, data_dir: str, output: str = "") -> DataFrame:
    """Parse single and batch JSON requests, and write them as a table of typed applications."""
    requests = read_table(spark, data_dir, "scoring_requests")
    return scoring.ingest_requests(
        requests, output or scratch_folder(spark, "requests")
    )


def validate_applications(
    spark: SparkSession, data_dir: str, output: str = ""
) -> DataFrame:
    """Validate each submitted application against the form's rules, and list all its errors."""
    requests = read_table(spark, data_dir, "scoring_requests")
    return scoring.validate_requests(
        requests, output or scratch_folder(spark, "requests")
    )


def request_acceptance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each branch's accepted requests, and the valid applications in rejected requests."""
    requests = read_deduplicated(
        spark, data_dir, "scoring_requests", "branch_id", "endpoint", "body"
    )
    entries = parse_entries(requests.filter(col("branch_id").isNotNull()), fields=[])
    return audits.request_acceptance(entries, ["branch_id"])


def score_batch_requests_job(
    spark: SparkSession, data_dir: str, output: str = ""
) -> DataFrame:
    """Return the scorecard's decision and reasons per application in accepted batch requests."""
    batch_requests = read_table(spark, data_dir, "scoring_requests").filter(is_batch())
    output = output or scratch_folder(spark, "decisions")
    decisions = scoring.score_requests(
        load_scorecard(spark, data_dir), batch_requests, output
    )
    return decisions.drop("probability")


def adverse_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the prediction and ordered adverse action reasons for each application."""
    model = load_scorecard(spark, data_dir)
    applications = read_deduplicated(
        spark, data_dir, "applications", "existing_credits", *model.fields
    )
    probability = col("probability")
    return model.score(applications).select(
        ID_COLUMN,
        prediction(probability).alias("prediction"),
        adverse_action_reasons(probability, applications.columns),
    )


def stored_model_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each application with both saved models: the scorecard and the tree ensemble."""
    model, applications = _load_model_and_applications(spark, data_dir)
    ensemble = TreeEnsemble.load(spark, table_path(data_dir, "tree_nodes"), model.names)
    linear_probability = col("probability")
    tree_probability = sigmoid(col("log_odds"))
    return ensemble.with_log_odds(
        model.with_term_values(model.score(applications))
    ).select(
        ID_COLUMN,
        linear_probability.alias("linear_probability"),
        prediction(linear_probability).alias("linear_prediction"),
        tree_probability.alias("tree_probability"),
        prediction(tree_probability).alias("tree_prediction"),
    )


def linear_attributions(
    spark: SparkSession, data_dir: str, output: str = ""
) -> DataFrame:
    """Write an audit trail of each scorecard term's contribution to each application's log-odds."""
    model, applications = _load_model_and_applications(spark, data_dir)
    output = output or scratch_folder(spark, "audit")
    return write_table(
        model.attributions(checkpoint_table(applications), ID_COLUMN),
        output,
        "attributions",
    )


def attribution_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top ten scorecard terms by mean absolute contribution to the log-odds."""
    model, applications = _load_model_and_applications(spark, data_dir)
    importances = mean_magnitude(
        model.attributions(checkpoint_table(applications), ID_COLUMN), "term"
    )
    return rank_importance(importances, "term", top=10)


def attribution_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three features that increased each declined application's risk the most."""
    model, applications = _load_model_and_applications(spark, data_dir)
    applications = checkpoint_table(applications)
    scored_df = model.score(applications.filter(has_valid_required_fields()))
    declined_df = scored_df.filter(prediction(col("probability")) == 1)
    return model.main_reasons(declined_df, applications, ID_COLUMN)


def tree_attributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the tree model's exact Shapley values, using all applications as background data."""
    explainer, features_df = _build_tree_explainer(spark, data_dir)
    attributions = explainer.attributions(features_df, [ID_COLUMN], "term")
    return attributions.withColumn("attribution", snap_to_zero(col("attribution")))


def tree_importance_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the tree model's term importance from a sample sized to meet the error tolerance."""
    explainer, features_df = _build_tree_explainer(spark, data_dir)
    estimates = estimate_importance(
        explainer, features_df, ID_COLUMN, **IMPORTANCE_TOLERANCES
    )
    ranked_df = rank_importance(estimates, "player")
    return ranked_df.selectExpr("player AS term", "importance", "rank_no")


def production_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the scorecard's decisions by month against subsequently reported outcomes."""
    model = load_scorecard(spark, data_dir)
    applications = read_deduplicated(
        spark, data_dir, "applications", "submitted_at", *model.fields
    )
    valid_df = applications.filter(
        has_valid_required_fields() & col("submitted_at").isNotNull()
    )
    scored_df = model.score(valid_df).withColumn(
        "month_start", utc_month("submitted_at")
    )
    outcomes = read_table(spark, data_dir, "loan_outcomes")
    return performance.backtest(scored_df, outcomes, ["month_start"])


def _load_model_and_applications(
    spark: SparkSession, data_dir: str
) -> tuple[Scorecard, DataFrame]:
    model = load_scorecard(spark, data_dir)
    return model, read_deduplicated(spark, data_dir, "applications", *model.fields)


def _build_tree_explainer(
    spark: SparkSession, data_dir: str
) -> tuple[Explainer, DataFrame]:
    model, applications = _load_model_and_applications(spark, data_dir)
    ensemble = TreeEnsemble.load(spark, table_path(data_dir, "tree_nodes"), model.names)
    features_df = model.with_term_values(checkpoint_table(applications))
    return (
        ensemble.explainer(features_df, {i: model.names[i] for i in ensemble.tested}),
        features_df,
    )
