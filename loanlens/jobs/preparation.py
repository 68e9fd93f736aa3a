"""Jobs that clean the CSV export, profile it and derive features."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    lit,
    nullif,
    struct,
    when,
)

from loanlens.operators import profiling
from loanlens.operators.cleaning import deduplicate_rows, normalize_table
from loanlens.operators.features import FeatureModel
from loanlens.operators.reshape import numeric_columns, text_columns
from loanlens.operators.watching import write_watched
from loanlens.runtime import (
    run_concurrently,
    in_small_methods,
    checkpoint_table,
    create_small_table,
)
from loanlens.schema import LABEL
from loanlens.settings import ExtractSettings, FeatureSettings
from loanlens.sources import extract
from loanlens.sources.storage import (
    claim_table,
    read_json,
    write_json,
    write_table,
    write_tables,
)

LINE_ID = "line_id"


def parse_labelled_export(
    spark: SparkSession, source: str, settings: ExtractSettings
) -> DataFrame:
    """Parse an export's lines after checking that at least one file has the label column."""
    lines = extract.read_lines(spark, source)
    labelled = extract.header_names(lines).filter(
        array_contains("names", settings.class_column)
    )
    if labelled.isEmpty():
        raise ValueError(
            f"No file at {source} has the label column {settings.class_column!r}"
        )
    return extract.parse_lines(lines, settings)


@in_small_methods
def clean_export(
    spark: SparkSession,
    source: str,
    output: str,
    settings: ExtractSettings = ExtractSettings(),
) -> dict[str, DataFrame]:
    """Write the export's deduplicated, typed and labelled records to `loans`.

    `repeats` counts the duplicates dropped per record, `quarantine` holds malformed lines and
    unlabelled files, and `missing_values` reports null counts.
    """
    parsed_df = parse_labelled_export(spark, source, settings)
    # Rejected lines also pass through deduplication, each as a unique row, to avoid parsing twice.
    is_record = col("status") == extract.RECORD
    is_rejected = col("status").isin(extract.MALFORMED, extract.UNLABELLED)
    rejection = struct(
        LINE_ID, "file_name", "line_no", "line", col("status").alias("reason")
    )
    classified_df = parsed_df.select(
        LINE_ID,
        when(is_record, col("record")).alias("record"),
        when(is_rejected, rejection).alias("refusal"),
    )
    deduped_df = checkpoint_table(deduplicate_rows(classified_df, LINE_ID))
    records = deduped_df.filter("record IS NOT NULL").select(
        LINE_ID, "n_rows", "record.*"
    )
    normalized_df = normalize_table(records, settings)
    loans = normalized_df.drop("n_rows")
    path = claim_table(spark, output, "loans")
    audit_columns = input_columns(loans, LINE_ID)
    write_loans = partial(write_watched, loans, path, audit_columns, mode="overwrite")
    write_side_outputs = partial(
        write_tables,
        output,
        repeats=normalized_df.filter("n_rows > 1").selectExpr(
            LINE_ID, "n_rows - 1 AS n_dropped"
        ),
        quarantine=deduped_df.filter("refusal IS NOT NULL").select("refusal.*"),
    )
    write_result, side_outputs = run_concurrently(
        spark, [write_loans, write_side_outputs]
    )
    audit = write_table(write_result.missing_value_audit(), output, "missing_values")
    return {"loans": write_result.rows, **side_outputs, "missing_values": audit}


def profile_table(loans: DataFrame, output: str) -> dict[str, DataFrame]:
    """Write the profile of a labelled table without ids. `columns` holds a per-column summary."""
    numeric = numeric_columns(loans)
    categorical = text_columns(loans)
    tables = write_tables(
        output,
        overview=profiling.overview(loans),
        class_balance=profiling.class_balance(loans),
        completeness=profiling.completeness(loans, numeric + categorical),
        cardinality=profiling.cardinality(loans, categorical),
        histograms=profiling.class_histograms(
            loans, numeric_columns(loans, exclude=[LABEL])
        ),
        correlations=profiling.correlation_pairs(loans, numeric),
        segments=profiling.segment_default_rates(loans, categorical),
        numeric_summary=profiling.numeric_summary(loans, numeric),
    )
    return tables | {"columns": write_table(_column_profile(tables), output, "columns")}


@in_small_methods
def derive_features(
    loans: DataFrame,
    id_column: str,
    output: str,
    settings: FeatureSettings = FeatureSettings(),
) -> tuple[FeatureModel, DataFrame]:
    """Fit and save the feature model, then write the table with all its features to `loans`."""
    model = fit_features(loans, id_column, output, settings)
    return model, write_table(model.transform(loans), output, "loans")


def fit_features(
    loans: DataFrame,
    id_column: str,
    output: str,
    settings: FeatureSettings = FeatureSettings(),
) -> FeatureModel:
    """Fit the feature model, save it for scoring, and write a `report` of the derived features."""
    spark = loans.sparkSession
    model = FeatureModel.fit(loans.drop(id_column, LABEL), settings)
    write_json(spark, f"{output}/features.json", model.state())
    report = create_small_table(
        spark, model.report(), "feature string, derived boolean, detail string"
    )
    write_table(report, output, "report")
    return model


def load_features(spark: SparkSession, output: str) -> FeatureModel:
    """Load the feature model saved by `fit_features`."""
    return FeatureModel.from_state(read_json(spark, f"{output}/features.json"))


def input_columns(loans: DataFrame, id_column: str) -> list[str]:
    """Return the model input columns: all columns except the id and the label."""
    return [name for name in loans.columns if name not in (id_column, LABEL)]


def _column_profile(tables: dict[str, DataFrame]) -> DataFrame:
    pairs = tables["correlations"].filter(
        lit(LABEL).isin(col("column_a"), col("column_b"))
    )
    label_corr = pairs.select(
        coalesce(nullif("column_a", lit(LABEL)), "column_b").alias("column_name"),
        "correlation",
    )
    riskiest_segments = tables["segments"].filter(col("rank_no") == 1)
    profile = tables["completeness"]
    for stats in (
        tables["numeric_summary"],
        label_corr,
        tables["cardinality"],
        riskiest_segments,
    ):
        profile = profile.join(stats.drop("n_present"), "column_name", "left")

    is_varying_label = (col("column_name") == LABEL) & (
        col("min_value") < col("max_value")
    )
    return profile.select(
        "column_name",
        when(col("n_distinct").isNull(), "numeric")
        .otherwise("categorical")
        .alias("kind"),
        "n_present",
        "n_null",
        "mean",
        "std_dev",
        "min_value",
        "median",
        "max_value",
        when(is_varying_label, 1.0).otherwise(col("correlation")).alias("target_corr"),
        "n_distinct",
        col("segment").alias("riskiest_value"),
        col("default_rate").alias("riskiest_rate"),
    )
