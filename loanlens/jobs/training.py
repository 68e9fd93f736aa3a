"""Jobs that train, compare and save loan-default models."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from loanlens.functions.numbers import snap_to_zero
from loanlens.jobs.preparation import input_columns
from loanlens.models import validation
from loanlens.models.preprocessing import Preprocessor
from loanlens.models.roles import ColumnRoles
from loanlens.models.trained import TrainedModel
from loanlens.models.training import DesignMatrix, predict
from loanlens.operators.features import FeatureModel
from loanlens.runtime import run_concurrently, in_small_methods
from loanlens.schema import LABEL
from loanlens.settings import TrainingSettings
from loanlens.sources.storage import write_table

RELOAD_TOLERANCE = 1e-9


@dataclass(frozen=True)
class CrossValidationResult:
    """Held-out probabilities, metrics per model and fold, and the model comparison."""

    held_out: DataFrame
    folds: DataFrame
    comparison: DataFrame


@dataclass(frozen=True)
class TrainingResult:
    """A trained model, its design matrix, and the path of the model store it was saved to."""

    model: TrainedModel
    design: DesignMatrix
    store: str


def model_store_path(output: str) -> str:
    """Return the model store path within an output directory."""
    return f"{output}/model"


def build_feature_matrix(
    loans: DataFrame,
    id_column: str,
    output: str,
    settings: TrainingSettings = TrainingSettings(),
) -> DataFrame:
    """Write a labelled feature vector per loan to `matrix` and save the fitted preprocessor.

    Returns the matrix in long format, with one row per loan and input column.
    """
    inputs = input_columns(loans, id_column)
    preprocessor, imputed_df = Preprocessor.fit_and_fill(
        loans, id_column, inputs, settings
    )
    matrix = preprocessor.encode(imputed_df).select(id_column, LABEL, "features")
    run_concurrently(
        loans.sparkSession,
        [
            partial(write_table, matrix, output, "matrix"),
            partial(preprocessor.save, output),
        ],
    )
    long_df = preprocessor.with_slot_names(preprocessor.cells(imputed_df, id_column))
    value = snap_to_zero(col("slot_value")).alias("slot_value")
    return long_df.select(id_column, "slot", "slot_name", value)


def train_model(
    name: str,
    loans: DataFrame,
    id_column: str,
    output: str,
    settings: TrainingSettings = TrainingSettings(),
    roles: ColumnRoles | None = None,
) -> TrainingResult:
    """Fit one candidate model on all rows and save it with its preprocessor."""
    design = DesignMatrix.build(
        loans, id_column, input_columns(loans, id_column), settings
    )
    store = model_store_path(output)
    return TrainingResult(
        TrainedModel.fit_into(store, name, design, settings, roles=roles), design, store
    )


def cross_validate(
    loans: DataFrame,
    id_column: str,
    output: str,
    settings: TrainingSettings = TrainingSettings(),
    model_names: Sequence[str] = (),
) -> CrossValidationResult:
    """Cross-validate the named models (default: all) and write `fold_metrics` and `comparison`."""
    estimators = validation.candidates(settings, model_names)
    inputs = input_columns(loans, id_column)
    held_out = validation.held_out_probabilities(
        loans, id_column, inputs, estimators, settings
    )
    return _compare_models(held_out, output)


def _compare_models(held_out: DataFrame, output: str) -> CrossValidationResult:
    fold_metrics = write_table(
        validation.fold_metrics(held_out), output, "fold_metrics"
    )
    comparison = write_table(
        validation.compare_candidates(fold_metrics), output, "comparison"
    )
    return CrossValidationResult(held_out, fold_metrics, comparison)


@in_small_methods
def train_best_model(
    loans: DataFrame,
    id_column: str,
    output: str,
    settings: TrainingSettings = TrainingSettings(),
    features: FeatureModel | None = None,
    roles: ColumnRoles | None = None,
) -> tuple[CrossValidationResult, TrainingResult]:
    """Cross-validate the candidates and save the best model, refitted on all rows.

    `roles` and `features` are the transformations already applied to `loans`. They are saved with
    the model for use in scoring.
    """
    inputs = input_columns(loans, id_column)
    estimators = validation.candidates(settings)
    held_out, refit = validation.validate_and_refit(
        loans, id_column, inputs, estimators, settings
    )
    results = _compare_models(held_out, output)
    design = refit.design
    store = model_store_path(output)
    best_name = results.comparison.filter(col("is_best")).first().model_name
    model = TrainedModel(
        best_name,
        design.preprocessor,
        refit.classifiers[best_name],
        design.class_rows,
        features,
        roles,
    )
    model.save(loans.sparkSession, store)
    return results, TrainingResult(model, design, store)


@in_small_methods
def reload_checked(
    trained: TrainingResult, loans: DataFrame, id_column: str
) -> TrainedModel:
    """Reload a saved model and verify that it reproduces the original's training scores."""
    reloaded = TrainedModel.load(loans.sparkSession, trained.store)
    expected_df = predict(trained.model.classifier, trained.design.rows).select(
        id_column, col("probability").alias("expected")
    )
    joined_df = reloaded.score(loans).join(expected_df, id_column, "full")
    is_close = F.abs(col("probability") - col("expected")) <= RELOAD_TOLERANCE
    if n_mismatches := joined_df.filter(~is_close.eqNullSafe(True)).count():
        raise RuntimeError(
            f"The model at {trained.store} scores {n_mismatches:,} rows differently"
        )
    return reloaded
