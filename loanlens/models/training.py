"""Training of the two candidate MLlib classifiers on a shared design matrix."""

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial
from typing import Self

from pyspark.ml.classification import (
    GBTClassificationModel,
    GBTClassifier,
    LogisticRegression,
    LogisticRegressionModel,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, get, lit

from loanlens.models.boosting import BoostingProblem, fit_boosted_models
from loanlens.models.preprocessing import Preprocessor
from loanlens.operators.profiling import class_balance
from loanlens.runtime import run_concurrently, checkpoint_table
from loanlens.schema import LABEL
from loanlens.settings import TrainingSettings

Classifier = LogisticRegressionModel | GBTClassificationModel

LOGISTIC = "LogisticRegression"
BOOSTED = "GradientBoosting"

# Training makes hundreds of passes, so partitions must be large enough to amortize task overhead
# but small enough to fit in the memory available per core.
TASK_OVERHEAD_ROWS = 2_000
MAX_PARTITION_ROWS = 500_000
MIN_BINS = 32


@dataclass(frozen=True)
class DesignMatrix:
    """A fitted preprocessor and its checkpointed output, `rows`.

    `rows` contains the ID, `target`, the feature vectors and `is_training`. `class_rows` holds the
    counts of repaid and defaulted training rows.
    """

    preprocessor: Preprocessor
    rows: DataFrame
    class_rows: tuple[int, int]

    @classmethod
    def build(
        cls,
        df: DataFrame,
        id_column: str,
        input_columns: Sequence[str],
        settings: TrainingSettings = TrainingSettings(),
        held_out: Column | None = None,
    ) -> Self:
        """Fit preprocessing on the rows that aren't `held_out`, and apply it to all rows."""
        is_training = lit(True) if held_out is None else ~held_out
        class_counts = count_classes(df.filter(is_training))
        n_rows = sum(class_counts)
        # MLlib limits a feature's cardinality to the row count, and 0 counts as a category.
        settings = replace(settings, bundle_size=min(settings.bundle_size, n_rows - 1))
        preprocessor, imputed_df = Preprocessor.fit_and_fill(
            df, id_column, input_columns, settings, is_training
        )
        rows = preprocessor.condense(
            imputed_df, id_column, LABEL, is_training.alias("is_training")
        )
        # Boosting subsamples rows by position. Make partitioning and sort order depend only on the
        # data, so that the same seed produces the same model on any cluster.
        n_parts = (
            max(math.isqrt(n_rows // TASK_OVERHEAD_ROWS), n_rows // MAX_PARTITION_ROWS)
            + 1
        )
        sorted_df = rows.repartition(n_parts, id_column).sortWithinPartitions(id_column)
        return cls(
            preprocessor,
            checkpoint_table(preprocessor.assemble(sorted_df)),
            class_counts,
        )

    @property
    def training(self) -> DataFrame:
        return self.rows.filter(col("is_training"))

    @property
    def held_out(self) -> DataFrame:
        return self.rows.filter(~col("is_training"))


def count_classes(df: DataFrame) -> tuple[int, int]:
    """Count repaid and defaulted loans. Raise if a class is missing or a label is not 0 or 1."""
    class_counts = dict(class_balance(df).select(LABEL, "class_rows").head(3))
    if invalid_labels := class_counts.keys() - {0, 1}:
        raise ValueError(f"A label must be 0 or 1, but one is {invalid_labels.pop()!r}")
    if len(class_counts) < 2:
        raise ValueError("Training needs both repaid and defaulted loans")
    return class_counts[0], class_counts[1]


def fit_logistic(
    design: DesignMatrix, settings: TrainingSettings = TrainingSettings()
) -> LogisticRegressionModel:
    """Fit a logistic regression on the training rows of a design matrix."""
    return fit_weighted_logistic(design.training, design.class_rows, settings)


def fit_weighted_logistic(
    df: DataFrame, class_counts: tuple[int, int], settings: TrainingSettings
) -> LogisticRegressionModel:
    """Fit an L2-regularized logistic regression with optional class balancing.

    The objective is half the sum of squared coefficients plus C times the weighted log-loss sum.
    MLlib averages the loss over the weights, which sum to n, so `regParam` is 1 / (C * n).
    """
    n_rows = sum(class_counts)
    class_weights = [
        n_rows / (2 * n) if settings.balance_classes else 1.0 for n in class_counts
    ]
    estimator = LogisticRegression(
        labelCol=LABEL,
        weightCol="weight",
        regParam=1 / (settings.c_value * n_rows),
        standardization=False,
        maxIter=settings.max_iterations,
        tol=settings.tolerance,
    )
    return estimator.fit(df.withColumn("weight", get(lit(class_weights), LABEL)))


def build_gbt_classifier(
    settings: TrainingSettings = TrainingSettings(),
) -> GBTClassifier:
    """Build an MLlib gradient-boosted trees estimator with log-loss and no class weights."""
    return GBTClassifier(
        labelCol=LABEL,
        maxIter=settings.trees,
        maxDepth=settings.depth,
        maxBins=max(MIN_BINS, settings.bundle_size + 1),
        minInstancesPerNode=settings.min_leaf_rows,
        stepSize=settings.learning_rate,
        subsamplingRate=settings.subsample,
        seed=settings.seed,
    )


def fit_boosted(
    design: DesignMatrix, settings: TrainingSettings = TrainingSettings()
) -> GBTClassificationModel:
    """Fit gradient-boosted trees on all slots of a design matrix, using bundles if available."""
    return fit_per_design(BOOSTED, [design], settings)[0]


# In order of preference: ties are resolved in favour of the simpler model.
CANDIDATES = {LOGISTIC: fit_logistic, BOOSTED: fit_boosted}


def fit_per_design(
    name: str,
    designs: Sequence[DesignMatrix],
    settings: TrainingSettings = TrainingSettings(),
) -> list[Classifier]:
    """Fit the named candidate model on each design matrix.

    Boosted models share passes over the data. Other models are fitted concurrently.
    """
    if name == BOOSTED:
        return fit_boosted_models(
            [_build_boosting_problem(design, settings) for design in designs], settings
        )
    fit_tasks = [partial(CANDIDATES[name], design, settings) for design in designs]
    return run_concurrently(designs[0].rows.sparkSession, fit_tasks)


def _build_boosting_problem(
    design: DesignMatrix, settings: TrainingSettings
) -> BoostingProblem:
    column = design.preprocessor.tree_input
    layout = design.preprocessor.vectors[column]
    estimator = build_gbt_classifier(
        replace(settings, bundle_size=layout.bundle_size)
    ).setFeaturesCol(column)
    return BoostingProblem(estimator, design.training, sum(design.class_rows), layout)


def predict(classifier: Classifier, df: DataFrame) -> DataFrame:
    """Add the `probability` of default and its `log_odds` to a DataFrame with `features`."""
    # The margin of MLlib's boosted trees is half the log-odds.
    scale = 2 if isinstance(classifier, GBTClassificationModel) else 1
    return classifier.transform(df).select(
        *df.columns,
        vector_to_array(col("probability"))[1].alias("probability"),
        (scale * vector_to_array(col("rawPrediction"))[1]).alias("log_odds"),
    )
