"""A trained loan default model, its fitted state, and persistence to a versioned model store."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Protocol, Self

from pyspark.ml.classification import GBTClassificationModel, LogisticRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct

from loanlens.functions.text import quoted
from loanlens.ml.chains import CHAIN, FittedChain
from loanlens.models.preprocessing import Preprocessor
from loanlens.models.roles import ColumnRoles
from loanlens.models.scorecard import Scorecard
from loanlens.models.training import (
    BOOSTED,
    CANDIDATES,
    LOGISTIC,
    Classifier,
    DesignMatrix,
    predict,
)
from loanlens.operators.features import FeatureModel
from loanlens.runtime import run_concurrently, checkpoint_table, create_small_table
from loanlens.settings import TrainingSettings
from loanlens.sources.storage import is_parquet
from loanlens.sources.versions import VersionStore

CLASSIFIER_TYPES = {LOGISTIC: LogisticRegressionModel, BOOSTED: GBTClassificationModel}


class Model(Protocol):
    """The model interface required by scoring jobs."""

    def score(self, applications: DataFrame) -> DataFrame:
        """Add each row's `probability` of default, leaving the other columns unchanged."""


@dataclass(frozen=True)
class TrainedModel:
    """A fitted pipeline of optional feature engineering, preprocessing and a classifier.

    `class_rows` holds the counts of repaid and defaulted loans in the training data. A model with
    `roles` accepts DataFrames with the same column names and types as its training data.
    """

    name: str
    preprocessor: Preprocessor
    classifier: Classifier
    class_rows: Sequence[int]
    features: FeatureModel | None = None
    roles: ColumnRoles | None = None

    @classmethod
    def fit(
        cls,
        name: str,
        design: DesignMatrix,
        settings: TrainingSettings = TrainingSettings(),
        features: FeatureModel | None = None,
        roles: ColumnRoles | None = None,
    ) -> Self:
        """Fit a candidate model. `features` is the feature stage already applied to `design`."""
        classifier = CANDIDATES[name](design, settings)
        return cls(
            name, design.preprocessor, classifier, design.class_rows, features, roles
        )

    @classmethod
    def fit_into(
        cls,
        store_path: str,
        name: str,
        design: DesignMatrix,
        settings: TrainingSettings = TrainingSettings(),
        features: FeatureModel | None = None,
        roles: ColumnRoles | None = None,
    ) -> Self:
        """Fit and save a model, writing the donor index concurrently with classifier training."""
        store = VersionStore(design.rows.sparkSession, store_path)
        version = store.unused()
        model_dir = store.folder(version)

        def fit() -> Self:
            model = cls.fit(name, design, settings, features, roles)
            model.classifier.save(f"{model_dir}/classifier")
            return model

        model, _ = run_concurrently(
            store.spark, [fit, lambda: design.preprocessor.save(model_dir)]
        )
        model._put_into_use(store, version)
        return model

    @classmethod
    def load(
        cls, spark: SparkSession, store_path: str, version: int | None = None
    ) -> Self:
        """Load a version from a model store, defaulting to the latest committed version."""
        store = VersionStore(spark, store_path)
        version = store.latest() if version is None else version
        if version is None:
            raise FileNotFoundError(f"No trained model at {store_path}")
        model_dir = store.folder(version)
        metadata = store.note(version)
        return cls(
            metadata["name"],
            Preprocessor.load(spark, model_dir),
            CLASSIFIER_TYPES[metadata["name"]].load(f"{model_dir}/classifier"),
            metadata["class_rows"],
            metadata["features"] and FeatureModel.from_state(metadata["features"]),
            metadata["roles"] and ColumnRoles.from_state(metadata["roles"]),
        )

    def save(
        self, spark: SparkSession, store_path: str, version: int | None = None
    ) -> int:
        """Save the model as a new version, which is committed only after all writes finish."""
        store = VersionStore(spark, store_path)
        version = store.unused() if version is None else version
        model_dir = store.folder(version)
        run_concurrently(
            spark,
            [
                lambda: self.preprocessor.save(model_dir),
                lambda: self.classifier.save(f"{model_dir}/classifier"),
            ],
        )
        self._put_into_use(store, version)
        return version

    def derive(self, applications: DataFrame) -> DataFrame:
        """Add the columns that the model was trained on, including derived features."""
        if self.roles:
            applications = applications.withColumns(self.roles.inputs(applications))
        return self.features.transform(applications) if self.features else applications

    def encode(self, applications: DataFrame, passthrough: Sequence[str]) -> DataFrame:
        """Return the unchanged `passthrough` columns and the preprocessor's feature vectors."""
        return self._encode(applications, passthrough).select(
            "_kept.*", *self.preprocessor.vectors
        )

    def score(self, applications: DataFrame) -> DataFrame:
        """Add each row's `probability` of default. Rows are scored independently."""
        encoded_df = self._encode(
            applications, applications.drop("probability").columns
        )
        return predict(self.classifier, encoded_df).select("_kept.*", "probability")

    def coefficients(self, spark: SparkSession) -> DataFrame:
        """Return a logistic model's coefficient for each slot, with the intercept as slot -1."""
        values = [
            self.classifier.intercept,
            *self.classifier.coefficients.toArray().tolist(),
        ]
        coef_df = create_small_table(
            spark, list(enumerate(values, -1)), "slot int, coefficient double"
        )
        return self.preprocessor.with_slot_names(coef_df).selectExpr(
            "slot", "IF(slot < 0, 'intercept', slot_name) AS slot_name", "coefficient"
        )

    def _put_into_use(self, store: VersionStore, version: int) -> None:
        store.complete(
            version,
            name=self.name,
            class_rows=self.class_rows,
            features=self.features and self.features.state(),
            roles=self.roles and self.roles.columns,
        )

    def _encode(self, applications: DataFrame, passthrough: Sequence[str]) -> DataFrame:
        df = checkpoint_table(applications).withColumn(
            "_kept", struct(*map(quoted, passthrough))
        )
        encoded_df = self.preprocessor.transform(self.derive(df))
        return encoded_df.select("_kept", *self.preprocessor.vectors)


def load_model(spark: SparkSession, path: str) -> Model:
    """Load a scorecard from a `.parquet` table, or the latest model or chain from a model store."""
    if is_parquet(path):
        return Scorecard.load(spark, path)
    store = VersionStore(spark, path)
    latest_version = store.latest()
    is_chain = (
        latest_version is not None and store.note(latest_version)["name"] == CHAIN
    )
    return (FittedChain if is_chain else TrainedModel).load(spark, path)
