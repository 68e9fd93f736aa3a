"""Feature preprocessing: impute and standardize numeric columns, and one-hot encode categoricals."""

from bisect import bisect_right
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial
from itertools import accumulate
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, get, lit, posexplode, when

from loanlens.functions.text import quoted, string_array
from loanlens.models.vectors import VectorLayout
from loanlens.operators.encoding import OneHotEncoder
from loanlens.operators.imputation import NeighbourImputer
from loanlens.operators.reshape import numeric_columns, text_columns
from loanlens.operators.scaling import StandardScaler
from loanlens.runtime import broadcast_if_small, run_concurrently, create_small_table
from loanlens.settings import TrainingSettings
from loanlens.sources.storage import read_json, write_json


@dataclass(frozen=True)
class Preprocessor:
    """Fitted preprocessing stages. Vectors hold numeric features first, then one-hot indicators.

    Imputation donors and the vocabulary grow with the training data, so both stay distributed.
    `empty_numbers` lists numeric columns that had no values in training and so have no vector slot.
    """

    imputer: NeighbourImputer
    scaler: StandardScaler
    encoder: OneHotEncoder
    neighbour_tolerance: float = 1.0
    empty_numbers: Sequence[str] = ()
    bundle_size: int = 1

    @classmethod
    def fit_and_fill(
        cls,
        df: DataFrame,
        id_column: str,
        input_cols: Sequence[str],
        settings: TrainingSettings = TrainingSettings(),
        is_training: Column | None = None,
    ) -> tuple[Self, DataFrame]:
        """Fit on the training rows and return the preprocessor with all rows imputed.

        The scaler is fitted on imputed data, so fitting requires imputation anyway. Held-out rows
        share the neighbour search but are not donors. Numeric `input_cols` become numeric features
        and string ones become categorical features; other types are ignored.
        """
        is_training = lit(True) if is_training is None else is_training
        train_df = df.filter(is_training)
        inputs_df = df.select(*map(quoted, input_cols))
        numeric_cols = numeric_columns(inputs_df)
        categorical_cols = text_columns(inputs_df)

        def fit_numeric_stages() -> tuple[NeighbourImputer, StandardScaler, DataFrame]:
            imputer = NeighbourImputer.fit(
                train_df, id_column, numeric_cols, settings.neighbours
            )
            imputed_df = imputer.transform(df, settings.neighbour_tolerance)
            return (
                imputer,
                StandardScaler.fit(imputed_df.filter(is_training), imputer.columns),
                imputed_df,
            )

        fit_encoder = partial(
            OneHotEncoder.fit, train_df, categorical_cols, settings.min_category_rows
        )
        (imputer, scaler, imputed_df), encoder = run_concurrently(
            df.sparkSession, [fit_numeric_stages, fit_encoder]
        )
        empty_cols = [name for name in numeric_cols if name not in imputer.means]
        tolerance = settings.neighbour_tolerance
        return (
            cls(imputer, scaler, encoder, tolerance, empty_cols, settings.bundle_size),
            imputed_df,
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Self:
        """Load a preprocessor written by `save`."""
        state = read_json(spark, f"{folder}/preprocessing.json")
        return cls(
            NeighbourImputer.load(spark, folder, state["imputer"]),
            StandardScaler(state["moments"]),
            OneHotEncoder.load(spark, folder, state["encoder"]),
            state["neighbour_tolerance"],
            state["empty_numbers"],
            state["bundle_size"],
        )

    def save(self, folder: str) -> None:
        """Save the fitted state and slot names for use on new data."""
        spark = self.encoder.slots.sparkSession
        save_tasks = [
            partial(stage.save, folder) for stage in (self.imputer, self.encoder)
        ]
        imputer_state, encoder_state = run_concurrently(spark, save_tasks)
        state = {
            "number_slot_names": self._number_names,
            "imputer": imputer_state,
            "neighbour_tolerance": self.neighbour_tolerance,
            "empty_numbers": self.empty_numbers,
            "bundle_size": self.bundle_size,
            "moments": self.scaler.moments,
            "encoder": encoder_state,
        }
        write_json(spark, f"{folder}/preprocessing.json", state)

    @property
    def n_numbers(self) -> int:
        """The number of numeric features, which occupy the leading vector slots."""
        return len(self.imputer.columns)

    @property
    def vectors(self) -> dict[str, VectorLayout]:
        """Layouts of the columns `encode` adds: one-hot `features`, and the tree input if different."""
        one_hot = VectorLayout(self.n_numbers, list(self.encoder.widths.values()))
        bundled = replace(one_hot, bundle_size=self.bundle_size)
        return {"features": one_hot, self.tree_input: bundled}

    @property
    def tree_input(self) -> str:
        """The name of the vector column used by tree models."""
        return "features" if self.bundle_size == 1 else "_bundles"

    def slot_names(self) -> DataFrame:
        """Return a lookup table from each feature vector `slot` to its `slot_name`."""
        indicators_df = self.encoder.slots.select(
            col("slot") + self.n_numbers, "slot_name"
        )
        numeric_slots = list(enumerate(self._number_names))
        schema = "slot int, slot_name string"
        return create_small_table(
            indicators_df.sparkSession, numeric_slots, schema
        ).union(indicators_df)

    def column_of(self, slot: int) -> str:
        """Return the name of the input column for a vector slot."""
        widths = dict.fromkeys(self.imputer.columns, 1) | dict(self.encoder.widths)
        return list(widths)[bisect_right(list(accumulate(widths.values())), slot)]

    def transform(self, df: DataFrame) -> DataFrame:
        """Impute missing numeric values in new data and add the feature vector columns."""
        return self.encode(self.fill(df))

    def fill(self, df: DataFrame) -> DataFrame:
        """Impute missing numeric values in new data from the training rows."""
        return self.imputer.transform(df, self.neighbour_tolerance)

    def encode(self, imputed_df: DataFrame) -> DataFrame:
        """Add the feature vector columns to imputed rows."""
        return self.assemble(
            self.condense(imputed_df, *map(quoted, imputed_df.columns))
        )

    def condense(self, imputed_df: DataFrame, *keep_cols: str | Column) -> DataFrame:
        """Select `keep_cols` and the compact inputs to `assemble`, which are cheap to shuffle."""
        encoded_df = self.encoder.with_slots(imputed_df, "_slots")
        return encoded_df.select(*keep_cols, self._z_scores().alias("_z"), "_slots")

    def assemble(self, condensed_df: DataFrame) -> DataFrame:
        """Build the feature vector columns from the output of `condense`."""
        z_scores, slots = col("_z"), col("_slots")
        vectors = {
            name: layout.vector(z_scores, slots)
            for name, layout in self.vectors.items()
        }
        return condensed_df.withColumns(vectors).drop("_z", "_slots")

    def cells(self, imputed_df: DataFrame, id_column: str) -> DataFrame:
        """Return the encoded values in long format, one row per ID and input column (`feature`).

        Numeric features have their `slot` and z-score. Categorical features have the value 1 and
        the slot of their active indicator, or a null slot if none is active.
        """
        is_numeric = col("column_no") < self.n_numbers
        indicator_slot = (
            get("_slots", col("column_no") - self.n_numbers) + self.n_numbers
        )
        columns = string_array([*self.imputer.columns, *self.encoder.widths])
        return (
            self.condense(imputed_df, id_column)
            .select("*", posexplode(columns).alias("column_no", "feature"))
            .select(
                id_column,
                "feature",
                when(is_numeric, col("column_no"))
                .otherwise(indicator_slot)
                .alias("slot"),
                when(is_numeric, get("_z", "column_no"))
                .otherwise(1.0)
                .alias("slot_value"),
            )
        )

    def with_slot_names(self, df: DataFrame) -> DataFrame:
        """Left join on `slot` to add `slot_name`, which is null for unknown slots."""
        return df.join(broadcast_if_small(self.slot_names()), "slot", "left")

    @property
    def _number_names(self) -> list[str]:
        return [f"num__{name}" for name in self.imputer.columns]

    def _z_scores(self) -> Column:
        return array(*map(self.scaler.z_score, self.imputer.columns)).cast(
            "array<double>"
        )
