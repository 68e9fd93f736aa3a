"""Per-feature audit trails for logistic model predictions, using only the saved model."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    get,
    inline,
    lit,
    struct,
    transform,
    when,
)

from loanlens.functions.numbers import snap_to_zero, number_array
from loanlens.functions.text import quoted
from loanlens.models.trained import TrainedModel
from loanlens.models.training import LOGISTIC
from loanlens.runtime import checkpoint_table

GIVEN = "given"
FILLED = "filled"
UNSEEN = "unseen"
AUDIT_TRAIL_SCHEMA = (
    "feature string, origin string, used_value double, attribution double, base_value double, "
    "log_odds double"
)


@dataclass(frozen=True)
class Auditor:
    """Computes feature attributions for a logistic model.

    `usual` holds each categorical column's mean log-odds contribution over the training set.
    Standardized numeric features contribute zero on average, and the vocabulary stores row counts
    per indicator, so the full training set serves as background data without being read.
    """

    model: TrainedModel
    usual: Mapping[str, float]

    @classmethod
    def of(cls, model: TrainedModel) -> Self:
        """Create an auditor for a logistic model.

        Tree models are unsupported because they need background data, which isn't saved.
        """
        if model.name != LOGISTIC:
            raise ValueError(
                f"An audit trail needs a {LOGISTIC} model, not {model.name}"
            )
        weighted_sum = F.sum(get(_indicator_weights(model), "slot") * col("n_loans"))
        sums = (
            model.preprocessor.encoder.slots.groupBy("feature")
            .agg(weighted_sum)
            .collect()
        )
        return cls(
            model, {name: total / sum(model.class_rows) for name, total in sorted(sums)}
        )

    @property
    def base_value(self) -> float:
        """The mean log-odds of the training rows."""
        return self.model.classifier.intercept + sum(self.usual.values())

    def trail(self, applications: DataFrame, carry_cols: Sequence[str]) -> DataFrame:
        """Return one row per application and input `feature`, along with `carry_cols`.

        `origin` is `filled` for a missing numeric value, `unseen` for a category with no indicator,
        and `given` otherwise. `used_value` is the numeric value before scaling. It is null for
        categorical features and for numeric features that were entirely null in training. An
        application's `attribution` values plus `base_value` sum to its `log_odds`.
        """
        preprocessor = self.model.preprocessor
        numeric_cols = [*preprocessor.imputer.columns, *preprocessor.empty_numbers]
        null_flags = array(*(col(quoted(name)).isNull() for name in numeric_cols))
        packed_df = checkpoint_table(applications).withColumn(
            "_kept", struct(*map(quoted, carry_cols))
        )
        imputed_df = preprocessor.fill(
            self.model.derive(packed_df).withColumn("_absent", null_flags)
        )
        weights = _indicator_weights(self.model)
        weighted_df = preprocessor.encoder.with_slots(imputed_df, "_slots").withColumn(
            "_weights", transform("_slots", lambda slot: get(weights, slot))
        )
        attributions = [
            self._number(index, name) for index, name in enumerate(numeric_cols)
        ]
        attributions += [
            self._category(*column) for column in enumerate(preprocessor.encoder.widths)
        ]
        base_value = lit(self.base_value)
        log_odds = aggregate("cells.attribution", base_value, lambda acc, x: acc + x)
        return (
            weighted_df.select("_kept", array(*attributions).alias("cells"))
            .withColumn("log_odds", log_odds)
            .select(
                "_kept.*", inline("cells"), base_value.alias("base_value"), "log_odds"
            )
            .withColumn("attribution", snap_to_zero(col("attribution")))
        )

    def _number(self, index: int, name: str) -> Column:
        origin = when(col("_absent")[index], FILLED).otherwise(GIVEN)
        if name in self.model.preprocessor.empty_numbers:
            return _attribution_struct(name, origin, lit(None), lit(0.0))
        weight = float(self.model.classifier.coefficients[index])
        attribution = weight * self.model.preprocessor.scaler.z_score(name)
        return _attribution_struct(name, origin, col(quoted(name)), attribution)

    def _category(self, index: int, name: str) -> Column:
        weight = col("_weights")[index]
        origin = when(weight.isNull(), UNSEEN).otherwise(GIVEN)
        return _attribution_struct(
            name, origin, lit(None), coalesce(weight, lit(0.0)) - self.usual[name]
        )


def _indicator_weights(model: TrainedModel) -> Column:
    return number_array(
        model.classifier.coefficients.toArray()[model.preprocessor.n_numbers :]
    )


def _attribution_struct(
    name: str, origin: Column, used_value: Column, attribution: Column
) -> Column:
    return struct(
        lit(name).alias("feature"),
        origin.alias("origin"),
        used_value.cast("double").alias("used_value"),
        attribution.alias("attribution"),
    )
