"""Feature engineering: lending ratios, age groups and log transforms of skewed columns.

All data-dependent state is fitted once, so a row's features don't depend on the rest of its batch.
"""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit, sqrt, try_divide, when

from loanlens.functions import lending
from loanlens.operators.cleaning import parse_double
from loanlens.operators.ordering import exact_quantiles, value_counts
from loanlens.operators.reshape import unpivot_columns, numeric_columns, with_null_row
from loanlens.runtime import run_concurrently
from loanlens.settings import FeatureSettings, from_mapping

logger = logging.getLogger(__name__)

# Candidate column names for each feature and input role. The first one in the table is used.
AMOUNT_NAMES = ("credit_amount", "loan_amount", "amount")
DURATION_NAMES = ("duration", "term", "installment_rate")
DEFAULT_INPUT_CANDIDATES = {
    "dti_ratio": {
        "debt": ("existing_debt", "debt", "credit_amount"),
        "income": ("income", "annual_income", "personal_status"),
        "loan": ("loan_amount", "credit_amount", "duration"),
    },
    "utilization_ratio": {
        "balance": ("balance", "existing_credits", "credit_amount"),
        "limit": ("credit_limit", "limit", "credit_amount"),
    },
    "loan_burden": {
        "amount": AMOUNT_NAMES,
        "duration": DURATION_NAMES,
        "income": ("income", "annual_income"),
    },
    "burden_unfilled": {"amount": AMOUNT_NAMES, "duration": DURATION_NAMES},
    "monthly_burden": {"amount": AMOUNT_NAMES, "duration": DURATION_NAMES},
    "age_group": {"age": ("age", "age_years")},
}


@dataclass(frozen=True)
class FeatureModel:
    """The fitted feature engineering stage.

    `inputs` maps each feature's roles to columns, `skipped` holds the skip reasons, `medians` the
    median amounts used to scale burden features, and `logged` the skewed columns to log-transform.
    """

    settings: FeatureSettings
    inputs: Mapping[str, Mapping[str, str]]
    skipped: Mapping[str, str]
    medians: Mapping[str, float | None]
    logged: Sequence[str]

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        settings: FeatureSettings = FeatureSettings(),
        with_logs: bool = True,
    ) -> Self:
        """Fit on a DataFrame that contains only input columns, with no id or label columns."""
        inputs, skipped = {}, {}
        for feature in settings.derive:
            roles = _resolve_inputs(feature, df.columns, settings)
            if skip_reason := _get_skip_reason(feature, roles):
                logger.warning("Skipping %s: %s", feature, skip_reason)
                skipped[feature] = skip_reason
            else:
                inputs[feature] = roles
        log_candidates = (
            numeric_columns(df, exclude=DEFAULT_INPUT_CANDIDATES) if with_logs else []
        )
        medians, log_columns = run_concurrently(
            df.sparkSession,
            [
                lambda: _median_amounts(df, inputs),
                lambda: _skewed_columns(df, log_candidates, settings.skew_threshold),
            ],
        )
        return cls(settings, inputs, skipped, medians, log_columns)

    @classmethod
    def from_state(cls, state: Mapping) -> Self:
        """Restore a model from the dict returned by `state`."""
        return cls(
            **{**state, "settings": from_mapping(FeatureSettings, state["settings"])}
        )

    def state(self) -> dict:
        """Return the fitted state as a dict."""
        return asdict(self)

    @property
    def names(self) -> list[str]:
        """The columns that `transform` adds."""
        return [*self.inputs, *(f"log_{name}" for name in self.logged)]

    def transform(self, df: DataFrame) -> DataFrame:
        """Append the features in a single projection."""
        derived_features = [self._derive(feature, df) for feature in self.inputs]
        log_features = [
            lending.log_scale(parse_double(df, name)) for name in self.logged
        ]
        return df.withColumns(dict(zip(self.names, derived_features + log_features)))

    def report(self) -> list[tuple[str, bool, str]]:
        """Return a (name, is_derived, inputs or skip reason) tuple for each feature."""
        derived_rows = [
            (feature, True, ", ".join(f"{role}={name}" for role, name in roles.items()))
            for feature, roles in self.inputs.items()
        ]
        log_rows = [(f"log_{name}", True, f"value={name}") for name in self.logged]
        return (
            derived_rows
            + log_rows
            + [(feature, False, reason) for feature, reason in self.skipped.items()]
        )

    def _derive(self, feature: str, df: DataFrame) -> Column:
        inputs = {
            role: parse_double(df, name) for role, name in self.inputs[feature].items()
        }
        median = self.medians.get(feature)
        match feature:
            case "dti_ratio":
                debts = [inputs[role] for role in ("debt", "loan") if role in inputs]
                return lending.dti_ratio(debts, inputs["income"])
            case "utilization_ratio":
                return lending.utilization_ratio(inputs["balance"], inputs["limit"])
            case "loan_burden":
                scale = inputs.get("income", lit(median or 1.0))
                return lending.loan_burden(inputs["amount"], inputs["duration"], scale)
            case "burden_unfilled":
                return lending.nullable_loan_burden(
                    inputs["amount"], inputs["duration"], lit(median)
                )
            case "monthly_burden":
                return lending.monthly_burden(inputs["amount"], inputs["duration"])
            case _:
                edges = self.settings.age_edges
                labels = self.settings.age_labels
                return lending.age_group(inputs["age"], edges, labels)


def skew_screen(
    df: DataFrame,
    columns: Sequence[str],
    threshold: float = FeatureSettings.skew_threshold,
) -> DataFrame:
    """Compute each column's bias-corrected skewness and flag magnitudes above `threshold`."""
    n = count("value").cast("double")
    corrected = try_divide(F.skewness("value") * sqrt(n * (n - 1)), n - 2)
    is_constant = F.min("value") == F.max("value")
    skewness = when(n < 3, lit(None)).when(is_constant, 0.0).otherwise(corrected)
    stats_df = (
        unpivot_columns(with_null_row(df), columns)
        .groupBy("feature")
        .agg(count("value").alias("n_present"), skewness.alias("skewness"))
    )
    is_selected = coalesce(F.abs("skewness") > threshold, lit(False))
    return stats_df.withColumn("is_selected", is_selected)


def _resolve_inputs(
    feature: str, columns: Sequence[str], settings: FeatureSettings
) -> dict[str, str]:
    if feature not in DEFAULT_INPUT_CANDIDATES:
        raise ValueError(
            f"Unknown feature {feature!r}; choose from {', '.join(DEFAULT_INPUT_CANDIDATES)}"
        )
    configured = {
        role: name for role, name in settings.inputs.get(feature, {}).items() if name
    }
    if unknown_roles := sorted(
        configured.keys() - DEFAULT_INPUT_CANDIDATES[feature].keys()
    ):
        raise ValueError(f"{feature} has no input called {', '.join(unknown_roles)}")
    if missing_columns := sorted(set(configured.values()) - set(columns)):
        raise ValueError(
            f"The table lacks {', '.join(missing_columns)}, configured for {feature}"
        )

    roles = {}
    for role, candidates in DEFAULT_INPUT_CANDIDATES[feature].items():
        if name := configured.get(role) or next(
            filter(columns.__contains__, candidates), None
        ):
            roles[role] = name
    if feature == "dti_ratio" and roles.get("loan") == roles.get("debt"):
        roles.pop("loan", None)
    if feature == "loan_burden" and settings.burden_by_median:
        roles.pop("income", None)
    return roles


def _get_skip_reason(feature: str, roles: Mapping[str, str]) -> str | None:
    required_roles = set(DEFAULT_INPUT_CANDIDATES[feature])
    if feature == "dti_ratio":
        required_roles.remove("loan" if "debt" in roles else "debt")
    if feature == "loan_burden":
        required_roles.remove("income")
    if missing_roles := sorted(required_roles - roles.keys()):
        return f"no column for {', '.join(missing_roles)}"
    if feature == "utilization_ratio" and roles["balance"] == roles["limit"]:
        return f"balance and limit would both be {roles['limit']}"
    return None


def _median_amounts(
    df: DataFrame, inputs: Mapping[str, Mapping[str, str]]
) -> dict[str, float]:
    amounts = {}
    if "loan_burden" in inputs and "income" not in inputs["loan_burden"]:
        amounts["loan_burden"] = lending.or_zero(
            parse_double(df, inputs["loan_burden"]["amount"])
        )
    if "burden_unfilled" in inputs:
        amounts["burden_unfilled"] = parse_double(
            df, inputs["burden_unfilled"]["amount"]
        )
    if not amounts:
        return {}
    counts_df = value_counts(
        unpivot_columns(df.withColumns(amounts), list(amounts)), ["feature"]
    )
    quantiles_df = exact_quantiles(counts_df, ["feature"], parts=2)
    return {row.feature: row.quantiles[1] for row in quantiles_df.collect()}


def _skewed_columns(
    df: DataFrame, columns: Sequence[str], threshold: float
) -> list[str]:
    if not columns:
        return []
    skew_stats = skew_screen(df, columns, threshold).collect()
    selected = {row.feature for row in skew_stats if row.is_selected}
    return [name for name in columns if name in selected]
