"""Lending policy: application validation and decision rules based on default probability."""

import operator
from collections.abc import Collection
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_remove,
    bround,
    coalesce,
    element_at,
    expr,
    lit,
    size,
    when,
)

from loanlens.functions.numbers import total
from loanlens.settings import DECISION_THRESHOLD, Costs

# Required application fields and their valid ranges.
REQUIRED_RANGES = {
    "duration": "duration >= 1",
    "credit_amount": "credit_amount > 0",
    "age": "age >= 18",
}

# Risk bands from low to high, and the probability boundaries between them.
RISK_CATEGORIES = ("Low Risk", "Medium Risk", "High Risk", "Very High Risk")
RISK_EDGES = (0.15, 0.35, 0.60)

# Adverse action rules as (reason, required fields, condition), in the order shown on the notice.
ADVERSE_RULES = (
    ("High loan amount requested", {"credit_amount"}, "credit_amount > 10000"),
    ("Long loan duration", {"duration"}, "duration > 36"),
    ("Limited credit history (young applicant)", {"age"}, "age < 25"),
    ("High number of existing credits", {"existing_credits"}, "existing_credits > 3"),
    (
        "High debt-to-income ratio",
        {"credit_amount", "income"},
        "credit_amount / IF(income < 1, 1, income) > 0.3D",
    ),
)
FALLBACK_REASON = "Combined risk factors exceed threshold"


def has_valid_required_fields() -> Column:
    """Return whether all required fields are present and in range. Never returns null."""
    in_range = reduce(operator.and_, map(expr, REQUIRED_RANGES.values()))
    return coalesce(in_range, lit(False))


def prediction(probability: Column, threshold: float = DECISION_THRESHOLD) -> Column:
    """Return 1 if a default is predicted, otherwise 0."""
    return (probability >= threshold).cast("int")


def risk_band(probability: Column) -> Column:
    """Return the 1-based risk band index. A probability on a boundary falls in the higher band."""
    return 1 + total((probability >= edge).cast("int") for edge in RISK_EDGES)


def risk_band_name(band: Column) -> Column:
    """Map a risk band index to its name."""
    return element_at(lit(list(RISK_CATEGORIES)), band)


def risk_category(probability: Column) -> Column:
    """Map a probability to its risk band name."""
    return risk_band_name(risk_band(probability))


def decision_columns(
    probability: Column, threshold: float = DECISION_THRESHOLD
) -> list[Column]:
    """Build the decision output columns. Rounding affects only the displayed probability."""
    return [
        bround(probability, 4).alias("default_probability"),
        risk_category(probability).alias("risk_category"),
        lit(float(threshold)).alias("threshold"),
        prediction(probability, threshold).alias("prediction"),
    ]


def adverse_action_reasons(
    probability: Column, fields: Collection[str], threshold: float = DECISION_THRESHOLD
) -> Column:
    """Return the adverse action reasons for an application, whether or not it is declined.

    A rule never triggers if one of its inputs is null or is not in `fields`. An application above
    the threshold that triggers no rule gets the fallback reason.
    """
    reason_exprs = [
        when(expr(condition), reason).otherwise("")
        for reason, required_fields, condition in ADVERSE_RULES
        if required_fields.issubset(fields)
    ]
    # Avoid `array_compact`: Spark skips codegen for it and for its child expressions.
    triggered = array_remove(array(*reason_exprs).cast("array<string>"), "")
    needs_fallback = (size(triggered) == 0) & (probability > threshold)
    reasons = when(needs_fallback, lit([FALLBACK_REASON])).otherwise(triggered)
    return reasons.alias("adverse_action_reasons")


def misclassification_cost(
    false_negatives: Column, false_positives: Column, costs: Costs = Costs()
) -> Column:
    """Compute the total cost of missed defaults and declined good loans."""
    return (
        costs.false_negative * false_negatives + costs.false_positive * false_positives
    )
