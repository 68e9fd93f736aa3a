"""Per-loan lending metrics. A null or zero denominator always yields null."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, log1p, try_divide, when

from loanlens.functions.numbers import clip, total
from loanlens.settings import AGE_EDGES, AGE_LABELS

MAX_DTI = 1.0
MAX_UTILIZATION = 1.5


def default_flag(loan_class: Column, default_class: str = "bad") -> Column:
    """Return 1 if the class exactly matches `default_class`, otherwise 0 (including for null)."""
    return loan_class.eqNullSafe(default_class).cast("int")


def dti_ratio(debts: Sequence[Column], income: Column) -> Column:
    """Compute the debt-to-income ratio, capped at 1. Null debts are treated as 0."""
    return clip(try_divide(total(map(or_zero, debts)), income), high=MAX_DTI)


def utilization_ratio(balance: Column, limit: Column) -> Column:
    """Compute credit utilization, clipped to [0, 1.5]. A null balance is treated as 0."""
    return clip(try_divide(or_zero(balance), limit), 0.0, MAX_UTILIZATION)


def loan_burden(amount: Column, duration: Column, scale: Column) -> Column:
    """Compute `amount * duration / scale`, where `scale` is an income or a typical amount.

    A null amount is treated as 0 and a null duration as 1.
    """
    return try_divide(or_zero(amount) * coalesce(duration, lit(1.0)), scale)


def nullable_loan_burden(amount: Column, duration: Column, scale: Column) -> Column:
    """Like `loan_burden`, but return null if the amount or duration is null."""
    return try_divide(amount * duration, scale)


def monthly_burden(amount: Column, duration: Column) -> Column:
    """Compute the monthly repayment, excluding interest."""
    return try_divide(amount, duration)


def age_group(
    age: Column, edges: Sequence[float] = AGE_EDGES, labels: Sequence[str] = AGE_LABELS
) -> Column:
    """Return the label of the right-closed bin containing `age`, or null if out of range."""
    if len(edges) != len(labels) + 1 or list(edges) != sorted(set(edges)):
        raise ValueError(
            "Age groups need ascending edges, one more than there are labels"
        )
    group = when(age <= edges[0], lit(None))
    for upper, label in zip(edges[1:], labels):
        group = group.when(age <= upper, label)
    return group


def log_scale(value: Column) -> Column:
    """Apply ln(1 + x) to reduce right skew. Negative values are treated as 0."""
    return log1p(clip(value, low=0.0))


def or_zero(value: Column) -> Column:
    """Replace a null amount with 0."""
    return coalesce(value, lit(0.0))
