"""Parsing and arithmetic helpers that return null instead of failing, regardless of ANSI mode."""

import json
import math
import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    exp,
    expr,
    from_json,
    greatest,
    length,
    lit,
    regexp_extract,
    regexp_replace,
    rtrim,
    shiftrightunsigned,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from loanlens.functions.text import quoted

# A plain cast would also accept "12d", "0x1p3", "NaN" and "Infinity".
DECIMAL_PATTERN = (
    r"\A *+[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+ *+\z"
)

ZERO_TOLERANCE = 1e-9


def parse_number(text: Column) -> Column:
    """Parse a decimal string as a finite double. Return null for any other input."""
    value = text.try_cast("double")
    return when(text.rlike(DECIMAL_PATTERN) & (F.abs(value) < math.inf), value)


def is_infinite(name: str) -> Column:
    """Return true where a numeric column is positive or negative infinity."""
    return F.abs(col(quoted(name)).cast("double")) == math.inf


def parse_integer(text: Column) -> Column:
    """Parse an integer-valued decimal string, such as `24.0`, as a 64-bit integer.

    The digits are checked directly, since a double would round `0.99999999999999999` to 1. After
    applying the exponent, the last nonzero digit must come before the decimal point.
    """
    digits = regexp_replace(text, r"[eE].*|[^0-9]", "")
    n_significant = length(rtrim(digits, lit("0")))
    n_integer_digits = length(regexp_extract(text, r"\A[ +-]*+([0-9]*+)", 1))
    exponent = regexp_extract(text, r"[eE]([+-]?[0-9]+)", 1).try_cast("double")
    is_integer = n_significant <= greatest(
        n_integer_digits + zeroifnull(exponent), lit(0)
    )
    return when(text.rlike(r"\A[0-9]++\z"), text.try_cast("bigint")).when(
        text.rlike(DECIMAL_PATTERN) & is_integer,
        text.try_cast("decimal(20,0)").try_cast("bigint"),
    )


def clip(value: Column, low: float = -math.inf, high: float = math.inf) -> Column:
    """Clip a value to [low, high]. Unlike `least` and `greatest`, this preserves nulls."""
    return when(value < low, low).when(value > high, high).otherwise(value)


def safe_divide(
    numerator: Column, denominator: Column, fallback: float = 0.0
) -> Column:
    """Divide, returning `fallback` if the denominator is zero or either operand is null."""
    return coalesce(try_divide(numerator, denominator), lit(fallback))


def snap_to_zero(value: Column) -> Column:
    """Set values within `ZERO_TOLERANCE` of zero to 0, removing floating-point rounding error."""
    return when(F.abs(value) < ZERO_TOLERANCE, 0.0).otherwise(value)


def total(values: Iterable[Column]) -> Column:
    """Sum columns row-wise, from left to right."""
    return reduce(operator.add, values, lit(0))


def number_array(values: Iterable[float]) -> Column:
    """Build a constant double array of any length, sent to the JVM as a single literal."""
    return from_json(lit(json.dumps(list(map(float, values)))), "array<double>")


def steady_mean(name: str) -> Column:
    """Compute a column's mean, clipped to [min, max] so it is exact for a constant column."""
    column = quoted(name)
    return expr(f"greatest(min({column}), least(avg({column}), max({column})))")


def deterministic_uniform(key: Column | str) -> Column:
    """Hash a key to a uniform value in [0, 1), so that retries produce the same result."""
    return shiftrightunsigned(xxhash64(lit("draw"), key), 11) / 2.0**53


def sigmoid(log_odds: Column) -> Column:
    """Convert log-odds to a probability."""
    return 1 / (1 + exp(-log_odds))
