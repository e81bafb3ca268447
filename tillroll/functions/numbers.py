"""Numeric expressions that keep results independent of floating-point summation order."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    exp,
    greatest,
    least,
    lit,
    rint,
    sequence,
    signum,
    try_divide,
    when,
)

FLOAT_TOLERANCE = 1e-6

_MONEY_SCALE_FACTOR = 10_000
_ERF_TERMS = 150
_ERF_SATURATION_THRESHOLD = 6.0


def sql_double(value: float) -> str:
    """Format ``value`` as an exact SQL double. Long expressions are much faster to build as SQL than as Columns."""
    return f"double('{float(value)!r}')"


def round_money(amount: Column | str) -> Column:
    """Round a summed amount to 4 decimal places so that equal sums compare as equal.

    Values within floating-point error of a rounding tie are rounded away from zero, regardless of summation order.
    """
    scaled_amount = (
        col(amount) if isinstance(amount, str) else amount
    ) * _MONEY_SCALE_FACTOR
    return rint(scaled_amount + signum(scaled_amount) * 1e-5) / _MONEY_SCALE_FACTOR


def snap_to_zero(value: Column) -> Column:
    """Replace near-zero values left by floating-point cancellation with exactly 0."""
    return when(F.abs(value) < FLOAT_TOLERANCE, 0.0).otherwise(value)


def is_finite(value: Column) -> Column:
    """Check that ``value`` is neither NaN nor infinite. Relies on Spark ordering NaN above infinity."""
    return (value > -math.inf) & (value < math.inf)


def percent(part: Column, total: Column) -> Column:
    """Return ``part`` as a percentage of ``total``, or null if ``total`` is 0."""
    return try_divide(100.0 * part, total)


def sum_or_zero(value: Column | str) -> Column:
    """Sum ``value``, returning 0 instead of null for empty or all-null input."""
    return coalesce(F.sum(value), lit(0))


def two_sided_p(z: Column) -> Column:
    """Return the two-sided p-value: twice the standard normal upper tail at ``z``, capped at 1.

    Spark has no ``erf``, so it is computed from a series of positive terms, with an absolute error of about 1e-15.
    """
    x = least(greatest(z, lit(0.0)) / math.sqrt(2), lit(_ERF_SATURATION_THRESHOLD))
    term_indices = sequence(lit(_ERF_TERMS), lit(1))
    series = aggregate(
        term_indices, lit(1.0), lambda acc, n: 1 + acc * 2 * x * x / (2 * n + 1)
    )
    erf = 2 / math.sqrt(math.pi) * x * exp(-x * x) * series
    return when(z.isNotNull(), greatest(1 - erf, lit(0.0)))
