"""Arithmetic on doubles that may be NaN, infinite or zero."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import greatest, least, lit, rint, try_divide, when

HALF_A_CENT = 0.005


def is_finite(value: Column) -> Column:
    """Return false for NaN and infinities, and null for null. Spark orders NaN above infinity."""
    return F.abs(value) < float("inf")


def ieee_divide(dividend: Column, divisor: Column) -> Column:
    """Divide, returning signed infinity (NaN for 0 / 0) instead of failing on a zero divisor."""
    return when(divisor == 0, dividend * float("inf")).otherwise(
        try_divide(dividend, divisor)
    )


def round_to_cents(dollars: Column) -> Column:
    """Round to two decimal places so floating-point summation order cannot affect rankings.

    Spark's `round` converts via a decimal string, which is only needed near half-cent ties and
    for very large amounts.
    """
    cents = rint(dollars * 100)
    use_fast_path = (F.abs(dollars * 100 - cents) < 0.49) & (F.abs(dollars) < 1e11)
    return when(use_fast_path, cents / 100).otherwise(F.round(dollars, 2))


def relative_change(current: Column, previous: Column) -> Column:
    """Return the absolute change divided by `previous`, or null if `previous` is null or zero."""
    return try_divide(F.abs(current - previous), previous)


def sum_where(amount: Column, condition: Column) -> Column:
    """Sum `amount` over the rows in a group that match `condition`, returning zero if none do."""
    return F.sum(when(condition, amount).otherwise(0))


def clamp(value: Column, lower: float, upper: float) -> Column:
    """Clamp `value` to [`lower`, `upper`]. Null becomes `lower` and NaN becomes `upper`."""
    return least(greatest(value, lit(lower)), lit(upper))


def round_to_multiple(value: Column, step: float) -> Column:
    """Round `value` to the nearest multiple of `step`."""
    return rint(value / step) * step
