"""Exact integer arithmetic."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def floor_div(dividend: Column, divisor: Column | int) -> Column:
    """Floor-divide an integer by a positive divisor without converting to double."""
    divisor = F.lit(divisor)
    return F.call_function("div", dividend - F.pmod(dividend, divisor), divisor)


def percentage(part: Column, total: Column) -> Column:
    """Return ``part`` as a percentage of ``total``, rounded half up to two decimal places.

    Returns null if ``total`` is zero. Integer arithmetic avoids floating-point error: with
    doubles, 23 of 160 (exactly 14.375) would round to 14.37.
    """
    basis_points = F.when(total > 0, floor_div(part * 20000 + total, total * 2))
    return (basis_points.cast("decimal(5,0)") / 100).cast("decimal(5,2)")


def zero_if_null(count: Column | str) -> Column:
    return F.coalesce(count, F.lit(0))
