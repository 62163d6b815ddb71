"""Exact arithmetic on counts, avoiding floating-point error in thresholds and rounding."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def floor_div(dividend: Column, divisor: Column | int) -> Column:
    """Divide by a positive integer divisor, rounding towards negative infinity."""
    divisor = F.lit(divisor)
    return F.call_function("div", dividend - F.pmod(dividend, divisor), divisor)


def to_wide_decimal(value: Column) -> Column:
    """Cast an integer to a 38-digit decimal, for products of counts that overflow 64 bits."""
    return value.cast("decimal(38, 0)")


def percent(part: Column, total: Column) -> Column:
    """Return ``100 * part / total`` rounded half up to two decimals, or null if ``total`` is 0."""
    basis_points = floor_div(part * 20_000 + total, F.nullif(total, F.lit(0)) * 2)
    return basis_points / 100.0


def sum_where(condition: Column, count_col: str) -> Column:
    """Sum a pre-aggregated count over rows matching the condition, returning 0 if none match."""
    return F.coalesce(F.sum(F.when(condition, F.col(count_col))), F.lit(0))
