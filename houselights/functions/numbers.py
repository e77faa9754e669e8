"""Exact arithmetic for money, rates and percentages."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def div(dividend: Column, divisor: Column | int) -> Column:
    """Perform integer division, truncating toward zero without an intermediate cast to double."""
    return F.call_function("div", dividend, F.lit(divisor))


def sum_or_zero(column: str | Column) -> Column:
    """Sum a column, returning 0 instead of null for empty or all-null input."""
    return F.coalesce(F.sum(column), F.lit(0))


def clamp_non_negative(column: str | Column) -> Column:
    """Replace negative and null values with 0."""
    return F.greatest(column, F.lit(0))


def cents_to_units(cents: Column) -> Column:
    """Convert cents to whole currency units, rounding half away from zero: 149 -> 1, 250 -> 3, -150 -> -2."""
    return div(cents, 100) + div(cents % 100, 50)


def rounded_quotient(dividend: Column, divisor: Column, scale: int) -> Column:
    """Divide two counts as decimals, rounding half away from zero. Return null if the divisor is 0.

    Decimals are used because floating-point error could round an exact tie, such as 0.00625, in either direction.
    """
    return F.round(
        F.try_divide(dividend.cast("decimal(19,0)"), divisor.cast("decimal(19,0)")),
        scale,
    )


def format_percent(numerator: Column, denominator: Column) -> Column:
    """Format a ratio as a percentage with five decimal places, e.g. 2 / 3 as ``66.66667%``."""
    percent = (rounded_quotient(numerator, denominator, 7) * 100).cast("decimal(24,5)")
    return F.concat(percent.cast("string"), F.lit("%"))
