"""Column expressions for counts, fill rates and percentage formatting."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, concat, lit, raise_error, when

# Used in place of a computed percentage; see the two saturation formatters.
FULL_SATURATION = "100.00%"

_INT_MAX = 2**31 - 1


def fill_rate(filled: Column, total: Column) -> Column:
    """Return ``filled / total``, or 1.0 when ``total`` is 0, since no values are missing."""
    return when(total == 0, 1.0).otherwise(filled / total)


def format_exact_saturation(filled: Column, total: Column) -> Column:
    """Print the fill rate unrounded, like '66.66666666666666%'; no gaps at all is '100.00%'."""
    return when(filled == total, FULL_SATURATION).otherwise(
        _format_percent(filled / total * 100)
    )


def format_rounded_saturation(filled: Column, total: Column) -> Column:
    """Format the fill rate rounded to 2 decimals, e.g. '66.67%' or '100.0%'; '100.00%' if empty."""
    return when(total == 0, FULL_SATURATION).otherwise(
        _format_percent(F.round(filled / total * 100, 2))
    )


def _format_percent(value: Column) -> Column:
    return concat(value.cast("string"), lit("%"))


def finite(value: Column) -> Column:
    """Cast to double, replacing NaN and infinite values with null."""
    number = value.cast("double")
    return when(F.abs(number) < math.inf, number)


def exact(count: Column) -> Column:
    """Cast a count to decimal so that products of counts do not overflow or lose precision."""
    return count.cast("decimal(19,0)")


def meets_min_ratio(count: Column, total: Column, min_ratio: Fraction) -> Column:
    """Check whether ``count / total`` is at least ``min_ratio``, using exact arithmetic."""
    return exact(count) * min_ratio.denominator >= exact(total) * min_ratio.numerator


def sum_or_zero(count: Column | str) -> Column:
    """Sum counts, returning 0 instead of null when there are none."""
    return coalesce(F.sum(count), lit(0))


def checked_int(count: Column) -> Column:
    """Cast a count to a 32-bit integer, raising on overflow regardless of ANSI mode."""
    message = concat(lit("count does not fit a 32-bit integer: "), count.cast("string"))
    return when(count <= _INT_MAX, count.cast("int")).otherwise(raise_error(message))
