"""Numeric expressions that safely handle nulls, NaN, infinities and division by zero."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite(value: Column | str) -> Column:
    """Return true for finite values, false for NaN and infinities, and null for null."""
    # Spark orders NaN above infinity, so one comparison excludes both.
    return F.abs(value) < math.inf


def finite_or_null(col_name: str) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(is_finite(col_name), F.col(col_name))


def nan_safe_sum(col_name: str) -> Column:
    """Sum a column, ignoring nulls and NaN. Return 0 if no values remain."""
    return F.coalesce(F.sum(F.when(~F.isnan(col_name), F.col(col_name))), F.lit(0.0))


def sum_or_zero(value: Column | str) -> Column:
    """Sum a column of counts, returning 0 instead of null when there are no values."""
    return F.coalesce(F.sum(value), F.lit(0))


def relative_change(value: Column, baseline: Column) -> Column:
    """Return the relative change from ``baseline`` to ``value``, or null for a zero baseline."""
    return F.try_divide(value - baseline, baseline)


def array_mean(values: Column) -> Column:
    """Return the mean of an array of non-null values, summed left to right, or null if empty."""
    total = F.aggregate(values, F.lit(0.0), lambda acc, value: acc + value)
    return F.try_divide(total, F.size(values))


def format_whole_units(value: Column | str) -> Column:
    """Format a value as a whole number such as ``1,234,568``, rounding half to even."""
    return F.format_number(value, 0)
