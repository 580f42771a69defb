"""Numeric expressions with consistent handling of nulls, zero variance and empty groups."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    floor,
    lit,
    nanvl,
    pmod,
    try_divide,
    when,
)

from wattwarden.functions.columns import as_column


def finite_or_null(value: Column | str) -> Column:
    """Replace NaN and infinite values with null. Relies on Spark ordering NaN above all numbers."""
    return when(F.abs(value) < float("inf"), as_column(value))


def floor_div(dividend: Column | str, divisor: Column | int) -> Column:
    """Perform exact integer floor division. The divisor must be positive."""
    dividend = as_column(dividend)
    divisor = lit(divisor)
    return call_function("div", dividend - pmod(dividend, divisor), divisor)


def floor_fraction(total: Column | str, fraction: float) -> Column:
    """Compute ``floor(total * fraction)`` in decimal arithmetic, so 0.7 of 90 is 63, not 62."""
    return floor(as_column(total) * lit(Decimal(str(fraction)))).cast("bigint")


def percent(part: Column | str, total: Column | str) -> Column:
    """Return ``part`` as a percentage of ``total``, or null if ``total`` is 0."""
    return try_divide(100.0 * as_column(part), total)


def standardise(
    value: Column | str, mean: Column | str, stddev: Column | str
) -> Column:
    """Return the z-score, or null if the standard deviation is zero or null."""
    return try_divide(as_column(value) - as_column(mean), stddev)


def exceeds_threshold(score: Column | str, threshold: Column | float) -> Column:
    """Return whether the absolute score is strictly greater than the threshold; never null."""
    return coalesce(nanvl(F.abs(score), lit(0.0)) > threshold, lit(False))


def is_flagged(flag: Column | str) -> Column:
    """Return whether a boolean or 0/1 flag is set, treating null as false."""
    return as_column(flag).cast("int").eqNullSafe(1)


def severity(score: Column | str) -> Column:
    """Return the absolute score for ranking.

    The result is rounded to six decimal places so that floating-point noise does not break ties.
    """
    return F.round(F.abs(score), 6)


def residual(actual: Column | str, predicted: Column | str) -> Column:
    """Return the actual value minus the predicted value."""
    return as_column(actual) - as_column(predicted)


def minmax_range(
    data_min: Column | str = "data_min", data_max: Column | str = "data_max"
) -> Column:
    """Return the min-max scaler's range, replacing 0 with 1 so that constant series scale to 0."""
    data_range = as_column(data_max) - as_column(data_min)
    return when(data_range == 0, 1.0).otherwise(data_range)


def minmax_scale(
    value: Column | str,
    data_min: Column | str = "data_min",
    data_max: Column | str = "data_max",
) -> Column:
    """Apply min-max scaling to [0, 1]. Out-of-range values are not clipped."""
    return (as_column(value) - as_column(data_min)) / minmax_range(data_min, data_max)


def minmax_unscale(
    scaled: Column | str,
    data_min: Column | str = "data_min",
    data_max: Column | str = "data_max",
) -> Column:
    """Invert :func:`minmax_scale`."""
    return as_column(scaled) * minmax_range(data_min, data_max) + as_column(data_min)
