"""Numeric helpers that treat NaN as missing. Spark orders NaN above every number, so it must be removed early."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    greatest,
    isnan,
    least,
    lit,
    nanvl,
    sqrt,
    try_divide,
    when,
)

BASIS_POINTS = 10_000


def nan_to_null(value: Column) -> Column:
    """Replace NaN with null."""
    return when(~isnan(value), value)


def is_finite(value: Column) -> Column:
    """Check that a value is neither NaN nor infinite. Returns null for null input."""
    return F.abs(value) < float("inf")


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return when(is_finite(value), value)


def clip(value: Column, limit: float) -> Column:
    """Clip a value to ``[-limit, limit]``, replacing null and NaN with 0."""
    filled = nanvl(coalesce(value, lit(0.0)), lit(0.0))
    return greatest(lit(-limit), least(lit(limit), filled))


def move_bps(price: Column, base: Column) -> Column:
    """Return the change from ``base`` to ``price`` in basis points, or null if ``base`` is 0."""
    return (try_divide(price, base) - 1) * BASIS_POINTS


def difference_bps(difference: Column, base: Column) -> Column:
    """Return a price difference in basis points of ``base``, or null if ``base`` is 0."""
    return try_divide(BASIS_POINTS * difference, base)


def root_mean_square(value: Column) -> Column:
    """Return the root mean square of the values in a group."""
    return sqrt(avg(value * value))


def fraction_where(condition: Column) -> Column:
    """Return the fraction (0 to 1) of rows in a group that satisfy ``condition``."""
    return avg(condition.cast("int"))
