"""Aggregates that return null, rather than NaN or an error, when a statistic is undefined."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    covar_pop,
    greatest,
    least,
    lit,
    stddev_pop,
    try_divide,
    when,
)

# Means of identical readings can differ by floating-point error, so a range below this is treated as constant.
ROUNDING_TOLERANCE = 1e-9


def has_variation(values: Column | str, min_range: float = 0.0) -> Column:
    """Return whether a group's values are non-constant and span at least ``min_range``."""
    value_range = F.max(values) - F.min(values)
    return (value_range > 0) & (value_range >= min_range)


def correlation(
    x: Column | str, y: Column | str, constant_below: float = ROUNDING_TOLERANCE
) -> Column:
    """Return the Pearson correlation coefficient, or null if either column is constant or not finite."""
    coefficient = try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y))
    is_defined = (
        has_variation(x, constant_below)
        & has_variation(y, constant_below)
        & is_finite(coefficient)
    )
    return when(is_defined, clip(coefficient, -1.0, 1.0))


def is_finite(value: Column) -> Column:
    return F.abs(value) < float("inf")


def clip(value: Column, low: float, high: float) -> Column:
    """Clamp a non-null value to the range ``[low, high]``."""
    return greatest(lit(low), least(lit(high), value))
