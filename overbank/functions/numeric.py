"""Numeric column expressions that safely handle NaN, infinity and division by zero."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    covar_pop,
    floor,
    greatest,
    least,
    lit,
    nanvl,
    sequence,
    stddev_pop,
    try_divide,
    when,
)

EPSILON = 1e-6


def is_finite(value: Column) -> Column:
    """Return whether a value is finite. NaN fails the check because Spark orders it above infinity."""
    return F.abs(value) < math.inf


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null.

    Referencing the value twice in the condition makes Spark evaluate it once and reuse it for the result.
    """
    return when((value > -math.inf) & (value < math.inf), value)


def to_int_or_null(value: Column) -> Column:
    """Cast a number to int, returning null if it has a fractional part or overflows."""
    return when(value % 1 == 0, value.try_cast("int"))


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide two columns, returning 0 if the denominator is 0 or either input is null."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def floor_div(value: Column, divisor: Column | int) -> Column:
    return floor(value / divisor)


def span(start: Column, end: Column, step: int = 1) -> Column:
    """Return the integers from ``start`` to ``end`` inclusive. An empty range is null, which explodes to no rows."""
    return when(start <= end, sequence(start, end, lit(step)))


def clip(value: Column, low: float, high: float) -> Column:
    """Clip a value to ``[low, high]``. Null and NaN become ``low``."""
    return least(greatest(nanvl(value, lit(low)), lit(low)), lit(high))


def clip_scale(value: Column, low: float, high: float) -> Column:
    """Clip a value to ``[low, high]`` and rescale to [0, 1]."""
    return (clip(value, low, high) - low) / max(high - low, EPSILON)


def threshold_label(value: Column, threshold: float) -> Column:
    """Return 1 for values at or above the threshold and 0 for values below it."""
    return (value >= threshold).cast("int")


def pearson(x: Column, y: Column) -> Column:
    """Aggregate the Pearson correlation over rows where both values are non-null. Return null if either is constant."""
    x, y = when(y.isNotNull(), x), when(x.isNotNull(), y)
    has_variance = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    return when(
        has_variance, try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y))
    )
