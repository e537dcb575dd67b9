"""Alternatives to built-in aggregates that round differently or fail on zero-variance data."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, covar_pop, sqrt, try_divide, var_pop, when
from pyspark.sql.types import DecimalType

# Spark adds 10 digits of precision to a decimal sum, so inputs up to precision 8 are summed as 64-bit integers.
_MAX_FAST_SUM_PRECISION = 8


def fast_sum(column: str, column_type: DecimalType) -> Column:
    """Sum a decimal column exactly, widening low-precision inputs as far as a 64-bit integer sum allows."""
    input_type = DecimalType(
        max(column_type.precision, _MAX_FAST_SUM_PRECISION), column_type.scale
    )
    return F.sum(col(column).cast(input_type))


def exact_mean(column: str, column_type: DecimalType) -> Column:
    """Compute the mean of a decimal column to four extra decimal places, rounded half away from zero.

    Spark computes ``avg`` of a low-precision decimal in floating point, which rounds some ties down.
    """
    return mean_from_sum(fast_sum(column, column_type), F.count(column), column_type)


def mean_from_sum(total: Column, count: Column, column_type: DecimalType) -> Column:
    """Compute :func:`exact_mean` from a sum and a count, returning null if the count is 0.

    The sum is downcast first because Spark reduces the quotient's scale for higher-precision inputs.
    Decimal division is slow, so it is skipped for the common case of single-row groups.
    """
    mean_type = DecimalType(column_type.precision + 4, column_type.scale + 4)
    quotient = try_divide(total.cast(DecimalType(20, column_type.scale)), count)
    return when(count == 1, total.cast(mean_type)).otherwise(quotient.cast(mean_type))


def sum_population(population_col: str) -> Column:
    """Sum a population column exactly, using a decimal to avoid bigint overflow."""
    return F.sum(col(population_col).cast(DecimalType(19, 0)))


def has_multiple_values(value: Column | str) -> Column:
    """Return true if the group has at least two distinct values."""
    return F.min(value) < F.max(value)


def pearson(x: Column | str, y: Column | str) -> Column:
    """Compute the Pearson correlation of two non-null columns.

    Unlike ``corr``, this returns null if either column has zero variance.
    """
    return try_divide(covar_pop(x, y), sqrt(var_pop(x) * var_pop(y)))
