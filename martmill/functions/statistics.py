"""Aggregate functions that safely handle empty, null and constant input."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    covar_pop,
    greatest,
    least,
    lit,
    stddev_pop,
    try_divide,
    when,
)


def weighted_mean(value_column: str, weight_column: str) -> Column:
    """Return the weighted mean of the non-null values, or null if there are none."""
    effective_weight = when(col(value_column).isNotNull(), col(weight_column))
    return try_divide(
        F.sum(col(value_column) * col(weight_column)), F.sum(effective_weight)
    )


def has_multiple_values(column: str) -> Column:
    """Return whether the group has at least two distinct non-null values.

    Variance is not a reliable test, as floating-point error can make it nonzero for constant input.
    """
    return coalesce(F.min(column) < F.max(column), lit(False))


def correlation_or_zero(x: str, y: str) -> Column:
    """Return the Pearson correlation of two non-null columns, or exactly 0.0 if it is undefined."""
    pearson = try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y))
    clamped = greatest(lit(-1.0), least(lit(1.0), pearson))
    return when(has_multiple_values(x) & has_multiple_values(y), clamped).otherwise(0.0)
