"""Rounding and safe division for monetary amounts stored as doubles."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import rint, signum, try_divide, when


def cents(amount: Column) -> Column:
    """Convert the amount to whole cents, rounding half away from zero.

    The result stays a double: whole numbers sum exactly in any order, large amounts do not
    overflow, and no decimal object is allocated per row.
    """
    scaled = amount * 100
    rounded = rint(scaled)
    is_tie = F.abs(scaled - rounded) == 0.5
    # Adding zero normalizes -0.0 to 0.0.
    return when(is_tie, scaled + signum(scaled) * 0.5).otherwise(rounded) + 0.0


def amount_ratio(amount: Column, base: Column) -> Column:
    """Return `amount / base`, or null if `base` is null or rounds to zero cents."""
    return when(cents(base) != 0, try_divide(amount, base))
