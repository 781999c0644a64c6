"""String predicates and key encoding. Strings compare exactly, with no trimming or case folding."""

from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, concat_ws, lit, replace


def all_non_empty(*columns: str) -> Column:
    """Return a filter condition that all the string columns are non-null and non-empty."""
    return reduce(and_, [col(name) != "" for name in columns])


def present(*columns: str) -> Column:
    """Return true if all the columns are non-null, and false otherwise."""
    return reduce(and_, [col(name).isNotNull() for name in columns])


def composite_key(*columns: str) -> Column:
    """Concatenate the columns with ':', escaping the values to prevent key collisions.

    '%' becomes '%25', ':' becomes '%3A' and null becomes '%00'.
    """
    return concat_ws(":", *[_escape_key_part(name) for name in columns])


def _escape_key_part(column: str) -> Column:
    escaped = replace(col(column).cast("string"), lit("%"), lit("%25"))
    return coalesce(replace(escaped, lit(":"), lit("%3A")), lit("%00"))
