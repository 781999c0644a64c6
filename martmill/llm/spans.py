"""Column expressions over arrays of spans: structs with a `start` and an exclusive `end`.

Sorting the starts and ends independently pairs each end with the next start. The pairs whose start
is greater than the end are exactly the uncovered gaps, regardless of how the spans overlap.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    concat,
    lit,
    sort_array,
    struct,
    zip_with,
)


def gaps_between(spans: Column, length: Column) -> Column:
    """Return the sorted, non-empty intervals of `0..length` that are not covered by any span."""
    starts = concat(array(lit(0)), sort_array(spans["end"]))
    ends = concat(sort_array(spans["start"]), array(length))
    gaps = zip_with(
        starts, ends, lambda start, end: struct(start.alias("start"), end.alias("end"))
    )
    return F.filter(gaps, lambda gap: gap.end > gap.start)


def merge_spans(spans: Column) -> Column:
    """Merge overlapping and adjacent spans, and return them in sorted order."""
    max_end = array_max(spans["end"])
    return gaps_between(gaps_between(spans, max_end), max_end)
