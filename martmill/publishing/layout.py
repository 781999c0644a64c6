"""Inspect the physical row layout of a stored table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col, lit, regexp_extract

from martmill.operators.ordering import with_slice_offset

# Spark file names contain the task number, plus a counter for tasks that write multiple files.
_FILE_NUMBER_PATTERNS = (r"^part-(\d+)", r"[.-]c(\d+)\.")


def add_storage_positions(df: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Add each row's `file_name` and its 1-based `position` within its `group_cols` group.

    `df` must be a Parquet file scan. Positions are derived from file order and row index rather
    than by sorting the data, so they reflect the physical storage order.
    """
    file_name = col("_metadata.file_name")
    file_numbers = [
        regexp_extract(file_name, pattern, 1).cast("int")
        for pattern in _FILE_NUMBER_PATTERNS
    ]
    indexed_df = df.select(
        "*",
        file_name.alias("file_name"),
        array(*file_numbers).alias("_file"),
        col("_metadata.row_index").alias("_index"),
    )
    position = coalesce("_before", lit(0)) + col("_index") + 1
    return with_slice_offset(indexed_df, "_file", lit(1), "_before", group_cols).select(
        *df.columns, position.alias("position"), "file_name"
    )
