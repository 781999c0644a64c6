"""Keyed table definitions, with key profiling and validation."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, count_if, desc, when
from pyspark.sql.types import StructType

from martmill.functions.text import present
from martmill.operators.sizing import fits_one_task


class DuplicateKeyError(ValueError):
    """Raised when multiple rows share a key, since a keyed store could keep only one of them."""


@dataclass(frozen=True, kw_only=True)
class KeyedTable:
    """A table with one row per `key`.

    The first key column is the partition column. The others sort rows within a partition, ascending
    unless listed in `descending`. Set `bucketed` to use hash buckets when the partition column's
    cardinality is too high for one directory per value.
    """

    name: str
    schema: StructType
    key: tuple[str, ...]
    descending: tuple[str, ...] = ()
    bucketed: bool = False

    @property
    def partition_column(self) -> str:
        """The column that the table is partitioned by."""
        return self.key[0]

    @property
    def folder_column(self) -> str:
        """The derived column that holds the partition directory name."""
        return f"{self.partition_column}_partition"

    def key_order(self) -> list[Column]:
        """Return the sort expressions that define the storage order."""
        return [
            desc(name) if name in self.descending else asc(name) for name in self.key
        ]


def profile_keys(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return a one-row profile of null keys, duplicate keys and partition statistics.

    The partition statistics exclude rows with a null key column.
    """
    key_not_null = present(*key)
    key_counts_df = df.groupBy(*key).agg(F.count("*").alias("rows"))
    partition_counts_df = key_counts_df.groupBy(key[0]).agg(
        F.sum("rows").alias("rows"),
        F.sum(when(key_not_null, col("rows")).otherwise(0)).alias("keyed_rows"),
        count_if(key_not_null).alias("keys"),
    )
    metrics = {
        "row_count": F.sum("rows"),
        "null_key_rows": F.sum(col("rows") - col("keyed_rows")),
        "duplicate_rows": F.sum(col("keyed_rows") - col("keys")),
        "partitions_count": count_if(col("keys") > 0),
        "largest_partition_rows": F.max("keyed_rows"),
    }
    profile_df = partition_counts_df.agg(
        *[expr.alias(name) for name, expr in metrics.items()]
    ).fillna(0)
    return profile_df.withColumn(
        "publishable", F.expr("null_key_rows = 0 AND duplicate_rows = 0")
    )


def validate_keys(table: KeyedTable, df: DataFrame) -> int:
    """Return the number of rows with a null key column. Raise `DuplicateKeyError` on duplicates."""
    keys_df = df.select(*table.key)
    key_counts_df = (
        (keys_df.coalesce(1) if fits_one_task(keys_df) else keys_df)
        .groupBy(*table.key)
        .count()
    )
    key_not_null = present(*table.key)
    count = col("count")
    duplicate_count, null_key_count = key_counts_df.agg(
        F.sum(when(key_not_null, count - 1)), F.sum(when(~key_not_null, count))
    ).first()
    if duplicate_count:
        key_names = ", ".join(table.key)
        raise DuplicateKeyError(
            f"{table.name}: {duplicate_count} rows repeat a key of {key_names}"
        )
    return null_key_count or 0
