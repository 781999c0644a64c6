"""Set operations, and deduplication that reduces rows before the shuffle."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, struct


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, keeping duplicates."""
    return reduce(lambda left, right: left.unionByName(right), dfs)


def anti_join(df: DataFrame, existing_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Null-safe anti join of `df` against `existing_df`. Keys must be unique on each side."""
    join_condition = expr(
        " AND ".join(f"ours.`{name}` <=> known.`{name}`" for name in keys)
    )
    return df.alias("ours").join(
        existing_df.select(*keys).alias("known"), join_condition, "anti"
    )


def deduplicate_by_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep the first row per key, ordered by all other columns from left to right, nulls first.

    The result is deterministic regardless of input order. Using an aggregation means only one row
    per key and task is shuffled, and it also works on streaming DataFrames.
    """
    value_cols = [column for column in df.columns if column not in keys]
    deduplicated_df = df.groupBy(*keys).agg(F.min(struct(*value_cols)).alias("_first"))
    return deduplicated_df.select(*keys, "_first.*")
