"""Skew-aware joins between a large DataFrame and lookup tables of any size."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import Literal, get_args

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    spark_partition_id,
)

from martmill.operators.naming import unique_column_name
from martmill.operators.scratch import materialize, materialize_if_needed
from martmill.operators.sizing import is_broadcastable, get_shuffle_partitions
from martmill.operators.skew import HotKeys, find_hot_keys

# Join types whose result is unaffected by replicating lookup rows across tasks.
JoinType = Literal["inner", "left", "anti"]


@dataclass(frozen=True)
class Lookup:
    """A lookup table and its join keys (`on`), which must have the same names on both sides.

    With `null_safe`, null keys match each other; otherwise they never match.
    """

    table: DataFrame
    on: Sequence[str]
    null_safe: bool = False


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if `df` is small enough; otherwise leave it to be shuffled."""
    return broadcast(df) if is_broadcastable(df) else df


def look_up(
    df: DataFrame,
    *lookups: Lookup,
    how: JoinType = "inner",
    spread_by: Sequence[str | Column] = (),
    row_count: int | None = None,
) -> DataFrame:
    """Join each lookup table to `df`, or keep only the unmatched rows for an anti join.

    Small tables use a broadcast join and the rest use a shuffle join. In a shuffle join, hot keys
    are salted and the matching lookup row is replicated to each salt bucket. The salt is derived
    from `spread_by`, or from all columns by default. All join keys must be columns of `df` itself.
    Prune unneeded columns on both sides before calling. Pass `row_count`, if known, to save a scan
    of `df` during hot key detection.
    """
    if how not in get_args(JoinType):
        raise ValueError(f"how must be one of {get_args(JoinType)}, not {how!r}")
    small, large = [], []
    for lookup in lookups:
        if is_broadcastable(lookup.table):
            small.append(lookup)
        else:
            # A table derived from large inputs may be broadcastable once materialized.
            table = materialize_if_needed(lookup.table)
            (small if is_broadcastable(table) else large).append(
                replace(lookup, table=table)
            )

    hot_keys = []
    if large:
        df = materialize_if_needed(df)
        hot_keys = find_hot_keys(df, [lookup.on for lookup in large], row_count)
    hash_col = unique_column_name(df, "row_hash")
    if any(hot_keys):
        # The partition ID spreads exact duplicates and, unlike a random salt, is stable on retry.
        df = df.withColumn(
            hash_col, F.hash(spark_partition_id(), *spread_by or df.columns)
        )
    for lookup in small:
        df = _join_lookup(df, replace(lookup, table=broadcast(lookup.table)), how)
    for lookup, lookup_hot_keys in zip(large, hot_keys):
        df = _salted_join(df, lookup, lookup_hot_keys, how, hash_col)
    return df.drop(hash_col) if any(hot_keys) else df


def build_membership_lookup(
    df: DataFrame,
    column: str,
    members_df: DataFrame,
    non_members_df: DataFrame | None = None,
) -> tuple[Lookup, Column]:
    """Return a lookup to left-join to `df` and a post-join membership predicate for `column`.

    `members_df` must have a single column of distinct values. If it is too large to broadcast, the
    lookup holds the non-member values of `column` instead. There are usually few of those, and
    finding them shuffles distinct values rather than full rows. Pass them as `non_members_df` to
    avoid scanning `df`. Null is never a member.
    """
    flag_col = f"_marked_{column}"
    lookup_df = members_df.toDF(column)
    is_member = col(flag_col).isNotNull()
    if not is_broadcastable(lookup_df):
        if non_members_df is None:
            lookup_df = df.select(column).distinct().join(lookup_df, column, "anti")
        else:
            # A small subset of a large table is estimated as large until it is materialized.
            lookup_df = materialize(non_members_df.toDF(column))
        is_member = col(column).isNotNull() & col(flag_col).isNull()
    return Lookup(lookup_df.withColumn(flag_col, lit(True)), [column]), is_member


def _salted_join(
    df: DataFrame, lookup: Lookup, hot_keys: HotKeys, how: JoinType, hash_col: str
) -> DataFrame:
    table, join_keys, salt_col = lookup.table, lookup.on, unique_column_name(df, "salt")
    if hot_keys:
        # Cast first: equal values only have equal hashes if their data types match.
        buckets = hot_keys.parts(
            *[col(c).try_cast(df.schema[c].dataType) for c in join_keys]
        )
        df = df.withColumn(salt_col, pmod(hash_col, buckets))
        table = table.withColumn(salt_col, explode(sequence(lit(0), buckets - 1)))
        join_keys = [*join_keys, salt_col]
    if is_broadcastable(lookup.table, parts=get_shuffle_partitions(df.sparkSession)):
        # Each partition of the lookup table fits in memory, so a hash join avoids the sort.
        table = table.hint("shuffle_hash")
    return _join_lookup(df, replace(lookup, table=table, on=join_keys), how).drop(
        salt_col
    )


def _join_lookup(df: DataFrame, lookup: Lookup, how: JoinType) -> DataFrame:
    if not lookup.null_safe:
        return df.join(lookup.table, list(lookup.on), how)
    aliases = {name: unique_column_name(df, f"lookup_{name}") for name in lookup.on}
    condition = expr(
        " AND ".join(f"`{left}` <=> `{right}`" for left, right in aliases.items())
    )
    return df.join(lookup.table.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )
