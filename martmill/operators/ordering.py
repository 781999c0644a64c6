"""Distributed row numbers, ranks and running sums over an entire table.

An unpartitioned window moves every row to a single task, so these operators only use one on input
known to be small. Larger input is range-partitioned, each partition (a "slice" in column names) is
processed by its own task, and a table with one row per partition supplies the cumulative offsets.

Range boundaries can change between evaluations, so the partitioned rows are materialized before
anything is derived from them.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    desc,
    lag,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    when,
    zeroifnull,
)

from martmill.operators.scratch import materialize, materialize_if_needed
from martmill.operators.sizing import fits_one_task, estimate_task_count

SortOrder = Sequence[str | Column]

# `monotonically_increasing_id` stores the row index within a partition in its lowest 33 bits.
_ROW_IN_PARTITION_MASK = (1 << 33) - 1


def with_row_number(
    df: DataFrame,
    order_by: SortOrder,
    output_col: str,
    first: int = 1,
    drop: Sequence[str] = (),
) -> DataFrame:
    """Prepend a bigint column of consecutive row numbers in the given sort order.

    `drop` lists columns that are only needed for sorting and are omitted from the result.
    """
    retained_cols = [column for column in df.columns if column not in drop]
    if fits_one_task(df):
        row_number = F.row_number().over(Window.orderBy(*order_by)).cast("long") + (
            first - 1
        )
        return df.coalesce(1).select(row_number.alias(output_col), *retained_cols)

    # Adding the source partition ID to the range key lets a long run of ties span partitions.
    # Such rows compress very well, so without an explicit count Spark would coalesce them again.
    partitioned_df = materialize(
        df.withColumn("_origin", spark_partition_id())
        .repartitionByRange(estimate_task_count(df), *order_by, "_origin")
        .sortWithinPartitions(*order_by)
        .select(
            *retained_cols,
            spark_partition_id().alias("_slice"),
            monotonically_increasing_id()
            .bitwiseAND(_ROW_IN_PARTITION_MASK)
            .alias("_index"),
        )
    )
    joined_df = with_slice_offset(partitioned_df, "_slice", lit(1), "_before")
    row_number = coalesce("_before", lit(0)) + col("_index") + first
    return joined_df.select(row_number.alias(output_col), *retained_cols)


def get_next_id(df: DataFrame, column: str) -> int:
    """Return the column's maximum plus one, or 1 if it has no non-null values."""
    return (df.agg(F.max(column)).first()[0] or 0) + 1


def with_running_sum(
    df: DataFrame,
    value_col: str,
    order_by: SortOrder,
    output_col: str,
    within: Sequence[str] = (),
) -> DataFrame:
    """Add the running sum of `value_col`, including the current row, per `within` group.

    The sort order must be unique within each group. Nulls are ignored.
    """
    df = materialize_if_needed(df)
    window = Window.orderBy(*order_by).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    if fits_one_task(df):
        return df.coalesce(1).withColumn(
            output_col, F.sum(value_col).over(window.partitionBy(*within))
        )

    partitioned_df = materialize(
        df.repartitionByRange(*within, *order_by).withColumn(
            "_slice", spark_partition_id()
        )
    )
    local_sum = F.sum(value_col).over(window.partitionBy("_slice", *within))
    return (
        with_slice_offset(partitioned_df, "_slice", col(value_col), "_before", within)
        .withColumn(output_col, local_sum)
        .withColumn(
            output_col,
            coalesce(col("_before") + col(output_col), "_before", output_col),
        )
        .drop("_slice", "_before")
    )


def with_rank(
    df: DataFrame, score: Column, output_col: str, within: Sequence[str] = ()
) -> DataFrame:
    """Add each row's rank by descending score per `within` group, with gaps after ties.

    Null scores rank last. Any number of rows can tie: ties may span partitions, so each partition
    is given the number of rows in earlier partitions that tie with its highest score.
    """
    df = materialize_if_needed(df)
    if fits_one_task(df):
        rank_window = Window.partitionBy(*within).orderBy(score.desc())
        return df.coalesce(1).withColumn(output_col, F.rank().over(rank_window))

    partitioned_df = materialize(
        df.withColumns({"_score": score, "_origin": spark_partition_id()})
        .repartitionByRange(estimate_task_count(df), *within, desc("_score"), "_origin")
        .withColumn("_slice", spark_partition_id())
    )
    keys = [*within, "_slice"]
    partition_stats_df = (
        partitioned_df.groupBy(*keys, "_score")
        .agg(count("*").alias("_ties"))
        .groupBy(*keys)
        .agg(F.sum("_ties"), F.max("_score"), F.min(struct("_score", "_ties")))
        .toDF(*keys, "_rows", "_best", "_worst")
    )
    offset_window = Window.partitionBy(*within).orderBy("_slice")
    tie_window = Window.partitionBy(*within, "_worst._score").orderBy("_slice")
    continues_tie = lag("_worst._score").over(offset_window).eqNullSafe(col("_best"))
    # At most one group spans each partition boundary, so this has at most one row per partition.
    offsets_df = (
        partition_stats_df.withColumn("_tied", F.sum("_worst._ties").over(tie_window))
        .select(
            struct(*keys).alias("_carried_to"),
            (F.sum("_rows").over(offset_window) - col("_rows")).alias("_before"),
            when(continues_tie, lag("_tied").over(offset_window)).alias("_tied_before"),
        )
        .filter(col("_before") > 0)
    )
    local_rank = F.rank().over(Window.partitionBy(*keys).orderBy(desc("_score")))
    offset = zeroifnull("_before") - zeroifnull(
        when(local_rank == 1, col("_tied_before"))
    )
    joined_df = partitioned_df.join(
        broadcast(offsets_df), struct(*keys) == col("_carried_to"), "left"
    )
    return joined_df.select(
        *df.columns, (local_rank + offset).cast("int").alias(output_col)
    )


def top_n_with_rank(
    df: DataFrame,
    score: Column,
    output_col: str,
    n: int,
    tiebreakers: Sequence[str] = (),
) -> DataFrame:
    """Return the top `n` rows by descending score, with their global rank.

    Any row that outranks a top row is itself in the top `n`, so the rest need not be ranked.
    """
    top_df = df.orderBy(score.desc(), *tiebreakers).limit(n)
    rank = F.rank().over(Window.orderBy(score.desc()))
    return top_df.withColumn(output_col, rank).orderBy(output_col, *tiebreakers)


def with_slice_offset(
    df: DataFrame,
    partition_col: str,
    amount: Column,
    output_col: str,
    within: Sequence[str] = (),
) -> DataFrame:
    """Add the sum of `amount` over the group's preceding partitions, or null in its first one.

    The partitions must be ranges of a single sort order in which groups are contiguous. At most one
    group then spans each boundary, so the broadcast table has at most one row per partition.
    """
    keys = [*within, partition_col]
    preceding_window = (
        Window.partitionBy(*within)
        .orderBy(partition_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets_df = (
        df.groupBy(*keys)
        .agg(F.sum(amount).alias(output_col))
        .select(
            struct(*keys).alias("_carried_to"),
            F.sum(output_col).over(preceding_window).alias(output_col),
        )
        .filter(col(output_col).isNotNull())
    )
    join_condition = struct(*keys) == col("_carried_to")
    return df.join(broadcast(offsets_df), join_condition, "left").drop("_carried_to")
