"""Hot key detection, so that skewed keys can be salted across several tasks."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr, lit, posexplode, when, xxhash64

from martmill.operators.sizing import fits_one_task, get_shuffle_partitions

# Buckets are assigned to tasks by hash, so several per task are needed to balance the load.
_SALT_BUCKETS_PER_TASK = 8
_SAMPLE_ROWS_PER_TASK = 2000


@dataclass(frozen=True)
class HotKeys:
    """The number of salt buckets for each hot key, indexed by key hash."""

    parts_by_hash: Mapping[int, int]

    def __bool__(self) -> bool:
        return bool(self.parts_by_hash)

    def parts(self, *key_cols: str | Column) -> Column:
        """Return the salt bucket count for each row's key, which is 1 unless the key is hot."""
        if not self:
            return lit(1)
        key_hash = xxhash64(*key_cols)
        entries = ", ".join(
            f"{hash_value}L, {buckets}"
            for hash_value, buckets in self.parts_by_hash.items()
        )
        # Map lookups are linear scans, so check set membership first.
        is_hot = key_hash.isin(list(self.parts_by_hash))
        return when(is_hot, expr(f"map({entries})")[key_hash]).otherwise(1)


def find_hot_keys(
    df: DataFrame, keys: Sequence[Sequence[str]], row_count: int | None = None
) -> list[HotKeys]:
    """For each key, find the values whose row count exceeds half an average shuffle partition.

    This bounds the result to about two values per shuffle partition for any data. Frequencies are
    estimated from a random sample, as Spark does for a sort. They only affect partitioning, never
    which rows are kept. `df` is counted first unless `row_count` is given.
    """
    if fits_one_task(df):
        return [HotKeys({}) for _ in keys]
    num_partitions = get_shuffle_partitions(df.sparkSession)
    total_rows = max(df.count() if row_count is None else row_count, 1)
    sample_size = min(total_rows, num_partitions * _SAMPLE_ROWS_PER_TASK)
    key_hashes = array(*[xxhash64(*key) for key in keys])
    hot_key_counts = (
        df.sample(sample_size / total_rows, seed=0)
        .select(posexplode(key_hashes).alias("key", "hashed"))
        .groupBy("key", "hashed")
        .agg(F.count("*").alias("seen"))
        .filter(col("seen") > max(sample_size / num_partitions / 2, 1))
        .collect()
    )
    bucket_counts = [{} for _ in keys]
    for key_index, key_hash, count in sorted(hot_key_counts, key=lambda row: -row.seen):
        bucket_counts[key_index][key_hash] = math.ceil(
            count / sample_size * num_partitions * _SALT_BUCKETS_PER_TASK
        )
    return [HotKeys(buckets_by_hash) for buckets_by_hash in bucket_counts]
