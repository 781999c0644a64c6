"""Parquet tables partitioned by one column and sorted within each partition."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    create_map,
    left,
    lit,
    pmod,
    regexp_replace,
    xxhash64,
)
from pyspark.sql.types import MapType, StructField, StructType

from martmill.operators.scratch import materialize_if_needed
from martmill.operators.sizing import fits_one_task, estimate_split_count
from martmill.publishing.keys import KeyedTable
from martmill.schemas import TEXT, conform_to_schema
from martmill.sources import filesystem
from martmill.sources.folder import Folder

_BUCKET_SEPARATOR = "-of-"


class PartitionedStore:
    """A store that partitions and sorts tables by key, keeping rows with null key columns.

    A table has one directory per value of its partition column, or per hash bucket if bucketed.
    Large partitions are written by multiple tasks, as files with non-overlapping key ranges.
    """

    def __init__(self, folder: Folder, buckets: int | None = None):
        """Create a store with `buckets` as the minimum bucket count for bucketed tables.

        A newly written table gets one bucket per input split, subject to that minimum. The minimum
        defaults to the number of cores in the cluster.
        """
        self.folder = folder
        self.spark = folder.spark
        self.buckets = buckets or self.spark.sparkContext.defaultParallelism

    def replace(self, table: KeyedTable, df: DataFrame) -> int:
        """Create or overwrite the table, dropping all existing partitions.

        Always returns 0, since this store rejects no rows.
        """
        df = conform_to_schema(df, table.schema)
        buckets = self.buckets
        if table.bucketed:
            df = materialize_if_needed(df)
            buckets = max(buckets, estimate_split_count(df))
        self._write(table, self._placed(table, df, buckets), "static")
        return 0

    def read(self, table: KeyedTable) -> DataFrame:
        """Return all rows of the table."""
        return self._stored(table).select(*table.schema.names)

    def prunable(self, table: KeyedTable) -> DataFrame:
        """Return all rows, with partition pruning enabled for filters on the partition column.

        The column is derived from the directory name through a lookup map, which costs one scan of
        the column and one map entry per directory. A hash bucket holds many values, so use
        `read_partition` to prune bucketed tables.
        """
        if table.bucketed:
            return self.read(table)
        stored_df = self._stored(table)
        partition_col = table.partition_column
        dir_value_pairs = (
            stored_df.select(table.folder_column, partition_col)
            .dropna()
            .distinct()
            .collect()
        )
        value_by_dir = create_map(
            *[lit(item) for pair in dir_value_pairs for item in pair]
        )
        value_by_dir = value_by_dir.cast(
            MapType(TEXT, table.schema[partition_col].dataType)
        )
        prunable_df = stored_df.withColumn(
            partition_col, value_by_dir[col(table.folder_column)]
        )
        return prunable_df.select(*table.schema.names)

    def read_partition(self, table: KeyedTable, value: str | int) -> DataFrame:
        """Return the rows whose partition column equals `value`, sorted by key.

        Only the files of that partition are scanned.
        """
        partition_value = lit(value).cast(table.schema[table.partition_column].dataType)
        dir_name = _partition_dir_name(
            table, partition_value, self._stored_buckets(table)
        )
        return (
            self._stored(table)
            .filter(col(table.folder_column) == dir_name)
            .filter(col(table.partition_column) == partition_value)
            .select(*table.schema.names)
            .orderBy(*table.key_order())
        )

    def tables(self) -> list[str]:
        """Return the names of all fully written tables."""
        return self.folder.tables()

    def _stored(self, table: KeyedTable) -> DataFrame:
        """Read the table, including the partition directory column."""
        schema = StructType([*table.schema, StructField(table.folder_column, TEXT)])
        return self.folder.read(table.name, schema)

    def _placed(self, table: KeyedTable, df: DataFrame, buckets: int) -> DataFrame:
        dir_name = _partition_dir_name(table, col(table.partition_column), buckets)
        return df.withColumn(table.folder_column, dir_name)

    def _write(self, table: KeyedTable, df: DataFrame, overwrite_mode: str) -> None:
        sort_cols = [col(table.folder_column), *table.key_order()]
        if fits_one_task(df):
            # File creation dominates the cost of small writes, so parallelize it across all cores.
            repartitioned_df = df.repartition(
                self.spark.sparkContext.defaultParallelism, sort_cols[0]
            )
        else:
            repartitioned_df = df.repartitionByRange(*sort_cols)
        writer = self.folder.writer(
            table.name, repartitioned_df.sortWithinPartitions(*sort_cols)
        )
        writer.partitionBy(table.folder_column).save(
            mode="overwrite", partitionOverwriteMode=overwrite_mode
        )

    def _stored_buckets(self, table: KeyedTable) -> int:
        """Return the bucket count parsed from the table's directory names, or the store default."""
        if table.bucketed:
            for dir_name in filesystem.list_subfolders(
                self.spark, self.folder.path(table.name)
            ):
                if _BUCKET_SEPARATOR in dir_name:
                    return int(dir_name.rpartition(_BUCKET_SEPARATOR)[2])
        return self.buckets


def _partition_dir_name(table: KeyedTable, value: Column, buckets: int) -> Column:
    """Build a filesystem-safe partition directory name. The original value stays in the data files.

    Raw strings do not round-trip as directory names: empty strings are read back as null, and the
    handling of case, trailing spaces and accents depends on the filesystem.
    """
    if table.bucketed:
        bucket = pmod(xxhash64(value), lit(buckets))
        return concat(bucket.cast("string"), lit(f"{_BUCKET_SEPARATOR}{buckets}"))
    if table.schema[table.partition_column].dataType != TEXT:
        return value.cast("string")
    slug = left(regexp_replace(value, "[^A-Za-z0-9]+", "_"), lit(40))
    return concat_ws("-", slug, F.hex(xxhash64(value)))
