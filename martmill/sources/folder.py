"""Folder-based storage for named Parquet tables."""

import re
from collections.abc import Mapping
from typing import Protocol

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from martmill.operators.concurrency import map_concurrently
from martmill.operators.scratch import scratch_path
from martmill.schemas import create_empty_df
from martmill.sources import filesystem

_BATCH_PREFIX = "batch="
_BATCH_NAME_PATTERN = re.compile(r"[\w.-]+", re.ASCII)


class TableStore(Protocol):
    """Storage interface for named tables, implemented by `Folder` and `Database`."""

    def save(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite the table's data and schema, then read it back."""

    def read(self, name: str, schema: StructType | None = None) -> DataFrame:
        """Read the table using the given schema, or its stored schema by default."""

    def tables(self) -> list[str]:
        """List the names of the existing tables."""


class Folder:
    """A folder on any Hadoop file system with one subfolder of Parquet files per table."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        """Store tables under `root`, or in a new folder in the cluster's shared scratch space."""
        self.spark = spark
        self.root = (root or scratch_path(spark, "tables")).rstrip("/")

    def __truediv__(self, name: str) -> "Folder":
        """Return a `Folder` for the named subfolder."""
        return Folder(self.spark, self.path(name))

    def path(self, name: str) -> str:
        """Return the table's path."""
        return f"{self.root}/{name}"

    def save(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite the table, then read it back."""
        self.writer(name, df).mode("overwrite").save()
        return self.read(name, df.schema)

    def append(self, name: str, df: DataFrame) -> None:
        """Append rows to the table without modifying its existing files."""
        self.writer(name, df).mode("append").save()

    def writer(self, name: str, df: DataFrame) -> DataFrameWriter:
        """Return a table writer that emits a `_SUCCESS` marker regardless of cluster defaults."""
        writer = df.write.format("parquet").option("path", self.path(name))
        return writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True)

    def read(self, name: str, schema: StructType | None = None) -> DataFrame:
        """Read the table. Passing `schema` avoids a schema inference job."""
        reader = self.spark.read.schema(schema) if schema else self.spark.read
        return reader.parquet(self.path(name))

    def exists(self, name: str) -> bool:
        """Return whether the table has a `_SUCCESS` marker, so partial writes do not count."""
        return filesystem.exists(self.spark, f"{self.path(name)}/_SUCCESS")

    def tables(self) -> list[str]:
        """List the names of all fully written tables."""
        return [
            name
            for name in filesystem.list_subfolders(self.spark, self.root)
            if self.exists(name)
        ]


class BatchFolder(Folder):
    """A `Folder` that scopes each table to the partition of a single batch.

    Saving a batch again overwrites its partition, which makes loads idempotent.
    """

    def __init__(self, folder: Folder, batch: int | str):
        if not _BATCH_NAME_PATTERN.fullmatch(str(batch)):
            raise ValueError(f"Not a plain batch name: {batch!r}")
        super().__init__(folder.spark, folder.root)
        self.batch = batch

    def path(self, name: str) -> str:
        return f"{super().path(name)}/{_BATCH_PREFIX}{self.batch}"


def save_all(store: TableStore, tables: Mapping[str, DataFrame]) -> list[DataFrame]:
    """Overwrite the tables concurrently, then read them back."""
    spark = next(iter(tables.values())).sparkSession
    return map_concurrently(spark, lambda name: store.save(name, tables[name]), tables)


def read_batches(folder: Folder, name: str, schema: StructType) -> DataFrame:
    """Read all batch partitions of a table, or return an empty DataFrame if there are none yet."""
    if not filesystem.exists(folder.spark, folder.path(name)):
        return create_empty_df(folder.spark, schema)
    return folder.read(name, schema).selectExpr(*schema.names)


def list_batch_names(folder: Folder, name: str) -> list[str]:
    """List the names of a table's existing batches."""
    subfolders = filesystem.list_subfolders(folder.spark, folder.path(name))
    return [
        subfolder.removeprefix(_BATCH_PREFIX)
        for subfolder in subfolders
        if subfolder.startswith(_BATCH_PREFIX)
    ]
