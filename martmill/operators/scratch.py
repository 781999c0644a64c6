"""Materialization of intermediate results in the cluster's shared scratch directory.

A materialized table survives executor loss, truncates the lineage, and has a known size, which
downstream steps use to decide whether to broadcast it.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from tempfile import TemporaryDirectory
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from martmill.operators.sizing import fits_one_task, is_simple_scan

_scratch_folder_name = ContextVar("own_folder", default=f"martmill-{uuid4().hex}")


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path that is accessible to all executors."""
    return f"{_shared_scratch_dir(spark)}/{_scratch_folder_name.get()}/{prefix}-{uuid4().hex}"


def materialize(frame: DataFrame) -> DataFrame:
    """Eagerly write the DataFrame to scratch Parquet files and return a scan of them."""
    spark = frame.sparkSession
    path = scratch_path(spark, "step")
    # Without dictionary encoding, writes are a third faster and file size is closer to memory size.
    frame.write.option("parquet.enable.dictionary", False).parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


def materialize_if_needed(frame: DataFrame) -> DataFrame:
    """Materialize the DataFrame for reuse, unless it is cheap to recompute."""
    return (
        frame if fits_one_task(frame) or is_simple_scan(frame) else materialize(frame)
    )


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Use a new scratch directory within the block and delete it on exit.

    Results needed after the block must be saved elsewhere before it exits.
    """
    dir_name = f"martmill-{uuid4().hex}"
    scope_path = spark._jvm.org.apache.hadoop.fs.Path(
        f"{_shared_scratch_dir(spark)}/{dir_name}"
    )
    token = _scratch_folder_name.set(dir_name)
    try:
        yield
    finally:
        _scratch_folder_name.reset(token)
        scope_path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(
            scope_path, True
        )


def _shared_scratch_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    sc.setCheckpointDir(_local_scratch_dir().name)
    return sc.getCheckpointDir()


@cache
def _local_scratch_dir() -> TemporaryDirectory:
    """Return a temporary directory for local mode only. It is deleted on process exit."""
    return TemporaryDirectory(prefix="martmill-", ignore_cleanup_errors=True)
