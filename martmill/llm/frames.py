"""DataFrame helpers shared by the operators."""

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    concat_ws,
    count,
    isnull,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    sha2,
    substring,
    unhex,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from martmill.llm.words import BLOCK_BYTES, iter_row_blocks, iter_text_blocks
from martmill.operators.joins import Lookup, look_up
from martmill.operators.naming import unique_column_name
from martmill.operators.scratch import materialize
from martmill.operators.sizing import is_simple_scan

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return coalesce(col("text"), lit(""))


def digest(content: Column | str) -> Column:
    """Return a 16-byte content hash: the first half of the SHA-256 digest."""
    return unhex(substring(sha2(content, 256), 1, 32))


def document_key() -> Column:
    """Return a non-null join key that matches only rows with the same `doc_id` and text."""
    return digest(
        concat_ws(":", col("doc_id").cast("string"), sha2(text_or_empty(), 256))
    )


def materialize_to_scratch(df: DataFrame) -> DataFrame:
    """Write the DataFrame to the shared scratch directory and clean up its shuffle files.

    Spark would otherwise keep those files, which can be as large as the corpus, on the executors'
    disks until its next full garbage collection.
    """
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, True)
    try:
        return materialize(df)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def with_row_hash(df: DataFrame, hash_col: str, *columns: Column | str) -> DataFrame:
    """Add a 64-bit hash of `columns` that differs even between duplicate rows.

    Only rows that are duplicates on `columns` are salted with their input position. All other
    hashes are independent of row order and partitioning. Duplicate detection shuffles only the
    hashes, not full rows.
    """
    # Row positions are stable across task retries only if the rows are read from files.
    df = df if is_simple_scan(df) else materialize_to_scratch(df)
    hashed_df = df.withColumn(hash_col, xxhash64(*columns))
    pos_col = unique_column_name(hashed_df, "place")
    count_col = unique_column_name(hashed_df, "count")
    counts_df = hashed_df.groupBy(hash_col).agg(count("*").alias(count_col))
    duplicates = Lookup(
        materialize_to_scratch(counts_df.where(col(count_col) > 1)), [hash_col]
    )
    indexed_df = hashed_df.withColumn(pos_col, monotonically_increasing_id())
    return (
        look_up(indexed_df, duplicates, how="left", spread_by=[pos_col])
        .withColumn(
            hash_col,
            when(isnull(count_col), col(hash_col)).otherwise(
                xxhash64(hash_col, pos_col)
            ),
        )
        .drop(pos_col, count_col)
    )


def with_text_columns(
    docs: DataFrame,
    func: Callable[[pa.Array], dict],
    schema: str,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Add the columns in `schema` without a shuffle, replacing existing columns of the same name.

    `func` receives a block of texts, with nulls as empty strings, and returns one array per new
    column.
    """
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_blocks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for block_slice in iter_text_blocks(texts, block_bytes):
                columns = func(texts[block_slice].cast(pa.string()))
                yield pa.record_batch(columns, arrow_schema).to_struct_array()

    # Spark would re-evaluate a deterministic UDF for each filter on its result.
    text_udf = arrow_udf(process_blocks, spark_schema).asNondeterministic()
    result_col = unique_column_name(docs, "result")
    return (
        docs.withColumn(result_col, text_udf(make_valid_utf8(text_or_empty())))
        .withColumns({name: col(result_col)[name] for name in spark_schema.names})
        .drop(result_col)
    )


def map_text_blocks(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Iterator[dict]],
    schema: str,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Like `map_batches`, but call `func` on blocks of rows with about `block_bytes` of `text`."""

    def process_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for block in iter_row_blocks(batches, block_bytes):
            yield from func(block)

    return map_batches(df, process_blocks, schema)


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[dict]],
    schema: str,
) -> DataFrame:
    """Run `mapInArrow` with a function that yields dicts of columns. Missing columns are null."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def apply_and_fill_nulls(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            num_rows = len(next(iter(columns.values())))
            null_columns = {
                f.name: pa.nulls(num_rows, f.type)
                for f in arrow_schema
                if f.name not in columns
            }
            yield pa.record_batch(columns | null_columns, arrow_schema)

    return df.mapInArrow(apply_and_fill_nulls, schema)
