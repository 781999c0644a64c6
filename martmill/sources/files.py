"""Read CSV files of any size from a file system and split them into records.

Quoted fields can contain newlines, so a reader cannot simply start at an arbitrary offset. Files
that fit in one task are therefore read whole. Larger files are read line by line in parallel
blocks, and the parity of the preceding quote count determines whether a line starts a record.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_or,
    coalesce,
    col,
    collect_list,
    expr,
    lit,
    regexp_replace,
    row_number,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from martmill.operators.joins import Lookup, look_up
from martmill.operators.scratch import materialize
from martmill.sources.records import (
    MAX_LINES_PER_RECORD,
    has_unclosed_quote,
    too_many_lines_error,
    split_records,
)

MAX_WHOLE_FILE_BYTES = 128 * 1024 * 1024
FILES_PER_BATCH = 10_000

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
_GLOB_CHAR_PATTERN = r"[\\{}\[\]*?]"
# Extensions that Spark decompresses. The size on disk does not indicate the uncompressed size.
_COMPRESSED_SUFFIX_PATTERN = r"\.(bz2|deflate|gz|gzip|lz4|snappy|zst|zstd)\z"

_BLOCK_KEY = ("file_name", "block")
_RECORD_KEY = ("file_name", "record_number")


def read_records(
    spark: SparkSession,
    paths: str | list[str],
    whole_file_bytes: int = MAX_WHOLE_FILE_BYTES,
) -> DataFrame:
    """Read records from the given paths or globs, in the output format of `split_records`.

    The result does not depend on the `whole_file_bytes` threshold.
    """
    is_large = col("_metadata.file_size") > whole_file_bytes
    is_large |= col("_metadata.file_name").rlike(_COMPRESSED_SUFFIX_PATTERN)
    whole_text_df = spark.read.text(paths, wholetext=True)
    small_files_df = whole_text_df.filter(~is_large).select(
        "_metadata.file_path", "value"
    )
    records_df = split_records(small_files_df.toDF("file_name", "content"))
    lines_df = spark.read.text(paths, lineSep="\n").filter(is_large)
    if not lines_df.isEmpty():
        records_df = records_df.unionByName(
            _reassemble_records(_add_line_numbers(lines_df))
        )

    # Spark returns no rows for a zero-byte file, so build the header rows from the file listing.
    file_paths = pa.array(
        [path.replace(":///", ":/", 1) for path in whole_text_df.inputFiles()],
        pa.string(),
    )
    headers_df = spark.createDataFrame(pa.table({"file_name": file_paths})).selectExpr(
        "file_name",
        "0L AS record_number",
        "0L AS part",
        "'' AS record",
        "string(NULL) AS fault",
    )
    return records_df.filter("record_number > 0").unionByName(headers_df)


def stream_new_paths(
    spark: SparkSession, path: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Stream the `path` of each new file under a path or glob, with glob characters escaped.

    File contents are not read. Files beyond `files_per_batch` are deferred to later micro-batches.
    """
    reader = spark.readStream.format("binaryFile").option(
        "maxFilesPerTrigger", files_per_batch
    )
    files_df = reader.schema(_BINARY_FILE_SCHEMA).load(path)
    return files_df.select(
        regexp_replace("path", _GLOB_CHAR_PATTERN, r"\\$0").alias("path")
    )


def _add_line_numbers(lines_df: DataFrame) -> DataFrame:
    """Add `line_number`, `record_number` and a `starts_record` flag to each line.

    A block may begin inside a quoted field, so record starts are counted for both cases. Prefix
    sums over a summary table with one row per block then determine which case applies.
    """
    block_window = Window.partitionBy(*_BLOCK_KEY).orderBy("place")
    is_header = (col("block") == 0) & (col("lines") == 1)
    line_stats_df = materialize(
        lines_df.selectExpr(
            "_metadata.file_path AS file_name",
            "_metadata.file_block_start AS block",
            "monotonically_increasing_id() AS place",
            "value AS line",
        )
        .withColumn("lines", row_number().over(block_window))
        .withColumn("flips", (~is_header & has_unclosed_quote(col("line"))).cast("int"))
        .withColumn("parity", (F.sum("flips").over(block_window) - col("flips")) % 2)
        .withColumn("odd_lines", F.sum("parity").over(block_window))
    )

    def sum_preceding_blocks(column: str | Column) -> Column:
        file_window = Window.partitionBy("file_name").orderBy("block")
        prefix_sum = F.sum(column).over(
            file_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        return coalesce(prefix_sum, lit(0))

    record_start_count = expr("if(block_parity = 1, odd_lines, lines - odd_lines)")
    block_offsets_df = (
        line_stats_df.groupBy(*_BLOCK_KEY)
        .agg(F.sum("flips"), F.max("lines"), F.max("odd_lines"))
        .toDF(*_BLOCK_KEY, "flips", "lines", "odd_lines")
        .withColumn("block_parity", sum_preceding_blocks("flips") % 2)
        .withColumn("earlier_lines", sum_preceding_blocks("lines"))
        .withColumn("earlier_starts", sum_preceding_blocks(record_start_count))
        .drop("flips", "lines", "odd_lines")
    )
    return look_up(line_stats_df, Lookup(block_offsets_df, _BLOCK_KEY)).select(
        "file_name",
        (col("earlier_starts") + record_start_count - 1).alias("record_number"),
        (col("parity") == col("block_parity")).alias("starts_record"),
        (col("earlier_lines") + col("lines")).alias("line_number"),
        "flips",
        "line",
    )


def _reassemble_records(lines_df: DataFrame) -> DataFrame:
    """Concatenate each record's lines, unless the record exceeds `MAX_LINES_PER_RECORD`.

    The error for an oversized record is derived from counts alone. Its first line opens a quote,
    which remains unclosed if the other lines toggle the quote state an even number of times.
    """
    oversized_df = (
        lines_df.filter("NOT starts_record")
        .groupBy(*_RECORD_KEY)
        .agg(
            (F.min("line_number") - 1).alias("first_line"),
            F.max("line_number").alias("last_line"),
            (F.sum("flips") % 2 == 0).alias("unclosed"),
        )
        .filter(col("last_line") - col("first_line") >= MAX_LINES_PER_RECORD)
        .withColumn("fault", too_many_lines_error(col("unclosed")))
    )
    text = array_join(
        sort_array(collect_list(struct("line_number", "line"))).line, "\n"
    )
    record = (
        when(col("record_number") == 0, "")
        .when(bool_or(expr("unclosed OR line_number < last_line")), text)
        .otherwise(regexp_replace(text, r"\r\z", ""))
    )
    return (
        look_up(
            lines_df,
            Lookup(oversized_df, _RECORD_KEY),
            how="left",
            spread_by=["line_number"],
        )
        .withColumn("part", zeroifnull(col("line_number") - col("first_line")))
        .groupBy(*_RECORD_KEY, "part", "fault")
        .agg(record.alias("record"))
    )
