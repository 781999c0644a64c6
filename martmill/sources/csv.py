"""Load CSV files into the raw table, accepting or rejecting each file as a whole."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when
from pyspark.sql.types import StructType

from martmill.operators.joins import Lookup, look_up
from martmill.operators.scratch import materialize, scratch_scope
from martmill.schemas import BOOLEAN, LONG, RAW_SALES_SCHEMA, TEXT, build_schema
from martmill.sources.folder import TableStore, save_all
from martmill.sources.records import validate_records, parse_records, split_records

log = logging.getLogger(__name__)

RAW_TABLE = "raw_sales"
REPORT_TABLE = "load_report"
BAD_RECORDS_TABLE = "bad_records"

LOADED_SALES_SCHEMA = StructType([*build_schema(file_name=TEXT), *RAW_SALES_SCHEMA])
LOAD_REPORT_SCHEMA = build_schema(
    file_name=TEXT, records=LONG, bad_records=LONG, accepted=BOOLEAN, loaded_rows=LONG
)
BAD_RECORDS_SCHEMA = build_schema(
    file_name=TEXT, record_number=LONG, fault=TEXT, part=LONG, record=TEXT
)


@dataclass(frozen=True)
class LoadResult:
    """The three output tables of a load, read back from storage."""

    sales: DataFrame
    report: DataFrame
    bad_records: DataFrame


def load_files(files_df: DataFrame, store: TableStore) -> LoadResult:
    """Load CSV files provided as `file_name, content` rows."""
    return load_records(split_records(files_df), store)


def load_records(records_df: DataFrame, store: TableStore) -> LoadResult:
    """Validate the records of complete files and save accepted rows, bad records and a report."""
    with scratch_scope(records_df.sparkSession):
        validated_df = materialize(validate_records(records_df))
        bad_records_df = bad_records(validated_df)
        rejected_files = Lookup(
            bad_records_df.select("file_name").distinct(), ["file_name"]
        )
        tables = {
            RAW_TABLE: parse_records(look_up(validated_df, rejected_files, how="anti")),
            REPORT_TABLE: build_file_report(validated_df),
            BAD_RECORDS_TABLE: bad_records_df,
        }
        result = LoadResult(*save_all(store, tables))
    if rejected_count := result.report.filter("NOT accepted").count():
        log.warning(
            "Rejected %d files; see %s and %s",
            rejected_count,
            REPORT_TABLE,
            BAD_RECORDS_TABLE,
        )
    return result


def build_file_report(validated_df: DataFrame) -> DataFrame:
    """Return the total, bad and loaded record counts and the acceptance status of each file."""
    records_df = validated_df.filter("part = 0")
    counts_df = records_df.groupBy("file_name").agg(
        F.max("record_number").alias("records"), count("fault").alias("bad_records")
    )
    is_accepted = col("bad_records") == 0
    return counts_df.withColumns(
        {
            "accepted": is_accepted,
            "loaded_rows": when(is_accepted, col("records")).otherwise(0),
        }
    )


def bad_records(validated_df: DataFrame) -> DataFrame:
    """Return the records that cause their file to be rejected, each with its first error.

    A record that exceeds the line limit is returned as one row per line, with `part` starting at 0.
    """
    return validated_df.filter("fault IS NOT NULL").select(*BAD_RECORDS_SCHEMA.names)
