"""Entry points for loading and validating the CSV files in a dataset folder."""

from pyspark.sql import DataFrame, SparkSession

from martmill.operators.scratch import materialize
from martmill.sources import csv
from martmill.sources.dataset import read_delivered_files, read_warehouse
from martmill.sources.folder import Folder
from martmill.sources.records import validate_records, split_records


def csv_load(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Load the input files that have no bad records into the raw table, and return the table."""
    return csv.load_files(
        read_delivered_files(spark, data_dir), Folder(spark, target)
    ).sales


def csv_load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each input file would be accepted, without loading it (dry run)."""
    records_df = split_records(read_delivered_files(spark, data_dir), spread=False)
    return csv.build_file_report(validate_records(records_df))


def csv_bad_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record that causes a file rejection, with the error for the sender to fix."""
    validated_df = validate_records(
        split_records(read_delivered_files(spark, data_dir))
    )
    # Materialize to block predicate pushdown, which would move the filter, and the validation
    # with it, into the single task that reads the file.
    return csv.bad_records(materialize(validated_df))
