"""Pipeline entry points for a dataset. Each writes under `target`, by default in scratch space."""

from pyspark.sql import DataFrame, SparkSession

from martmill.audits.reconcile import count_table_rows
from martmill.plans import etl
from martmill.plans.drill import run_restart_drill
from martmill.plans.settings import open_targets, read_source
from martmill.publishing.marts import TIME_SALES
from martmill.sources import csv, dataset
from martmill.sources.folder import Folder
from martmill.warehouse.build import build_warehouse
from martmill.warehouse.model import register_views


def warehouse_build(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Build, save and validate the sixteen tables, register their views, and return row counts."""
    raw_df = dataset.raw_sales(spark, data_dir)
    warehouse, _ = etl.build_and_validate_warehouse(raw_df, Folder(spark, target))
    register_views(warehouse)
    return count_table_rows(warehouse)


def etl_full_run(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Run the full pipeline from raw sales to published marts and return the run summary.

    The dataset and `target` are the defaults for locations not set by environment variables.
    """
    raw_df = read_source(spark, dataset.table_path(data_dir, "raw_sales"))
    targets = open_targets(Folder(spark, target))
    totals = etl.run_etl(raw_df, targets)
    return etl.summarize_run(raw_df, targets, totals)


def etl_restart(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Simulate a failure between the two store writes, restart, and return the target row counts.

    Environment variables are ignored so that a drill never disrupts the real targets.
    """
    targets = open_targets(Folder(spark, target), env={})
    run_restart_drill(dataset.raw_sales(spark, data_dir), targets)
    return etl.count_target_rows(targets)
