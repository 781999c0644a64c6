"""Predefined dataset audits. Output tables are written under `target`, or to scratch storage by default."""

from pyspark.sql import DataFrame, SparkSession

from martmill.audits import links, published, raw, reconcile, repeats
from martmill.publishing.publish import for_each_mart
from martmill.reports.products import with_shared_products_sold
from martmill.sources.dataset import (
    STORED_TABLE_NAMES,
    read_delivered_files,
    raw_sales,
    read_warehouse,
)
from martmill.sources.folder import Folder
from martmill.warehouse import fact
from martmill.warehouse.build import build_partial_warehouse


def broken_fk_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stored sales whose foreign keys match no dimension row."""
    return links.count_orphan_fact_rows(read_warehouse(spark, data_dir))


def snowflake_link_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count foreign key violations between the stored dimensions."""
    return links.audit_dimension_foreign_keys(
        read_warehouse(spark, data_dir), STORED_TABLE_NAMES
    )


def row_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile row counts and revenue between the raw table and the fact table built from it."""
    sales = raw_sales(spark, data_dir)
    return reconcile.reconcile_raw_with_fact(
        sales, build_partial_warehouse(sales)["fact_sales"]
    )


def rejected_sales(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Quarantine raw rows excluded from the fact table and return them with all rejection reasons."""
    sales = raw_sales(spark, data_dir)
    rejected = fact.rejected_sales(sales, build_partial_warehouse(sales))
    quarantine = Folder(spark, target).save(fact.QUARANTINE_TABLE, rejected)
    id_columns = (
        "id",
        "sale_date",
        "sale_customer_id",
        "sale_seller_id",
        "sale_product_id",
    )
    return quarantine.select(*id_columns, *fact.REJECTION_FLAGS)


def mart_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each mart can be written to a keyed store without losing rows."""
    return published.audit_mart_keys(read_warehouse(spark, data_dir))


def raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile missing values, distinct values and string lengths for all raw columns."""
    return raw.profile_columns(raw_sales(spark, data_dir))


def raw_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customer, seller and product ids with conflicting attributes in the raw table."""
    return raw.find_key_conflicts(raw_sales(spark, data_dir))


def csv_repeated_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate source files delivered under different names."""
    return repeats.find_duplicate_files(read_delivered_files(spark, data_dir))


def raw_repeated_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find exact duplicates in the raw sales and the excess revenue they add."""
    return repeats.find_duplicate_sales(raw_sales(spark, data_dir))
