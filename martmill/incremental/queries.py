"""Predefined queries that merge a dataset's newer sales into tables built from its older sales.

The dataset is never modified: each query works on a copy under `target`, or in scratch space.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from martmill.audits.reconcile import count_table_rows
from martmill.incremental import dimensions, months
from martmill.incremental.deliveries import ingest_delivery
from martmill.operators.scratch import materialize
from martmill.publishing.keyed_store import KeyedStore
from martmill.publishing.marts import TIME_SALES
from martmill.sources import csv
from martmill.sources.dataset import read_delivered_files, raw_sales, read_warehouse
from martmill.sources.folder import Folder
from martmill.warehouse.build import build_warehouse


def dim_product_upsert(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Upsert raw products into the dimension and return every product with its merge action."""
    store = KeyedStore(Folder(spark, target))
    store.replace(
        dimensions.PRODUCTS_TABLE, read_warehouse(spark, data_dir)["dim_product"]
    )
    actions_df = dimensions.upsert_products(store, raw_sales(spark, data_dir))
    merged_df = store.read(dimensions.PRODUCTS_TABLE)
    return merged_df.join(actions_df, "product_id", "left").fillna({"action": "kept"})


def dim_store_extend(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Assign surrogate keys to new stores in the raw sales and return all stores."""
    folder = Folder(spark, target)
    table_name = dimensions.STORE_KEYS_TABLE
    schema = dimensions.STORE_KEYS_SCHEMA
    folder.save(
        table_name, read_warehouse(spark, data_dir)["dim_store"].select(*schema.names)
    )
    first_new_id = dimensions.append_new_stores(folder, raw_sales(spark, data_dir))
    return folder.read(table_name, schema).withColumn(
        "is_new", col("store_id") >= first_new_id
    )


def time_report_late_merge(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Publish the existing monthly totals, merge in the raw sales, and return the time mart."""
    store = KeyedStore(Folder(spark, target))
    months.publish_monthly_sales(store, read_warehouse(spark, data_dir))
    months.merge_sales(store, raw_sales(spark, data_dir), delivery=1)
    return store.read(months.MONTHLY_SALES_TABLE).select(
        *TIME_SALES.schema.names, "added_orders"
    )


def warehouse_extend(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Build the warehouse, load the delivered files into it, and count the rows added per table."""
    home = Folder(spark, target)
    initial_warehouse = build_warehouse(raw_sales(spark, data_dir), home / "warehouse")
    initial_counts_df = materialize(
        count_table_rows(initial_warehouse).withColumnRenamed(
            "row_count", "stored_rows"
        )
    )
    load_result = csv.load_files(
        read_delivered_files(spark, data_dir), home / "delivery"
    )
    updated_warehouse = ingest_delivery(
        home / "warehouse", load_result.sales, "csv_files"
    )
    return initial_counts_df.join(
        count_table_rows(updated_warehouse), "table_name"
    ).selectExpr("table_name", "stored_rows", "row_count - stored_rows AS added_rows")
