"""Readers for the query input tables, each stored as `<table>.parquet` in a dataset folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from martmill import schemas
from martmill.warehouse.model import LazyWarehouse, Warehouse

# Maps each warehouse table to its name in the dataset folder.
STORED_TABLE_NAMES = {
    "fact_sales": "wh_sales",
    "dim_customer": "wh_customer",
    "dim_product": "wh_product",
    "dim_store": "wh_store",
    "dim_supplier": "wh_supplier",
    "dim_location": "wh_location",
    "dim_date": "wh_date",
    "dim_city": "wh_city",
    "dim_country": "wh_country",
    "dim_category": "wh_category",
}


def read_delivered_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the CSV files awaiting ingestion, one row per file."""
    return _read(spark, data_dir, "csv_files", schemas.DELIVERED_FILES_SCHEMA)


def raw_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the denormalized raw table, one row per sale."""
    return _read(spark, data_dir, "raw_sales", schemas.RAW_SALES_SCHEMA)


def read_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    """Lazily read the fact table and the nine dimensions used by the reports."""
    return LazyWarehouse(
        STORED_TABLE_NAMES,
        lambda table: _read(
            spark, data_dir, STORED_TABLE_NAMES[table], schemas.WAREHOUSE_SCHEMAS[table]
        ),
    )


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in the dataset folder."""
    return f"{data_dir}/{name}.parquet"


def _read(
    spark: SparkSession, data_dir: str, name: str, schema: StructType
) -> DataFrame:
    return spark.read.schema(schema).parquet(table_path(data_dir, name))
