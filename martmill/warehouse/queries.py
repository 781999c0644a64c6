"""Entry points that build warehouse tables from a dataset's raw table.

Each function saves its table under `target` (by default, the cluster's scratch space) and returns
the saved table. A dimension is saved together with the dimensions it references.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from martmill.operators.sets import union_all
from martmill.sources.dataset import raw_sales
from martmill.sources.folder import Folder
from martmill.warehouse.build import build_warehouse, build_partial_warehouse
from martmill.warehouse.fact import assign_sale_ids
from martmill.warehouse.history import build_price_history
from martmill.warehouse.values import VALUE_LIST_COLUMNS


def dim_country(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Build the country dimension from customer, seller, store and supplier countries."""
    return _build(spark, data_dir, target, "dim_country")


def dim_city(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Build the city dimension from store and supplier cities."""
    return _build(spark, data_dir, target, "dim_city")


def dim_location(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Build the location dimension shared by customers, sellers, stores and suppliers."""
    return _build(spark, data_dir, target, "dim_location")


def dim_value_lists(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Build the five single-attribute dimensions and return their union."""
    dimensions = build_warehouse(
        raw_sales(spark, data_dir), Folder(spark, target), VALUE_LIST_COLUMNS
    )
    return union_all(
        df.toDF("value_id", "value").select(lit(name).alias("dimension"), "*")
        for name, df in dimensions.items()
    )


def dim_pet(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Build the pet dimension from distinct combinations of pet type and breed."""
    return _build(spark, data_dir, target, "dim_pet")


def dim_date(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Build the date dimension from sale, release and expiry dates."""
    return _build(spark, data_dir, target, "dim_date")


def dim_customer(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Build the customer dimension from the first valid raw row per customer."""
    return _build(spark, data_dir, target, "dim_customer")


def dim_seller(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Build the seller dimension from the first valid raw row per seller."""
    return _build(spark, data_dir, target, "dim_seller")


def dim_store(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Build the store dimension, with surrogate keys ordered by name and email."""
    return _build(spark, data_dir, target, "dim_store")


def dim_supplier(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Build the supplier dimension, with surrogate keys ordered by name and email."""
    return _build(spark, data_dir, target, "dim_supplier")


def dim_product(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Build the product dimension from the first valid raw row per product."""
    return _build(spark, data_dir, target, "dim_product")


def fact_sales(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Build the fact table from raw sales that match all six dimensions, with ids starting at 1."""
    matched_df = build_partial_warehouse(raw_sales(spark, data_dir))["fact_sales"]
    return Folder(spark, target).save("fact_sales", assign_sale_ids(matched_df))


def product_price_history(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Build the price history, with one row per product and period of unchanged list price."""
    history = build_price_history(raw_sales(spark, data_dir))
    return Folder(spark, target).save("product_price_history", history)


def _build(
    spark: SparkSession, data_dir: str, target: str | None, table: str
) -> DataFrame:
    return build_warehouse(raw_sales(spark, data_dir), Folder(spark, target), [table])[
        table
    ]
