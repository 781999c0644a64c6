"""The product mart: sales by product name and category."""

from collections import ChainMap

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from martmill.functions.statistics import weighted_mean
from martmill.operators.ordering import with_rank, top_n_with_rank
from martmill.reports.totals import sum_measures, join_dimension_totals
from martmill.sources.folder import Folder
from martmill.warehouse import snowflake
from martmill.warehouse.model import LazyWarehouse, Warehouse

GRAIN = ("product_name", "category_name")

_PRODUCTS_SOLD = "products_sold"


def products_sold(warehouse: Warehouse) -> DataFrame:
    """Return order count, quantity and revenue for each product ID with sales and a category."""
    if _PRODUCTS_SOLD in warehouse:
        return warehouse[_PRODUCTS_SOLD]
    return join_dimension_totals(
        warehouse["fact_sales"],
        snowflake.products(warehouse, "product_name", "rating", "reviews"),
        "product_id",
        ("orders_count", "total_quantity", "total_revenue"),
    )


def with_shared_products_sold(warehouse: Warehouse) -> Warehouse:
    """Return a warehouse that lazily materializes `products_sold` once for reuse across reports."""
    scratch_dir = Folder(warehouse["fact_sales"].sparkSession)

    def materialize_products_sold(name: str) -> DataFrame:
        return scratch_dir.save(name, products_sold(warehouse))

    return ChainMap(
        warehouse, LazyWarehouse([_PRODUCTS_SOLD], materialize_products_sold)
    )


def product_totals(warehouse: Warehouse) -> DataFrame:
    """Build the unranked product mart, aggregating products with the same name and category.

    The average rating is weighted by order count, and the review count is the group's maximum.
    """
    return (
        products_sold(warehouse)
        .groupBy(*GRAIN)
        .agg(
            F.sum("total_quantity").alias("total_quantity_sold"),
            F.sum("total_revenue").alias("total_revenue"),
            weighted_mean("rating", "orders_count").alias("avg_rating"),
            F.max("reviews").cast("long").alias("reviews_count"),
        )
    )


def product_sales(warehouse: Warehouse) -> DataFrame:
    """Build the product mart, ranked by units sold across all categories."""
    return with_rank(
        product_totals(warehouse), col("total_quantity_sold"), "sales_rank"
    )


def top_products(products_df: DataFrame, count: int = 10) -> DataFrame:
    """Return the top `count` products by units sold, with their rank."""
    return top_n_with_rank(
        products_df, col("total_quantity_sold"), "sales_rank", count, GRAIN
    )


def revenue_by_category(products_df: DataFrame) -> DataFrame:
    """Return total revenue and units sold per category."""
    return products_df.groupBy("category_name").agg(
        *sum_measures("total_revenue", "total_quantity_sold")
    )


def ratings_and_reviews(products_df: DataFrame) -> DataFrame:
    """Return the average rating and review count per product."""
    return products_df.select(*GRAIN, "avg_rating", "reviews_count")
