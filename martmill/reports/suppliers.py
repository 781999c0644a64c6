"""Supplier data mart: sales and product list prices by supplier."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct

from martmill.functions.money import amount_ratio, cents
from martmill.functions.statistics import weighted_mean
from martmill.operators.joins import Lookup, look_up
from martmill.operators.ordering import with_rank, top_n_with_rank
from martmill.reports.totals import sum_measures, aggregate_by_key
from martmill.warehouse import snowflake
from martmill.warehouse.model import Warehouse

GRAIN = ("supplier_name", "supplier_country")


def supplier_product_totals(warehouse: Warehouse) -> DataFrame:
    """Return order count, revenue and list price per (supplier, product) pair."""
    totals_df = aggregate_by_key(
        warehouse["fact_sales"],
        ["supplier_id", "product_id"],
        ("orders_count", "total_revenue"),
    )
    suppliers_df = snowflake.with_country(
        warehouse, "dim_supplier", "name"
    ).withColumnsRenamed({"name": "supplier_name", "country": "supplier_country"})
    return look_up(
        totals_df,
        snowflake.lookup_by_id(warehouse, "dim_product", "price"),
        Lookup(suppliers_df, ["supplier_id"]),
    )


def supplier_totals(warehouse: Warehouse) -> DataFrame:
    """Build the unranked supplier mart, combining suppliers with the same name and country.

    The average product price is weighted by order count.
    """
    return (
        supplier_product_totals(warehouse)
        .groupBy(*GRAIN)
        .agg(
            *sum_measures("orders_count", "total_revenue"),
            weighted_mean("price", "orders_count").alias("avg_product_price"),
        )
    )


def supplier_sales(warehouse: Warehouse) -> DataFrame:
    """Build the supplier mart, ranked by revenue in whole cents."""
    return with_rank(
        supplier_totals(warehouse), cents(col("total_revenue")), "revenue_rank"
    )


def top_suppliers(totals_df: DataFrame, n: int = 5) -> DataFrame:
    """Return the top `n` suppliers by revenue, with their rank."""
    return top_n_with_rank(
        totals_df, cents(col("total_revenue")), "revenue_rank", n, GRAIN
    )


def avg_prices(supplier_products_df: DataFrame) -> DataFrame:
    """Aggregate `supplier_product_totals` into product count and average price per supplier."""
    return supplier_products_df.groupBy(*GRAIN).agg(
        count_distinct("product_id").alias("products_count"),
        weighted_mean("price", "orders_count").alias("avg_product_price"),
    )


def sales_by_country(totals_df: DataFrame) -> DataFrame:
    """Return order count, revenue and revenue share per supplier country."""
    country_df = totals_df.groupBy("supplier_country").agg(
        *sum_measures("orders_count", "total_revenue")
    )
    # The unpartitioned window is small: one row per country.
    grand_total = F.sum("total_revenue").over(Window.partitionBy())
    return country_df.withColumn(
        "revenue_share", amount_ratio(col("total_revenue"), grand_total)
    )
