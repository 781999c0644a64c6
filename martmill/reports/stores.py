"""Store data mart: sales by store and location."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, get, grouping, lit, when

from martmill.functions.money import amount_ratio, cents
from martmill.operators.ordering import with_rank, top_n_with_rank
from martmill.reports.totals import (
    REVENUE_MEASURES,
    avg_order_value,
    sum_measures,
    join_dimension_totals,
)
from martmill.warehouse import snowflake
from martmill.warehouse.model import Warehouse

GRAIN = ("store_name", "city", "country")


def store_totals(warehouse: Warehouse) -> DataFrame:
    """Build the unranked store mart, combining stores with the same name, city and country."""
    stores_df = snowflake.stores(warehouse, "store_name")
    return (
        join_dimension_totals(warehouse["fact_sales"], stores_df, "store_id")
        .groupBy(*GRAIN)
        .agg(*sum_measures(*REVENUE_MEASURES))
        .select(
            *GRAIN,
            "orders_count",
            "total_revenue",
            avg_order_value().alias("avg_check")
        )
    )


def store_sales(warehouse: Warehouse) -> DataFrame:
    """Build the store mart, ranked by revenue in whole cents."""
    return with_rank(
        store_totals(warehouse), cents(col("total_revenue")), "revenue_rank"
    )


def top_stores(totals_df: DataFrame, n: int = 5) -> DataFrame:
    """Return the top `n` stores by revenue, with their rank."""
    return top_n_with_rank(
        totals_df, cents(col("total_revenue")), "revenue_rank", n, GRAIN
    )


def sales_by_location(totals_df: DataFrame) -> DataFrame:
    """Roll up order count, revenue and revenue share by city, country and grand total."""
    level = get(
        lit(["city", "country", "total"]), grouping("country") + grouping("city")
    )
    rollup_df = totals_df.rollup("country", "city").agg(
        level.alias("level"), *sum_measures("orders_count", "total_revenue")
    )
    revenue = col("total_revenue")
    # The unpartitioned window is small: one row per city and country.
    grand_total = F.max(when(col("level") == "total", revenue)).over(
        Window.partitionBy()
    )
    revenue_share = amount_ratio(revenue, grand_total).alias("revenue_share")
    return rollup_df.select(
        "level", "country", "city", "orders_count", revenue, revenue_share
    )


def mean_checks(totals_df: DataFrame) -> DataFrame:
    """Return the order count and average order value per store."""
    return totals_df.select(*GRAIN, "orders_count", "avg_check")
