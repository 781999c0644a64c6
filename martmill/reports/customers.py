"""The customer mart: order count and spend per customer."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from martmill.functions.money import cents
from martmill.operators.ordering import with_rank, top_n_with_rank
from martmill.reports.totals import avg_order_value, join_dimension_totals
from martmill.warehouse import snowflake
from martmill.warehouse.model import Warehouse

GRAIN = ("customer_id",)
_DETAIL_COLUMNS = ("first_name", "last_name", "email")


def customer_totals(warehouse: Warehouse) -> DataFrame:
    """Build the unranked customer mart, with one row per customer who has sales and a country."""
    customers_df = snowflake.with_country(warehouse, "dim_customer", *_DETAIL_COLUMNS)
    return join_dimension_totals(
        warehouse["fact_sales"], customers_df, "customer_id"
    ).select(
        "customer_id",
        *_DETAIL_COLUMNS,
        "country",
        "orders_count",
        col("total_revenue").alias("total_spent"),
        avg_order_value().alias("avg_check"),
    )


def customer_sales(warehouse: Warehouse) -> DataFrame:
    """Build the customer mart, ranked by spend.

    Spend is compared in whole cents so that floating-point error does not break ties.
    """
    return with_rank(
        customer_totals(warehouse), cents(col("total_spent")), "spending_rank"
    )


def top_customers(customers_df: DataFrame, count: int = 10) -> DataFrame:
    """Return the top `count` customers by total spend, with their rank."""
    return top_n_with_rank(
        customers_df, cents(col("total_spent")), "spending_rank", count, GRAIN
    )


def customers_by_country(customers_df: DataFrame) -> DataFrame:
    """Return the count and share of purchasing customers per country."""
    counts_df = customers_df.groupBy("country").agg(
        F.count("*").alias("customers_count")
    )
    # The unpartitioned window is safe because there is only one row per country.
    total_customers = F.sum("customers_count").over(Window.partitionBy())
    return counts_df.withColumn(
        "customer_share", col("customers_count") / total_customers
    )


def avg_order_values(customers_df: DataFrame) -> DataFrame:
    """Return the order count and average order value per customer."""
    return customers_df.select(*GRAIN, "orders_count", "avg_check")
