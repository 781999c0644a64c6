"""Seller rankings, sales by pet type, and cross-border sales."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from martmill.functions.money import cents
from martmill.operators.joins import Lookup, broadcast_if_small, look_up
from martmill.operators.ordering import with_rank
from martmill.reports.totals import (
    avg_order_value,
    sum_measures,
    aggregate_by_key,
    join_dimension_totals,
)
from martmill.warehouse import snowflake
from martmill.warehouse.model import Warehouse


def seller_ranking(warehouse: Warehouse) -> DataFrame:
    """Rank sellers by revenue within their country, with order count and average order value."""
    sellers = snowflake.with_country(warehouse, "dim_seller", "first_name", "last_name")
    totals = join_dimension_totals(
        warehouse["fact_sales"], sellers, "seller_id"
    ).select(
        *sellers.columns,
        "orders_count",
        "total_revenue",
        avg_order_value().alias("avg_check"),
    )
    return with_rank(
        totals, cents(col("total_revenue")), "country_rank", within=["country"]
    )


def pet_category_sales(warehouse: Warehouse) -> DataFrame:
    """Aggregate sales by the customer's pet type and the product's pet category."""
    measures = ("orders_count", "total_quantity", "total_revenue")
    products = look_up(
        warehouse["dim_product"].select("product_id", "pet_category_id"),
        snowflake.lookup_by_id(warehouse, "dim_pet_category", "category_name"),
    ).selectExpr("product_id", "category_name AS pet_category")
    pet_owners = look_up(
        warehouse["dim_customer"].select("customer_id", "pet_id"),
        Lookup(snowflake.pets_with_type_and_breed(warehouse), ["pet_id"]),
    ).selectExpr("customer_id", "type AS pet_type")

    sales = warehouse["fact_sales"].select(
        "customer_id", "product_id", "quantity", "total_price"
    )
    categorized_sales = look_up(sales, Lookup(products, ["product_id"]))
    # Pre-aggregate to one row per customer and pet category, so a row count gives distinct customers.
    customer_totals = aggregate_by_key(
        categorized_sales, ["customer_id", "pet_category"], measures
    )
    return (
        customer_totals.join(broadcast_if_small(pet_owners), "customer_id")
        .groupBy("pet_type", "pet_category")
        .agg(
            *sum_measures("orders_count"),
            count("*").alias("customers_count"),
            *sum_measures("total_quantity", "total_revenue"),
        )
    )


def cross_border_sales(warehouse: Warehouse) -> DataFrame:
    """Aggregate sales by supplier and store country, and count orders from foreign customers.

    Sales whose country cannot be resolved are kept, with a null country.
    """

    def build_country_lookup(entity: str) -> Lookup:
        countries = snowflake.with_country(warehouse, f"dim_{entity}")
        return Lookup(
            countries.withColumnRenamed("country", f"{entity}_country"),
            [f"{entity}_id"],
        )

    sales = look_up(
        warehouse["fact_sales"].select(
            "supplier_id", "store_id", "customer_id", "total_price"
        ),
        *[build_country_lookup(entity) for entity in ("supplier", "store", "customer")],
        how="left",
    )
    is_foreign = col("customer_country") != col("store_country")
    return sales.groupBy("supplier_country", "store_country").agg(
        count("*").alias("orders_count"),
        F.sum("total_price").alias("total_revenue"),
        count_if(is_foreign).alias("foreign_customer_orders"),
    )
