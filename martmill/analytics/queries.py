"""Predefined analytics queries over a dataset.

The stored warehouse has no seller or pet dimensions, so queries that need them read the raw table.
"""

from pyspark.sql import DataFrame, SparkSession

from martmill.analytics import (
    assortment,
    behaviour,
    clusters,
    estimates,
    identity,
    seasons,
    trade,
)
from martmill.reports.quality import product_quality
from martmill.sources.dataset import raw_sales, read_warehouse
from martmill.warehouse.build import build_partial_warehouse


def seller_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank sellers by revenue within their country."""
    return trade.seller_ranking(
        build_partial_warehouse(raw_sales(spark, data_dir), "dim_seller")
    )


def pet_category_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales by the customer's pet type and the product's pet category."""
    warehouse = build_partial_warehouse(
        raw_sales(spark, data_dir), "dim_customer", "dim_product"
    )
    return trade.pet_category_sales(warehouse)


def cross_border_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales by supplier and store country, and count orders from foreign customers."""
    return trade.cross_border_sales(read_warehouse(spark, data_dir))


def customer_rfm_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment customers by recency, frequency and monetary value."""
    return behaviour.compute_rfm_segments(read_warehouse(spark, data_dir))


def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly customer retention by first-purchase cohort."""
    return behaviour.compute_cohort_retention(read_warehouse(spark, data_dir))


def customer_running_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sale with the customer's year-to-date orders and spend."""
    return behaviour.compute_running_spend(read_warehouse(spark, data_dir))


def customer_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customer ids linked by shared email addresses."""
    return identity.resolve_customer_identities(raw_sales(spark, data_dir))


def customer_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers into five segments by order count, average order value and average quantity."""
    return clusters.cluster_customers(read_warehouse(spark, data_dir)["fact_sales"])


def category_seasonality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each category's seasonality by month and by weekday."""
    return seasons.compute_seasonality(
        seasons.daily_revenue(read_warehouse(spark, data_dir))
    )


def category_revenue_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each category's revenue for the next twelve months."""
    return seasons.forecast_revenue(
        seasons.daily_revenue(read_warehouse(spark, data_dir))
    )


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify products as A, B or C by cumulative revenue share."""
    return assortment.classify_products_abc(read_warehouse(spark, data_dir))


def sales_outside_shelf_life(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the sales made before a product's release or after its expiry."""
    return assortment.count_shelf_life_violations(read_warehouse(spark, data_dir))


def rating_demand_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress units sold on rating and review count for each category."""
    return assortment.fit_demand_models(
        product_quality(read_warehouse(spark, data_dir))
    )


def approx_buyers_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct buyers in each store country per month and per year."""
    return estimates.estimate_buyers_by_country(read_warehouse(spark, data_dir))


def approx_check_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the median and upper percentiles of order value per category."""
    return estimates.compute_order_value_quantiles(read_warehouse(spark, data_dir))


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the keys that account for at least 0.5% of all sales."""
    return estimates.find_hot_keys(read_warehouse(spark, data_dir)["fact_sales"])
