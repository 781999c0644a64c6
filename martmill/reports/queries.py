"""Report entry points: data marts and analytical queries over a dataset's stored warehouse."""

from pyspark.sql import DataFrame, SparkSession

from martmill.reports import customers, periods, products, quality, stores, suppliers
from martmill.sources.dataset import read_warehouse


def report_product_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return units, revenue, rating, reviews and sales rank per product name and category."""
    return products.product_sales(read_warehouse(spark, data_dir))


def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products by units sold."""
    return products.top_products(
        products.product_totals(read_warehouse(spark, data_dir))
    )


def revenue_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue and units sold per product category."""
    return products.revenue_by_category(
        products.product_totals(read_warehouse(spark, data_dir))
    )


def product_rating_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average rating and review count of each product sold."""
    return products.ratings_and_reviews(
        products.product_totals(read_warehouse(spark, data_dir))
    )


def report_customer_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return country, order count, spend, average order value and spend rank per customer."""
    return customers.customer_sales(read_warehouse(spark, data_dir))


def top_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten customers by total spend."""
    return customers.top_customers(
        customers.customer_totals(read_warehouse(spark, data_dir))
    )


def customers_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of purchasing customers by country."""
    totals_df = customers.customer_totals(read_warehouse(spark, data_dir))
    return customers.customers_by_country(totals_df)


def avg_check_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average order value per customer."""
    return customers.avg_order_values(
        customers.customer_totals(read_warehouse(spark, data_dir))
    )


def report_time_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order count, revenue, average order size and year-to-date revenue per month."""
    return periods.time_sales(read_warehouse(spark, data_dir))


def monthly_yearly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly sales with yearly subtotals and a grand total."""
    return periods.sales_trend(periods.monthly_totals(read_warehouse(spark, data_dir)))


def period_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return month-over-month and year-over-year revenue comparisons."""
    return periods.compare_periods(
        periods.monthly_totals(read_warehouse(spark, data_dir))
    )


def avg_order_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average order value and quantity per month."""
    return periods.monthly_order_averages(
        periods.monthly_totals(read_warehouse(spark, data_dir))
    )


def report_store_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders, revenue, average order value and rank per store name, city and country."""
    return stores.store_sales(read_warehouse(spark, data_dir))


def top_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five stores by revenue."""
    return stores.top_stores(stores.store_totals(read_warehouse(spark, data_dir)))


def sales_by_city_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of sales by store city and country."""
    return stores.sales_by_location(
        stores.store_totals(read_warehouse(spark, data_dir))
    )


def avg_check_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average order value per store."""
    return stores.mean_checks(stores.store_totals(read_warehouse(spark, data_dir)))


def report_supplier_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders, revenue, average price and revenue rank per supplier name and country."""
    return suppliers.supplier_sales(read_warehouse(spark, data_dir))


def top_suppliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five suppliers by revenue."""
    return suppliers.top_suppliers(
        suppliers.supplier_totals(read_warehouse(spark, data_dir))
    )


def avg_price_supplier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and average price of products sold per supplier."""
    return suppliers.avg_prices(
        suppliers.supplier_product_totals(read_warehouse(spark, data_dir))
    )


def sales_by_supplier_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of sales by supplier country."""
    totals_df = suppliers.supplier_product_totals(read_warehouse(spark, data_dir))
    return suppliers.sales_by_country(totals_df)


def report_product_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rating, reviews, units and revenue per product sold."""
    return quality.product_quality(read_warehouse(spark, data_dir))


def rating_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the highest- and lowest-rated products sold."""
    return quality.rating_extremes(report_product_quality(spark, data_dir))


def rating_sales_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the correlation between product rating and sales, per category and overall."""
    return quality.rating_correlation(report_product_quality(spark, data_dir))


def most_reviewed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the products sold that rank in the top ten by review count."""
    return quality.most_reviewed(report_product_quality(spark, data_dir))
