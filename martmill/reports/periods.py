"""The time mart: sales by month. Window functions run over just one row per calendar month."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, get, grouping, lit

from martmill.functions.dates import month_index
from martmill.functions.money import amount_ratio
from martmill.operators.joins import broadcast_if_small
from martmill.reports.totals import (
    QUANTITY_MEASURES,
    REVENUE_MEASURES,
    avg_order_value,
    avg_order_quantity,
    sum_measures,
    aggregate_by_key,
)
from martmill.warehouse.model import Warehouse

GRAIN = ("year", "month")


def monthly_totals(
    warehouse: Warehouse, measures: Sequence[str] = REVENUE_MEASURES + QUANTITY_MEASURES
) -> DataFrame:
    """Aggregate `measures` for each month with sales. Averages are omitted as non-additive."""
    daily_df = aggregate_by_key(warehouse["fact_sales"], ["date_id"], measures)
    joined_df = daily_df.join(broadcast_if_small(warehouse["dim_date"]), "date_id")
    return joined_df.groupBy(*GRAIN).agg(*sum_measures(*measures))


def build_time_report(monthly_df: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Derive the time mart's columns from monthly totals, keeping any `passthrough_cols`.

    Cumulative revenue is year-to-date, so it resets every year.
    """
    ytd_window = Window.partitionBy("year").orderBy("month")
    return monthly_df.select(
        *GRAIN,
        "orders_count",
        "total_revenue",
        avg_order_value().alias("avg_order_size"),
        F.sum("total_revenue").over(ytd_window).alias("cumulative_revenue"),
        *passthrough_cols,
    )


def time_sales(warehouse: Warehouse) -> DataFrame:
    """Build the time mart."""
    return build_time_report(monthly_totals(warehouse))


def sales_trend(monthly_df: DataFrame) -> DataFrame:
    """Roll up order count, revenue and average order value by month, by year and overall."""
    level = get(lit(["month", "year", "total"]), grouping("year") + grouping("month"))
    rollup_df = monthly_df.rollup(*GRAIN).agg(
        level.alias("level"), *sum_measures(*REVENUE_MEASURES)
    )
    return rollup_df.select(
        "level",
        *GRAIN,
        "orders_count",
        "total_revenue",
        avg_order_value().alias("avg_order_size"),
    )


def compare_periods(monthly_df: DataFrame) -> DataFrame:
    """Compare each month's revenue month over month and year over year.

    Prior periods are looked up by calendar offset rather than row offset, so a month without
    sales yields null instead of an older month's revenue.
    """

    def lag_revenue(months: int) -> Column:
        lag_window = Window.orderBy(month_index()).rangeBetween(-months, -months)
        return F.max("total_revenue").over(lag_window)

    revenue = col("total_revenue")
    return monthly_df.select(
        *GRAIN,
        revenue,
        lag_revenue(1).alias("previous_month_revenue"),
        lag_revenue(12).alias("previous_year_revenue"),
    ).withColumns(
        {
            "month_ratio": amount_ratio(revenue, col("previous_month_revenue")),
            "year_ratio": amount_ratio(revenue, col("previous_year_revenue")),
        }
    )


def monthly_order_averages(monthly_df: DataFrame) -> DataFrame:
    """Return the average order value and average order quantity for each month."""
    return monthly_df.select(
        *GRAIN,
        "orders_count",
        avg_order_value().alias("avg_order_size"),
        avg_order_quantity().alias("avg_quantity"),
    )
