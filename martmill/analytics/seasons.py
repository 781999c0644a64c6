"""Revenue seasonality by weekday and month, and revenue forecasts, per category."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    coalesce,
    col,
    count_distinct,
    element_at,
    explode,
    lit,
    regr_slope,
    sequence,
    when,
)

from martmill.functions.dates import (
    month_index,
    month_from_month_index,
    year_from_month_index,
)
from martmill.functions.money import amount_ratio
from martmill.operators.joins import Lookup, look_up
from martmill.operators.scratch import materialize_if_needed
from martmill.reports.totals import sum_measures
from martmill.warehouse import snowflake
from martmill.warehouse.model import Warehouse


def daily_revenue(warehouse: Warehouse) -> DataFrame:
    """Aggregate revenue by category for each day with sales, treating null amounts as 0."""
    sales = warehouse["fact_sales"].select("product_id", "date_id", "total_price")
    daily_totals = (
        look_up(sales, Lookup(snowflake.products(warehouse), ["product_id"]))
        .groupBy("category_name", "date_id")
        .agg(coalesce(F.sum("total_price"), lit(0.0)).alias("revenue"))
    )
    return look_up(daily_totals, Lookup(warehouse["dim_date"], ["date_id"]))


def compute_seasonality(daily_totals: DataFrame) -> DataFrame:
    """Compute each category's revenue per trading day by calendar month and by weekday.

    A trading day is a day with at least one sale in any category. The seasonal index is relative to
    the category's overall revenue per trading day, so 1.2 means 20% above average.
    """
    unpivoted = materialize_if_needed(daily_totals).unpivot(
        ["category_name", "full_date", "revenue"],
        ["month", col("day_of_week").alias("weekday")],
        "cycle",
        "slot",
    )
    # Small enough to broadcast: at most twelve months and seven weekdays.
    trading_days = (
        unpivoted.groupBy("cycle", "slot")
        .agg(count_distinct("full_date").alias("days"))
        .withColumn("all_days", F.sum("days").over(Window.partitionBy("cycle")))
    )
    seasonal_revenue = unpivoted.groupBy("category_name", "cycle", "slot").agg(
        *sum_measures("revenue")
    )
    revenue_per_day = col("revenue") / col("days")
    category_total = F.sum("revenue").over(Window.partitionBy("category_name", "cycle"))
    return seasonal_revenue.join(broadcast(trading_days), ["cycle", "slot"]).select(
        "category_name",
        "cycle",
        "slot",
        revenue_per_day.alias("daily_revenue"),
        amount_ratio(revenue_per_day * col("all_days"), category_total).alias(
            "seasonal_index"
        ),
    )


def forecast_revenue(daily_totals: DataFrame, months_ahead: int = 12) -> DataFrame:
    """Forecast each category's revenue for the months after the latest month in the data.

    The trend is a least-squares line fit to the months with sales. The forecast adds a seasonal
    effect: the mean residual for that calendar month.
    """
    category_window = Window.partitionBy("category_name")
    monthly_totals = (
        daily_totals.groupBy("category_name", "month", month_index().alias("at"))
        .agg(F.sum("revenue").alias("revenue"))
        .withColumns(
            {
                "slope": coalesce(
                    regr_slope("revenue", "at").over(category_window), lit(0.0)
                ),
                "center": avg("at").over(category_window),
                "level": avg("revenue").over(category_window),
            }
        )
    )
    trend = col("level") + col("slope") * (col("at") - col("center"))

    def compute_seasonal_effect(month: int) -> Column:
        residual = when(col("month") == month, col("revenue") - trend)
        return coalesce(avg(residual), lit(0.0))

    models = monthly_totals.groupBy("category_name", "slope", "center", "level").agg(
        array(*[compute_seasonal_effect(month) for month in range(1, 13)]).alias(
            "effects"
        ),
        F.max("at").alias("last"),
    )
    # The unpartitioned window is safe because there is only one row per category.
    future_months = models.withColumn(
        "last", F.max("last").over(Window.partitionBy())
    ).withColumn("at", explode(sequence(col("last") + 1, col("last") + months_ahead)))
    month = month_from_month_index(col("at"))
    return future_months.select(
        "category_name",
        year_from_month_index(col("at")).alias("year"),
        month.alias("month"),
        trend.alias("trend_revenue"),
        (trend + element_at("effects", month)).alias("forecast_revenue"),
    )
