"""Customer purchase behaviour over time. Fact rows count even if the customer id has no dimension row."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    expr,
    first,
    lit,
    unix_date,
    when,
)

from martmill.functions.dates import (
    month_index,
    month_from_month_index,
    year_from_month_index,
)
from martmill.functions.money import cents
from martmill.operators.joins import Lookup, look_up
from martmill.operators.ordering import with_running_sum
from martmill.operators.scratch import materialize
from martmill.operators.skew import find_hot_keys
from martmill.warehouse.model import Warehouse
from martmill.warehouse.snowflake import lookup_by_id

_MAX_SCORE = 5
# Maps each score column to its measure. Higher values are better for all three.
_RFM_SCORE_COLUMNS = {
    "r_score": "last_day",
    "f_score": "orders_count",
    "m_score": "spent_cents",
}


def compute_rfm_segments(warehouse: Warehouse) -> DataFrame:
    """Score each customer from 1 to 5 on recency, frequency and monetary value (RFM).

    Each score is a quintile based on the number of customers with a strictly lower value, so ties
    get the same score. Amounts are summed in whole cents.
    """
    sales = warehouse["fact_sales"].select("customer_id", "date_id", "total_price")
    customers = materialize(
        look_up(sales, lookup_by_id(warehouse, "dim_date", "full_date"))
        .groupBy("customer_id")
        .agg(
            unix_date(F.max("full_date")).alias("last_day"),
            count("*").alias("orders_count"),
            coalesce(F.sum(cents(col("total_price"))), lit(0.0)).alias("spent_cents"),
        )
    )
    customer_count, latest_sale_day = customers.agg(
        count("*"), F.max("last_day")
    ).first()
    return customers.select(
        "customer_id",
        (lit(latest_sale_day) - col("last_day")).alias("recency_days"),
        "orders_count",
        (col("spent_cents") / 100).alias("total_spent"),
        *_build_quintile_scores(customers, customer_count),
    ).withColumn("segment", concat_ws("", *_RFM_SCORE_COLUMNS))


def _build_quintile_scores(customers: DataFrame, customer_count: int) -> list[Column]:
    """Build score expressions from each quintile's lower bound, collecting at most 15 thresholds."""
    measures = [
        col(measure).cast("double").alias(name)
        for name, measure in _RFM_SCORE_COLUMNS.items()
    ]
    histogram = (
        customers.unpivot([], measures, "name", "value")
        .groupBy("name", "value")
        .count()
    )
    cumulative_counts = with_running_sum(
        histogram, "count", ["value"], "so_far", within=["name"]
    )
    quintile = expr(f"1 + {_MAX_SCORE} * (so_far - count) div {max(customer_count, 1)}")
    thresholds = (
        cumulative_counts.groupBy("name", quintile.alias("score"))
        .agg(F.min("value"))
        .collect()
    )

    scores = dict.fromkeys(_RFM_SCORE_COLUMNS, lit(1))
    for name, score, lower_bound in sorted(thresholds):
        scores[name] = when(
            col(_RFM_SCORE_COLUMNS[name]) >= lower_bound, score
        ).otherwise(scores[name])
    return [column.alias(name) for name, column in scores.items()]


def compute_cohort_retention(warehouse: Warehouse) -> DataFrame:
    """Compute monthly retention for customer cohorts defined by month of first purchase."""
    sales = warehouse["fact_sales"].select("customer_id", "date_id")
    active_months = (
        look_up(sales, lookup_by_id(warehouse, "dim_date", "year", "month"))
        .select("customer_id", month_index().alias("active"))
        .distinct()
    )
    # In both windows, each partition has at most one row per calendar month.
    cohort = F.min("active").over(Window.partitionBy("customer_id"))
    active_counts = (
        active_months.withColumn("cohort", cohort).groupBy("cohort", "active").count()
    )
    cohort_size = first("count").over(Window.partitionBy("cohort").orderBy("active"))
    return active_counts.select(
        year_from_month_index(col("cohort")).alias("cohort_year"),
        month_from_month_index(col("cohort")).alias("cohort_month"),
        (col("active") - col("cohort")).alias("months_since"),
        col("count").alias("active_customers"),
        cohort_size.alias("cohort_size"),
        (col("count") / cohort_size).alias("retention"),
    )


def compute_running_spend(warehouse: Warehouse) -> DataFrame:
    """Return each sale with the customer's year-to-date orders and spend, including same-day sales.

    Most customers use a single window over their sales. Hot keys too large for one task, such as
    the walk-in account, are pre-aggregated by day, and the running totals are joined back.
    """
    sales = warehouse["fact_sales"].select(
        "sale_id", "customer_id", "date_id", "total_price"
    )
    date_lookup = lookup_by_id(warehouse, "dim_date", "full_date", "year")
    ytd_columns = ("orders_to_date", "spent_to_date")

    def with_ytd_totals(df: DataFrame) -> DataFrame:
        window = Window.partitionBy("customer_id", "year").orderBy("full_date")
        totals = F.sum("orders").over(window), F.sum("total_price").over(window)
        return df.withColumns(dict(zip(ytd_columns, totals)))

    def compute_ytd_directly(df: DataFrame) -> DataFrame:
        return with_ytd_totals(look_up(df, date_lookup).withColumn("orders", lit(1)))

    def compute_ytd_preaggregated(df: DataFrame) -> DataFrame:
        join_keys = ["customer_id", "date_id"]
        daily_totals = df.groupBy(*join_keys).agg(
            count("*").alias("orders"), F.sum("total_price").alias("total_price")
        )
        daily_ytd = with_ytd_totals(look_up(daily_totals, date_lookup)).select(
            *join_keys, "full_date", *ytd_columns
        )
        return look_up(df.drop("total_price"), Lookup(daily_ytd, join_keys))

    output_columns = ("sale_id", "customer_id", "full_date", *ytd_columns)
    (hot_keys,) = find_hot_keys(sales, [["customer_id"]])
    if not hot_keys:
        return compute_ytd_directly(sales).select(*output_columns)
    is_hot = hot_keys.parts("customer_id") > 1
    non_skewed = compute_ytd_directly(sales.filter(~is_hot)).select(*output_columns)
    return non_skewed.unionByName(
        compute_ytd_preaggregated(sales.filter(is_hot)).select(*output_columns)
    )
