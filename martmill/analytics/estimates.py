"""Metrics from mergeable sketches and histograms. All sales are scanned, but only summaries are merged."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    spark_partition_id,
    when,
)

from martmill.functions.text import present
from martmill.operators.joins import Lookup, look_up
from martmill.operators.ordering import with_running_sum
from martmill.operators.scratch import materialize_if_needed
from martmill.warehouse import snowflake
from martmill.warehouse.model import Warehouse

# 2^14 registers give a standard error of 0.8%, so a 5% error is six standard errors away.
_SKETCH_BITS = 14

_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

_KEY_COLUMNS = ("customer_id", "seller_id", "product_id", "store_id", "supplier_id")
# A sketch with M counters has a count error of at most this factor * total rows / M.
_FREQUENT_ITEMS_ERROR = 3.5
# Per-task sketches are first merged into this many groups, then into a single sketch.
_NUM_MERGE_GROUPS = 512


def estimate_buyers_by_country(warehouse: Warehouse) -> DataFrame:
    """Return exact order counts and approximate distinct buyers per store country, by month and year.

    Yearly rows have a null month and are computed by merging the monthly HyperLogLog sketches.
    """
    sales = look_up(
        warehouse["fact_sales"].select("customer_id", "date_id", "store_id"),
        snowflake.lookup_by_id(warehouse, "dim_date", "year", "month"),
        Lookup(snowflake.with_country(warehouse, "dim_store"), ["store_id"]),
    )
    monthly_sketches = sales.groupBy("country", "year", "month").agg(
        count("*").alias("orders"),
        hll_sketch_agg("customer_id", _SKETCH_BITS).alias("sketch"),
    )
    grouping_sets = [("country", "year", "month"), ("country", "year")]
    return monthly_sketches.groupingSets(grouping_sets, "country", "year", "month").agg(
        F.sum("orders").alias("orders_count"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("buyers"),
    )


def compute_order_value_quantiles(warehouse: Warehouse) -> DataFrame:
    """Compute the median, 90th and 99th percentile of order value per category.

    Quantiles come from a histogram of order values, accumulated over sorted ranges. The result is
    exact, and no task has to hold a whole category.
    """
    priced_sales = (
        warehouse["fact_sales"]
        .select("product_id", "total_price")
        .filter(present("total_price"))
    )
    histogram = materialize_if_needed(
        look_up(priced_sales, Lookup(snowflake.products(warehouse), ["product_id"]))
        .groupBy("category_name", "total_price")
        .agg(count("*").alias("checks"))
    )
    category_totals = histogram.groupBy("category_name").agg(
        F.sum("checks").alias("checks_count")
    )
    cumulative_counts = with_running_sum(
        histogram, "checks", ["total_price"], "so_far", within=["category_name"]
    )
    cumulative_share = col("so_far") / col("checks_count")
    quantiles = [
        F.min(when(cumulative_share >= probability, col("total_price"))).alias(name)
        for name, probability in _QUANTILES.items()
    ]
    return (
        look_up(cumulative_counts, Lookup(category_totals, ["category_name"]))
        .groupBy("category_name", "checks_count")
        .agg(*quantiles)
    )


def find_hot_keys(sales: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Find customers, sellers, products, stores and suppliers with at least `min_share` of all sales.

    Each task builds one frequent-items sketch per column. The count error is at most `min_share / 5`
    of all rows, so keys up to 40% below the threshold may also be returned.
    """
    tolerance = min_share / 5
    num_counters = math.ceil(_FREQUENT_ITEMS_ERROR / tolerance)
    max_candidates = math.ceil(1 / (min_share - 2 * tolerance))
    sketch_exprs = [
        f"approx_top_k_accumulate({key}, {num_counters}) AS {key}"
        for key in _KEY_COLUMNS
    ]
    estimate_exprs = [
        f"approx_top_k_estimate(approx_top_k_combine({key}, {num_counters}), {max_candidates}) AS {key}"
        for key in _KEY_COLUMNS
    ]
    top_keys = (
        sales.withColumn("group", spark_partition_id() % _NUM_MERGE_GROUPS)
        .groupBy("group")
        .agg(count("*").alias("rows"), *map(expr, sketch_exprs))
        # Unlike a global aggregate, grouping by a constant returns no rows for empty input.
        .groupBy(lit("all"))
        .agg(F.sum("rows").alias("total_rows"), *map(expr, estimate_exprs))
    )
    return (
        top_keys.unpivot("total_rows", list(_KEY_COLUMNS), "key_column", "keys")
        .select(
            "key_column",
            inline("keys").alias("key_value", "estimated_rows"),
            "total_rows",
        )
        .filter(col("estimated_rows") >= col("total_rows") * (min_share - tolerance))
    )
