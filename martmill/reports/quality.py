"""The quality mart: ratings, reviews and sales by product ID."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, lit

from martmill.functions.statistics import correlation_or_zero
from martmill.functions.text import present
from martmill.operators.ordering import top_n_with_rank
from martmill.operators.scratch import materialize_if_needed
from martmill.reports.products import products_sold
from martmill.warehouse.model import Warehouse

GRAIN = ("product_id",)
_PRODUCT_COLUMNS = ("product_id", "product_name", "category_name", "rating")


def product_quality(warehouse: Warehouse) -> DataFrame:
    """Build the quality mart.

    `rating_sales_corr` is the correlation of rating and quantity within one product's sales, or 0.0
    if undefined. Each product has a single rating, so the value is always 0.0. Use
    `rating_correlation` for the correlation across products.
    """
    return products_sold(warehouse).select(
        *_PRODUCT_COLUMNS,
        col("reviews").cast("long").alias("reviews_count"),
        col("total_quantity").alias("total_sold"),
        "total_revenue",
        lit(0.0).alias("rating_sales_corr"),
    )


def rating_extremes(quality_df: DataFrame) -> DataFrame:
    """Return the highest-rated and lowest-rated products, including ties."""
    ratings_df = materialize_if_needed(
        quality_df.select(*_PRODUCT_COLUMNS, "total_sold")
    )
    extremes_df = ratings_df.agg(
        F.max("rating").alias("highest"), F.min("rating").alias("lowest")
    )
    unpivoted_df = extremes_df.unpivot([], ["highest", "lowest"], "side", "rating")
    return ratings_df.join(broadcast(unpivoted_df), "rating").select(
        "side", *ratings_df.columns
    )


def rating_correlation(quality_df: DataFrame) -> DataFrame:
    """Return the correlation of rating and units sold across products, per category and overall."""
    non_null_df = quality_df.filter(present("rating", "total_sold"))
    pairs_df = materialize_if_needed(
        non_null_df.select("category_name", "rating", "total_sold")
    )
    measures = [
        count("*").alias("products_count"),
        correlation_or_zero("rating", "total_sold").alias("correlation"),
    ]
    by_category_df = pairs_df.groupBy(
        lit("category").alias("scope"), "category_name"
    ).agg(*measures)
    overall_df = pairs_df.agg(lit("all").alias("scope"), *measures)
    return by_category_df.unionByName(overall_df, allowMissingColumns=True)


def most_reviewed(quality_df: DataFrame, ranks: int = 10) -> DataFrame:
    """Return the products ranked in the top `ranks` by review count, including all ties."""
    reviewed_df = materialize_if_needed(
        quality_df.select(*_PRODUCT_COLUMNS, "reviews_count").filter(
            present("reviews_count")
        )
    )
    counts_df = reviewed_df.select("reviews_count")
    # At most `ranks` rows, so it is safe to broadcast.
    top_counts_df = top_n_with_rank(
        counts_df, col("reviews_count"), "reviews_rank", ranks
    ).distinct()
    return reviewed_df.join(broadcast(top_counts_df), "reviews_count").select(
        *reviewed_df.columns, "reviews_rank"
    )
