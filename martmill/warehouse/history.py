"""List price history (SCD Type 2), which the product dimension's single row per id cannot track."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, lead

from martmill.functions.dates import parse_date
from martmill.functions.text import present


def build_price_history(raw: DataFrame) -> DataFrame:
    """Return one row per product and period of unchanged list price.

    The daily price is the lowest list price among that day's sales. A period runs from `valid_from`
    (inclusive) to `valid_to` (exclusive), which is null for the current price.
    """
    prices = raw.select(
        col("sale_product_id").alias("product_id"),
        col("product_price").cast("double").alias("price"),
        parse_date("sale_date").alias("valid_from"),
    )
    daily_prices = (
        prices.filter(present(*prices.columns))
        .groupBy("product_id", "valid_from")
        .agg(F.min("price").alias("price"))
    )
    # Each window partition has at most one row per day, regardless of the product's sales volume.
    window = Window.partitionBy("product_id").orderBy("valid_from")
    price_changes = daily_prices.withColumn("before", lag("price").over(window)).filter(
        "NOT price <=> before"
    )
    return price_changes.select(
        *prices.columns, lead("valid_from").over(window).alias("valid_to")
    )
