"""Product analytics: ABC classification, shelf-life violations and demand regression."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    covar_pop,
    desc,
    lit,
    try_divide,
    var_pop,
    when,
)

from martmill.functions.money import cents
from martmill.functions.statistics import has_multiple_values
from martmill.functions.text import present
from martmill.operators.joins import Lookup, broadcast_if_small, look_up
from martmill.operators.ordering import with_running_sum
from martmill.operators.scratch import materialize_if_needed
from martmill.warehouse import snowflake
from martmill.warehouse.model import Warehouse

# Cumulative revenue thresholds, in percent, for class A and for classes A and B combined.
_CLASS_A_PERCENT = 80
_CLASS_B_PERCENT = 95

# The regression needs more observations than coefficients, and features that are not collinear.
_MIN_EXAMPLES = 4
_MAX_SQUARED_CORRELATION = 0.9999


def classify_products_abc(warehouse: Warehouse) -> DataFrame:
    """Classify products with positive revenue as A, B or C, in descending order of revenue.

    A product that straddles a threshold gets the higher class. Amounts are summed in whole cents so
    that threshold comparisons are exact.
    """
    product_revenue = (
        warehouse["fact_sales"]
        .groupBy("product_id")
        .agg(F.sum(cents(col("total_price"))).alias("cents"))
        .filter(col("cents") > 0)
    )
    categories = broadcast_if_small(snowflake.products(warehouse))
    products = materialize_if_needed(product_revenue.join(categories, "product_id"))
    cumulative = with_running_sum(
        products, "cents", [desc("cents"), "product_id"], "so_far"
    ).withColumn("total", products.agg(F.sum("cents")).scalar())
    preceding_cents = col("so_far") - col("cents")
    total_cents = col("total")
    abc_class = (
        when(preceding_cents * 100 < total_cents * _CLASS_A_PERCENT, "A")
        .when(preceding_cents * 100 < total_cents * _CLASS_B_PERCENT, "B")
        .otherwise("C")
    )
    return cumulative.select(
        "product_id",
        "category_name",
        (col("cents") / 100).alias("total_revenue"),
        (col("so_far") / total_cents).alias("cumulative_share"),
        abc_class.alias("abc_class"),
    )


def count_shelf_life_violations(warehouse: Warehouse) -> DataFrame:
    """Count sales made before a product's release or after its expiry, per category and year."""
    dates = warehouse["dim_date"].select("date_id", "full_date")
    products = look_up(
        snowflake.products(warehouse, "release_date_id", "expiry_date_id"),
        Lookup(dates.toDF("release_date_id", "released"), ["release_date_id"]),
        Lookup(dates.toDF("expiry_date_id", "expires"), ["expiry_date_id"]),
        how="left",
    ).drop("release_date_id", "expiry_date_id")
    sales = look_up(
        warehouse["fact_sales"].select("product_id", "date_id", "total_price"),
        snowflake.lookup_by_id(warehouse, "dim_date", "full_date", "year"),
        Lookup(products, ["product_id"]),
    )
    is_expired = col("full_date") > col("expires")
    expired_revenue = F.sum(when(is_expired, col("total_price")))
    return sales.groupBy("category_name", "year").agg(
        count("*").alias("orders_count"),
        count_if(col("full_date") < col("released")).alias("before_release"),
        count_if(is_expired).alias("after_expiry"),
        count_if(~present("released", "expires")).alias("unknown_dates"),
        coalesce(expired_revenue, lit(0.0)).alias("expired_revenue"),
    )


def fit_demand_models(quality_mart: DataFrame) -> DataFrame:
    """Fit a least-squares regression of units sold on rating and review count for each category.

    The fit is solved from covariances, which support partial aggregation, so no task processes a
    whole category. Coefficients are null when the data is insufficient to determine them.
    """
    rating = "rating"
    reviews = "reviews_count"
    units = "total_sold"
    rating_var = var_pop(rating)
    reviews_var = var_pop(reviews)
    feature_cov = covar_pop(rating, reviews)
    rating_units_cov = covar_pop(rating, units)
    reviews_units_cov = covar_pop(reviews, units)

    determinant = rating_var * reviews_var - feature_cov * feature_cov
    rating_coef = try_divide(
        rating_units_cov * reviews_var - reviews_units_cov * feature_cov, determinant
    )
    reviews_coef = try_divide(
        reviews_units_cov * rating_var - rating_units_cov * feature_cov, determinant
    )
    explained_var = rating_coef * rating_units_cov + reviews_coef * reviews_units_cov
    model_columns = {
        "intercept": avg(units)
        - rating_coef * avg(rating)
        - reviews_coef * avg(reviews),
        "rating_effect": rating_coef,
        "reviews_effect": reviews_coef,
        "r_squared": when(
            has_multiple_values(units), try_divide(explained_var, var_pop(units))
        ),
    }
    can_fit = (
        (count("*") >= _MIN_EXAMPLES)
        & has_multiple_values(rating)
        & has_multiple_values(reviews)
        & (
            feature_cov * feature_cov
            <= rating_var * reviews_var * _MAX_SQUARED_CORRELATION
        )
    )
    return (
        quality_mart.filter(present(rating, reviews, units))
        .groupBy("category_name")
        .agg(
            count("*").alias("products_count"),
            *[
                when(can_fit, value).alias(name)
                for name, value in model_columns.items()
            ],
        )
    )
