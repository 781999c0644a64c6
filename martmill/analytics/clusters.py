"""Customer segmentation with k-means."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    lit,
    log1p,
    stddev_pop,
    struct,
    when,
)

from martmill.functions.statistics import has_multiple_values
from martmill.operators.scratch import materialize

FEATURE_COLUMNS = ("orders_count", "avg_check", "avg_quantity")


def cluster_customers(
    sales: DataFrame, num_clusters: int = 5, seed: int = 1
) -> DataFrame:
    """Return each customer's order count, average order value, average quantity and cluster.

    Refunds and zeros are excluded from the averages. The features are long-tailed and have different
    units, so they are log-transformed and standardized. The model is fit on all customers.
    """
    customers = materialize(
        sales.groupBy("customer_id").agg(
            count("*").alias("orders_count"),
            _positive_mean("total_price").alias("avg_check"),
            _positive_mean("quantity").alias("avg_quantity"),
        )
    )
    features = _build_standardized_log_features(customers)
    if not features:
        return customers.withColumn("cluster", lit(0))
    training_data = customers.withColumn("features", array_to_vector(array(*features)))
    kmeans = KMeans(
        k=num_clusters, seed=seed, maxIter=100, tol=0.01, predictionCol="cluster"
    )
    return kmeans.fit(training_data).transform(training_data).drop("features")


def _positive_mean(column: str) -> Column:
    return coalesce(avg(when(col(column) > 0, col(column))), lit(0.0))


def _build_standardized_log_features(customers: DataFrame) -> list[Column]:
    """Build standardized log features, skipping constant ones because they do not affect distance."""
    log_features = customers.select(
        *[log1p(name).alias(name) for name in FEATURE_COLUMNS]
    )
    feature_stats = log_features.agg(
        *[
            struct(has_multiple_values(name), avg(name), stddev_pop(name))
            for name in FEATURE_COLUMNS
        ]
    ).first()
    return [
        (log1p(name) - mean) / stddev
        for name, (has_variance, mean, stddev) in zip(FEATURE_COLUMNS, feature_stats)
        if has_variance
    ]
