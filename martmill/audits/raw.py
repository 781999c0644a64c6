"""Data profiling and key conflict checks for the raw table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, get, lit, posexplode, when
from pyspark.sql.types import DataType

from martmill.operators.sets import union_all
from martmill.schemas import TEXT

# Limits memory use: each task holds the distinct values of every column it scans.
_COLUMNS_PER_SCAN = 8

# Maps each entity to its natural key and the attributes that must be consistent for that key.
_ENTITY_COLUMNS = {
    "customer": (
        "sale_customer_id",
        (
            "customer_first_name",
            "customer_last_name",
            "customer_email",
            "customer_country",
        ),
    ),
    "seller": (
        "sale_seller_id",
        ("seller_first_name", "seller_last_name", "seller_email", "seller_country"),
    ),
    "product": (
        "sale_product_id",
        ("product_name", "product_category", "product_brand", "product_price"),
    ),
}


def profile_columns(df: DataFrame) -> DataFrame:
    """Return each column's null, empty string and exact distinct counts, and max string length.

    Each column is scanned once, in a small batch of columns of the same type. Only each task's
    distinct values are shuffled.
    """
    data_types = dict.fromkeys(field.dataType for field in df.schema)
    return union_all(
        _profile_columns_of_type(df, data_type) for data_type in data_types
    )


def _profile_columns_of_type(df: DataFrame, data_type: DataType) -> DataFrame:
    def unpivot_batch(start: int) -> DataFrame:
        exploded_df = df.select(
            posexplode(array(*columns[start : start + _COLUMNS_PER_SCAN]))
        )
        return exploded_df.selectExpr(f"pos + {start} AS position", "col AS value")

    columns = [field.name for field in df.schema if field.dataType == data_type]
    value_counts_df = (
        union_all(
            unpivot_batch(start) for start in range(0, len(columns), _COLUMNS_PER_SCAN)
        )
        .groupBy("position", "value")
        .agg(count("*").alias("rows"))
    )
    # Add a zero-count null per column so that every column is reported even if the table is empty.
    positions_df = df.sparkSession.range(len(columns), numPartitions=1)
    placeholders_df = positions_df.selectExpr("int(id) AS position", "0 AS rows")
    row_count = col("rows")
    length = F.length("value") if data_type == TEXT else lit(None).cast("int")
    return (
        value_counts_df.unionByName(placeholders_df, allowMissingColumns=True)
        .groupBy("position")
        .agg(
            F.sum(when(col("value").isNull(), row_count)).alias("null_rows"),
            F.sum(when(length == 0, row_count).otherwise(0)).alias("empty_rows"),
            count("value").alias("distinct_values"),
            F.max(length).alias("max_length"),
        )
        .withColumn("position", get(lit(columns), "position"))
        .withColumnRenamed("position", "column_name")
    )


def find_key_conflicts(raw_df: DataFrame) -> DataFrame:
    """Return the customer, seller and product ids that have conflicting attribute values.

    The dimension tables keep only one version of each id.
    """

    def count_versions(entity: str, key: str, attributes: tuple[str, ...]) -> DataFrame:
        versions_df = (
            raw_df.filter(col(key).isNotNull()).groupBy(key, *attributes).count()
        )
        return versions_df.groupBy(
            lit(entity).alias("entity"), col(key).alias("natural_id")
        ).agg(
            count("*").alias("versions_count"),
            F.sum("count").alias("row_count"),
            F.max("count").alias("top_version_rows"),
        )

    counts_df = union_all(
        count_versions(entity, *columns) for entity, columns in _ENTITY_COLUMNS.items()
    )
    return counts_df.filter(col("versions_count") > 1)
