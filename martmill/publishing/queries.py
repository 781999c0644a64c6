"""Predefined queries that publish marts from a dataset's stored warehouse.

Each query writes under `target` (default: the cluster's scratch space) and reads its result back.
"""

from pyspark.sql import DataFrame, SparkSession

from martmill.operators.scratch import materialize
from martmill.publishing import exports, graph
from martmill.publishing.keyed_store import KeyedStore
from martmill.publishing.layout import add_storage_positions
from martmill.publishing.marts import (
    CUSTOMER_SALES,
    PRODUCT_QUALITY,
    PRODUCT_SALES,
    TIME_SALES,
    Mart,
)
from martmill.publishing.publish import summarize_publish_results, publish_marts
from martmill.sources.dataset import read_warehouse
from martmill.sources.folder import Folder


def mart_partitioned_layout(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write the quality mart and return its rows with their storage positions.

    The mart is partitioned by category and sorted by descending rating.
    """
    store = _write_to_keyed_store(spark, data_dir, target, PRODUCT_QUALITY)
    group_cols = [PRODUCT_QUALITY.partition_column]
    return add_storage_positions(store.read(PRODUCT_QUALITY), group_cols).drop(
        "file_name"
    )


def mart_partition_read(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    category: str = "Food",
) -> DataFrame:
    """Write the product mart partitioned by category and return the top ten in `category`."""
    store = _write_to_keyed_store(spark, data_dir, target, PRODUCT_SALES)
    return store.read_partition(PRODUCT_SALES, category).limit(10)


def mart_year_read(
    spark: SparkSession, data_dir: str, target: str | None = None, year: int = 2023
) -> DataFrame:
    """Write the time mart partitioned by year and return the rows for `year`, sorted by month."""
    return _write_to_keyed_store(spark, data_dir, target, TIME_SALES).read_partition(
        TIME_SALES, year
    )


def mart_documents(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Export the six marts as collections of JSON documents."""
    return exports.export_documents(
        read_warehouse(spark, data_dir), Folder(spark, target)
    )


def mart_key_values(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Export the six marts as key-value records, one row per field."""
    return exports.export_key_values(
        read_warehouse(spark, data_dir), Folder(spark, target)
    )


def mart_nodes(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Export the six marts and their categories, years and locations as graph nodes."""
    mart_graph = graph.build_mart_graph(read_warehouse(spark, data_dir))
    return graph.export_nodes(mart_graph, Folder(spark, target))


def mart_edges(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Export the edges between the marts' graph nodes."""
    mart_graph = graph.build_mart_graph(read_warehouse(spark, data_dir))
    return graph.export_edges(mart_graph, Folder(spark, target))


def _write_to_keyed_store(
    spark: SparkSession, data_dir: str, target: str | None, mart: Mart
) -> KeyedStore:
    store = KeyedStore(Folder(spark, target))
    store.replace(mart, mart.compute(read_warehouse(spark, data_dir)))
    return store
