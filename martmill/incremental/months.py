"""Incremental merge of new and late-arriving sales into the published time mart."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    collect_set,
    flatten,
    lit,
    month,
    sort_array,
    year,
)
from pyspark.sql.types import ArrayType, StructType

from martmill.functions.dates import parse_date
from martmill.functions.text import present
from martmill.operators.scratch import materialize, materialize_if_needed
from martmill.publishing.keyed_store import KeyedStore
from martmill.publishing.keys import KeyedTable
from martmill.publishing.marts import TIME_SALES
from martmill.reports.periods import GRAIN, monthly_totals, build_time_report
from martmill.reports.totals import REVENUE_MEASURES, sum_measures, aggregate_by_key
from martmill.schemas import LONG, build_schema
from martmill.warehouse.model import Warehouse

# Stored alongside the mart's columns: the denominator of its average, the number of orders added
# by merges, and the ids of all deliveries merged into the year.
_MERGE_METADATA_SCHEMA = build_schema(
    priced_orders=LONG, added_orders=LONG, deliveries=ArrayType(LONG)
)

MONTHLY_SALES_TABLE = KeyedTable(
    name="monthly_sales",
    schema=StructType([*TIME_SALES.schema, *_MERGE_METADATA_SCHEMA]),
    key=GRAIN,
)


def publish_monthly_sales(store: KeyedStore, warehouse: Warehouse) -> None:
    """Publish the time mart, partitioned by year, with the metadata needed for later merges."""
    initial_metadata = {"added_orders": lit(0), "deliveries": array()}
    monthly_df = monthly_totals(warehouse).withColumns(initial_metadata)
    store.replace(
        MONTHLY_SALES_TABLE,
        build_time_report(monthly_df, *_MERGE_METADATA_SCHEMA.names),
    )


def merge_sales(store: KeyedStore, raw_df: DataFrame, delivery: int) -> None:
    """Merge raw sales with a valid date into the monthly totals, rewriting only affected years.

    Each delivery must have a unique id, and deliveries may arrive in any order. The merge is
    idempotent: years that already include the delivery are skipped, so a retry never double-counts.
    """
    published_df = store.read(MONTHLY_SALES_TABLE)
    up_to_date_df = published_df.filter(array_contains("deliveries", delivery))
    delta_df = materialize(
        _aggregate_monthly_totals(raw_df).join(up_to_date_df, "year", "left_anti")
    )

    measures = (*REVENUE_MEASURES, "added_orders")
    # Later months of an affected year are rewritten too, because their cumulative revenue changes.
    affected_df = published_df.join(delta_df, "year", "left_semi").select(
        *GRAIN, *measures, "deliveries"
    )
    merged_deliveries = flatten(
        collect_set("deliveries").over(Window.partitionBy("year"))
    )
    monthly_df = (
        affected_df.unionByName(delta_df.withColumn("deliveries", lit([delivery])))
        .withColumn("deliveries", sort_array(merged_deliveries))
        .groupBy(*GRAIN, "deliveries")
        .agg(*sum_measures(*measures))
    )
    store.upsert(
        MONTHLY_SALES_TABLE,
        build_time_report(monthly_df, *_MERGE_METADATA_SCHEMA.names),
    )


def _aggregate_monthly_totals(raw_df: DataFrame) -> DataFrame:
    """Aggregate sales by month, pre-aggregating by date string so each is parsed only once."""
    sales_df = raw_df.selectExpr(
        "sale_date", "CAST(sale_total_price AS double) AS total_price"
    )
    daily_df = materialize_if_needed(
        aggregate_by_key(sales_df, ["sale_date"])
    ).withColumn("day", parse_date("sale_date"))
    return (
        daily_df.filter(present("day"))
        .groupBy(year("day").alias("year"), month("day").alias("month"))
        .agg(
            *sum_measures(*REVENUE_MEASURES),
            F.sum("orders_count").alias("added_orders")
        )
    )
