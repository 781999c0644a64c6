"""Data quality checks for the marts before and after publishing."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, struct, when

from martmill.functions.text import present
from martmill.operators.sets import union_all
from martmill.publishing.keys import KeyedTable, profile_keys
from martmill.publishing.marts import MARTS, STORE_SALES, Mart
from martmill.publishing.publish import ReportStore, for_each_mart
from martmill.reports.products import products_sold
from martmill.reports.totals import sum_measures
from martmill.schemas import create_empty_df
from martmill.warehouse.model import Warehouse


def audit_mart_keys(warehouse: Warehouse) -> DataFrame:
    """Check that each mart's declared key is non-null and unique, and report its partition sizes."""

    def profile_mart_keys(mart: Mart, df: DataFrame) -> DataFrame:
        return profile_keys(df, mart.key).select(lit(mart.name).alias("report"), "*")

    return union_all(for_each_mart(warehouse, profile_mart_keys))


def build_mart_inventory(store: ReportStore, warehouse: Warehouse) -> DataFrame:
    """Report each expected mart's presence in the store, row count, and covered and missing sales."""
    fact_sales = warehouse["fact_sales"]
    spark = fact_sales.sparkSession
    existing_tables = store.tables()
    total_sales = fact_sales.count()
    # The two product marts have no order counts, so their coverage is computed from the warehouse.
    (product_sales,) = products_sold(warehouse).agg(F.sum("orders_count")).first()

    def summarize_mart(mart: Mart) -> DataFrame:
        is_present = mart.name in existing_tables
        df = store.read(mart) if is_present else create_empty_df(spark, mart.schema)
        if "orders_count" in mart.schema.names:
            covered_sales = F.sum("orders_count")
        else:
            covered_sales = when(count("*") > 0, product_sales)
        return df.agg(
            lit(mart.name).alias("report"),
            lit(is_present).alias("present"),
            count("*").alias("row_count"),
            (count("*") > 0).alias("has_rows"),
            coalesce(covered_sales, lit(0)).cast("long").alias("covered_sales"),
        )

    inventory = union_all(summarize_mart(mart) for mart in MARTS)
    return inventory.withColumn("lost_sales", total_sales - col("covered_sales"))


def diff_mart_across_stores(
    mart: Mart, left_store: ReportStore, right_store: ReportStore
) -> DataFrame:
    """Return mart rows whose counts differ between two stores, with `surplus` as left minus right.

    Rows with a null key column are excluded because a keyed store cannot hold them.
    """
    signed_rows = union_all(
        store.read(mart).filter(present(*mart.key)).withColumn("surplus", lit(sign))
        for store, sign in ((left_store, 1), (right_store, -1))
    )
    return (
        signed_rows.groupBy(*mart.schema.names)
        .agg(*sum_measures("surplus"))
        .filter("surplus != 0")
    )


def flag_stale_rows(
    table: KeyedTable, stored: DataFrame, latest: DataFrame
) -> DataFrame:
    """Return the stored rows with a `stale` flag that is true for keys absent from the latest version.

    A mart whose key includes a rank leaves stale rows when it is upserted instead of overwritten.
    """
    latest_keys = latest.select(*table.key, lit(False).alias("stale"))
    flagged = stored.join(latest_keys, list(table.key), "left").fillna({"stale": True})
    return flagged.select(*stored.columns, "stale")


def detect_store_mart_drift(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return store mart rows that are missing from the old snapshot or differ in order count or rank.

    Revenue is reported but not compared, as floating-point sums of the same sales can differ slightly.
    """

    def select_prefixed_metrics(snapshot: DataFrame, prefix: str) -> DataFrame:
        return snapshot.select(
            struct(*STORE_SALES.grain).alias("store"),
            col("orders_count").alias(f"{prefix}_orders"),
            col("total_revenue").alias(f"{prefix}_revenue"),
            col("revenue_rank").alias(f"{prefix}_rank"),
        )

    status = (
        when(col("old_orders").isNull(), "missing")
        .when(col("old_orders") != col("new_orders"), "changed")
        .when(col("old_rank") != col("new_rank"), "reranked")
    )
    metric_columns = [
        f"{prefix}_{name}"
        for name in ("orders", "revenue", "rank")
        for prefix in ("old", "new")
    ]
    # Using a struct as the join key makes the comparison of its fields null-safe.
    joined = select_prefixed_metrics(new, "new").join(
        select_prefixed_metrics(old, "old"), "store", "left"
    )
    return joined.select("store.*", status.alias("status"), *metric_columns).filter(
        "status IS NOT NULL"
    )
