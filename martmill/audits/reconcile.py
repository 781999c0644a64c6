"""Row count and revenue reconciliation between source and target tables."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from martmill.operators.sets import union_all
from martmill.operators.tally import SummaryInput, summarize_tables


def count_table_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return `table_name, row_count` for each table, including empty ones."""
    inputs = [SummaryInput({"table_name": name}, df) for name, df in tables.items()]
    return summarize_tables(inputs).drop("revenue")


def reconcile_raw_with_fact(raw_df: DataFrame, fact_df: DataFrame) -> DataFrame:
    """Return one row with the raw and fact row counts and revenue, and their differences.

    Rows are counted per amount on both sides and the counts are subtracted. This avoids a join and,
    unlike subtracting two large sums, does not let floating-point error mask a small discrepancy.
    """
    combined_df = union_all(
        [
            raw_df.selectExpr(
                "CAST(sale_total_price AS double) AS amount", "1 AS raw", "0 AS fact"
            ),
            fact_df.selectExpr("total_price AS amount", "0 AS raw", "1 AS fact"),
        ]
    )
    counts_df = (
        combined_df.groupBy("amount")
        .agg(F.sum("raw").alias("raw"), F.sum("fact").alias("fact"))
        .withColumn("lost", col("raw") - col("fact"))
    )
    count_columns = ("raw", "fact", "lost")
    totals_df = counts_df.agg(
        *[F.sum(name).alias(f"{name}_rows") for name in count_columns],
        *[
            F.sum(col(name) * col("amount")).alias(f"{name}_revenue")
            for name in count_columns
        ],
    )
    return totals_df.fillna(0).withColumn("balanced", col("lost_rows") == 0)
