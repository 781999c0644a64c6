"""Row counts and revenue totals for multiple tables in a single aggregation."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, get, lit

from martmill.operators.sets import union_all


@dataclass(frozen=True)
class SummaryInput:
    """A table to summarize, the labels for its summary row, and its revenue column."""

    labels: Mapping[str, str | int | bool]
    rows: DataFrame
    amount: str | None = None


@dataclass(frozen=True)
class TableTotals:
    """A table's row count and revenue. Revenue is None if there are no non-null amounts."""

    row_count: int
    revenue: float | None


def compute_totals(df: DataFrame, amount_col: str) -> TableTotals:
    """Eagerly compute the row count and the sum of `amount_col` in one pass."""
    return TableTotals(
        *df.agg(count("*"), F.sum(col(amount_col).cast("double"))).first()
    )


def summarize_tables(tables: Sequence[SummaryInput]) -> DataFrame:
    """Return one row per table, including empty ones, with its labels, `row_count` and `revenue`.

    All tables share one aggregation, which avoids running a separate count job for each.
    """
    metric_dfs = [
        table.rows.selectExpr(
            f"{index} AS line", "1 AS rows", f"{_amount_expr(table)} AS amount"
        )
        for index, table in enumerate(tables)
    ]
    index_df = tables[0].rows.sparkSession.range(len(tables), numPartitions=1)
    placeholder_df = index_df.selectExpr(
        "int(id) AS line", "0 AS rows", "double(NULL) AS amount"
    )
    label_cols = [
        get(lit([table.labels[name] for table in tables]), "line").alias(name)
        for name in tables[0].labels
    ]
    return (
        union_all([*metric_dfs, placeholder_df])
        .groupBy("line")
        .agg(
            *label_cols,
            F.sum("rows").alias("row_count"),
            F.sum("amount").alias("revenue"),
        )
        .drop("line")
    )


def _amount_expr(table: SummaryInput) -> str:
    return f"double(`{table.amount}`)" if table.amount else "double(NULL)"
