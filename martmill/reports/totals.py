"""Additive sales measures (sums and counts) that can be rolled up to any coarser grain."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, try_divide

_AGGREGATES = {
    "orders_count": "count(*)",
    "priced_orders": "count(total_price)",
    "total_revenue": "sum(total_price)",
    "counted_orders": "count(quantity)",
    "total_quantity": "sum(quantity)",
}

# Measures required by `avg_order_value` and `avg_order_quantity`. Both averages exclude nulls.
REVENUE_MEASURES = ("orders_count", "priced_orders", "total_revenue")
QUANTITY_MEASURES = ("counted_orders", "total_quantity")


def aggregate_by_key(
    sales_df: DataFrame,
    key_cols: Sequence[str],
    measures: Sequence[str] = REVENUE_MEASURES,
) -> DataFrame:
    """Group the fact rows by `key_cols` and compute the given measures."""
    return sales_df.groupBy(*key_cols).agg(
        *[expr(_AGGREGATES[name]).alias(name) for name in measures]
    )


def join_dimension_totals(
    sales_df: DataFrame,
    dim_df: DataFrame,
    join_key: str,
    measures: Sequence[str] = REVENUE_MEASURES,
) -> DataFrame:
    """Aggregate sales by `join_key` and inner join the totals to the dimension.

    Both sides are unique on the key, and the totals are already partitioned by it. A sort-merge
    join therefore shuffles only the dimension, once, which is cheaper than broadcasting it.
    """
    return aggregate_by_key(sales_df, [join_key], measures).join(
        dim_df.hint("merge"), join_key
    )


def sum_measures(*measures: str) -> list[Column]:
    """Return a sum expression for each measure, aliased to the measure's name."""
    return [F.sum(name).alias(name) for name in measures]


def avg_order_value() -> Column:
    """Return the average order value, excluding sales with a null amount."""
    return try_divide("total_revenue", "priced_orders")


def avg_order_quantity() -> Column:
    """Return the average order quantity, excluding sales with a null quantity."""
    return try_divide("total_quantity", "counted_orders")
