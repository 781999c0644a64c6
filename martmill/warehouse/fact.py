"""Resolve raw sales against the dimensions to produce fact rows and rejected rows."""

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, lit, when

from martmill.functions.dates import date_string_variants
from martmill.functions.text import present
from martmill.operators.concurrency import map_concurrently
from martmill.operators.joins import (
    Lookup,
    broadcast_if_small,
    look_up,
    build_membership_lookup,
)
from martmill.operators.ordering import with_row_number
from martmill.operators.scratch import materialize, materialize_if_needed
from martmill.warehouse.model import Warehouse, key_column

DIMENSIONS = (
    "dim_date",
    "dim_customer",
    "dim_seller",
    "dim_product",
    "dim_store",
    "dim_supplier",
)

# Maps each dimension keyed by source id to the raw column holding that id.
_SOURCE_ID_COLUMNS = {
    "dim_customer": "sale_customer_id",
    "dim_seller": "sale_seller_id",
    "dim_product": "sale_product_id",
}

# The raw join keys to the dimensions. `SALE_COLUMNS` adds the other columns the fact table needs.
_JOIN_KEY_COLUMNS = (
    "sale_date",
    *_SOURCE_ID_COLUMNS.values(),
    "store_name",
    "store_email",
    "supplier_name",
    "supplier_email",
)
SALE_COLUMNS = (
    "id",
    *_JOIN_KEY_COLUMNS,
    "product_name",
    "sale_quantity",
    "sale_total_price",
)

QUARANTINE_TABLE = "rejected_sales"

# Maps each rejection reason to the foreign key that could not be resolved.
REJECTION_FLAGS = {
    "bad_date": "date_id",
    "no_customer": "customer_id",
    "no_seller": "seller_id",
    "no_product": "product_id",
    "no_store": "store_id",
    "no_supplier": "supplier_id",
}

# Rows that tie on all of these are identical fact rows, so sale ids do not depend on input order.
_SALE_SORT_COLUMNS = (
    "id",
    "sale_date",
    "customer_id",
    "seller_id",
    "product_name",
    "product_id",
    "store_id",
    "supplier_id",
    "quantity",
    "total_price",
)


@dataclass(frozen=True)
class SalesProfile:
    """Statistics on raw sales from earlier passes. Anything omitted requires rescanning the sales.

    `absent_ids` maps a dimension to all source ids that occur in the sales but not in it.
    """

    row_count: int | None = None
    absent_ids: Warehouse = field(default_factory=dict)


_EMPTY_PROFILE = SalesProfile()


def resolve_sales(
    raw: DataFrame, dimensions: Warehouse, profile: SalesProfile = _EMPTY_PROFILE
) -> DataFrame:
    """Add the two measures and a foreign key for each of the `DIMENSIONS` provided.

    A foreign key is null where the sale has no match. No rows are dropped or duplicated.
    """
    measures = ("sale_quantity AS quantity", "double(sale_total_price) AS total_price")
    return _look_up_dimension_ids(raw, dimensions, profile).selectExpr("*", *measures)


def get_matched_sales(raw: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Return fact rows without sale ids for sales that match all dimensions, keeping duplicates."""
    return _filter_matched(resolve_sales(raw.select(*SALE_COLUMNS), warehouse))


def split_sales_by_match(
    raw: DataFrame, warehouse: Warehouse, profile: SalesProfile = _EMPTY_PROFILE
) -> tuple[DataFrame, DataFrame]:
    """Split sales into matched and unmatched rows with a single lookup pass.

    Matched rows are the same as in `get_matched_sales`. Unmatched rows keep their `SALE_COLUMNS`.
    """
    resolved_df = materialize(
        resolve_sales(raw.select(*SALE_COLUMNS), warehouse, profile).select(
            *dict.fromkeys([*SALE_COLUMNS, "date_id", *_SALE_SORT_COLUMNS])
        )
    )
    unmatched_df = resolved_df.filter(~present(*REJECTION_FLAGS.values()))
    return _filter_matched(resolved_df), unmatched_df.select(*SALE_COLUMNS)


def assign_sale_ids(matched_df: DataFrame, first_id: int = 1) -> DataFrame:
    """Build the fact table by adding consecutive sale ids to the output of `get_matched_sales`."""
    sort_only_columns = ["id", "sale_date", "product_name"]
    return with_row_number(
        matched_df,
        _SALE_SORT_COLUMNS,
        "sale_id",
        first=first_id,
        drop=sort_only_columns,
    )


def rejected_sales(raw: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Return the raw rows that fail a dimension lookup, with all columns plus `REJECTION_FLAGS`.

    Only distinct join keys are shuffled to find those missing from a dimension. There are usually
    few missing keys, in which case the raw rows are never shuffled.
    """
    raw = materialize_if_needed(raw)
    lookups = []
    flags = {}
    for table, flag in zip(DIMENSIONS, REJECTION_FLAGS):
        join_keys = _raw_join_key_exprs(table)
        known_keys = broadcast_if_small(
            warehouse[table].withColumns(join_keys).select(*join_keys)
        )
        missing_keys = (
            raw.select(*join_keys)
            .dropna()
            .distinct()
            .join(known_keys, list(join_keys), "anti")
        )
        lookups.append(
            Lookup(missing_keys.withColumn(flag, lit(True)), list(join_keys))
        )
        flags[flag] = present(flag) | ~present(*join_keys)
    flagged_df = look_up(raw, *lookups, how="left").withColumns(flags)
    return flagged_df.filter(" OR ".join(flags)).select(*raw.columns, *flags)


def prune_dimensions(raw: DataFrame, dimensions: Warehouse) -> Warehouse:
    """Filter each of the `DIMENSIONS` provided to the members referenced by the raw rows.

    As long as the raw join keys are small enough to broadcast, dimensions are scanned but never
    shuffled.
    """

    def prune_dimension(table: str) -> DataFrame:
        join_keys = _raw_join_key_exprs(table)
        dimension = dimensions[table]
        referenced_keys = broadcast_if_small(raw.select(*join_keys).distinct())
        members = dimension.withColumns(join_keys).join(
            referenced_keys, list(join_keys), "semi"
        )
        return materialize(members.select(dimension.columns))

    return dict(
        zip(dimensions, map_concurrently(raw.sparkSession, prune_dimension, dimensions))
    )


def _filter_matched(resolved_df: DataFrame) -> DataFrame:
    return resolved_df.filter(present(*REJECTION_FLAGS.values())).select(
        "date_id", *_SALE_SORT_COLUMNS
    )


def _look_up_dimension_ids(
    raw: DataFrame, dimensions: Warehouse, profile: SalesProfile
) -> DataFrame:
    lookups, source_id_exprs = [], {}
    for table in (table for table in DIMENSIONS if table in dimensions):
        members = dimensions[table]
        join_keys = _raw_join_key_exprs(table)
        id_column = key_column(table)
        if table in _SOURCE_ID_COLUMNS:
            member_ids = members.select(id_column)
            absent_ids = profile.absent_ids.get(table)
            lookup, is_member = build_membership_lookup(
                raw, _SOURCE_ID_COLUMNS[table], member_ids, absent_ids
            )
            source_id_exprs[id_column] = when(is_member, col(_SOURCE_ID_COLUMNS[table]))
        else:
            lookup = Lookup(
                members.withColumns(join_keys).select(id_column, *join_keys),
                list(join_keys),
            )
        lookups.append(lookup)
    return look_up(raw, *lookups, how="left", row_count=profile.row_count).withColumns(
        source_id_exprs
    )


def _raw_join_key_exprs(table: str) -> dict[str, Column]:
    """Map each raw join key column to the equivalent expression on the dimension's columns.

    Each date is exploded into all of its string formats, which avoids parsing every sale's date.
    """
    if table in _SOURCE_ID_COLUMNS:
        return {_SOURCE_ID_COLUMNS[table]: col(key_column(table))}
    if table == "dim_date":
        return {"sale_date": explode(date_string_variants("full_date"))}
    if table == "dim_store":
        return {"store_name": col("store_name"), "store_email": col("email")}
    return {"supplier_name": col("name"), "supplier_email": col("email")}
