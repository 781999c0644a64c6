"""Stateful streams that publish running totals and the first row per key after each micro-batch.

All are plain streaming aggregations. Each task pre-aggregates to one row per key before the
shuffle, and Spark's state store holds one row per key.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from martmill.functions.text import present
from martmill.operators.joins import broadcast_if_small
from martmill.operators.scratch import materialize_if_needed
from martmill.publishing.keyed_store import KeyedStore
from martmill.publishing.keys import KeyedTable
from martmill.publishing.marts import TIME_SALES
from martmill.publishing.sorted_store import SortedStore
from martmill.reports import periods
from martmill.reports.totals import avg_order_value, aggregate_by_key
from martmill.schemas import DOUBLE, LONG, TEXT, create_empty_df, build_schema
from martmill.sources.folder import Folder
from martmill.streaming.batches import start_foreach_batch
from martmill.warehouse import entities, snowflake
from martmill.warehouse.model import Warehouse

# Each micro-batch writes only its changed keys. This many batches are compacted in one rewrite.
_BATCHES_PER_REWRITE = 16

CUSTOMER_TOTALS = KeyedTable(
    name="customer_totals",
    schema=build_schema(
        customer_id=LONG,
        country=TEXT,
        orders_count=LONG,
        total_spent=DOUBLE,
        avg_check=DOUBLE,
    ),
    key=("customer_id",),
    bucketed=True,
)

FIRST_SELLERS = KeyedTable(
    name="sellers",
    schema=build_schema(
        seller_id=LONG,
        source_id=LONG,
        first_name=TEXT,
        last_name=TEXT,
        email=TEXT,
        country=TEXT,
        postal_code=TEXT,
    ),
    key=("seller_id",),
    bucketed=True,
)


def maintain_time_report(
    sales: DataFrame, warehouse: Warehouse, folder: Folder, every: str | None = None
) -> StreamingQuery:
    """Maintain the time mart in the folder's `SortedStore` from a stream of fact rows.

    The mart has one row per month, and a late-arriving sale changes the cumulative revenue of later
    months, so each micro-batch overwrites the whole table.
    """
    sales_with_dates = sales.join(broadcast_if_small(warehouse["dim_date"]), "date_id")
    store = SortedStore(folder)
    if not folder.exists(TIME_SALES.name):
        store.replace(TIME_SALES, create_empty_df(folder.spark, TIME_SALES.schema))

    def publish(monthly_totals: DataFrame, _: int) -> None:
        store.replace(TIME_SALES, periods.build_time_report(monthly_totals))

    return start_foreach_batch(
        aggregate_by_key(sales_with_dates, periods.GRAIN),
        publish,
        folder,
        "complete",
        every,
    )


def maintain_customer_totals(
    sales: DataFrame, warehouse: Warehouse, folder: Folder, every: str | None = None
) -> StreamingQuery:
    """Maintain `CUSTOMER_TOTALS` in the folder's `KeyedStore` from a stream of fact rows."""
    customers = broadcast_if_small(
        materialize_if_needed(snowflake.with_country(warehouse, "dim_customer"))
    )
    store = _init_keyed_store(CUSTOMER_TOTALS, folder)

    def upsert(updates_df: DataFrame, _: int) -> None:
        totals_df = updates_df.join(customers, "customer_id").withColumns(
            {"total_spent": col("total_revenue"), "avg_check": avg_order_value()}
        )
        store.upsert(CUSTOMER_TOTALS, totals_df)

    return start_foreach_batch(
        aggregate_by_key(sales, ["customer_id"]), upsert, folder, "update", every
    )


def maintain_first_sellers(
    raw: DataFrame, folder: Folder, every: str | None = None
) -> StreamingQuery:
    """Maintain `FIRST_SELLERS` in the folder's `KeyedStore` from a stream of raw sales.

    Deduplication matches a full rebuild: a row with a lower source id replaces the stored row.
    """
    store = _init_keyed_store(FIRST_SELLERS, folder)

    def upsert(updates_df: DataFrame, _: int) -> None:
        store.upsert(FIRST_SELLERS, updates_df)

    sellers = entities.first_sellers(raw.filter(present("sale_seller_id")))
    return start_foreach_batch(sellers, upsert, folder, "update", every)


def _init_keyed_store(table: KeyedTable, folder: Folder) -> KeyedStore:
    """Return the folder's store, creating the table so it is readable before any rows arrive."""
    store = KeyedStore(folder, max_pending=_BATCHES_PER_REWRITE)
    store.create(table)
    return store
