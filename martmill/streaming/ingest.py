"""Append-mode streams that ingest files into the raw table and raw sales into the fact table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from martmill.functions.dates import parse_date
from martmill.functions.text import present
from martmill.operators.scratch import materialize, materialize_if_needed
from martmill.schemas import DATE, DOUBLE, INT, LONG, RAW_SALES_SCHEMA, build_schema
from martmill.sources import csv
from martmill.sources.files import FILES_PER_BATCH, stream_new_paths, read_records
from martmill.sources.folder import BatchFolder, Folder, read_batches, save_all
from martmill.streaming.batches import start_foreach_batch
from martmill.warehouse import fact
from martmill.warehouse.model import Warehouse, key_column

RESOLVED_TABLE = "resolved_sales"
RESOLVED_SALES_SCHEMA = build_schema(
    id=LONG,
    sale_day=DATE,
    customer_id=LONG,
    product_id=LONG,
    store_id=LONG,
    supplier_id=LONG,
    quantity=INT,
    total_price=DOUBLE,
)

# Quarantined sales keep their raw columns, so the table can be replayed through `resolve_sales`.
QUARANTINED_TABLE = "parked_sales"
QUARANTINED_SALES_SCHEMA = StructType(
    [
        *RESOLVED_SALES_SCHEMA,
        *[RAW_SALES_SCHEMA[name] for name in fact.SALE_COLUMNS if name != "id"],
    ]
)

_DIMENSIONS = ("dim_customer", "dim_product", "dim_store", "dim_supplier")


def ingest_path(
    path: str,
    folder: Folder,
    every: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> StreamingQuery:
    """Ingest each new CSV file under a path or glob once, regardless of file size."""

    def load_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Deduplicate the paths: Spark repeats them if one looks like a glob pattern.
        if paths := sorted({row.path for row in batch_df.collect()}):
            csv.load_records(
                read_records(folder.spark, paths), BatchFolder(folder, batch_id)
            )

    path_stream = stream_new_paths(folder.spark, path, files_per_batch)
    return start_foreach_batch(path_stream, load_batch, folder, "append", every)


def ingest_files(
    files: DataFrame, folder: Folder, every: str | None = None
) -> StreamingQuery:
    """Ingest each `file_name, content` row once, appending to the `csv.load_files` tables."""

    def load_batch(batch_df: DataFrame, batch_id: int) -> None:
        csv.load_files(batch_df, BatchFolder(folder, batch_id))

    return start_foreach_batch(files, load_batch, folder, "append", every)


def summarize_ingested_files(folder: Folder) -> DataFrame:
    """Return row count, quantity and revenue per ingested file, to reconcile with source totals."""
    sales = read_batches(folder, csv.RAW_TABLE, csv.LOADED_SALES_SCHEMA)
    return sales.groupBy("file_name").agg(
        count("*").alias("loaded_rows"),
        F.sum("sale_quantity").alias("total_quantity"),
        F.sum(col("sale_total_price").cast("double")).alias("total_revenue"),
    )


def resolve_sales(
    raw: DataFrame, warehouse: Warehouse, folder: Folder, every: str | None = None
) -> StreamingQuery:
    """Look up the dimension keys of each incoming sale and append it to the resolved sales table.

    A sale with an invalid date or an unknown customer, product, store or supplier is quarantined
    instead. Dates need not exist in `dim_date`, which only covers data already in the warehouse.
    """
    dimensions = {table: warehouse[table] for table in _DIMENSIONS}

    def route_batch(batch_df: DataFrame, batch_id: int) -> None:
        parsed_df = materialize(
            batch_df.withColumn("sale_day", parse_date("sale_date"))
        )
        sales = materialize_if_needed(
            fact.resolve_sales(parsed_df, fact.prune_dimensions(parsed_df, dimensions))
        )
        is_resolved = present("sale_day", *[key_column(table) for table in dimensions])
        tables = {
            RESOLVED_TABLE: sales.filter(is_resolved).select(
                *RESOLVED_SALES_SCHEMA.names
            ),
            QUARANTINED_TABLE: sales.filter(~is_resolved).select(
                *QUARANTINED_SALES_SCHEMA.names
            ),
        }
        save_all(BatchFolder(folder, batch_id), tables)

    return start_foreach_batch(
        raw.select(*fact.SALE_COLUMNS), route_batch, folder, "append", every
    )


def read_routed_sales(folder: Folder) -> DataFrame:
    """Return the union of resolved and quarantined sales, with a boolean `resolved` column."""
    resolved_df = read_batches(folder, RESOLVED_TABLE, RESOLVED_SALES_SCHEMA)
    quarantined_df = read_batches(folder, QUARANTINED_TABLE, RESOLVED_SALES_SCHEMA)
    return resolved_df.withColumn("resolved", lit(True)).unionByName(
        quarantined_df.withColumn("resolved", lit(False))
    )
