"""Incremental updates of dimension tables from new raw sales."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct, when

from martmill.functions.text import present
from martmill.operators.ordering import get_next_id, with_row_number
from martmill.operators.scratch import materialize, materialize_if_needed
from martmill.operators.sets import anti_join
from martmill.publishing.keyed_store import KeyedStore
from martmill.publishing.keys import KeyedTable
from martmill.schemas import DOUBLE, INT, LONG, TEXT, build_schema
from martmill.sources.folder import Folder
from martmill.warehouse.entities import STORE_KEY, first_products, extract_valid_stores

PRODUCTS_TABLE = KeyedTable(
    name="products",
    schema=build_schema(
        product_id=LONG,
        product_name=TEXT,
        price=DOUBLE,
        quantity=INT,
        rating=DOUBLE,
        reviews=INT,
    ),
    key=("product_id",),
    bucketed=True,
)

STORE_KEYS_TABLE = "store_keys"
STORE_KEYS_SCHEMA = build_schema(store_id=LONG, store_name=TEXT, email=TEXT)


def upsert_products(store: KeyedStore, raw_df: DataFrame) -> DataFrame:
    """Upsert the products from the raw sales into `PRODUCTS_TABLE`.

    Returns `product_id, action` for each incoming product: 'inserted', 'updated' or 'unchanged'.
    Unchanged products are skipped, so rerunning with the same sales rewrites no files.
    """
    attributes = struct(*PRODUCTS_TABLE.schema.names[1:])
    incoming_df = first_products(raw_df.filter(present("sale_product_id")))
    existing_df = store.read(PRODUCTS_TABLE).select(
        "product_id", attributes.alias("stored")
    )
    action = (
        when(col("stored").isNull(), "inserted")
        .when(col("stored") == attributes, "unchanged")
        .otherwise("updated")
    )
    joined_df = incoming_df.join(existing_df, "product_id", "left")
    changes_df = materialize(
        joined_df.select(*PRODUCTS_TABLE.schema.names, action.alias("action"))
    )
    store.upsert(PRODUCTS_TABLE, changes_df.filter(col("action") != "unchanged"))
    return changes_df.select("product_id", "action")


def append_new_stores(folder: Folder, raw_df: DataFrame) -> int:
    """Append new stores to `STORE_KEYS_TABLE` and return the first id available to them.

    Existing surrogate keys never change, since fact rows reference them. New stores get sequential
    ids after the current maximum, ordered by name and email.
    """
    existing_df = folder.read(STORE_KEYS_TABLE, STORE_KEYS_SCHEMA)
    first_id = get_next_id(existing_df, "store_id")
    new_stores_df = anti_join(
        extract_valid_stores(raw_df).select(*STORE_KEY).distinct(),
        existing_df,
        STORE_KEY,
    )
    folder.append(
        STORE_KEYS_TABLE,
        with_row_number(
            materialize_if_needed(new_stores_df), STORE_KEY, "store_id", first_id
        ),
    )
    return first_id
