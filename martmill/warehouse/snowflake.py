"""Denormalize snowflaked dimensions by joining in attributes from the tables they reference.

Rows with an unmatched foreign key are dropped unless stated otherwise. Each function returns only
the dimension's key, the looked-up attributes and any additional columns requested.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit

from martmill.operators.joins import Lookup, look_up
from martmill.warehouse.model import Warehouse, key_column

UNKNOWN_CITY = "Unknown"


def lookup_by_id(warehouse: Warehouse, table: str, *columns: str) -> Lookup:
    """Return a lookup of the given dimension columns by primary key."""
    key = key_column(table)
    return Lookup(warehouse[table].select(key, *columns), [key])


def locations_with_country(warehouse: Warehouse, *columns: str) -> DataFrame:
    """Return locations with their `country`."""
    df = warehouse["dim_location"].select("location_id", "country_id", *columns)
    return look_up(df, lookup_by_id(warehouse, "dim_country", "country")).drop(
        "country_id"
    )


def with_country(warehouse: Warehouse, table: str, *columns: str) -> DataFrame:
    """Return customers, sellers, stores or suppliers with the `country` of their location."""
    return _join_location(
        warehouse, warehouse[table].select(key_column(table), "location_id", *columns)
    )


def stores(warehouse: Warehouse, *columns: str) -> DataFrame:
    """Return stores with their `country` and `city`, defaulting a missing city to 'Unknown'."""
    df = warehouse["dim_store"].select("store_id", "location_id", *columns)
    city_lookup = lookup_by_id(warehouse, "dim_city", "city")
    with_city_df = look_up(
        _join_location(warehouse, df, "city_id"), city_lookup, how="left"
    )
    return with_city_df.withColumn("city", coalesce("city", lit(UNKNOWN_CITY))).drop(
        "city_id"
    )


def products(warehouse: Warehouse, *columns: str) -> DataFrame:
    """Return products with their `category_name`."""
    df = warehouse["dim_product"].select("product_id", "category_id", *columns)
    return look_up(df, lookup_by_id(warehouse, "dim_category", "category_name")).drop(
        "category_id"
    )


def pets_with_type_and_breed(warehouse: Warehouse) -> DataFrame:
    """Return pets with their `type` and `breed`."""
    return look_up(
        warehouse["dim_pet"],
        lookup_by_id(warehouse, "dim_pet_type", "type"),
        lookup_by_id(warehouse, "dim_pet_breed", "breed"),
    ).select("pet_id", "type", "breed")


def _join_location(warehouse: Warehouse, df: DataFrame, *columns: str) -> DataFrame:
    """Replace `location_id` with the location's `country` and any requested location columns."""
    with_location_df = look_up(
        df, lookup_by_id(warehouse, "dim_location", "country_id", *columns)
    )
    with_country_df = look_up(
        with_location_df, lookup_by_id(warehouse, "dim_country", "country")
    )
    return with_country_df.drop("location_id", "country_id")
