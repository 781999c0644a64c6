"""The customer, seller, store, supplier and product dimensions.

Raw rows with the same key may conflict. Deduplication keeps the valid row with the lowest `id` and
breaks ties on the remaining columns, in the order they are selected here. Surrogate keys sort like
the values they represent, so rows are deduplicated on their raw values before being joined to the
other dimensions.

Customers, sellers and products can be extracted with `every_id=True`. An id with no valid row is
then kept, with `INVALID_FLAG` set and null attributes, so the same pass finds the excluded ids.
"""

from collections import ChainMap

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, inline, lit, struct, when

from martmill.functions.dates import parse_date
from martmill.functions.text import all_non_empty, present
from martmill.operators.joins import Lookup, look_up
from martmill.operators.scratch import materialize_if_needed
from martmill.operators.sets import deduplicate_by_key
from martmill.operators.sizing import is_broadcastable
from martmill.warehouse import snowflake
from martmill.warehouse.model import LazyWarehouse, Warehouse

STORE_KEY = ("store_name", "email")
SUPPLIER_KEY = ("name", "email")
INVALID_FLAG = "unusable"

# String columns needed to resolve foreign keys. A row missing any is invalid for that dimension.
_REQUIRED_COLUMNS = {
    "customer": ("customer_country", "customer_pet_type", "customer_pet_breed"),
    "seller": ("seller_country",),
    "store": ("store_country", "store_city"),
    "supplier": ("supplier_country", "supplier_city"),
    "product": ("product_category", "pet_category", "product_brand"),
}
_PRODUCT_DATE_COLUMNS = ("release_date", "expiry_date")

_HOME_LOCATIONS = "homes"
_BUSINESS_LOCATIONS = "premises"


def first_customers(raw: DataFrame, every_id: bool = False) -> DataFrame:
    """Return the first row per customer id that has a country, pet type and breed."""
    customers = raw.withColumn(
        INVALID_FLAG, _is_missing_required_text("customer")
    ).selectExpr(
        "sale_customer_id AS customer_id",
        INVALID_FLAG,
        "id",
        "customer_first_name AS first_name",
        "customer_last_name AS last_name",
        "customer_age AS age",
        "customer_email AS email",
        "customer_country AS country",
        "customer_postal_code AS postal_code",
        "customer_pet_type AS type",
        "customer_pet_breed AS breed",
        "customer_pet_name AS pet_name",
    )
    return _deduplicate_by_id(customers, "customer_id", every_id)


def link_customers(customers: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Add the location and pet foreign keys to each customer."""
    pet_lookup = Lookup(
        snowflake.pets_with_type_and_breed(warehouse), ["type", "breed"]
    )
    return look_up(customers, pet_lookup, _home_location_lookup(warehouse))


def first_sellers(raw: DataFrame, every_id: bool = False) -> DataFrame:
    """Return the first row per seller id that has a country. Supports streaming DataFrames."""
    sellers = raw.withColumn(
        INVALID_FLAG, _is_missing_required_text("seller")
    ).selectExpr(
        "sale_seller_id AS seller_id",
        INVALID_FLAG,
        "id AS source_id",
        "seller_first_name AS first_name",
        "seller_last_name AS last_name",
        "seller_email AS email",
        "seller_country AS country",
        "seller_postal_code AS postal_code",
    )
    return _deduplicate_by_id(sellers, "seller_id", every_id)


def link_sellers(sellers: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Add the location foreign key to each seller."""
    return look_up(sellers, _home_location_lookup(warehouse))


def extract_valid_stores(raw: DataFrame) -> DataFrame:
    """Select the store attributes of each raw row that has a store country and city."""
    return raw.filter(all_non_empty(*_REQUIRED_COLUMNS["store"])).selectExpr(
        "store_name",
        "store_email AS email",
        "id",
        "store_country AS country",
        "store_city AS city",
        "store_state AS state",
        "store_location AS address",
        "store_phone AS phone",
    )


def first_stores(raw: DataFrame) -> DataFrame:
    """Return the first row per store name and email from `extract_valid_stores`."""
    return deduplicate_by_key(extract_valid_stores(raw), STORE_KEY)


def first_suppliers(raw: DataFrame) -> DataFrame:
    """Return the first row per supplier name and email that has a country and city."""
    suppliers = raw.filter(all_non_empty(*_REQUIRED_COLUMNS["supplier"])).selectExpr(
        "supplier_name AS name",
        "supplier_email AS email",
        "id",
        "supplier_contact AS contact",
        "supplier_phone AS phone",
        "supplier_country AS country",
        "supplier_city AS city",
        "supplier_address AS address",
    )
    # Among cities with the same name, a supplier matches the one with a null state.
    return deduplicate_by_key(suppliers, SUPPLIER_KEY).withColumn(
        "state", lit(None).cast("string")
    )


def link_firms(firms: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Add the location foreign key to each store or supplier.

    The join key is the full address, because a partial address would match multiple locations.
    """
    locations = (
        warehouse[_BUSINESS_LOCATIONS]
        if _BUSINESS_LOCATIONS in warehouse
        else _get_business_locations(warehouse)
    )
    return look_up(
        firms,
        Lookup(locations, ["country", "city", "state", "address"], null_safe=True),
    )


def first_products(raw: DataFrame, every_id: bool = False) -> DataFrame:
    """Return the first row per product id that has both categories, a brand and both dates."""
    # Without the `inline` generator, Spark would parse each date in both filter and projection.
    parsed_dates = inline(array(struct(*_parse_product_dates()))).alias(
        *_PRODUCT_DATE_COLUMNS
    )
    is_invalid = _is_missing_required_text("product") | ~present(*_PRODUCT_DATE_COLUMNS)
    flagged_df = raw.select("*", parsed_dates).withColumn(INVALID_FLAG, is_invalid)
    products = flagged_df.selectExpr(
        "sale_product_id AS product_id",
        INVALID_FLAG,
        "id",
        "product_name",
        "product_category AS category",
        "pet_category",
        "product_brand AS brand",
        "CAST(product_price AS double) AS price",
        "product_quantity AS quantity",
        "CAST(product_weight AS double) AS weight",
        "product_color AS color",
        "product_size AS size",
        "product_material AS material",
        "product_description AS description",
        "CAST(product_rating AS double) AS rating",
        "product_reviews AS reviews",
        *_PRODUCT_DATE_COLUMNS,
    )
    return _deduplicate_by_id(products, "product_id", every_id)


def link_products(products: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Add the category, pet category, brand and date foreign keys to each product."""

    def build_role_lookup(table: str, role: str) -> Lookup:
        id_and_value = warehouse[table].select(warehouse[table].columns[:2])
        return Lookup(id_and_value.toDF(f"{role}_id", role), [role])

    return look_up(
        products,
        build_role_lookup("dim_category", "category"),
        build_role_lookup("dim_pet_category", "pet_category"),
        build_role_lookup("dim_brand", "brand"),
        build_role_lookup("dim_date", "release_date"),
        build_role_lookup("dim_date", "expiry_date"),
    )


def filter_valid_rows(df: DataFrame) -> DataFrame:
    """Filter out rows with `INVALID_FLAG` set and drop the flag column."""
    return df.filter(~col(INVALID_FLAG)).drop(INVALID_FLAG)


def with_shared_addresses(warehouse: Warehouse) -> Warehouse:
    """Add lazy home and business location tables, built once and shared across dimensions."""
    builders = {
        _HOME_LOCATIONS: _get_home_locations,
        _BUSINESS_LOCATIONS: _get_business_locations,
    }

    def build_locations(name: str) -> DataFrame:
        locations = builders[name](warehouse)
        return (
            locations
            if is_broadcastable(locations)
            else materialize_if_needed(locations)
        )

    return ChainMap(warehouse, LazyWarehouse(builders, build_locations))


def _is_missing_required_text(entity: str) -> Column:
    """Return a non-null flag that is true if any required column of the entity is null or empty."""
    return ~(
        present(*_REQUIRED_COLUMNS[entity]) & all_non_empty(*_REQUIRED_COLUMNS[entity])
    )


def _deduplicate_by_id(df: DataFrame, key: str, every_id: bool) -> DataFrame:
    if not every_id:
        return deduplicate_by_key(filter_valid_rows(df), [key])
    # Invalid rows sort last. Null out their attributes to reduce the data sorted and shuffled.
    attribute_names = df.drop(key, INVALID_FLAG).columns
    masked_columns = [
        when(~col(INVALID_FLAG), col(name)).alias(name) for name in attribute_names
    ]
    return deduplicate_by_key(df.select(key, INVALID_FLAG, *masked_columns), [key])


def _parse_product_dates() -> list[Column]:
    return [parse_date(f"product_{column}") for column in _PRODUCT_DATE_COLUMNS]


def _home_location_lookup(warehouse: Warehouse) -> Lookup:
    """Return a lookup of a customer's or seller's `location_id` by country and postal code."""
    locations = (
        warehouse[_HOME_LOCATIONS]
        if _HOME_LOCATIONS in warehouse
        else _get_home_locations(warehouse)
    )
    return Lookup(locations, ["country", "postal_code"], null_safe=True)


def _get_home_locations(warehouse: Warehouse) -> DataFrame:
    locations = snowflake.locations_with_country(warehouse, "city_id", "postal_code")
    return locations.filter("city_id IS NULL").drop("city_id")


def _get_business_locations(warehouse: Warehouse) -> DataFrame:
    city_lookup = snowflake.lookup_by_id(warehouse, "dim_city", "city", "state")
    return look_up(
        snowflake.locations_with_country(warehouse, "city_id", "address"), city_lookup
    ).drop("city_id")
