"""Builders for the country, city, location, pet, date and single-column lookup dimensions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, dayofweek, lit, month, year

from martmill.functions.dates import parse_date
from martmill.functions.text import all_non_empty
from martmill.operators.joins import Lookup, look_up
from martmill.operators.scratch import materialize
from martmill.warehouse.model import Warehouse

# Maps each single-column dimension to its raw source column.
VALUE_LIST_COLUMNS = {
    "dim_pet_type": "customer_pet_type",
    "dim_pet_breed": "customer_pet_breed",
    "dim_category": "product_category",
    "dim_pet_category": "pet_category",
    "dim_brand": "product_brand",
}

# Maps each role's address fields to their raw source columns.
_ADDRESS_COLUMNS_BY_ROLE = {
    "customer": {"country": "customer_country", "postal_code": "customer_postal_code"},
    "seller": {"country": "seller_country", "postal_code": "seller_postal_code"},
    "store": {
        "country": "store_country",
        "city": "store_city",
        "state": "store_state",
        "address": "store_location",
    },
    "supplier": {
        "country": "supplier_country",
        "city": "supplier_city",
        "address": "supplier_address",
    },
}
_ADDRESS_PARTS = ("country", "city", "state", "postal_code", "address")
_PERSON_ROLES = ("customer", "seller")
_BUSINESS_ROLES = ("store", "supplier")

_DATE_COLUMNS = ("sale_date", "product_release_date", "product_expiry_date")

# Maps each low-cardinality dimension to its raw source columns or column pairs.
DIMENSION_SOURCE_COLUMNS = {
    **{table: [(column,)] for table, column in VALUE_LIST_COLUMNS.items()},
    "dim_country": [(parts["country"],) for parts in _ADDRESS_COLUMNS_BY_ROLE.values()],
    "dim_city": [("store_city", "store_state"), ("supplier_city",)],
    "dim_pet": [("customer_pet_type", "customer_pet_breed")],
    "dim_date": [(column,) for column in _DATE_COLUMNS],
}


def listed_values(raw: DataFrame, tables: Sequence[str]) -> dict[str, DataFrame]:
    """Extract the distinct (`text`, `detail`) pairs for each of `tables` in a single scan.

    Tables must be keys of `DIMENSION_SOURCE_COLUMNS`. Rows with null or empty `text` are dropped.
    """
    struct_exprs = [
        f"struct('{table}' AS listed_in, {text} AS text, {detail} AS detail)"
        for table in tables
        for text, detail, *_ in (
            (*columns, "string(NULL)") for columns in DIMENSION_SOURCE_COLUMNS[table]
        )
    ]
    values_df = raw.selectExpr(f"inline(array({', '.join(struct_exprs)}))")
    values_df = materialize(values_df.filter(all_non_empty("text")).distinct())
    return {
        table: values_df.filter(col("listed_in") == table).drop("listed_in")
        for table in tables
    }


def as_columns(listed: DataFrame, names: Sequence[str]) -> DataFrame:
    """Select `text` and, optionally, `detail`, renamed to the dimension's column `names`."""
    return listed.select(*listed.columns[: len(names)]).toDF(*names)


def places(raw: DataFrame) -> DataFrame:
    """Return distinct addresses by role. All require a country; businesses also require a city."""
    is_complete = all_non_empty("country") & (
        col("role").isin(*_PERSON_ROLES) | all_non_empty("city")
    )
    return (
        _extract_addresses(raw, *_PERSON_ROLES, *_BUSINESS_ROLES)
        .filter(is_complete)
        .distinct()
    )


def link_places(places: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Look up the country and city ids for `places` and return the distinct locations.

    Suppliers have no state, so a supplier address joins to every city with a matching name.
    """
    cities_df = warehouse["dim_city"]
    cities_by_role_df = cities_df.withColumn("role", lit("store")).unionByName(
        cities_df.drop("state").withColumn("role", lit("supplier")),
        allowMissingColumns=True,
    )
    joined_df = look_up(
        places,
        Lookup(warehouse["dim_country"], ["country"]),
        Lookup(cities_by_role_df, ["role", "city", "state"], null_safe=True),
        how="left",
    )
    return joined_df.select(
        "country_id", "city_id", "postal_code", "address"
    ).distinct()


def link_pets(pets: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Look up the dimension ids for each (`type`, `breed`) pair in `pets`."""
    return look_up(
        pets,
        Lookup(warehouse["dim_pet_type"], ["type"]),
        Lookup(warehouse["dim_pet_breed"], ["breed"]),
    )


def dates(listed: DataFrame) -> DataFrame:
    """Return one row per valid sale, release or expiry date. `day_of_week` is 1 for Sunday."""
    dates_df = listed.select(parse_date("text").alias("full_date")).dropna().distinct()
    return dates_df.withColumns(
        {
            "year": year("full_date"),
            "month": month("full_date"),
            "day_of_week": dayofweek("full_date"),
        }
    )


def _extract_addresses(raw: DataFrame, *roles: str) -> DataFrame:
    """Unpivot addresses to one row per raw row and role in one scan. Missing fields are null."""

    def build_address_expr(role: str) -> str:
        columns = _ADDRESS_COLUMNS_BY_ROLE[role]
        field_exprs = [
            f"{columns.get(part, 'string(NULL)')} AS {part}" for part in _ADDRESS_PARTS
        ]
        return f"struct('{role}' AS role, {', '.join(field_exprs)})"

    return raw.selectExpr(f"inline(array({', '.join(map(build_address_expr, roles))}))")
