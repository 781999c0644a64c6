"""Natural keys, build steps and dependencies of the fifteen dimensions."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame

from martmill import schemas
from martmill.warehouse import entities, values
from martmill.warehouse.model import Warehouse


@dataclass(frozen=True)
class DimensionSpec:
    """Specification for building a dimension.

    Attributes:
        identity: The natural key columns. Unless they include the primary key, surrogate keys are
            assigned in natural key order, so ids sort like the values they represent and do not
            depend on the order of the raw rows.
        gather: Extracts the dimension's rows from its entry in `values.listed_values`, if it has
            one, or else from the raw table. For dimensions keyed by source id, it also accepts
            `every_id`; see `entities`.
        link: Resolves values stored in other dimensions to foreign keys.
        needs: The dimensions that `link` depends on.
    """

    identity: tuple[str, ...]
    gather: Callable[..., DataFrame]
    link: Callable[[DataFrame, Warehouse], DataFrame] | None = None
    needs: tuple[str, ...] = ()


def _value_list_dimension(*columns: str) -> DimensionSpec:
    return DimensionSpec(columns, partial(values.as_columns, names=columns))


DIMENSIONS = {
    **{
        table: _value_list_dimension(schemas.WAREHOUSE_SCHEMAS[table].names[1])
        for table in values.VALUE_LIST_COLUMNS
    },
    "dim_country": _value_list_dimension("country"),
    "dim_city": _value_list_dimension("city", "state"),
    "dim_date": DimensionSpec(("full_date",), values.dates),
    "dim_location": DimensionSpec(
        ("country_id", "city_id", "postal_code", "address"),
        values.places,
        values.link_places,
        needs=("dim_country", "dim_city"),
    ),
    "dim_pet": DimensionSpec(
        ("pet_type_id", "pet_breed_id"),
        partial(values.as_columns, names=("type", "breed")),
        values.link_pets,
        needs=("dim_pet_type", "dim_pet_breed"),
    ),
    "dim_customer": DimensionSpec(
        ("customer_id",),
        entities.first_customers,
        entities.link_customers,
        needs=("dim_location", "dim_pet"),
    ),
    "dim_seller": DimensionSpec(
        ("seller_id",),
        entities.first_sellers,
        entities.link_sellers,
        needs=("dim_location",),
    ),
    "dim_store": DimensionSpec(
        entities.STORE_KEY,
        entities.first_stores,
        entities.link_firms,
        needs=("dim_location",),
    ),
    "dim_supplier": DimensionSpec(
        entities.SUPPLIER_KEY,
        entities.first_suppliers,
        entities.link_firms,
        needs=("dim_location",),
    ),
    "dim_product": DimensionSpec(
        ("product_id",),
        entities.first_products,
        entities.link_products,
        needs=("dim_category", "dim_pet_category", "dim_brand", "dim_date"),
    ),
}
