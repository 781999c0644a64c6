"""Referential integrity checks. No store enforces foreign keys, and joins silently drop orphan rows."""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, when

from martmill.operators.joins import (
    broadcast_if_small,
    look_up,
    build_membership_lookup,
)
from martmill.operators.sets import union_all
from martmill.operators.tally import TableTotals
from martmill.warehouse import fact
from martmill.warehouse.model import Warehouse, key_column

# Foreign keys between dimensions, as (child table, foreign key column, parent table).
DIMENSION_FOREIGN_KEYS = (
    ("dim_customer", "location_id", "dim_location"),
    ("dim_customer", "pet_id", "dim_pet"),
    ("dim_seller", "location_id", "dim_location"),
    ("dim_store", "location_id", "dim_location"),
    ("dim_supplier", "location_id", "dim_location"),
    ("dim_location", "country_id", "dim_country"),
    ("dim_location", "city_id", "dim_city"),
    ("dim_pet", "pet_type_id", "dim_pet_type"),
    ("dim_pet", "pet_breed_id", "dim_pet_breed"),
    ("dim_product", "category_id", "dim_category"),
    ("dim_product", "pet_category_id", "dim_pet_category"),
    ("dim_product", "brand_id", "dim_brand"),
    ("dim_product", "release_date_id", "dim_date"),
    ("dim_product", "expiry_date_id", "dim_date"),
)


class ReferentialIntegrityError(RuntimeError):
    """A fact row references a dimension row that does not exist."""


def count_orphan_fact_rows(
    warehouse: Warehouse, summed: Sequence[str] = ()
) -> DataFrame:
    """Return one row with the fact row count and orphan counts, per available dimension and overall.

    The fact columns in `summed` are summed in the same pass and keep their names.
    """
    foreign_keys = {
        table: key_column(table) for table in fact.DIMENSIONS if table in warehouse
    }
    sales = warehouse["fact_sales"].select(*foreign_keys.values(), *summed)
    lookups, orphan_conditions = [], {}
    for table, key in foreign_keys.items():
        lookup, has_match = build_membership_lookup(
            sales, key, warehouse[table].select(key)
        )
        lookups.append(lookup)
        orphan_conditions[table.replace("dim_", "missing_")] = ~has_match
    return look_up(sales, *lookups, how="left").agg(
        F.count("*").alias("fact_rows"),
        *[
            count_if(is_orphan).alias(name)
            for name, is_orphan in orphan_conditions.items()
        ],
        count_if(reduce(or_, orphan_conditions.values())).alias("broken_fk_rows"),
        *[F.sum(name).alias(name) for name in summed],
    )


def validate_fact_integrity(warehouse: Warehouse) -> TableTotals:
    """Return the fact's row count and revenue. Raises `ReferentialIntegrityError` on orphan rows."""
    counts = count_orphan_fact_rows(warehouse, summed=["total_price"]).first().asDict()
    revenue = counts.pop("total_price")
    if counts["broken_fk_rows"]:
        details = ", ".join(
            f"{name}: {count}" for name, count in counts.items() if count
        )
        raise ReferentialIntegrityError(
            f"fact_sales refers to ids that match nothing ({details})"
        )
    return TableTotals(counts["fact_rows"], revenue)


def audit_dimension_foreign_keys(
    warehouse: Warehouse, names: Mapping[str, str] | None = None
) -> DataFrame:
    """Count null and orphan rows for each foreign key between the available dimensions.

    `names` optionally maps table names to the names shown in the output.
    """

    def audit_foreign_key(child: str, fk_column: str, parent: str) -> DataFrame:
        fk_counts = (
            warehouse[child]
            .groupBy(col(fk_column).alias("id"))
            .agg(F.count("*").alias("rows"))
        )
        parent_keys = warehouse[parent].selectExpr(
            f"{key_column(parent)} AS id", "true AS known"
        )
        row_count = col("rows")
        is_null = col("id").isNull()
        is_orphan = ~is_null & col("known").isNull()
        return fk_counts.join(broadcast_if_small(parent_keys), "id", "left").agg(
            lit(f"{(names or {}).get(child, child)}.{fk_column}").alias("link"),
            F.sum(row_count).alias("child_rows"),
            F.sum(when(is_null, row_count)).alias("null_rows"),
            F.sum(when(is_orphan, row_count)).alias("broken_rows"),
            count_if(is_orphan).alias("missing_ids"),
        )

    return union_all(
        audit_foreign_key(child, fk_column, parent)
        for child, fk_column, parent in DIMENSION_FOREIGN_KEYS
        if child in warehouse and parent in warehouse
    ).fillna(0)
