"""Full and incremental loads of the warehouse from raw sales."""

import logging
from collections import ChainMap
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import Future
from functools import partial

from pyspark.sql import DataFrame

from martmill import schemas
from martmill.operators.concurrency import SparkThreadPool
from martmill.operators.ordering import get_next_id, with_row_number
from martmill.operators.scratch import materialize, materialize_if_needed, scratch_scope
from martmill.operators.sets import union_all, anti_join
from martmill.sources.folder import Folder, TableStore
from martmill.warehouse import entities, fact, values
from martmill.warehouse.dimensions import DIMENSIONS
from martmill.warehouse.model import (
    LazyWarehouse,
    Warehouse,
    key_column,
    open_warehouse,
)

log = logging.getLogger(__name__)

_TABLE_DEPENDENCIES = {"fact_sales": fact.DIMENSIONS} | {
    name: spec.needs for name, spec in DIMENSIONS.items()
}

# Snapshots of the unmatched sales, taken after the full build (0) and after each later delivery.
_PENDING_SALES_TABLE = "_waiting_sales"


def build_warehouse(
    raw: DataFrame,
    store: TableStore,
    tables: Iterable[str] = tuple(schemas.WAREHOUSE_SCHEMAS),
    row_count: int | None = None,
) -> Warehouse:
    """Build the tables and their dependencies, overwrite them in the store and read them back.

    If the store is a `Folder`, unmatched sales are also saved for `extend_warehouse` to retry.
    Pass the raw table's `row_count`, if known, to avoid counting it again.
    """
    save_unmatched = (
        partial((store / _PENDING_SALES_TABLE).save, "0")
        if isinstance(store, Folder)
        else None
    )
    return _WarehouseBuilder(raw, store.save, save_unmatched, row_count=row_count).run(
        tables
    )


def extend_warehouse(raw: DataFrame, folder: Folder, delivery: int) -> Warehouse:
    """Incrementally load new raw sales into the folder's warehouse and return all of its tables.

    Existing rows and ids are unchanged. Only new members are appended to a dimension, with ids that
    continue its sequence, so dimension loads are idempotent. Previously unmatched sales are retried
    with the new ones. `delivery` numbers the loads since the full build, starting at 1. The fact
    table is appended last.
    """

    def append(name: str, df: DataFrame) -> DataFrame:
        folder.append(name, df)
        return folder.read(name, df.schema)

    pending_folder = folder / _PENDING_SALES_TABLE
    prev_delivery = str(delivery - 1)
    retry_dfs = (
        [pending_folder.read(prev_delivery)]
        if pending_folder.exists(prev_delivery)
        else []
    )
    save_unmatched = partial(pending_folder.save, str(delivery))
    existing = dict(open_warehouse(folder))
    return _WarehouseBuilder(raw, append, save_unmatched, existing, retry_dfs).run(
        schemas.WAREHOUSE_SCHEMAS
    )


def build_partial_warehouse(raw: DataFrame, *full_dimensions: str) -> Warehouse:
    """Build a minimal warehouse in scratch space for a single query on the raw table.

    `full_dimensions` and their dependencies are built in full. The fact table's other dimensions
    contain only ids and join keys, which requires neither deduplicated attributes nor locations.
    All ids match those of a full build. The fact table has no sale ids and is not saved.
    """

    def build_keys_only(name: str) -> DataFrame:
        source = (
            values.listed_values(raw, [name])[name]
            if name in values.DIMENSION_SOURCE_COLUMNS
            else raw
        )
        members = DIMENSIONS[name].gather(source).select(*DIMENSIONS[name].identity)
        return materialize(_assign_ids_to_new_rows(name, members, existing={}))

    spark = raw.sparkSession
    key_only_names = [
        name
        for name in fact.DIMENSIONS
        if name not in _resolve_build_order(full_dimensions)
    ]
    with SparkThreadPool(spark, len(key_only_names)) as pool:
        key_dfs = pool.map(build_keys_only, key_only_names)
        dimensions = {
            **build_warehouse(raw, Folder(spark), full_dimensions),
            **dict(zip(key_only_names, key_dfs)),
        }
    lazy_fact = LazyWarehouse(
        ["fact_sales"], lambda _: fact.get_matched_sales(raw, dimensions)
    )
    return ChainMap(dimensions, lazy_fact)


class _WarehouseBuilder:
    """Compute each table's new rows and pass them to `save`, which returns the full table.

    All tables start processing the raw rows concurrently, but each is saved only after the tables
    it references. This avoids recomputation and ensures that every foreign key in a saved table
    refers to a saved id.
    """

    def __init__(
        self,
        raw: DataFrame,
        save: Callable[[str, DataFrame], DataFrame],
        save_unmatched: Callable[[DataFrame], object] | None,
        existing: Warehouse | None = None,
        retry_dfs: Sequence[DataFrame] = (),
        row_count: int | None = None,
    ):
        self._raw = raw
        self._save = save
        self._set_aside = save_unmatched
        self._existing = existing or {}
        self._retried = retry_dfs
        self._row_count = row_count
        self._absent_ids: dict[str, DataFrame] = {}
        self._gathered: dict[str, Future[DataFrame]] = {}
        self._saved: dict[str, Future[DataFrame]] = {}
        saved_dimensions = LazyWarehouse(
            DIMENSIONS, lambda name: self._saved[name].result()
        )
        self._link_targets = entities.with_shared_addresses(saved_dimensions)

    def run(self, tables: Iterable[str]) -> Warehouse:
        """Build the tables and their transitive dependencies."""
        spark = self._raw.sparkSession
        build_order = _resolve_build_order(tables)
        with scratch_scope(spark), SparkThreadPool(
            spark, 2 * len(build_order) + 1
        ) as pool:
            value_tables = [
                name for name in build_order if name in values.DIMENSION_SOURCE_COLUMNS
            ]
            values_future = (
                pool.submit(values.listed_values, self._raw, value_tables)
                if value_tables
                else None
            )
            for name in build_order:
                if "fact_sales" in build_order and self._decides_source_ids(name):
                    self._gathered[name] = pool.submit(self._gather_every_id, name)
                elif name in DIMENSIONS:
                    self._gathered[name] = pool.submit(
                        self._gather, name, values_future
                    )
                self._saved[name] = pool.submit(self._build, name)
        return self._wait_for(build_order)

    def _decides_source_ids(self, name: str) -> bool:
        """Return whether the table is keyed by source ids and built only from the current input."""
        is_new_dimension = name in DIMENSIONS and name not in self._existing
        return is_new_dimension and key_column(name) in DIMENSIONS[name].identity

    def _gather_every_id(self, name: str) -> DataFrame:
        """Extract the dimension's valid rows and record the excluded ids for matching sales."""
        df = materialize(DIMENSIONS[name].gather(self._raw, every_id=True))
        self._absent_ids[name] = df.filter(entities.INVALID_FLAG).select(
            key_column(name)
        )
        return entities.filter_valid_rows(df)

    def _gather(self, name: str, values_future: Future[Warehouse]) -> DataFrame:
        """Extract the dimension's rows, assigning ids unless they depend on other dimensions."""
        spec = DIMENSIONS[name]
        df = spec.gather(
            values_future.result()[name]
            if name in values.DIMENSION_SOURCE_COLUMNS
            else self._raw
        )
        if set(spec.identity) <= set(df.columns):
            df = _assign_ids_to_new_rows(name, df, self._existing)
        return (
            materialize(df)
            if spec.link and name not in values.DIMENSION_SOURCE_COLUMNS
            else df
        )

    def _build(self, name: str) -> DataFrame:
        df = self._dimension_rows(name) if name in DIMENSIONS else self._fact_rows()
        self._wait_for(_TABLE_DEPENDENCIES[name])
        saved_df = self._save(
            name, schemas.conform_to_schema(df, schemas.WAREHOUSE_SCHEMAS[name])
        )
        log.info("Saved %s", name)
        return saved_df

    def _dimension_rows(self, name: str) -> DataFrame:
        spec = DIMENSIONS[name]
        df = self._gathered[name].result()
        if spec.link:
            df = spec.link(df, self._link_targets)
        if key_column(name) in df.columns:
            return df
        return _assign_ids_to_new_rows(name, df.select(*spec.identity), self._existing)

    def _fact_rows(self) -> DataFrame:
        """Build the new fact rows.

        Matching needs only the members' ids, so it runs while the dimensions are still resolving
        their foreign keys.
        """
        members = {name: self._members(name) for name in fact.DIMENSIONS}
        sales = union_all([self._raw.select(*fact.SALE_COLUMNS), *self._retried])
        profile = fact.SalesProfile(self._row_count, self._absent_ids)
        matched_df, unmatched_df = fact.split_sales_by_match(sales, members, profile)
        if self._set_aside:
            self._set_aside(unmatched_df)
        return fact.assign_sale_ids(
            matched_df, _get_next_id("fact_sales", self._existing)
        )

    def _members(self, name: str) -> DataFrame:
        if not DIMENSIONS[name].link:
            return self._saved[name].result()
        new_members = self._gathered[name].result()
        if name not in self._existing:
            return new_members
        return self._existing[name].unionByName(new_members, allowMissingColumns=True)

    def _wait_for(self, names: Iterable[str]) -> Warehouse:
        return {name: self._saved[name].result() for name in names}


def _assign_ids_to_new_rows(name: str, df: DataFrame, existing: Warehouse) -> DataFrame:
    """Return rows not yet in the dimension, adding surrogate keys unless keyed by source id."""
    key = key_column(name)
    natural_key = DIMENSIONS[name].identity
    if name in existing:
        df = anti_join(df, existing[name], natural_key)
    if key in natural_key:
        return df
    # Most dimensions are far smaller than their source, which is only visible once materialized.
    return with_row_number(
        materialize_if_needed(df), natural_key, key, first=_get_next_id(name, existing)
    )


def _get_next_id(name: str, existing: Warehouse) -> int:
    return get_next_id(existing[name], key_column(name)) if name in existing else 1


def _resolve_build_order(tables: Iterable[str]) -> list[str]:
    """Return the tables and their transitive dependencies in topological order."""
    ordered = (
        table
        for name in tables
        for table in (*_resolve_build_order(_TABLE_DEPENDENCIES[name]), name)
    )
    return list(dict.fromkeys(ordered))
