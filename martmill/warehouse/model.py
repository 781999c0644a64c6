"""The warehouse model: a storage-independent mapping from table names to DataFrames."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from functools import cache
from threading import Lock

from pyspark.sql import DataFrame

from martmill import schemas
from martmill.sources.folder import TableStore

Warehouse = Mapping[str, DataFrame]


class LazyWarehouse(Mapping[str, DataFrame]):
    """A thread-safe mapping that loads each table once, on first access."""

    def __init__(self, names: Iterable[str], loader: Callable[[str], DataFrame]):
        self._locks = {name: Lock() for name in names}
        self._get = cache(loader)

    def __getitem__(self, name: str) -> DataFrame:
        with self._locks[name]:
            return self._get(name)

    def __contains__(self, name: object) -> bool:
        return name in self._locks

    def __iter__(self) -> Iterator[str]:
        return iter(self._locks)

    def __len__(self) -> int:
        return len(self._locks)


def open_warehouse(store: TableStore) -> Warehouse:
    """Lazily open the sixteen saved tables, so a job lists files only for the tables it reads."""
    return LazyWarehouse(
        schemas.WAREHOUSE_SCHEMAS,
        lambda name: store.read(name, schemas.WAREHOUSE_SCHEMAS[name]),
    )


def register_views(warehouse: Warehouse) -> None:
    """Register each table as a Spark SQL temporary view of the same name."""
    for name, df in warehouse.items():
        df.createOrReplaceTempView(name)


def key_column(table: str) -> str:
    """Return the name of the warehouse table's primary key column."""
    return schemas.WAREHOUSE_SCHEMAS[table].names[0]
