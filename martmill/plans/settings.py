"""Source and target configuration from environment variables, each of which has a default.

    MARTMILL_SOURCE_URL      the raw table: a Parquet path or a JDBC URL
    MARTMILL_WAREHOUSE_URL   the sixteen warehouse tables: a folder or a JDBC URL
    MARTMILL_SORTED_URL      the sorted store: a folder or a JDBC URL
    MARTMILL_KEYED_URL       the keyed store: a folder or `catalog:<catalog>.<namespace>`

Other JDBC settings are read from variables with the same prefix; see `Connection.from_env`.
"""

import json
import os
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from martmill import schemas
from martmill.publishing.catalog_store import CatalogStore
from martmill.publishing.keyed_store import KeyedStore
from martmill.publishing.publish import ReportStore
from martmill.publishing.sorted_store import SortedDatabaseStore, SortedStore
from martmill.sources.csv import RAW_TABLE
from martmill.sources.database import Connection, Database, StagedDatabase
from martmill.sources.folder import Folder, TableStore

Environment = Mapping[str, str]


@dataclass(frozen=True)
class Targets:
    """The output destinations of a run. The run status is stored in `home`."""

    home: Folder
    warehouse: TableStore
    stores: Mapping[str, ReportStore]


def get_default_home(spark: SparkSession) -> str:
    """Return a path under Spark's warehouse directory, or raise if executors cannot access it."""
    warehouse_dir = spark.conf.get("spark.sql.warehouse.dir")
    if warehouse_dir.startswith("file:") and not spark.sparkContext.master.startswith(
        "local"
    ):
        raise ValueError(
            f"{warehouse_dir} is on this machine only. Set MARTMILL_HOME or --home."
        )
    return f"{warehouse_dir}/martmill"


def read_source(
    spark: SparkSession, default_path: str, env: Environment = os.environ
) -> DataFrame:
    """Read the raw sales table.

    JDBC sources read `MARTMILL_SOURCE_TABLE`, partitioned by `MARTMILL_SOURCE_RANGE_COLUMN` if set.
    """
    location = _place(spark, "MARTMILL_SOURCE", default_path, env)
    if isinstance(location, Database):
        source = StagedDatabase(location, env.get("MARTMILL_SOURCE_RANGE_COLUMN"))
        return source.read(
            env.get("MARTMILL_SOURCE_TABLE", RAW_TABLE), schemas.RAW_SALES_SCHEMA
        )
    raw_df = spark.read.schema(schemas.RAW_SALES_SCHEMA).parquet(location.root)
    return raw_df.selectExpr(*schemas.RAW_SALES_SCHEMA.names)


def open_targets(home: Folder, env: Environment = os.environ) -> Targets:
    """Open the targets configured in the environment, defaulting to folders under `home`."""
    location = _place(home.spark, "MARTMILL_WAREHOUSE", home.path("warehouse"), env)
    warehouse = StagedDatabase(location) if isinstance(location, Database) else location
    stores = {
        "sorted": _open_sorted_store(home, env),
        "keyed": _open_keyed_store(home, env),
    }
    return Targets(home, warehouse, stores)


def _open_sorted_store(home: Folder, env: Environment) -> ReportStore:
    location = _place(home.spark, "MARTMILL_SORTED", home.path("sorted"), env)
    if isinstance(location, Database):
        column_types = json.loads(env.get("MARTMILL_SORTED_COLUMN_TYPES", "{}"))
        return SortedDatabaseStore(
            location, env.get("MARTMILL_SORTED_TABLE_OPTIONS", ""), column_types
        )
    return SortedStore(location)


def _open_keyed_store(home: Folder, env: Environment) -> ReportStore:
    url = env.get("MARTMILL_KEYED_URL") or home.path("keyed")
    if url.startswith("catalog:"):
        provider = env.get("MARTMILL_KEYED_PROVIDER", "cassandra")
        return CatalogStore(home.spark, url.removeprefix("catalog:"), provider)
    return KeyedStore(Folder(home.spark, url))


def _place(
    spark: SparkSession, prefix: str, default: str, env: Environment
) -> Folder | Database:
    url = env.get(f"{prefix}_URL") or default
    if url.startswith("jdbc:"):
        return Database(spark, Connection.from_env(prefix, env))
    return Folder(spark, url)
