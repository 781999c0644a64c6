"""A keyed store backed by a wide-column database, accessed through its Spark catalog plugin."""

from pyspark.sql import DataFrame, SparkSession

from martmill.functions.text import present
from martmill.operators.scratch import materialize_if_needed
from martmill.publishing.keys import KeyedTable, validate_keys
from martmill.schemas import conform_to_schema


class CatalogStore:
    """A store for the tables in one catalog namespace, such as `cassandra.reports`.

    The `clustering_key` table property and `confirm.truncate` write option are specific to the
    Spark Cassandra connector. Other providers ignore them.
    """

    def __init__(
        self, spark: SparkSession, namespace: str, provider: str = "cassandra"
    ):
        self.spark = spark
        self.namespace = namespace
        self.provider = provider

    def replace(self, table: KeyedTable, df: DataFrame) -> int:
        """Overwrite the table, creating it if needed, and return the number of rejected rows."""
        df = materialize_if_needed(conform_to_schema(df, table.schema))
        rejected_count = validate_keys(table, df)
        self.spark.sql(self.create_statement(table))
        qualified_name = self._qualified(table)
        valid_df = df.filter(present(*table.key)).select(
            self.spark.table(qualified_name).columns
        )
        writer = valid_df.write.option("confirm.truncate", True)
        writer.option("partitionOverwriteMode", "static").insertInto(
            qualified_name, overwrite=True
        )
        return rejected_count

    def read(self, table: KeyedTable) -> DataFrame:
        """Read all rows of the table."""
        return self.spark.table(self._qualified(table)).select(*table.schema.names)

    def read_partition(self, table: KeyedTable, value: str | int) -> DataFrame:
        """Read one partition in key order. The filter is pushed down to the database."""
        df = self.read(table)
        return df.filter(df[table.partition_column] == value).orderBy(
            *table.key_order()
        )

    def tables(self) -> list[str]:
        """List the table names in the namespace."""
        catalog_tables = self.spark.catalog.listTables(self.namespace)
        return sorted(table.name for table in catalog_tables if not table.isTemporary)

    def create_statement(self, table: KeyedTable) -> str:
        """Build the Spark SQL DDL for the table, with its partition key and clustering order."""
        columns = ", ".join(
            f"{f.name} {f.dataType.simpleString()}" for f in table.schema
        )
        clustering = ", ".join(
            f"{name}.{'desc' if name in table.descending else 'asc'}"
            for name in table.key[1:]
        )
        properties = (
            f" TBLPROPERTIES (clustering_key = '{clustering}')" if clustering else ""
        )
        return (
            f"CREATE TABLE IF NOT EXISTS {self._qualified(table)} ({columns}) "
            f"USING {self.provider} PARTITIONED BY ({table.partition_column}){properties}"
        )

    def _qualified(self, table: KeyedTable) -> str:
        return f"{self.namespace}.{table.name}"
