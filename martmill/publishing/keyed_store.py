"""A partitioned store that enforces unique keys and supports merge-on-read upserts.

Parquet files are immutable, so each upsert is saved as a change set alongside the base partitions.
Change sets take precedence on read until `compact` merges them into the partitions.
"""

import logging

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, collect_set, desc, lit, row_number

from martmill.functions.text import present
from martmill.operators.joins import broadcast_if_small
from martmill.operators.scratch import materialize
from martmill.operators.sets import union_all
from martmill.operators.sizing import is_simple_scan
from martmill.publishing.keys import KeyedTable, validate_keys
from martmill.publishing.partitioned_store import PartitionedStore
from martmill.schemas import conform_to_schema, create_empty_df
from martmill.sources import filesystem
from martmill.sources.folder import Folder

log = logging.getLogger(__name__)

# Stored inside the table directory. Parquet readers skip names that start with an underscore.
_REJECTED_ROWS_PATH = "_rejected/rows"
_CHANGES_DIR = "_changes"
_PENDING_COUNT = "pending"


class KeyedStore(PartitionedStore):
    """A store that quarantines rows with a null key column and raises on duplicate keys.

    Concurrent writes to the same table are not supported.
    """

    def __init__(
        self, folder: Folder, buckets: int | None = None, max_pending: int = 0
    ):
        """Create a store that allows up to `max_pending` uncompacted upserts per table.

        With 0, the directory is a plain Parquet table after every upsert. Increase it for small,
        frequent upserts to amortize the cost of rewriting partitions.
        """
        super().__init__(folder, buckets)
        self.max_pending = max_pending
        self._written = filesystem.OutputFolderTracker(self.spark)

    def create(self, table: KeyedTable) -> None:
        """Create an empty table if it does not exist."""
        if not self._exists(table):
            super().replace(table, create_empty_df(self.spark, table.schema))

    def replace(self, table: KeyedTable, df: DataFrame) -> int:
        """Create or overwrite the table and return the number of rejected rows."""
        df = conform_to_schema(df, table.schema)
        if not is_simple_scan(df):
            # Materialize so that validation and the write see the same rows.
            df = materialize(df)
        rejected_count = validate_keys(table, df)
        super().replace(table, df.filter(present(*table.key)))
        self._set_aside(table, df, rejected_count)
        return rejected_count

    def upsert(self, table: KeyedTable, df: DataFrame) -> int:
        """Atomically update rows with matching keys and insert the rest.

        Returns the number of rejected rows. The operation is idempotent.
        """
        if not self._exists(table):
            return self.replace(table, df)
        pending_count = self._pending(table)
        change_set_df = self._save_change_set(
            table, pending_count, conform_to_schema(df, table.schema)
        )
        rejected_count = validate_keys(table, change_set_df)
        self._set_aside(table, change_set_df, rejected_count)
        self._record_pending(table, pending_count + 1)
        if pending_count >= self.max_pending:
            self.compact(table)
        return rejected_count

    def compact(self, table: KeyedTable) -> None:
        """Merge the pending change sets into the table, rewriting only the affected partitions.

        The merged partitions are first staged as an extra change set, so reads stay consistent if
        the rewrite is interrupted. Afterwards, the change sets written by this instance are
        deleted. Those from earlier runs remain until their sequence number is reused.
        """
        change_sets = self._change_sets(table)
        if not change_sets:
            return
        # Safe to collect: at most one name per partition, and Spark already holds the file listing.
        affected_partitions = (
            union_all(change_sets).agg(collect_set(table.folder_column)).first()[0]
        )
        if affected_partitions:
            merged_df = self._stored(table).filter(
                col(table.folder_column).isin(affected_partitions)
            )
            staged_df = self._save_change_set(table, len(change_sets), merged_df)
            self._record_pending(table, len(change_sets) + 1)
            self._write(table, staged_df, "dynamic")
        self._record_pending(table, 0)
        for seq_num in range(len(change_sets) + 1):
            self._written.remove(self._changes(table).path(str(seq_num)))

    def rejected(self, table: KeyedTable) -> DataFrame:
        """Return the rows quarantined since the table was last overwritten."""
        rejected_path = f"{table.name}/{_REJECTED_ROWS_PATH}"
        if self.folder.exists(rejected_path):
            return self.folder.read(rejected_path, table.schema)
        return create_empty_df(self.spark, table.schema)

    def _stored(self, table: KeyedTable) -> DataFrame:
        base_df = super()._stored(table)
        change_sets = self._change_sets(table)
        if not change_sets:
            return base_df
        changed_keys_df = broadcast_if_small(union_all(change_sets).select(*table.key))
        unchanged_df = base_df.join(changed_keys_df, list(table.key), "anti")
        return unchanged_df.unionByName(_get_latest_records(table, change_sets))

    def _change_sets(self, table: KeyedTable) -> list[DataFrame]:
        """Return the valid rows of each pending change set, oldest first."""
        changes_dir = self._changes(table)
        pending_dfs = [
            changes_dir.read(str(seq_num), table.schema)
            for seq_num in range(self._pending(table))
        ]
        buckets = self._stored_buckets(table) if pending_dfs else self.buckets
        return [
            self._placed(table, df.filter(present(*table.key)), buckets)
            for df in pending_dfs
        ]

    def _save_change_set(
        self, table: KeyedTable, seq_num: int, df: DataFrame
    ) -> DataFrame:
        saved_df = self._changes(table).save(str(seq_num), df)
        self._written.record(self._changes(table).path(str(seq_num)))
        return saved_df

    def _exists(self, table: KeyedTable) -> bool:
        """Return whether the table is fully written or has pending change sets.

        Some committers remove the success marker while they rewrite partitions.
        """
        return self.folder.exists(table.name) or self._pending(table) > 0

    def _changes(self, table: KeyedTable) -> Folder:
        return self.folder / table.name / _CHANGES_DIR

    def _pending(self, table: KeyedTable) -> int:
        return int(
            filesystem.read_text_file(
                self.spark, self._changes(table).path(_PENDING_COUNT)
            )
            or 0
        )

    def _record_pending(self, table: KeyedTable, count: int) -> None:
        filesystem.write_text_file(
            self.spark, self._changes(table).path(_PENDING_COUNT), str(count)
        )

    def _set_aside(self, table: KeyedTable, df: DataFrame, rejected_count: int) -> None:
        if rejected_count:
            log.warning(
                "%s: set aside %d rows with a null in the key",
                table.name,
                rejected_count,
            )
            rejected_path = f"{table.name}/{_REJECTED_ROWS_PATH}"
            df = df.filter(~present(*table.key))
            if self.folder.exists(rejected_path):
                df = df.exceptAll(self.rejected(table))
            self.folder.append(rejected_path, df)


def _get_latest_records(table: KeyedTable, change_sets: list[DataFrame]) -> DataFrame:
    """Return the latest record for each key, assuming keys are unique within each change set."""
    if len(change_sets) == 1:
        return change_sets[0]
    versions_df = union_all(
        df.withColumn("_set", lit(i)) for i, df in enumerate(change_sets)
    )
    latest_first_window = Window.partitionBy(table.folder_column, *table.key).orderBy(
        desc("_set")
    )
    ranked_df = versions_df.withColumn("_age", row_number().over(latest_first_window))
    return ranked_df.filter("_age = 1").drop("_set", "_age")
