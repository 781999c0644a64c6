"""Tests for the contents and file layout of the sorted, partitioned, keyed and catalog stores."""

from dataclasses import replace
from pathlib import Path
from uuid import uuid4

import pyarrow.parquet as pq
import pytest

from martmill.audits.published import flag_stale_rows
from martmill.publishing.catalog_store import CatalogStore
from martmill.publishing.keyed_store import KeyedStore
from martmill.publishing.keys import DuplicateKeyError, KeyedTable, profile_keys
from martmill.publishing.layout import add_storage_positions
from martmill.publishing.marts import TIME_SALES
from martmill.publishing.partitioned_store import PartitionedStore
from martmill.schemas import INT, TEXT, build_schema
from tests.helpers import (
    NO_COALESCE_CONF,
    assert_same_rows,
    list_data_files,
    make_df,
    session_settings,
)

SHELVES_TABLE = KeyedTable(
    name="shelves",
    schema=build_schema(category=TEXT, place=INT, note=TEXT),
    key=("category", "place"),
    descending=("place",),
)
EDGE_CASE_NAMES = [
    "Food",
    "food",
    "Food ",
    "",
    "a/b:c=%2F",
    "..",
    "007",
    "\xe9",
    "e\u0301",
    "x" * 300,
]


@pytest.fixture
def shelves(spark):
    return lambda *rows: make_df(spark, rows, SHELVES_TABLE.schema)


def test_partition_values_round_trip(folder, shelves):
    rows = [(name, 1, None) for name in [*EDGE_CASE_NAMES, None]]
    store = PartitionedStore(folder)
    store.replace(SHELVES_TABLE, shelves(*rows))
    assert_same_rows(store.read(SHELVES_TABLE), rows)
    assert len(
        {file.parent.name.lower() for file in list_data_files(folder.root)}
    ) == len(rows)


def test_read_partition_prunes_other_partitions_and_returns_sorted_rows(
    folder, shelves
):
    store = PartitionedStore(folder)
    store.replace(
        SHELVES_TABLE, shelves(("Food", 1, "a"), ("Food", 2, "b"), ("Toys", 3, "c"))
    )
    (toys_file,) = [
        file for file in list_data_files(folder.root) if "Toys" in file.parent.name
    ]
    toys_file.write_text("Corrupted for the test, so that reading it would fail.")
    assert store.read_partition(SHELVES_TABLE, "Food").collect() == [
        ("Food", 2, "b"),
        ("Food", 1, "a"),
    ]
    assert store.read_partition(SHELVES_TABLE, "food").isEmpty()


def test_large_partition_is_written_by_multiple_tasks(
    spark, folder, shelves, distributed
):
    store = PartitionedStore(folder)
    with session_settings(spark, NO_COALESCE_CONF):
        store.replace(
            SHELVES_TABLE, shelves(*[("Food", i) for i in range(400)], ("Toys", 399))
        )
    positions_df = add_storage_positions(store.read(SHELVES_TABLE), ["category"])
    assert len(list_data_files(folder.root)) >= 8
    assert [row.position + row.place for row in positions_df.collect()] == [400] * 401


def test_replace_discards_previous_partitions_and_upserts(spark, folder, shelves):
    store = KeyedStore(folder, max_pending=5)
    for category in ("Food", "Beds"):
        store.upsert(
            SHELVES_TABLE, shelves((category, 1, "old"), (category, None, "old"))
        )
    with session_settings(
        spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}
    ):
        store.replace(SHELVES_TABLE, shelves(("Toys", 1, "new")))
    assert_same_rows(store.read(SHELVES_TABLE), [("Toys", 1, "new")])
    assert store.rejected(SHELVES_TABLE).isEmpty()


@pytest.mark.parametrize(
    "table",
    [SHELVES_TABLE, replace(SHELVES_TABLE, bucketed=True)],
    ids=["value", "hash"],
)
@pytest.mark.parametrize("max_pending", [0, 2])
def test_upsert_keeps_latest_row_per_key(folder, shelves, table, max_pending):
    batches = [
        [("Food", 1, "a"), ("Toys", 1, "a"), (None, 1, "a")],
        [("Food", 1, None), ("food", 1, "b")],
        [("Food", 1, "c"), ("", 2, "c"), ("Food", None, "c")],
        [],
        [("food", 1, "d")],
    ]
    expected = {}
    for num_buckets, batch in enumerate(batches, 2):
        store = KeyedStore(folder, num_buckets, max_pending)
        valid_rows_by_key = {row[:2]: row for row in batch if None not in row[:2]}
        assert store.upsert(table, shelves(*batch)) == len(batch) - len(
            valid_rows_by_key
        )
        expected |= valid_rows_by_key
        assert_same_rows(store.read(table), expected.values())
    assert store.read_partition(table, "food").collect() == [("food", 1, "d")]
    assert_same_rows(store.rejected(table), [(None, 1, "a"), ("Food", None, "c")])


def test_upsert_defers_rewrite_and_compaction_rewrites_only_affected_partitions(
    folder, shelves
):
    store = KeyedStore(folder, max_pending=1)
    store.replace(SHELVES_TABLE, shelves(("Food", 1, "a"), ("Toys", 1, "a")))
    files_before = list_data_files(folder.root)
    store.upsert(SHELVES_TABLE, shelves(("Food", 2, "b")))
    assert list_data_files(folder.root) == files_before
    store.compact(SHELVES_TABLE)
    (unchanged_file,) = list_data_files(folder.root) & files_before
    assert "Toys" in unchanged_file.parent.name
    assert folder.read(SHELVES_TABLE.name).count() == 3


def test_upsert_is_idempotent_and_leaves_no_change_files(folder, shelves):
    store = KeyedStore(folder)
    store.replace(SHELVES_TABLE, shelves(("Food", 1, "a")))
    for _ in range(2):
        assert (
            store.upsert(
                SHELVES_TABLE, shelves(("Food", 2, "b"), (None, 1, "b"), (None, 1, "b"))
            )
            == 2
        )
    assert_same_rows(store.rejected(SHELVES_TABLE), [(None, 1, "b")] * 2)
    assert not list(
        Path(folder.path(SHELVES_TABLE.name), "_changes").rglob("*.parquet")
    )


def test_bucket_count_scales_with_table_size(spark, folder, shelves):
    df = shelves(*[(str(i), 1, "a") for i in range(500)])
    table = replace(SHELVES_TABLE, bucketed=True)
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "2000"}):
        KeyedStore(folder, buckets=2).replace(table, df)
    assert len({file.parent for file in list_data_files(folder.root)}) > 8


def test_filter_on_partition_column_prunes_partitions(folder, shelves):
    store = KeyedStore(folder)
    store.replace(SHELVES_TABLE, shelves(*[(name, 1, "a") for name in EDGE_CASE_NAMES]))
    prunable_df = store.prunable(SHELVES_TABLE)
    assert_same_rows(prunable_df, store.read(SHELVES_TABLE))
    for file in list_data_files(folder.root):
        if pq.read_table(file)["category"].to_pylist() != ["Food"]:
            file.write_bytes(b"corrupted for the test")
    assert_same_rows(prunable_df.filter("category = 'Food'"), [("Food", 1, "a")])


def test_interrupted_rewrite_loses_no_rows(folder, shelves, monkeypatch):
    def delete_files_and_fail(*_):
        for file in [
            *list_data_files(folder.root),
            Path(folder.path(SHELVES_TABLE.name), "_SUCCESS"),
        ]:
            file.unlink()
        raise OSError("stopped between removing the old files and moving in the new")

    store = KeyedStore(folder)
    store.replace(SHELVES_TABLE, shelves(("Food", 1, "a"), ("Food", 2, "a")))
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(store, "_write", delete_files_and_fail)
        store.upsert(SHELVES_TABLE, shelves(("Food", 2, "b")))
    assert_same_rows(store.read(SHELVES_TABLE), [("Food", 1, "a"), ("Food", 2, "b")])

    store.upsert(SHELVES_TABLE, shelves(("Toys", 1, "c")))
    on_disk_df = folder.read(SHELVES_TABLE.name).select(SHELVES_TABLE.schema.names)
    assert_same_rows(on_disk_df, [("Food", 1, "a"), ("Food", 2, "b"), ("Toys", 1, "c")])


@pytest.mark.parametrize("write", [KeyedStore.replace, KeyedStore.upsert])
def test_duplicate_keys_raise_without_modifying_table(folder, shelves, write):
    store = KeyedStore(folder)
    store.replace(SHELVES_TABLE, shelves(("Food", 1, "kept")))
    with pytest.raises(DuplicateKeyError, match="1 rows repeat"):
        write(store, SHELVES_TABLE, shelves(("Food", 1, "a"), ("Food", 1, "b")))
    assert_same_rows(store.read(SHELVES_TABLE), [("Food", 1, "kept")])


def test_profile_keys_counts_null_and_duplicate_keys_separately(shelves):
    df = shelves(
        ("Food", 1), ("Food", 1), ("Food", 2), ("", 1), ("Toys", None), ("Toys", None)
    )
    assert_same_rows(profile_keys(df, SHELVES_TABLE.key), [(6, 2, 1, 2, 3, False)])


def test_keys_missing_from_latest_version_are_flagged_stale(shelves):
    flagged_df = flag_stale_rows(
        SHELVES_TABLE, shelves(("Food", 1, "a"), ("Food", 2, "a")), shelves(("Food", 2))
    )
    assert_same_rows(flagged_df, [("Food", 1, "a", True), ("Food", 2, "a", False)])


def test_catalog_store_creates_and_replaces_table(spark, shelves):
    namespace = f"reports_{uuid4().hex}"
    spark.sql(f"CREATE NAMESPACE {namespace}")
    store = CatalogStore(spark, namespace, provider="parquet")
    assert store.replace(SHELVES_TABLE, shelves(("Food", 1, "old"))) == 0
    assert (
        store.replace(SHELVES_TABLE, shelves(("Toys", 1, "new"), (None, 1, "new"))) == 1
    )
    assert_same_rows(store.read(SHELVES_TABLE), [("Toys", 1, "new")])
    assert store.read_partition(SHELVES_TABLE, "Toys").collect() == [("Toys", 1, "new")]
    assert store.tables() == ["shelves"]
    assert "clustering_key = 'place.desc'" in store.create_statement(SHELVES_TABLE)
