"""Test streaming jobs across restarts, including a failure after a batch is written but before commit."""

import re
from datetime import date
from pathlib import Path
from urllib.parse import unquote

import pyarrow.parquet as pq
import pytest

from martmill import schemas
from martmill.operators.scratch import materialize
from martmill.publishing.keyed_store import KeyedStore
from martmill.publishing.marts import TIME_SALES
from martmill.sources import csv
from martmill.sources.folder import list_batch_names, read_batches
from martmill.streaming import ingest, live_tables
from martmill.warehouse import fact
from tests.helpers import (
    make_arrow_table,
    assert_same_rows,
    make_csv_text,
    get_physical_plan,
    make_raw_df,
    make_sale,
    session_settings,
    make_warehouse,
)

FACT_SALES_SCHEMA = schemas.WAREHOUSE_SCHEMAS["fact_sales"]


def remove_batch_commit(folder, batch_id):
    """Delete a batch's commit files from the checkpoint to simulate a crash just before the commit."""
    commit_files = list(Path(folder.root).glob(f"_progress/commits/*{batch_id}*"))
    assert commit_files
    for commit_file in commit_files:
        commit_file.unlink()


@pytest.fixture
def deliver(spark, folder, tmp_path):
    """Return a function that runs a streaming job once per batch, replaying the previous batch each time."""

    def run_batches(start_query, schema, *batches):
        landing_dir = tmp_path / "landing"
        landing_dir.mkdir()
        for batch_id, rows in enumerate(batches):
            pq.write_table(
                make_arrow_table(rows, schema), landing_dir / f"{batch_id}.parquet"
            )
            start_query(
                spark.readStream.schema(schema).parquet(str(landing_dir))
            ).awaitTermination()
            remove_batch_commit(folder, batch_id)

    return run_batches


@pytest.fixture(scope="module")
def warehouse(spark):
    return make_warehouse(
        spark,
        dim_date=[(1, None, 2024, 1), (2, None, 2024, 2)],
        dim_country=[(1, "Arland")],
        dim_location=[(1, 1)],
        dim_customer=[{"customer_id": i, "location_id": 1} for i in (1, 2, 3)],
        dim_product=[(1,)],
        dim_store=[
            {"store_id": 7, "store_name": "Corner", "email": "corner@shop.example"}
        ],
        dim_supplier=[
            {"supplier_id": 8, "name": "Depot", "email": "depot@trade.example"}
        ],
    )


def build_fact_rows(key_column, *sales):
    return [{key_column: key, "total_price": amount} for key, amount in sales]


# The "bad" file has a deliberately malformed id. If treated as a glob, "[a]" would match "a".
FILE_DELIVERIES = [
    {
        "a": make_csv_text(make_sale(), make_sale()),
        "bad": make_csv_text(make_sale(), make_sale(id="x")),
    },
    {"[a]": make_csv_text(make_sale()), "day (2) 100%": make_csv_text(make_sale())},
]


def assert_files_ingested_once(folder):
    def get_stem(name):
        return Path(unquote(name)).stem

    totals_by_file = {
        get_stem(name): totals
        for name, *totals in ingest.summarize_ingested_files(folder).collect()
    }
    assert totals_by_file == {
        "a": [2, 4, 18.0],
        "[a]": [1, 2, 9.0],
        "day (2) 100%": [1, 2, 9.0],
    }
    report_rows = read_batches(
        folder, csv.REPORT_TABLE, csv.LOAD_REPORT_SCHEMA
    ).collect()
    assert [get_stem(row.file_name) for row in report_rows if not row.accepted] == [
        "bad"
    ]


def test_ingest_path_ingests_each_file_exactly_once(folder, tmp_path):
    for batch_id, files in enumerate(FILE_DELIVERIES):
        for name, content in files.items():
            (tmp_path / f"{name}.csv").write_text(content)
        ingest.ingest_path(f"{tmp_path}/*.csv", folder).awaitTermination()
        remove_batch_commit(folder, batch_id)
    assert_files_ingested_once(folder)


def test_ingest_files_ingests_each_file_exactly_once(deliver, folder):
    batches = [
        [{"file_name": name, "content": content} for name, content in files.items()]
        for files in FILE_DELIVERIES
    ]
    deliver(
        lambda files_df: ingest.ingest_files(files_df, folder),
        schemas.DELIVERED_FILES_SCHEMA,
        *batches,
    )
    assert_files_ingested_once(folder)


def test_customer_totals_accumulate_across_batches(
    deliver, warehouse, folder, either_size
):
    deliver(
        lambda sales_df: live_tables.maintain_customer_totals(
            sales_df, warehouse, folder
        ),
        FACT_SALES_SCHEMA,
        build_fact_rows("customer_id", (1, 10.0), (2, 4.0), (99, 1.0)),
        build_fact_rows("customer_id", (1, -2.0), (1, None), (3, None)),
    )
    assert_same_rows(
        KeyedStore(folder).read(live_tables.CUSTOMER_TOTALS).drop("country"),
        [(1, 3, 8.0, 4.0), (2, 1, 4.0, 4.0), (3, 1, None, None)],
    )


@pytest.mark.parametrize("pending", [1, 16], ids=["with a rewrite", "without"])
def test_late_arriving_row_with_lower_id_replaces_seller(
    deliver, folder, monkeypatch, pending
):
    def make_seller_sales(*rows):
        return [
            make_sale(sale_seller_id=key, id=i, seller_first_name=name)
            for key, i, name in rows
        ]

    monkeypatch.setattr(live_tables, "_BATCHES_PER_REWRITE", pending)
    deliver(
        lambda raw_df: live_tables.maintain_first_sellers(raw_df, folder),
        schemas.RAW_SALES_SCHEMA,
        make_seller_sales(
            (1, 5, "early"), (2, 5, "early"), (3, 5, "early"), (None, 1, "early")
        ),
        make_seller_sales((1, None, "late"), (2, 6, "late"), (3, 5, "another")),
    )
    sellers_df = (
        KeyedStore(folder)
        .read(live_tables.FIRST_SELLERS)
        .select("seller_id", "first_name")
    )
    assert_same_rows(sellers_df, [(1, "late"), (2, "early"), (3, "another")])


def test_each_sale_is_resolved_or_quarantined_exactly_once(
    deliver, warehouse, folder, either_size
):
    deliver(
        lambda raw_df: ingest.resolve_sales(raw_df, warehouse, folder),
        schemas.RAW_SALES_SCHEMA,
        [make_sale(), make_sale(id=2, sale_customer_id=99, store_email=None)],
        [make_sale(), make_sale(id=3, sale_date="n/a")],
    )
    sale_date = date(2024, 5, 7)
    assert_same_rows(
        ingest.read_routed_sales(folder),
        [
            (1, sale_date, 1, 1, 7, 8, 2, 9.0, True),
            (1, sale_date, 1, 1, 7, 8, 2, 9.0, True),
            (2, sale_date, None, 1, None, 8, 2, 9.0, False),
            (3, None, 1, 1, 7, 8, 2, 9.0, False),
        ],
    )


def test_quarantined_sales_resolve_after_dimension_row_arrives(
    spark, deliver, warehouse, folder
):
    unmatched_sales = [make_sale(sale_product_id=2)]
    deliver(
        lambda raw_df: ingest.resolve_sales(raw_df, warehouse, folder),
        schemas.RAW_SALES_SCHEMA,
        unmatched_sales,
    )
    quarantined_df = spark.readStream.schema(ingest.QUARANTINED_SALES_SCHEMA).parquet(
        folder.path(ingest.QUARANTINED_TABLE)
    )
    updated_warehouse = {**warehouse, **make_warehouse(spark, dim_product=[(1,), (2,)])}
    ingest.resolve_sales(
        quarantined_df, updated_warehouse, folder / "retry"
    ).awaitTermination()
    retried_df = ingest.read_routed_sales(folder / "retry")
    assert_same_rows(retried_df.select("product_id", "resolved"), [(2, True)])


def test_tables_are_empty_before_first_batch(folder):
    assert ingest.read_routed_sales(folder).isEmpty()


def test_backlog_ingestion_respects_files_per_batch(folder, tmp_path):
    (landing_dir := tmp_path / "landing").mkdir()
    for i in range(5):
        (landing_dir / f"{i}.csv").write_text(make_csv_text(make_sale()))
    ingest.ingest_path(str(landing_dir), folder, files_per_batch=3).awaitTermination()
    assert list_batch_names(folder, csv.RAW_TABLE) == ["0", "1"]
    assert ingest.summarize_ingested_files(folder).count() == 5


def test_small_batch_does_not_shuffle_large_dimensions(spark, monkeypatch):
    plans = []

    def capture_plan_and_materialize(df):
        plans.append(get_physical_plan(df))
        return materialize(df)

    monkeypatch.setattr(fact, "materialize", capture_plan_and_materialize)
    batch_df = make_raw_df(spark, make_sale(store_name="1", store_email=""))
    large_warehouse = make_warehouse(
        spark,
        dim_customer=zip(range(5000)),
        dim_store=[(i, str(i), 1, None, "") for i in range(5000)],
    )
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "20000"}):
        resolved_df = capture_plan_and_materialize(
            fact.resolve_sales(
                batch_df, fact.prune_dimensions(batch_df, large_warehouse)
            )
        )
    assert_same_rows(resolved_df.select("customer_id", "store_id"), [(1, 1)])
    assert len(plans) == 3 and not re.search(
        "SortMergeJoin|ShuffledHashJoin", "".join(plans)
    )
