"""Tests that incremental merges preserve existing rows, minimize rewrites and are idempotent."""

import pytest

from martmill.audits.links import validate_fact_integrity
from martmill.incremental import dimensions, months, queries
from martmill.incremental.deliveries import ingest_delivery
from martmill.publishing.keyed_store import KeyedStore
from martmill.sources.dataset import read_warehouse
from martmill.warehouse.build import build_warehouse, build_partial_warehouse
from martmill.warehouse.fact import rejected_sales
from tests import odd_dataset
from tests.helpers import (
    assert_same_rows,
    make_csv_text,
    list_data_files,
    make_df,
    make_raw_df,
    make_sale,
)

NEW_SALES = [
    make_sale(id=0, customer_first_name="Renamed", sale_date="1/2/2019"),
    make_sale(id=2, sale_customer_id=2, store_name="Arcade", store_country="Aaland"),
    make_sale(id=3, sale_product_id=None),
]


def test_ingest_delivery_is_idempotent_after_failed_attempt(spark, folder, monkeypatch):
    original_append = folder.append

    def fail_on_fact_append(name, rows):
        if name == "fact_sales":
            raise OSError("disk full")
        original_append(name, rows)

    build_warehouse(make_raw_df(spark, make_sale()), folder)
    delivery_df = make_raw_df(spark, *NEW_SALES)
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(folder, "append", fail_on_fact_append)
        ingest_delivery(folder, delivery_df, "june")
    for _ in range(2):
        warehouse = ingest_delivery(folder, delivery_df, "june")

    validate_fact_integrity(warehouse)
    assert_same_rows(
        warehouse["dim_country"], [(1, "Arland"), (2, "Borland"), (3, "Aaland")]
    )
    stores_df = warehouse["dim_store"].select("store_id", "store_name", "location_id")
    assert_same_rows(stores_df, [(1, "Corner", 3), (2, "Arcade", 5)])
    customers_df = warehouse["dim_customer"].select("customer_id", "first_name")
    assert_same_rows(customers_df, [(1, "Ann"), (2, "Ann")])
    sales_df = warehouse["fact_sales"].select(
        "sale_id", "date_id", "customer_id", "store_id"
    )
    assert_same_rows(sales_df, [(1, 2, 1, 1), (2, 4, 1, 1), (3, 2, 2, 2)])


def test_pending_sales_load_once_late_arriving_customer_is_ingested(spark, folder):
    initial_sales = [
        make_sale(),
        make_sale(id=2, sale_customer_id=2, customer_country=None),
    ]
    deliveries = {
        "only waiting": [make_sale(id=3, sale_customer_id=2, customer_country="")],
        "supplying": [
            make_sale(id=4, sale_customer_id=2),
            make_sale(id=5, sale_date="n/a"),
        ],
    }
    build_warehouse(make_raw_df(spark, *initial_sales), folder)
    for name in ["only waiting", "only waiting", "supplying"]:
        warehouse = ingest_delivery(folder, make_raw_df(spark, *deliveries[name]), name)

    all_sales_df = make_raw_df(
        spark, *initial_sales, *deliveries["only waiting"], *deliveries["supplying"]
    )
    assert_same_rows(warehouse["fact_sales"].select("customer_id"), zip([1, 2, 2, 2]))
    assert_same_rows(rejected_sales(all_sales_df, warehouse).select("id"), [(5,)])
    assert build_partial_warehouse(all_sales_df)["fact_sales"].count() == 4


def test_warehouse_extend_counts_added_rows_per_table(spark, tmp_path):
    # The second file is deliberately malformed and must not add any rows.
    contents = [
        make_csv_text(*NEW_SALES),
        make_csv_text(make_sale(product_brand="Other"), make_sale(id="x")),
    ]
    files = [{"file_name": str(i), "content": text} for i, text in enumerate(contents)]
    data_dir = odd_dataset.write(
        tmp_path, {"raw_sales": [make_sale(), make_sale()], "csv_files": files}
    )
    counts = queries.warehouse_extend(spark, data_dir).collect()
    assert len(counts) == 16
    assert_same_rows(
        [row for row in counts if row.added_rows],
        [
            ("dim_country", 2, 1),
            ("dim_location", 4, 1),
            ("dim_date", 3, 1),
            ("dim_customer", 1, 1),
            ("dim_store", 1, 1),
            ("dim_product", 1, 1),
            ("fact_sales", 2, 2),
        ],
    )


def test_upserting_unchanged_products_rewrites_no_files(spark, folder):
    store = KeyedStore(folder)
    table = dimensions.PRODUCTS_TABLE
    store.replace(table, make_df(spark, [(1, "Old name"), (5, "Unsold")], table.schema))
    raw_df = make_raw_df(
        spark,
        make_sale(),
        make_sale(sale_product_id=2),
        make_sale(sale_product_id=None),
    )

    assert_same_rows(
        dimensions.upsert_products(store, raw_df), [(1, "updated"), (2, "inserted")]
    )
    files_before = list_data_files(folder.root)
    assert_same_rows(
        dimensions.upsert_products(store, raw_df), [(1, "unchanged"), (2, "unchanged")]
    )
    assert list_data_files(folder.root) == files_before
    names_df = store.read(table).select("product_id", "product_name")
    assert_same_rows(names_df, [(1, "Ball"), (2, "Ball"), (5, "Unsold")])


def test_append_new_stores_is_idempotent(spark, folder):
    existing_rows = [(2**40, "Zoo", None)]
    folder.save(
        dimensions.STORE_KEYS_TABLE,
        make_df(spark, existing_rows, dimensions.STORE_KEYS_SCHEMA),
    )
    keys = [("Zoo", None), ("Zoo", ""), (None, None)]
    raw_df = make_raw_df(
        spark, *[make_sale(store_name=name, store_email=email) for name, email in keys]
    )
    for _ in range(2):
        dimensions.append_new_stores(folder, raw_df)
    new_rows = [(2**40 + 1, None, None), (2**40 + 2, "Zoo", "")]
    assert_same_rows(folder.read(dimensions.STORE_KEYS_TABLE), existing_rows + new_rows)


def test_late_arriving_sale_rewrites_only_its_year_partition_and_counts_once(
    spark, folder, odd_data
):
    def read_monthly_sales():
        return {
            row[:2]: row for row in store.read(months.MONTHLY_SALES_TABLE).collect()
        }

    store = KeyedStore(folder)
    months.publish_monthly_sales(store, read_warehouse(spark, odd_data))
    before = read_monthly_sales()
    files_before = list_data_files(folder.root)
    for _ in range(2):
        months.merge_sales(
            store, make_raw_df(spark, make_sale(sale_date="3/1/2022")), delivery=1
        )

    after = read_monthly_sales()
    assert (after[2022, 3].orders_count, after[2022, 3].total_revenue) == (1, 9.0)
    revenue_delta = (
        after[2022, 12].cumulative_revenue - before[2022, 12].cumulative_revenue
    )
    assert revenue_delta == pytest.approx(9.0)
    assert {
        file.parent.name for file in files_before - list_data_files(folder.root)
    } == {"year_partition=2022"}


def test_merge_sales_is_independent_of_delivery_order(spark, folder, odd_data):
    deliveries = {
        1: make_sale(sale_date="3/1/2022"),
        2: make_sale(sale_date="4/1/2022"),
    }

    def merge_deliveries(delivery_ids):
        store = KeyedStore(folder / str(delivery_ids[0]))
        months.publish_monthly_sales(store, read_warehouse(spark, odd_data))
        for delivery_id in delivery_ids:
            months.merge_sales(
                store, make_raw_df(spark, deliveries[delivery_id]), delivery_id
            )
        return store.read(months.MONTHLY_SALES_TABLE).collect()

    in_order_rows = merge_deliveries([1, 2])
    assert sum(row.added_orders for row in in_order_rows) == 2
    assert_same_rows(merge_deliveries([2, 1, 2]), in_order_rows)
