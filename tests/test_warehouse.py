"""Test the warehouse build on hand-written raw sales against explicit expected tables."""

import re
from datetime import date

import pytest
from pyspark.sql import DataFrameWriter

from martmill import schemas
from martmill.audits import links, reconcile
from martmill.sources.dataset import raw_sales
from martmill.sources.folder import Folder
from martmill.warehouse import entities, fact
from martmill.warehouse.build import build_warehouse, build_partial_warehouse
from martmill.warehouse.history import build_price_history
from martmill.warehouse.model import open_warehouse
from tests.helpers import (
    assert_same_rows,
    computed_frames,
    count_table_scans,
    make_raw_df,
    make_sale,
    session_settings,
)

MATCHED_SALES = [
    make_sale(id=2),
    make_sale(id=2),
    # Deduplication keeps the row with the lowest id and breaks ties by name, ascending.
    make_sale(id=1, customer_first_name="Zoe", sale_quantity=1),
    make_sale(id=1, customer_first_name="Bea", sale_date="05/07/2024"),
    # The null id sorts first, but the customer fields are invalid, so the customer comes from other rows.
    make_sale(id=None, customer_first_name="Al", customer_country=""),
    make_sale(
        id=3,
        sale_customer_id=2**40,
        customer_postal_code="",
        store_email="",
        store_state=None,
    ),
]
REJECTED_SALES = {
    "bad_date": make_sale(id=4, sale_date="2/30/2024"),
    "no_customer": make_sale(
        id=5, sale_customer_id=9, customer_pet_type="cat", customer_pet_breed=None
    ),
    "no_seller": make_sale(id=6, sale_seller_id=None),
    "no_product": make_sale(id=7, sale_product_id=9, product_expiry_date="n/a"),
    "no_store": make_sale(id=8, store_name="Kiosk", store_city=None),
    "no_supplier": make_sale(id=9, supplier_email=None, supplier_city="Ashby"),
}
SALES = [*MATCHED_SALES, *REJECTED_SALES.values()]


@pytest.fixture(scope="module")
def raw(spark):
    return make_raw_df(spark, *SALES)


@pytest.fixture(scope="module")
def warehouse(spark, raw, tmp_path_factory):
    folder = Folder(spark, str(tmp_path_factory.mktemp("warehouse")))
    build_warehouse(raw, folder)
    return open_warehouse(folder)


EXPECTED_TABLES = {
    "dim_country": [(1, "Arland"), (2, "Borland")],
    "dim_city": [(1, "Ashby", None), (2, "Ashby", "N"), (3, "Brill", None)],
    "dim_location": [
        (1, 1, None, None, None),
        (2, 1, None, "", None),
        (3, 1, None, "100", None),
        (4, 1, 1, None, "1 High St"),
        (5, 1, 2, None, "1 High St"),
        (6, 2, 1, None, "9 Dock Rd"),
        (7, 2, 2, None, "9 Dock Rd"),
        (8, 2, 3, None, "9 Dock Rd"),
    ],
    "dim_pet_type": [(1, "cat"), (2, "dog")],
    "dim_pet": [(1, 2, 1)],
    "dim_date": [
        (1, date(2020, 1, 1), 2020, 1, 4),
        (2, date(2024, 5, 7), 2024, 5, 3),
        (3, date(2030, 1, 1), 2030, 1, 3),
    ],
    "dim_customer": [
        (1, "Bea", None, None, "ann@mail.example", 3, 1, None),
        (2**40, "Ann", None, None, "ann@mail.example", 2, 1, None),
    ],
    "dim_seller": [(None, "Sam", None, None, 1), (1, "Sam", None, None, 1)],
    "dim_store": [
        (1, "Corner", 4, None, ""),
        (2, "Corner", 5, None, "corner@shop.example"),
    ],
    "dim_supplier": [
        (1, "Depot", None, None, None, 6),
        (2, "Depot", None, "depot@trade.example", None, 8),
    ],
    "dim_product": [
        (1, "Ball", 1, 1, 1, 4.5, *[None] * 6, 4.300000190734863, None, 1, 3)
    ],
    "fact_sales": [
        (1, 2, 1, 1, 1, 2, 2, 2, 9.0),
        (2, 2, 1, 1, 1, 2, 2, 2, 9.0),
        (3, 2, 1, 1, 1, 2, 2, 1, 9.0),
        (4, 2, 1, 1, 1, 2, 2, 2, 9.0),
        (5, 2, 1, 1, 1, 2, 2, 2, 9.0),
        (6, 2, 2**40, 1, 1, 1, 2, 2, 9.0),
    ],
}


@pytest.mark.parametrize("table", EXPECTED_TABLES)
def test_saved_table_matches_expected_rows(warehouse, table):
    assert_same_rows(warehouse[table], EXPECTED_TABLES[table])


def test_build_is_independent_of_row_order_and_partitioning(spark, warehouse, folder):
    with session_settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        rebuilt_warehouse = build_warehouse(
            make_raw_df(spark, *reversed(SALES)).coalesce(2), folder
        )
    for name, schema in schemas.WAREHOUSE_SCHEMAS.items():
        assert folder.read(name).schema == schema
        assert_same_rows(rebuilt_warehouse[name], warehouse[name])


def test_build_scans_raw_table_eight_times(spark, folder, given_data, monkeypatch):
    plans = []
    original_init = DataFrameWriter.__init__

    def capture_plan_and_init(self, df):
        plans.append(df._jdf.queryExecution().optimizedPlan().toString())
        original_init(self, df)

    monkeypatch.setattr(DataFrameWriter, "__init__", capture_plan_and_init)
    build_warehouse(raw_sales(spark, given_data), folder)
    assert (
        len(re.findall(r"Relation \[id#\w+,customer_first_name", "".join(plans))) == 8
    )


def test_distributed_build_rejects_same_sales(spark, warehouse, folder, distributed):
    invalid_sales = [
        make_sale(id=10, sale_seller_id=9, seller_country=None),
        make_sale(id=11, sale_customer_id=None, customer_country=""),
        make_sale(id=12, sale_product_id=8, product_brand=""),
        {},
    ] * 2
    rebuilt_warehouse = build_warehouse(
        make_raw_df(spark, *SALES, *invalid_sales), folder
    )
    for name in schemas.WAREHOUSE_SCHEMAS:
        assert_same_rows(rebuilt_warehouse[name], warehouse[name])
    expected_rejected_df = make_raw_df(
        spark, *REJECTED_SALES.values(), *invalid_sales
    ).select(*fact.SALE_COLUMNS)
    assert_same_rows((folder / "_waiting_sales").read("0"), expected_rejected_df)


def test_only_ids_without_valid_rows_are_flagged_invalid(raw):
    customers_df = entities.first_customers(raw, every_id=True)
    assert_same_rows(
        entities.filter_valid_rows(customers_df), entities.first_customers(raw)
    )
    assert_same_rows(
        customers_df.filter(entities.INVALID_FLAG), [(9, True, *[None] * 10)]
    )


def test_dimensions_reuse_shared_address_lookups(spark, raw, warehouse, distributed):
    shared_tables = entities.with_shared_addresses(warehouse)
    entities.link_customers(entities.first_customers(raw), shared_tables)
    entities.link_firms(entities.first_stores(raw), shared_tables)
    with computed_frames(spark) as computed_dfs:
        sellers_df = entities.link_sellers(entities.first_sellers(raw), shared_tables)
        suppliers_df = entities.link_firms(entities.first_suppliers(raw), shared_tables)
        assert_same_rows(sellers_df.select("location_id"), [(1,), (1,)])
        assert_same_rows(suppliers_df.select("location_id"), [(6,), (8,)])
    assert count_table_scans(computed_dfs, "dim_location") == 0


def test_dimension_is_saved_with_its_dependencies(raw, folder):
    build_warehouse(raw, folder, ["dim_pet"])
    assert folder.tables() == ["dim_pet", "dim_pet_breed", "dim_pet_type"]


def test_partial_build_assigns_same_ids_as_full_build(raw, warehouse):
    partial_warehouse = build_partial_warehouse(raw, "dim_seller")
    assert partial_warehouse["dim_seller"].columns == warehouse["dim_seller"].columns
    for name in fact.DIMENSIONS:
        assert_same_rows(
            partial_warehouse[name],
            warehouse[name].select(partial_warehouse[name].columns),
        )
    assert_same_rows(
        fact.assign_sale_ids(partial_warehouse["fact_sales"]), warehouse["fact_sales"]
    )


def test_rejected_sales_include_rejection_reason(raw, warehouse, either_size):
    rejected_df = fact.rejected_sales(raw, warehouse)
    assert_same_rows(
        rejected_df.select(raw.columns),
        make_raw_df(raw.sparkSession, *REJECTED_SALES.values()),
    )
    reasons_by_id = {
        row.id: [flag for flag in REJECTED_SALES if row[flag]]
        for row in rejected_df.collect()
    }
    assert reasons_by_id == {row["id"]: [flag] for flag, row in REJECTED_SALES.items()}


def test_new_sales_are_validated_against_existing_warehouse(
    spark, warehouse, either_size
):
    new_sales_df = make_raw_df(
        spark,
        make_sale(),
        make_sale(id=2, sale_customer_id=9),
        make_sale(id=3, store_name="New"),
    )
    rejected_df = fact.rejected_sales(new_sales_df, warehouse).select(
        "id", "no_customer", "no_store"
    )
    assert_same_rows(rejected_df, [(2, True, False), (3, False, True)])


def test_reconciliation_reports_dropped_rows_and_revenue(raw, warehouse):
    totals_df = reconcile.reconcile_raw_with_fact(raw, warehouse["fact_sales"])
    assert_same_rows(totals_df, [(12, 6, 6, 108.0, 54.0, 54.0, False)])


def test_all_foreign_keys_are_valid(warehouse):
    links.validate_fact_integrity(warehouse)
    audit_rows = links.audit_dimension_foreign_keys(warehouse).collect()
    assert [row.broken_rows for row in audit_rows] == [0] * len(
        links.DIMENSION_FOREIGN_KEYS
    )


def test_missing_dimension_row_raises_integrity_error(warehouse, either_size):
    corrupted_warehouse = {
        **warehouse,
        "dim_seller": warehouse["dim_seller"].filter("seller_id IS NULL"),
    }
    with pytest.raises(links.ReferentialIntegrityError, match="missing_seller: 6"):
        links.validate_fact_integrity(corrupted_warehouse)


def test_reverted_price_starts_new_validity_period(spark):
    daily_prices = [
        (1, 5.0),
        (2, 5.0),
        (3, 5.0),
        (3, 4.0),
        (4, None),
        (32, 1.0),
        (9, 5.0),
    ]
    sales = [
        make_sale(sale_date=f"1/{day}/2024", product_price=price)
        for day, price in daily_prices
    ]
    assert_same_rows(
        build_price_history(
            make_raw_df(spark, *sales, make_sale(sale_product_id=None))
        ),
        [
            (1, 5.0, date(2024, 1, 1), date(2024, 1, 3)),
            (1, 4.0, date(2024, 1, 3), date(2024, 1, 9)),
            (1, 5.0, date(2024, 1, 9), None),
        ],
    )
