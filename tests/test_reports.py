"""Tests for mart results on a hand-written warehouse and for the marts' physical plans."""

import re
from datetime import date

import pytest

from martmill.publishing.marts import MARTS
from martmill.reports import customers, periods, products, quality, stores, suppliers
from martmill.sources.dataset import read_warehouse
from tests.helpers import assert_same_rows, get_physical_plan, make_warehouse

UNKNOWN_ID = 99
DATES = [date(2022, 12, 1), date(2023, 1, 1), date(2023, 3, 1), date(2023, 12, 1)]


def product(product_id, name, price, rating, reviews):
    attributes = {"price": price, "rating": rating, "reviews": reviews}
    return {
        "product_id": product_id,
        "product_name": name,
        "category_id": 1,
        **attributes,
    }


@pytest.fixture(scope="module")
def warehouse(spark):
    return make_warehouse(
        spark,
        dim_country=[(1, "Arland"), (2, "Borland")],
        dim_city=[(1, "Ashby")],
        dim_location=[(1, 1, 1), (2, 2, None), (3, UNKNOWN_ID, 1)],
        dim_category=[(1, "Toys")],
        dim_date=[(i, day, day.year, day.month, 1) for i, day in enumerate(DATES, 1)],
        dim_customer=[
            {"customer_id": i, "location_id": 1 + i // 3} for i in (1, 2, 3, 4, 6)
        ],
        dim_product=[
            product(1, "Ball", 10.0, 5.0, 7),
            product(2, "Ball", 40.0, 1.0, 9),
            product(3, None, None, None, 9),
        ],
        dim_store=[(1, "Corner", 1), (2, "Corner", 1), (3, "Corner", 2)],
        dim_supplier=[{"supplier_id": 1, "name": "Depot", "location_id": 2}],
        fact_sales=[
            # Columns: sale, date, customer, seller, product, store and supplier IDs, quantity, amount.
            (1, 1, 1, 1, 1, 1, 1, 1, 0.1),
            (2, 2, 1, 1, 1, 2, 1, 2, 0.2),
            (3, 2, 1, 1, 1, 1, 1, None, None),
            (4, 3, 2, 1, 2, 3, 1, 4, 0.3),
            (5, UNKNOWN_ID, 3, 1, 3, UNKNOWN_ID, 1, None, None),
            (6, 4, 6, 1, UNKNOWN_ID, 3, 1, -1, -0.1),
        ],
    )


def test_product_sales_groups_by_name_with_sales_weighted_rating(warehouse):
    assert_same_rows(
        products.product_sales(warehouse),
        [("Ball", "Toys", 7, 0.6, 4.0, 9, 1), (None, "Toys", None, None, None, 9, 2)],
    )


def test_customers_with_equal_totals_in_cents_share_rank(warehouse):
    assert_same_rows(
        customers.customer_sales(warehouse).drop("first_name", "last_name", "email"),
        [
            (1, "Arland", 3, 0.3, 0.15, 1),
            (2, "Arland", 1, 0.3, 0.3, 1),
            (3, "Borland", 1, None, None, 3),
        ],
    )


def test_cumulative_revenue_resets_each_year(warehouse):
    assert_same_rows(
        periods.time_sales(warehouse),
        [
            (2022, 12, 1, 0.1, 0.1, 0.1),
            (2023, 1, 2, 0.2, 0.2, 0.2),
            (2023, 3, 1, 0.3, 0.3, 0.5),
            (2023, 12, 1, -0.1, -0.1, 0.4),
        ],
    )


def test_period_comparison_is_null_when_prior_period_is_missing(warehouse):
    assert_same_rows(
        periods.compare_periods(periods.monthly_totals(warehouse)).drop(
            "total_revenue"
        ),
        [
            (2022, 12, None, None, None, None),
            (2023, 1, 0.1, None, 2.0, None),
            (2023, 3, None, None, None, None),
            (2023, 12, None, 0.1, None, -1.0),
        ],
    )


def test_store_sales_keeps_stores_with_null_city(warehouse):
    assert_same_rows(
        stores.store_sales(warehouse).drop("store_name"),
        [("Ashby", "Arland", 3, 0.3, 0.15, 1), ("Unknown", "Borland", 2, 0.2, 0.1, 2)],
    )


def test_supplier_average_price_is_weighted_by_sale_count(warehouse):
    assert_same_rows(
        suppliers.supplier_sales(warehouse), [("Depot", "Borland", 5, 0.6, 17.5, 1)]
    )


def test_rating_correlation_is_computed_across_products_only(warehouse):
    quality_df = quality.product_quality(warehouse)
    assert_same_rows(quality_df.select("rating_sales_corr"), [(0.0,)] * 3)
    assert_same_rows(
        quality.rating_correlation(quality_df),
        [("category", "Toys", 2, -1.0), ("all", None, 2, -1.0)],
    )


def test_most_reviewed_includes_ties(warehouse):
    most_reviewed_df = quality.most_reviewed(
        quality.product_quality(warehouse), ranks=1
    )
    assert_same_rows(
        most_reviewed_df.select("product_id", "reviews_rank"), [(2, 1), (3, 1)]
    )


def test_top_customers_from_mart_match_those_from_totals(warehouse):
    from_mart_df = customers.top_customers(customers.customer_sales(warehouse), count=2)
    from_totals_df = customers.top_customers(
        customers.customer_totals(warehouse), count=2
    )
    assert from_mart_df.collect() == from_totals_df.collect()


@pytest.mark.parametrize("mart", MARTS, ids=lambda mart: mart.name)
def test_mart_matches_schema_and_uses_single_column_pruned_fact_scan(
    spark, odd_data, mart
):
    mart_df = mart.compute(read_warehouse(spark, odd_data))
    assert mart_df.dtypes == [
        (field.name, field.dataType.simpleString()) for field in mart.schema
    ]
    (scanned_columns,) = re.findall(
        r"FileScan parquet \[([^]]*total_price[^]]*)]", get_physical_plan(mart_df)
    )
    assert len(scanned_columns.split(",")) <= 3
