"""Test the audits on hand-written tables with known data quality issues."""

from martmill.audits import published, raw, repeats
from martmill.publishing.marts import STORE_SALES, TIME_SALES
from martmill.schemas import DELIVERED_FILES_SCHEMA
from tests.helpers import (
    assert_same_rows,
    make_csv_text,
    make_df,
    make_raw_df,
    make_sale,
)


def test_only_exact_duplicate_sales_are_reported(spark):
    amended_sales = [
        make_sale(id=2, product_color="S"),
        make_sale(id=2, product_size="S"),
    ]
    null_price_sales = [make_sale(id=None, sale_total_price=None)] * 2
    duplicates_df = repeats.find_duplicate_sales(
        make_raw_df(spark, *[make_sale()] * 3, *amended_sales, *null_price_sales)
    )
    assert_same_rows(
        duplicates_df,
        [(1, "5/7/2024", 1, 1, 3, 18.0), (None, "5/7/2024", 1, 1, 2, None)],
    )


def test_duplicate_files_reference_first_file_by_name(spark, either_size):
    content = make_csv_text(make_sale())
    header_only = make_csv_text()
    files = {
        "c": content,
        "a": content,
        "b": content,
        "d": make_csv_text(make_sale(id=2)),
        "e": header_only,
        "f": header_only,
    }
    duplicates_df = repeats.find_duplicate_files(
        make_df(spark, files.items(), DELIVERED_FILES_SCHEMA)
    )
    assert_same_rows(duplicates_df, [("b", "a", 3), ("c", "a", 3)])


def test_profile_distinguishes_null_from_empty_and_counts_code_points(spark):
    rows = [
        (None, 1, None),
        ("", 1, None),
        (" ", None, None),
        ("\N{PAW PRINTS}a", 0, None),
    ]
    profile_df = raw.profile_columns(
        make_df(spark, rows, "name string, age int, unused string")
    )
    expected = [("name", 1, 1, 3, 2), ("age", 1, 0, 2, None), ("unused", 4, 0, 0, None)]
    assert_same_rows(profile_df, expected)


def test_key_conflicts_distinguish_null_from_empty(spark):
    sales = [
        make_sale(),
        make_sale(),
        make_sale(seller_email=""),
        make_sale(sale_seller_id=None, seller_email="x"),
    ]
    assert_same_rows(
        raw.find_key_conflicts(make_raw_df(spark, *sales)), [("seller", 1, 2, 3, 2)]
    )


def test_drift_detection_matches_stores_with_null_names(spark):
    def make_store_mart(*stores):
        rows = [
            (name, "Ashby", "Arland", orders, 1.0, 1.0, rank)
            for name, orders, rank in stores
        ]
        return make_df(spark, rows, STORE_SALES.schema)

    old_df = make_store_mart((None, 1, 1), ("busier", 1, 2), ("same", 1, 4))
    new_df = make_store_mart(
        (None, 1, 2), ("busier", 2, 1), ("same", 1, 4), ("opened", 1, 3)
    )
    assert_same_rows(
        published.detect_store_mart_drift(old_df, new_df).select(
            "store_name", "status"
        ),
        [(None, "reranked"), ("busier", "changed"), ("opened", "missing")],
    )
