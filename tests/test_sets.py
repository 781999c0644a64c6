"""Tests for distinct values, deduplication, anti joins and table summaries."""

from itertools import permutations

from martmill.operators.sets import deduplicate_by_key, anti_join
from martmill.operators.tally import SummaryInput, summarize_tables
from martmill.warehouse.values import listed_values
from tests.helpers import assert_same_rows, make_df


def test_distinct_values_are_collected_from_all_source_columns(spark):
    schema = "sale_date string, product_release_date string, product_expiry_date string"
    df = make_df(spark, [("a", "b"), ("b", None), ("", "A"), (" ", "a", "c")], schema)
    values_df = listed_values(df, ["dim_date"])["dim_date"].select("text")
    assert_same_rows(values_df, zip(["a", "b", "c", "A", " "]))


def test_deduplicate_by_key_is_independent_of_row_order(spark):
    versions = [(None, "b"), (None, "a"), (1, None), (2, "")]
    orderings = list(permutations(versions))
    keys = [None, *range(1, len(orderings))]
    rows = [
        (key, *version)
        for key, ordering in zip(keys, orderings)
        for version in ordering
    ]
    deduplicated_df = deduplicate_by_key(
        make_df(spark, rows, "key int, id int, name string"), ["key"]
    )
    assert_same_rows(deduplicated_df, [(key, None, "a") for key in keys])


def test_anti_join_is_null_safe(spark):
    df = make_df(
        spark, [("a", None), ("a", ""), (None, None)], "name string, email string"
    )
    existing_df = make_df(spark, [("a", None), (None, "")], "name string, email string")
    assert_same_rows(
        anti_join(df, existing_df, ["name", "email"]), [("a", ""), (None, None)]
    )


def test_summarize_tables_returns_one_row_per_table(spark):
    sales_df = make_df(spark, zip([1.5, None, 2.0]), "paid float")
    tables = {
        "all": sales_df,
        "unpaid": sales_df.filter("paid IS NULL"),
        "none": sales_df.limit(0),
    }
    summary_df = summarize_tables(
        [SummaryInput({"name": name}, df, "paid") for name, df in tables.items()]
    )
    assert_same_rows(
        summary_df, [("all", 3, 3.5), ("unpaid", 1, None), ("none", 0, None)]
    )
