"""Tests for column expressions, using Python's datetime, decimal and statistics as references."""

import statistics
from datetime import date
from decimal import ROUND_HALF_UP, Decimal
from itertools import product

import pytest
from pyspark.sql.functions import array, col

from martmill.functions.dates import (
    date_string_variants,
    month_index,
    month_from_month_index,
    parse_date,
    year_from_month_index,
)
from martmill.functions.money import amount_ratio, cents
from martmill.functions.statistics import correlation_or_zero, weighted_mean
from martmill.functions.text import all_non_empty, composite_key
from tests.helpers import collect_column, make_df, session_settings


def evaluate(spark, expression, rows, schema):
    return collect_column(
        make_df(spark, rows, schema).select(expression.alias("result")), "result"
    )


def date_or_none(year, month, day):
    try:
        return date(year, month, day)
    except ValueError:
        return None


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parse_date_accepts_only_valid_calendar_dates(spark, ansi):
    date_parts = list(
        product([0, 1, 1582, 1900, 2023, 2024, 9999], range(14), range(33))
    )
    formats = ["{1}/{2}/{0:04}", "{1:02}/{2:02}/{0:04}"]
    rows = [(fmt.format(*ymd),) for fmt in formats for ymd in date_parts]
    with session_settings(spark, {"spark.sql.ansi.enabled": ansi}):
        parsed_dates = evaluate(spark, parse_date("text"), rows, "text string")
    assert parsed_dates == [date_or_none(*ymd) for ymd in date_parts] * len(formats)


def test_parse_date_returns_null_for_unsupported_formats(spark):
    values = [
        None,
        "",
        "n/a",
        "2024-05-07",
        "5/7/24",
        "5/7/2024 10:30",
        "5/7/2024\n",
        " 5/7/2024",
    ]
    values += [
        "005/7/2024",
        "5/7/+2024",
        "5/7/20245",
        "\N{ARABIC-INDIC DIGIT FIVE}/7/2024",
    ]
    assert set(evaluate(spark, parse_date("text"), zip(values), "text string")) == {
        None
    }


def test_date_string_variants_cover_optional_zero_padding(spark):
    rows = zip([date(2024, 5, 7), date(987, 12, 31)])
    assert evaluate(spark, date_string_variants("day"), rows, "day date") == [
        ["5/7/2024", "05/7/2024", "5/07/2024", "05/07/2024"],
        ["12/31/0987"],
    ]


def test_month_index_rolls_over_to_next_year(spark):
    next_month = month_index() + 1
    year_and_month = array(
        year_from_month_index(next_month), month_from_month_index(next_month)
    )
    months = [(2023, 11), (2023, 12)]
    assert evaluate(spark, year_and_month, months, "year int, month int") == [
        [2023, 12],
        [2024, 1],
    ]


def test_cents_rounds_half_away_from_zero(spark):
    amounts = [0.125, -0.125, 0.375, 2.625, 4.300000190734863, -0.001, 1e15]
    expected = [
        (Decimal(amount) * 100).quantize(1, ROUND_HALF_UP) for amount in amounts
    ]
    assert (
        evaluate(spark, cents(col("amount")), zip(amounts), "amount double") == expected
    )


def test_amount_ratio_is_null_when_base_rounds_to_zero_cents(spark):
    pairs = [(1.0, 4.0), (1.0, 0.0), (1.0, 0.004), (1.0, None), (None, 4.0)]
    ratio = amount_ratio(col("amount"), col("base"))
    assert evaluate(spark, ratio, pairs, "amount double, base double") == [
        0.25,
        *[None] * 4,
    ]


def test_all_non_empty_rejects_only_null_and_empty_strings(spark):
    df = make_df(spark, zip([None, "", " ", "NULL"]), "text string")
    assert collect_column(df.filter(all_non_empty("text")), "text") == [" ", "NULL"]


def test_composite_key_has_no_collisions(spark):
    pairs = list(product([None, "", ":", "%", "%00", "%3A", "a", "a:", ":a"], repeat=2))
    keys = dict(
        zip(
            pairs, evaluate(spark, composite_key("a", "b"), pairs, "a string, b string")
        )
    )
    assert len(set(keys.values())) == len(pairs)
    assert keys["%3A", None] == "%253A:%00"


def test_weighted_mean_ignores_null_values(spark):
    rows = [(1.0, 3), (5.0, 1), (None, 100)]
    assert evaluate(spark, weighted_mean("x", "n"), rows, "x double, n int") == [2.0]
    assert evaluate(spark, weighted_mean("x", "n"), rows[2:], "x double, n int") == [
        None
    ]


def test_correlation_matches_pearson(spark):
    rows = [(1.0, 7), (2.5, 3), (4.0, 4), (5.0, -2)]
    (actual,) = evaluate(spark, correlation_or_zero("x", "y"), rows, "x double, y int")
    assert actual == pytest.approx(statistics.correlation(*zip(*rows)))


@pytest.mark.parametrize("count", [0, 1, 500])
def test_correlation_with_constant_is_exactly_zero(spark, count):
    rows = [(4.300000190734863, y) for y in range(count)]
    assert evaluate(spark, correlation_or_zero("x", "y"), rows, "x double, y int") == [
        0.0
    ]
