"""Test approximate queries against exact results, and models against NumPy or held-out data."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from martmill.analytics import estimates, queries
from martmill.analytics.assortment import fit_demand_models
from martmill.analytics.clusters import FEATURE_COLUMNS, cluster_customers
from martmill.analytics.seasons import forecast_revenue
from martmill.plain_sql import build_sql
from martmill.schemas import WAREHOUSE_SCHEMAS
from tests.helpers import assert_same_rows, make_df, get_physical_plan, run_sql

KEY_COLUMNS = ("customer_id", "seller_id", "product_id", "store_id", "supplier_id")


@pytest.fixture(params=["given_data", "odd_data", "empty_data"])
def data(request):
    return request.getfixturevalue(request.param)


def test_approx_buyer_counts_are_within_five_percent(spark, data):
    _, rows = run_sql(data, build_sql("exact_buyers_by_country"))
    expected = {row[:3]: (row[3], pytest.approx(row[4], rel=0.05)) for row in rows}
    actual = queries.approx_buyers_by_country(spark, data).collect()
    assert {row[:3]: row[3:] for row in actual} == expected


def test_approx_quantiles_are_observed_amounts_within_rank_tolerance(spark, data):
    amounts_by_category = defaultdict(list)
    amounts_sql = (
        f"SELECT category_name, total_price FROM ({build_sql('product_facts')})"
    )
    for category, amount in run_sql(
        data, f"{amounts_sql} WHERE total_price IS NOT NULL"
    )[1]:
        amounts_by_category[category].append(amount)

    actual = queries.approx_check_quantiles(spark, data).collect()
    assert {row[0]: row[1] for row in actual} == {
        name: len(values) for name, values in amounts_by_category.items()
    }
    for category, _, *quantiles in actual:
        amounts = np.array(amounts_by_category[category])
        for probability, estimate in zip((0.5, 0.9, 0.99), quantiles):
            assert estimate in amounts
            assert (amounts < estimate).mean() <= probability + 0.002
            assert (amounts <= estimate).mean() >= probability - 0.002


def assert_hot_keys(hot_keys_df, sales):
    exact_counts = Counter(pair for sale in sales for pair in zip(KEY_COLUMNS, sale))
    hot_keys = {(row.key_column, row.key_value): row for row in hot_keys_df.collect()}
    assert {
        key for key, count in exact_counts.items() if count >= 0.005 * len(sales)
    } <= hot_keys.keys()
    for key, row in hot_keys.items():
        assert exact_counts[key] >= 0.003 * len(sales)
        assert abs(row.estimated_rows - exact_counts[key]) <= 0.001 * len(sales)
        assert row.total_rows == len(sales)


def test_hot_keys_agree_with_exact_counts(spark, data):
    _, sales = run_sql(data, f"SELECT {', '.join(KEY_COLUMNS)} FROM wh_sales")
    assert_hot_keys(queries.approx_hot_keys(spark, data), sales)


def test_sketches_are_merged_per_group_before_final_merge(spark, given_data):
    plan = get_physical_plan(queries.approx_hot_keys(spark, given_data))
    assert plan.count("Exchange") == 2 and "hashpartitioning(group" in plan


def test_finds_hot_keys_at_threshold_when_cardinality_exceeds_sketch_capacity(spark):
    sales_df = spark.range(0, 100_000, 1, 4).selectExpr(
        "if(id % 200 = 0, -1, id) AS customer_id",
        "id % 200 AS seller_id",
        "if(id < 500, -1, id) AS product_id",
        "if(id % 2 = 0, id % 200, id) AS store_id",
        "if(id % 500 = 0, -1, id) AS supplier_id",
    )
    assert_hot_keys(estimates.find_hot_keys(sales_df), sales_df.collect())


@pytest.mark.parametrize("data", ["given_data", "odd_data"], indirect=True)
def test_clusters_are_compact_and_converged(spark, data):
    clusters_df = queries.customer_clusters(spark, data)
    assert_same_rows(
        clusters_df.drop("cluster"), run_sql(data, build_sql("customer_measures"))[1]
    )

    customers = clusters_df.toPandas()
    points, labels = (
        np.log1p(customers[list(FEATURE_COLUMNS)].to_numpy()),
        customers.cluster.to_numpy(),
    )
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    centroids = np.array([points[labels == label].mean(axis=0) for label in range(5)])
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == labels).mean() >= 0.95
    assert ((points - centroids[labels]) ** 2).sum() <= 0.6 * (points**2).sum()


@pytest.mark.parametrize(
    "amounts", [[], [5.0], [5.0, 5.0, 5.0], [5.0, 5.0, None, 900.0]]
)
def test_customers_with_identical_features_share_a_cluster(spark, amounts):
    sales = [
        {"customer_id": i, "total_price": amount} for i, amount in enumerate(amounts)
    ]
    rows = cluster_customers(
        make_df(spark, sales, WAREHOUSE_SCHEMAS["fact_sales"])
    ).collect()
    assert len(rows) == len(amounts)
    assert len({row.cluster for row in rows}) == len(set(amounts))


def test_demand_models_match_numpy_least_squares(spark):
    rng = random.Random(2)
    samples = [
        (rng.uniform(1, 5), rng.randrange(900), rng.randint(-5, 99)) for _ in range(40)
    ]
    samples_by_category = {
        "fitted": [*samples, (None, 1, 1), (1.0, None, 1), (1.0, 1, None)],
        "equal units": [(rating, reviews, 6) for rating, reviews, _ in samples],
        "too few": samples[:3],
        "one rating": [(4.300000190734863, *sample[1:]) for sample in samples],
        "in step": [(reviews / 200, reviews, units) for _, reviews, units in samples],
    }
    rows = [
        (name, *sample)
        for name, category_samples in samples_by_category.items()
        for sample in category_samples
    ]
    schema = (
        "category_name string, rating double, reviews_count bigint, total_sold bigint"
    )

    sample_matrix = np.array(samples)
    design_matrix = np.column_stack([np.ones(40), sample_matrix[:, :2]])
    units = sample_matrix[:, 2]
    coefficients, (residual_sum_squares,), *_ = np.linalg.lstsq(design_matrix, units)
    assert_same_rows(
        fit_demand_models(make_df(spark, rows, schema)),
        [
            (
                "fitted",
                40,
                *coefficients.tolist(),
                float(1 - residual_sum_squares / 40 / units.var()),
            ),
            ("equal units", 40, 6.0, 0.0, 0.0, None),
            ("too few", 3, *[None] * 4),
            ("one rating", 40, *[None] * 4),
            ("in step", 40, *[None] * 4),
        ],
    )


def test_forecast_matches_held_out_year(spark):
    def compute_revenue(year, month):
        return 1000.0 + 10 * (12 * (year - 2018) + month) + (400 if month == 12 else 0)

    months = [
        (y, m) for y in range(2018, 2024) for m in range(1, 13) if (y, m) != (2022, 4)
    ]
    history = [("Food", *month, compute_revenue(*month)) for month in months]
    history_df = make_df(
        spark, history, "category_name string, year int, month int, revenue double"
    )
    forecast = {
        (row.year, row.month): row.forecast_revenue
        for row in forecast_revenue(history_df).collect()
    }
    assert forecast == pytest.approx(
        {(2024, m): compute_revenue(2024, m) for m in range(1, 13)}, rel=0.02
    )
