"""Test reports and analyses on a small synthetic dataset against hand-calculated results."""

from datetime import date

import pytest

from martmill import schemas
from martmill.ready_made import discover_queries
from martmill.sources.dataset import STORED_TABLE_NAMES
from tests import odd_dataset
from tests.helpers import assert_same_rows, make_sale

# The dates fall on Saturday, Sunday, Monday and Sunday. There are no sales in February.
DATES_BY_ID = {
    1: date(2022, 12, 31),
    2: date(2023, 1, 1),
    3: date(2023, 1, 2),
    4: date(2023, 3, 5),
}
UNKNOWN_ID = 99

# Fields: date, customer, product, store and supplier ids, quantity, amount. Customer 1 has half of the sales.
SALES = [
    (1, 1, 1, 1, 1, 1, 30.0),
    (2, 1, 1, 1, 1, 2, 50.0),
    (2, 1, 2, 1, 2, 1, 6.0),
    (4, 1, 1, 2, 1, -1, -10.0),
    (3, 2, 2, 2, 3, None, 14.0),
    (3, 3, 3, 3, 3, 3, 6.0),
    (4, 3, 3, 3, 3, 5, None),
    (3, 4, 4, 3, 3, 2, 4.0),
]


def product(product_id, category_id, price, rating, release, expiry):
    return {
        "product_id": product_id,
        "product_name": f"P{product_id}",
        "category_id": category_id,
        "price": price,
        "rating": rating,
        "release_date_id": release,
        "expiry_date_id": expiry,
    }


WAREHOUSE = {
    "fact_sales": [
        (i, date_id, customer_id, 1, *rest)
        for i, (date_id, customer_id, *rest) in enumerate(SALES, 1)
    ],
    "dim_date": [
        (i, d, d.year, d.month, d.isoweekday() % 7 + 1) for i, d in DATES_BY_ID.items()
    ],
    "dim_country": [(1, "Arland"), (2, "Borland")],
    "dim_city": [(1, "Ashby", None)],
    "dim_location": [(1, 1, 1), (2, 1, None), (3, 2, 1)],
    "dim_category": [(1, "Food"), (2, "food")],
    "dim_customer": [
        {"customer_id": i, "location_id": location_id}
        for i, location_id in enumerate([1, 3, 3, UNKNOWN_ID, 2], 1)
    ],
    "dim_store": [(1, "North", 1), (2, "Rural", 2), (3, "Abroad", 3)],
    "dim_supplier": [
        {"supplier_id": i, "name": "Depot", "email": str(i), "location_id": i}
        for i in (1, 2, 3)
    ],
    "dim_product": [
        product(1, 1, 10.0, 4.0, release=2, expiry=4),
        product(2, 1, 2.0, 4.0, release=1, expiry=2),
        product(3, 2, None, None, release=UNKNOWN_ID, expiry=3),
        product(4, 2, 5.0, 4.0, release=1, expiry=UNKNOWN_ID),
        product(5, 2, 1.0, 5.0, release=1, expiry=4),
    ],
}

# Sellers 1 and 2 tie on revenue. The last sale's pet type differs from that in its customer's first row.
RAW_SALES = [
    make_sale(id=1),
    make_sale(id=2, sale_seller_id=2, sale_customer_id=2),
    make_sale(
        id=3,
        sale_seller_id=3,
        sale_product_id=2,
        pet_category="Feline",
        sale_total_price=None,
    ),
    make_sale(id=4, sale_seller_id=4, seller_country="Borland", sale_total_price=1.0),
    make_sale(id=5, sale_seller_id=4, customer_pet_type="cat", sale_total_price=2.0),
]

EXPECTED_RESULTS = {
    # Customers 1 and 3 tie on recency and rank above two of the four, so they score 1 + 5 * 2 // 4 = 3.
    "customer_rfm_segments": [
        (1, 0, 4, 76.0, 3, 4, 4, "344"),
        (2, 62, 1, 14.0, 1, 1, 3, "113"),
        (3, 0, 2, 6.0, 3, 3, 2, "332"),
        (4, 62, 1, 4.0, 1, 1, 1, "111"),
    ],
    "customer_cohort_retention": [
        (2022, 12, 0, 1, 1, 1.0),
        (2022, 12, 1, 1, 1, 1.0),
        (2022, 12, 3, 1, 1, 1.0),
        (2023, 1, 0, 3, 3, 1.0),
        (2023, 1, 2, 1, 3, 1 / 3),
    ],
    "customer_running_spend": [
        (1, 1, DATES_BY_ID[1], 1, 30.0),
        (2, 1, DATES_BY_ID[2], 2, 56.0),
        (3, 1, DATES_BY_ID[2], 2, 56.0),
        (4, 1, DATES_BY_ID[4], 3, 46.0),
        (5, 2, DATES_BY_ID[3], 1, 14.0),
        (6, 3, DATES_BY_ID[3], 1, 6.0),
        (7, 3, DATES_BY_ID[4], 2, 6.0),
        (8, 4, DATES_BY_ID[3], 1, 4.0),
    ],
    # Average daily revenue over the four days with sales is 22.5 for "Food" and 2.5 for "food".
    "category_seasonality": [
        ("Food", "month", 12, 30.0, 30 / 22.5),
        ("Food", "month", 1, 35.0, 35 / 22.5),
        ("Food", "month", 3, -10.0, -10 / 22.5),
        ("Food", "weekday", 7, 30.0, 30 / 22.5),
        ("Food", "weekday", 1, 23.0, 23 / 22.5),
        ("Food", "weekday", 2, 14.0, 14 / 22.5),
        ("food", "month", 1, 5.0, 2.0),
        ("food", "month", 3, 0.0, 0.0),
        ("food", "weekday", 1, 0.0, 0.0),
        ("food", "weekday", 2, 10.0, 4.0),
    ],
    # Cumulative revenue share crosses the 80% threshold at product 2 and the 95% threshold at product 3.
    "product_abc_classes": [
        (1, "Food", 70.0, 0.70, "A"),
        (2, "Food", 20.0, 0.90, "A"),
        (3, "food", 6.0, 0.96, "B"),
        (4, "food", 4.0, 1.0, "C"),
    ],
    "cross_border_sales": [
        ("Arland", "Arland", 4, 76.0, 0),
        ("Borland", "Arland", 1, 14.0, 1),
        ("Borland", "Borland", 3, 10.0, 0),
    ],
    "sales_outside_shelf_life": [
        ("Food", 2022, 1, 1, 0, 0, 0.0),
        ("Food", 2023, 4, 0, 1, 0, 14.0),
        ("food", 2023, 3, 0, 1, 3, 0.0),
    ],
    "seller_ranking": [
        (1, "Sam", None, "Arland", 1, 9.0, 9.0, 1),
        (2, "Sam", None, "Arland", 1, 9.0, 9.0, 1),
        (3, "Sam", None, "Arland", 1, None, None, 3),
        (4, "Sam", None, "Borland", 2, 3.0, 1.5, 1),
    ],
    "pet_category_sales": [
        ("dog", "Canine", 4, 2, 8, 21.0),
        ("dog", "Feline", 1, 1, 2, None),
    ],
    "monthly_yearly_trend": [
        ("month", 2022, 12, 1, 30.0, 30.0),
        ("month", 2023, 1, 5, 80.0, 16.0),
        ("month", 2023, 3, 2, -10.0, -10.0),
        ("year", 2022, None, 1, 30.0, 30.0),
        ("year", 2023, None, 7, 70.0, 70 / 6),
        ("total", None, None, 8, 100.0, 100 / 7),
    ],
    "avg_order_by_month": [
        (2022, 12, 1, 30.0, 1.0),
        (2023, 1, 5, 16.0, 2.0),
        (2023, 3, 2, -10.0, 2.0),
    ],
    "revenue_by_category": [("Food", 90.0, 3), ("food", 10.0, 10)],
    "customers_by_country": [("Arland", 1, 1 / 3), ("Borland", 2, 2 / 3)],
    "sales_by_city_country": [
        ("city", "Arland", "Ashby", 3, 86.0, 0.86),
        ("city", "Arland", "Unknown", 2, 4.0, 0.04),
        ("city", "Borland", "Ashby", 3, 10.0, 0.1),
        ("country", "Arland", None, 5, 90.0, 0.9),
        ("country", "Borland", None, 3, 10.0, 0.1),
        ("total", None, None, 8, 100.0, 1.0),
    ],
    "sales_by_supplier_country": [
        ("Arland", 4, 76.0, 0.76),
        ("Borland", 4, 24.0, 0.24),
    ],
    "avg_price_supplier": [("Depot", "Arland", 2, 8.0), ("Depot", "Borland", 3, 3.5)],
    # All rated products with sales have the same rating, so each ranks as both highest and lowest.
    "rating_extremes": [
        (extreme, product_id, f"P{product_id}", category, 4.0, units)
        for extreme in ("highest", "lowest")
        for product_id, category, units in [
            (1, "Food", 2),
            (2, "Food", 1),
            (4, "food", 2),
        ]
    ],
}


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    def row_to_dict(table, row):
        return (
            row
            if isinstance(row, dict)
            else dict(zip(schemas.WAREHOUSE_SCHEMAS[table].names, row))
        )

    rows_by_table = {
        STORED_TABLE_NAMES[t]: [row_to_dict(t, row) for row in rows]
        for t, rows in WAREHOUSE.items()
    }
    return odd_dataset.write(
        tmp_path_factory.mktemp("worked"), {**rows_by_table, "raw_sales": RAW_SALES}
    )


@pytest.mark.parametrize("name", EXPECTED_RESULTS)
def test_query_matches_expected_results(spark, data_dir, name):
    assert_same_rows(discover_queries()[name](spark, data_dir), EXPECTED_RESULTS[name])
