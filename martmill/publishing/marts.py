"""Definitions of the six published marts: name, schema, sort order and key."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from martmill.publishing.keys import KeyedTable
from martmill.reports import customers, periods, products, quality, stores, suppliers
from martmill.schemas import DOUBLE, INT, LONG, TEXT, build_schema
from martmill.warehouse.model import Warehouse


@dataclass(frozen=True, kw_only=True)
class Mart(KeyedTable):
    """A published report.

    `grain` lists the columns that identify a row. Unlike the keyed store's `key`, it never includes
    a rank and may contain nulls. `sort_key` is the sort order used by the sorted store. `amount` is
    the name of the revenue column.
    """

    compute: Callable[[Warehouse], DataFrame]
    grain: tuple[str, ...]
    sort_key: tuple[str, ...]
    amount: str = "total_revenue"


PRODUCT_SALES = Mart(
    name="report_product_sales",
    compute=products.product_sales,
    schema=build_schema(
        product_name=TEXT,
        category_name=TEXT,
        total_quantity_sold=LONG,
        total_revenue=DOUBLE,
        avg_rating=DOUBLE,
        reviews_count=LONG,
        sales_rank=INT,
    ),
    grain=products.GRAIN,
    sort_key=("sales_rank", "product_name"),
    key=("category_name", "sales_rank", "product_name"),
)

CUSTOMER_SALES = Mart(
    name="report_customer_sales",
    compute=customers.customer_sales,
    schema=build_schema(
        customer_id=LONG,
        first_name=TEXT,
        last_name=TEXT,
        email=TEXT,
        country=TEXT,
        orders_count=LONG,
        total_spent=DOUBLE,
        avg_check=DOUBLE,
        spending_rank=INT,
    ),
    grain=customers.GRAIN,
    sort_key=("spending_rank", "customer_id"),
    key=("customer_id",),
    bucketed=True,
    amount="total_spent",
)

TIME_SALES = Mart(
    name="report_time_sales",
    compute=periods.time_sales,
    schema=build_schema(
        year=INT,
        month=INT,
        orders_count=LONG,
        total_revenue=DOUBLE,
        avg_order_size=DOUBLE,
        cumulative_revenue=DOUBLE,
    ),
    grain=periods.GRAIN,
    sort_key=("year", "month"),
    key=("year", "month"),
)

STORE_SALES = Mart(
    name="report_store_sales",
    compute=stores.store_sales,
    schema=build_schema(
        store_name=TEXT,
        city=TEXT,
        country=TEXT,
        orders_count=LONG,
        total_revenue=DOUBLE,
        avg_check=DOUBLE,
        revenue_rank=INT,
    ),
    grain=stores.GRAIN,
    sort_key=("revenue_rank", "store_name"),
    key=("country", "revenue_rank", "city", "store_name"),
)

SUPPLIER_SALES = Mart(
    name="report_supplier_sales",
    compute=suppliers.supplier_sales,
    schema=build_schema(
        supplier_name=TEXT,
        supplier_country=TEXT,
        orders_count=LONG,
        total_revenue=DOUBLE,
        avg_product_price=DOUBLE,
        revenue_rank=INT,
    ),
    grain=suppliers.GRAIN,
    sort_key=("revenue_rank", "supplier_name"),
    key=("supplier_country", "revenue_rank", "supplier_name"),
)

PRODUCT_QUALITY = Mart(
    name="report_product_quality",
    compute=quality.product_quality,
    schema=build_schema(
        product_id=LONG,
        product_name=TEXT,
        category_name=TEXT,
        rating=DOUBLE,
        reviews_count=LONG,
        total_sold=LONG,
        total_revenue=DOUBLE,
        rating_sales_corr=DOUBLE,
    ),
    grain=quality.GRAIN,
    sort_key=("category_name", "rating", "product_id"),
    key=("category_name", "rating", "product_id"),
    descending=("rating",),
)

MARTS = (
    PRODUCT_SALES,
    CUSTOMER_SALES,
    TIME_SALES,
    STORE_SALES,
    SUPPLIER_SALES,
    PRODUCT_QUALITY,
)
