"""Generate a small synthetic test dataset that consists mostly of edge cases.

Values are sampled from low-cardinality domains to produce duplicate IDs, tied totals and ties that
only the last sort column resolves. The data also includes strings that differ only in case,
whitespace or Unicode normalization form, 64-bit IDs, and dangling foreign keys.
"""

import random
from datetime import date
from itertools import product

import pyarrow.parquet as pq

from martmill import schemas
from martmill.sources.dataset import STORED_TABLE_NAMES
from tests.helpers import make_arrow_table, make_csv_text

_SCHEMAS = {
    "raw_sales": schemas.RAW_SALES_SCHEMA,
    "csv_files": schemas.DELIVERED_FILES_SCHEMA,
    **{
        stored_name: schemas.WAREHOUSE_SCHEMAS[table]
        for table, stored_name in STORED_TABLE_NAMES.items()
    },
}

# The last two values sort differently by code point than by UTF-16 code unit.
_NAMES = [
    "Food",
    "food",
    "Food ",
    " ",
    "a:b%/",
    "NULL",
    "\xe9",
    "é",
    "Ａ",
    "\U0001f43e",
]
_DATES = [
    "5/7/2024",
    "05/07/2024",
    "12/31/2023",
    "1/1/2024",
    "2/29/2024",
    "10/10/1582",
    "1/1/0001",
]
_BAD_DATES = [
    "2/30/2024",
    "2024-05-07",
    "5/7/24",
    "5/7/2024\n",
    " 5/7/2024",
    "1/1/0000",
    "",
    None,
]
_IDS = [-3, 0, 1, 2, 3, 4, 5, 6, 7, 8, 9, 10, 2**40, 2**62]
_AMOUNTS = [None, 0.0, -0.0, 0.125, -0.125, 2.5, 2.5, 5.0, -5.0, 4.300000190734863, 1e6]
_QUANTITIES = [None, 0, -1, 1, 2, 2**31 - 1]
_UNKNOWN_ID = 999


def tables(seed):
    rng = random.Random(seed)
    raw_sales = [_draw_raw_sale(rng) for _ in range(400)]
    raw_sales += rng.sample(raw_sales, 40)
    return {
        "raw_sales": raw_sales,
        "csv_files": _build_csv_file_rows(raw_sales),
        **_draw_stored_warehouse(rng),
    }


def write(directory, rows_by_table):
    for name, schema in _SCHEMAS.items():
        table = make_arrow_table(rows_by_table.get(name, []), schema)
        pq.write_table(table, directory / f"{name}.parquet")
    return str(directory)


def _draw_raw_sale(rng):
    def draw_value(column):
        if column.name.endswith("_date"):
            return rng.choice(_DATES if rng.random() < 0.85 else _BAD_DATES)
        if rng.random() < 0.08:
            return rng.choice([None, ""]) if column.dataType == schemas.TEXT else None
        if column.name.endswith("_id"):
            return rng.choice(_IDS)
        if column.name.endswith(("_country", "_city", "_category")):
            return rng.choice(_NAMES)
        if column.dataType == schemas.TEXT:
            return rng.choice(["x", "x", "x", 'X, "y"\r\n\\'])
        return rng.choice(_AMOUNTS if column.dataType == schemas.FLOAT else [1, 1, 2])

    return {column.name: draw_value(column) for column in schemas.RAW_SALES_SCHEMA}


def _build_csv_file_rows(raw_sales):
    contents = [
        make_csv_text(*raw_sales[:200]),
        make_csv_text(*raw_sales[200:300], line_end="\r\n"),
        make_csv_text(*raw_sales[200:300])[:-1],
        make_csv_text(*raw_sales[300:320]) + "\n",
        make_csv_text(*raw_sales[320:340]) + '1,"cut\noff',
        make_csv_text(raw_sales[340], {**raw_sales[341], "customer_age": "forty"}),
        make_csv_text(),
        "",
    ]
    return [
        {"file_name": f"f {i}.csv", "content": text} for i, text in enumerate(contents)
    ]


def _draw_stored_warehouse(rng):
    def draw_foreign_key(key_count):
        return rng.randrange(key_count) if rng.random() < 0.9 else _UNKNOWN_ID

    def draw_name():
        return rng.choice([None, "", *_NAMES[:5]])

    def to_dicts(table, values):
        return [dict(zip(_SCHEMAS[table].names, row)) for row in values]

    dates = [
        date(*parts) for parts in product((2021, 2022, 2023), (1, 2, 4, 12), (3, 28))
    ]
    companies = list(product([None, "", "Food", "a:b%/"], [None, "x", 'X, "y"\r\n\\']))
    companies += [("x", "x")]
    ratings = [None, 1.0, 4.300000190734863, 4.300000190734863, 5.0]
    products = [
        (
            i,
            draw_name(),
            draw_foreign_key(3),
            1,
            1,
            rng.choice(_AMOUNTS),
            1,
            1.0,
            *[None] * 4,
        )
        + (
            rng.choice(ratings),
            rng.choice([None, 0, 7, 7, 90]),
            draw_foreign_key(24),
            draw_foreign_key(24),
        )
        for i in [*_IDS, *range(20, 50)]
    ]
    sales = [
        (
            i,
            draw_foreign_key(len(dates)),
            rng.choice([*_IDS, 1, 1, 1, 1, *range(20, 60)]),
            1,
        )
        + (
            rng.choice([*products, (_UNKNOWN_ID,)])[0],
            draw_foreign_key(len(companies)),
            draw_foreign_key(len(companies)),
        )
        + (rng.choice(_QUANTITIES), rng.choice(_AMOUNTS))
        for i in range(2**33, 2**33 + 150)
    ]
    values_by_table = {
        "wh_country": enumerate(["", *_NAMES]),
        "wh_category": enumerate(["Food", "", "a:b%/", "unsold"]),
        "wh_city": [(0, "Unknown", None), (1, "x", None), (2, "x", "N"), (3, "", "")],
        "wh_date": [
            (i, d, d.year, d.month, d.isoweekday() % 7 + 1) for i, d in enumerate(dates)
        ],
        "wh_location": [
            (i, draw_foreign_key(11), rng.choice([None, draw_foreign_key(4)]), str(i))
            for i in range(12)
        ],
        "wh_customer": [
            (i, draw_name(), draw_name(), 1, draw_name(), draw_foreign_key(12), 1)
            for i in [None, *_IDS, *range(20, 55)]
        ],
        "wh_product": [*products, (None, *products[0][1:])],
        "wh_store": [
            (i, name, draw_foreign_key(12), None, email)
            for i, (name, email) in enumerate(companies)
        ],
        "wh_supplier": [
            (i, name, None, email, None, draw_foreign_key(12))
            for i, (name, email) in enumerate(companies)
        ],
        "wh_sales": sales,
    }
    return {table: to_dicts(table, values) for table, values in values_by_table.items()}
