"""Helpers for building test data and asserting on results."""

import math
from collections import Counter
from contextlib import contextmanager
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.pandas.types import to_arrow_schema

from martmill import schemas

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
# Disable AQE partition coalescing so that even small inputs are spread across multiple tasks.
NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}

# A raw sale that joins to every dimension. All names and addresses are synthetic.
_VALID_SALE = {
    "id": 1,
    "customer_first_name": "Ann",
    "customer_email": "ann@mail.example",
    "customer_country": "Arland",
    "customer_postal_code": "100",
    "customer_pet_type": "dog",
    "customer_pet_breed": "Mixed",
    "seller_first_name": "Sam",
    "seller_country": "Arland",
    "product_name": "Ball",
    "product_category": "Toys",
    "product_price": 4.5,
    "sale_date": "5/7/2024",
    "sale_customer_id": 1,
    "sale_seller_id": 1,
    "sale_product_id": 1,
    "sale_quantity": 2,
    "sale_total_price": 9.0,
    "store_name": "Corner",
    "store_location": "1 High St",
    "store_city": "Ashby",
    "store_state": "N",
    "store_country": "Arland",
    "store_email": "corner@shop.example",
    "pet_category": "Canine",
    "product_brand": "Bounce",
    "product_rating": 4.3,
    "product_release_date": "1/1/2020",
    "product_expiry_date": "1/1/2030",
    "supplier_name": "Depot",
    "supplier_email": "depot@trade.example",
    "supplier_address": "9 Dock Rd",
    "supplier_city": "Brill",
    "supplier_country": "Borland",
}


def make_sale(**overrides):
    """Return a valid raw sale record with the given fields overridden."""
    assert overrides.keys() <= set(schemas.RAW_SALES_SCHEMA.names)
    return {**_VALID_SALE, **overrides}


def make_arrow_table(rows, schema):
    """Build an Arrow table from dicts, filling missing columns with null."""
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def make_df(spark, rows, schema):
    """Build a DataFrame with known size statistics from dicts or tuples."""
    if isinstance(schema, str):
        schema = schemas.StructType.fromDDL(schema)
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return spark.createDataFrame(make_arrow_table(records, schema), schema)


def make_raw_df(spark, *sales):
    return make_df(spark, sales, schemas.RAW_SALES_SCHEMA)


def make_warehouse(spark, **tables):
    return {
        name: make_df(spark, rows, schemas.WAREHOUSE_SCHEMAS[name])
        for name, rows in tables.items()
    }


def make_csv_text(*sales, line_end="\n"):
    """Serialize sales as CSV. Strings are always quoted to distinguish empty strings from null."""

    def format_field(value):
        if isinstance(value, str):
            return '"' + value.replace('"', '""') + '"'
        return "" if value is None else repr(value)

    columns = schemas.RAW_SALES_SCHEMA.names
    records = [
        ",".join(format_field(row.get(name)) for name in columns) for row in sales
    ]
    return "".join(line + line_end for line in [",".join(columns), *records])


def run_sql(data_dir, statement):
    """Run a DuckDB statement on the dataset's tables and return its column names and rows."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
        result = connection.execute(statement)
        return [column[0] for column in result.description], result.fetchall()


def assert_matches_sql(result_df, data_dir, statement):
    columns, rows = run_sql(data_dir, statement)
    assert result_df.columns == columns
    assert_same_rows(result_df, rows)


def assert_same_rows(actual, expected):
    """Assert equal rows, including duplicates, in any order. Floats tolerate summation error."""
    actual = _collect_sorted_rows(actual)
    expected = _collect_sorted_rows(expected)
    assert len(actual) == len(expected), f"{actual[:5]} against {expected[:5]}"
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row)
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"


def collect_column(df, name):
    """Collect one column as a list, preserving row order."""
    return [row[name] for row in df.collect()]


def largest_task_share(df):
    """Measure skew as the fraction of rows in the largest output partition."""
    partition_sizes = Counter(
        collect_column(df.select("*", spark_partition_id().alias("task")), "task")
    )
    return max(partition_sizes.values()) / partition_sizes.total()


def list_data_files(path):
    """Return the Parquet files under `path`, skipping underscore-prefixed paths as Spark does."""
    files = Path(path).rglob("*.parquet")
    return {file for file in files if "/_" not in f"/{file.relative_to(path)}"}


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def computed_frames(spark):
    """Yield a list, filled on exit with each DataFrame the block wrote, counted or collected."""

    def spy_on(cls, method_name):
        return patch.object(
            cls, method_name, autospec=True, side_effect=getattr(cls, method_name)
        )

    dfs, df_class = [], type(spark.range(0))
    with (
        spy_on(DataFrameWriter, "__init__") as write_spy,
        spy_on(df_class, "count") as count_spy,
        spy_on(df_class, "collect") as collect_spy,
    ):
        yield dfs
    dfs += [
        call.args[-1]
        for spy in (write_spy, count_spy, collect_spy)
        for call in spy.mock_calls
    ]


def count_table_scans(dfs, table):
    """Count the DataFrames that read files from `table`."""
    return sum(any(table in Path(file).parts for file in df.inputFiles()) for df in dfs)


@contextmanager
def session_settings(spark, settings):
    original_settings = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)


def _collect_sorted_rows(rows):
    def sort_key(row):
        non_float_key = [
            "" if isinstance(value, float) else repr(value) for value in row
        ]
        return non_float_key, [value for value in row if isinstance(value, float)]

    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
        key=sort_key,
    )


def _values_match(ours, theirs):
    if isinstance(ours, float) and isinstance(theirs, float):
        return math.isclose(ours, theirs, rel_tol=1e-9, abs_tol=1e-6)
    return type(ours) is type(theirs) and ours == theirs
