"""Test CSV ingestion of delivered files. All files here, valid or corrupt, are synthetic."""

import gzip
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from martmill.schemas import (
    DELIVERED_FILES_SCHEMA,
    FLOAT,
    INT,
    LONG,
    RAW_SALES_SCHEMA,
    TEXT,
)
from martmill.sources import csv
from martmill.sources.files import read_records
from martmill.sources.queries import csv_load_report
from martmill.sources.records import validate_records, parse_records, split_records
from tests.helpers import (
    NO_COALESCE_CONF,
    assert_same_rows,
    make_csv_text,
    make_df,
    largest_task_share,
    get_physical_plan,
    make_raw_df,
    make_sale,
    session_settings,
)

HEADER = make_csv_text()
CRLF = "\r\n"


def record(**raw_fields):
    """Build a CSV record from the given field values verbatim, leaving all other fields empty."""
    return ",".join(raw_fields.get(name, "") for name in RAW_SALES_SCHEMA.names)


def files(spark, contents):
    return make_df(spark, contents.items(), DELIVERED_FILES_SCHEMA)


def parse_and_validate(spark, contents):
    return validate_records(split_records(files(spark, contents)))


def test_parses_valid_field_formats(spark):
    cases = [
        ("store_name", "", None),
        ("store_name", '""', ""),
        ("store_name", '""""', '"'),
        ("store_name", "NULL", "NULL"),
        ("store_name", "  padded ", "  padded "),
        ("store_name", '"a,b\r\nc ""d"""', 'a,b\r\nc "d"'),
        ("store_name", '"ends in \\"', "ends in \\"),
        ("store_name", "\0", "\0"),
        ("store_name", "\N{PAW PRINTS}" * 50, "\N{PAW PRINTS}" * 50),
        ("product_description", "d" * 1024, "d" * 1024),
        ("supplier_country", '""', ""),
        ("id", " +12 ", 12),
        ("id", '"9223372036854775807"', 2**63 - 1),
        ("customer_age", "-2147483648", -(2**31)),
        ("product_price", "2.5e1", 25.0),
        ("product_price", " .5", 0.5),
    ]
    contents = {
        str(i): HEADER + record(**{name: text})
        for i, (name, text, _) in enumerate(cases)
    }
    rows = {
        row.file_name: row
        for row in parse_records(parse_and_validate(spark, contents)).collect()
    }
    assert [
        (name, text, rows[str(i)][name]) for i, (name, text, _) in enumerate(cases)
    ] == cases


def test_reports_error_message_for_each_invalid_record(spark):
    expected_errors = {
        record() + ",": "51 fields instead of 50",
        record()[1:]: "49 fields instead of 50",
        "\n": "1 fields instead of 50",
        record(supplier_country='"open'): "unclosed quote",
        record(store_name="n" * 51): "store_name: over 50 characters",
        record(
            product_description="d" * 1025
        ): "product_description: over 1024 characters",
        record(customer_age="2147483648"): "customer_age: not a valid int",
        record(customer_age="4.0"): "customer_age: not a valid int",
        record(customer_age='""'): "customer_age: not a valid int",
        record(id="9223372036854775808"): "id: not a valid bigint",
        record(id=" "): "id: not a valid bigint",
        record(product_price="1f"): "product_price: not a valid float",
        record(product_price="1e99"): "product_price: not a valid float",
    }
    bad_records_df = csv.bad_records(
        parse_and_validate(spark, {text: HEADER + text for text in expected_errors})
    )
    assert_same_rows(
        bad_records_df.select("file_name", "fault"), expected_errors.items()
    )


def test_each_file_loads_atomically(spark, folder):
    sales = [
        make_sale(),
        make_sale(),
        make_sale(id=2, product_description="two\nlines"),
    ]
    contents = {
        "sound": make_csv_text(*sales),
        "again": make_csv_text(*sales, line_end="\r\n").removesuffix("\r\n"),
        "one bad": make_csv_text(*sales, make_sale(customer_age="old")),
        "cut off": make_csv_text(make_sale()) + '1,"open\n' + record() + "\n",
        "header only": HEADER,
        "empty": "",
    }
    for _ in range(2):
        result = csv.load_files(files(spark, contents), folder)
    assert_same_rows(result.sales.drop("file_name"), make_raw_df(spark, *sales, *sales))
    assert_same_rows(
        result.report,
        [
            ("sound", 3, 0, True, 3),
            ("again", 3, 0, True, 3),
            ("one bad", 4, 1, False, 0),
            ("cut off", 2, 1, False, 0),
            ("header only", 0, 0, True, 0),
            ("empty", 0, 0, True, 0),
        ],
    )
    error_locations_df = result.bad_records.select("file_name", "record_number")
    assert_same_rows(error_locations_df, [("one bad", 4), ("cut off", 2)])


_VALUE_STRATEGIES = {
    TEXT: st.text('",\r\n\\ #-a', max_size=6) | st.text(max_size=50),
    INT: st.integers(-(2**31), 2**31 - 1),
    LONG: st.integers(-(2**63), 2**63 - 1),
    FLOAT: st.floats(width=32, allow_nan=False, allow_infinity=False),
}
_GENERATED_COLUMNS = (
    "id",
    "customer_first_name",
    "customer_age",
    "product_price",
    "supplier_country",
)
_SALE_STRATEGY = st.fixed_dictionaries(
    {
        n: st.none() | _VALUE_STRATEGIES[RAW_SALES_SCHEMA[n].dataType]
        for n in _GENERATED_COLUMNS
    }
)


@settings(max_examples=6, deadline=None, database=None, derandomize=True)
@given(
    sales=st.lists(_SALE_STRATEGY, min_size=25, max_size=25),
    line_end=st.sampled_from(["\n", "\r\n"]),
)
def test_arbitrary_values_round_trip(spark, sales, line_end):
    parsed_df = parse_records(
        parse_and_validate(spark, {"file": make_csv_text(*sales, line_end=line_end)})
    )
    assert_same_rows(parsed_df.drop("file_name"), make_raw_df(spark, *sales))


def test_large_file_validation_is_distributed_across_tasks(spark):
    with session_settings(spark, NO_COALESCE_CONF):
        assert (
            largest_task_share(
                parse_and_validate(spark, {"long": f"{record()}\n" * 40_000})
            )
            < 0.3
        )


def test_input_with_enough_partitions_is_not_shuffled(spark):
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "1"}):
        parsed_df = parse_records(
            parse_and_validate(
                spark, {str(i): make_csv_text(make_sale()) for i in range(50)}
            )
        )
    assert "Exchange" not in get_physical_plan(parsed_df)
    assert parsed_df.count() == 50


def test_load_report_shuffles_only_partial_counts(spark, folder, either_size):
    contents = [
        (
            "sound",
            make_csv_text(
                make_sale(),
                make_sale(),
                make_sale(id=None, product_description="two\nlines"),
            ),
        ),
        ("one bad", make_csv_text(make_sale(), make_sale(customer_age="old"))),
        ("endless", make_csv_text(make_sale()) + '1,"open' + "\n" * 3000),
        ("header only", HEADER),
        ("empty", ""),
        ("no content", None),
        (None, make_csv_text(make_sale())),
        *[("twice", make_csv_text(make_sale()) + "\n")] * 2,
    ]
    folder.save("csv_files.parquet", make_df(spark, contents, DELIVERED_FILES_SCHEMA))
    report_df = csv_load_report(spark, folder.root)
    _, *exchange_subplans = get_physical_plan(report_df).split("Exchange")
    assert len(exchange_subplans) == 1 and "partial_count" in exchange_subplans[0]
    assert_same_rows(
        report_df,
        [
            ("sound", 3, 0, True, 3),
            ("one bad", 2, 1, False, 0),
            ("endless", 2, 1, False, 0),
            ("header only", 0, 0, True, 0),
            ("empty", 0, 0, True, 0),
            (None, 1, 0, True, 1),
            ("twice", 2, 2, False, 0),
        ],
    )


def test_block_reads_match_whole_file_reads(spark, tmp_path):
    rng = random.Random(11)
    texts = ["".join(rng.choices('ab",\n\r', k=rng.randrange(900))) for _ in range(60)]
    sales = [make_sale(id=i, product_description=text) for i, text in enumerate(texts)]
    (tmp_path / "lf.csv").write_bytes(make_csv_text(*sales).encode())
    (tmp_path / "crlf.csv").write_bytes(
        f'"{make_csv_text(*sales, line_end=CRLF)}{CRLF}1,2'.encode()
    )
    (tmp_path / "short.csv").write_bytes(make_csv_text(make_sale()).encode())

    whole_file_records = read_records(spark, str(tmp_path)).collect()
    assert len(whole_file_records) == 61 + 63 + 2
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "1500"}):
        assert_same_rows(
            read_records(spark, str(tmp_path), whole_file_bytes=5000),
            whole_file_records,
        )


@pytest.mark.parametrize("whole_file_bytes", [0, 10**6], ids=["in blocks", "whole"])
def test_oversized_records_are_preserved_line_by_line(
    spark, tmp_path, whole_file_bytes
):
    oversized_record = record(product_description='"' + 'a ""b""\r\n' * 3000 + '"')
    unclosed_record = '1,"open' + f"\n{record()}" * 5000
    (tmp_path / "long.csv").write_bytes(
        f"{HEADER}{oversized_record}\r\n{record()}\n{unclosed_record}\n".encode()
    )
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "20000"}):
        validated_df = validate_records(
            read_records(spark, str(tmp_path), whole_file_bytes)
        )
        bad_records_df = csv.bad_records(validated_df).drop("file_name")
        report_df = csv.build_file_report(validated_df)

    expected = [
        (1, "over 2875 lines", *part)
        for part in enumerate(oversized_record.split("\n"))
    ]
    expected += [
        (3, "unclosed quote", *part) for part in enumerate(unclosed_record.split("\n"))
    ]
    assert_same_rows(bad_records_df, expected)
    assert_same_rows(report_df.drop("file_name"), [(3, 2, False, 0)])


def test_report_includes_empty_and_compressed_files(spark, tmp_path):
    (tmp_path / "0 bytes.csv").touch()
    (tmp_path / "1 header %é.csv").write_text(HEADER)
    (tmp_path / "2 packed.csv.gz").write_bytes(
        gzip.compress(make_csv_text(make_sale(), make_sale()).encode())
    )
    (tmp_path / "3 plain %é.csv").write_text(make_csv_text(make_sale()))
    report_df = csv.build_file_report(
        validate_records(read_records(spark, str(tmp_path)))
    )
    rows = report_df.orderBy("file_name").select("accepted", "loaded_rows").collect()
    assert rows == [(True, 0), (True, 0), (True, 2), (True, 1)]
