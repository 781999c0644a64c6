"""Split input CSV text into records, validate them and parse their values.

Spark's CSV parser silently repairs malformed input: it skips blank lines, closes open quotes and
pads short records. A load must detect these cases, so every record is validated first. Most match
a fast-path regex that proves them valid, and go to Spark's parser. The rest are tokenized field by
field, which yields either a validation error or their values.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    concat,
    expr,
    format_string,
    from_csv,
    get,
    length,
    lit,
    octet_length,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    split,
    transform,
    when,
    zip_with,
)
from pyspark.sql.types import StructField

from martmill.operators.sizing import saturates_cluster, fits_one_task
from martmill.schemas import FLOAT, INT, LONG, RAW_SALES_SCHEMA, TEXT

# Maximum length of a text field, in characters.
_DEFAULT_MAX_TEXT_LENGTH = 50
_MAX_TEXT_LENGTH_OVERRIDES = {"product_description": 1024}

# Upper bound for a valid record, reached when every character of every text field is a newline.
MAX_LINES_PER_RECORD = 1 + sum(
    _MAX_TEXT_LENGTH_OVERRIDES.get(f.name, _DEFAULT_MAX_TEXT_LENGTH)
    for f in RAW_SALES_SCHEMA
    if f.dataType == TEXT
)

# After a quote, commas and line endings are literal until the next quote or the end of the input.
# All quantifiers that repeat are possessive, so matching takes linear time and constant stack.
_QUOTED_PATTERN = r'"[^"]*+"?'
_HEADER_PATTERN = r"\A[^\n]*+\n?"
_RECORD_PATTERN = rf'\G(?!\z)((?:[^"\r\n]++|{_QUOTED_PATTERN}|\r(?!\n))*+)(?:\r?\n|\z)'
_FIELD_PATTERN = rf',((?:[^",]++|{_QUOTED_PATTERN})*+)'
_QUOTED_CONTENT_PATTERN = r'"((?:[^"]++|"")*+)"'

_INTEGER_PATTERN = r"\A *+[+-]?\d++ *+\z"
_DECIMAL_PATTERN = r"\A *+[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)? *+\z"
# Numbers with too few digits to overflow their type.
_SHORT_NUMBER_PATTERNS = {
    INT: r"-?\d{1,9}",
    LONG: r"-?\d{1,18}",
    FLOAT: r"-?\d{1,30}(?:\.\d++)?",
}

# This `nullValue` is longer than any valid field, so only an empty, unquoted field parses as null.
_PARSER_OPTIONS = {"escape": '"', "nullValue": "-" * 2000}
# Characters that the CSV parser reserves for internal use.
_RESERVED_CHARS = ("\x00", "\uffff")

_RECORDS_PER_BLOCK = 1000
_UNCLOSED_QUOTE_ERROR = "unclosed quote"


def split_records(files_df: DataFrame, spread: bool = True) -> DataFrame:
    """Split `file_name, content` rows into `file_name, record_number, part, record, fault` rows.

    Record 0 is a header placeholder with no text, emitted for every file, even an empty one. A
    record is normally one row with part 0 and a null `fault`. A record over `MAX_LINES_PER_RECORD`
    (a stray quote can make it span the whole file) has one row per line and the error from
    `too_many_lines_error`.

    Input that saturates the cluster is never shuffled. Smaller input is repartitioned by file and
    then by blocks of records, so that even a single file uses all cores. With `spread=False`,
    records stay in the task that read their file, which suits callers that only need counts.
    """
    if not spread or saturates_cluster(files_df):
        return _extract_records(files_df)
    records_df = _extract_records(
        files_df if fits_one_task(files_df) else files_df.repartition("file_name")
    )
    return records_df.repartition(
        "file_name", expr(f"record_number div {_RECORDS_PER_BLOCK}")
    )


def validate_records(records_df: DataFrame) -> DataFrame:
    """Set `fault` to each record's first error (null if valid) and add `fields` if tokenized."""
    record, fields = col("record"), col("fields")
    is_simple = record.rlike(
        rf"\A{','.join(map(_simple_field_pattern, RAW_SALES_SCHEMA))}\z"
    )
    for character in _RESERVED_CHARS:
        is_simple &= ~record.contains(character)
    raw_fields = regexp_extract_all(concat(lit(","), record), lit(_FIELD_PATTERN), 1)
    needs_tokenizing = expr("record_number > 0 AND fault IS NULL") & ~is_simple
    unquoted_fields = when(needs_tokenizing, transform(raw_fields, _unquote_field))

    field_count = size(fields)
    expected_count = len(RAW_SALES_SCHEMA)
    error = (
        when(fields.isNull(), col("fault"))
        .when(has_unclosed_quote(record), _UNCLOSED_QUOTE_ERROR)
        .when(
            field_count != expected_count,
            format_string(f"%d fields instead of {expected_count}", field_count),
        )
        .otherwise(
            get(array_compact(zip_with(fields, _build_field_rules(), _field_error)), 0)
        )
    )
    return records_df.withColumn("fields", unquoted_fields).withColumn("fault", error)


def parse_records(validated_df: DataFrame) -> DataFrame:
    """Parse each valid record into `file_name` and the 50 typed columns."""
    string_schema = ", ".join(f"{name} string" for name in RAW_SALES_SCHEMA.names)
    parsed = from_csv(
        when(col("fields").isNull(), col("record")), string_schema, _PARSER_OPTIONS
    )
    cast_exprs = [
        f"CAST(coalesce(parsed.{column.name}, get(fields, {position})) "
        f"AS {column.dataType.simpleString()}) AS {column.name}"
        for position, column in enumerate(RAW_SALES_SCHEMA)
    ]
    valid_df = validated_df.filter("record_number > 0 AND fault IS NULL")
    return valid_df.withColumn("parsed", parsed).selectExpr("file_name", *cast_exprs)


def has_unclosed_quote(text: Column) -> Column:
    """Return whether the text contains an odd number of double quotes."""
    return (octet_length(text) - octet_length(replace(text, lit('"')))) % 2 == 1


def too_many_lines_error(is_unclosed: Column) -> Column:
    """Return the error message for a record that exceeds the line limit."""
    return when(is_unclosed, _UNCLOSED_QUOTE_ERROR).otherwise(
        f"over {MAX_LINES_PER_RECORD} lines"
    )


def get_max_text_length(column: StructField) -> int:
    """Return the maximum length, in characters, of a text column in the raw table."""
    return _MAX_TEXT_LENGTH_OVERRIDES.get(column.name, _DEFAULT_MAX_TEXT_LENGTH)


def _extract_records(files_df: DataFrame) -> DataFrame:
    record_texts = regexp_extract_all(
        "content", lit(f"{_HEADER_PATTERN}|{_RECORD_PATTERN}"), 1
    )
    text = col("text")
    lines = split(regexp_replace(text, r"\n\z", ""), "\n")
    is_oversized = (octet_length(text) >= MAX_LINES_PER_RECORD) & (
        size(lines) > MAX_LINES_PER_RECORD
    )
    records_df = files_df.select(
        "file_name", posexplode(record_texts).alias("number", "text")
    ).select(
        "file_name",
        col("number").cast("long").alias("record_number"),
        when(is_oversized, lines).otherwise(array(text)).alias("parts"),
        when(is_oversized, too_many_lines_error(has_unclosed_quote(text))).alias(
            "fault"
        ),
    )
    return records_df.select("*", posexplode("parts")).selectExpr(
        "file_name", "record_number", "bigint(pos) AS part", "col AS record", "fault"
    )


def _simple_field_pattern(column: StructField) -> str:
    """Return the fast-path regex matching the common formats of a valid value."""
    if column.dataType != TEXT:
        return f"(?>{_SHORT_NUMBER_PATTERNS[column.dataType]}|)"
    length_quantifier = f"{{0,{get_max_text_length(column)}}}+"
    return f'(?>"(?:[^"]|""){length_quantifier}"|[^",\r]{length_quantifier})'


def _unquote_field(field: Column) -> Column:
    """Unquote and unescape a field. An empty field becomes null; `""` becomes an empty string."""
    content = replace(
        regexp_replace(field, _QUOTED_CONTENT_PATTERN, "$1"), lit('""'), lit('"')
    )
    return when(field.contains('"'), content).when(field != "", field)


def _build_field_rules() -> Column:
    rules = [
        f"struct('{column.name}' AS column_name, '{column.dataType.simpleString()}' AS kind, "
        f"{get_max_text_length(column)} AS characters)"
        for column in RAW_SALES_SCHEMA
    ]
    return expr(f"array({', '.join(rules)})")


def _field_error(value: Column, rule: Column) -> Column:
    """Return the field's validation error, or null. A cast alone accepts '1f', 'NaN' and 1e99."""
    is_integer = value.rlike(_INTEGER_PATTERN)
    is_valid_number = (
        when(rule.kind == "int", is_integer & value.try_cast("int").isNotNull())
        .when(rule.kind == "bigint", is_integer & value.try_cast("bigint").isNotNull())
        .otherwise(
            value.rlike(_DECIMAL_PATTERN)
            & (F.abs(value.try_cast("float")) < float("inf"))
        )
    )
    too_long_message = format_string(
        "%s: over %d characters", rule.column_name, rule.characters
    )
    invalid_number_message = format_string(
        "%s: not a valid %s", rule.column_name, rule.kind
    )
    text_error = when(length(value) > rule.characters, too_long_message)
    number_error = when(value.isNotNull() & ~is_valid_number, invalid_number_message)
    return when(rule.kind == "string", text_error).otherwise(number_error)
