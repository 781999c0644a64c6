"""Date parsing and calendar month arithmetic."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    concat_ws,
    day,
    floor,
    format_string,
    lit,
    month,
    pmod,
    replace,
    substring_index,
    when,
)

# Matches M/d/yyyy with no surrounding characters. Year 0000 is not a valid calendar year.
_RAW_DATE_PATTERN = r"\A\d{1,2}/\d{1,2}/(?!0000)\d{4}\z"


def parse_date(column: str) -> Column:
    """Parse an M/d/yyyy string, returning null for other formats and invalid dates.

    Casting from an ISO string keeps the result independent of the session's time zone, parser
    policy and ANSI mode.
    """
    year = substring_index(column, "/", -1)
    month_and_day = substring_index(column, "/", 2)
    iso_string = concat_ws("-", year, replace(month_and_day, lit("/"), lit("-")))
    return when(col(column).rlike(_RAW_DATE_PATTERN), iso_string.try_cast("date"))


def date_string_variants(column: str) -> Column:
    """Return an array of the one to four strings that `parse_date` parses to this date."""
    date_parts = month(column), day(column), F.year(column)
    formats = ("%d/%d/%04d", "%02d/%d/%04d", "%d/%02d/%04d", "%02d/%02d/%04d")
    return array_distinct(array(*[format_string(fmt, *date_parts) for fmt in formats]))


def month_index(year_column: str = "year", month_column: str = "month") -> Column:
    """Return the number of months since January of year 0, so consecutive months differ by one."""
    return col(year_column) * 12 + col(month_column) - 1


def year_from_month_index(index: Column) -> Column:
    """Extract the year from a `month_index`."""
    return floor(index / 12).cast("int")


def month_from_month_index(index: Column) -> Column:
    """Extract the month (1 to 12) from a `month_index`."""
    return (pmod(index, lit(12)) + 1).cast("int")
