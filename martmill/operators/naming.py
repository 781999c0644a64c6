"""Helpers for naming temporary columns and referencing arbitrary column names safely."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a column name that does not collide with any in `df`, ignoring their case."""
    existing_names = {name.lower() for name in df.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name = f"_{name}"
    return name


def named(name: str) -> Column:
    """Reference a column by its literal name, quoted so that dots and backticks are safe."""
    return col("`" + name.replace("`", "``") + "`")
