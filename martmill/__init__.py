"""Retail sales ETL: load source files into a snowflake-schema warehouse and publish report marts."""

__version__ = "0.1.0"
