"""Data sources and table storage: CSV input files, Parquet folders and databases."""
