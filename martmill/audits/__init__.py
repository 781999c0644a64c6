"""Data quality checks for the raw table, warehouse and published marts. Each returns its findings."""
