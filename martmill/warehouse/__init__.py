"""Build, open and extend the snowflake schema of fifteen dimensions and one fact table."""
