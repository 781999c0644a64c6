"""Incremental loads that apply new sales to existing tables without a full rebuild."""
