"""Readers and writers for CSV, tab-separated, JSON, PDF and Parquet data."""
