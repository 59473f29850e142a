"""Readers and writers for Parquet and CSV tables, reports and tables that support upserts."""
