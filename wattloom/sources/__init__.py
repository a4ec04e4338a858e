"""Readers and writers for meter directory trees, Parquet tables and CSV files."""
