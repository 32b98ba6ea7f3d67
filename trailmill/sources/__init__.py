"""Readers and writers for Parquet, raw directory trees, catalog tables and SQL databases."""
