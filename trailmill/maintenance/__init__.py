"""Integrity audits and maintenance operations for a store, since Parquet enforces no constraints."""
