"""Ingest raw GPS logs and transport mode labels into users, activities and track points."""
