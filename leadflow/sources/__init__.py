"""Typed reads, loaders, CSV export and catalog publishing."""

from leadflow.sources.tables import distinct_rows, read_table, read_tables

__all__ = ["read_table", "read_tables", "distinct_rows"]
