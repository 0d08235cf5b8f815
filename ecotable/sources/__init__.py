"""Readers for the project tables and writers for job outputs."""

from ecotable.sources.tables import TABLE_SCHEMAS, read_table, write_table

__all__ = ["TABLE_SCHEMAS", "read_table", "write_table"]
