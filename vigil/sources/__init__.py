"""Readers and writers at the edges of the warehouse."""

from vigil.sources.tables import RawTables, read_raw_tables, read_table

__all__ = ["RawTables", "read_raw_tables", "read_table"]
