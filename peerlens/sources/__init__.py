"""Reading and writing the domain tables."""

from peerlens.sources.tables import read_table, read_tables, table_path

__all__ = ["read_table", "read_tables", "table_path"]
