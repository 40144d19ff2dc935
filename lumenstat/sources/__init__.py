"""Reading source tables and writing result tables."""

from lumenstat.sources.tables import load_table, read_table, SCHEMAS

__all__ = ["load_table", "read_table", "SCHEMAS"]
