"""Readers for the raw export tables and writers for published tables."""

from daybook.sources.tables import SCHEMAS, read_table, table_path
from daybook.sources.sinks import publish

__all__ = ["SCHEMAS", "publish", "read_table", "table_path"]
