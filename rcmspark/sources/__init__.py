"""Declared schemas, table readers and writers."""

from rcmspark.sources.readers import read_table
from rcmspark.sources.sinks import publish_view, table_root, write_table

__all__ = ["publish_view", "read_table", "table_root", "write_table"]
