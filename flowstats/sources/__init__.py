"""Readers for the raw inputs: archived topics, exported files and landed folders."""

from flowstats.sources.tables import read_table, stream_folder, stream_table, table_schema

__all__ = ["read_table", "stream_folder", "stream_table", "table_schema"]
