"""Readers and writers for snapshots, CSV feeds, databases and curated tables."""

from shoplake.sources.snapshots import read_raw, raw_path
from shoplake.sources.tables import register_table, write_table

__all__ = ["read_raw", "raw_path",
           "register_table", "write_table"]
