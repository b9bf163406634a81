"""Readers: delimited text, JSON lines, JDBC tables and catalog tables."""
from relayline.sources.catalog import read_table

__all__ = [
    "read_table",
]
