"""Readers and writers: Parquet tables and header-bearing CSV files."""
from tabforge.sources.tables import read_table

__all__ = [
    "read_table",
]
