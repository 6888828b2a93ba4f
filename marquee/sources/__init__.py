"""Readers and writers: delimited text, Parquet tables, catalog tables, literals."""

from marquee.sources.catalog import overwrite_table, save_table, scan_table
from marquee.sources.literals import literal_table, month_spine
from marquee.sources.tables import read_table, stream_table

__all__ = [
     "literal_table", "month_spine",
    "overwrite_table", "read_table", "save_table",
    "scan_table", "stream_table",
]
