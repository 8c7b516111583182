"""Readers for the raw exports: Parquet tables and delimited text files."""

from tallybook.sources.delimited import read_delimited_exports, read_delimited_report, write_delimited_export
from tallybook.sources.raw import read_raw_exports, read_raw_table

__all__ = ["read_delimited_exports", "read_delimited_report", "read_raw_exports", "read_raw_table", "write_delimited_export"]
