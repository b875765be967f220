"""Readers for line tables, raw text files and keyed tables."""

from weft.sources.lines import LINE_SCHEMA, read_key_value_lines, read_line_table, read_text_files
from weft.sources.tables import filter_by_column, read_table, scan_table

__all__ = [
    "LINE_SCHEMA",
    "filter_by_column",
    "read_key_value_lines",
    "read_line_table",
    "read_table",
    "read_text_files",
    "scan_table",
]
