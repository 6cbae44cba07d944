"""Readers, writers and generators."""
from martkit.sources.tables import (
    append_rows,
    materialize_mart,
    overwrite_table,
    scan_table,
    write_key_value_text,
    write_single_value_text,
)
from martkit.sources.text import scan_text_lines

__all__ = [
    "append_rows",
    "overwrite_table",
    "scan_table",
    "write_key_value_text",
    "write_single_value_text",
    "scan_text_lines",
]
