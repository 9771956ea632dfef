"""Typed sources and sinks."""

from dialbook.sources.tables import (
    SchemaMismatch, csv_load, header_normalize, load_raw, load_tables,
    rename_lookup_headers,
)
from dialbook.sources.sinks import table_materialize, view_define, write_table

__all__ = [
    "SchemaMismatch", "csv_load", "header_normalize", "load_raw", "load_tables",
    "rename_lookup_headers", "table_materialize", "view_define", "write_table",
]
