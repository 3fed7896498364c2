"""Readers for the work-tracking source tables and raw CSV exports."""

from starloom.sources.tables import (
    ALLOCATIONS_SCHEMA,
    ENTRY_UPDATES_SCHEMA,
    EXPORT_FILES_SCHEMA,
    TIME_ENTRIES_SCHEMA,
    read_table,
    table_path,
)

__all__ = [
    "ALLOCATIONS_SCHEMA",
    "TIME_ENTRIES_SCHEMA",
    "ENTRY_UPDATES_SCHEMA",
    "EXPORT_FILES_SCHEMA",
    "read_table",
    "table_path",
]
