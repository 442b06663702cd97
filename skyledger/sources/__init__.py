"""Source tables: declared schemas and readers."""

from skyledger.sources.schemas import (
    AIRPORT_SCHEMA,
    LEG_CABIN_SCHEMA,
    LEG_SCHEMA,
    ORDER_SCHEMA,
    REPORT_KV_SCHEMA,
    SEARCH_SCHEMA,
    TABLE_SCHEMAS,
)
from skyledger.sources.tables import Sources, load_sources, read_table, scan_sources, scan_table, table_path

__all__ = [
    "AIRPORT_SCHEMA",
    "LEG_CABIN_SCHEMA",
    "LEG_SCHEMA",
    "ORDER_SCHEMA",
    "REPORT_KV_SCHEMA",
    "SEARCH_SCHEMA",
    "TABLE_SCHEMAS",
    "Sources",
    "load_sources",
    "read_table",
    "scan_sources",
    "scan_table",
    "table_path",
]
