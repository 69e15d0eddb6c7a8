"""Schemas, raw-table readers and table writers."""

from marketlens.sources.raw import RAW_TABLES, MissingTableError, read_raw_table, read_raw_tables
from marketlens.sources.schemas import FACT_SCHEMA, RAW_SCHEMAS, TYPED_ORDERS_SCHEMA
from marketlens.sources.sinks import publish_table, read_csv_table, write_csv, write_table

__all__ = [
    "FACT_SCHEMA",
    "RAW_SCHEMAS",
    "RAW_TABLES",
    "TYPED_ORDERS_SCHEMA",
    "MissingTableError",
    "publish_table",
    "read_csv_table",
    "read_raw_table",
    "read_raw_tables",
    "write_csv",
    "write_table",
]
