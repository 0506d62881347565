"""Scans and sinks: raw tables with declared schemas, CSV and Parquet round trips, ingest."""

from marketlens.sources.tables import RAW_SCHEMAS, read_raw, read_table, table_path

__all__ = ["RAW_SCHEMAS", "read_raw", "read_table", "table_path"]
