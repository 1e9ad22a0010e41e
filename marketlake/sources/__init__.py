"""Readers and writers: Parquet tables, raw CSV exports and the layered lake."""
from marketlake.sources.lake import latest_run, read_layer, write_layer
from marketlake.sources.tables import read_tables

__all__ = ["latest_run", "read_layer", "read_tables", "write_layer"]
