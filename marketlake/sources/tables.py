"""Load the marketplace tables stored as `<root>/<name>.parquet`."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import SparkSession

from marketlake.lazy import LazyTables
from marketlake.schemas import RAW_TABLES


def read_tables(spark: SparkSession, root: str, names: Iterable[str] = RAW_TABLES) -> LazyTables:
    """One DataFrame per table name, opened on first use. Parquet carries the schema, so nothing
    is scanned then; filters and projections applied later reach the scan."""
    root = root.rstrip("/")
    return LazyTables({name: lambda path=f"{root}/{name}.parquet": spark.read.parquet(path) for name in names})
