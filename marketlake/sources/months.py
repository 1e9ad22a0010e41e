"""Tables kept by month, of which a load rewrites only the months that it touches.

A load writes the touched months of all its tables into one new run folder and then one commit
marker that lists them. Readers take each month from the latest committed run that holds it. So a
load becomes visible as a whole or not at all, the other months stay where they are, and nothing
is deleted. At most one run per month is read, however many loads there were.
"""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Collection, Mapping
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

#: The column that tells the month of a row. Rows that belong to no month have NO_MONTH there.
MONTH = "purchase_month"
NO_MONTH = "none"

_COMMIT = "run string, table string, month string, columns string"


def _commits(spark: SparkSession, root: str) -> dict[str, dict[str, tuple[str, str]]]:
    """Per table and month the latest run that holds it, and the table's schema in that run. There
    is one small row per run, table and month."""
    try:
        rows = spark.read.schema(_COMMIT).json(f"{root}/_commits/*").collect()
    except AnalysisException:  # nothing has been loaded yet
        return {}
    found: dict[str, dict[str, tuple[str, str]]] = defaultdict(dict)
    for run, table, month, columns in sorted(map(tuple, rows)):
        found[table][month] = (run, columns)
    return found


def runs_by_month(spark: SparkSession, root: str, table: str) -> dict[str, str]:
    """The run that holds each month of a table."""
    return {month: run for month, (run, _) in _commits(spark, root).get(table, {}).items()}


def read_months(spark: SparkSession, root: str, table: str, months: Collection[str] | None = None) -> DataFrame | None:
    """The stored rows of a table, of some months or of all; None if no run holds them."""
    runs: dict[tuple[str, str], list[str]] = defaultdict(list)
    for month, run in _commits(spark, root).get(table, {}).items():
        if months is None or month in months:
            runs[run].append(month)
    parts = [read_run(spark, root, run, table, columns).where(F.col(MONTH).isin(held)) for (run, columns), held in sorted(runs.items())]
    return reduce(DataFrame.unionByName, parts) if parts else None


def read_run(spark: SparkSession, root: str, run: str, table: str, columns: str) -> DataFrame:
    """What one run wrote of a table, committed or not."""
    return spark.read.schema(StructType.fromJson(json.loads(columns))).parquet(f"{root}/{run}/{table}")


def write_run(tables: Mapping[str, DataFrame], root: str, run: str) -> dict[str, DataFrame]:
    """Write rows with the column MONTH into a run's folder and give them back as written."""
    written = {}
    for name, rows in tables.items():
        rows = rows.select(*(c for c in rows.columns if c != MONTH), MONTH)
        # a busy month is split into several files
        rows.hint("rebalance", MONTH).write.partitionBy(MONTH).parquet(f"{root}/{run}/{name}")
        written[name] = read_run(rows.sparkSession, root, run, name, rows.schema.json())
    return written


def commit_run(tables: Mapping[str, DataFrame], months: Collection[str], root: str, run: str) -> None:
    """Make a run's months of these tables the current ones."""
    rows = [(run, name, month, df.schema.json()) for name, df in tables.items() for month in sorted(months)]
    spark = next(iter(tables.values())).sparkSession
    spark.createDataFrame(rows, _COMMIT).coalesce(1).write.json(f"{root}/_commits/{run}")
