"""All raw CSV exports as file streams into bronze, with unreadable rows set aside.

Each table has one stream and one sink, so a row is parsed once and written exactly once. Rows that
fit the declared types and rows that don't lie in two partitions of the same sink. Its commit log
covers both, and a restart neither loses nor repeats a row of either kind.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.schemas import RAW_TABLES, raw_schema
from marketlake.sources.csv import CSV_OPTIONS

#: Raw text of an unreadable row, and the partition that tells the two kinds apart.
RAW_TEXT, READABLE = "raw_text", "readable"


def export_stream(spark: SparkSession, source: str, table: str) -> DataFrame:
    """The rows of a table's CSV files as they arrive, in its columns. A row with a value that
    doesn't fit its column, or with too few or too many fields, has its text in RAW_TEXT."""
    options = CSV_OPTIONS | {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": RAW_TEXT}
    rows = spark.readStream.schema(f"{raw_schema(table)}, {RAW_TEXT} string").options(**options).csv(source)
    return rows.withColumn(READABLE, F.col(RAW_TEXT).isNull())


def ingest_exports(spark: SparkSession, source_root: str, bronze_root: str, checkpoint_root: str, tables: Iterable[str] = RAW_TABLES) -> None:
    """Append all files that have arrived under `<source_root>/<table>/*/` since the last call to
    the bronze tables. The tables' streams run side by side."""
    started = []
    for table in tables:
        writer = export_stream(spark, f"{source_root}/{table}/*", table).writeStream.format("parquet").partitionBy(READABLE)
        writer = writer.option("checkpointLocation", f"{checkpoint_root}/{table}").option("path", f"{bronze_root}/{table}")
        started.append(writer.trigger(availableNow=True).start())
    for query in started:
        query.awaitTermination()


def _ingested(spark: SparkSession, bronze_root: str, table: str) -> DataFrame:
    return spark.read.schema(f"{raw_schema(table)}, {RAW_TEXT} string, {READABLE} boolean").parquet(f"{bronze_root}/{table}")


def read_bronze(spark: SparkSession, bronze_root: str, table: str) -> DataFrame:
    """The readable rows of a table, with its declared columns."""
    return _ingested(spark, bronze_root, table).where(READABLE).drop(RAW_TEXT, READABLE)


def read_quarantine(spark: SparkSession, bronze_root: str, table: str) -> DataFrame:
    """The text of each row of a table that could not be read."""
    return _ingested(spark, bronze_root, table).where(f"not {READABLE}").select(RAW_TEXT)


def ingest_report(spark: SparkSession, bronze_root: str, tables: Iterable[str] = RAW_TABLES) -> DataFrame:
    """Per table the rows in bronze and in quarantine, the bronze rows with a line feed in a text,
    and the nulls in all bronze columns."""

    def report(table: str) -> DataFrame:
        rows = _ingested(spark, bronze_root, table)
        columns = [f for f in rows.schema if f.name not in (RAW_TEXT, READABLE)]
        texts = [F.coalesce(F.contains(F.col(f.name), F.lit("\n")), F.lit(False)) for f in columns if f.dataType.simpleString() == "string"]
        several = reduce(lambda a, b: a | b, texts, F.lit(False))
        nulls = reduce(lambda a, b: a + b, [F.col(f.name).isNull().cast("long") for f in columns])
        return rows.agg(
            F.count_if(READABLE).alias("n_rows"),
            F.count_if(~F.col(READABLE)).alias("n_rejected"),
            F.count_if(F.col(READABLE) & several).alias("n_multiline"),
            F.coalesce(F.sum(F.when(F.col(READABLE), nulls)), F.lit(0)).alias("n_nulls"),
        ).select(F.lit(table).alias("table"), "*")

    return reduce(DataFrame.unionAll, map(report, tables))
