"""Every version of each order, kept as later exports change it.

A load stores only the orders that differ from their latest version, under the date of the export, and
leaves what is stored as it is. A version ends where the order's next one begins, which is worked out
on reading. So any past export can be read again, at the cost of its changes.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlake.sources.lake import new_run_id, reusable
from marketlake.sources.months import MONTH, commit_run, read_months, runs_by_month, write_run

TABLE = "history/shop_orders"
#: Marks the row that ends an order which an export no longer holds.
GONE = "is_gone"


def _changes(export: DataFrame, stored: DataFrame | None) -> DataFrame:
    """The orders of an export that are new or differ from their latest version, and those gone from it."""
    new = export.dropDuplicates(["order_id"])
    if stored is None:
        return new.withColumn(GONE, F.lit(False))
    row = F.struct(*export.columns)
    latest = stored.groupBy("order_id").agg(F.max_by(F.struct(row.alias("old"), GONE), MONTH).alias("latest")).select("order_id", "latest.*")
    pairs = new.select("order_id", row.alias("new")).join(latest.where(~F.col(GONE)), "order_id", "full")
    # a missing side is null and differs from every row; null columns equal null columns
    changed = pairs.where(~F.col("new").eqNullSafe(F.col("old")))
    return changed.select(F.coalesce("new", "old").alias("row"), F.col("new").isNull().alias(GONE)).select("row.*", GONE)


def load_export(export: DataFrame, day: dt.date, lake_root: str) -> bool:
    """Take in the export of all orders of a day and return whether it changed anything.

    Exports come in order of their dates; an earlier one than the latest is refused. The latest may be
    loaded again: unchanged it writes nothing, and corrected it takes the place of the first. Repeated
    rows count once. One load runs at a time; one that is stopped leaves the history as it was."""
    spark, part = export.sparkSession, day.isoformat()
    # the parts of this table are not purchase months but export dates
    loaded = runs_by_month(spark, lake_root, TABLE)
    if any(known > part for known in loaded):
        raise ValueError(f"an export later than {part} has been loaded already")
    changed = reusable(_changes(export, read_months(spark, lake_root, TABLE)))
    if loaded and changed.isEmpty():
        return False
    if part in loaded:
        changed = _changes(export, read_months(spark, lake_root, TABLE, [known for known in loaded if known < part]))
    run = new_run_id()
    commit_run(write_run({TABLE: changed.withColumn(MONTH, F.lit(part))}, lake_root, run), [part], lake_root, run)
    return True


def versions(spark: SparkSession, lake_root: str) -> DataFrame:
    """One row per version of an order, with valid_from, the date of the first export that shows it, and
    valid_to, that of the first which no longer does (null for the latest)."""
    stored = read_months(spark, lake_root, TABLE)
    if stored is None:
        raise FileNotFoundError(f"no export of orders has been loaded under {lake_root}")
    dated = stored.withColumn("valid_from", F.to_date(MONTH))
    ends = F.lead("valid_from").over(Window.partitionBy("order_id").orderBy("valid_from"))
    return dated.withColumn("valid_to", ends).where(~F.col(GONE)).drop(GONE, MONTH)


def orders_as_of(spark: SparkSession, lake_root: str, day: dt.date) -> DataFrame:
    """All orders as the latest export up to a day showed them."""
    return versions(spark, lake_root).where((F.col("valid_from") <= F.lit(day)) & (F.col("valid_to").isNull() | (F.col("valid_to") > F.lit(day)))).drop("valid_from", "valid_to")
