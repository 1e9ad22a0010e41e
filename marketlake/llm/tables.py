"""Reading tables and keeping intermediate results for the text operators."""

from __future__ import annotations

import tempfile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: A key is hot if it holds more than one in so many rows, so there are always fewer hot keys than this.
HOT = 1000

_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One Parquet table of the folder `root`, which may lie in any store that Spark reads."""
    return spark.read.parquet(f"{root}/{name}.parquet")


def shared_folder(spark: SparkSession) -> str:
    """The folder for intermediate results that all executors share, from spark.checkpoint.dir.

    A local session without the setting gets a folder of its own; on a cluster no other machine could
    read that, so there it is an error."""
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not folder and not spark.sparkContext.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    return folder or tempfile.mkdtemp(prefix="marketlake-")


def kept(df: DataFrame) -> DataFrame:
    """The rows of `df`, computed once and written to the shared folder.

    A lost executor then costs no recomputation. Shuffle files that only these rows needed are given
    up as soon as the rows are written."""
    spark = df.sparkSession
    context = spark.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(shared_folder(spark))
    before = spark.conf.get(_CLEANUP)
    spark.conf.set(_CLEANUP, "true")
    try:
        return df.checkpoint(eager=True)
    finally:
        spark.conf.set(_CLEANUP, before)


def join_spread(rows: DataFrame, facts: DataFrame, key: list[str]) -> DataFrame:
    """`rows` joined with `facts`, which has one row for each `key`, however unevenly the rows share
    the keys. The facts of hot keys go to the rows, so that these need not gather in one task.

    Both tables are read more than once, so they should be kept ones or cheap. Rows with a null in
    the key match nothing."""
    hot = F.broadcast(rows.groupBy(key).count().where(F.col("count") > rows.count() / HOT).select(key))
    gathered = rows.join(hot, key, "left_anti").join(facts, key)
    return rows.join(F.broadcast(facts.join(hot, key, "left_semi")), key).unionByName(gathered)


def repeated(rows: DataFrame, key: list[str]) -> DataFrame:
    """The rows whose `key` other rows have too, with their number as `count`."""
    return join_spread(rows, rows.groupBy(key).count().where("count > 1"), key)
