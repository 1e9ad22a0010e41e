"""A layered Parquet lake whose tables are replaced atomically.

Each write of a layer goes to a fresh run folder, `<lake>/<layer>/<run_id>/<table>`, and
becomes visible only when a commit marker `<lake>/<layer>/_commits/<run_id>` is written
after every table of the run has been written. Readers take the latest committed run, so a
job stopped part-way leaves the previous layer in place, a rerun replaces the layer in full,
and no table ever mixes old and new rows. Nothing is deleted: earlier runs stay on disk
until an operator removes them.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class ConcurrentWrite(RuntimeError):
    """Another job has written a table since this one read it."""


def new_run_id() -> str:
    """Sortable, unique run id: nanosecond clock then a random suffix."""
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def _layer_root(lake_root: str, layer: str) -> str:
    return f"{lake_root.rstrip('/')}/{layer}"


def write_layer(
    tables: Mapping[str, DataFrame],
    lake_root: str,
    layer: str,
    partition_by: Mapping[str, list[str]] | None = None,
    parallel: int = 4,
    replaces: Mapping[str, str | None] | None = None,
) -> str:
    """Write every table of a layer into a new run folder, then commit the run.

    The tables are independent, so up to `parallel` of them are written as concurrent
    Spark jobs; the commit marker is written only after all of them succeed. Returns the
    run id. Each table may be partitioned by columns given in `partition_by`.

    `replaces` names the run that each table was derived from, or None if there was none. If
    another run has written such a table in the meantime, this one isn't committed and
    ConcurrentWrite is raised, so the other's rows are not lost; run the job again then. Two jobs
    that commit in the same instant can still miss each other.
    """
    if not tables:
        raise ValueError("a layer needs at least one table")
    spark = next(iter(tables.values())).sparkSession
    run_id = new_run_id()
    root = _layer_root(lake_root, layer)

    def write(name: str) -> None:
        writer = tables[name].write.mode("errorifexists").format("parquet")
        cols = (partition_by or {}).get(name)
        if cols:
            writer = writer.partitionBy(*cols)
        writer.save(f"{root}/{run_id}/{name}")

    with ThreadPoolExecutor(max_workers=max(1, min(parallel, len(tables)))) as pool:
        for done in [pool.submit(write, name) for name in tables]:
            done.result()
    for name, base in (replaces or {}).items():
        if find_run(spark, lake_root, layer, name) != base:
            raise ConcurrentWrite(f"table {name!r} of layer {layer!r} under {lake_root} has changed since it was read")
    marker = spark.range(1).select(
        F.lit(run_id).alias("run_id"), F.lit(",".join(tables)).alias("tables")
    )
    marker.coalesce(1).write.mode("errorifexists").json(f"{root}/_commits/{run_id}")
    return run_id


def _commits(spark: SparkSession, lake_root: str, layer: str) -> list[tuple[str, list[str]]]:
    """(run_id, tables) of every committed run of a layer, oldest first. One small row per
    run, so this is metadata, not data."""
    try:
        commits = spark.read.schema("run_id string, tables string").json(
            f"{_layer_root(lake_root, layer)}/_commits/*"
        )
    except AnalysisException:
        return []
    rows = commits.select("run_id", "tables").collect()
    return sorted((r["run_id"], r["tables"].split(",")) for r in rows if r["run_id"])


def has_table(spark: SparkSession, lake_root: str, layer: str, table: str) -> bool:
    """Whether any committed run of the layer holds the table."""
    return any(table in tables for _, tables in _commits(spark, lake_root, layer))


def find_run(spark: SparkSession, lake_root: str, layer: str, table: str) -> str | None:
    """Id of the latest committed run that holds the table, or None when it was never written."""
    return max((run for run, tables in _commits(spark, lake_root, layer) if table in tables), default=None)


def read_table_if_any(spark: SparkSession, lake_root: str, layer: str, table: str) -> DataFrame | None:
    """The latest committed version of one table, or None when it was never written;
    the commit log is read once."""
    run = find_run(spark, lake_root, layer, table)
    return None if run is None else spark.read.parquet(f"{_layer_root(lake_root, layer)}/{run}/{table}")


def latest_run(spark: SparkSession, lake_root: str, layer: str, table: str | None = None) -> str:
    """Id of the latest committed run of a layer, or of the latest one holding `table`."""
    runs = [run for run, tables in _commits(spark, lake_root, layer) if table is None or table in tables]
    if not runs:
        what = f"table {table!r} of layer {layer!r}" if table else f"layer {layer!r}"
        raise FileNotFoundError(f"no committed run of {what} under {lake_root}")
    return runs[-1]


def read_layer(
    spark: SparkSession, lake_root: str, layer: str, names: Iterable[str], run_id: str | None = None
) -> dict[str, DataFrame]:
    """Lazy DataFrames for the named tables of a layer: each from the latest committed run
    holding it, or from `run_id` when given."""
    root = _layer_root(lake_root, layer)
    names = list(names)
    if run_id is None:
        commits = _commits(spark, lake_root, layer)
        chosen = {}
        for name in names:
            runs = [run for run, tables in commits if name in tables]
            if not runs:
                raise FileNotFoundError(f"no committed run of table {name!r} of layer {layer!r} under {lake_root}")
            chosen[name] = runs[-1]
    else:
        chosen = {name: run_id for name in names}
    return {name: spark.read.parquet(f"{root}/{chosen[name]}/{name}") for name in names}


def reusable(df: DataFrame) -> DataFrame:
    """Materialise a small intermediate used by several writes: a reliable checkpoint in the
    session's checkpoint folder when one is set (it survives lost executors and cuts the
    lineage), else the plan itself, recomputed by each use."""
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir():
        return df.checkpoint(eager=True)
    return df
