"""Approximate nearest neighbours by cosine: a neighbour graph built by NN-descent, and greedy
search in it.

NN-descent rests on the idea that neighbours of a neighbour are likely neighbours. Each round
brings the neighbours of every vector together, in both directions, compares them with each
other and keeps the best that each has met. Two that were both there in the round before have met
already, so only pairs with a newcomer are compared. Equal vectors are one node of the graph.

All comparisons are in double precision and of the vectors as given, to single precision. In a
group of nearly equal vectors any coarser rounding would hide which ones are nearest.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlake.llm.tables import kept
from marketlake.llm.text import groups

#: Neighbours of each node in the graph.
DEGREE = 48
#: Vectors compared with each other to start the graph, and how often that is done.
BLOCK, STARTS = 256, 2
#: Rounds end when no more than this share of the graph's links are new.
CHANGED = 0.03
#: New acquaintances of a node at one meeting, at most.
NOTED = 8
#: Nodes that a search keeps and follows for each query.
BEAM = 24

_LINKS = "node long, other long, score double"


def usable(rows: DataFrame, vector: str = "embedding") -> DataFrame:
    """Rows whose vector has a direction: not null, not zero, and finite throughout."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return rows.where(F.col(vector).isNotNull() & finite & F.exists(vector, lambda x: x != 0))


def _matrix(column: pa.Array | pa.ChunkedArray, kind: type = np.float64) -> np.ndarray:
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).astype(kind).reshape(len(column), -1)


def _close(a: pa.Array, b: pa.Array) -> pa.Array:
    return pa.array((_of_units(a) * _of_units(b)).sum(1), pa.float64())


def _units(vectors: pa.Array) -> pa.Array:
    x = _matrix(vectors)
    # a power of two keeps every digit and brings large and small vectors into range
    x = np.ldexp(x, -np.frexp(np.abs(x).max(1, keepdims=True, initial=0))[1])
    return pa.array([row.tobytes() for row in x.astype(np.float32)], pa.binary())


def _of_units(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    x = np.frombuffer(b"".join(column.to_pylist()), np.float32).reshape(len(column), -1).astype(np.float64)
    return x / np.sqrt((x * x).sum(1, keepdims=True))


def _cosines(a: pa.Array, b: pa.Array) -> pa.Array:
    x, y = _matrix(a), _matrix(b)
    return pa.array((x * y).sum(1) / (np.sqrt((x * x).sum(1)) * np.sqrt((y * y).sum(1))), pa.float64())


def cosine(a: Column | str, b: Column | str) -> Column:
    """Cosine of two vector columns in double precision."""
    return F.arrow_udf(_cosines, "double")(a, b)


def _along(seed: int):
    """Position of a vector along the random direction number `seed`."""

    def project(packed: pa.Array) -> pa.Array:
        x = _of_units(packed)
        return pa.array(x @ np.random.default_rng(seed).normal(size=x.shape[1]), pa.float64())

    return F.arrow_udf(project, "double")


def _best(ids: np.ndarray, x: np.ndarray, k: int, met: np.ndarray | None = None) -> pa.RecordBatch:
    """For each of these vectors the k nearest others among them. Two vectors marked in `met` score
    -2 for each other, less than any cosine."""
    near = x @ x.T
    np.fill_diagonal(near, -2)
    if met is not None:
        near[np.ix_(met, met)] = -2
    k = min(k, len(ids) - 1)
    at = np.argpartition(-near, k - 1, axis=1)[:, :k] if k else np.zeros((len(ids), 0), np.int64)
    columns = [np.repeat(ids, k), ids[at].ravel(), np.take_along_axis(near, at, 1).ravel()]
    return pa.record_batch(columns, names=["node", "other", "score"])


def _blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Neighbours within runs of BLOCK rows."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        while batch.num_rows:
            room = BLOCK - sum(b.num_rows for b in held)
            held.append(batch.slice(0, room))
            batch = batch.slice(min(room, batch.num_rows))
            if sum(b.num_rows for b in held) == BLOCK:
                table = pa.Table.from_batches(held)
                yield _best(table["node"].to_numpy(), _of_units(table["unit"]), DEGREE)
                held = []
    if held:
        table = pa.Table.from_batches(held)
        yield _best(table["node"].to_numpy(), _of_units(table["unit"]), DEGREE)


def _introduced(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Let the neighbours of each node meet; each takes note of the NOTED nearest among those it has
    not met here before, if they beat its worst neighbour so far."""
    held, rows = [], 0
    for meeting in groups(batches, ["host"]):
        found = _best(meeting["node"].to_numpy(), _of_units(meeting["unit"]), NOTED, ~meeting["new"].to_numpy())
        worst = np.repeat(meeting["worst"].to_numpy(), found.num_rows // len(meeting))
        held.append(found.filter(pa.array(found["score"].to_numpy() > worst)))
        rows += held[-1].num_rows
        if rows > 10_000:
            yield from pa.Table.from_batches(held).combine_chunks().to_batches()
            held, rows = [], 0
    if held:
        yield from pa.Table.from_batches(held).combine_chunks().to_batches()


def _nearest(links: DataFrame, k: int, by: str = "node") -> DataFrame:
    """The k best links of each node; ties go to the smaller number."""
    rank = F.row_number().over(Window.partitionBy(by).orderBy(F.desc("score"), "other"))
    return links.withColumn("rank", rank).where(F.col("rank") <= k).drop("rank")


def _both_ways(graph: DataFrame) -> DataFrame:
    """Links of each node and the best links to it, so that a popular node stays bounded; `new` if
    either direction is."""
    back = graph.select(F.col("other").alias("node"), F.col("node").alias("other"), "score", "new")
    links = graph.select(back.columns).unionAll(_nearest(back, DEGREE))
    return links.repartition("node").groupBy("node", "other").agg(F.max("new").alias("new"))


def build_graph(units: DataFrame) -> DataFrame:
    """Links (node, other, score) to about the DEGREE nearest of each node, by NN-descent.

    `units` has node and unit, the packed vector. The first links come from blocks of
    vectors that are neighbours along a random direction."""
    graph = None
    for seed in range(STARTS):
        line = units.withColumn("along", _along(seed)("unit"))
        line = line.repartitionByRange(F.col("along"), F.col("node")).sortWithinPartitions("along").select("node", "unit")
        found = line.mapInArrow(_blocks, _LINKS)
        graph = found if graph is None else graph.unionAll(found)
    graph = kept(_nearest(graph.groupBy("node", "other").agg(F.max("score").alias("score")), DEGREE).withColumn("new", F.lit(True)))
    size = graph.count()
    while graph.where("new").count() > CHANGED * size:
        # who has no newcomer among its neighbours brings nobody together
        guests = _both_ways(graph).withColumn("any_new", F.max("new").over(Window.partitionBy("node"))).where("any_new")
        guests = guests.select(F.col("node").alias("host"), F.col("other").alias("node"), "new")
        known = units.join(graph.groupBy("node").agg(F.min("score").alias("worst")), "node")
        meetings = guests.join(known, "node").select("host", "node", "unit", "worst", "new").repartition("host").sortWithinPartitions("host")
        met = meetings.mapInArrow(_introduced, _LINKS).withColumn("new", F.lit(True))
        merged = graph.withColumn("new", F.lit(False)).unionAll(met).groupBy("node", "other").agg(F.max("score").alias("score"), F.min("new").alias("new"))
        graph = kept(_nearest(merged, DEGREE))
    return graph


def search(graph: DataFrame, units: DataFrame, queries: DataFrame) -> DataFrame:
    """(query, other): the BEAM best nodes that a greedy search finds for each query.

    `queries` has query and node, the node whose vector is searched for; the search starts there.
    Each step follows the links of the best nodes found so far that it has not followed yet, and
    it ends when there are none. The node itself is part of the result."""
    links = kept(_both_ways(graph).select("node", "other"))
    asked = kept(queries.join(units, "node").select("query", "node", F.col("unit").alias("wanted")))
    pool = asked.select("query", F.col("node").alias("other"), F.lit(1.0).alias("score"), F.lit(False).alias("followed"))
    while True:
        ahead = pool.where("not followed").select("query", F.col("other").alias("node"))
        reached = ahead.join(links, "node").select("query", "other").distinct().join(pool.select("query", "other"), ["query", "other"], "left_anti")
        reached = reached.join(units.withColumnRenamed("node", "other"), "other").join(asked.select("query", "wanted"), "query")
        new = reached.select("query", "other", F.arrow_udf(_close, "double")("wanted", "unit").alias("score"), F.lit(False).alias("followed"))
        pool = kept(_nearest(pool.withColumn("followed", F.lit(True)).unionAll(new), BEAM, by="query"))
        if pool.where("not followed").isEmpty():
            return pool.select("query", "other")


def nearest(rows: DataFrame, queries: Column, k: int = 5) -> DataFrame:
    """(query_id, rank, vec_id, score): for the rows of `rows` that meet the condition `queries`,
    the k nearest other rows found, best first and ties by smaller vec_id.

    `rows` has vec_id and embedding, with vectors of one length. Null vectors, zero vectors and
    those with null or non-finite parts take no part. Repeated vectors are all found."""
    rows = usable(rows.select("vec_id", "embedding"))
    nodes = kept(rows.groupBy("embedding").agg(F.min("vec_id").alias("node")))
    members = kept(rows.join(nodes, "embedding").select("vec_id", "node"))
    asked = members.where(queries).select(F.col("vec_id").alias("query"), "node")
    units = kept(nodes.select("node", F.arrow_udf(_units, "binary")("embedding").alias("unit")))
    found = search(build_graph(units), units, asked)
    vectors = nodes.select(F.col("node").alias("other"), "embedding")
    wanted = asked.join(nodes, "node").select("query", F.col("embedding").alias("wanted"))
    found = found.join(vectors, "other").join(wanted, "query").select("query", "other", cosine("wanted", "embedding").alias("score"))
    # k + 1 copies of a vector suffice, as a query is no neighbour of itself
    rank = F.row_number().over(Window.partitionBy("other").orderBy("vec_id"))
    copies = members.withColumnRenamed("node", "other").withColumn("copy", rank).where(F.col("copy") <= k + 1).drop("copy")
    best = found.join(copies, "other").where("vec_id <> query")
    order = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    best = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return best.select(F.col("query").alias("query_id"), "rank", "vec_id", "score")
