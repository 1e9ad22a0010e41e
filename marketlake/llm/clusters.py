"""Centroid clustering of whole-numbered vectors, with far centroids ruled out by pivots.

Ptolemy's inequality holds between any four points of space: for a vector x, a centroid c and two
pivots p and q,

    d(x, c) * d(p, q) >= |d(x, p) * d(c, q) - d(x, q) * d(c, p)|

The distances of every vector to the pivots are measured once and kept. In each round a few
multiplications then give a lower bound of its distance to each centroid. Only centroids whose
bound does not pass the distance to the vector's last centroid are measured, in whole numbers, so
the result is exactly that of measuring all of them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.llm.tables import kept

#: Components become floor(SCALE * component).
SCALE = 256
#: Pivots are taken in pairs, so this is even.
PIVOTS = 8
#: Bounds are lowered by this share of the numbers that they come from, far more than doubles can be off.
ROUNDING = 1e-9
#: Whole components are below this in size, so that sums of squares fit in 64 bits.
LARGEST = 1 << 27

_PIVOT_COLUMNS = "vec_id long, x array<int>, pivots array<double>"


def whole_vectors(rows: DataFrame, size: int) -> DataFrame:
    """(vec_id, x) of the rows whose vector has `size` components, all present, finite and within
    range; x holds them as whole numbers."""
    whole = F.transform("embedding", lambda v: F.floor(v.cast("double") * SCALE))
    fine = F.forall("embedding", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v.cast("double")) < LARGEST / SCALE))
    return rows.where((F.size("embedding") == size) & fine).select("vec_id", whole.cast("array<int>").alias("x"))


def _matrix(column: pa.Array, kind: type) -> np.ndarray:
    return column.flatten().to_numpy().astype(kind).reshape(len(column), -1)


def _squares(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Exact squared distances of rows of whole numbers."""
    gap = x - y
    return np.einsum("ij,ij->i", gap, gap)


def _far_apart(points: np.ndarray, n: int) -> np.ndarray:
    """n of the points (fewer if they repeat), each the farthest from those chosen before it."""
    chosen = [0]
    nearest = _squares(points, points[0])
    while len(chosen) < n and nearest.max() > 0:
        chosen.append(int(nearest.argmax()))
        nearest = np.minimum(nearest, _squares(points, points[chosen[-1]]))
    return points[chosen[: len(chosen) // 2 * 2]]


def nearest_centroids(x: np.ndarray, to_pivots: np.ndarray, pivots: np.ndarray, centroids: np.ndarray, guess: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number and squared distance of the nearest centroid of each row of x; the smaller number wins ties.

    `to_pivots` has the distances of the rows to the pivots, `guess` a centroid that may be near."""
    best, near = guess.copy(), _squares(x, centroids[guess])
    limit = np.sqrt(near.astype(np.float64))
    for number, centroid in enumerate(centroids):
        open_ = guess != number
        for k in range(0, len(pivots), 2):
            p, q = np.sqrt(_squares(pivots[k : k + 2], centroid).astype(np.float64))
            between = np.sqrt(float(_squares(pivots[k : k + 1], pivots[k + 1])[0]))
            a, b = to_pivots[:, k] * q, to_pivots[:, k + 1] * p
            open_ &= np.abs(a - b) - ROUNDING * (a + b) <= limit * between * (1 + ROUNDING)
        at = np.flatnonzero(open_)
        found = _squares(x[at], centroid)
        better = (found < near[at]) | ((found == near[at]) & (number < best[at]))
        at, found = at[better], found[better]
        best[at], near[at] = number, found
        limit[at] = np.sqrt(found.astype(np.float64))
    return best, near


def cluster(rows: DataFrame, k: int, rounds: int, seed: int = 0, size: int = 64) -> tuple[DataFrame, np.ndarray]:
    """Vectors with vec_id, cluster and distance (squared, to its centroid), and the centroids.

    `rows` has vec_id and embedding. Vectors of another length than `size`, with null or non-finite
    components or with one of 2**19 and more in size take no part. The first centroids are the k
    vectors with the smallest SHA-256 of `<seed>:<vec_id>`. Each round moves every centroid to the
    mean of its vectors, rounded down; one without vectors stays. Then vectors are assigned once
    more. Repeated rows count each time, and with fewer than k vectors each starts a cluster."""
    vectors = whole_vectors(rows, size)
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    first = vectors.orderBy(order, "x").limit(k).toArrow()
    if not first.num_rows:
        return vectors.select("vec_id", F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance")), np.zeros((0, size), np.int64)
    centroids = _matrix(first["x"].combine_chunks(), np.int64)
    pivots = _far_apart(centroids, PIVOTS)

    def measured(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch["x"], np.int64)
            far = np.stack([np.sqrt(_squares(x, p).astype(np.float64)) for p in pivots], 1) if len(pivots) else np.zeros((len(x), 0))
            offsets = pa.array(np.arange(len(x) + 1, dtype=np.int32) * len(pivots))
            yield pa.record_batch([batch["vec_id"], batch["x"], pa.ListArray.from_arrays(offsets, pa.array(far.ravel()))], names=["vec_id", "x", "pivots"])

    vectors = kept(vectors.mapInArrow(measured, _PIVOT_COLUMNS))

    def assigned(centroids: np.ndarray):
        def assign(x: pa.Array, far: pa.Array) -> pa.Array:
            points, far = _matrix(x, np.int64), far.flatten().to_numpy().reshape(len(x), -1)
            # the centroid nearest to the first pivots' view of the vector is a cheap first guess
            sample = np.stack([np.sqrt(_squares(centroids, p).astype(np.float64)) for p in pivots], 1) if len(pivots) else np.zeros((len(centroids), 0))
            guess = (((sample**2).sum(1) - 2 * far @ sample.T).argmin(1)).astype(np.int64)
            best, near = nearest_centroids(points, far, pivots, centroids, guess)
            return pa.StructArray.from_arrays([pa.array(best.astype(np.int32)), pa.array(near)], ["cluster", "distance"])

        return F.arrow_udf(assign, "cluster int, distance long")("x", "pivots").alias("found")

    def sums(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, n = np.zeros((len(centroids), size), np.int64), np.zeros(len(centroids), np.int64)
        for batch in batches:
            own, x = batch["cluster"].to_numpy(), _matrix(batch["x"], np.int64)
            n += np.bincount(own, minlength=len(n))
            for number in np.unique(own):
                total[number] += x[own == number].sum(0)
        at = np.repeat(np.arange(len(n)), size)
        columns = [at, np.tile(np.arange(size), len(n)), total.ravel(), np.repeat(n, size)]
        yield pa.record_batch([pa.array(c) for c in columns], names=["cluster", "place", "total", "n"])

    for _ in range(rounds):
        found = vectors.select("x", assigned(centroids)).select("x", "found.cluster")
        moved = found.mapInArrow(sums, "cluster long, place long, total long, n long").groupBy("cluster", "place")
        exact = [F.sum(F.col(c).cast("decimal(38,0)")).alias(c) for c in ("total", "n")]
        centroids = centroids.copy()
        for r in moved.agg(*exact).where("n > 0").collect():
            centroids[r["cluster"], r["place"]] = int(r["total"]) // int(r["n"])
    return vectors.select("vec_id", assigned(centroids)).select("vec_id", "found.*"), centroids


def cluster_report(rows: DataFrame, k: int, rounds: int, seed: int = 0, size: int = 64) -> DataFrame:
    """The vectors of `cluster` with the distances summed over each cluster and over all, and a
    digest of the centroid."""
    found, centroids = cluster(rows, k, rounds, seed, size)
    found = kept(found)
    inertia = {r["cluster"]: r["inertia"] for r in found.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    facts = [(number, own, sum(inertia.values()), digests[number]) for number, own in inertia.items()]
    about = rows.sparkSession.createDataFrame(facts, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return found.join(F.broadcast(about), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
