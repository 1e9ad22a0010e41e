"""Groups of nearly equal documents, by the share of word runs (shingles) they have in common.

1. Every document gets minima of many hash functions over its shingles. Bands of minima
   propose candidates; of the minima themselves only two low bits are kept.
2. Documents with one set of shingles are copies and go on as one.
3. In each bucket of a band, every document is compared with the smallest one: first by the
   packed bits, corrected for chance agreement, then exactly on the full sets.
4. Most buckets now hold a single connected group. In the others, documents of different groups
   are compared with each other in blocks of bounded size, so that no link between candidates
   is lost and no list of all pairs is ever made.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.llm.components import components
from marketlake.llm.tables import kept
from marketlake.llm.text import WHITE_SPACE, encoded, groups, mix, slices, words

SHINGLE_WORDS = 5
SIMILARITY = 80
#: Chance that two documents at the threshold share no band.
MISSED = 1e-7
ROWS_PER_BAND = 5
#: Minima whose two low bits are kept.
SIGNED = 128
BLOCK = 512

_SKETCH = "doc_id long, n_shingles long, copy_a long, copy_b long, bands array<long>, bits array<long>"


def bands_for(similarity: int) -> int:
    """Bands needed so that a pair at `similarity` percent is missed with chance MISSED."""
    return math.ceil(math.log(MISSED) / math.log(1 - (similarity / 100) ** ROWS_PER_BAND))


def shingle_sets(batches: Iterable[pa.RecordBatch], size: int) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray]]]:
    """Per slice of rows (doc_id, text): the sorted distinct shingles of each text."""
    for part in slices(batches, "text"):
        data, starts = encoded(part["text"])
        found = words(data, starts, WHITE_SPACE)
        hashes, at = found.runs(size)
        bounds = np.searchsorted(found.doc[at], np.arange(part.num_rows + 1))
        sets = [np.unique(hashes[a:b]) for a, b in zip(bounds, bounds[1:])]
        for short in range(1, size):
            whole, at = found.runs(short)
            few = found.counts[found.doc[at]] == short
            for doc, value in zip(found.doc[at][few], whole[few]):
                sets[doc] = np.array([value])
        yield part, sets


def _sketcher(size: int, n_bands: int):
    random = np.random.default_rng(20_24)
    n = max(SIGNED, n_bands * ROWS_PER_BAND)
    flips = random.integers(0, 1 << 63, n, np.uint64)
    factors = random.integers(0, 1 << 63, n, np.uint64) * np.uint64(2) + np.uint64(1)

    def sketch(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, sets in shingle_sets(batches, size):
            counts = np.array([len(s) for s in sets])
            full = np.flatnonzero(counts)
            minima = np.zeros((len(full), n), np.uint64)
            copy = np.zeros((2, len(sets)), np.uint64)
            if len(full):
                flat = np.concatenate(sets)
                begins = (np.cumsum(counts) - counts)[full]
                for k in range(n):
                    minima[:, k] = np.minimum.reduceat((flat ^ flips[k]) * factors[k], begins)
                copy[0, full] = np.add.reduceat(flat, begins)
                copy[1, full] = np.add.reduceat(mix(flat + np.uint64(1)), begins)
            keys = np.zeros((len(full), n_bands), np.uint64) + np.arange(n_bands, dtype=np.uint64)
            for row in range(ROWS_PER_BAND):
                keys = mix(keys * np.uint64(31) + minima[:, row : n_bands * ROWS_PER_BAND : ROWS_PER_BAND])
            planes = [np.packbits(minima[:, :SIGNED] >> np.uint64(bit) & np.uint64(1) != 0, axis=1).view(np.int64) for bit in (8, 9)]
            bands, bits = [None] * len(sets), [None] * len(sets)
            for row, doc in enumerate(full):
                bands[doc] = keys[row].view(np.int64)
                bits[doc] = np.concatenate([planes[0][row], planes[1][row]])
            yield pa.record_batch(
                [part["doc_id"].cast(pa.int64()), pa.array(counts), *(pa.array(c.view(np.int64)) for c in copy), pa.array(bands, pa.list_(pa.int64())), pa.array(bits, pa.list_(pa.int64()))],
                names=["doc_id", "n_shingles", "copy_a", "copy_b", "bands", "bits"],
            )

    return sketch


def least_agreement(similarity: int) -> int:
    """Equal bit pairs that documents at the threshold have at least, but for one in a million.

    Different minima agree in two bits with chance 1/4, so the expected share of agreement is
    s + (1 - s) / 4 at similarity s; five standard deviations are taken off."""
    share = similarity / 100 + (1 - similarity / 100) / 4
    return math.floor(SIGNED * share - 5 * math.sqrt(SIGNED * share * (1 - share)))


def agreement(a: str, b: str) -> Column:
    """How many of the kept minima of two documents agree in both bits."""
    different = [F.col(a)[k].bitwiseXOR(F.col(b)[k]).bitwiseOR(F.col(a)[k + 2].bitwiseXOR(F.col(b)[k + 2])) for k in (0, 1)]
    return F.lit(SIGNED) - F.bit_count(different[0]) - F.bit_count(different[1])


def similar(a: np.ndarray, b: np.ndarray, similarity: int) -> bool:
    """Whether two sorted sets share `similarity` percent of their union, computed exactly."""
    short, long = sorted((a, b), key=len)
    if 100 * len(short) < similarity * len(long):
        return False
    at = np.searchsorted(long, short)
    common = int((long[np.minimum(at, len(long) - 1)] == short).sum())
    return 100 * common >= similarity * (len(a) + len(b) - common)


def _confirmed(similarity: int):
    def confirm(a: pa.Array, b: pa.Array) -> pa.Array:
        pairs = zip(a.to_pylist(), b.to_pylist())
        return pa.array([similar(np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64), similarity) for x, y in pairs], pa.bool_())

    return F.arrow_udf(confirm, "boolean")


def _across(similarity: int):
    """Links between documents of different components, found block by block."""
    enough = least_agreement(similarity)

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in groups(batches, ["bucket", "left", "right"]):
            ids, of = block["doc"].to_numpy(), block["component"].to_numpy().copy()
            bits = np.stack([np.asarray(x, np.int64) for x in block["bits"].to_pylist()]).view(np.uint64)
            sets = [np.frombuffer(x, np.uint64) for x in block["shingles"].to_pylist()]
            links = []
            for i in range(len(ids) - 1):
                apart = (bits[i + 1 :, :2] ^ bits[i, :2]) | (bits[i + 1 :, 2:] ^ bits[i, 2:])
                near = SIGNED - np.bitwise_count(apart).sum(1) >= enough
                for j in (np.flatnonzero(near) + i + 1).tolist():
                    if of[i] != of[j] and similar(sets[i], sets[j], similarity):
                        links.append((ids[i], ids[j]))
                        of[of == of[j]] = of[i]
            yield pa.record_batch([pa.array([x[k] for x in links], pa.int64()) for k in (0, 1)], names=["a", "b"])

    return compare


def _blocks(members: DataFrame) -> DataFrame:
    """Deal the members of buckets with several components into blocks that meet in pairs.

    Documents of the component that holds the bucket's smallest one meet only the others, so a
    bucket that is nearly one group costs no more than its size."""
    main = F.min_by("component", "doc")
    stats = (
        members.groupBy("bucket")
        .agg(main.alias("main"), F.min("component").alias("low"), F.max("component").alias("high"), F.count("doc").alias("n"), F.sum(F.xxhash64("doc").cast("decimal(38,0)")).alias("who"))
        .where("low <> high")
        .groupBy("who", "n", "main")  # buckets of several bands with the same members count once
        .agg(F.min("bucket").alias("bucket"))
    )
    rows = members.join(stats.select("bucket", "main", "n"), "bucket").withColumn("rest", (F.col("component") != F.col("main")).cast("int"))
    sizes = rows.groupBy("bucket").agg(F.sum("rest").alias("n_rest"))
    parts = lambda n: F.ceil(n / F.lit(BLOCK)).cast("int")
    rows = (
        rows.join(sizes, "bucket")
        .withColumn("mains", F.when(F.col("n") <= BLOCK, 0).otherwise(parts(F.col("n") - F.col("n_rest"))))
        .withColumn("rests", F.when(F.col("n") <= BLOCK, 1).otherwise(parts(F.col("n_rest"))))
        .withColumn("own", F.when(F.col("n") <= BLOCK, 0).otherwise(F.pmod(F.xxhash64("doc"), F.when(F.col("rest") == 1, F.col("rests")).otherwise(F.col("mains"))) + F.col("rest") * F.col("mains")).cast("int"))
    )
    partner = F.explode(F.expr("if(rest = 1 or n <= %d, sequence(0, mains + rests - 1), sequence(mains, mains + rests - 1))" % BLOCK))
    dealt = rows.select("bucket", "doc", "component", "own", partner.alias("other"))
    return dealt.select("bucket", "doc", "component", F.least("own", "other").alias("left"), F.greatest("own", "other").alias("right"))


def group(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, similarity: int = SIMILARITY) -> DataFrame:
    """Per document: doc_id, n_shingles and component_id, the smallest doc_id that can be
    reached over links. Two documents are linked if their sets of distinct shingles share at
    least `similarity` percent of their union.

    `docs` has doc_id and text; other columns play no part. Words are runs without white space,
    with A to Z lowered. A text of fewer words than a shingle has the whole as its only one. A
    text without words, or null, is linked with nothing. Rows without doc_id are left out.
    Repeated rows are copies of each other."""
    docs = docs.select("doc_id", "text").where("doc_id is not null")
    sketches = kept(docs.mapInArrow(_sketcher(shingle_words, bands_for(similarity)), _SKETCH))
    copies = sketches.where("n_shingles > 0").groupBy("copy_a", "copy_b").agg(F.min("doc_id").alias("doc"))
    one_each = sketches.select("doc_id", "n_shingles", "bands", "bits").join(copies.select(F.col("doc").alias("doc_id")), "doc_id", "left_semi")
    one_each = kept(one_each.groupBy(F.col("doc_id").alias("doc")).agg(*(F.first(c).alias(c) for c in ("n_shingles", "bands", "bits"))))

    in_bands = one_each.select("doc", F.explode("bands").alias("bucket"))
    buckets = in_bands.groupBy("bucket").agg(F.min("doc").alias("first"), F.count("doc").alias("n")).where("n > 1").select("bucket", "first")
    members = kept(in_bands.join(buckets, "bucket"))
    involved = members.select(F.col("doc").alias("doc_id")).distinct()

    def packed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, sets in shingle_sets(batches, shingle_words):
            yield pa.record_batch([part["doc_id"].cast(pa.int64()), pa.array([s.tobytes() for s in sets], pa.binary())], names=["doc", "shingles"])

    texts = docs.join(involved, "doc_id", "left_semi")
    sets = texts.mapInArrow(packed, "doc long, shingles binary")
    facts = kept(one_each.select("doc", "n_shingles", "bits").join(sets, "doc").dropDuplicates(["doc"]))

    side = lambda name: facts.select(F.col("doc").alias(name), *(F.col(c).alias(f"{name}_{c}") for c in ("n_shingles", "bits")))
    pairs = members.where("doc > first").select(F.col("first").alias("a"), F.col("doc").alias("b")).distinct()
    near = (
        pairs.join(side("a"), "a")
        .join(side("b"), "b")
        .where(agreement("a_bits", "b_bits") >= least_agreement(similarity))
        .where(100 * F.least("a_n_shingles", "b_n_shingles") >= similarity * F.greatest("a_n_shingles", "b_n_shingles"))
        .select("a", "b")
    )
    full = lambda name: facts.select(F.col("doc").alias(name), F.col("shingles").alias(f"{name}_set"))
    links = kept(near.join(full("a"), "a").join(full("b"), "b").where(_confirmed(similarity)("a_set", "b_set")).select("a", "b"))
    found = components(links).withColumnsRenamed({"node": "doc"})

    open_members = members.select("bucket", "doc").join(found, "doc", "left").withColumn("component", F.coalesce("component", "doc"))
    blocks = _blocks(kept(open_members)).join(facts.select("doc", "bits", "shingles"), "doc")
    blocks = blocks.repartition("bucket", "left", "right").sortWithinPartitions("bucket", "left", "right")
    more = kept(blocks.select("bucket", "left", "right", "doc", "component", "bits", "shingles").mapInArrow(_across(similarity), "a long, b long"))
    if not more.isEmpty():
        found = components(links.unionAll(more)).withColumnsRenamed({"node": "doc"})

    return (
        sketches.select("doc_id", "n_shingles", "copy_a", "copy_b")
        .join(copies, ["copy_a", "copy_b"], "left")
        .join(found, "doc", "left")
        .select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.coalesce("component", "doc")).otherwise(F.col("doc_id")).alias("component_id"))
    )


def drop_near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, similarity: int = SIMILARITY) -> DataFrame:
    """The rows of `docs`, as they are, without those that nearly equal another: of each group
    the document with the smallest doc_id stays, and of repeated rows of it one. Rows without
    doc_id stay."""
    found = kept(group(docs, shingle_words, similarity))
    out = docs.join(found.where("doc_id <> component_id").select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)
    repeated = found.where("doc_id = component_id").groupBy("doc_id").count().where("count > 1")
    return out if repeated.isEmpty() else out.dropDuplicates(["doc_id", "text"])
