"""Passages of a benchmark inside training documents, found by winnowing.

A shared span of `WINDOW` words is looked for. Of each run of so many words, winnowing keeps
the k-gram with the smallest hash. The choice depends on those words alone, so a document and
a benchmark item that share the run keep the same k-gram, and no shared run is missed. Each
match of fingerprints is then extended word by word to the whole shared span.

The benchmark is matched in slices of at most `slice_words` words. A slice goes to every task,
so its size is bounded whatever the benchmark's size; each further slice is one more pass over
the documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.llm.tables import kept
from marketlake.llm.text import NOT_ALPHANUMERIC, Words, encoded, slices, words

#: Words in a row that make a leak; an item with fewer words must occur whole.
WINDOW = 10
GRAM = 5
SLICE_WORDS = 2_000_000

#: spans: first word and end of each shared span, one after the other.
_MATCH = "n_words long, spans array<long>, items array<string>"


def winnow(hashes: np.ndarray, doc: np.ndarray, width: int) -> np.ndarray:
    """Positions of the smallest hash (the last of equal ones) of each `width` consecutive
    hashes of one document; documents with fewer give the smallest of all they have."""
    n = len(hashes)
    best = np.arange(n)
    for step in range(1, min(width, n)):
        lower = (doc[step:] == doc[:-step]) & (hashes[:-step] < hashes[best[step:]])
        best[step:] = np.where(lower, np.arange(n - step), best[step:])
    opens = np.ones(n, bool)
    opens[1:] = doc[1:] != doc[:-1]
    into = np.arange(n) - np.flatnonzero(opens)[np.cumsum(opens) - 1]
    full = into >= width - 1
    full[:-1] |= opens[1:]
    full[-1:] = True
    return np.unique(best[full])


class Fingerprints:
    """The fingerprints of some benchmark items, with their words for extending matches.

    Only items of `window` words and more are winnowed. A shorter one must occur whole, so the hash
    of all its words is its fingerprint, and it adds no matches but its own."""

    def __init__(self, items: pa.Table, window: int = WINDOW, gram: int = GRAM):
        data, starts = encoded(items["text"])
        found = words(data, starts, NOT_ALPHANUMERIC)
        self.names = [str(x) for x in items["item_id"].to_pylist()]
        self.words, self.item = found.hashes, found.doc
        self.window, self.gram, self.width = window, gram, window - gram + 1
        hashes, at = found.runs(gram)
        long = found.counts[self.item[at]] >= window
        hashes, at = hashes[long], at[long]
        keep = winnow(hashes, self.item[at], self.width)
        order = np.argsort(hashes[keep], kind="stable")
        self.hashes, self.at = hashes[keep][order], at[keep][order]
        self.short: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for size in np.unique(found.counts[(found.counts > 0) & (found.counts < window)]).tolist():
            hashes, at = found.runs(size)
            whole = found.counts[self.item[at]] == size
            order = np.argsort(hashes[whole], kind="stable")
            self.short[size] = hashes[whole][order], self.item[at[whole]][order]

    def spans(self, found: Words) -> np.ndarray:
        """Rows (first word, end, item) of every shared span that is long enough."""
        spans = [self._extended(found.hashes, found.doc, *found.runs(self.gram))]
        for size, (hashes, items) in self.short.items():
            grams, at = found.runs(size)
            here, there = _equal(grams, hashes)
            spans.append(np.stack([at[here], at[here] + size, items[there]], 1))
        return np.unique(np.concatenate(spans), axis=0)

    def _extended(self, doc_words: np.ndarray, doc_of: np.ndarray, grams: np.ndarray, at: np.ndarray) -> np.ndarray:
        keep = winnow(grams, doc_of[at], self.width)
        here, there = _equal(grams[keep], self.hashes)
        here, there = at[keep][here], self.at[there]
        item, doc = self.item[there], doc_of[here]
        ends = []
        for step in (-1, 1):
            a, b = here.copy(), there.copy()
            going = np.arange(len(a))
            while len(going):
                x, y = a[going] + step, b[going] + step
                inside = (x >= 0) & (x < len(doc_words)) & (y >= 0) & (y < len(self.words))
                going, x, y = going[inside], x[inside], y[inside]
                same = (doc_of[x] == doc[going]) & (self.item[y] == item[going]) & (doc_words[x] == self.words[y])
                going = going[same]
                a[going], b[going] = x[same], y[same]
            ends.append(a)
        begin, end = ends[0], ends[1] + 1
        return np.stack([begin, end, item], 1)[end - begin >= self.window]


def _equal(hashes: np.ndarray, held: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions in `hashes` and in the sorted `held` of all pairs of equal values."""
    low = np.searchsorted(held, hashes, "left")
    n = np.searchsorted(held, hashes, "right") - low
    return np.repeat(np.arange(len(hashes)), n), np.repeat(low, n) + np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)


def matched(text: Column | str, fingerprints: Fingerprints) -> Column:
    """Per text a struct of n_words, spans and items."""

    def match(texts: pa.Array) -> pa.Array:
        counts, shared, items = [], [], []
        for part in slices([pa.record_batch([texts], names=["text"])], "text"):
            data, starts = encoded(part["text"])
            found = words(data, starts, NOT_ALPHANUMERIC)
            spans = fingerprints.spans(found)
            of = found.doc[spans[:, 0]]
            own_spans, own_items = [[]] * part.num_rows, [[]] * part.num_rows
            for d in np.unique(of):
                own = spans[of == d]
                own_spans[d] = (own[:, :2] - found.first[d]).ravel()
                own_items[d] = sorted({fingerprints.names[i] for i in own[:, 2]})
            counts += found.counts.tolist()
            shared += own_spans
            items += own_items
        columns = [pa.array(counts, pa.int64()), pa.array(shared, pa.list_(pa.int64())), pa.array(items, pa.list_(pa.string()))]
        return pa.StructArray.from_arrays(columns, ["n_words", "spans", "items"])

    return F.arrow_udf(match, _MATCH)(text)


def _covered(spans: pa.Array) -> pa.Array:
    """Number of words inside the union of each row's spans."""
    out = []
    for bounds in spans.to_pylist():
        total = reached = 0
        for begin, end in sorted(zip(bounds[::2], bounds[1::2])):
            total += max(0, end - max(begin, reached))
            reached = max(reached, end)
        out.append(total)
    return pa.array(out, pa.int64())


def _slices_of(benchmark: DataFrame, slice_words: int) -> Iterator[pa.Table]:
    """Benchmark items as Arrow tables of at most `slice_words` words, or a single longer item."""
    items = benchmark.select("item_id", "text").where("text is not null")
    size = items.agg(F.coalesce(F.sum(F.length("text") / 2), F.lit(0.0))).head()[0]
    parts = int(size // slice_words) + 1
    if parts == 1:
        yield items.toArrow()
        return
    for part in range(parts):
        yield items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part).toArrow()


def leaks(docs: DataFrame, benchmark: DataFrame, slice_words: int = SLICE_WORDS) -> DataFrame:
    """Per document: doc_id, n_words, n_hit (words inside a shared span) and items (ids of the
    benchmark items that share one, sorted as text).

    `docs` has doc_id and text, `benchmark` item_id and text; other columns play no part. Null
    and empty texts have no words and no hits. Repeated items all count. An item with fewer
    than ten words must occur whole."""
    docs = docs.select("doc_id", "text")
    passes = []
    for items in _slices_of(benchmark, slice_words):
        if passes:  # the slice before has done its work, so that the caller holds one at a time
            passes[-1] = kept(passes[-1])
        passes.append(docs.select("doc_id", F.xxhash64("text").alias("of"), matched("text", Fingerprints(items)).alias("found")).select("doc_id", "of", "found.*"))
    found = passes[0]
    if len(passes) > 1:
        # rows of one id and text have equal results, and come back as often as they are there
        found = (
            reduce(DataFrame.unionAll, passes)
            .groupBy("doc_id", "of", "n_words")
            .agg(
                F.flatten(F.collect_set("spans")).alias("spans"),
                F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"),
                (F.count(F.lit(1)) / len(passes)).cast("int").alias("copies"),
            )
            .withColumn("copy", F.explode(F.sequence(F.lit(1), "copies")))
        )
    return found.select("doc_id", "n_words", F.arrow_udf(_covered, "long")("spans").alias("n_hit"), "items")


def drop_leaks(docs: DataFrame, benchmark: DataFrame, slice_words: int = SLICE_WORDS) -> DataFrame:
    """The rows of `docs`, as they are, whose text shares no span with the benchmark. Rows with
    a null text stay."""
    parts = _slices_of(benchmark, slice_words)
    for number, items in enumerate(parts):
        docs = docs if number == 0 else kept(docs)  # one slice at a time in a task
        docs = docs.where(F.size(matched("text", Fingerprints(items))["items"]) == 0)
    return docs
