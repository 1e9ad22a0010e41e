"""Removal of long passages that occur more than once, within a document or across documents.

A byte goes if a string of `length` bytes around it also starts anywhere else.

1. Every window of `length` bytes has an anchor, the first of its smallest k-gram hashes. Equal
   windows have it at the same place, so it is enough to compare windows with equal anchors.
   Windows with one anchor overlap and form a piece of text.
2. Pieces with equal content repeat as a whole. They go on as one piece, however many there are.
3. Pieces that share an anchor but differ are cut into short series of windows. A series has a
   core, the bytes in all of its windows, and a few bytes on either side. For series with equal
   cores a suffix array over sides and cores shows which windows occur twice.
4. A core with very many different sides is not gathered: its windows are counted one by one.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.llm.suffixes import suffix_array
from marketlake.llm.tables import join_spread, kept, repeated
from marketlake.llm.text import encoded, groups, mix, prefix_hashes, range_hashes, slices

LENGTH = 400
GRAM = 32
#: Windows in a series, and so one more than the bytes on each side of its core.
SERIES = 16
#: Different sides of one core that a task looks at together.
GATHERED = 4096

#: SQL for the first and last window of a series that have all their bytes.
FIRST, LAST = f"{SERIES - 1} - length(before)", "length(after)"

_PIECE = "doc_id long, anchor long, content long, begin int, end int, pivot int"
_SERIES = "doc_id long, piece int, core long, before binary, after binary, at int, n long"


def _leftmost_minima(hashes: np.ndarray, width: int) -> np.ndarray:
    """Position of the smallest hash, by its upper half, in each `width` neighbours; the first
    of equal ones."""
    best = (hashes & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(hashes), dtype=np.uint64)
    size = 1
    while size < width:
        step = min(size, width - size)
        best = np.minimum(best[:-step], best[step:])
        size += step
    return (best & np.uint64(0xFFFFFFFF)).astype(np.int64)


def _pieces(length: int):
    """Per piece: its document, anchor hash, content hash, range and anchor position."""

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            data, starts = encoded(part["text"])
            if len(data) < length:
                continue
            summed = prefix_hashes(data)
            at = np.arange(len(data) - GRAM + 1)
            grams = range_hashes(summed, at, at + GRAM)
            anchors = _leftmost_minima(grams, length - GRAM + 1)
            doc = np.repeat(np.arange(part.num_rows), np.diff(starts))
            window = np.flatnonzero(doc[: len(anchors)] == doc[length - 1 :])
            if not len(window):
                continue
            anchor = anchors[window]
            opens = np.flatnonzero(np.r_[True, (anchor[1:] != anchor[:-1]) | (doc[window[1:]] != doc[window[:-1]])])
            begin, last = window[opens], window[np.r_[opens[1:], len(window)] - 1]
            end, anchor, doc = last + length, anchor[opens], doc[window[opens]]
            content = mix(range_hashes(summed, begin, end) + (end - begin).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
            yield pa.record_batch(
                [
                    part["doc_id"].cast(pa.int64()).take(pa.array(doc)),
                    pa.array(grams[anchor].view(np.int64)),
                    pa.array(content.view(np.int64)),
                    *(pa.array((x - starts[doc]).astype(np.int32)) for x in (begin, end, anchor)),
                ],
                names=["doc_id", "anchor", "content", "begin", "end", "pivot"],
            )

    return cut


def _series(length: int):
    """Cut the listed pieces of each text into series of windows at fixed steps from the anchor,
    so that equal windows stand at the same place of their series."""
    side = SERIES - 1

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            data, starts = encoded(part["text"])
            summed = prefix_hashes(data)
            lists = part["pieces"]
            doc = np.repeat(np.arange(part.num_rows), lists.value_lengths().to_numpy())
            begin, end, pivot, n = (f.to_numpy() for f in lists.flatten().flatten())
            low = (begin - pivot) // SERIES
            number = (end - length - pivot) // SERIES - low + 1
            of = np.repeat(np.arange(len(doc)), number)
            step = np.arange(len(of)) - np.repeat(np.cumsum(number) - number, number) + low[of]
            at = pivot[of] + SERIES * step
            first = starts[doc[of]]
            core = range_hashes(summed, first + at + side, first + at + length)
            # only bytes of the piece count: its neighbours have series of their own for theirs
            flat, bounds = data.tobytes(), ((first + begin[of]).tolist(), (first + end[of]).tolist())
            here = (first + at).tolist()
            before = [flat[max(b, h) : h + side] for b, h in zip(bounds[0], here)]
            after = [flat[h + length : min(e, h + length + side)] for e, h in zip(bounds[1], here)]
            yield pa.record_batch(
                [
                    part["doc_id"].cast(pa.int64()).take(pa.array(doc[of])),
                    pa.array(begin[of].astype(np.int32)),
                    pa.array(core.view(np.int64)),
                    pa.array(before, pa.binary()),
                    pa.array(after, pa.binary()),
                    pa.array(at.astype(np.int32)),
                    pa.array(n[of]),
                ],
                names=["doc_id", "piece", "core", "before", "after", "at", "n"],
            )

    return cut


def repeated_windows(cores: np.ndarray, before: list[bytes], after: list[bytes]) -> np.ndarray:
    """First and last window of each series that also occurs in another one, or 1 and 0.

    A window is a stretch of SERIES symbols of one series: some bytes before the core, the core
    as one symbol, and some bytes after it. Windows that are equal are neighbours in the suffix
    array of all series, each followed by a separator."""
    n, side, none = len(cores), SERIES - 1, b"\xff"  # this byte is in no UTF-8 text
    text = np.full((n, 2 * SERIES), none[0], np.int64)
    padded = b"".join(b.rjust(side, none) + a.ljust(side, none) for b, a in zip(before, after))
    sides = np.frombuffer(padded, np.uint8).reshape(n, 2 * side)
    text[:, :side], text[:, SERIES : 2 * side + 1] = sides[:, :side], sides[:, side:]
    text[:, side] = 256 + np.unique(cores, return_inverse=True)[1]
    flat = text.ravel()
    order = np.array(suffix_array(flat))
    order = order[order % (2 * SERIES) < SERIES]  # where a window can start
    windows = np.lib.stride_tricks.sliding_window_view(flat, SERIES)[order]
    same = (windows[1:] == windows[:-1]).all(1) & (windows[1:] != none[0]).all(1)
    repeated = np.zeros(len(flat), bool)
    repeated[order[1:][same]] = repeated[order[:-1][same]] = True
    repeated = repeated.reshape(n, 2 * SERIES)[:, :SERIES]
    found = repeated.any(1)
    return np.where(found, [repeated.argmax(1), side - repeated[:, ::-1].argmax(1)], [[1], [0]])


def _compared(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held: list[pa.Table] = []

    def compared() -> pa.RecordBatch:
        table = pa.concat_tables(held).combine_chunks()
        low, high = repeated_windows(table["core"].to_numpy(), table["before"].to_pylist(), table["after"].to_pylist())
        out = table.select(["core", "before", "after"]).append_column("low", pa.array(low, pa.int32()))
        return out.append_column("high", pa.array(high, pa.int32())).to_batches()[0]

    for group in groups(batches, ["core"]):
        held.append(group)
        if sum(map(len, held)) >= GATHERED:
            yield compared()
            held.clear()
    if held:
        yield compared()


def _counted(series: DataFrame) -> DataFrame:
    """The same as `_compared` for cores with very many sides: each window is a row and equal
    ones are counted."""
    window = F.expr(f"explode(sequence({FIRST}, {LAST}))")
    before = F.expr(f"substring(before, length(before) - {SERIES - 2} + window, {SERIES - 1} - window)")
    text = F.concat(before, F.expr("substring(after, 1, window)"))
    rows = series.select("core", "before", "after", window.alias("window")).withColumn("text", text)
    often = rows.groupBy("core", "window", "text").count().where("count > 1").drop("count")
    found = rows.join(often, ["core", "window", "text"])
    return found.groupBy("core", "before", "after").agg(F.min("window").alias("low"), F.max("window").alias("high"))


def repeated_spans(docs: DataFrame, length: int = LENGTH, gathered: int = GATHERED) -> DataFrame:
    """(doc_id, begin, end) of text in `docs` (doc_id, text) that is covered by strings of
    `length` bytes which start more than once. Spans of a document may overlap."""
    docs = docs.select("doc_id", "text").where("doc_id is not null and text is not null")
    pieces = kept(docs.mapInArrow(_pieces(length), _PIECE))
    # most anchors occur once; only the others go on
    again = kept(repeated(pieces, ["anchor"]).drop("count"))
    whole = repeated(again, ["anchor", "content"])
    contents = kept(
        again.groupBy("anchor", "content").agg(F.count("doc_id").alias("n"), F.min(F.struct("doc_id", "begin", "end", "pivot")).alias("one"))
    )

    listed = repeated(contents, ["anchor"]).select("one.*", "n").groupBy("doc_id")
    listed = listed.agg(F.collect_list(F.struct("begin", "end", "pivot", "n")).alias("pieces"))
    series = kept(docs.join(listed, "doc_id").select("doc_id", "text", "pieces").mapInArrow(_series(length), _SERIES))
    series = kept(repeated(series, ["core"]).drop("count"))

    sides = kept(series.groupBy("core", "before", "after").agg(F.sum("n").alias("n")))
    several = repeated(sides, ["core"]).withColumnRenamed("count", "sides")
    few = several.where(F.col("sides") <= gathered).select("core", "before", "after").repartition("core").sortWithinPartitions("core")
    result = "core long, before binary, after binary, low int, high int"
    found = few.mapInArrow(_compared, result).where("low <= high").unionAll(_counted(several.where(F.col("sides") > gathered)))
    full = sides.where("n > 1").select("core", "before", "after", F.expr(FIRST).alias("low"), F.expr(LAST).alias("high"))
    found = kept(found.unionAll(full).groupBy("core", "before", "after").agg(F.min("low").alias("low"), F.max("high").alias("high")))
    # windows of a piece overlap, so the first and last repeated one bound what they cover
    partly = (
        join_spread(series.where("n = 1"), found, ["core", "before", "after"])
        .groupBy("doc_id", "piece")
        .agg(F.min(F.col("at") + F.col("low")).alias("begin"), (F.max(F.col("at") + F.col("high")) + length).alias("end"))
    )
    return kept(whole.select("doc_id", "begin", "end").unionAll(partly.select("doc_id", "begin", "end")))


def _removed(texts: pa.Array, spans: pa.Array) -> pa.Array:
    out = []
    for text, own in zip(texts.to_pylist(), spans.to_pylist()):
        data = (text or "").encode()
        parts, removed, runs, done = [], 0, 0, -1
        for begin, end in sorted((max(0, s["begin"]), min(len(data), s["end"])) for s in own or ()):
            if begin > done:
                parts.append(data[max(done, 0) : begin])
                runs += 1
                done = begin
            removed += max(0, end - done)
            done = max(done, end)
        parts.append(data[max(done, 0) :])
        out.append({"kept": b"".join(parts), "n_bytes": len(data), "n_removed": removed, "n_spans": runs})
    return pa.array(out, pa.struct([("kept", pa.binary()), *((n, pa.int64()) for n in ("n_bytes", "n_removed", "n_spans"))]))


def without_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Per row of `docs` (doc_id, text; other columns play no part): doc_id, `kept`, the UTF-8
    bytes that are left, n_bytes before, n_removed, and n_spans, the number of removed runs.

    All copies of a repeated passage go. A null text is empty. Repeated rows are copies of each
    other. Rows without doc_id keep their whole text."""
    docs = docs.select("doc_id", "text")
    spans = repeated_spans(docs, length).groupBy("doc_id").agg(F.collect_list(F.struct("begin", "end")).alias("spans"))
    schema = "kept binary, n_bytes long, n_removed long, n_spans long"
    found: Column = F.arrow_udf(_removed, schema)("text", "spans")
    return docs.join(spans, "doc_id", "left").select("doc_id", found.alias("found")).select("doc_id", "found.*")
