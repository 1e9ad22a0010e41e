"""Phrases whose words belong together, mined from a whole corpus by stripes.

A stripe is what follows one phrase: each next word with its count. Every task makes the stripes
of its texts, and merging them adds up the counts of equal words. The merged stripes answer all
that a phrase's score needs: their entries are the phrases one word longer, the counts of a
phrase's first and last words were entries of shorter stripes, and the largest entry tells whether
a longer phrase takes its place.

Stripes are made for phrases of one word, then of two, and so on. A phrase can only be frequent if
its first words and its last words are, so a bitmap of the frequent shorter phrases thins out each
step. Its size is fixed. In a huge corpus it fills up and rules out less, but never a frequent phrase.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlake.llm.tables import kept
from marketlake.llm.text import Tally, encoded, mix, prefix_hashes, range_hashes, slices, words

#: The bitmap of frequent phrases has two to this power bits.
BITS = 26
#: Word pairs that a task gathers before it makes stripes of them.
GATHERED = 3_000_000
#: Distinct words that a task holds at most before it passes them on.
HELD = 1_000_000
#: Parts that a language's phrases are ranked in before the best of all parts are ranked.
RANKED_IN = 256

_BREAK = np.isin(np.arange(256), [*b".,;:!?\n\v\f\r"])
_SEPARATOR = _BREAK | np.isin(np.arange(256), [*b" \t"])
#: Bits by which a word's hash is turned for each place in a phrase.
_TURN = 11


def _turned(x: np.ndarray, places: int) -> np.ndarray:
    by = _TURN * places % 64
    return x << np.uint64(by) | x >> np.uint64(64 - by) if by else x


def _turn(x: Column | str, places: int) -> Column:
    by = _TURN * places % 64
    return F.shiftleft(x, by).bitwiseOR(F.shiftrightunsigned(x, 64 - by))


def _read(part: pa.RecordBatch) -> tuple:
    """Words of some texts, a number per language and word, and how many words in a row each word starts."""
    data, starts = encoded(part["text"])
    found = words(data, starts, _SEPARATOR)
    langs, ends = encoded(part["lang"])
    # mixed once more, as a language may be called like a word
    lang = mix(range_hashes(prefix_hashes(langs), ends[:-1], ends[1:]))[found.doc]
    breaks = np.append(0, np.cumsum(_BREAK[data]))[found.begin]
    n = len(breaks)
    closes = np.ones(n, bool)
    closes[:-1] = (breaks[1:] != breaks[:-1]) | (found.doc[1:] != found.doc[:-1])
    last = np.flatnonzero(closes)
    run = last[np.searchsorted(last, np.arange(n))] - np.arange(n) + 1
    return data, found, lang, run


def _counted_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(lang, phrase, first, salt, n) of single words, where first and salt are the numbers of the
    word and the language. A row without a phrase counts all words of a language."""
    tallies: dict[str, tuple[Tally, np.ndarray]] = {}
    for part in slices(batches, "text"):
        for lang in part["lang"].unique().to_pylist():
            data, found, salts, _ = _read(part.filter(pc.equal(part["lang"], lang)))
            if len(salts):
                tally, _ = tallies.setdefault(lang, (Tally(), salts[:1]))
                tally.add(found.hashes, found.begin, found.end, data)
        if sum(len(tally) for tally, _ in tallies.values()) > HELD:
            yield from (_passed_on(lang, *held) for lang, held in tallies.items())
            tallies = {}
    yield from (_passed_on(lang, *held) for lang, held in tallies.items())


def _passed_on(lang: str, tally: Tally, salt: np.ndarray) -> pa.RecordBatch:
    size = len(tally) + 1
    phrases = pa.concat_arrays([pc.ascii_lower(tally.strings()), pa.array([None], pa.string())])
    numbers = [np.append(tally.hashes, np.uint64(0)).view(np.int64), np.repeat(salt, size).view(np.int64), np.append(tally.counts, tally.counts.sum())]
    return pa.record_batch([pa.array([lang] * size), phrases, *map(pa.array, numbers)], names=["lang", "phrase", "first", "salt", "n"])


def _stripes(prefix: np.ndarray, following: np.ndarray) -> pa.RecordBatch:
    """Stripes of phrases (by key) and the words that follow them (by hash)."""
    # one sort brings equal pairs together; a rare clash of half keys only splits a stripe in two
    order = np.argsort(prefix >> np.uint64(32) << np.uint64(32) | following >> np.uint64(32))
    prefix, following = prefix[order], following[order]
    turns = np.ones(len(prefix), bool)
    turns[1:] = prefix[1:] != prefix[:-1]
    new = turns.copy()
    new[1:] |= following[1:] != following[:-1]
    at = np.flatnonzero(new)
    n = np.diff(np.append(at, len(prefix))).astype(np.int32)
    opens = np.flatnonzero(turns[at])
    offsets = pa.array(np.append(opens, len(at)).astype(np.int32))
    lists = [pa.ListArray.from_arrays(offsets, pa.array(v)) for v in (following[at].view(np.int64), n)]
    return pa.record_batch([pa.array(prefix[at[opens]].view(np.int64)), *lists], names=["prefix", "next", "n"])


def _striped(docs: DataFrame, length: int, frequent: np.ndarray) -> DataFrame:
    """Stripes of the phrases of `length` words, made only where the bitmap `frequent` holds both the
    phrase and the equally long one that starts at its second word."""
    held = docs.sparkSession.sparkContext.broadcast(frequent)

    def made(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bitmap = held.value
        gathered: list[tuple[np.ndarray, np.ndarray]] = []
        for part in slices(batches, "text"):
            _, found, lang, run = _read(part)
            n = len(found.hashes) - length
            if n <= 0:
                continue
            key = lang[: n + 1].copy()
            for place in range(length):
                key ^= _turned(found.hashes[place : n + 1 + place], place)
            bit = key >> np.uint64(64 - BITS)
            known = (bitmap[bit >> np.uint64(6)] >> (bit & np.uint64(63)) & np.uint64(1)).astype(bool)
            at = np.flatnonzero(known[:-1] & known[1:] & (run[:n] > length))
            gathered.append((key[at], found.hashes[at + length]))
            if sum(len(k) for k, _ in gathered) > GATHERED:
                yield _stripes(*map(np.concatenate, zip(*gathered)))
                gathered = []
        if gathered:
            yield _stripes(*map(np.concatenate, zip(*gathered)))

    return docs.mapInArrow(made, "prefix long, next array<long>, n array<int>")


def _bitmap(phrases: DataFrame) -> np.ndarray:
    """A bitmap of the keys of `phrases`; only its words in use reach the driver."""
    bit = F.shiftrightunsigned("key", 64 - BITS)
    one = F.expr("shiftleft(1L, cast(bit & 63 as int))")
    used = phrases.select(bit.alias("bit")).groupBy(F.shiftrightunsigned("bit", 6).alias("at")).agg(F.bit_or(one).alias("bits")).toArrow()
    bitmap = np.zeros(1 << BITS - 6, np.uint64)
    bitmap[used["at"].to_numpy()] = used["bits"].to_numpy().view(np.uint64)
    return bitmap


def _longer(stripes: DataFrame, shorter: DataFrame, length: int, least: int) -> DataFrame:
    """The frequent phrases of `length` words: entries of the merged stripes, with the text and the
    counts of their parts taken over from the phrases that are one word shorter."""
    merged = stripes.select("prefix", F.inline(F.arrays_zip("next", "n"))).groupBy("prefix", "next").agg(F.sum("n").alias("n")).where(F.col("n") >= least)
    head = shorter.select(F.col("key").alias("prefix"), "lang", "salt", "first", "word", F.concat("heads", F.array("n")).alias("heads"))
    found = merged.join(head, "prefix")
    found = found.withColumn("key", F.col("prefix").bitwiseXOR(_turn("next", length - 1)))
    rest = F.col("key").bitwiseXOR(F.col("salt")).bitwiseXOR(F.col("first"))
    found = found.withColumn("suffix", _turn(rest, -1).bitwiseXOR(F.col("salt")))
    tail = shorter.select(F.col("key").alias("suffix"), F.col("phrase").alias("tail"), F.concat(F.array("n"), "tails").alias("tails"))
    found = found.join(tail, "suffix")
    return found.select("lang", F.concat_ws(" ", "word", "tail").alias("phrase"), "key", "salt", "first", "word", "n", "heads", "tails", "prefix", "suffix")


def _score(heads: str, tails: str) -> Column:
    """The lowest score of all cuts, as (score, cut, l, r); exact beyond 64 bits."""
    wide = lambda c: c.cast("decimal(38,0)")

    def cut(head: Column, at: Column) -> Column:
        tail = F.get(F.col(tails), at)
        over = wide(wide(F.col("n")) * wide(F.col("total"))) * F.lit(1000).cast("decimal(4,0)")
        under = wide(wide(head) * wide(tail))
        score = ((wide(over) - F.pmod(wide(over), under)) / under).cast("decimal(38,0)")
        return F.struct(score.alias("score"), at.alias("cut"), head.alias("l"), tail.alias("r"))

    return F.array_min(F.transform(heads, cut))


def collocations(docs: DataFrame, least: int = 100, longest: int = 5, share: int = 100, best: int = 2000) -> DataFrame:
    """The phrases of each language whose words most belong together: lang, rank, phrase, a, l, r, n
    and score.

    `docs` has text and lang; other columns play no part. A null text counts as empty and a null
    lang as `und`. A to Z are lowered. Phrases never cross punctuation or line breaks. A candidate
    has 2 to `longest` words and occurs a times, `least` or more. A cut gives two parts that occur l
    and r times. Its score is 1000 * a * n / (l * r), rounded down, with n the number of all words
    of the language. The lowest cut counts. A candidate inside a longer one that occurs at least
    `share` percent as often is left out. The `best` of each language come back, by score, then a,
    then phrase. Repeated rows count each time; without words there are no phrases."""
    docs = docs.select(F.coalesce("text", F.lit("")).alias("text"), F.coalesce("lang", F.lit("und")).alias("lang"))
    single = docs.mapInArrow(_counted_words, "lang string, phrase string, first long, salt long, n long")
    single = single.groupBy("lang", "phrase", "first", "salt").agg(F.sum("n").alias("n")).where((F.col("n") >= least) | F.col("phrase").isNull())
    single = kept(single)
    totals = single.where("phrase is null").groupBy("lang").agg(F.sum("n").alias("total"))
    none = F.array().cast("array<long>")
    phrases = single.where("phrase is not null").select(
        "lang", "phrase", F.col("salt").bitwiseXOR(F.col("first")).alias("key"), "salt", "first", F.col("phrase").alias("word"), "n", none.alias("heads"), none.alias("tails")
    )
    levels = []
    for length in range(2, longest + 1):
        longer = kept(_longer(_striped(docs, length - 1, _bitmap(phrases)), phrases, length, least))
        levels.append((phrases, longer))
        phrases = longer
    candidates = []
    for shorter, longer in levels[1:]:
        around = longer.select(F.explode(F.array("prefix", "suffix")).alias("key"), F.col("n").alias("more")).groupBy("key").agg(F.max("more").alias("more"))
        held = shorter.join(around, "key", "left")
        candidates.append(held.where(F.coalesce(F.col("more") * 100 < F.col("n") * share, F.lit(True))).select("lang", "phrase", "n", "heads", "tails"))
    candidates.append(phrases.select("lang", "phrase", "n", "heads", "tails"))
    scored = reduce(DataFrame.unionAll, candidates).join(totals, "lang").withColumn("cut", _score("heads", "tails"))
    scored = scored.select("lang", "phrase", F.col("n").alias("a"), "cut.l", "cut.r", F.col("total").alias("n"), F.col("cut.score").cast("long").alias("score"))
    order = [F.desc("score"), F.desc("a"), "phrase"]
    part = F.pmod(F.xxhash64("phrase"), F.lit(RANKED_IN))
    near = scored.withColumn("rank", F.row_number().over(Window.partitionBy("lang", part).orderBy(*order))).where(F.col("rank") <= best)
    ranked = near.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long")).where(F.col("rank") <= best)
    return ranked.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
