"""How many tokens each text has, by a byte-level vocabulary, without making the tokens.

A byte-level tokenizer first splits a text into pre-tokens, roughly its words, and then each of
them into tokens on its own. So the tokenizer runs once for each distinct pre-token of the whole
corpus. A text's count is the sum over its pre-tokens of how often each occurs times its tokens.

The common pre-tokens, which hold most of every text, go to every task. By their definition there
are at most COMMON of them. The others are joined by shuffle, where none of them can be a hot key.
"""

from __future__ import annotations

import os
import unicodedata
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from marketlake.llm.tables import kept
from marketlake.llm.text import Tally, encoded, prefix_hashes, range_hashes, slices

#: A pre-token is common if it makes up one part in COMMON of all pre-tokens, or more.
COMMON = 4_000_000
#: Distinct pre-tokens that a task holds at most before it passes them on.
HELD = 1_000_000

_OTHER, _LETTER, _NUMBER, _BLANK = range(4)
_COUNTED = pa.struct({"known": pa.int64(), "hash": pa.list_(pa.int64()), "n": pa.list_(pa.int32())})


@lru_cache(maxsize=1)
def _kinds() -> np.ndarray:
    """Kind of each Unicode character, as the split rule tells them apart."""
    categories = [unicodedata.category(chr(c)) for c in range(0x110000)]
    kinds = np.array([{"L": _LETTER, "N": _NUMBER}.get(c[0], _OTHER) for c in categories], np.uint8)
    kinds[[ord(c) for c in regex.findall(r"\s", "".join(map(chr, range(0x3001))))]] = _BLANK
    # Unicode versions differ: of the youngest characters, only the tokenizer knows how it takes them
    young = regex.findall(r"\P{Cn}", "".join(chr(c) for c, kind in enumerate(categories) if kind == "Cn"))
    split = ByteLevel(add_prefix_space=False).pre_tokenize_str
    for c in young:
        pieces = [begin for _, (begin, _) in split(f"a{c}1")]
        kinds[ord(c)] = _LETTER if 1 not in pieces else _OTHER if 2 in pieces else _NUMBER
    return kinds


def pre_tokens(codes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Where the pre-tokens of several texts begin. `codes` holds the characters of all texts,
    and `starts` where each text starts and, last, where they end.

    Letters, numbers and other characters form runs. A run takes one space before it along.
    Other white space stands alone, and so does an English ending such as 's or 'll that follows
    the run before it directly."""
    n = len(codes)
    first = np.ones(n + 3, bool)
    first[:n] = False
    first[starts] = True
    kind = _kinds()[codes]
    opens = first[:n].copy()
    opens[1:] |= kind[1:] != kind[:-1]
    blank = np.append(kind == _BLANK, True)
    last = blank[:n] & ~blank[1:] & ~first[1 : n + 1]  # white space right before a run
    opens |= last
    opens[1:] &= ~(last & (codes == 32))[:-1]
    quote = np.flatnonzero(opens & (codes == ord("'")) & ~first[1 : n + 1])
    after = np.append(codes, [0, 0]).astype(np.int64)
    one, two = after[quote + 1], after[quote + 2]
    size = np.isin(one, [ord(c) for c in "stmd"]).astype(np.int64)
    pair = np.isin(one << 21 | two, [ord(a) << 21 | ord(b) for a, b in ("re", "ve", "ll")]) & ~first[quote + 2]
    size[pair] = 2
    quote, size = quote[size > 0], size[size > 0]
    opens[quote + 1] = False
    rest = quote + 1 + size
    opens[rest[rest < n]] = True
    return np.flatnonzero(opens)


@lru_cache(maxsize=2)
def _tokenizer(definition: str) -> tuple[Tokenizer, regex.Pattern | None]:
    """The tokenizer, and a pattern of the special strings that it takes as one token each."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task on each core already
    tokenizer = Tokenizer.from_str(definition)
    added = tokenizer.get_added_tokens_decoder().values()
    if any(t.lstrip or t.rstrip or t.single_word for t in added):
        raise ValueError("added tokens that take white space along are not supported")
    special = sorted((t.content for t in added), key=len, reverse=True)
    return tokenizer, regex.compile("|".join(map(regex.escape, special))) if special else None


def _split(texts: pa.Array, definition: str) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Pre-tokens of texts: hash, first byte, end and text number of each, the bytes of all texts,
    and how many special strings each text holds."""
    special = _tokenizer(definition)[1]
    texts = texts.fill_null("")
    own, count = np.arange(len(texts)), np.zeros(len(texts), np.int64)
    if special and special.search(str(encoded(texts)[0].data, "utf-8")):
        parts = [special.split(text) for text in texts.to_pylist()]
        count = np.array([len(p) - 1 for p in parts])
        own, texts = np.repeat(own, count + 1), pa.array([text for p in parts for text in p], pa.string())
    data, starts = encoded(texts)
    codes = np.frombuffer(str(data.data, "utf-8").encode("utf-32-le"), np.uint32)
    byte = np.append(0, np.cumsum(1 + (codes > 0x7F) + (codes > 0x7FF) + (codes > 0xFFFF)))
    begin = byte[pre_tokens(codes, np.searchsorted(byte, starts))]
    end = np.append(begin[1:], len(data)) if len(begin) else begin
    text = own[np.searchsorted(starts, begin, "right") - 1]
    return range_hashes(prefix_hashes(data), begin, end), begin, end, text, data, count


def piece_sizes(docs: DataFrame, definition: str) -> DataFrame:
    """(hash, tokens, n) of each distinct pre-token of the column `text`; n is how often it occurs."""

    def found(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tally = Tally()
        for part in slices(batches, "text"):
            hashes, begin, end, _, data, _ = _split(part["text"], definition)
            tally.add(hashes, begin, end, data)
            if len(tally) > HELD:
                yield pa.record_batch([tally.strings(), pa.array(tally.counts)], names=["piece", "n"])
                tally = Tally()
        yield pa.record_batch([tally.strings(), pa.array(tally.counts)], names=["piece", "n"])

    def sized(pieces: pa.Array) -> pa.Array:
        data, starts = encoded(pieces)
        hashes = range_hashes(prefix_hashes(data), starts[:-1], starts[1:])
        tokens = [len(x) for x in _tokenizer(definition)[0].encode_batch_fast(pieces.to_pylist(), add_special_tokens=False)]
        return pa.StructArray.from_arrays([pa.array(hashes.view(np.int64)), pa.array(tokens, pa.int64())], ["hash", "tokens"])

    pieces = docs.select("text").mapInArrow(found, "piece string, n long").groupBy("piece").agg(F.sum("n").alias("n"))
    return pieces.select(F.arrow_udf(sized, "hash long, tokens long")("piece").alias("size"), "n").select("size.*", "n")


def count_tokens(docs: DataFrame, definition: str) -> DataFrame:
    """Per row of `docs`: doc_id, n_bytes (of its text in UTF-8) and n_tokens.

    `docs` has doc_id and text; other columns play no part. `definition` is the content of a
    tokenizer file whose pre-tokens follow the byte-level split rule. Special strings in a text
    count as one token each, and none is added. Null and empty texts have 0 bytes and 0 tokens.
    Repeated rows come back as often as they are there; an empty table gives none."""
    sizes = kept(piece_sizes(docs, definition))
    total = sizes.agg(F.sum("n")).head()[0] or 0
    common = sizes.where(F.col("n") * COMMON >= total).select("hash", "tokens").toArrow().sort_by("hash")
    hashes, tokens = common["hash"].to_numpy(), common["tokens"].to_numpy()

    def counted(texts: pa.Array) -> pa.Array:
        out = []
        for part in slices([pa.record_batch([texts], names=["text"])], "text"):
            found, _, _, text, _, known = _split(part["text"], definition)
            found = found.view(np.int64)
            order = np.lexsort([found, text])
            found, text = found[order], text[order]
            new = np.ones(len(found), bool)
            new[1:] = (found[1:] != found[:-1]) | (text[1:] != text[:-1])
            at = np.flatnonzero(new)
            found, text, n = found[at], text[at], np.diff(np.append(at, len(found)))
            place = np.minimum(np.searchsorted(hashes, found), max(len(hashes) - 1, 0))
            held = hashes[place] == found if len(hashes) else np.zeros(len(found), bool)
            known = known + np.bincount(text[held], n[held] * tokens[place[held]], part.num_rows).astype(np.int64)
            offsets = pa.array(np.searchsorted(text[~held], np.arange(part.num_rows + 1)).astype(np.int32))
            rare = [pa.ListArray.from_arrays(offsets, pa.array(x)) for x in (found[~held], n[~held].astype(np.int32))]
            out.append(pa.StructArray.from_arrays([pa.array(known), *rare], ["known", "hash", "n"]))
        return pa.concat_arrays(out) if out else pa.array([], _COUNTED)

    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    # the row number stays the same because the rows are written before it is used
    found = docs.select("doc_id", size.alias("n_bytes"), F.monotonically_increasing_id().alias("row"), F.arrow_udf(counted, "known long, hash array<long>, n array<int>")("text").alias("found"))
    found = kept(found.select("doc_id", "n_bytes", "row", "found.*"))
    rest = found.select("row", F.inline(F.arrays_zip("hash", "n"))).join(sizes.select("hash", "tokens"), "hash")
    rest = rest.groupBy("row").agg(F.sum(F.col("n") * F.col("tokens")).alias("rest"))
    return found.join(rest, "row", "left").select("doc_id", "n_bytes", (F.col("known") + F.coalesce("rest", F.lit(0))).alias("n_tokens"))
