"""Byte-level byte-pair encoding of texts by a public vocabulary of merge ranks, and back.

A text is cut into pre-tokens, and in each the adjacent pair with the lowest rank is merged
until no pair has a rank. The pairs wait in a queue with one bucket per rank. A bitmap in
three levels marks the buckets in use, so finding the lowest rank takes three find-first-set
steps however long the pre-token. Pre-tokens don't affect each other, so all new ones of a
slice share one queue and each bucket is merged at once.
"""

from __future__ import annotations

import base64
from collections.abc import Iterable
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

from marketlake.llm.text import slices

#: The split pattern published with the vocabulary.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Pre-tokens that a worker remembers at most; then it starts anew.
REMEMBERED = 300_000
#: Bytes of text cut at a time. A worker keeps the memory that the pieces of one slice took.
SLICE_BYTES = 1 << 20
_NONE = 1 << 30


class RankQueue:
    """Positions waiting by rank; `pop` gives the lowest rank in use and its positions."""

    def __init__(self) -> None:
        self.buckets: dict[int, list[int]] = {}
        self.top, self.middle, self.low = 0, [0] * 64, [0] * 4096

    def push(self, rank: int, positions: list[int]) -> None:
        held = self.buckets.get(rank)
        if held is not None:
            held += positions
            return
        self.buckets[rank] = positions
        self.low[rank >> 6] |= 1 << (rank & 63)
        self.middle[rank >> 12] |= 1 << (rank >> 6 & 63)
        self.top |= 1 << (rank >> 12)

    def pop(self) -> tuple[int, list[int]]:
        a = (self.top & -self.top).bit_length() - 1
        b = a << 6 | (self.middle[a] & -self.middle[a]).bit_length() - 1
        rank = b << 6 | (self.low[b] & -self.low[b]).bit_length() - 1
        self.low[b] &= self.low[b] - 1
        if not self.low[b]:
            self.middle[a] &= self.middle[a] - 1
            if not self.middle[a]:
                self.top &= self.top - 1
        return rank, self.buckets.pop(rank)


class Vocabulary:
    """Tokens by rank, and the rank of each pair of tokens that merges into a third.

    A merge joins two tokens of lower rank, as in every trained vocabulary."""

    def __init__(self, lines: bytes):
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines.splitlines()) if token}
        if max(ranks.values()) >= 1 << 18:
            raise ValueError("ranks must be below 262,144")
        self.tokens = [b""] * (max(ranks.values()) + 1)
        pairs = []
        for token, rank in ranks.items():
            self.tokens[rank] = token
            for cut in range(1, len(token)):
                left, right = ranks.get(token[:cut], _NONE), ranks.get(token[cut:], _NONE)
                if left < rank and right < rank:
                    pairs.append((left << 18 | right, rank))
        self.of_byte = np.array([ranks[bytes([b])] for b in range(256)], np.int64)
        pairs.sort()
        self.keys = np.array([k for k, _ in pairs] + [_NONE << 18])
        self.merged = np.array([r for _, r in pairs] + [_NONE])
        self.bytes = pa.array(self.tokens, pa.binary())
        self.remembered: dict[str, bytes] = {}

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left << 18 | right
        at = np.searchsorted(self.keys, keys)
        return np.where(self.keys[at] == keys, self.merged[at], _NONE)

    def merge(self, pieces: list[bytes]) -> list[bytes]:
        """Token ids of each non-empty piece as packed 32-bit integers."""
        flat = np.frombuffer(b"".join(pieces), np.uint8)
        n = len(flat)
        bounds = np.cumsum([0, *map(len, pieces)])
        # position n stands for "no neighbour"; its token forms no pair
        token = np.append(self.of_byte[flat], (1 << 18) - 1)
        after, before = np.arange(1, n + 2), np.arange(-1, n)
        after[n] = before[n] = n
        after[bounds[1:] - 1] = n
        before[bounds[:-1]] = n
        rank = self._ranks(token, token[after])
        rank[n] = _NONE
        queue = RankQueue()

        def wait(at: np.ndarray) -> None:
            at = at[rank[at] < _NONE]
            if len(at) > 16:
                at = at[np.argsort(rank[at], kind="stable")]
                ranks = rank[at]
                cuts = np.flatnonzero(ranks[1:] != ranks[:-1]) + 1
                held, ends = at.tolist(), [*cuts.tolist(), len(at)]
                begin = 0
                for r, end in zip(ranks[np.r_[0, cuts]].tolist(), ends):
                    queue.push(r, held[begin:end])
                    begin = end
            else:
                for r, p in zip(rank[at].tolist(), at.tolist()):
                    queue.push(r, [p])

        wait(np.arange(n))
        while queue.top:
            lowest, waiting = queue.pop()
            at = np.array(waiting)
            at = at[rank[at] == lowest]  # others are stale: one of their tokens has been merged
            if len(at) > 1:
                at.sort()
                at = at[np.append(True, at[1:] != at[:-1])]
                touching = after[at[:-1]] == at[1:]
                if touching.any():  # of overlapping pairs in a row, the first, third, ... merge
                    opens = np.r_[True, ~touching]
                    into = np.arange(len(at)) - np.flatnonzero(opens)[np.cumsum(opens) - 1]
                    at = at[into % 2 == 0]
            if not len(at):
                continue
            gone = after[at]
            right = after[gone]
            token[at] = lowest
            after[at] = right
            before[right] = at
            before[n] = n
            rank[gone] = _NONE
            left = before[at]
            changed = np.concatenate([at, left[left < n]])
            rank[changed] = self._ranks(token[changed], token[after[changed]])
            wait(changed)
            token[gone] = -1
        alive = np.flatnonzero(token[:n] >= 0)
        packed = token[alive].astype(np.int32).tobytes()
        ends = (4 * np.searchsorted(alive, bounds)).tolist()
        return [packed[a:b] for a, b in zip(ends, ends[1:])]

    def encode(self, texts: Iterable[str]) -> list[bytes]:
        """Token ids of each text as packed 32-bit integers."""
        cut = [_split(text) for text in texts]
        new = list(set().union(*cut).difference(self.remembered))
        if len(self.remembered) + len(new) > REMEMBERED:
            self.remembered = {}
            new = list(set().union(*cut))
        if new:
            self.remembered |= zip(new, self.merge([piece.encode() for piece in new]))
        return [b"".join(map(self.remembered.__getitem__, pieces)) for pieces in cut]


_split = regex.compile(PATTERN).findall


@lru_cache(maxsize=2)
def vocabulary(lines: bytes) -> Vocabulary:
    return Vocabulary(lines)


def read_ranks(path: str) -> bytes:
    """The lines of a vocabulary file, each a token in base 64 and its rank. They are read once
    here and sent to the tasks, so only the caller needs the file."""
    with open(path, "rb") as file:
        return file.read()


def _encoded(texts: pa.Array, ranks: bytes) -> pa.Array:
    out = []
    for part in slices([pa.record_batch([texts.fill_null("")], names=["text"])], "text", SLICE_BYTES):
        packed = vocabulary(ranks).encode(part["text"].to_pylist())
        offsets = np.cumsum([0, *map(len, packed)]) // 4
        ids = pa.array(np.frombuffer(b"".join(packed), np.int32))
        out.append(pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), ids))
    return pa.concat_arrays(out) if out else pa.array([], pa.list_(pa.int32()))


def _decoded(arrays: pa.Array, ranks: bytes) -> pa.Array:
    """The bytes of all tokens are laid end to end once; each text is a stretch of them."""
    ids, lengths = arrays.flatten(), arrays.value_lengths().fill_null(0).to_numpy()
    found = vocabulary(ranks).bytes.take(ids)
    ends = np.frombuffer(found.buffers()[1], np.int32)[found.offset : found.offset + len(found) + 1]
    offsets = ends[np.append(0, np.cumsum(lengths))] if len(found) else np.zeros(len(arrays) + 1, np.int32)
    present = arrays.is_valid()
    texts = pa.Array.from_buffers(pa.binary(), len(arrays), [None, pa.py_buffer(np.ascontiguousarray(offsets)), found.buffers()[2]])
    return texts if not arrays.null_count else pc.if_else(present, texts, pa.scalar(None, pa.binary()))


def encode(text: Column | str, ranks: bytes) -> Column:
    """Token ids of each whole text, as an array of integers. Null and empty texts have none."""
    return F.arrow_udf(lambda texts: _encoded(texts, ranks), "array<int>")(text)


def decode(ids: Column | str, ranks: bytes) -> Column:
    """The UTF-8 bytes that each array of token ids stands for. Null has none."""
    return F.arrow_udf(lambda arrays: _decoded(arrays, ranks), "binary")(ids)


def encode_and_decode(text: Column | str, ranks: bytes) -> Column:
    """A struct of `ids`, as by `encode`, and `decoded`, the bytes that they stand for. Each text is
    encoded once, which two calls on the same text don't promise."""

    def both(texts: pa.Array) -> pa.Array:
        ids = _encoded(texts, ranks)
        return pa.StructArray.from_arrays([ids, _decoded(ids, ranks)], ["ids", "decoded"])

    return F.arrow_udf(both, "ids array<int>, decoded binary")(text)
