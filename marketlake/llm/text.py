"""Texts of an Arrow batch as flat numpy arrays: UTF-8 bytes, words and hashes of word runs.

All documents of a slice are handled by the same few numpy calls, so the cost per document
is small and memory is bounded by the slice, apart from a single text longer than that.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Bytes of text handled at a time.
SLICE_BYTES = 1 << 20

#: White space of ASCII: the space and the control characters 9 to 13.
WHITE_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])

#: Every ASCII character but letters and digits.
NOT_ALPHANUMERIC = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])

_LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)
_BASE = 0x9E3779B97F4A7C15 | 5
_MASK = (1 << 64) - 1
_INVERSE = pow(_BASE, -1, 1 << 64)
_powers: dict[int, np.ndarray] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits; a bijection of uint64 values."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def _power(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64."""
    held = _powers.get(base)
    if held is None or len(held) < n:
        size = 1 << max(16, (n - 1).bit_length())
        held = np.full(size, base, np.uint64)
        held[0] = 1
        held = np.multiply.accumulate(held)
        if size <= 4 * SLICE_BYTES:
            _powers[base] = held
    return held[:n]


def prefix_hashes(data: np.ndarray) -> np.ndarray:
    """Polynomial hashes of the first 0, 1, 2, ... bytes, for `range_hashes`."""
    summed = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _power(_BASE, len(data)), out=summed[1:])
    return summed


def range_hashes(summed: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hash of the bytes from each `begin` to `end`, wherever in the text they stand."""
    return mix((summed[end] - summed[begin]) * _power(_INVERSE, len(summed))[begin])


def encoded(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts end to end, and where each text starts (one entry more
    than there are texts). A null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null("")
    wide = pa.types.is_large_string(column.type)
    if len(column) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    starts = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset : column.offset + len(column) + 1]
    starts = starts.astype(np.int64)
    flat = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return flat[starts[0] : starts[-1]], starts - starts[0]


def slices(batches: Iterable[pa.RecordBatch], column: str, size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches into runs of rows whose texts hold about `size` bytes together."""
    for batch in batches:
        _, starts = encoded(batch.column(column))
        first, n = 0, batch.num_rows
        while first < n:
            last = int(np.searchsorted(starts, starts[first] + size, side="right")) - 1
            last = min(max(last, first + 1), n)
            yield batch.slice(first, last - first)
            first = last


@dataclass
class Words:
    """Words of several documents: 64-bit hash, byte range and document number of each, and
    per document the number of its first word (one entry more than there are documents)."""

    hashes: np.ndarray
    begin: np.ndarray
    end: np.ndarray
    doc: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def runs(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Hash and first word of each run of n consecutive words of one document."""
        m = len(self.hashes) - n + 1
        if m <= 0:
            return np.zeros(0, np.uint64), np.zeros(0, np.int64)
        h = self.hashes[:m].copy()
        for k in range(1, n):
            h *= np.uint64(0xD6E8FEB86659FD93)
            h += self.hashes[k : k + m]
        at = np.flatnonzero(self.doc[:m] == self.doc[n - 1 :])
        return mix(h[at]), at


def words(data: np.ndarray, starts: np.ndarray, separators: np.ndarray) -> Words:
    """Split texts at `separators` (a mask over byte values) after lowering A to Z.

    Separators are ASCII, so splitting bytes equals splitting characters."""
    n = len(data)
    inside = np.zeros(n + 1, bool)
    np.logical_not(separators[data], out=inside[:n])
    opens, closes = inside[:n].copy(), inside[:n].copy()
    opens[1:] &= ~inside[: n - 1] if n else inside[:0]
    closes &= ~inside[1:]
    edge = starts[1:-1]
    edge = edge[(edge > 0) & (edge < n)]
    opens[edge] = inside[edge]
    closes[edge - 1] = inside[edge - 1]
    begin, end = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    first = np.searchsorted(begin, starts)
    doc = np.repeat(np.arange(len(starts) - 1), np.diff(first))
    return Words(range_hashes(prefix_hashes(_LOWER[data]), begin, end), begin, end, doc, first)


def groups(batches: Iterable[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """Runs of rows with equal `keys` (whole numbers) in batches that are sorted by them."""
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        columns = [batch[k].to_numpy() for k in keys]
        changed = np.zeros(batch.num_rows - 1, bool)
        for c in columns:
            changed |= c[1:] != c[:-1]
        cuts = [0, *(np.flatnonzero(changed) + 1).tolist(), batch.num_rows]
        for begin, end in zip(cuts, cuts[1:]):
            key = tuple(c[begin] for c in columns)
            if held and key != last:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(begin, end - begin))
            last = key
    if held:
        yield pa.Table.from_batches(held)


def cut_out(data: np.ndarray, begin: np.ndarray, end: np.ndarray) -> pa.Array:
    """The texts from each `begin` to `end` in UTF-8 bytes."""
    ends = np.cumsum(end - begin)
    n = int(ends[-1]) if len(ends) else 0
    at = np.arange(n) + np.repeat(begin - np.append(0, ends[:-1]), end - begin)
    offsets = np.append(0, ends).astype(np.int64)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data[at].tobytes())]
    return pa.LargeStringArray.from_buffers(len(begin), buffers[1], buffers[2]).cast(pa.string())


class Tally:
    """Distinct strings with their 64-bit hashes and how often each has occurred."""

    def __init__(self) -> None:
        self.hashes, self.counts, self.number = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.texts: list[pa.Array] = []

    def add(self, hashes: np.ndarray, begin: np.ndarray, end: np.ndarray, data: np.ndarray) -> None:
        """Count the strings from each `begin` to `end` of `data`, which have these hashes."""
        found, at, n = np.unique(hashes, return_index=True, return_counts=True)
        place = np.searchsorted(self.hashes, found)
        held = np.zeros(len(found), bool)
        inside = place < len(self.hashes)
        held[inside] = self.hashes[place[inside]] == found[inside]
        self.counts[place[held]] += n[held]
        new, size = ~held, len(self.hashes)
        self.texts.append(cut_out(data, begin[at[new]], end[at[new]]))
        self.hashes = np.insert(self.hashes, place[new], found[new])
        self.counts = np.insert(self.counts, place[new], n[new])
        self.number = np.insert(self.number, place[new], size + np.arange(new.sum()))

    def __len__(self) -> int:
        return len(self.hashes)

    def strings(self) -> pa.Array:
        """The strings in the order of `hashes`."""
        return pa.concat_arrays(self.texts).take(pa.array(self.number)) if self.texts else pa.array([], pa.string())
