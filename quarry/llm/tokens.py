"""Vectorised words of Arrow text columns: spans, 64-bit hashes and hashes of word windows.

A word is a maximal run of bytes other than space, tab, line feed, vertical tab, form feed and
carriage return. Words never span two texts. A null text has no words, like an empty one.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# An odd multiplier has an inverse modulo 2**64, so any word's hash follows from running sums.
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


class _Powers:
    """Powers of one base modulo 2**64, kept for the longest text seen so far."""

    def __init__(self, base: int):
        self.base, self.held = np.uint64(base), np.ones(1, np.uint64)

    def upto(self, count: int) -> np.ndarray:
        if len(self.held) < count:
            held = np.full(max(count, 1 << 20), self.base)
            held[0] = 1
            self.held = np.multiply.accumulate(held)
        return self.held


_POWERS, _BACK = _Powers(_BASE), _Powers(_INVERSE)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection), so that ranges and remainders are even."""
    x = values.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


@dataclass
class Words:
    """Words of a column of texts, in order.

    ``data`` holds the bytes, ``starts`` and ``ends`` each word's span in it, and ``first[i]`` is
    the number of the first word of text ``i`` (``first[-1]`` counts all words).
    """

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """Number of words per text."""
        return np.diff(self.first)

    @property
    def owner(self) -> np.ndarray:
        """Row of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word's bytes."""
        if not len(self.starts):
            return np.zeros(0, np.uint64)
        size = len(self.data)
        sums = np.zeros(size + 1, np.uint64)
        np.add(self.data, np.uint64(1), out=sums[1:], dtype=np.uint64)
        sums[1:] *= _POWERS.upto(size)[:size]
        np.cumsum(sums, out=sums)
        return mix((sums[self.ends] - sums[self.starts]) * _BACK.upto(size)[self.starts])

    def windows(self, hashes: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        """First word number and hash of every run of ``size`` words inside one text."""
        room = len(hashes) - size + 1
        if room <= 0:
            return np.zeros(0, np.int64), np.zeros(0, np.uint64)
        owner = self.owner
        at = np.flatnonzero(owner[:room] == owner[size - 1 :])
        total = hashes[:room].copy()
        for step in range(1, size):
            total = total * np.uint64(_BASE) + hashes[step : room + step]
        return at, mix(total[at])


def text_bytes(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a text column and the offset at which each text begins; nulls are empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    held = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return held[bounds[0] : bounds[-1]], bounds - bounds[0]


def lowered(data: np.ndarray) -> np.ndarray:
    """The bytes with A-Z in lower case; other letters stay."""
    return np.where((data >= 65) & (data <= 90), data + np.uint8(32), data)


def spans(data: np.ndarray, bounds: np.ndarray, inside: np.ndarray) -> Words:
    """The runs of bytes that are ``inside`` a word, in texts that begin at ``bounds``."""
    begins, stops = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    stops[:-1] &= ~inside[1:]
    # A text's first byte begins a word, and the byte before it ends one, whatever adjoins them.
    edges = bounds[(bounds > 0) & (bounds < len(data))]
    begins[edges] = inside[edges]
    stops[edges - 1] = inside[edges - 1]
    starts = np.flatnonzero(begins)
    return Words(data, starts, np.flatnonzero(stops) + 1, np.searchsorted(starts, bounds))


def words(column: pa.Array | pa.ChunkedArray, lower: bool = False) -> Words:
    """Find the words of every text in ``column``; ``lower`` folds A-Z first."""
    data, bounds = text_bytes(column)
    if lower:
        data = lowered(data)
    return spans(data, bounds, (data != 32) & ((data < 9) | (data > 13)))


def slices(batch: pa.RecordBatch, column: str, limit: int = 1 << 22) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that each piece holds about ``limit`` bytes of text (one text at least)."""
    if not batch.num_rows:
        return
    sizes = pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False)
    ends = np.cumsum(sizes.astype(np.int64))
    begin = 0
    while begin < batch.num_rows:
        before = ends[begin - 1] if begin else 0
        end = max(begin + 1, int(np.searchsorted(ends, before + limit, side="right")))
        yield batch.slice(begin, end - begin)
        begin = end
