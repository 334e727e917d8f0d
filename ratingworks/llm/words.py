"""Words of whole texts as numpy arrays, for operators that hash every word window.

A word is a run of bytes other than the space and the controls tab to carriage
return.  An Arrow column of texts is read in its own buffer, so no Python object
is made per word; a missing text has no words.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cache, cached_property
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SEPARATORS = (0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D)
BASE = 0x9E3779B97F4A7C15  # odd, so that it has an inverse modulo 2**64
WINDOW_BASE = 0xD6E8FEB86659FD93
BLOCK = 1 << 19  # bytes hashed at once; a longer word is hashed by itself


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over the whole range (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


@cache
def _tables() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    values = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(BASE))
    powers = np.cumprod(np.full(BLOCK, BASE, np.uint64))
    inverses = np.cumprod(np.full(BLOCK, pow(BASE, -1, 1 << 64), np.uint64))
    return values, powers, inverses


def slices(batches: Iterable[pa.RecordBatch], limit: int = 8 << 20, column: str = "text") -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each holds about ``limit`` bytes of text at most, or one row."""
    for batch in batches:
        size = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        total, at = np.cumsum(size, dtype=np.int64), 0
        while at < batch.num_rows:
            before = total[at - 1] if at else 0
            upto = max(at + 1, int(np.searchsorted(total, before + limit, "right")))
            yield batch.slice(at, upto - at)
            at = upto


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts end to end, and where each begins (with the end of the last)."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return data[bounds[0] : bounds[-1]], bounds - bounds[0]


@dataclass
class Words:
    """The words of several texts, in order."""

    data: np.ndarray  # bytes of all texts
    bounds: np.ndarray  # where each text begins in data
    start: np.ndarray  # of each word in data
    end: np.ndarray

    @cached_property
    def counts(self) -> np.ndarray:
        """Words per text."""
        return np.diff(np.searchsorted(self.start, self.bounds))

    @cached_property
    def first(self) -> np.ndarray:
        """Index of each text's first word."""
        return np.searchsorted(self.start, self.bounds[:-1])

    @cached_property
    def doc(self) -> np.ndarray:
        """Index of each word's text."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    @cached_property
    def left(self) -> np.ndarray:
        """Words from each word to the end of its text, itself included."""
        return np.repeat(self.first + self.counts, self.counts) - np.arange(len(self.start))

    @cached_property
    def hash(self) -> np.ndarray:
        """A 64-bit hash of each word."""
        values, powers, inverses = _tables()
        out, i = np.empty(len(self.start), np.uint64), 0
        while i < len(out):
            lo = self.start[i]
            j = max(i + 1, int(np.searchsorted(self.end, lo + BLOCK, "right")))
            hi = self.end[j - 1]
            if hi - lo > BLOCK:
                out[i] = int.from_bytes(blake2b(self.data[lo:hi].tobytes(), digest_size=8).digest(), "little")
            else:
                sums = np.zeros(hi - lo + 1, np.uint64)
                np.cumsum(values[self.data[lo:hi]] * powers[: hi - lo], out=sums[1:])
                at = self.start[i:j] - lo
                out[i:j] = (sums[self.end[i:j] - lo] - sums[at]) * inverses[at]
            i = j
        return mix(out)

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Rabin-Karp hash of every ``width`` consecutive words of one text, and the index of its first word."""
        if len(self.hash) < width:
            return np.zeros(0, np.uint64), np.zeros(0, np.int64)
        n = len(self.hash) - width + 1
        rolled = self.hash[:n].copy()
        for j in range(1, width):
            rolled *= np.uint64(WINDOW_BASE)
            rolled += self.hash[j : j + n]
        at = np.flatnonzero(self.left[:n] >= width)
        return mix(rolled[at]), at

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """As :meth:`windows`, but a shorter text is one shingle of all its words."""
        hashes, at = self.windows(width)
        short = self.first[(self.counts > 0) & (self.counts < width)]
        if not len(short):
            return hashes, at
        whole = np.zeros(len(short), np.uint64)
        for j in range(width - 1):
            inside = j < self.left[short]
            word = self.hash[np.minimum(short + j, len(self.hash) - 1)]
            whole = np.where(inside, whole * np.uint64(WINDOW_BASE) + word, whole)
        at = np.concatenate([at, short])
        order = np.argsort(at, kind="stable")
        return np.concatenate([hashes, mix(whole + np.uint64(1))])[order], at[order]


def find_words(data: np.ndarray, bounds: np.ndarray, inside: np.ndarray, cut: np.ndarray | None = None) -> Words:
    """Words are the runs of bytes that are ``inside``, cut where a text begins and before each byte in ``cut``."""
    edge = np.zeros(len(data) + 1, bool)
    if cut is not None:
        edge[:-1] = cut
    edge[bounds] = True
    before = np.concatenate([[False], inside[:-1]])[: len(data)]
    after = np.concatenate([inside[1:], [False]])[: len(data)]
    start = np.flatnonzero(inside & (~before | edge[:-1]))
    end = np.flatnonzero(inside & (~after | edge[1:])) + 1
    return Words(data, bounds, start, end)


def split_words(texts: pa.Array, separators: Iterable[int] = SEPARATORS) -> Words:
    data, bounds = text_bytes(texts)
    inside = np.ones(256, bool)
    inside[list(separators)] = False
    return find_words(data, bounds, inside[data])
