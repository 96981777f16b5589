"""Words of many texts at once, over the UTF-8 bytes of an Arrow column.

A word is a run of bytes other than space, tab, newline, vertical tab, form
feed and carriage return (``[^\\x20\\x09-\\x0D]+``). Words are found and hashed
with array operations on whole batches, so no Python code runs per word.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash

_GAP = np.zeros(256, bool)
_GAP[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32

#: Bytes hashed in one go; arrays of eight times this size are the working memory.
_PIECE = 1 << 18

#: Longer words are hashed one by one: long texts can be made up that have equal polynomial hashes.
_LONG = 64


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers (the finaliser of SplitMix64); one to one."""
    x = np.asarray(x, np.uint64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(base: int, n: int) -> np.ndarray:
    """``base**0 .. base**(n-1)`` modulo 2**64."""
    steps = np.full(n, base, np.uint64)
    steps[:1] = 1
    return np.cumprod(steps, dtype=np.uint64)


class RangeHash:
    """Hashes of ranges of one sequence, equal wherever the same values stand.

    The polynomial hash of any range comes from two prefix sums, so hashing
    overlapping ranges costs the same as hashing the sequence once.
    """

    _BASE = 0x9E3779B97F4A7C15
    _up = powers(_BASE, 1)
    _down = powers(pow(_BASE, -1, 1 << 64), 1)

    def __init__(self, values: np.ndarray):
        n = len(values) + 1
        if len(RangeHash._up) < n:
            RangeHash._up = powers(self._BASE, 2 * n)
            RangeHash._down = powers(pow(self._BASE, -1, 1 << 64), 2 * n)
        self._sums = np.zeros(n, np.uint64)
        np.cumsum(values * self._up[:n - 1], out=self._sums[1:])

    def __call__(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        whole = (self._sums[end] - self._sums[start]) * self._down[start]
        return mix(whole + mix(np.asarray(end - start, np.uint64)))


_BYTE_VALUE = mix(np.arange(1, 257, dtype=np.uint64))


class Words(NamedTuple):
    """``data[start[i]:end[i]]`` is word i; text t has the words ``first[t]`` to ``first[t + 1]``."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word's bytes."""
        out = np.empty(len(self.start), np.uint64)
        i = 0
        while i < len(out):
            base = self.start[i]
            j = max(i + 1, int(np.searchsorted(self.end, base + _PIECE, "right")))
            ranges = RangeHash(_BYTE_VALUE[self.data[base:self.end[j - 1]]])
            out[i:j] = ranges(self.start[i:j] - base, self.end[i:j] - base)
            i = j
        for i in np.flatnonzero(self.end - self.start > _LONG):
            out[i] = xxhash.xxh3_64_intdigest(self.data[self.start[i]:self.end[i]])
        return out

    def joined(self, keep: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The kept words with one space between them: bytes, and where each word and each text starts.

        Word starts are given for kept words only; a text's last word has no space after it.
        """
        keep = np.ones(len(self.start), bool) if keep is None else keep
        start, end = self.start[keep], self.end[keep]
        before = np.concatenate(([0], np.cumsum(keep)))[self.first]
        gap = np.ones(len(start), np.int64)
        gap[before[1:][before[1:] > before[:-1]] - 1] = 0
        size = end - start + gap
        at = np.concatenate(([0], np.cumsum(size)))
        source = np.repeat(start - at[:-1], size) + np.arange(at[-1])
        out = self.data[np.minimum(source, len(self.data) - 1)] if at[-1] else np.empty(0, np.uint8)
        out[(at[1:] - 1)[gap == 1]] = 0x20
        return out, at[:-1], at[before]


def find_words(data: np.ndarray, offsets: np.ndarray, lower: bool = False) -> Words:
    """Words of the texts ``data[offsets[t]:offsets[t + 1]]``; ``lower`` maps A-Z to a-z."""
    inside = ~_GAP[data]
    before = np.zeros(len(data), bool)
    before[1:] = inside[:-1]
    before[offsets[:-1][offsets[:-1] < len(data)]] = False
    after = np.zeros(len(data), bool)
    after[:-1] = inside[1:]
    after[offsets[1:][offsets[1:] > 0] - 1] = False
    start = np.flatnonzero(inside & ~before)
    end = np.flatnonzero(inside & ~after) + 1
    return Words(_LOWER[data] if lower else data, start, end, np.searchsorted(start, offsets))


def text_slices(column: pa.Array, most: int = 1 << 20) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a string column into row ranges of about ``most`` bytes: first row, end row, bytes, offsets.

    A null counts as an empty text. A longer text makes a range of its own.
    """
    texts = column.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1] \
        if len(texts) else np.zeros(1, np.int64)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    row = 0
    while row < len(texts):
        stop = max(row + 1, int(np.searchsorted(offsets, offsets[row] + most, "right")) - 1)
        own = offsets[row:stop + 1]
        yield row, stop, data[own[0]:own[-1]], own - own[0]
        row = stop
