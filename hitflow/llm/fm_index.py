"""A compressed full-text index of word sequences, and matching statistics against it."""

import numpy as np


class FmIndex:
    """FM-index of several sequences, each owned by a document.

    The Burrows-Wheeler transform of the sequences is kept in a wavelet matrix
    of packed bits. Backward search finds the range of all places where a
    pattern occurs, a symbol a step. The smallest owners of blocks of places
    tell whether a document before a given one is among them. Suffixes are
    sorted by their first ``depth`` symbols, so patterns must be shorter.
    """

    #: Places whose smallest owner is tabulated together.
    _BLOCK = 16

    def __init__(self, sequences: list[np.ndarray], owners: np.ndarray, depth: int = 128):
        size = np.array([len(s) for s in sequences])
        n = int((size + 1).sum())
        text = np.zeros(n, np.int64)  # 0 ends each sequence
        inside = np.ones(n, bool)
        inside[np.cumsum(size + 1) - 1] = False
        self.symbols, codes = np.unique(np.concatenate(sequences), return_inverse=True)
        text[inside] = codes + 1

        order = self._sorted_suffixes(text, depth)
        transform = text[order - 1]
        bits = max(1, int(len(self.symbols)).bit_length())
        self._levels = []
        left = transform
        for level in range(bits - 1, -1, -1):
            bit = (left >> level) & 1
            packed = np.packbits(np.append(bit.astype(np.uint8), np.zeros(64 - n % 64, np.uint8)), bitorder="little")
            packed = packed.view("<u8")
            before = np.concatenate(([0], np.cumsum(np.bitwise_count(packed)))).astype(np.int32)
            self._levels.append((level, packed, before, n - int(before[-1])))
            left = np.concatenate((left[bit == 0], left[bit == 1]))
        every = np.arange(len(self.symbols) + 1)
        smaller = np.concatenate(([0], np.cumsum(np.bincount(transform, minlength=len(every)))[:-1]))
        self._shift = np.zeros(len(every), np.int32)
        self._shift = (smaller - self._follow(every, np.zeros(len(every), np.int64))).astype(np.int32)

        self._owners, rank = np.unique(owners, return_inverse=True)
        self._owner = np.repeat(rank.astype(np.min_scalar_type(len(self._owners))), size + 1)[order]
        blocks = n // self._BLOCK
        lowest = self._owner[:blocks * self._BLOCK].reshape(blocks, self._BLOCK).min(axis=1)
        self._lowest = [lowest]  # of 1, 2, 4, ... blocks from each one on
        while (span := 1 << len(self._lowest)) <= blocks:
            last = self._lowest[-1]
            self._lowest.append(np.minimum(last[:blocks - span + 1], last[span // 2:span // 2 + blocks - span + 1]))
        self.size = n

    @staticmethod
    def _sorted_suffixes(text: np.ndarray, depth: int) -> np.ndarray:
        rank, step = text, 1
        while True:
            after = np.zeros(len(rank), np.int64)
            after[:-step] = rank[step:] + 1
            key = rank * (len(rank) + 2) + after
            order = np.argsort(key)
            sorted_key = key[order]
            rank = np.empty(len(key), np.int64)
            rank[order] = np.cumsum(np.concatenate(([0], sorted_key[1:] != sorted_key[:-1])))
            step *= 2
            if step >= min(depth, len(rank)):
                return order

    def _follow(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Map places in the transform to places among the suffixes that start with ``symbol``."""
        for level, packed, before, zeros in self._levels:
            word = at >> 6
            ones = before[word] + np.bitwise_count(packed[word] & ((np.uint64(1) << (at & 63).astype(np.uint64))
                                                                   - np.uint64(1)))
            at = np.where((symbol >> level) & 1, zeros + ones, at - ones)
        return at + self._shift[symbol]

    def extend(self, symbol: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ranges of the patterns with ``symbol`` put before them."""
        both = self._follow(np.concatenate((symbol, symbol)), np.concatenate((low, high)))
        return both[:len(low)], both[len(low):]

    def first_owner(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """Smallest owner in each non-empty range."""
        near = np.arange(self._BLOCK)[:, None]
        out = np.minimum(self._owner[np.minimum(low + near, high - 1)].min(axis=0),
                         self._owner[np.maximum(high - 1 - near, low)].min(axis=0))
        first, last = -(-low // self._BLOCK), high // self._BLOCK
        level = np.frexp(np.maximum(last - first, 0).astype(np.float64))[1] - 1
        for k in np.unique(level[last > first]):
            own = (level == k) & (last > first)
            between = np.minimum(self._lowest[k][first[own]], self._lowest[k][last[own] - (1 << int(k))])
            out[own] = np.minimum(out[own], between)
        return self._owners[out]

    @property
    def nbytes(self) -> int:
        """Memory of the index."""
        levels = sum(packed.nbytes + before.nbytes for _, packed, before, _ in self._levels)
        return levels + sum(x.nbytes for x in (self.symbols, self._shift, self._owners, self._owner, *self._lowest))

    def encode(self, words: np.ndarray) -> np.ndarray:
        """Symbols of words; -1 if a word isn't in the index."""
        at = np.minimum(np.searchsorted(self.symbols, words), len(self.symbols) - 1)
        return np.where(self.symbols[at] == words, at + 1, -1)


def earlier_matches(index: FmIndex, sequences: list[np.ndarray], owners: np.ndarray,
                    least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where the sequences match text of smaller owners over ``least`` words or more.

    Returns sequence, first and last start of ranges of matching windows of
    ``least`` words. All sequences are searched side by side. A search runs
    backward from the end of the last window not yet judged, or of the first
    one, until no earlier owner has the match. That settles every window which
    the match holds or which holds the failure.
    """
    size = np.array([len(s) for s in sequences])
    base = np.concatenate(([0], np.cumsum(size)[:-1]))
    text = index.encode(np.concatenate(sequences))
    live = np.flatnonzero(size >= least)
    first, last = np.zeros(len(live), np.int64), size[live] - least
    from_first, sure = np.zeros(len(live), bool), np.zeros(len(live), bool)
    at = last + least
    low, high = np.zeros(len(live), np.int64), np.full(len(live), index.size)
    found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    while len(live):
        symbol = text[base[live] + at - 1]
        new_low, new_high = index.extend(np.maximum(symbol, 0), low, high)
        good = np.flatnonzero((symbol > 0) & (new_high > new_low))
        good = good[index.first_owner(new_low[good], new_high[good]) < owners[live[good]]]
        low[good], high[good] = new_low[good], new_high[good]
        at[good] -= 1
        stopped = np.ones(len(live), bool)
        stopped[good] = at[good] == first[good]
        ends = np.flatnonzero(stopped)
        if not len(ends):
            continue
        whole = np.zeros(len(live), bool)
        whole[good] = True
        left, right = ends[from_first[ends]], ends[~from_first[ends]]

        hit = left[whole[left]]
        found.append((live[hit], first[hit], first[hit]))
        first[left] = np.where(whole[left], first[left] + 1, at[left])
        sure[hit] = True

        hit = right[at[right] <= last[right]]
        found.append((live[hit], at[hit], last[hit]))
        last[right] = np.minimum(at[right], last[right]) - 1

        from_first[ends] = ~from_first[ends] & ~sure[ends]
        at[ends] = np.where(from_first[ends], first[ends], last[ends]) + least
        low[ends], high[ends] = 0, index.size
        keep = first <= last
        if not keep.all():
            live, first, last, from_first, sure, at, low, high = (
                x[keep] for x in (live, first, last, from_first, sure, at, low, high))
    return tuple(np.concatenate(x) for x in zip(*found)) if found else (np.empty(0, np.int64),) * 3
