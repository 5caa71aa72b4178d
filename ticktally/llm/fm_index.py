"""A compressed full-text index over sequences of words, searched backwards."""

from __future__ import annotations

import numpy as np

from ticktally.llm.arrow import offsets_of, ragged


class WaveletMatrix:
    """Counts of a symbol before any position, from one packed bit per symbol and level."""

    def __init__(self, symbols: np.ndarray, size: int) -> None:
        self.depth = max(1, int(size - 1).bit_length())
        self.levels = []
        for level in range(self.depth - 1, -1, -1):
            bits = (symbols >> level) & 1
            packed = np.packbits(np.pad(bits.astype(np.uint8), (0, 64 - len(bits) % 64)), bitorder="little").view("<u8")
            before = np.r_[0, np.cumsum(np.bitwise_count(packed), dtype=np.int64)].astype(np.int32)
            zeros = len(bits) - int(bits.sum())
            self.levels.append((level, packed, before, zeros))
            symbols = np.concatenate([symbols[bits == 0], symbols[bits == 1]])
        self.begin = self._down(np.arange(size), np.zeros(size, np.int64))

    def _down(self, symbols: np.ndarray, places: np.ndarray) -> np.ndarray:
        for level, packed, before, zeros in self.levels:
            word = places >> 6
            below = (np.uint64(1) << (places & 63).astype(np.uint64)) - np.uint64(1)
            ones = before[word] + np.bitwise_count(packed[word] & below)
            places = np.where((symbols >> level) & 1 == 1, zeros + ones, places - ones)
        return places

    def rank(self, symbols: np.ndarray, places: np.ndarray) -> np.ndarray:
        """How often each symbol occurs before each place."""
        return self._down(symbols, places) - self.begin[symbols]


class FmIndex:
    """Finds how often runs of up to ``length`` words occur in a collection of passages.

    Suffixes are sorted by their first ``length`` words only, which is all that such runs need.
    """

    def __init__(self, words: np.ndarray, sizes: np.ndarray, length: int) -> None:
        self.length = length
        ends = np.cumsum(sizes + 1)
        self.starts = ends - sizes - 1
        self.sizes = sizes
        symbols, numbers = np.unique(words, return_inverse=True)
        text = np.zeros(int(ends[-1]), np.int64)
        text[ragged(self.starts, sizes)] = numbers + 1
        self.text = text
        rank, size = self.text, 1
        while 2 * size < length:
            rank, size = self._longer_ranks(rank, size), 2 * size
        shorter, longer = (self._longer_ranks(rank, x - size) if x > size else rank for x in (length - 1, length))
        order = np.argsort(longer, kind="stable")
        self.borders = np.r_[np.flatnonzero(np.diff(shorter[order], prepend=-1)), len(text)]
        self.matrix = WaveletMatrix(text[order - 1], len(symbols) + 1)
        self.first = offsets_of(np.bincount(text, minlength=len(symbols) + 1))[:-1]

    def _longer_ranks(self, rank: np.ndarray, step: int) -> np.ndarray:
        """Rank of each place by its words up to ``step`` further than in ``rank``."""
        after = np.r_[rank[step:], np.zeros(min(step, len(rank)), np.int64)][: len(rank)]
        return np.unique(rank * (int(rank.max()) + 1) + after, return_inverse=True)[1]

    def repeated_runs(self, passages: np.ndarray) -> np.ndarray:
        """Places in these passages where a run of ``length`` words starts that also starts elsewhere.

        All passages are matched at once from their last word to their first. The interval of the
        current run is widened to drop its last word whenever it has the full length.
        """
        order = passages[np.argsort(-self.sizes[passages], kind="stable")]
        ends, sizes = (self.starts + self.sizes)[order], self.sizes[order]
        low, high = np.zeros(len(order), np.int64), np.full(len(order), len(self.text))
        found = [np.zeros(0, np.int64)]
        for step in range(int(sizes.max(initial=0))):
            live = int(np.searchsorted(-sizes, -step, "left"))
            low, high, place = low[:live], high[:live], ends[:live] - 1 - step
            if step >= self.length:
                group = np.searchsorted(self.borders, low, "right")
                low, high = self.borders[group - 1], self.borders[group]
            symbol = self.text[place]
            low = self.first[symbol] + self.matrix.rank(symbol, low)
            high = self.first[symbol] + self.matrix.rank(symbol, high)
            if step + 1 >= self.length:
                found.append(place[high - low > 1])
        return np.concatenate(found)
