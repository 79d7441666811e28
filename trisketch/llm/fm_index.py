"""A compressed full-text index of a sequence of numbers, searched from the end of a pattern to its start.

The index holds the Burrows-Wheeler transform of the sequence as a wavelet tree
in its matrix layout: one row of bits for each bit of a symbol.  All searches
run side by side, one numpy step for each symbol.
"""

from __future__ import annotations

import numpy as np


class FmIndex:
    """Index of ``text``, symbols from 0 on, for patterns of up to ``depth`` symbols; ``depth`` is at least 2."""

    def __init__(self, text: np.ndarray, depth: int):
        size = len(text)
        rank, width = text.astype(np.int64), 1
        while 2 * width < depth:
            rank = self._ranked(self._pairs(rank, width))
            width *= 2
        order = np.argsort(self._pairs(rank, depth - width), kind="stable")
        shorter = self._pairs(rank, depth - 1 - width)[order]
        new = np.flatnonzero(np.append(True, shorter[1:] != shorter[:-1]))
        group = np.cumsum(np.bincount(new, minlength=size)) - 1
        self.first, self.last = new[group], np.append(new[1:], size)[group]
        self.size, self.levels = size, []
        symbols = int(text.max()) + 1
        left = text[order - 1]
        for bit in reversed(range(max(1, (symbols - 1).bit_length()))):
            ones = left >> bit & 1 == 1
            packed = np.packbits(np.append(ones, np.zeros(64 - size % 64, dtype=bool)), bitorder="little").view("<u8")
            before = np.append(0, np.cumsum(np.bitwise_count(packed), dtype=np.int64)[:-1])
            self.levels.append((bit, packed, before, size - int(ones.sum())))
            left = np.concatenate([left[~ones], left[ones]])
        starts = np.append(0, np.cumsum(np.bincount(text, minlength=symbols))[:-1])
        self.offset = starts - self._descend(np.arange(symbols), np.zeros(symbols, dtype=np.int64))

    @staticmethod
    def _pairs(rank: np.ndarray, distance: int) -> np.ndarray:
        """One number for the rank at each place and the one at a distance after it."""
        later = np.append(rank[distance:] + 1, np.zeros(min(distance, len(rank)), dtype=np.int64))
        return rank * (len(rank) + int(rank.max()) + 2) + later

    @staticmethod
    def _ranked(values: np.ndarray) -> np.ndarray:
        return np.unique(values, return_inverse=True)[1]

    def _descend(self, symbol: np.ndarray, place: np.ndarray) -> np.ndarray:
        """Where a place ends up below the last row of bits, if it follows the bits of a symbol."""
        for bit, packed, before, zeros in self.levels:
            word = place >> 6
            mask = (np.uint64(1) << (place & 63).astype(np.uint64)) - np.uint64(1)
            ones = before[word] + np.bitwise_count(packed[word] & mask)
            place = np.where(symbol >> bit & 1 == 1, zeros + ones, place - ones)
        return place

    def extend(self, low: np.ndarray, high: np.ndarray, symbol: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The occurrences of patterns, as ranges of the sorted suffixes, after a symbol is put in front of each."""
        both = self._descend(np.concatenate([symbol, symbol]), np.concatenate([low, high])) + np.tile(self.offset[symbol], 2)
        return both[: len(low)], both[len(low) :]

    def shorten(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The occurrences of patterns of ``depth`` symbols after the last one is taken away."""
        return self.first[low], self.last[high - 1]


def occurrences(index: FmIndex, text: np.ndarray, starts: np.ndarray, lengths: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(part, place, n)``: how often each stretch of ``depth`` symbols in some parts of the indexed text occurs in all of it.

    These are the matching statistics of the parts, cut off at ``depth``.
    """
    order = np.argsort(-lengths, kind="stable")
    low, high = np.zeros(len(order), dtype=np.int64), np.full(len(order), index.size, dtype=np.int64)
    found = []
    for done in range(int(lengths.max(initial=0))):
        order = order[: np.searchsorted(-lengths[order], -done, side="left")]
        low, high = low[: len(order)], high[: len(order)]
        if done >= depth:
            low, high = index.shorten(low, high)
        place = lengths[order] - 1 - done
        low, high = index.extend(low, high, text[starts[order] + place])
        if done >= depth - 1:
            found.append((order, place, high - low))
    if not found:
        return (np.zeros(0, dtype=np.int64),) * 3
    return tuple(np.concatenate(column) for column in zip(*found))
