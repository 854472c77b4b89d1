"""A wavelet matrix: ranks and selects over a long sequence of small symbols, in numpy."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

_WORD = 64
_BELOW = np.array([(1 << k) - 1 for k in range(_WORD)], np.uint64)


class _Bits:
    """A bit vector that counts the ones before any place."""

    def __init__(self, bits: np.ndarray) -> None:
        packed = np.packbits(bits, bitorder="little")
        self.words = np.zeros(len(bits) // _WORD + 1, np.uint64)
        self.words.view(np.uint8)[: len(packed)] = packed
        self.before = np.zeros(len(self.words), np.int64)
        np.cumsum(np.bitwise_count(self.words[:-1]), out=self.before[1:])

    def ones(self, ends: np.ndarray) -> np.ndarray:
        word = ends // _WORD
        return self.before[word] + np.bitwise_count(self.words[word] & _BELOW[ends % _WORD])


class WaveletMatrix:
    """Symbols below ``2 ** width``, sorted stably by one bit per level, the highest first.

    A symbol's rank follows its bits through the levels, so it takes ``width``
    counts however long the sequence is. All methods take and return arrays.
    """

    def __init__(self, symbols: np.ndarray, width: int) -> None:
        self.width = width
        self.levels: list[tuple[_Bits, int]] = []
        for bit in reversed(range(width)):
            ones = (symbols >> bit) & 1 == 1
            zeros = symbols[~ones]
            self.levels.append((_Bits(ones), len(zeros)))
            if bit:
                symbols = np.concatenate([zeros, symbols[ones]])

    def rank(self, symbol: int, ends: np.ndarray) -> np.ndarray:
        """How often ``symbol`` stands before each of ``ends``."""
        start = np.zeros(1, np.int64)
        for bit, (ones, zeros) in zip(reversed(range(self.width)), self.levels):
            if symbol >> bit & 1:
                start, ends = zeros + ones.ones(start), zeros + ones.ones(ends)
            else:
                start, ends = start - ones.ones(start), ends - ones.ones(ends)
        return ends - start

    def rank_any(self, symbols: Sequence[int], ends: np.ndarray) -> np.ndarray:
        """How often any of ``symbols`` stands before each of ``ends``."""
        return sum((self.rank(symbol, ends) for symbol in symbols), np.zeros(len(ends), np.int64))

    def after(self, symbols: Sequence[int], counts: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """The least place from ``low`` to ``high`` before which ``symbols`` stand ``counts`` times, else ``high``.

        Found by bisection on the ranks, for all places at once.
        """
        low, high = low.copy(), high.copy()
        while (low < high).any():
            middle = (low + high) // 2
            enough = self.rank_any(symbols, middle) >= counts
            high = np.where(enough, middle, high)
            low = np.where(enough, low, np.minimum(middle + 1, high))
        return low
