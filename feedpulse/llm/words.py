"""Stable 64-bit codes of words and word windows, for numpy."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from xxhash import xxh3_64_intdigest

_KEPT_WORDS = 300_000
_FACTORS = np.array([pow(0x9E3779B97F4A7C15, k, 1 << 64) | 1 for k in range(1, 17)], np.uint64)


class WordCodes(dict):
    """Codes of UTF-8 words; the words seen so far are kept up to a bound."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= _KEPT_WORDS:
            self.clear()
        code = self[word] = xxh3_64_intdigest(word)
        return code

    def of(self, words: Sequence[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def mixed(codes: np.ndarray) -> np.ndarray:
    """The same codes with their bits spread evenly."""
    codes = (codes ^ (codes >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return codes ^ (codes >> np.uint64(29))


def window_codes(codes: np.ndarray, width: int) -> np.ndarray:
    """A code for each run of ``width`` neighbouring words; for fewer words, one for them all."""
    width = min(width, len(codes))
    if not width:
        return codes
    runs = len(codes) - width + 1
    total = np.full(runs, width, np.uint64)
    for k in range(width):
        total += codes[k : k + runs] * _FACTORS[k]
    return mixed(total)
