"""Hashed words and word shingles of a text."""

from __future__ import annotations

import numpy as np
import xxhash

_STEP, _MIX = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)


def word_hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def window_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """A 64-bit hash of every ``width`` consecutive words.

    The hash is a polynomial, so that of a long window follows from two halves:
    spans of 1, 2, 4, ... words are joined where ``width`` has a binary one.
    """
    n = len(words) - width + 1
    if n < 1:
        return np.zeros(0, np.uint64)
    span, size, factor = words, 1, _STEP  # hashes of ``size`` words; _STEP to that power
    total, done = np.zeros(n, np.uint64), 0
    with np.errstate(over="ignore"):
        while True:
            if width & size:
                total = total * factor + span[done : done + n]
                done += size
            if done == width:
                break
            span = span[:-size] * factor + span[size:]
            size, factor = 2 * size, factor * factor
    total ^= total >> np.uint64(32)
    total *= _MIX
    return total ^ (total >> np.uint64(29))


def shingle_set(text: str | None, width: int) -> np.ndarray:
    """Sorted distinct shingle hashes of a text, A-Z lower-cased.

    A text of fewer words than ``width`` has its whole sequence as one shingle;
    one without words has none.
    """
    words = word_hashes((text or "").encode().lower().split())
    return np.unique(window_hashes(words, min(width, len(words)) or 1) ^ np.uint64(min(len(words), width)))
