"""Hashes of words and word shingles with numpy, for code that runs inside tasks.

A word is a run of bytes other than ASCII white space; A-Z count as a-z.
Hashes have 64 bits and are the same in every process.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np

SPACES = np.zeros(256, bool)
SPACES[[32, *range(9, 14)]] = True
_random = np.random.default_rng(20240229)
_BYTE = _random.integers(0, 2**64, 256, np.uint64)
_BYTE[65:91] = _BYTE[97:123]
_STEP = _random.integers(0, 2**63, 16, np.uint64) * np.uint64(2) + np.uint64(1)
PIECE = 1 << 20


def mix(h: np.ndarray) -> np.ndarray:
    """Spreads every input bit over all 64 output bits (the finalizer of MurmurHash3)."""
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


def _pieces(data: np.ndarray) -> Iterator[np.ndarray]:
    """Cuts at white space about every ``PIECE`` bytes, so that very long texts need little memory."""
    start = 0
    while start < len(data):
        end = start + PIECE
        while end < len(data) and not (gap := np.flatnonzero(SPACES[data[end : end + PIECE]])).size:
            end += PIECE
        end = end + int(gap[0]) if end < len(data) else len(data)
        yield data[start:end]
        start = end


@lru_cache(maxsize=4)
def _powers(base: int, size: int) -> np.ndarray:
    return np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(size - 1, base, np.uint64)]))


def _hash_words(data: np.ndarray) -> np.ndarray:
    """A polynomial of each word's bytes, as a difference of one running sum over all of them."""
    inside = np.zeros(len(data) + 2, bool)
    np.logical_not(SPACES[data], out=inside[1:-1])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    start, end = edges[::2], edges[1::2]
    if not len(start):
        return np.empty(0, np.uint64)
    base, size = int(_STEP[0]), 1 << max(len(data), 1 << 16).bit_length()
    table = _powers if size <= 2 * PIECE else _powers.__wrapped__
    powers, inverse = table(base, size), table(pow(base, -1, 1 << 64), size)
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE[data] * powers[1 : len(data) + 1], out=total[1:])
    return mix((total[end] - total[start]) * inverse[start] + (end - start).astype(np.uint64))


def word_hashes(text: str | None) -> np.ndarray:
    """One hash for each word of ``text``, in order."""
    data = np.frombuffer((text or "").encode("utf-8", "surrogatepass"), np.uint8)
    return np.concatenate([np.empty(0, np.uint64), *map(_hash_words, _pieces(data))])


def shingle_set(words: np.ndarray, size: int) -> np.ndarray:
    """Sorted distinct hashes of runs of ``size`` words; a shorter text is one shingle, an empty one has none."""
    if not len(words):
        return words
    size = min(size, len(words))
    n = len(words) - size + 1
    total = np.full(n, size, np.uint64)
    for i in range(size):
        total = mix(total + words[i : i + n] * _STEP[1 + i % 15])
    return np.unique(total)
