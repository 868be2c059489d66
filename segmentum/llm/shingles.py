"""Hashed word shingles of a text, in numpy."""

from __future__ import annotations

from functools import lru_cache

import numpy as np

_LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
_IN_WORD = np.ones(256, bool)
_IN_WORD[[9, 10, 11, 12, 13, 32]] = False
# An odd number, so that its powers have inverses modulo 2^64.
_BASE = 0x9E3779B97F4A7C15


@lru_cache(maxsize=4)
def _powers(bits: int, base: int) -> np.ndarray:
    """base^0 ... base^(2^bits - 1) modulo 2^64."""
    powers = np.ones(1, np.uint64)
    for doubled in range(bits):
        powers = np.concatenate([powers, powers * np.uint64(pow(base, 1 << doubled, 1 << 64))])
    return powers


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit numbers over all bits."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def word_hashes(text: str) -> np.ndarray:
    """A 64-bit hash of every word, A-Z taken as a-z.

    A word is a polynomial in its bytes: a difference of two running sums, moved to the
    same power for all words.
    """
    data = np.frombuffer(text.encode().translate(_LOWER), np.uint8)
    edges = np.flatnonzero(np.diff(_IN_WORD[data], prepend=False, append=False))
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return np.zeros(0, np.uint64)
    bits = max(12, int(len(data)).bit_length())
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(data * _powers(bits, _BASE)[:len(data)], out=sums[1:])
    inverse = _powers(bits, pow(_BASE, -1, 1 << 64))
    words = (sums[ends] - sums[starts]) * inverse[starts]
    return mixed(words + (ends - starts).astype(np.uint64))


def shingle_set(text: str | None, size: int) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``size`` words.

    Fewer words are one run of their own; without words the set is empty.
    """
    words = word_hashes(text or "")
    if not len(words):
        return words
    size = min(size, len(words))
    runs = np.zeros(len(words) - size + 1, np.uint64)
    for i in range(size):
        runs = mixed(runs + words[i:i + len(runs)])
    return np.unique(runs)
