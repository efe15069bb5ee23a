"""Vectorised keys of words, and tables that map 64-bit keys to values."""

from __future__ import annotations

import numpy as np

_rng = np.random.default_rng(20240229)
LETTER_KEYS = _rng.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
BASE = np.uint64(0x9E3779B97F4A7C15 | 3)
BASE_INVERSE = np.uint64(pow(int(BASE), -1, 2**64))


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


class SpanKeys:
    """Keys of any spans of one byte array: equal spans have equal keys, different ones differ but for 64-bit chance."""

    def __init__(self, data: np.ndarray):
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(LETTER_KEYS[data] * powers(BASE, len(data)), out=self.sums[1:])
        self.back = powers(BASE_INVERSE, len(data) + 1)

    def keys(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mixed((self.sums[end] - self.sums[start]) * self.back[start])


class KeyTable:
    """Finds sorted, distinct keys by a direct-addressed guess, and by search where two keys share a place."""

    def __init__(self, keys: np.ndarray):
        self.keys = keys
        self.bits = np.uint64(64 - max(8, int(2 * len(keys)).bit_length()))
        self.place = np.zeros(1 << (64 - int(self.bits)), np.int32)
        self.place[self._guess(keys)] = np.arange(len(keys))

    def _guess(self, keys: np.ndarray) -> np.ndarray:
        return (keys * BASE) >> self.bits

    def find(self, wanted: np.ndarray) -> np.ndarray:
        """The index of each wanted key; all of them must be in the table."""
        at = self.place[self._guess(wanted)]
        other = np.flatnonzero(self.keys[at] != wanted)
        at[other] = np.searchsorted(self.keys, wanted[other])
        return at


def pack_sorted(keys: np.ndarray) -> bytes:
    """Sorted keys as differences, which compress better."""
    return np.diff(keys, prepend=np.uint64(0)).tobytes()


def unpack_sorted(data: bytes) -> np.ndarray:
    return np.cumsum(np.frombuffer(data, np.uint64), dtype=np.uint64)


def merge_counts(keys: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The distinct keys of several lists in order, with the sums of their counts."""
    if not keys:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    every, count = np.concatenate(keys), np.concatenate(counts)
    order = np.argsort(every, kind="stable")
    every, count = every[order], count[order]
    first = np.flatnonzero(np.r_[True, every[1:] != every[:-1]][:len(every)])
    return every[first], np.add.reduceat(count, first) if len(first) else count
