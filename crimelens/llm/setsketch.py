"""SetSketch registers of shingle sets: merging, likelihood estimates and set comparison.

Register i of a set holds the least exponential hash value of its elements, rounded down
on an exponential scale: floor(1 - log_BASE(min)). Registers of a union are the larger
registers of its parts, and equal registers become likelier as two sets grow alike.
"""

from __future__ import annotations

import numpy as np

from crimelens.llm import words as w

BASE = 1.001
RATE = 20.0
TOP = 65535
BLOCK = 1 << 12

_rng = np.random.Generator(np.random.PCG64(20))
_FACTORS = _rng.integers(1 << 31, 1 << 32, 1024, dtype=np.uint32) | np.uint32(1)
_SHIFTS = _rng.integers(0, 1 << 32, 1024, dtype=np.uint32)


def registers(elements: np.ndarray, size: int) -> np.ndarray:
    """`size` registers (at most 1024) of a set of 64-bit hashes; all zero for the empty set."""
    if not len(elements):
        return np.zeros(size, np.uint16)
    x = (elements >> np.uint64(32)).astype(np.uint32)
    least = np.full(size, 0xFFFFFFFF, np.uint32)
    for at in range(0, len(x), BLOCK):
        values = x[at:at + BLOCK] * _FACTORS[:size, None]
        values += _SHIFTS[:size, None]
        np.minimum(least, values.min(axis=1), out=least)
    spread = -np.log1p(-(least + 0.5) / 2.0**32) / RATE
    return np.clip(np.floor(1 - np.log(spread) / np.log(BASE)), 0, TOP).astype(np.uint16)


def merge(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Registers of the union of two sets."""
    return np.maximum(a, b)


def _likelihood(j, more, less, same, u, v):
    """Log-likelihood of similarity j, from how many registers are greater, less and equal; u and v: shares of the set sizes."""
    part = lambda x: -np.log1p(-np.clip(x, 1e-12, 1) * (BASE - 1) / BASE) / np.log(BASE)
    p, q = part(u - v * j), part(v - u * j)
    return more * np.log(p) + less * np.log(q) + same * np.log(np.clip(1 - p - q, 1e-12, 1))


def _counts(a: np.ndarray, b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray) -> tuple:
    more, less = (a > b).sum(axis=-1), (a < b).sum(axis=-1)
    u = size_a / (size_a + size_b)
    return more, less, b.shape[-1] - more - less, u, 1 - u


def estimate(a: np.ndarray, b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray) -> np.ndarray:
    """Likeliest Jaccard similarity of each pair of sets, of which `a` and `b` hold a row of registers.

    The likelihood is concave in the similarity, so a ternary search finds its top.
    """
    known = _counts(a, b, size_a, size_b)
    u, v = known[3:]
    low, high = np.zeros(len(u)), np.minimum(u / v, v / u)
    for _ in range(30):
        third = (high - low) / 3
        left = _likelihood(low + third, *known) < _likelihood(high - third, *known)
        low, high = np.where(left, low + third, low), np.where(left, high, high - third)
    return (low + high) / 2


def reaches(a: np.ndarray, b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray, least: float) -> np.ndarray:
    """Whether the estimate is at least `least`: whether the likelihood still rises there."""
    known = _counts(a, b, size_a, size_b)
    return _likelihood(least + 1e-4, *known) >= _likelihood(least, *known)


def bands(sketch: np.ndarray, rows: int) -> np.ndarray:
    """A 64-bit key for each band of `rows` neighbouring registers; keys of different bands differ."""
    parts = sketch.reshape(-1, rows).astype(np.uint64)
    key = np.arange(len(parts), dtype=np.uint64)
    for k in range(rows):
        key = w.mix(key * w.BASE + parts[:, k] + np.uint64(1))
    return key
