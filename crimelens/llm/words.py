"""Words of UTF-8 text as NumPy arrays: spans, 64-bit hashes and shingle hashes.

A word is a longest run of bytes other than space and 0x09-0x0D, so every other
character, Unicode spaces included, belongs to a word. Texts are taken in slices of
about `SLICE_BYTES`, which bounds the scratch arrays whatever the size of an Arrow batch;
a single longer text forms a slice of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20
BASE = np.uint64(0x9E3779B97F4A7C15)

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32


class Words(NamedTuple):
    """Words of the texts `first` to `first + len(counts)` of a batch, in order."""

    first: int
    counts: np.ndarray  # words in each text
    data: np.ndarray  # the texts' bytes, one after the other
    starts: np.ndarray  # first byte of each word in `data`
    ends: np.ndarray  # byte after each word

    @property
    def bounds(self) -> np.ndarray:
        """Index of each text's first word, and the number of words at the end."""
        return np.concatenate(([0], np.cumsum(self.counts)))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread a 64-bit value over all bits (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(base: int, n: int) -> np.ndarray:
    """base**0 ... base**(n-1) modulo 2**64."""
    out = np.full(max(n, 1), base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)[:n]


def split(texts: pa.Array) -> Iterator[Words]:
    """Words of every text, a slice of texts at a time; a null text has none."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + SLICE_BYTES, "right")) - 1)
        at = offsets[first:last + 1] - offsets[first]
        part = data[offsets[first]:offsets[last]]
        edge = np.ones(len(part) + 1, bool)  # a space before, or the first byte of a text
        edge[1:] = np.append(_SPACE[part], True)[:-1] if len(part) else True
        edge[at] = True
        inside = ~_SPACE[part]
        starts = np.flatnonzero(inside & edge[:-1])
        after = np.append(~inside, True)[1:]
        after[at[1:-1][at[1:-1] > 0] - 1] = True
        ends = np.flatnonzero(inside & after) + 1
        yield Words(first, np.diff(np.searchsorted(starts, at)), part, starts, ends)
        first = last


def hashes(words: Words, lower: bool = False) -> np.ndarray:
    """A 64-bit hash of each word's bytes, with A-Z lowered first if asked."""
    if not len(words.starts):
        return np.zeros(0, np.uint64)
    sizes = words.ends - words.starts
    first = np.cumsum(sizes) - sizes
    place = np.arange(first[-1] + sizes[-1]) - np.repeat(first, sizes)
    data = words.data[np.repeat(words.starts, sizes) + place]
    data = (_LOWER[data] if lower else data).astype(np.uint64) + np.uint64(1)
    return mix(np.add.reduceat(data * powers(int(BASE), int(sizes.max()))[place], first) + sizes.astype(np.uint64))


def windows(values: np.ndarray, size: int, base: int) -> np.ndarray:
    """Hash of each run of `size` neighbouring values, in order of their starts."""
    if len(values) < size:
        return np.zeros(0, np.uint64)
    factors = powers(base, size)
    if size <= 8:
        out = np.zeros(len(values) - size + 1, np.uint64)
        for k in range(size):
            out += values[k:len(out) + k] * factors[k]
        return mix(out)
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(values * powers(base, len(values)))))
    return mix((sums[size:] - sums[:-size]) * powers(pow(base, -1, 1 << 64), len(values) - size + 1))


def whole(words: Words, values: np.ndarray, size: int) -> np.ndarray:
    """Starts, among `windows` of `values`, of the runs that lie inside one text."""
    bounds = words.bounds
    text = np.repeat(np.arange(len(words.counts)), words.counts)
    starts = np.arange(max(0, len(values) - size + 1))
    return starts[starts + size <= bounds[1:][text[:len(starts)]]]
