"""Words and word windows of Arrow text columns as numpy arrays of hashes.

Hashes are 64-bit polynomial sums read from one running sum, so hashing every
window of a text costs the same for any window length.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Odd, so it has an inverse modulo 2**64.
BASE = 0x9E3779B97F4A7C15 | 3
BASE_INVERSE = pow(BASE, -1, 1 << 64)
#: Text handled at a time; a longer text is a slice of its own.
SLICE_BYTES = 1 << 19


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, one to one."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xC4CEB9FE1A85EC53)
    x ^= x >> np.uint64(33)
    return x


@lru_cache(maxsize=2)
def _powers(base: int, size: int) -> np.ndarray:
    steps = np.full(size, base, np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


def powers(base: int, size: int) -> np.ndarray:
    return _powers(base, 1 << max(16, int(size).bit_length()))[:size]


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of each span ``values[start:end]``; equal sequences hash alike wherever they stand."""
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers(BASE, len(values)), out=sums[1:])
    return mix((sums[ends] - sums[starts]) * powers(BASE_INVERSE, len(values) + 1)[starts])


BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
SPACES = np.zeros(256, bool)
SPACES[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 32


@dataclass
class Words:
    """Words of consecutive texts; ``first[i]:first[i + 1]`` are those of text i."""

    hashes: np.ndarray
    first: np.ndarray

    @property
    def rows(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Start and hash of every window of ``size`` words that lies in one text."""
        starts = np.arange(len(self.hashes))
        starts = starts[starts + size <= np.repeat(self.first[1:], np.diff(self.first))]
        return starts, span_hashes(self.hashes, starts, starts + size)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of consecutive texts, and where each text begins; a null text has none."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets - offsets[0]


def runs(chosen: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of the maximal runs of chosen bytes; none crosses from one text to the next."""
    inside = np.zeros(len(chosen) + 2, bool)
    inside[1:-1] = chosen
    cut = np.zeros(len(chosen) + 1, bool)
    cut[offsets] = True
    return np.flatnonzero(inside[1:] & (~inside[:-1] | cut)), np.flatnonzero(inside[:-1] & (~inside[1:] | cut))


def strings(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The spans of UTF-8 bytes as a string column."""
    offsets = np.concatenate([[0], np.cumsum(ends - starts)])
    picked = data[np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], ends - starts)]
    return pa.StringArray.from_buffers(len(starts), pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(picked))


def words_of(texts: pa.Array, lower: bool = False) -> Words:
    """Maximal runs of characters other than space and \t to \r; a null text has none."""
    data, offsets = text_bytes(texts)
    starts, ends = runs(~SPACES[data], offsets)
    hashes = span_hashes(BYTE_VALUES[LOWER[data] if lower else data], starts, ends)
    return Words(hashes, np.searchsorted(starts, offsets))


def text_slices(texts: pa.Array) -> Iterator[pa.Array]:
    """Consecutive parts of a text column that are about ``SLICE_BYTES`` long."""
    sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    starts = np.flatnonzero(np.diff(np.cumsum(sizes) // SLICE_BYTES, prepend=-1))
    for a, b in zip(starts, [*starts[1:], len(texts)], strict=True):
        yield texts.slice(a, b - a)
