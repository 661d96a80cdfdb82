"""Log-frequency Bloom filters: approximate counts of hashed keys in little memory.

A count is stored as its level on a roughly geometric scale: the key is in the filter once for
each level up to its own, and is read back by probing level after level until one is missing.
The filter consists of segments by the top bits of the keys.  Each is built by one task and
as large as its own entries need, so nothing about the data has to be known before.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigil.llm.arrays import mix
from vigil.session import materialize

#: With these, about one absent key in 200 is taken for one that was counted.
BITS_PER_ENTRY, PROBES = 12, 6
#: All probes of an entry fall into one block of so many bits, which memory delivers at once.
BLOCK_BITS = 9
#: Keys that a segment is planned for.
SEGMENT_KEYS = 1 << 16
#: Range of all segments.
WHOLE = (0, 1 << 62)


def block_and_probes(keys: np.ndarray, level: int) -> tuple[np.ndarray, np.ndarray]:
    """A number that picks the block of an entry, and one whose digits of ``BLOCK_BITS`` bits are its places there."""
    block = mix(keys ^ np.uint64(level * 0x9E3779B97F4A7C15 % (1 << 64)))
    return block, mix(block)


def probe(probes: np.ndarray, number: int) -> np.ndarray:
    return probes >> np.uint64(BLOCK_BITS * number) & np.uint64((1 << BLOCK_BITS) - 1)


def place(numbers: np.ndarray, size: np.ndarray | np.uint64) -> np.ndarray:
    """The numbers' upper halves scaled down to below ``size``, which is much faster than a division."""
    return (numbers >> np.uint64(32)) * size >> np.uint64(32)


class Scale:
    """Levels of counts: each begins at about ``ratio`` times the one before, small counts have their own."""

    def __init__(self, ratio: float):
        steps = np.ceil(ratio ** np.arange(np.log(2.0**52) / np.log(ratio))).astype(np.int64)
        self.starts = np.unique(steps)
        self.values = np.concatenate([[0.0], (self.starts[:-1] + self.starts[1:] - 1) / 2, [self.starts[-1]]])

    def level(self, counts: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.starts, counts, "right")


def _segment(number: int, keys: np.ndarray, counts: np.ndarray, scale: Scale) -> pa.RecordBatch:
    """One segment, and by how much the counts read from it will differ: for keys with equal low halves together."""
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    keys, counts = keys[first], np.add.reduceat(counts, first)
    levels = scale.level(counts)
    # A few spare blocks, as the entries of a small segment spread unevenly.
    blocks = 4 + (BITS_PER_ENTRY * int(levels.sum()) >> BLOCK_BITS)
    bits = np.zeros(blocks << BLOCK_BITS, bool)
    for level in range(1, int(levels.max()) + 1):
        block, probes = block_and_probes(keys[levels >= level], level)
        begin = place(block, np.uint64(blocks)) << np.uint64(BLOCK_BITS)
        for i in range(PROBES):
            bits[begin + probe(probes, i)] = True
    more = scale.values[levels] - counts
    low, group = np.unique(keys[more != 0] & np.uint64(0xFFFFFFFF), return_inverse=True)
    columns = [[number], [np.packbits(bits, bitorder="little").tobytes()], [low.astype(np.int64)], [np.bincount(group, more[more != 0], len(low)).astype(np.float64)]]
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["segment", "bits", "low", "more"])


def write_segments(counts: DataFrame, keys: int, scale: Scale) -> DataFrame:
    """The filter of a table of key and n, where a key may have several rows: top, segment, bits, low, more.

    ``keys`` is about how many rows there are; the ``top`` first bits of a key are the number of its
    segment.  ``low`` and ``more`` say, for the low halves of keys, what reading adds to their counts.
    """
    top = max(0, int(keys // SEGMENT_KEYS).bit_length())

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, held = None, []
        for batch in batches:
            found, n = batch["key"].to_numpy().view(np.uint64), batch["n"].to_numpy()
            segments = (found >> np.uint64(64 - top)).astype(np.int64) if top else np.zeros(len(found), np.int64)
            cuts = [0, *(np.flatnonzero(np.diff(segments)) + 1), len(found)]
            for a, b in zip(cuts[:-1], cuts[1:], strict=True):
                if b > a and segments[a] != number:
                    if held:
                        yield _segment(number, *map(np.concatenate, zip(*held, strict=True)), scale)
                    number, held = int(segments[a]), []
                held.append((found[a:b], n[a:b]))
        if held and sum(len(k) for k, _ in held):
            yield _segment(number, *map(np.concatenate, zip(*held, strict=True)), scale)

    segment = F.shiftrightunsigned("key", 64 - top) if top else F.lit(0)
    dealt = counts.select("key", "n").repartition(segment).sortWithinPartitions("key")
    built = dealt.mapInArrow(build, "segment long, bits binary, low array<long>, more array<double>")
    return materialize(built.select(F.lit(top).alias("top"), "*"), "filter_segments")


def filter_parts(segments: DataFrame, most_bytes: int) -> list[tuple[int, int]]:
    """Ranges of segments, first and end, that cover all keys; each has up to ``most_bytes``, or a single segment."""
    sizes = segments.select("segment", F.octet_length("bits").alias("size")).toArrow().sort_by("segment")
    starts, held = [0], 0
    for number, size in zip(sizes["segment"].to_pylist(), sizes["size"].to_pylist(), strict=True):
        if held and held + size > most_bytes:
            starts.append(number)
            held = 0
        held += size
    return list(zip(starts, [*starts[1:], WHOLE[1]], strict=True))


class LevelFilter:
    """The filter in memory, or the part of it with the segments from ``part[0]`` to before ``part[1]``."""

    def __init__(self, segments: DataFrame, scale: Scale, part: tuple[int, int] = WHOLE):
        chosen = segments.where(F.col("segment").between(part[0], part[1] - 1))
        rows = chosen.select("top", "segment", "bits").toArrow().sort_by("segment")
        numbers = rows["segment"].to_numpy()
        self.top, self.part, self.values = rows["top"][0].as_py() if len(rows) else 0, part, scale.values
        self.sizes = np.ones(1 << self.top, np.uint64)
        parts = [np.frombuffer(b.as_buffer(), np.uint8) for b in rows["bits"]]
        self.sizes[numbers] = [8 * len(p) >> BLOCK_BITS for p in parts]
        # A segment without keys has one empty block, the first.
        self.bits = np.concatenate([np.zeros(1 << BLOCK_BITS - 3, np.uint8), *parts])
        self.begins = np.zeros(1 << self.top, np.uint64)
        self.begins[numbers] = (1 << BLOCK_BITS) + 8 * np.cumsum([0, *map(len, parts)])[:-1].astype(np.uint64)

    def segments(self, keys: np.ndarray) -> np.ndarray:
        return (keys >> np.uint64(64 - self.top)).view(np.int64) if self.top else np.zeros(len(keys), np.int64)

    def holds(self, keys: np.ndarray) -> np.ndarray:
        """Whether each key belongs to this part, be it counted or not."""
        segments = self.segments(keys)
        return (segments >= self.part[0]) & (segments < self.part[1])

    def counts(self, keys: np.ndarray) -> np.ndarray:
        """About how often each key was counted; 0 is certain, and a key never counted is rarely taken for one that was."""
        # In order, neighbouring keys read the same part of memory, and repeated ones are read once.
        keys, back = np.unique(keys, return_inverse=True)
        segments = self.segments(keys)
        levels, left, level = np.zeros(len(keys), np.int64), np.arange(len(keys)), 0
        while len(left):
            level += 1
            block, probes = block_and_probes(keys[left], level)
            segment = segments[left]
            begin = self.begins[segment] + (place(block, self.sizes[segment]) << np.uint64(BLOCK_BITS))
            for i in range(PROBES):
                bit = begin + probe(probes, i)
                found = self.bits[(bit >> np.uint64(3)).view(np.int64)] >> (bit & np.uint64(7)).astype(np.uint8) & 1 == 1
                if not found.all():
                    left, begin, probes = left[found], begin[found], probes[found]
            levels[left] = level
        return self.values[np.minimum(levels, len(self.values) - 1)][back]
