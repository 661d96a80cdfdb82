"""Bloom filters of 64-bit hashes, built by Spark and of bounded size."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigil.llm.arrays import mix

SEEDS = [np.uint64(0x9E3779B97F4A7C15 * (i + 1) % (1 << 64)) for i in range(3)]
BITS_PER_ENTRY = 12


def filter_bits(entries: int, most_bits: int) -> int:
    """Size for that many entries; beyond ``most_bits`` false positives grow, and still nothing is missed."""
    return min(most_bits, max(1 << 16, 1 << (BITS_PER_ENTRY * entries).bit_length()))


def build_filter(hashes: DataFrame, column: str, bits: int) -> np.ndarray:
    """The filter of a column of longs, as 64-bit words.

    Tasks and then the shuffle combine bits of the same word, so the driver gets at
    most bits / 64 rows, however many hashes there are.
    """

    def words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column(0).to_numpy().view(np.uint64)
            at = np.unique(np.concatenate([mix(values ^ seed) & np.uint64(bits - 1) for seed in SEEDS]))
            word = at >> np.uint64(6)
            first = np.flatnonzero(np.diff(word, prepend=np.uint64(bits)))
            if len(at):
                set_bits = np.bitwise_or.reduceat(np.uint64(1) << (at & np.uint64(63)), first)
                yield pa.RecordBatch.from_arrays([pa.array(word[first].view(np.int64)), pa.array(set_bits.view(np.int64))], ["word", "bits"])

    table = hashes.select(column).mapInArrow(words, "word long, bits long").groupBy("word").agg(F.bit_or("bits").alias("bits")).toArrow()
    result = np.zeros(bits // 64, np.uint64)
    result[table["word"].to_numpy()] = table["bits"].to_numpy().view(np.uint64)
    return result


def in_filter(words: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether each hash may be among those of the filter; false is certain."""
    last = np.uint64(64 * len(words) - 1)
    found = np.ones(len(hashes), bool)
    for seed in SEEDS:
        at = mix(hashes ^ seed) & last
        found &= (words[at >> np.uint64(6)] >> (at & np.uint64(63))) & np.uint64(1) == 1
    return found
