"""Pack documents into training sequences along a space-filling curve.

Documents are hashed to word-count vectors and projected to a few dimensions.
The Hilbert key of that point orders the documents, so neighbours in a sequence
resemble each other.  Spark range-sorts the documents by key, and each range
fills its sequences on its own while its rows stream through.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from vigil.llm.arrays import text_slices, words_of
from vigil.llm.word_tokens import WordEncoder

DIMENSIONS, BITS, BUCKETS = 3, 16, 4096
END = np.array([1], "<u4").tobytes()
PIECE_NUMBERS = ("start", "length", "doc_tokens", "sequence_id", "offset")
BATCH_PIECES = 2000


def hilbert_keys(points: np.ndarray, bits: int) -> np.ndarray:
    """Position along the Hilbert curve of points given as rows of unsigned ``bits``-bit numbers.

    Neighbouring positions are neighbouring points.  After J. Skilling,
    "Programming the Hilbert curve" (2004), for all rows at once.
    """
    x = points.astype(np.uint64).T.copy()
    one = np.uint64(1)
    for b in range(bits - 1, 0, -1):
        high, low = np.uint64(b), np.uint64((1 << b) - 1)
        for i in range(len(x)):
            flip = (x[i] >> high) & one == 1
            swap = np.where(flip, 0, (x[0] ^ x[i]) & low).astype(np.uint64)
            x[0] = np.where(flip, x[0] ^ low, x[0] ^ swap)
            x[i] ^= swap
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    turn = np.zeros_like(x[0])
    for b in range(bits - 1, 0, -1):
        turn ^= np.where((x[-1] >> np.uint64(b)) & one == 1, np.uint64((1 << b) - 1), np.uint64(0))
    x ^= turn
    key = np.zeros_like(x[0])
    for b in range(bits - 1, -1, -1):
        for row in x:
            key = (key << one) | ((row >> np.uint64(b)) & one)
    return key


def text_points(texts: pa.Array) -> np.ndarray:
    """Each text's hashed word counts, scaled to unit variance and projected, as points of the grid."""
    directions = np.random.default_rng(0).standard_normal((BUCKETS, DIMENSIONS)).astype(np.float32)
    words = words_of(texts, lower=True)
    buckets = (words.hashes % np.uint64(BUCKETS)).astype(np.int64)
    n = np.diff(words.first)
    at = np.empty((len(texts), DIMENSIONS))
    for d in range(DIMENSIONS):
        sums = np.concatenate([[0.0], np.cumsum(directions[buckets, d], dtype=np.float64)])
        at[:, d] = (sums[words.first[1:]] - sums[words.first[:-1]]) / np.maximum(n, 1)
    # The logistic function spreads the points over the cube without knowing their range.
    return (((1 << BITS) - 1) / (1 + np.exp(-8 * at))).astype(np.uint64)


@F.arrow_udf(LongType())
def curve_key(texts: pa.Array) -> pa.Array:
    """Place of each text on the curve; null and empty texts share one place."""
    keys = [hilbert_keys(text_points(part), BITS) for part in text_slices(texts)]
    return pa.array(np.concatenate([np.zeros(0, np.uint64), *keys]).astype(np.int64))


class _Packer:
    """Cuts a stream of documents into sequences of ``size`` tokens."""

    def __init__(self, size: int, first_sequence: int):
        self.sizes, self.sequence = repeat(size), first_sequence
        self.size, self.fill, self.open, self.done = size, 0, [], []

    def add(self, key, ids: bytes, start: int, total: int) -> None:
        """Place the ids of a document from its id number ``start`` on."""
        while ids:
            length = min(self.size - self.fill, len(ids) // 4)
            self.open.append((key, start, length, total, self.sequence, self.fill, ids[: 4 * length]))
            ids, start, self.fill = ids[4 * length :], start + length, self.fill + length
            if self.fill == self.size:
                self.done += self.open
                self.open, self.fill, self.size, self.sequence = [], 0, next(self.sizes, 0), self.sequence + 1

    def finish(self) -> None:
        """Deal what is left to sequences of falling powers of two, which need no padding."""
        left, self.open = self.open, []
        self.sizes = iter([1 << b for b in reversed(range(self.fill.bit_length())) if self.fill >> b & 1])
        self.size, self.fill = next(self.sizes, 0), 0
        for key, start, _, total, _, _, ids in left:
            self.add(key, ids, start, total)


def pack(documents: DataFrame, vocabulary: str, *, id_col: str = "doc_id", text_col: str = "text",
         sequence_tokens: int = 2048) -> DataFrame:
    """Pieces of documents with their place in the packed sequences.

    A document is its token ids and a closing id 1.  It is cut wherever a sequence
    ends, and every id lies in one piece.  All sequences are full, but for a few at
    the end of each range of the curve whose lengths are powers of two.  A row holds
    the document's id, ``start`` (ids of the document before the piece), ``length``,
    ``doc_tokens``, ``sequence_id``, ``offset`` in the sequence, and the piece's ``ids``
    as unsigned 32-bit numbers.  A null or empty text is its closing id alone;
    repeated rows are packed once each; an empty table gives no rows.
    """
    with open(vocabulary, "rb") as file:
        shared = documents.sparkSession.sparkContext.broadcast(file.read())
    rows = documents.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # One a task: idle workers live on, and would keep its memory from later stages.
        encoder = WordEncoder(shared.value)
        packer = _Packer(sequence_tokens, TaskContext.get().partitionId() << 32)
        for batch in batches:
            id_type = batch.schema.field("id").type
            for key, text in zip(batch.column("id"), batch.column("text"), strict=True):
                ids = encoder.encode(text.as_py()) + END
                packer.add(key.as_py(), ids, 0, len(ids) // 4)
                if len(packer.done) >= BATCH_PIECES:
                    yield _pieces(packer, id_type)
        packer.finish()
        if packer.done:
            yield _pieces(packer, id_type)

    # The id splits a large group of equal texts over several ranges.
    ranged = rows.withColumn("key", curve_key("text")).repartitionByRange("key", "id")
    ordered = ranged.sortWithinPartitions("key", "id", "text").select("id", "text")
    columns = ", ".join(f"{name} long" for name in PIECE_NUMBERS)
    id_type = rows.schema["id"].dataType.simpleString()
    return ordered.mapInArrow(fill, f"id {id_type}, {columns}, ids binary").withColumnRenamed("id", id_col)


def _pieces(packer: _Packer, id_type: pa.DataType) -> pa.RecordBatch:
    key, *numbers, ids = zip(*packer.done, strict=True)
    packer.done = []
    arrays = [pa.array(key, id_type), *(pa.array(n, pa.int64()) for n in numbers), pa.array(ids, pa.binary())]
    return pa.RecordBatch.from_arrays(arrays, ["id", *PIECE_NUMBERS, "ids"])
