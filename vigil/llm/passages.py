"""Remove long passages that an earlier document already has.

Comparing every window of every text would shuffle the whole corpus several times.
Instead short anchors are hashed only where the position modulo ``PERIOD`` lies in a
difference cover.  Any two equal windows, wherever they start, share an anchor at the
same place inside both, so only windows around shared anchors are compared in full.
"""

from __future__ import annotations

import re
from collections import deque
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vigil.llm.arrays import Words, text_slices, words_of
from vigil.llm.filters import build_filter, filter_bits, in_filter
from vigil.session import materialize

#: Each difference modulo 31 is one between two members.
PERIOD, COVER = 31, (0, 1, 3, 8, 12, 18)
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def anchors(words: Words, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Start and hash of the anchors; one lies at the same offset in any two equal windows."""
    starts, hashes = words.windows(window - PERIOD + 1)
    place = (starts - words.first[words.rows[starts]]) % PERIOD
    chosen = np.isin(place, COVER)
    return starts[chosen], hashes[chosen]


def near_anchors(words: Words, window: int, shared: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and hash of the windows that hold an anchor of the filter ``shared``."""
    at, hashes = anchors(words, window)
    at = at[in_filter(shared, hashes)]
    edge = np.zeros(len(words.hashes) + 1, np.int64)
    np.add.at(edge, np.maximum(at - PERIOD + 1, words.first[words.rows[at]]), 1)
    np.add.at(edge, at + 1, -1)
    starts, hashes = words.windows(window)
    chosen = np.cumsum(edge)[starts] > 0
    return starts[chosen], hashes[chosen]


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, Words]]:
    for batch in batches:
        done = 0
        for texts in text_slices(batch.column("text")):
            yield batch.column("id").slice(done, len(texts)).to_numpy(), words_of(texts)
            done += len(texts)


def repeated_spans(documents: DataFrame, *, window: int, most_filter_bits: int) -> DataFrame:
    """Words of each id covered by windows that a smaller id has too: id, spans of start and end word.

    ``documents`` has id (long) and text.
    """

    def anchor_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, words in _rows(batches):
            at, hashes = anchors(words, window)
            once = np.unique(np.stack([ids[words.rows[at]].view(np.uint64), hashes]), axis=1)[1] if len(at) else hashes
            yield pa.RecordBatch.from_arrays([pa.array(once.view(np.int64))], ["anchor"])

    counted = documents.mapInArrow(anchor_rows, "anchor long").groupBy("anchor").count()
    common = materialize(counted.where("count > 1").select("anchor"), "shared_anchors")
    bits = filter_bits(common.count(), most_filter_bits)
    shared = documents.sparkSession.sparkContext.broadcast(build_filter(common, "anchor", bits))

    def window_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, words in _rows(batches):
            starts, hashes = near_anchors(words, window, shared.value)
            row = words.rows[starts]
            columns = [ids[row], starts - words.first[row], hashes.view(np.int64)]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["id", "at", "window"])

    windows = documents.mapInArrow(window_rows, "id long, at long, window long")
    first = windows.groupBy("window").agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first < last")
    repeated = windows.join(first.select("window", "first"), "window").where("first < id").select("id", "at")
    # Neighbouring starts have the same difference from their rank, so a run is one group.
    rank = F.dense_rank().over(Window.partitionBy("id").orderBy("at"))
    runs = repeated.withColumn("run", F.col("at") - rank).groupBy("id", "run").agg(
        F.min("at").alias("start"), (F.max("at") + window).alias("end"))
    return runs.groupBy("id").agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans"))


def _without(text: str | None, spans: list[dict] | None) -> tuple[str | None, int]:
    """The text without the words of the spans, and their number."""
    if not spans:
        return text, 0
    # Only one word is held at a time, as texts may be very long.
    words, kept, done, removed = WORD.finditer(text), [], 0, 0
    for span in spans:
        start = max(span["start"], done)
        if start > done:
            first = next(words)
            last = deque(islice(words, start - done - 1), maxlen=1) or [first]
            kept.append(text[first.start() : last[0].end()])
        gone = sum(1 for _ in islice(words, max(0, span["end"] - start)))
        done, removed = start + gone, removed + gone
    rest = next(words, None)
    if rest:
        kept.append(text[rest.start() :])
    return "\n".join(kept), removed


CUT = [pa.string(), pa.int64()]


def _cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """Struct of text and n_removed."""
    done, parts = 0, []
    for part in text_slices(texts):
        pairs = [_without(t.as_py(), s.as_py()) for t, s in zip(part, spans.slice(done, len(part)), strict=True)]
        columns = zip(*pairs, strict=True)
        parts.append(pa.StructArray.from_arrays([pa.array(c, t) for c, t in zip(columns, CUT, strict=True)], ["text", "n_removed"]))
        done += len(part)
    return pa.concat_arrays(parts) if parts else pa.array([], pa.struct(list(zip(["text", "n_removed"], CUT, strict=True))))


def remove_repeated_passages(documents: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", result_col: str = "unique",
                             window: int = 50, most_filter_bits: int = 1 << 28, most_broadcast_spans: int = 2_000_000) -> DataFrame:
    """The documents with a struct column ``result_col`` of text and n_removed.

    A word goes if it lies in ``window`` consecutive words that also stand in a document
    with a smaller id.  All texts are judged as given, so what is removed elsewhere does
    not matter.  Kept stretches are joined by line breaks.

    Ids are whole numbers and belong to one text; repeated rows keep or lose the same
    words.  A row without id keeps its text and takes no part, and texts under ``window``
    words, empty ones and nulls stay as they are.  A column already named ``result_col``
    is replaced.
    """
    if not PERIOD <= window:
        raise ValueError(f"window must be at least {PERIOD} words")
    plain = documents.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    spans = materialize(repeated_spans(plain, window=window, most_filter_bits=most_filter_bits), "repeated_spans")
    spans = spans.withColumnsRenamed({"id": "__id", "spans": "__spans"})
    if (spans.agg(F.sum(F.size("__spans"))).first()[0] or 0) <= most_broadcast_spans:
        spans = F.broadcast(spans)
    joined = documents.join(spans, F.col(id_col).cast("long") == F.col("__id"), "left")
    cut = F.arrow_udf(_cut, "text string, n_removed long")(F.col(text_col), F.col("__spans"))
    return joined.withColumn(result_col, cut).drop("__id", "__spans")
