"""Benchmark decontamination: find passages of test items inside documents.

All windows of all test items form one Aho-Corasick automaton.  Each text is
scanned once, and hits are mapped back to character offsets of the original.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Lower-case letters, digits and everything beyond ASCII make up words.
NORMAL = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c > 127 else 32 for c in range(256))
ORIGINAL_WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
RESULT = "n_words long, n_hit long, items array<string>, spans array<struct<start: int, end: int>>"
ARROW_RESULT = pa.struct(
    [
        ("n_words", pa.int64()),
        ("n_hit", pa.int64()),
        ("items", pa.list_(pa.string())),
        ("spans", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))),
    ]
)


def normal_words(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(NORMAL).split()


@lru_cache(maxsize=2)
def _automaton(items: tuple[tuple[str | None, str | None], ...], window: int) -> ahocorasick.Automaton | None:
    """Keys are windows between single spaces, byte for byte; values are window size and item ids."""
    found: dict[bytes, tuple[int, set[str]]] = {}
    for item, text in items:
        words = normal_words(text)
        size = min(window, len(words))
        for i in range(len(words) - size + 1 if words else 0):
            found.setdefault(b" %b " % b" ".join(words[i : i + size]), (size, set()))[1].add(item)
    automaton = ahocorasick.Automaton()
    for key, value in found.items():
        automaton.add_word(key.decode("latin-1"), value)
    automaton.make_automaton()
    return automaton if found else None


def _scan(text: str | None, automaton: ahocorasick.Automaton | None) -> dict:
    words = normal_words(text)
    result = {"n_words": len(words), "n_hit": 0, "items": [], "spans": []}
    if not words or automaton is None:
        return result
    plain = b" %b " % b" ".join(words)
    matches = list(automaton.iter(plain.decode("latin-1")))
    if not matches:
        return result
    gaps = np.flatnonzero(np.frombuffer(plain, np.uint8) == 32)
    ends = np.searchsorted(gaps, [end for end, _ in matches])
    edge = np.zeros(len(words) + 1, np.int64)
    np.add.at(edge, ends - [size for _, (size, _) in matches], 1)
    np.add.at(edge, ends, -1)
    hit = np.cumsum(edge[:-1]) > 0
    turns = np.flatnonzero(np.diff(hit, prepend=False, append=False))
    at = [m.span() for m in ORIGINAL_WORD.finditer(text)]
    return {
        "n_words": len(words),
        "n_hit": int(hit.sum()),
        "items": sorted({i for _, (_, ids) in matches for i in ids if i is not None}),
        "spans": [{"start": at[a][0], "end": at[b - 1][1]} for a, b in zip(turns[::2], turns[1::2], strict=True)],
    }


def benchmark_hits(items: DataFrame, text: Column, *, item_id: str = "item_id", item_text: str = "text",
                   window: int = 10, max_item_bytes: int = 64 << 20) -> Column:
    """Column with what ``text`` shares with the test items.

    Texts are lower-cased in A-Z, and all other ASCII characters than letters and
    digits part words.  A hit is a run of ``window`` words of an item; an item of
    fewer words must occur whole.  The result holds the count of words, of words
    inside hits, the sorted ids of the items found, and the hit passages as
    character offsets of the original text.  A null or empty text has no words and
    no hits; items without words match nothing; repeated items count once; an item
    without an id marks words but is not listed.

    The items go to every worker, so more than ``max_item_bytes`` of them are refused:
    test sets are small, and larger ones can be scanned for one after another.
    """
    size = items.agg(F.sum(F.octet_length(F.col(item_text)))).first()[0] or 0
    if size > max_item_bytes:
        raise ValueError(f"the test items hold {size} bytes; at most {max_item_bytes} go to the workers at once")
    rows = items.select(F.col(item_id).cast("string"), F.col(item_text).cast("string")).distinct().collect()
    shared = items.sparkSession.sparkContext.broadcast(tuple(sorted((tuple(r) for r in rows), key=repr)))

    @F.arrow_udf(RESULT)
    def scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        automaton = _automaton(shared.value, window)
        for texts in batches:
            yield pa.array([_scan(t.as_py(), automaton) for t in texts], ARROW_RESULT)

    return scan(text.cast("string"))
