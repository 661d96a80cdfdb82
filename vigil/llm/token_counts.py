"""Token counts of whole texts by table look-up of pre-token lengths.

A pre-token is a run of spaces with the word after it, or a line break with the
word after it.  No piece of the vocabulary crosses such a border, so the count
of a text is the sum over its pre-tokens.  Lengths of frequent pre-tokens are
broadcast; the others are encoded once per worker and kept in a bounded cache.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigil.llm.cache import RecentCache

#: The library writes a space as U+2581, and takes that character for a space.
PRE_TOKEN = re.compile("[ ▁]+[^ ▁\n]*|\n[^ ▁\n]*")
CACHED = 300_000


@lru_cache(maxsize=1)
def _encoder(model: bytes) -> sentencepiece.SentencePieceProcessor:
    encoder = sentencepiece.SentencePieceProcessor(model_proto=model)
    for i in range(encoder.get_piece_size()):
        piece = encoder.id_to_piece(i)
        if "▁" in piece.lstrip("▁") or "\n" in piece:
            raise ValueError(f"piece {piece!r} crosses a border between pre-tokens")
    return encoder


def _length(encoder: sentencepiece.SentencePieceProcessor, pre_token: str) -> int:
    """Tokens of a pre-token; the encoder itself puts a space before what it is given."""
    if pre_token[0] == "\n":
        return len(encoder.encode(pre_token)) - 1
    return len(encoder.encode(pre_token[1:])) if len(pre_token) > 1 else 1


def frequent_pre_tokens(texts: DataFrame, column: str, *, sample_rows: int = 2000, size: int = 50_000) -> list[str]:
    """The commonest pre-tokens of a bounded sample; they only decide what is looked up fast, never a count."""
    seen: Counter = Counter()
    for (text,) in texts.select(F.substring(F.col(column), 1, 20_000)).limit(sample_rows).toLocalIterator():
        seen.update(PRE_TOKEN.findall(" " + (text or "")))
    return [word for word, n in seen.most_common(size) if n > 1]


def token_count(texts: DataFrame, column: str, model: str, *, size: int = 50_000) -> Column:
    """Column with the number of tokens that the sentencepiece model file ``model`` makes of a text.

    It equals the length of the library's own encoding without begin and end marks.
    A null or empty text has 0 tokens.
    """
    context = texts.sparkSession.sparkContext
    with open(model, "rb") as file:
        proto = file.read()
    encoder = _encoder(proto)
    table = {word: _length(encoder, word) for word in frequent_pre_tokens(texts, column, size=size)}
    shared = context.broadcast((proto, table))

    @F.arrow_udf("long")
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model_bytes, frequent = shared.value
        encoder = _encoder(model_bytes)
        lengths = RecentCache(lambda word: _length(encoder, word), CACHED, frequent)
        for batch in batches:
            found = (PRE_TOKEN.findall(" " + text) if (text := t.as_py()) else () for t in batch)
            yield pa.array([sum(map(lengths.__getitem__, words)) for words in found], pa.int64())

    return count(F.col(column).cast("string"))
