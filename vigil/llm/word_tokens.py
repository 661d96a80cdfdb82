"""Token ids of whole texts from a word-level BPE file, encoded word by word.

The vocabulary file drops white space and never joins words across it, so the
ids of a text are those of its words in order.  An encoder keeps the
ids of the words it met in a bounded cache.
"""

from __future__ import annotations

import json
from functools import lru_cache

import numpy as np
import regex
from tokenizers import Tokenizer

from vigil.llm.cache import RecentCache

CACHED = 300_000
#: Words of these characters need no normal form beyond lower case.
SIMPLE = regex.compile(r"[\x21-\x7E\xA1-\xBF\xC0-\xFF]+")
#: Python splits texts at these controls as well, the library does not.
OTHER_SPACE = regex.compile(r"[\x1C-\x1F]")


@lru_cache(maxsize=1)
def byte_letters() -> dict[int, str]:
    """The letter that byte-level vocabularies write for each byte: printable ones stand for themselves."""
    own = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in own]
    return {b: chr(b) for b in own} | {b: chr(256 + i) for i, b in enumerate(rest)}


class WordEncoder:
    """Ids as little-endian unsigned 32-bit numbers, equal to those of the library for the whole text."""

    def __init__(self, vocabulary: bytes):
        self.library = Tokenizer.from_buffer(vocabulary)
        rules = json.loads(vocabulary)
        split = rules["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self.parts = regex.compile(split)
        self.marks = [t["content"] for t in rules["added_tokens"]]
        self.letters = byte_letters()
        # Most words are a single part, so one cache serves words and their parts.
        self.word_ids = RecentCache(self._encode_word, CACHED)

    def _encode_part(self, part: str) -> bytes:
        spelled = part if part.isascii() else "".join(map(self.letters.__getitem__, part.encode()))
        return np.array([t.id for t in self.library.model.tokenize(spelled)], "<u4").tobytes()

    def _by_library(self, text: str) -> bytes:
        return np.array(self.library.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def _encode_word(self, word: str) -> bytes:
        if not SIMPLE.fullmatch(word) or any(m in word for m in self.marks):
            return self._by_library(word)
        parts = self.parts.findall(word.lower())
        return self._encode_part(word) if parts == [word] else b"".join(map(self.word_ids.__getitem__, parts))

    def encode(self, text: str | None) -> bytes:
        if not text:
            return b""
        if OTHER_SPACE.search(text):
            return self._by_library(text)
        return b"".join(map(self.word_ids.__getitem__, text.split()))
