"""Mine phrases whose words stand together more often than chance, for each language.

A phrase can only be frequent if both parts that lack one end word are.  So the frequent
phrases of one length go to the workers as a trie, which numpy walks from all positions of
a text at once, and two neighbouring accepting states are a candidate with one word more.
Tasks count candidates, and Spark sums the counts.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from vigil.llm.arrays import BYTE_VALUES, LOWER, mix, runs, span_hashes, strings, text_bytes, text_slices
from vigil.llm.tries import PhraseTrie
from vigil.session import materialize

#: Characters between words, and those that no phrase crosses.
BLANKS, STOPS = b" \t", b".,;:!?\n\v\f\r"
IS_STOP, IS_SEPARATOR = np.zeros(256, bool), np.zeros(256, bool)
IS_STOP[list(STOPS)] = True
IS_SEPARATOR[list(BLANKS + STOPS)] = True


class LanguageWords(NamedTuple):
    """Lower-case bytes of some texts, and start, end, row, key and piece of each word."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    rows: np.ndarray
    keys: np.ndarray
    pieces: np.ndarray


def _hashes(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    return span_hashes(BYTE_VALUES[data], at[:-1], at[1:])


def _key(word: np.ndarray, language: np.ndarray) -> np.ndarray:
    """One number for both; they can not change places, as "en" and "es" are words and languages."""
    return mix(word * np.uint64(3) + language)


def split_texts(texts: pa.Array, languages: pa.Array) -> LanguageWords:
    data, offsets = text_bytes(texts)
    data = LOWER[data]
    starts, ends = runs(~IS_SEPARATOR[data], offsets)
    rows = np.repeat(np.arange(len(texts)), np.diff(np.searchsorted(starts, offsets)))
    keys = _key(span_hashes(BYTE_VALUES[data], starts, ends), _hashes(*text_bytes(languages))[rows])
    stops = np.concatenate([[0], np.cumsum(IS_STOP[data])])
    return LanguageWords(data, starts, ends, rows, keys, stops[starts] + rows)


def slices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, LanguageWords]]:
    for batch in batches:
        done = 0
        for texts in text_slices(batch.column("text")):
            languages = batch.column("lang").slice(done, len(texts))
            yield languages, split_texts(texts, languages)
            done += len(texts)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for languages, words in slices(batches):
        _, first, n = np.unique(words.keys, return_index=True, return_counts=True)
        spelled = strings(words.data, words.starts[first], words.ends[first])
        yield pa.RecordBatch.from_arrays([languages.take(pa.array(words.rows[first])), spelled, pa.array(n)], ["lang", "word", "n"])


@F.arrow_udf(LongType())
def word_key(words: pa.Array, languages: pa.Array) -> pa.Array:
    """The number by which workers know a word of a language."""
    return pa.array(_key(_hashes(*text_bytes(words)), _hashes(*text_bytes(languages))).view(np.int64))


def _successors(shared, whole: bool):
    """Candidates of each slice of text: the id of a frequent phrase, the key of the next word, and their number."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie, ids = shared.value
        for _, words in slices(batches):
            found = trie.found(words.keys)
            at = np.flatnonzero(found[: -trie.length] >= 0)
            at = at[words.pieces[at] == words.pieces[at + trie.length]]
            if whole:
                at = at[found[at + 1] >= 0]
            first, last = ids[found[at]], words.keys[at + trie.length]
            _, one, n = np.unique(mix(first * np.uint64(3) + last), return_index=True, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(first[one].view(np.int64)), pa.array(last[one].view(np.int64)), pa.array(n)], ["first", "last", "n"])

    return rows


def longer_phrases(texts: DataFrame, phrases: DataFrame, words: DataFrame, min_count: int, most_phrases: int) -> DataFrame:
    """The frequent phrases with one word more than the frequent ``phrases``, in the same columns.

    Up to ``most_phrases`` go to the workers at a time; more take several passes over the texts.
    """
    context, parts, found = texts.sparkSession.sparkContext, -(-phrases.count() // most_phrases), []
    for part in range(parts):
        own = phrases.where(F.pmod("id", F.lit(parts)) == part).select("id", "keys").toArrow().combine_chunks()
        keys = own["keys"].combine_chunks().flatten().to_numpy().view(np.uint64).reshape(len(own), -1)
        shared = context.broadcast((PhraseTrie(keys), own["id"].to_numpy().view(np.uint64)))
        # One of several tries can not tell whether the second part of a candidate is frequent.
        counts = texts.mapInArrow(_successors(shared, parts == 1), "first long, last long, n long")
        found.append(materialize(counts.groupBy("first", "last").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count), "phrase_counts"))
    before = phrases.select("lang", "words", "keys", F.col("id").alias("first"))
    after = words.select("word", F.col("key").alias("last"))
    longer = reduce(DataFrame.unionByName, found).join(before, "first").join(after, "last")
    return materialize(longer.select("lang", F.array_append("words", F.col("word")).alias("words"), F.array_append("keys", F.col("last")).alias("keys"),
                                     F.xxhash64("first", "last").alias("id"), "n"), "phrases")


def scored(phrases: DataFrame, totals: DataFrame) -> DataFrame:
    """Phrases of two words or more with their weakest cut: lang, words, a, l, r, n, score."""
    each = phrases.where(F.size("words") > 1).select("lang", "words", F.col("n").alias("a"))
    cuts = each.withColumn("cut", F.explode(F.sequence(F.lit(1), F.size("words") - 1)))
    cuts = cuts.withColumns({"left": F.slice("words", F.lit(1), F.col("cut")), "right": F.slice("words", F.col("cut") + 1, F.size("words"))})
    for side, count in (("left", "l"), ("right", "r")):
        cuts = cuts.join(phrases.select("lang", F.col("words").alias(side), F.col("n").alias(count)), ["lang", side])
    # The products of long counts need up to 38 digits.
    score = F.expr("(1000 * CAST(a AS DECIMAL(38, 0)) * n) DIV (CAST(l AS DECIMAL(38, 0)) * r)")
    weakest = F.min(F.struct(score.alias("score"), "cut", "l", "r", "n")).alias("weakest")
    return cuts.join(totals, "lang").groupBy("lang", "words", "a").agg(weakest).select("lang", "words", "a", "weakest.l", "weakest.r", "weakest.n", "weakest.score")


def parts_of_longer(phrases: DataFrame) -> DataFrame:
    """Phrases that never occur outside a frequent longer one: lang, words."""
    size = F.size("words")
    inner = F.flatten(F.transform(F.sequence(F.lit(2), size - 1), lambda n: F.transform(F.sequence(F.lit(1), size - n + 1), lambda at: F.slice("words", at, n))))
    held = phrases.where(size > 2).select("lang", F.explode(inner).alias("words"), F.col("n").alias("held"))
    return held.join(phrases, ["lang", "words"]).where("held >= n").select("lang", "words").distinct()


def collocations(documents: DataFrame, *, text_col: str = "text", lang_col: str = "lang", min_count: int = 100, most_words: int = 5,
                 most_results: int = 2000, most_phrases: int = 1 << 21) -> DataFrame:
    """The strongest phrases of each language: lang, rank, phrase, a, l, r, n, score.

    A phrase is 2 to ``most_words`` words that stand together ``min_count`` times or more
    (``a``) without a line break or any of ``.,;:!?`` between them.  A-Z count as lower case.
    Cut in two, its parts occur ``l`` and ``r`` times among the ``n`` words of the language;
    ``score`` is a * n / (l * r) in thousandths, rounded down, for the cut where it is lowest.
    A phrase that occurs only inside one longer phrase is left out.  The first
    ``most_results`` by score, ``a`` and phrase are returned.

    A null language is "und", null and empty texts have no words, and a repeated row counts again.
    """
    texts = documents.select(F.coalesce(F.col(lang_col).cast("string"), F.lit("und")).alias("lang"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    counts = materialize(texts.mapInArrow(_count_words, "lang string, word string, n long").groupBy("lang", "word").agg(F.sum("n").alias("n")), "language_words")
    totals = counts.groupBy("lang").agg(F.sum("n").alias("n"))
    words = materialize(counts.where(F.col("n") >= min_count).withColumn("key", word_key("word", "lang")), "frequent_words")
    levels = [words.select("lang", F.array("word").alias("words"), F.array("key").alias("keys"), F.col("key").alias("id"), "n")]
    while len(levels) < most_words and not levels[-1].isEmpty():
        levels.append(longer_phrases(texts, levels[-1], words, min_count, most_phrases))
    phrases = reduce(DataFrame.unionByName, levels).select("lang", "words", "n")
    best = scored(phrases, totals).join(parts_of_longer(phrases), ["lang", "words"], "left_anti").withColumn("phrase", F.array_join("words", " "))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase"))
    return best.withColumn("rank", rank.cast("long")).where(F.col("rank") <= most_results).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
