"""Score texts by an n-gram model whose counts live in log-frequency Bloom filters.

The model knows every pair of neighbouring words of the training texts.  Its filters go to every
worker, which reads a text's counts back by repeated probes.  A word's probability after another
is the pair's count over the sum of all counts with the same first word as they are read back,
smoothed by the word's own share, so the probabilities after any word add up to 1.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.core.broadcast import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigil.llm.arrays import mix, text_slices, words_of
from vigil.llm.level_filter import WHOLE, LevelFilter, Scale, filter_parts, write_segments
from vigil.session import materialize

END = np.uint64(0x2545F4914F6CDD1D)
LOW_HALF = np.uint64(0xFFFFFFFF)
#: Levels of pairs, and the finer ones of words.
PAIRS, WORDS = Scale(1.5), Scale(1.1)


def tokens_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the lower-cased words of each text, each text closed by END, and the row of each."""
    words = words_of(texts, lower=True)
    tokens = np.full(len(words.hashes) + len(texts), END)
    # The ends of the texts before a word move it by one place each.
    tokens[np.arange(len(words.hashes)) + words.rows] = words.hashes
    return tokens, np.repeat(np.arange(len(texts)), np.diff(words.first) + 1)


def pair_keys(tokens: np.ndarray) -> np.ndarray:
    """Key of each token with the one before, whose low half is that of the first word; before a text stands the end of another."""
    before = np.concatenate([[END], tokens[:-1]])
    return mix(before * np.uint64(3) + tokens) & ~LOW_HALF | before & LOW_HALF


def _counted(texts_of: str, names: str, make) -> Iterator:
    """Rows of hashes and their number in each slice of a text column."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_slices(batch.column(texts_of)):
                hashes, n = np.unique(make(texts), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(hashes.view(np.int64)), pa.array(n)], [names, "n"])

    return rows


def _words_by_text(words: np.ndarray, rows: np.ndarray, texts: int) -> list[pa.Array]:
    """The distinct words of each text and their number in it, as lists."""
    order = np.lexsort((words, rows))
    words, rows = words[order], rows[order]
    first = np.flatnonzero((np.diff(words, prepend=END) != 0) | (np.diff(rows, prepend=-1) != 0))
    begins = pa.array(np.searchsorted(rows[first], np.arange(texts + 1)).astype(np.int32))
    n = np.diff(np.append(first, len(words)))
    return [pa.ListArray.from_arrays(begins, pa.array(v)) for v in (words[first].view(np.int64), n)]


class Head:
    """The commonest words in order of hash, with their occurrences and their uses before another word as the pairs give them."""

    def __init__(self, hashes: np.ndarray, counts: np.ndarray, uses: np.ndarray):
        order = np.argsort(hashes)
        self.hashes = hashes[order]
        self.counts, self.uses = (np.append(c[order], 0).astype(np.float64) for c in (counts, uses))

    def find(self, tokens: np.ndarray) -> np.ndarray:
        """Place of each token in ``counts`` and ``uses``; those of other words are 0."""
        at = np.searchsorted(self.hashes, tokens)
        return np.where((at < len(self.hashes)) & (np.append(self.hashes, END)[at] == tokens), at, len(self.hashes))


class PairModel:
    """Probabilities of words after words."""

    def __init__(self, head: Head, words: LevelFilter, pairs: LevelFilter, denominator: float, prior: float):
        self.head, self.words, self.pairs, self.denominator, self.prior = head, words, pairs, denominator, prior

    def probabilities(self, tokens: np.ndarray, at: np.ndarray | None = None) -> np.ndarray:
        """Of each token after the one before; ``at`` is the place of END and of each token in the head."""
        at = self.head.find(np.append(END, tokens)) if at is None else at
        uses = self.head.uses[at]
        rare = at == len(self.head.hashes)
        uses[rare] = self.words.counts(np.append(END, tokens)[rare])
        single = (uses[1:] + 0.1) / self.denominator
        return (self.pairs.counts(pair_keys(tokens)) + self.prior * single) / (uses[:-1] + self.prior)

    def logs(self, tokens: np.ndarray, at: np.ndarray) -> np.ndarray:
        """What this model adds to log10 of the probabilities of whole texts, at each of their tokens.

        A text's tokens are also the ones that stand before its tokens, in another order.  So a token
        gives both its own share and, as a first word, the divisor, and the sums of the texts are right.
        """
        if self.words.part == self.pairs.part == WHOLE:
            return np.log10(self.probabilities(tokens, at))
        at, keys = at[1:], pair_keys(tokens)
        rare = at == len(self.head.hashes)
        # Common words go with the first part of the rare ones.
        mine = np.where(rare, self.words.holds(tokens), self.words.part[0] == 0)
        uses = self.head.uses[at]
        uses[rare & mine] = self.words.counts(tokens[rare & mine])
        result = np.where(mine & (self.pairs.part[0] == 0), -np.log10(uses + self.prior), 0.0)
        mine &= self.pairs.holds(keys)
        result[mine] += np.log10(self.pairs.counts(keys[mine]) + self.prior * (uses[mine] + 0.1) / self.denominator)
        return result


def train_model(learned: DataFrame, head_words: int = 1 << 16, most_filter_bytes: int = 1 << 28, prior: float = 100.0) -> tuple[DataFrame, PairModel, Iterator[PairModel]]:
    """Words of the texts (word, n), and the model; if one of its filters exceeds ``most_filter_bytes``, its first part and the others."""
    seen = learned.mapInArrow(_counted("text", "word", lambda t: tokens_of(t)[0]), "word long, n long")
    counts = materialize(seen.groupBy("word").agg(F.sum("n").alias("n")), "word_counts")
    total, vocabulary = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    pairs = learned.mapInArrow(_counted("text", "key", lambda t: pair_keys(tokens_of(t)[0])), "key long, n long")
    pairs = write_segments(pairs, total, PAIRS)
    more = pairs.select(F.inline(F.arrays_zip("low", "more"))).groupBy("low").agg(F.sum("more").alias("more"))
    uses = F.greatest(F.lit(1), F.round(F.col("n") + F.coalesce("more", F.lit(0)))).cast("long")
    low = F.col("word").bitwiseAND(F.lit(int(LOW_HALF)))
    words = materialize(counts.join(more, low == F.col("low"), "left").select("word", "n", uses.alias("uses")), "word_uses")
    common = words.orderBy(F.desc("n"), "word").limit(head_words).toArrow()
    head = Head(common["word"].to_numpy().view(np.uint64), common["n"].to_numpy(), common["uses"].to_numpy())
    rare = words.where(F.col("n") <= int(common["n"].to_numpy().min(initial=1 << 62))).select(F.col("word").alias("key"), F.col("uses").alias("n"))
    rare = write_segments(rare, vocabulary, WORDS)
    # Counts of rare words are read back a little higher or lower; the shares of all words must still add up to 1.
    used = words.agg(F.coalesce(F.sum("uses"), F.lit(0))).first()[0] + rare.agg(F.coalesce(F.sum(F.aggregate("more", F.lit(0.0), add)), F.lit(0.0))).first()[0]
    # Each part of one filter meets each part of the other; the rare words need far less memory than the pairs.
    word_parts, pair_parts = filter_parts(rare, most_filter_bytes), filter_parts(pairs, most_filter_bytes)

    def models() -> Iterator[PairModel]:
        for part in word_parts:
            some = LevelFilter(rare, WORDS, part)
            for pair_part in pair_parts:
                yield PairModel(head, some, LevelFilter(pairs, PAIRS, pair_part), used + 0.1 * (vocabulary + 1), prior)

    parts = models()
    return words.select("word", "n"), next(parts), parts


def _added_scores(shared: Broadcast) -> Callable:
    """What one part of the model adds to the score of each text."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            done = 0
            for part in text_slices(batch.column("text")):
                tokens, row = tokens_of(part)
                logs = model.logs(tokens, model.head.find(np.append(END, tokens)))
                yield pa.RecordBatch.from_arrays([batch.column("id").slice(done, len(part)), pa.array(np.bincount(row, logs, len(part)))], ["id", "score"])
                done += len(part)

    return rows


def score_texts(documents: DataFrame, training: Column, *, id_col: str = "doc_id", text_col: str = "text",
                head_words: int = 1 << 16, most_filter_bytes: int = 1 << 28, prior: float = 100.0) -> DataFrame:
    """Log10 probability of each text under a model of the rows where ``training`` holds.

    Columns: id, ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``,
    ``base_score`` (single words, add 0.1) and ``score``, where a word after a word takes
    ``(c(pair) + prior * p(word)) / (c(first) + prior)``.  The model holds all pairs of all training words.
    ``base_score`` is exact; in ``score`` larger counts are known to about a fifth.  Every text
    ends with a token of its own.

    A filter of more than ``most_filter_bytes`` goes to the workers in parts, one after another, and the texts
    are read once for each.  ``head_words`` only decides which words are looked up fast.

    A null or empty text is that token alone.  Rows with the same id are scored as one
    document of all their tokens.  Without training rows all words are unknown.
    """
    rows = documents.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"), F.coalesce(training, F.lit(False)).alias("training"))
    learned, texts = rows.where("training").select("text"), rows.select("id", "text")
    words, model, others = train_model(learned, head_words, most_filter_bytes, prior)
    total, vocabulary = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    denominator = total + 0.1 * (vocabulary + 1)
    context = documents.sparkSession.sparkContext
    shared = context.broadcast(model)
    del model  # Only the workers need it, and the others come next.

    def scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Score of each text, the sums over its common words for the other columns, and its other words with their number."""
        model = shared.value
        common = model.head
        for batch in batches:
            done = 0
            for part in text_slices(batch.column("text")):
                tokens, row = tokens_of(part)
                at = common.find(np.append(END, tokens))
                n = common.counts[at[1:]]
                known = n > 0
                logs = [known, np.log10((n + 0.1) / denominator) * known, model.logs(tokens, at)]
                sums = [np.bincount(row, w, len(part)) for w in logs]
                rare = at[1:] == len(common.hashes)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").slice(done, len(part)), pa.array(np.bincount(row, minlength=len(part))), pa.array(sums[0].astype(np.int64)), pa.array(sums[1]), pa.array(sums[2]),
                     *_words_by_text(tokens[rare], row[rare], len(part))],
                    ["id", "n_tokens", "n_known", "base_score", "score", "word", "times"])
                done += len(part)

    kind = rows.schema["id"].dataType.simpleString()
    numbers = "n_tokens long, n_known long, base_score double, score double"
    # Written, so that the texts are read once for both uses.
    found = materialize(texts.mapInArrow(scores, f"id {kind}, {numbers}, word array<long>, times array<long>"), "text_scores")
    rare = found.select("id", F.inline(F.arrays_zip("word", "times"))).join(words, "word", "left")
    single = F.col("times") * F.log10((F.coalesce("n", F.lit(0)) + 0.1) / F.lit(denominator))
    rest = rare.groupBy("id").agg(F.lit(0).cast("long").alias("n_tokens"), F.sum(F.when(F.col("n") > 0, F.col("times")).otherwise(0)).alias("n_known"),
                                  F.sum(single).alias("base_score"), F.lit(0.0).alias("score"))
    parts = found.drop("word", "times").unionByName(rest)
    for sent in map(context.broadcast, others):
        added = materialize(texts.mapInArrow(_added_scores(sent), f"id {kind}, score double"), "part_scores")
        sent.destroy()
        parts = parts.unionByName(added.select("id", *[F.lit(0).cast("long").alias(c) for c in ("n_tokens", "n_known")], F.lit(0.0).alias("base_score"), "score"))
    scored = parts.groupBy("id").agg(*[F.sum(c).alias(c) for c in ("n_tokens", "n_known", "base_score", "score")])
    return scored.withColumn("train_tokens", F.lit(total).cast("long")).withColumnRenamed("id", id_col)
