"""Group spelling variants: words that differ by one inserted, deleted or replaced letter.

The common prefix and the common suffix of two such words together reach the longer
length minus one.  One of the two also covers nearly half of the longer word, so words meet
in cells of equal halves.  Large cells are cut into blocks, and each pair of blocks is
one tile, in which padded matrices of code points are compared all at once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigil.llm.arrays import BYTE_VALUES, LOWER, runs, span_hashes, strings, text_bytes, text_slices
from vigil.llm.components import ends_of
from vigil.session import materialize

#: UTF-8 writes U+00C0 to U+00FF as this byte and one more.
LATIN_LEAD = 0xC3
ASCII_LETTERS = np.zeros(256, bool)
ASCII_LETTERS[0x61:0x7B] = True
#: Words compared at once, and the most code points that a block of long words may hold.
BLOCK, BLOCK_LETTERS = 256, 1 << 16


def letter_runs(texts: pa.Array, least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bytes of the texts with A-Z in lower case, and the runs of at least so many letters A-Z, a-z and U+00C0 to U+00FF."""
    data, offsets = text_bytes(texts)
    data = LOWER[data]
    leads = data == LATIN_LEAD
    chosen = ASCII_LETTERS[data] | leads
    chosen[1:] |= leads[:-1]
    starts, ends = runs(chosen, offsets)
    before = np.concatenate([[0], np.cumsum(leads)])
    long = ends - starts - (before[ends] - before[starts]) >= least
    return data, starts[long], ends[long]


def word_counts(documents: DataFrame, text_col: str, least: int) -> DataFrame:
    """Occurrences of every word of at least ``least`` letters in all texts: word, n."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_slices(batch.column(0)):
                data, starts, ends = letter_runs(texts, least)
                _, first, n = np.unique(span_hashes(BYTE_VALUES[data], starts, ends), return_index=True, return_counts=True)
                yield pa.RecordBatch.from_arrays([strings(data, starts[first], ends[first]), pa.array(n)], ["word", "n"])

    texts = documents.select(F.col(text_col).cast("string").alias("text"))
    return texts.mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def tiles(words: DataFrame) -> DataFrame:
    """Each word once for every tile it is compared in: tile, longer, half, suffix, across, block, word, n.

    A cell holds the words of ``longer`` letters or one less that have the same first or
    last ``half`` letters.  A tile is one block of a cell or, if ``across``, two of them.
    """
    size = F.char_length("word")
    cells = []
    for longer in (size, size + 1):
        half = F.floor((longer - 1) / 2).cast("int")
        for suffix, part in ((False, F.substring("word", F.lit(1), half)), (True, F.right("word", half))):
            cell = F.xxhash64(longer, F.lit(suffix), part)
            cells.append(F.struct(cell.alias("cell"), longer.alias("longer"), half.alias("half"), F.lit(suffix).alias("suffix")))
    placed = words.select("word", "n", F.inline(F.array(*cells)))
    room = F.greatest(F.lit(1), F.least(F.lit(BLOCK), F.floor(F.lit(BLOCK_LETTERS) / F.col("longer"))))
    large = placed.groupBy("cell", "longer").count().where(F.col("count") > room)
    large = materialize(large.select("cell", F.ceil(F.col("count") / room).alias("blocks")), "large_cells")
    placed = placed.join(large, "cell", "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    placed = placed.withColumn("block", F.pmod(F.xxhash64("word"), "blocks"))
    placed = placed.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    tile = F.xxhash64("cell", F.least("block", "other"), F.greatest("block", "other"))
    return placed.select(tile.alias("tile"), "longer", "half", "suffix", (F.col("block") != F.col("other")).alias("across"), "block", "word", "n")


def shared_ends(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Length of the common prefix and of the common suffix of every two of some different words."""
    sizes = np.char.str_len(words)
    width = int(sizes.max())
    letters = words.view(np.uint32).reshape(len(words), -1)[:, :width]
    turned = np.take_along_axis(letters, np.maximum(sizes[:, None] - 1 - np.arange(width), 0), 1)
    turned[np.arange(width) >= sizes[:, None]] = 0
    found = []
    for matrix in (letters, turned):
        equal, length = ~np.eye(len(words), dtype=bool), np.zeros((len(words), len(words)), np.int32)
        for column in np.ascontiguousarray(matrix.T):
            equal &= column[:, None] == column
            if not equal.any():
                break
            length += equal
        found.append(length)
    return found[0], found[1]


def near_words(rows: pa.Table) -> pa.RecordBatch:
    """For each word of some whole tiles that has near words there: their number, and the first of them."""
    tile, longer, half, suffix, across, block, n = (rows[c].to_numpy() for c in ("tile", "longer", "half", "suffix", "across", "block", "n"))
    words = np.array(rows["word"].to_pylist())
    sizes = np.char.str_len(words)
    front, back = shared_ends(words)
    near = (tile[:, None] == tile) & (np.maximum(sizes[:, None], sizes) == longer) & (front + back >= longer - 1)
    # Words that share the first half meet in the cell of that half.
    near &= ~suffix | (front < half)
    near &= ~across | (block[:, None] != block)
    at = np.flatnonzero(near.any(1))
    best = near[at].argmax(1)
    columns = [pa.array(words[at], pa.string()), pa.array(near[at].sum(1)), pa.array(words[best], pa.string()), pa.array(n[best])]
    return pa.RecordBatch.from_arrays(columns, ["word", "n_near", "form", "form_n"])


def whole_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The same rows, cut only between tiles; equal tiles are neighbours."""
    rest = []
    for batch in batches:
        changes = np.flatnonzero(np.diff(batch["tile"].to_numpy())) + 1
        if rest and len(batch) and rest[-1]["tile"][-1] != batch["tile"][0]:
            changes = np.append(0, changes)
        if len(changes):
            yield pa.Table.from_batches([*rest, batch.slice(0, changes[-1])])
            rest = []
            batch = batch.slice(changes[-1])
        if len(batch):
            rest.append(batch)
    if rest:
        yield pa.Table.from_batches(rest)


def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``near_words`` of rows sorted by ``longer``, tile, falling n and word, a few tiles at a time."""
    for rows in whole_tiles(batches):
        longer = rows["longer"].to_numpy()
        bounds = np.concatenate([[0], np.flatnonzero(np.diff(rows["tile"].to_numpy())) + 1, [len(rows)]])
        at = 0
        while at < len(bounds) - 1:
            start = bounds[at]
            size = longer[start]
            end = min(start + min(BLOCK, BLOCK_LETTERS // size), np.searchsorted(longer, 2 * size, "right"))
            after = max(at + 1, np.searchsorted(bounds, end, "right") - 1)
            yield near_words(rows.slice(start, bounds[after] - start))
            at = after


def spelling_variants(documents: DataFrame, *, text_col: str = "text", min_letters: int = 5, min_count: int = 3, min_ratio: float = 2) -> DataFrame:
    """Words with the more frequent spelling that each is a variant of: word, n, n_near, form, form_n, root.

    Words are runs of the letters A-Z, a-z and U+00C0 to U+00FF with A-Z in lower case, of at
    least ``min_letters`` letters and ``min_count`` occurrences (``n``) in all texts.  Near
    words differ by one inserted, deleted or replaced letter; ``n_near`` counts them.
    ``form`` is the near word of most occurrences, the first in code-point order among equals,
    if it has at least ``min_ratio`` (over 1) times those of the word, and else null.
    ``root`` is where following the forms ends: the word itself if it has no form.

    Null and empty texts have no words; a repeated row counts again.
    """
    if min_ratio <= 1:
        raise ValueError("min_ratio must be over 1, or two words could be forms of each other")
    words = materialize(word_counts(documents, text_col, min_letters).where(F.col("n") >= min_count), "words")
    ordered = tiles(words).repartition("tile").sortWithinPartitions("longer", "tile", F.desc("n"), "word")
    found = ordered.mapInArrow(compare, "word string, n_near long, form string, form_n long")
    best = found.groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min(F.struct((-F.col("form_n")).alias("order"), "form")).alias("best"))
    near = words.join(best, "word", "left").withColumn("near_n", -F.col("best.order"))
    is_form = F.col("near_n") >= min_ratio * F.col("n")
    named = materialize(near.select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(is_form, F.col("best.form")).alias("form"), F.when(is_form, F.col("near_n")).alias("form_n")), "spellings")
    roots = ends_of(named.where("form IS NOT NULL").select("word", F.col("form").alias("root")))
    return named.join(roots, "word", "left").withColumn("root", F.coalesce("root", "word"))
