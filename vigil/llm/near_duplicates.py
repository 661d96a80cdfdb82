"""Join documents whose sets of word n-grams have a high Jaccard similarity.

Documents with equal sets are one.  Minimum hashes put the others into small cells:
two similar sets meet in a cell but for about one pair in ten million.  Inside a cell
the sets are sorted by size and cut into blocks, and only tiles of two blocks with
compatible sizes are compared.  In a tile, bit counts of hashed bitmaps bound each
overlap from above, and the pairs that remain are intersected exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vigil.llm.arrays import mix, span_hashes, text_slices, words_of
from vigil.llm.components import connected_components
from vigil.session import materialize

#: A cell key joins so many minimum hashes; a set has so many keys.
HASHES, KEYS = 5, 60
#: Minimum hashes are taken of a sample of at least about so many n-grams.
SAMPLE = 256
CONSTANTS = np.random.default_rng(0).integers(0, 1 << 32, (2, HASHES * KEYS), np.uint32)


def shingle_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct hashes of each text's word n-grams, and where each text's begin.

    A text with fewer words has their whole sequence as its one member.
    """
    words = words_of(texts, lower=True)
    starts, hashes = words.windows(size)
    rows = words.rows[starts]
    n = np.diff(words.first)
    short = np.flatnonzero((n > 0) & (n < size))
    whole = span_hashes(words.hashes, words.first[short], words.first[short + 1])
    rows, hashes = np.concatenate([rows, short]), np.concatenate([hashes, whole])
    order = np.lexsort((hashes, rows))
    rows, hashes = rows[order], hashes[order]
    new = np.ones(len(rows), bool)
    new[1:] = (rows[1:] != rows[:-1]) | (hashes[1:] != hashes[:-1])
    return hashes[new], np.searchsorted(rows[new], np.arange(len(texts) + 1))


def sample_level(sizes: np.ndarray) -> np.ndarray:
    return np.maximum(0, np.floor(np.log2(np.maximum(sizes, 1) / SAMPLE))).astype(np.int64)


def cell_keys(sets: np.ndarray, first: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and key of each set; large sets are sampled by hash, at the same rate as sets of similar size."""
    sizes = np.diff(first)
    rows = np.repeat(np.arange(len(sizes)), sizes)
    own, next_one = sample_level(sizes), sample_level(sizes * 100 // percent)
    found_rows, found_keys = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
    for level in np.union1d(own, next_one):
        chosen = ((own == level) | (next_one == level))[rows] & (sets & np.uint64((1 << int(level)) - 1) == 0)
        at = rows[chosen]
        if not len(at):
            continue
        begin = np.flatnonzero(np.diff(at, prepend=-1))
        values = (sets[chosen] >> np.uint64(32)).astype(np.uint32)
        for k in range(KEYS):
            key = np.full(len(begin), k * 64 + int(level), np.uint64)
            for h in range(k * HASHES, (k + 1) * HASHES):
                key = mix(key + np.minimum.reduceat((values ^ CONSTANTS[0, h]) * (CONSTANTS[1, h] | np.uint32(1)), begin))
            found_rows.append(at[begin])
            found_keys.append(key)
    return np.concatenate(found_rows), np.concatenate(found_keys)


def tile_links(ids: np.ndarray, blocks: np.ndarray, sets: np.ndarray, first: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links that connect the similar sets of a tile; those that close a circle are left out."""
    sizes = np.diff(first)
    order = np.lexsort((ids, sizes))
    width = 1 << int(2 * sizes.max(initial=1)).bit_length()
    bitmaps = np.zeros((len(ids), max(1, width // 64)), np.uint64)
    at = mix(sets) % np.uint64(width)
    np.bitwise_or.at(bitmaps, (np.repeat(np.arange(len(ids)), sizes), (at >> np.uint64(6)).astype(np.int64)), np.uint64(1) << (at & np.uint64(63)))
    ids, blocks, sizes, begin, bitmaps = ids[order], blocks[order], sizes[order], first[:-1][order], bitmaps[order]
    group, links = np.arange(len(ids)), []
    across = len(np.unique(blocks)) > 1
    for i in range(len(ids)):
        end = np.searchsorted(sizes, sizes[i] * 100 // percent, "right")
        others = np.arange(i + 1, end)
        others = others[(group[others] != group[i]) & (not across or blocks[others] != blocks[i])] if len(others) else others
        if not len(others):
            continue
        apart = np.bitwise_count(bitmaps[others] ^ bitmaps[i]).sum(1, dtype=np.int64)
        both = sizes[i] + sizes[others]
        most = np.minimum((both - apart) // 2, sizes[i])
        mine = sets[begin[i] : begin[i] + sizes[i]]
        for j in others[100 * most >= percent * (both - most)]:
            if group[j] != group[i]:
                common = len(np.intersect1d(mine, sets[begin[j] : begin[j] + sizes[j]], assume_unique=True))
                if 100 * common >= percent * (sizes[i] + sizes[j] - common):
                    links.append((ids[i], ids[j]))
                    group[group == group[j]] = group[i]
    return links


def near_duplicate_groups(documents: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", words: int = 5,
                          percent: int = 75, block: int = 1000) -> DataFrame:
    """The size of each document's n-gram set and its group: id, ``n_shingles``, ``component_id``.

    Two documents are linked when their sets share at least ``percent`` % of their union.
    A group holds all that links reach and is named by its smallest id.  Texts are compared
    in lower case (A-Z).  Null and empty texts have no n-grams and stay alone.  Ids are whole
    numbers; a row without id is left out, and repeated rows give equal rows.
    """
    plain = documents.where(F.col(id_col).isNotNull()).select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))

    def slices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            done = 0
            for texts in text_slices(batch.column("text")):
                yield batch.column("id").slice(done, len(texts)).to_numpy(), *shingle_sets(texts, words)
                done += len(texts)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, sets, first in slices(batches):
            total = span_hashes(sets, first[:-1], first[1:])
            again = span_hashes(mix(sets), first[:-1], first[1:])
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in (ids, np.diff(first), total.view(np.int64), again.view(np.int64))], ["id", "size", "x", "y"])

    sized = materialize(plain.mapInArrow(measure, "id long, size long, x long, y long"), "set_sizes")
    same = sized.where("size > 0").groupBy("size", "x", "y").agg(F.min("id").alias("set"))
    chosen = materialize(same.select("set", "size"), "distinct_sets")

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, sets, first in slices(batches):
            rows, found = cell_keys(sets, first, percent)
            yield pa.RecordBatch.from_arrays([pa.array(ids[rows]), pa.array(found.view(np.int64))], ["id", "cell_key"])

    keyed = plain.mapInArrow(keys, "id long, cell_key long").join(chosen.select(F.col("set").alias("id")), "id", "left_semi")
    hub = keyed.groupBy("cell_key").agg(F.min("id").alias("a"), F.max("id").alias("last")).where("a < last").select("cell_key", "a")
    cells = connected_components(keyed.join(hub, "cell_key").select("a", F.col("id").alias("b")))

    rank = F.row_number().over(Window.partitionBy("cell").orderBy("size", "id"))
    members = cells.join(chosen, F.col("id") == F.col("set")).select("id", "size", F.col("component").alias("cell"))
    members = materialize(members.withColumn("block", F.floor((rank - 1) / block)), "cell_members")
    bands = members.groupBy("cell", "block").agg(F.min("size").alias("least"), F.max("size").alias("most"))
    low, high = bands.alias("low"), bands.alias("high")
    tiles = low.join(high, F.expr(f"low.cell = high.cell AND low.block <= high.block AND {percent} * high.least <= 100 * low.most"))
    tiles = tiles.select("low.cell", F.col("low.block").alias("i"), F.col("high.block").alias("j"))
    placed = members.join(tiles.select("cell", "i", "j", F.explode(F.array_distinct(F.array("i", "j"))).alias("block")), ["cell", "block"])
    texts = placed.join(plain, "id").select("cell", "i", "j", "id", "block", "text")

    def compare(table: pa.Table) -> pa.Table:
        parts = [shingle_sets(t, words) for chunk in table.column("text").chunks for t in text_slices(chunk)]
        sets = np.concatenate([s for s, _ in parts])
        first = np.concatenate([[0], np.cumsum(np.concatenate([np.diff(f) for _, f in parts]))])
        links = tile_links(table["id"].to_numpy(), table["block"].to_numpy(), sets, first, percent)
        return pa.table({"a": pa.array([a for a, _ in links], pa.int64()), "b": pa.array([b for _, b in links], pa.int64())})

    links = texts.groupBy("cell", "i", "j").applyInArrow(compare, "a long, b long")
    groups = connected_components(links).withColumnRenamed("id", "set")
    named = same.join(groups, "set", "left").select("size", "x", "y", F.coalesce("component", "set").alias("component_id"))
    result = sized.join(named, ["size", "x", "y"], "left")
    return result.select(F.col("id").alias(id_col), F.col("size").alias("n_shingles"), F.coalesce("component_id", "id").alias("component_id"))
