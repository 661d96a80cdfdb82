"""Records of large delimited text files, read by many tasks although quoted fields hold line breaks.

Whether a line break ends a record depends on all quotes before it.  So the quotes of each
block of a file are counted first; their running sum tells which blocks begin inside a quoted
field, and each block is then cut into records on its own.  A record that crosses blocks is
put together from its pieces, of which a block has two at most.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vigil.session import materialize

#: A whole record, the end of one begun in an earlier block, the begin of one that goes on in a later block
#: (added to TAIL if a record takes up the whole block), and the first record of a file.
WHOLE, TAIL, HEAD, FIRST = 0, 1, 2, 4
RECORDS = "file string, start long, kind int, record string"


def file_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines with the file and the first byte of the block they are in, in the order of the block."""
    lines = spark.read.option("lineSep", "\n").text(path)
    return lines.select(F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start"), "value")


def blocks_inside_quotes(lines: DataFrame) -> DataFrame:
    """The blocks that begin inside a quoted field: file, start."""
    quotes = F.sum(F.char_length("value") - F.char_length(F.replace("value", F.lit('"')))).alias("quotes")
    before = F.sum("quotes").over(Window.partitionBy("file").orderBy("start").rowsBetween(Window.unboundedPreceding, -1))
    return lines.groupBy("file", "start").agg(quotes).withColumn("before", before).where("before % 2 = 1").select("file", "start")


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, int, pa.Array]]:
    """File and start of each run of lines of one block."""
    for batch in batches:
        starts, files = batch["start"].to_numpy(), batch["file"].dictionary_encode().indices.to_numpy()
        cuts = np.flatnonzero((np.diff(starts) != 0) | (np.diff(files) != 0)) + 1
        for a, b in zip([0, *cuts], [*cuts, len(batch)]):
            if b > a:
                yield batch["file"][a].as_py(), int(starts[a]), batch["value"].slice(a, b - a)


def _rows(file: str, start: int, kinds: list[int] | np.ndarray, records: pa.Array) -> pa.RecordBatch:
    n = len(records)
    return pa.RecordBatch.from_arrays(
        [pa.array([file] * n, pa.string()), pa.array([start] * n, pa.int64()), pa.array(kinds, pa.int32()), records.cast(pa.string())],
        ["file", "start", "kind", "record"])


def cut_records(inside: frozenset[tuple[str, int]]):
    """Function that joins the lines of each block to records; ``inside`` names the blocks that begin in a quoted field."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, open_lines, kind = None, [], WHOLE
        for file, start, lines in _blocks(batches):
            if (file, start) != block:
                if open_lines:
                    yield _rows(*block, [kind | HEAD], pa.array(["\n".join(open_lines)]))
                block, open_lines = (file, start), []
                kind = TAIL if block in inside else FIRST if start == 0 else WHOLE
            quotes = pc.count_substring(lines, '"').to_numpy(zero_copy_only=False)
            # A record stays open after an odd number of quotes.
            still_open = (np.cumsum(quotes) + bool(open_lines or kind == TAIL)) % 2 == 1
            ends = np.flatnonzero(~still_open) + 1
            if not len(ends):
                open_lines += lines.to_pylist()
                continue
            groups = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], ends]), pa.int32()), lines.slice(0, ends[-1]))
            records = pc.binary_join(groups, "\n")
            if open_lines:
                records = pa.concat_arrays([pa.array(["\n".join([*open_lines, records[0].as_py()])]), records.slice(1)])
            yield _rows(file, start, [kind, *[WHOLE] * (len(records) - 1)], records)
            open_lines, kind = lines.slice(ends[-1]).to_pylist(), WHOLE
        if open_lines:
            yield _rows(*block, [kind | HEAD], pa.array(["\n".join(open_lines)]))

    return rows


def joined_pieces(cut: DataFrame) -> DataFrame:
    """Records put together from the pieces that lie in different blocks."""
    pieces = cut.where(F.col("kind").isin(TAIL, HEAD, TAIL | HEAD))
    number = F.count(F.when(F.col("kind") == HEAD, 1)).over(Window.partitionBy("file").orderBy("start", "kind"))
    joined = pieces.withColumn("number", number).groupBy("file", "number").agg(F.sort_array(F.collect_list(F.struct("start", "kind", "record"))).alias("pieces"))
    return joined.select("file", F.array_join(F.col("pieces.record"), "\n").alias("record"))


@contextmanager
def same_blocks(spark: SparkSession) -> Iterator[None]:
    """Files are cut into the same blocks each time, also if executors come or go meanwhile."""
    name = "spark.sql.files.minPartitionNum"
    before = spark.conf.get(name, None)
    spark.conf.set(name, before or str(spark.sparkContext.defaultParallelism))
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, before)


def largest_file(spark: SparkSession, path: str) -> int:
    """Bytes of the largest file at ``path``; no file is read."""
    return spark.read.format("binaryFile").load(path).agg(F.max("length")).first()[0] or 0


def block_bytes(spark: SparkSession) -> int:
    """Bytes that a task reads of a file at once, as set for the session."""
    number, unit = re.match(r"(\d+)\s*([kmgtp]?)", spark.conf.get("spark.sql.files.maxPartitionBytes").lower()).groups()
    return int(number) << 10 * " kmgtp".index(unit or " ")


def text_records(spark: SparkSession, path: str) -> DataFrame:
    """The records of headed text files as written, without the header: one string column ``record``.

    Fields that hold quotes must be quoted and their quotes doubled.  A record may end in
    \\n or \\r\\n; in one that ends in \\r\\n, the same in a field becomes \\n.  Empty lines between records are dropped.
    All files must have the same header.  The records are written once to the shared folder.

    The text is read twice.  The names of the blocks that begin inside a field go to every
    worker: some bytes for each block of text.
    """
    with same_blocks(spark):
        lines = file_lines(spark, path)
        inside = frozenset((r.file, r.start) for r in blocks_inside_quotes(lines).toLocalIterator())
        cut = materialize(lines.mapInArrow(cut_records(inside), RECORDS), "text_records")
    headers = [r.record for r in cut.where(F.col("kind") == FIRST).select(F.rtrim("record", F.lit("\r")).alias("record")).distinct().limit(2).collect()]
    if len(headers) > 1:
        raise ValueError(f"the files of {path} have different headers: {headers}")
    records = cut.where(F.col("kind") == WHOLE).select("record").unionByName(joined_pieces(cut).select("record"))
    plain = F.when(F.endswith("record", F.lit("\r")), F.replace(F.expr("left(record, char_length(record) - 1)"), F.lit("\r\n"), F.lit("\n")))
    return records.select(plain.otherwise(F.col("record")).alias("record")).where("record <> ''")
