"""Mix sources to target weights by a low-discrepancy schedule.

The mix is a row of slots, each of one block of words.  Slot numbers, read as van der
Corput points, fall into the sources' shares of the unit interval, so that every stretch
of the mix is close to the target weights.  The n-th slot of a source takes the n-th block
of its shuffled documents, and starts again when all are used.  All of it is DataFrame
expressions.
"""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vigil.session import materialize

SPACE = r"[\x20\x09-\x0D]+"
#: Documents are shuffled within parts of their source, so that no task sorts a whole source.
PART_BITS = 12
#: Slots written out at a time for each source.
SLOTS_AT_ONCE = 4096


def word_count(text: Column) -> Column:
    """Runs of characters other than space and \\t to \\r; a null text has none."""
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(" \t\n\v\f\r"))
    return F.when(trimmed == "", 0).otherwise(F.size(F.split(trimmed, SPACE))).cast("long")


def source_targets(sources: DataFrame, *, share: float, most_repeats: int) -> DataFrame:
    """``sources`` (source, weight, source_size) with the words that the mix takes of each: target.

    Together they get ``share`` times all words, dealt by weight.  None gets more than
    ``most_repeats`` times its own words; what is over goes to the others by weight.
    """
    most = F.col("source_size") * most_repeats
    ranked = sources.withColumn("full_at", F.try_divide(most, F.col("weight")))
    upward = Window.orderBy(F.col("full_at").asc_nulls_last(), "source").rowsBetween(Window.unboundedPreceding, -1)
    onward = Window.orderBy(F.col("full_at").asc_nulls_last(), "source").rowsBetween(0, Window.unboundedFollowing)
    # Words for each unit of weight if exactly the sources before this one are full; the right level is the highest.
    total = F.sum("source_size").over(Window.partitionBy()) * share
    level = F.try_divide(total - F.coalesce(F.sum(most).over(upward), F.lit(0)), F.sum("weight").over(onward))
    ranked = ranked.withColumn("level", level).withColumn("level", F.max("level").over(Window.partitionBy()))
    target = F.least(most.cast("double"), F.coalesce(F.col("level") * F.col("weight"), F.lit(0.0)))
    return ranked.withColumn("target", target).drop("full_at", "level")


def shuffled(sized: DataFrame) -> DataFrame:
    """``sized`` with the place of each document's first word among the words of its source in shuffled order: begin.

    ``row`` tells the documents of a part apart.
    """
    placed = sized.withColumn("part", F.shiftrightunsigned("order", 64 - PART_BITS))
    parts = placed.groupBy("source", "part").agg(F.sum("size").alias("words"))
    before = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select(F.col("source").alias("of"), F.col("part").alias("of_part"), F.coalesce(F.sum("words").over(before), F.lit(0)).alias("before"))
    inside = Window.partitionBy("source", "part").orderBy("order", "id", "size")
    placed = placed.withColumns({
        "begin": F.sum("size").over(inside.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size"),
        "row": F.row_number().over(inside),
    })
    placed = placed.join(parts, F.col("source").eqNullSafe(F.col("of")) & (F.col("part") == F.col("of_part")))
    return placed.withColumn("begin", F.col("begin") + F.col("before")).drop("of", "of_part", "before", "order")


def earlier_slots(point: Column, begin: Column, end: Column, bits: int) -> Column:
    """How many slots before that of ``point`` have their point in [begin, end).

    A slot is its point with the ``bits`` binary digits in reverse.  The slots before it
    fall into one group for each 1 of its digits, and the points of a group are evenly spaced.
    """

    def below(bound: Column, step: int) -> Column:
        first = point.bitwiseAND(F.lit((1 << step - 1) - 1))
        return F.shiftright(bound - first + ((1 << step) - 1), step)

    groups = [F.when(point.bitwiseAND(F.lit(1 << step - 1)) != 0, below(end, step) - below(begin, step)).otherwise(0) for step in range(1, bits + 1)]
    return reduce(add, groups, F.lit(0).cast("long"))


def schedule(sources: DataFrame, block_words: int) -> DataFrame:
    """The slots of the mix: slot, number (of the source), block, and how many of the block's words are taken: taken.

    ``sources`` has number, source_size and target.
    """
    blocks, words = F.ceil(F.col("source_size") / block_words), F.round("target").cast("long")
    rounds = F.coalesce(F.floor(F.try_divide(words, F.col("source_size"))), F.lit(0))
    planned = sources.where("source_size > 0").select("number", blocks.alias("blocks"), rounds.alias("rounds"), (words - rounds * F.col("source_size")).alias("rest"))
    planned = planned.withColumn("slots", F.col("rounds") * F.col("blocks") + F.ceil(F.col("rest") / block_words))
    until = F.sum("slots").over(Window.orderBy("number"))
    shares = materialize(planned.withColumn("end", until).withColumn("begin", F.col("end") - F.col("slots")).where("slots > 0"), "mix_shares")
    bits = max(1, int((shares.agg(F.max("end")).first()[0] or 1) - 1).bit_length())
    some = F.sequence(F.col("begin"), F.col("end") - 1, F.lit(SLOTS_AT_ONCE).cast("long"))
    points = shares.withColumn("first", F.explode(some)).repartition("number", "first")
    points = points.withColumn("point", F.explode(F.sequence("first", F.least(F.col("first") + SLOTS_AT_ONCE, "end") - 1)))
    points = points.withColumn("rank", earlier_slots(F.col("point"), F.col("begin"), F.col("end"), bits))
    digits = F.reverse(F.lpad(F.bin("point"), bits, "0"))
    block = F.col("rank") % F.col("blocks")
    last_round = F.floor(F.col("rank") / F.col("blocks")) == F.col("rounds")
    return points.select(
        F.conv(digits, 2, 10).cast("long").alias("slot"), "number", block.alias("block"),
        F.when(last_round, F.least(F.col("rest") - block * block_words, F.lit(block_words))).otherwise(block_words).alias("taken"))


def mix_sources(documents: DataFrame, weights: DataFrame, *, id_col: str = "doc_id", source_col: str = "source", text_col: str = "text",
                share: float = 1.5, most_repeats: int = 2, block_words: int = 2048, seed: int = 0) -> DataFrame:
    """Where the mix takes each document: id, source, size, source_size, target, places.

    ``weights`` has source and weight; a source without weight stays out.  ``size`` counts
    words, ``target`` is what the mix takes of the whole source (see ``source_targets``), and
    it takes that to the word.  ``places`` lists the slot, the first word and the number of
    words of each stretch of the document in the mix.  Slots are in training order; numbers that
    no slot has are left out.  A document comes again only after all of its source.

    The order depends on ``seed``, ids and sizes only, so reruns agree.  A null source is a source of
    its own; null and empty texts have size 0 and no place; repeated rows are placed once each.
    """
    sized = materialize(documents.select(
        F.col(id_col).alias("id"), F.col(source_col).cast("string").alias("source"), word_count(F.col(text_col).cast("string")).alias("size"),
        F.xxhash64(F.lit(seed), F.col(id_col)).alias("order")), "document_sizes")
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    given = weights.select(F.col("source").alias("of"), F.col("weight").cast("double").alias("weight"))
    sizes = sizes.join(given, F.col("source").eqNullSafe(F.col("of")), "left").drop("of").fillna(0.0, "weight")
    targets = source_targets(sizes, share=share, most_repeats=most_repeats)
    sources = materialize(targets.withColumn("number", F.row_number().over(Window.orderBy("source"))), "mix_sources")

    known = sources.select(F.col("source").alias("of"), "number", "source_size", "target")
    placed = shuffled(sized).join(known, F.col("source").eqNullSafe(F.col("of"))).drop("of")
    ends = F.col("begin") + F.col("size")
    touched = F.sequence(F.floor(F.col("begin") / block_words), F.floor((ends - 1) / block_words))
    parts = placed.select("*", F.explode_outer(F.when(F.col("size") > 0, touched)).alias("block"))
    first = F.greatest("begin", F.col("block") * block_words)
    parts = parts.withColumns({"first": first, "words": F.least(ends, (F.col("block") + 1) * block_words) - first})
    used = parts.join(schedule(sources, block_words), ["number", "block"], "left")
    words = F.least("words", F.col("taken") - (F.col("first") - F.col("block") * block_words))
    place = F.struct("slot", (F.col("first") - F.col("begin")).alias("start"), words.alias("n_words"))
    document = ["id", "source", "size", "source_size", "target"]
    mixed = used.groupBy(*document, "part", "row").agg(F.sort_array(F.collect_list(F.when(F.col("slot").isNotNull() & (words > 0), place))).alias("places"))
    return mixed.select(F.col("id").alias(id_col), F.col("source").alias(source_col), *document[2:], "places")
