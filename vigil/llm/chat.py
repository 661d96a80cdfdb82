"""Training chats from dialogues of several speakers, once from each speaker's view."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Marks between messages, and any text that looks like one.
OPEN, CLOSE = "<|im_start|>", "<|im_end|>\n"
MARK = r"<(?=\|[A-Za-z0-9_]+\|>)"


def without_marks(text: Column) -> Column:
    return F.regexp_replace(text, MARK, "< ")


def speaker_views(turns: DataFrame, *, conversation_col: str = "conv_id", turn_col: str = "turn",
                  speaker_col: str = "role", text_col: str = "text", instructions: str = "system",
                  part_turns: int = 256) -> DataFrame:
    """Each dialogue rendered for each of its speakers: conversation, view, part, text, mask.

    In a view its own speaker is the assistant and every other speaker a user with a name;
    turns of the speaker ``instructions`` stay as they are and get no view.  ``mask`` lists
    the character ranges [start, end) of the assistant's words and closing marks, on which a
    model is trained.  Dialogues longer than ``part_turns`` turn numbers come in parts,
    so no row outgrows memory; all parts together hold every turn of every view.  Each part begins
    with the instructions of the first.

    Marks like ``<|im_end|>`` in names and texts get a space after the ``<``, so no message can pose as
    several.

    Turns go by their number, then speaker and text; a turn without number comes first.
    Repeated rows count once.  A null text is an empty turn, a null speaker is "unknown",
    and rows without conversation id form one conversation.  A dialogue that holds
    instructions only has no speaker and so no view.
    """
    rows = turns.select(
        F.col(conversation_col).alias("conversation"),
        F.coalesce(F.floor(F.col(turn_col) / part_turns), F.lit(0)).cast("long").alias("part"),
        F.col(turn_col).alias("turn"),
        F.coalesce(F.col(speaker_col).cast("string"), F.lit("unknown")).alias("speaker"),
        without_marks(F.coalesce(F.col(text_col).cast("string"), F.lit(""))).alias("text"),
    )
    speakers = rows.where(F.col("speaker") != instructions).select(F.col("conversation").alias("of"), F.col("speaker").alias("view")).distinct()
    parts = rows.groupBy("conversation", "part").agg(F.sort_array(F.collect_set(F.struct("turn", "speaker", "text"))).alias("turns"))
    opening = F.filter("turns", lambda turn: turn["speaker"] == instructions)
    opening = parts.where(F.size(opening) > 0).groupBy(F.col("conversation").alias("opened")).agg(F.min(F.struct("part", opening.alias("turns"))).alias("opening"))
    parts = parts.join(opening, F.col("conversation").eqNullSafe(F.col("opened")), "left")
    later = F.coalesce(F.col("part") > F.col("opening.part"), F.lit(False))
    parts = parts.withColumn("turns", F.when(later, F.concat("opening.turns", "turns")).otherwise(F.col("turns"))).drop("opened", "opening")
    views = parts.join(speakers, F.col("conversation").eqNullSafe(F.col("of")))

    def message(turn: Column) -> Column:
        own = turn["speaker"] == F.col("view")
        role = F.when(turn["speaker"] == instructions, F.lit("system")).when(own, F.lit("assistant")).otherwise(
            F.concat(F.lit("user name="), without_marks(F.regexp_replace(turn["speaker"], r"\s+", "_"))))
        return F.struct(F.concat(F.lit(OPEN), role, F.lit("\n")).alias("head"), F.concat(turn["text"], F.lit(CLOSE)).alias("body"), own.alias("own"))

    def advance(done: Column, m: Column) -> Column:
        start = done["end"] + F.char_length(m["head"])
        end = start + F.char_length(m["body"])
        span = F.array(F.struct(start.alias("start"), end.alias("end")))
        return F.struct(end.alias("end"), F.when(m["own"], F.concat(done["mask"], span)).otherwise(done["mask"]).alias("mask"))

    nothing = F.struct(F.lit(0).alias("end"), F.array().cast("array<struct<start: int, end: int>>").alias("mask"))
    written = views.withColumn("messages", F.transform("turns", message))
    return written.select(
        F.col("conversation").alias(conversation_col),
        "view",
        "part",
        F.array_join(F.transform("messages", lambda m: F.concat(m["head"], m["body"])), "").alias("text"),
        F.aggregate("messages", nothing, advance)["mask"].alias("mask"),
    )
