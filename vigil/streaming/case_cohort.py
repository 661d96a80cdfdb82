"""Case anchors detected from a stream of procedure rows.

Trigger rows are matched to the fixed stay table (a stream-static join),
reduced to ``(subject, stay, anchor to the second)`` and deduplicated by
the streaming engine, whose state holds one key per case anchor: small
next to the event stream, and kept without a watermark because a repeated
trigger may arrive at any time.  The Parquet sink's commit log together
with the checkpoint makes each anchor appear exactly once across restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from vigil.functions.time import truncate_to_second
from vigil.operators.cohort import long_stays
from vigil.sources.schemas import schema_of
from vigil.study import DEFAULT_STUDY, StudyDesign

ANCHOR = ["subject_id", "stay_id", "referencetime"]


def case_anchors(procedures: DataFrame, stays: DataFrame, study: StudyDesign = DEFAULT_STUDY) -> DataFrame:
    """Anchors of trigger rows inside long stays (streaming or batch input)."""
    triggers = procedures.where(F.col("itemid") == F.lit(study.trigger_item)).select("subject_id", "starttime")
    windows = long_stays(stays, study.min_los_days).select("subject_id", "stay_id", "intime", "outtime")
    matched = triggers.join(windows, "subject_id").where(
        (F.col("starttime") >= F.col("intime")) & (F.col("starttime") <= F.col("outtime"))
    )
    return matched.select("subject_id", "stay_id", truncate_to_second("starttime").alias("referencetime"))


def start_case_cohort(
    spark: SparkSession,
    source_dir: str,
    stays: DataFrame,
    output_dir: str,
    checkpoint_dir: str,
    study: StudyDesign = DEFAULT_STUDY,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the stream from Parquet procedure files landing in ``source_dir``."""
    stream = spark.readStream.schema(schema_of("procedureevents")).parquet(source_dir)
    anchors = case_anchors(stream, stays, study).dropDuplicates(ANCHOR)
    writer = (
        anchors.writeStream.format("parquet")
        .option("path", output_dir)
        .option("checkpointLocation", checkpoint_dir)
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_case_cohort(spark: SparkSession, output_dir: str) -> DataFrame:
    """Anchors committed so far."""
    return spark.read.parquet(output_dir).select(*ANCHOR)
