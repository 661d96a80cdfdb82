"""Hourly vital-sign summaries maintained from a stream of chart rows.

Chart rows can arrive days late, and no row may be dropped, so a watermark
cannot bound the state of a streaming aggregation.  Instead every
micro-batch is reduced to mergeable partial summaries (count, count of
values, sum, minimum, maximum per stay, item and clock hour) that are
written under the batch's id.  Rewriting a batch id replaces its partials,
so a batch replayed after a failure is never counted twice, and the
checkpoint guarantees no batch is skipped.  The current summary is the merge
of all partials, a batch aggregate over data much smaller than the raw
stream.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from vigil.functions.time import truncate_to_hour
from vigil.sources.schemas import schema_of
from vigil.study import VITAL_SIGNS

GROUP = ["stay_id", "itemid", "hour"]


def hourly_partials(rows: DataFrame, items: list[int]) -> DataFrame:
    """Mergeable partial summaries of chart rows per stay, item and clock hour."""
    return (
        rows.where(F.col("itemid").isin(items))
        .withColumn("valuenum", F.nanvl("valuenum", F.lit(None).cast("double")))
        .groupBy(F.col("stay_id"), F.col("itemid"), truncate_to_hour("charttime").alias("hour"))
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.count("valuenum").alias("n_values"),
            F.sum("valuenum").alias("sum_value"),
            F.min("valuenum").alias("min_value"),
            F.max("valuenum").alias("max_value"),
        )
    )


def merge_partials(partials: DataFrame) -> DataFrame:
    """Combine partial summaries into one row per stay, item and hour."""
    merged = partials.groupBy(*GROUP).agg(
        F.sum("n").alias("n"),
        F.sum("n_values").alias("_nv"),
        F.sum("sum_value").alias("_sum"),
        F.min("min_value").alias("min_value"),
        F.max("max_value").alias("max_value"),
    )
    mean = F.when(F.col("_nv") > 0, F.col("_sum") / F.col("_nv"))
    return merged.select(*GROUP, "n", "min_value", "max_value", mean.alias("mean_value"))


def start_signal_bins(
    spark: SparkSession,
    source_dir: str,
    table_dir: str,
    checkpoint_dir: str,
    items: list[int] | None = None,
    available_now: bool = True,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Start the stream from Parquet files landing in ``source_dir``.

    With ``available_now`` the query processes what has arrived and stops;
    restarting it with the same ``checkpoint_dir`` resumes after the last
    committed batch.
    """
    items = list(VITAL_SIGNS.values()) if items is None else items
    reader = spark.readStream.schema(schema_of("chartevents"))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    stream = reader.parquet(source_dir)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        target = os.path.join(table_dir, f"batch_id={batch_id}")
        hourly_partials(batch, items).write.mode("overwrite").parquet(target)

    writer = stream.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_signal_bins(spark: SparkSession, table_dir: str) -> DataFrame:
    """The current hourly summaries: all committed partials merged."""
    return merge_partials(spark.read.parquet(table_dir).drop("batch_id"))
