"""Hour-by-hour table of whole stays, as a bedside early warning would see them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vigil.functions.time import hours_between, shift_hours
from vigil.operators.cohort import STAY_KEY, long_stays, trigger_events, trigger_stay_matches
from vigil.operators.signals import join_in_parts, signal_events
from vigil.study import DEFAULT_STUDY, StudyDesign


def early_warning_table(
    charts: DataFrame, procedures: DataFrame, stays: DataFrame, study: StudyDesign = DEFAULT_STUDY
) -> DataFrame:
    """One row per completed hour of every long stay, with the hours left to its next trigger.

    Signals are the hour's means, carried forward within the stay.  Nothing
    measured after an hour's end enters its row.
    """
    names = study.signal_names()
    n_hours = F.floor(hours_between("intime", "outtime")).cast("int")
    closed = long_stays(stays, study.min_los_days).select(*STAY_KEY, "intime", n_hours.alias("n_hours")).where("n_hours > 0")
    hours = closed.select(
        *STAY_KEY, "intime", F.explode(F.sequence(F.lit(0), F.col("n_hours") - 1)).alias("hour"),
        F.lit(None).cast("bigint").alias("itemid"), F.lit(None).cast("double").alias("valuenum"),
    )
    hour = F.ceil(hours_between("intime", "charttime")).cast("int") - 1
    readings = join_in_parts(signal_events(charts, study.signals), closed).withColumn("hour", hour)
    readings = readings.where("hour >= 0 AND hour < n_hours").select(hours.columns)
    # The empty rows keep hours without readings in the aggregate.
    means = hours.unionByName(readings).groupBy(*STAY_KEY, "intime", "hour").agg(
        *[F.avg(F.when(F.col("itemid") == item, F.col("valuenum"))).alias(n) for n, item in study.signals.items()]
    )
    so_far = Window.partitionBy(*STAY_KEY).orderBy("hour").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    triggers = trigger_stay_matches(trigger_events(procedures, study.trigger_item), stays).groupBy(*STAY_KEY).agg(
        F.collect_set("starttime").alias("triggers")
    )
    table = means.select(
        *STAY_KEY, "hour", shift_hours("intime", -(F.col("hour") + 1)).alias("hour_end"),
        *[F.last(n, ignorenulls=True).over(so_far).alias(n) for n in names],
    ).join(triggers, STAY_KEY, "left")
    following = F.array_min(F.filter("triggers", lambda t: t > F.col("hour_end")))
    return table.withColumn("next", following).select(
        *STAY_KEY, "hour", "hour_end", *names, hours_between("hour_end", "next").alias("hours_to_trigger")
    )


def newest_steps(hours: DataFrame, study: StudyDesign = DEFAULT_STUDY) -> DataFrame:
    """Add ``inputs`` to every hour that has enough hours before it: the signals of that hour and those before, newest first.

    These are the input steps of the classifier, one fewer than the panel's rows of a stay.
    """
    recent = Window.partitionBy(*STAY_KEY).orderBy(F.desc("hour")).rowsBetween(0, study.cutoff - 1)
    steps = F.collect_list(F.struct(*study.signal_names())).over(recent)
    return hours.withColumn("inputs", steps).where(F.size("inputs") == study.cutoff)
