"""Hourly bins in long form: one row per stay, signal and bin.

These operators expose each step of the binning separately (aggregate,
densify, carry forward, cut).  ``vigil.operators.panel`` fuses the same
steps into a single aggregate and window for the wide feature panel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vigil.functions.aggregates import policy_value, threshold_extreme
from vigil.functions.time import shift_hours
from vigil.operators.cohort import cohort_stays
from vigil.study import DEFAULT_STUDY, StudyDesign

BIN_KEY = ["subject_id", "stay_id", "signal", "bin_hour"]

# Thresholds of the threshold-extreme rule for the two rate signals.
RATE_THRESHOLDS = {"HR": 80.0, "RR": 12.0}


def time_spine(cohort: DataFrame, study: StudyDesign = DEFAULT_STUDY) -> DataFrame:
    """``n_bins`` rows per cohort row with ``bin_time = anchor - bin_hour`` hours.

    Bins are aligned to the anchor (its seconds kept), not to the clock, and
    are not clipped at the start of the stay.
    """
    bins = F.sequence(F.lit(0), F.lit(study.n_bins - 1))
    return (
        cohort.select("subject_id", "stay_id", "referencetime", "label", F.explode(bins).alias("bin_hour"))
        .withColumn("bin_hour", F.col("bin_hour").cast("int"))
        .withColumn("bin_time", shift_hours("referencetime", F.col("bin_hour") * study.bin_hours))
    )


def bin_mean(binned: DataFrame) -> DataFrame:
    """Mean of the non-null readings per stay, signal and bin (anchors pooled)."""
    return binned.groupBy(*BIN_KEY).agg(F.avg("valuenum").alias("value"))


def bin_min(binned: DataFrame) -> DataFrame:
    """Minimum of the non-null readings per stay, signal and bin."""
    return binned.groupBy(*BIN_KEY).agg(F.min("valuenum").alias("value"))


def bin_threshold_extreme(binned: DataFrame, thresholds: dict[str, float] | None = None) -> DataFrame:
    """Per bin: maximum if the minimum is at or above the signal's threshold, else minimum.

    Only signals with a threshold are returned.
    """
    thresholds = RATE_THRESHOLDS if thresholds is None else thresholds
    out = binned.where(F.col("signal").isin(list(thresholds))).groupBy(*BIN_KEY).agg(
        F.min("valuenum").alias("_low"), F.max("valuenum").alias("_high")
    )
    value = None
    for name, t in thresholds.items():
        v = threshold_extreme(None, F.col("_low"), F.col("_high"), t)
        cond = F.col("signal") == F.lit(name)
        value = F.when(cond, v) if value is None else value.when(cond, v)
    return out.select(*BIN_KEY, value.alias("value"))


def bin_policy_aggregate(binned: DataFrame, study: StudyDesign = DEFAULT_STUDY) -> DataFrame:
    """Per bin, the rule chosen by the stay's arm and the signal.

    One aggregate computes mean, minimum and maximum; the rule then picks
    among them, so both arms share one shuffle.
    """
    study.validate_policy()
    out = binned.groupBy("subject_id", "stay_id", "label", "signal", "bin_hour").agg(
        F.avg("valuenum").alias("_mean"), F.min("valuenum").alias("_low"), F.max("valuenum").alias("_high")
    )
    value = policy_value(
        study.policy, F.col("label"), F.col("signal"), F.col("_mean"), F.col("_low"), F.col("_high")
    )
    return out.select("subject_id", "stay_id", "label", "signal", "bin_hour", value.alias("value"))


def stay_signal_spine(cohort: DataFrame, study: StudyDesign = DEFAULT_STUDY) -> DataFrame:
    """Every signal and bin of every cohort stay, dated from its latest anchor."""
    stays = cohort_stays(cohort)
    names = F.array(*[F.lit(n) for n in study.signal_names()])
    bins = F.sequence(F.lit(0), F.lit(study.n_bins - 1))
    return (
        stays.select(
            "subject_id", "stay_id", "label", "anchor",
            F.explode(names).alias("signal"),
        )
        .select("*", F.explode(bins).alias("bin_hour"))
        .withColumn("bin_hour", F.col("bin_hour").cast("int"))
        .withColumn("bin_time", shift_hours("anchor", F.col("bin_hour") * study.bin_hours))
        .drop("anchor")
    )


def densified_bins(cohort: DataFrame, binned: DataFrame, study: StudyDesign = DEFAULT_STUDY) -> DataFrame:
    """Complete grid per cohort stay and signal; empty bins hold null."""
    spine = stay_signal_spine(cohort, study)
    agg = bin_policy_aggregate(binned, study).drop("label")
    return spine.join(agg, BIN_KEY, "left").select(
        "subject_id", "stay_id", "label", "signal", "bin_hour", "bin_time", "value"
    )


def carry_forward(col: str, keys: list[str], order: str = "bin_hour") -> F.Column:
    """Last non-null value of ``col`` from this or an older bin of the series.

    ``bin_hour`` counts backwards, so older bins have larger numbers and the
    frame runs from the largest bin down to the current one.
    """
    w = (
        Window.partitionBy(*keys)
        .orderBy(F.col(order).desc())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return F.last(col, ignorenulls=True).over(w)


def carried_forward_bins(densified: DataFrame) -> DataFrame:
    """Fill each empty bin with the nearest older observed bin's value."""
    return densified.withColumn(
        "value", carry_forward("value", ["subject_id", "stay_id", "signal"])
    )


def binned_signal(
    carried: DataFrame, label: int = 1, signal: str = "HR", study: StudyDesign = DEFAULT_STUDY
) -> DataFrame:
    """One arm's carried-forward series of one signal, cut to bins ``0..cutoff``."""
    if signal not in study.signals:
        raise KeyError(f"unknown signal name {signal!r}")
    return carried.where(
        (F.col("label") == F.lit(label))
        & (F.col("signal") == F.lit(signal))
        & (F.col("bin_hour") <= F.lit(study.cutoff))
    ).select("subject_id", "stay_id", "bin_hour", "bin_time", F.col("value").alias("valuenum"))
