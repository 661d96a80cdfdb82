"""Signal catalogue and look-back extraction of chart readings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.functions.time import bins_back, shift_hours
from vigil.operators.ranking import auc, won_pairs
from vigil.study import DEFAULT_STUDY, StudyDesign

# Highest value of each vital sign that a patient can plausibly have; all lie above 0.
PLAUSIBLE_MAXIMUM = {"HR": 300.0, "RR": 100.0, "SpO2": 100.0, "SBP": 300.0, "DBP": 200.0, "MAP": 250.0}


# Parts that each stay's readings are joined in, so that no task has to take a very long stay whole.
STAY_PARTS = 8


def resolve_signals(names: Sequence[str] | None, catalogue: dict[str, int]) -> dict[str, int]:
    """Map signal names to item ids; an unknown name is an error (exact case)."""
    if names is None:
        return dict(catalogue)
    unknown = [n for n in names if n not in catalogue]
    if unknown:
        raise KeyError(f"unknown signal name(s): {unknown}; known: {list(catalogue)}")
    return {n: catalogue[n] for n in names}


def signal_name_column(signals: dict[str, int], itemid: str = "itemid"):
    """Signal name of an item id, null for items outside ``signals``."""
    mapping = F.create_map(*[x for n, i in signals.items() for x in (F.lit(i), F.lit(n))])
    return F.try_element_at(mapping, F.col(itemid))


def signal_items(
    spark: SparkSession,
    items: DataFrame,
    names: Sequence[str] | None = None,
    catalogue: dict[str, int] | None = None,
) -> DataFrame:
    """Requested signals with their item id and the dictionary's label and unit."""
    chosen = resolve_signals(names, catalogue if catalogue is not None else DEFAULT_STUDY.signals)
    wanted = spark.createDataFrame(list(chosen.items()), "signal STRING, itemid BIGINT")
    dictionary = items.select("itemid", "label", "unitname").where(
        F.col("itemid").isin(list(chosen.values()))
    )
    return wanted.join(dictionary, "itemid", "left").select(
        "signal", "itemid", "label", "unitname"
    )


def signal_events(charts: DataFrame, signals: dict[str, int]) -> DataFrame:
    """Chart rows of the chosen items, only the columns the pipeline needs.

    The item filter and the column list reach the Parquet scan.
    """
    return charts.where(F.col("itemid").isin(list(signals.values()))).select(
        "subject_id", "stay_id", "charttime", "itemid", "valuenum"
    )


def join_in_parts(events: DataFrame, stays: DataFrame) -> DataFrame:
    """Readings joined with the rows of their stay, a long stay's in several tasks.

    Readings are dealt to parts by their hash, and each row of ``stays`` is repeated for every part.
    """
    part = F.pmod(F.xxhash64("charttime", "itemid", "valuenum"), F.lit(STAY_PARTS)).cast("int")
    parts = F.explode(F.sequence(F.lit(0), F.lit(STAY_PARTS - 1)))
    keys = ["subject_id", "stay_id", "_part"]
    return events.withColumn("_part", part).join(stays.withColumn("_part", parts), keys).drop("_part")


def lookback_readings(
    charts: DataFrame,
    cohort: DataFrame,
    signals: dict[str, int],
    lookback_hours: int = DEFAULT_STUDY.lookback_hours,
) -> DataFrame:
    """Readings of the same stay in ``[anchor - lookback, anchor]``, per anchor.

    The join is an equi-join on (subject, stay, part) plus a range filter.
    A shuffle join spreads a stay over several tasks, and an aggregate by
    stay combines within them before its own shuffle.  A
    reading inside two anchors' windows is returned once per anchor.
    """
    anchors = cohort.withColumn("_start", shift_hours("referencetime", lookback_hours))
    joined = join_in_parts(signal_events(charts, signals), anchors).where(
        (F.col("charttime") >= F.col("_start")) & (F.col("charttime") <= F.col("referencetime"))
    )
    return joined.drop("_start").withColumn("signal", signal_name_column(signals))


def signal_readings(
    charts: DataFrame,
    cohort: DataFrame,
    signal: str = "HR",
    study: StudyDesign = DEFAULT_STUDY,
) -> DataFrame:
    """One signal's look-back readings: subject, stay, chart time and value."""
    chosen = resolve_signals([signal], study.signals)
    return lookback_readings(charts, cohort, chosen, study.lookback_hours).select(
        "subject_id", "stay_id", "charttime", "valuenum"
    )


def cohort_lookback_readings(
    charts: DataFrame, cohort: DataFrame, study: StudyDesign = DEFAULT_STUDY
) -> DataFrame:
    """All signals' look-back readings of a labelled cohort in one scan."""
    return lookback_readings(charts, cohort, study.signals, study.lookback_hours).select(
        "subject_id", "stay_id", "referencetime", "label", "signal", "charttime", "valuenum"
    )


def reading_bins(readings: DataFrame, study: StudyDesign = DEFAULT_STUDY) -> DataFrame:
    """Add ``bin_hour``, counted backwards from the anchor; drop out-of-range bins.

    The bin number is computed, not band-joined: one expression per reading
    instead of pairing every reading with every bin.
    """
    binned = readings.withColumn("bin_hour", bins_back("charttime", "referencetime", study.bin_hours))
    return binned.where(F.col("bin_hour").between(0, study.n_bins - 1))


def cohort_summary(cohort: DataFrame, readings: DataFrame) -> DataFrame:
    """Per arm: stays, anchors, stays without any look-back reading, readings per stay.

    Only readings with a value count, and one in the windows of two anchors counts once.

    A quick check of each extract: a jump in stays without readings or a
    drop in readings per stay points at a broken chart feed before any
    model sees it.
    """
    per_stay = readings.groupBy("subject_id", "stay_id").agg(
        F.count_distinct("signal", "charttime", "valuenum").alias("_readings")
    ).where("_readings > 0")
    stays = cohort.groupBy("subject_id", "stay_id").agg(
        F.max("label").alias("label"), F.count(F.lit(1)).alias("_anchors")
    )
    joined = stays.join(per_stay, ["subject_id", "stay_id"], "left")
    return joined.groupBy("label").agg(
        F.count(F.lit(1)).alias("n_stays"),
        F.sum("_anchors").alias("n_anchors"),
        F.count_if(F.col("_readings").isNull()).alias("stays_without_readings"),
        F.coalesce(F.sum("_readings"), F.lit(0)).alias("n_readings"),
        (F.coalesce(F.sum("_readings"), F.lit(0)) / F.count(F.lit(1))).alias("readings_per_stay"),
    )


def signal_plausibility(
    charts: DataFrame,
    anchors: DataFrame,
    study: StudyDesign = DEFAULT_STUDY,
    maximum: dict[str, float] | None = None,
) -> DataFrame:
    """Per signal: look-back readings, those without value, too low or too high, and the stays affected.

    Values reach the hourly bins unchecked, so one mistyped reading can become a
    bin's extreme.  A reading inside several anchors' windows counts once.
    """
    maximum = PLAUSIBLE_MAXIMUM if maximum is None else maximum
    windows = anchors.select(
        F.col("subject_id").alias("_subject"), F.col("stay_id").alias("_stay"),
        shift_hours("referencetime", study.lookback_hours).alias("_start"), F.col("referencetime").alias("_end"),
    )
    inside = signal_events(charts, study.signals).join(
        windows,
        (F.col("subject_id") == F.col("_subject")) & (F.col("stay_id") == F.col("_stay"))
        & (F.col("charttime") >= F.col("_start")) & (F.col("charttime") <= F.col("_end")),
        "left_semi",
    )
    limits = F.create_map(*[F.lit(x) for name, item in study.signals.items() for x in (item, float(maximum[name]))])
    low, high = F.col("valuenum") <= 0, F.col("valuenum") > F.try_element_at(limits, F.col("itemid"))
    counts = {
        "n_readings": F.count(F.lit(1)),
        "n_null": F.count_if(F.col("valuenum").isNull()),
        "n_low": F.count_if(low),
        "n_high": F.count_if(high),
        "n_stays": F.count_distinct(F.when(low | high, F.col("stay_id"))),
    }
    found = inside.groupBy("itemid").agg(*[c.alias(name) for name, c in counts.items()])
    # Signals without readings are listed too.
    wanted = charts.sparkSession.createDataFrame(list(study.signals.items()), "signal STRING, itemid BIGINT")
    return wanted.join(found, "itemid", "left").select(
        "signal", *[F.coalesce(name, F.lit(0).cast("long")).alias(name) for name in counts]
    )


def signal_discrimination(binned: DataFrame, study: StudyDesign = DEFAULT_STUDY) -> DataFrame:
    """Per signal and bin, how often a case stay's mean lies above a control stay's (ties count half).

    See ``ranking.won_pairs`` for how pairs are counted.
    """
    keys = ["signal", "bin_hour"]
    means = binned.groupBy("subject_id", "stay_id", *keys).agg(
        F.round(F.avg("valuenum"), 6).alias("value"), F.max("label").alias("label")
    ).where("value IS NOT NULL")
    total = won_pairs(means, keys)
    # Bins without any value are listed too.
    names = binned.sparkSession.createDataFrame([(n,) for n in study.signals], "signal STRING")
    wanted = names.withColumn("bin_hour", F.explode(F.sequence(F.lit(0), F.lit(study.n_bins - 1))))
    return wanted.join(total, keys, "left").select(
        *keys,
        F.coalesce("cases", F.lit(0).cast("long")).alias("n_case"),
        F.coalesce("controls", F.lit(0).cast("long")).alias("n_control"),
        auc().alias("auc"),
    )
