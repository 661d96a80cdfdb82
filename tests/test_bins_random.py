"""Bin numbers from arithmetic agree with the band definition on random offsets."""

from __future__ import annotations

from datetime import datetime, timedelta

import numpy as np
from pyspark.sql import functions as F

from vigil.functions.time import bins_back, truncate_to_hour, truncate_to_second


def _band_bin(age: timedelta) -> int | None:
    # Bin b holds anchor - (b+1) h < t <= anchor - b h, for b in 0..23.
    for b in range(24):
        if timedelta(hours=b) <= age < timedelta(hours=b + 1):
            return b
    return None


def test_bins_match_band_rule(spark):
    rng = np.random.default_rng(11)
    anchor = datetime(2150, 6, 1, 12, 30, 15)
    micros = list(rng.integers(-2 * 3_600_000_000, 26 * 3_600_000_000, size=3000))
    micros += [h * 3_600_000_000 + d for h in range(-1, 26) for d in (-1, 0, 1)]
    rows = [(anchor - timedelta(microseconds=int(m)),) for m in micros]
    df = spark.createDataFrame(rows, "charttime TIMESTAMP_NTZ").withColumn(
        "anchor", F.lit(anchor).cast("timestamp_ntz")
    )
    got = df.select("charttime", bins_back("charttime", "anchor").alias("b")).collect()
    for r in got:
        expected = _band_bin(anchor - r.charttime)
        if expected is None:
            assert r.b < 0 or r.b > 23
        else:
            assert r.b == expected


def test_truncation(spark):
    df = spark.createDataFrame([(datetime(2150, 1, 1, 10, 59, 59, 999999),)], "t TIMESTAMP_NTZ")
    row = df.select(truncate_to_second("t").alias("s"), truncate_to_hour("t").alias("h")).first()
    assert row.s == datetime(2150, 1, 1, 10, 59, 59) and row.h == datetime(2150, 1, 1, 10, 0, 0)


def test_time_functions_ignore_the_session_zone(spark):
    from vigil.functions.time import shift_hours

    # 2155-03-09 02:00-03:00 does not exist in New York local time (clocks spring forward).
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame(
            [("2155-03-09 02:05:00.250", "2155-03-09 09:50:28")], "t STRING, a STRING"
        ).select(F.col("t").cast("timestamp_ntz").alias("t"), F.col("a").cast("timestamp_ntz").alias("a"))
        row = df.select(
            bins_back("t", "a").alias("b"),
            truncate_to_second("t").alias("s"),
            truncate_to_hour("t").alias("h"),
            shift_hours("a", 7).alias("shifted"),
        ).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert row.b == 7
    assert row.s == datetime(2155, 3, 9, 2, 5, 0)
    assert row.h == datetime(2155, 3, 9, 2, 0, 0)
    assert row.shifted == datetime(2155, 3, 9, 2, 50, 28)
