"""Streaming jobs: incremental batches, late rows, restarts without loss or repeats."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from tests.conftest import make, ts
from vigil.session import fresh_path
from vigil.streaming import case_cohort, signal_bins


def _land(df, folder):
    df.coalesce(1).write.mode("append").parquet(folder)


def test_signal_bins_keep_late_rows_and_survive_restarts(spark):
    root = fresh_path(spark, "stream-test")
    landing, table, ck = (os.path.join(root, p) for p in ("in", "table", "ck"))
    early = make(spark, "chartevents", [
        dict(subject_id=1, stay_id=1, charttime=ts("2150-01-01 10:15:00"), itemid=220045, valuenum=80.0),
        dict(subject_id=1, stay_id=1, charttime=ts("2150-01-01 10:45:00"), itemid=220045, valuenum=None),
        dict(subject_id=1, stay_id=1, charttime=ts("2150-01-01 11:05:00"), itemid=220045, valuenum=90.0),
        dict(subject_id=1, stay_id=1, charttime=ts("2150-01-01 10:20:00"), itemid=229900, valuenum=None),
    ])
    # A row charted in the first hour that arrives days later, in a later batch.
    late = make(spark, "chartevents", [
        dict(subject_id=1, stay_id=1, charttime=ts("2150-01-01 10:50:00"), itemid=220045, valuenum=100.0),
    ])
    _land(early, landing)
    signal_bins.start_signal_bins(spark, landing, table, ck).awaitTermination()
    # Restart with nothing new: no batch is counted twice.
    signal_bins.start_signal_bins(spark, landing, table, ck).awaitTermination()
    _land(late, landing)
    signal_bins.start_signal_bins(spark, landing, table, ck).awaitTermination()
    got = {r.hour: r for r in signal_bins.read_signal_bins(spark, table).collect()}
    first = got[ts("2150-01-01 10:00:00")]
    assert (first.n, first.min_value, first.max_value, first.mean_value) == (3, 80.0, 100.0, 90.0)
    second = got[ts("2150-01-01 11:00:00")]
    assert (second.n, second.mean_value) == (1, 90.0)
    assert len(got) == 2  # the note item is not a signal


def test_case_cohort_stream_emits_each_anchor_once(spark):
    root = fresh_path(spark, "stream-cases")
    landing, out, ck = (os.path.join(root, p) for p in ("in", "out", "ck"))
    stays = make(spark, "icustays", [
        dict(subject_id=1, stay_id=10, intime=ts("2150-01-01 00:00:00"), outtime=ts("2150-01-03 00:00:00"), los=2.0),
        dict(subject_id=2, stay_id=20, intime=ts("2150-01-01 00:00:00"), outtime=ts("2150-01-01 12:00:00"), los=0.5),
    ])
    trigger = dict(subject_id=1, itemid=225466, starttime=ts("2150-01-02 12:00:00.250"))
    _land(make(spark, "procedureevents", [trigger, trigger]), landing)
    case_cohort.start_case_cohort(spark, landing, stays, out, ck).awaitTermination()
    _land(make(spark, "procedureevents", [trigger, dict(subject_id=2, itemid=225466, starttime=ts("2150-01-01 06:00:00"))]), landing)
    case_cohort.start_case_cohort(spark, landing, stays, out, ck).awaitTermination()
    case_cohort.start_case_cohort(spark, landing, stays, out, ck).awaitTermination()
    got = case_cohort.read_case_cohort(spark, out).collect()
    assert [tuple(r) for r in got] == [(1, 10, ts("2150-01-02 12:00:00"))]


def test_partials_merge_equals_batch(spark):
    rows = make(spark, "chartevents", [
        dict(subject_id=1, stay_id=s, charttime=ts(f"2150-01-01 0{h}:1{m}:00"), itemid=220045, valuenum=float(s * h + m))
        for s in (1, 2) for h in (1, 2) for m in (0, 5)
    ])
    parts = signal_bins.hourly_partials(rows.where("stay_id = 1"), [220045]).unionByName(
        signal_bins.hourly_partials(rows.where("stay_id = 2"), [220045])
    )
    merged = signal_bins.merge_partials(parts)
    direct = rows.groupBy("stay_id", "itemid", F.date_trunc("hour", "charttime").cast("timestamp_ntz").alias("hour")).agg(
        F.count(F.lit(1)).alias("n"), F.min("valuenum").alias("min_value"), F.max("valuenum").alias("max_value"),
        F.avg("valuenum").alias("mean_value"),
    )
    assert sorted(merged.collect()) == sorted(direct.select(*merged.columns).collect())
