"""Small made-up cases for single operators: boundaries, failures and exact sizes."""

from __future__ import annotations

import math
import os

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.conftest import make, ts
from vigil.operators import cohort, model, sequences, signals, static
from vigil.session import fresh_path
from vigil.sources.text import read_delimited, write_delimited
from vigil.study import BinRule, StudyDesign


def test_bins_count_backwards(spark):
    anchor = ts("2150-01-02 12:00:00")
    rows = spark.createDataFrame(
        [(ts("2150-01-02 12:00:00"),), (ts("2150-01-02 11:00:00"),), (ts("2150-01-02 11:00:01"),),
         (ts("2150-01-01 12:00:00"),), (ts("2150-01-01 12:00:01"),)],
        "charttime TIMESTAMP_NTZ",
    ).withColumn("referencetime", F.lit(anchor).cast("timestamp_ntz"))
    got = sorted(r.bin_hour for r in signals.reading_bins(rows).collect())
    # at the anchor -> 0; exactly 1 h -> 1; just under 1 h -> 0; exactly 24 h -> dropped
    assert got == [0, 0, 1, 23]


def test_sample_at_most_sizes(spark):
    df = spark.createDataFrame([(i, i) for i in range(5)], "subject_id BIGINT, stay_id BIGINT")
    for n, expected in ((3, 3), (5, 5), (9, 5)):
        assert cohort.sample_at_most(df, n, 42, ["subject_id", "stay_id"]).count() == expected
    a = cohort.sample_at_most(df, 3, 42, ["subject_id", "stay_id"]).collect()
    b = cohort.sample_at_most(df.repartition(3), 3, 42, ["subject_id", "stay_id"]).collect()
    assert sorted(a) == sorted(b)


def test_overlapping_stays_match_twice(spark):
    stays = make(spark, "icustays", [
        dict(subject_id=1, stay_id=1, intime=ts("2150-01-01 00:00:00"), outtime=ts("2150-01-03 00:00:00"), los=2.0),
        dict(subject_id=1, stay_id=2, intime=ts("2150-01-02 00:00:00"), outtime=ts("2150-01-04 00:00:00"), los=2.0),
        dict(subject_id=1, stay_id=3, intime=ts("2150-01-05 00:00:00"), outtime=None, los=None),
    ])
    procs = make(spark, "procedureevents", [dict(subject_id=1, itemid=225466, starttime=ts("2150-01-02 12:00:00"))])
    matches = cohort.trigger_stay_matches(cohort.trigger_events(procs), stays)
    assert sorted(r.stay_id for r in matches.collect()) == [1, 2]


def test_duplicate_stay_lookup_fails(spark):
    stays = make(spark, "icustays", [dict(stay_id=7, hadm_id=1), dict(stay_id=7, hadm_id=2), dict(stay_id=8, hadm_id=3)])
    wanted = spark.createDataFrame([(7,)], "stay_id BIGINT")
    with pytest.raises(PySparkException):
        static.stay_admission_lookup(wanted, stays).collect()
    other = spark.createDataFrame([(8,), (9,)], "stay_id BIGINT")
    with pytest.raises(PySparkException):
        static.stay_admission_lookup(other, stays).collect()
    unique = stays.where("stay_id = 8")
    assert sorted(tuple(r) for r in static.stay_admission_lookup(other, unique).collect()) == [(8, 3), (9, None)]


def test_null_category_has_the_last_code(spark):
    rows = spark.createDataFrame([("b",), (None,), ("a",), (None,)], "race STRING")
    codes = {r.category: r.code for r in sequences.fit_category_codes(rows, ["race"]).collect()}
    assert codes == {"a": 0, "b": 1, None: 2}
    assert sequences.category_sizes(sequences.fit_category_codes(rows, ["race"])) == {"race": 2}


def test_policy_validation():
    with pytest.raises(ValueError):
        StudyDesign(policy={2: {}}).validate_policy()
    with pytest.raises(ValueError):
        BinRule("median").validate("x")
    with pytest.raises(ValueError):
        BinRule("threshold_extreme").validate("x")


def test_unknown_signal_fails(spark):
    items = make(spark, "d_items", [dict(itemid=220045, label="Heart Rate")])
    with pytest.raises(KeyError):
        signals.signal_items(spark, items, ["hr"])
    got = signals.signal_items(spark, items, ["HR", "RR"]).collect()
    assert {(r.signal, r.label) for r in got} == {("HR", "Heart Rate"), ("RR", None)}


def test_first_race_ignores_file_order(spark):
    adm = make(spark, "admissions", [
        dict(subject_id=1, hadm_id=30, race="white"), dict(subject_id=1, hadm_id=10, race=None),
        dict(subject_id=1, hadm_id=20, race=" WHITE"), dict(subject_id=2, hadm_id=40, race=None),
    ])
    got = {r.subject_id: r.race for r in static.first_race_by_subject(adm).collect()}
    assert got == {1: " WHITE", 2: None}


def test_exact_split_sizes(spark):
    df = spark.createDataFrame([(i, i % 7, i % 14) for i in range(70)], "subject_id BIGINT, stay_id BIGINT, bin_hour INT")
    tagged = sequences.exact_split(df, ["subject_id", "stay_id", "bin_hour"], 0.8, 1)
    counts = {r.split: r["count"] for r in tagged.groupBy("split").count().collect()}
    assert counts == {"train": 56, "val": 14}
    again = sequences.exact_split(df.repartition(5), ["subject_id", "stay_id", "bin_hour"], 0.8, 1)
    assert sorted(tagged.collect()) == sorted(again.collect())
    by_subject = sequences.exact_split(df.withColumn("subject_id", F.col("subject_id") % 10), ["subject_id"], 0.8, 1)
    per = by_subject.groupBy("subject_id").agg(F.countDistinct("split").alias("n")).collect()
    assert all(r.n == 1 for r in per)
    assert by_subject.select("subject_id", "split").distinct().where("split = 'train'").count() == 8


def test_fill_missing_steps(spark):
    df = spark.createDataFrame([(1, 0, "a"), (1, 1, "b"), (1, 4, "c")], "stay_id BIGINT, bin_hour INT, v STRING")
    got = sorted((r.bin_hour, r.v) for r in sequences.fill_missing_steps(df, ["stay_id"]).collect())
    assert got == [(0, "a"), (1, "b"), (2, "b"), (3, "b"), (4, "c")]


def test_sequence_windows_counts(spark):
    rows = []
    for stay, length in ((1, 13), (2, 14), (3, 16)):
        rows += [(stay, stay, b, float(b), 1.0, 1.0, 1.0, 1.0, 1.0, stay % 2) for b in range(length)]
    df = spark.createDataFrame(rows, "subject_id BIGINT, stay_id BIGINT, bin_hour INT, HR DOUBLE, RR DOUBLE, "
                                     "SpO2 DOUBLE, SBP DOUBLE, DBP DOUBLE, MAP DOUBLE, label INT")
    got = sequences.sequence_windows(df, ["subject_id", "stay_id"]).collect()
    per_stay = {}
    for r in got:
        per_stay.setdefault(r.stay_id, []).append(r)
    assert {k: len(v) for k, v in per_stay.items()} == {2: 1, 3: 3}
    first = per_stay[2][0]
    assert first.first_step == 0 and [s.bin_hour for s in first.inputs] == list(range(13))


def test_category_codes(spark):
    fit = spark.createDataFrame([("b",), ("a",)], "sex STRING")
    codes = sequences.fit_category_codes(fit, ["sex"])
    apply = spark.createDataFrame([("a",), ("b",), ("z",), (None,)], "sex STRING")
    got = [r.sex_code for r in sequences.apply_category_codes(apply, codes, ["sex"]).orderBy(F.col("sex").asc_nulls_last()).collect()]
    assert got == [0, 1, 2, 2]


def test_scales(spark):
    df = spark.createDataFrame([(1.0, 5.0), (3.0, 5.0)], "x DOUBLE, c DOUBLE")
    stats = {r.feature: (r.mean, r.scale) for r in sequences.fit_scales(df, ["x", "c"]).collect()}
    assert stats == {"x": (2.0, 1.0), "c": (5.0, 1.0)}
    scaled = sequences.apply_scales(df, sequences.fit_scales(df, ["x", "c"])).collect()
    assert sorted(r.x for r in scaled) == [-1.0, 1.0] and {r.c for r in scaled} == {0.0}


def test_validation_loss_value(spark):
    scored = spark.createDataFrame([(1, 0.5), (0, 0.75)], "label INT, p1 DOUBLE")
    row = model.validation_loss(scored).first()
    assert row.n == 2 and math.isclose(row.val_loss, 1.039721, abs_tol=1e-6)


def test_delimited_roundtrip_and_bad_timestamp(spark):
    stays = make(spark, "icustays", [
        dict(stay_id=1, subject_id=2, hadm_id=3, first_careunit=" A, B ", last_careunit="unit ",
             intime=ts("2150-01-01 00:00:00.123456"), outtime=None, los=1.25),
        dict(stay_id=4, subject_id=5, hadm_id=6, first_careunit=None, last_careunit=" x",
             intime=ts("2150-01-01 00:00:00"), outtime=ts("2150-01-02 00:00:00"), los=None),
    ])
    from vigil.sources.schemas import schema_of

    path = fresh_path(spark, "roundtrip-test")
    write_delimited(stays, path)
    back = read_delimited(spark, path, schema_of("icustays"))
    # Leading and trailing spaces survive the round trip.
    assert sorted(back.collect()) == sorted(stays.collect())
    # Deliberately malformed timestamp text, made up for this test.
    bad = os.path.join(fresh_path(spark, "bad-text"), "part.csv")
    os.makedirs(os.path.dirname(bad), exist_ok=True)
    with open(bad, "w") as fh:
        fh.write("stay_id,subject_id,hadm_id,first_careunit,last_careunit,intime,outtime,los\n")
        fh.write("1,2,3,A,B,not-a-time,,1.0\n")
    with pytest.raises(Exception):
        read_delimited(spark, os.path.dirname(bad), schema_of("icustays")).collect()


def test_empty_text_and_null_stay_distinct(spark):
    path = fresh_path(spark, "empty-text-test")
    rows = [(1, ""), (2, None), (3, " a,\"b\" ")]
    write_delimited(spark.createDataFrame(rows, "id BIGINT, note STRING"), path)
    assert sorted(map(tuple, read_delimited(spark, path, "id BIGINT, note STRING").collect())) == rows


def test_implausible_readings_count_once(spark):
    # Made-up values: two anchors share the 10:00 reading, and one stay has no anchor.
    anchors = spark.createDataFrame(
        [(1, 10, ts("2150-01-02 11:00:00")), (1, 10, ts("2150-01-02 12:00:00"))],
        "subject_id BIGINT, stay_id BIGINT, referencetime TIMESTAMP_NTZ",
    )
    values = [(10, "10:00:00", 301.0), (10, "10:30:00", 0.0), (10, "10:40:00", None), (10, "12:00:00", 300.0), (10, "12:00:01", -1.0), (11, "10:00:00", -1.0)]
    charts = make(spark, "chartevents", [
        dict(subject_id=1, stay_id=s, charttime=ts(f"2150-01-02 {t}"), itemid=220045, valuenum=v) for s, t, v in values
    ])
    found = {r["signal"]: tuple(r)[1:] for r in signals.signal_plausibility(charts, anchors).collect()}
    assert found.pop("HR") == (4, 1, 1, 1, 1)
    assert len(found) == 5 and set(found.values()) == {(0, 0, 0, 0, 0)}
