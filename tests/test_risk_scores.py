"""Risk scores of stays and hours that the classifier never saw."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import functions as F

from vigil.operators.early_warning import newest_steps
from vigil.operators.ranking import auc, won_pairs
from vigil.plans import learning


def test_won_pairs_equal_all_pairs(spark):
    rng = random.Random(3)
    rows = [(rng.choice(["a", None]), rng.randint(0, 1), rng.randint(-9, 40) / 8) for _ in range(300)] + [("one label", 1, 0.5)]
    got = won_pairs(spark.createDataFrame(rows, "k STRING, label INT, value DOUBLE"), ["k"]).withColumn("auc", auc()).collect()
    assert len(got) == 3
    for r in got:
        cases, controls = ([v for k, label, v in rows if k == r.k and label == side] for side in (1, 0))
        wins = sum((c > d) + (c == d) / 2 for c in cases for d in controls)
        assert (r.cases, r.controls, r.wins) == (len(cases), len(controls), wins)
        assert r.auc == (pytest.approx(wins / len(cases) / len(controls)) if cases and controls else None)


def test_newest_steps_never_look_ahead(spark):
    signals = ["HR", "RR", "SpO2", "SBP", "DBP", "MAP"]
    hours = spark.range(15).select(
        F.lit(1).alias("subject_id"), F.lit(2).alias("stay_id"), F.col("id").cast("int").alias("hour"),
        *[F.when(F.col("id") != 5, F.col("id").cast("double")).alias(s) for s in signals],
    )
    got = {r.hour: [s.HR for s in r.inputs] for r in newest_steps(hours).collect()}
    assert got == {h: [None if i == 5 else float(i) for i in range(h, h - 13, -1)] for h in (12, 13, 14)}


@pytest.mark.parametrize("size", ["sf0.001", "sf0.1"])
def test_every_hour_gets_a_score_that_rises_before_an_arrest(spark, data_root, size):
    near = F.coalesce(F.col("hours_to_trigger") <= 6, F.lit(False))
    got = learning.early_warning_scores(spark, os.path.join(data_root, size)).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("p1").between(0, 1)).alias("n_valid"), F.count_if(near).alias("n_near"),
        F.count_distinct("stay_id", "hour").alias("n_hours"), F.count_if(F.isnan("hours_to_trigger")).alias("n_nan"),
        F.avg(F.when(near, F.col("p1"))).alias("before"), F.avg(F.when(~near, F.col("p1"))).alias("otherwise"),
    ).first()
    assert got.n == got.n_valid == got.n_hours > 0 and got.n_nan == 0
    assert got.n_near < 100 or got.before > got.otherwise


def test_subgroups_add_up_and_cases_score_higher(spark, data_root):
    rows = learning.subgroup_performance(spark, os.path.join(data_root, "sf0.1")).collect()
    whole = next(r for r in rows if r.attribute == "all")
    assert whole.category is None and whole.n_cases >= 30 and whole.auc > 0.6
    for attribute in ("admission_type", "sex", "race"):
        assert sum(r.n_stays for r in rows if r.attribute == attribute) == whole.n_stays
    assert all(0 <= r.mean_p1 <= 1 and (r.auc is None or 0 <= r.auc <= 1) for r in rows)


def test_higher_thresholds_mean_fewer_alarms(spark, data_root):
    rows = sorted(learning.alarm_tradeoff(spark, os.path.join(data_root, "sf0.1")).collect())
    assert [r.threshold for r in rows] == list(range(100))
    first = rows[0]
    assert first.n_alarms == first.n_hours and first.n_warned == first.n_triggers
    for a, b in zip(rows[:-1], rows[1:], strict=True):
        assert (a.n_hours, a.n_triggers) == (b.n_hours, b.n_triggers)
        assert a.n_alarms >= b.n_alarms and a.n_true_alarms >= b.n_true_alarms and a.n_warned >= b.n_warned
        assert (b.median_lead is None) == (b.n_warned == 0)
    share = first.n_true_alarms / first.n_alarms
    assert first.n_triggers < 30 or any(r.n_alarms >= 100 and r.n_true_alarms / r.n_alarms > share for r in rows)
