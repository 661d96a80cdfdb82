"""Properties of the panel on the shared test tables."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from vigil.operators import cohort, panel
from vigil.sources.tables import ClinicalTables
from vigil.study import DEFAULT_STUDY


def _key(row):
    return (row.subject_id, row.stay_id, row.bin_hour)


@pytest.fixture(scope="module")
def tables(spark, data_root):
    return ClinicalTables(spark, os.path.join(data_root, "sf0.001"))


@pytest.fixture(scope="module")
def study_rows(tables):
    return cohort.study_cohort(tables.procedureevents, tables.icustays).cache()


def test_cutoff_plus_one_rows_per_stay(tables, study_rows):
    out = panel.signal_panel(tables.chartevents, study_rows)
    per_stay = out.groupBy("subject_id", "stay_id").agg(
        F.count(F.lit(1)).alias("n"), F.min("bin_hour").alias("lo"), F.max("bin_hour").alias("hi")
    )
    assert per_stay.where(f"n != {DEFAULT_STUDY.cutoff + 1} OR lo != 0 OR hi != {DEFAULT_STUDY.cutoff}").count() == 0
    assert per_stay.count() == study_rows.select("subject_id", "stay_id").distinct().count()


def test_filling_never_changes_observed_values(tables, study_rows):
    staged = panel.panel_stages(tables.chartevents, study_rows)
    for name in DEFAULT_STUDY.signals:
        changed = staged.where(F.col(f"{name}__obs").isNotNull() & (F.col(f"{name}__obs") != F.col(name)))
        assert changed.count() == 0, name


def test_same_result_after_repartitioning(spark, tables, study_rows):
    a = panel.signal_panel(tables.chartevents, study_rows).collect()
    b = panel.signal_panel(tables.chartevents.repartition(7, "charttime"), study_rows.repartition(3)).collect()
    assert sorted(a, key=_key) == sorted(b, key=_key)


def test_readings_after_the_last_anchor_have_no_effect(spark, tables, study_rows):
    latest = study_rows.groupBy("subject_id", "stay_id").agg(F.max("referencetime").alias("_last"))
    trimmed = tables.chartevents.join(latest, ["subject_id", "stay_id"], "left").where(
        F.col("_last").isNull() | (F.col("charttime") <= F.col("_last"))
    ).drop("_last")
    a = panel.signal_panel(tables.chartevents, study_rows).collect()
    b = panel.signal_panel(trimmed, study_rows).collect()
    assert sorted(a, key=_key) == sorted(b, key=_key)
