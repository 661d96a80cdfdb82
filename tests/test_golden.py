"""The hand-worked study in tests/fixtures.py, end to end."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.conftest import ts
from tests.fixtures import golden_tables
from vigil.operators import cohort, panel, static
from vigil.study import DEFAULT_STUDY


@pytest.fixture(scope="module")
def t(spark):
    return golden_tables(spark)


@pytest.fixture(scope="module")
def study_rows(t):
    return cohort.study_cohort(t["procedures"], t["stays"])


def test_cohorts(t, study_rows):
    got = {(r.stay_id, r.label, r.referencetime) for r in study_rows.collect()}
    assert got == {
        (10, 1, ts("2150-01-02 12:00:00")),  # the repeated trigger collapses
        (20, 1, ts("2150-01-02 00:00:00")),  # trigger exactly at outtime, los exactly 1.0
        (50, 1, ts("2150-01-02 12:00:00")),
        (11, 0, ts("2150-02-02 12:00:00")),  # another stay of a case's subject
        (40, 0, ts("2150-01-04 00:00:00")),  # trigger one second after the stay
    }


def _cells(df):
    return {(r.stay_id, r.bin_hour): r for r in df.collect()}


def test_panel_values(t, study_rows):
    out = panel.signal_panel(t["charts"], study_rows)
    assert out.count() == 70
    cells = _cells(out)

    def col(stay, name, bins):
        return {cells[(stay, b)][name] for b in bins}

    assert col(10, "HR", [0]) == {110.0}  # minimum equals 80: take the maximum
    assert col(10, "HR", [1]) == {70.0}  # exactly 1 h old is bin 1; straddles 80
    assert col(10, "HR", [2, 3]) == {100.0}  # bin 3 carried into empty bin 2
    assert col(10, "HR", range(4, 14)) == {95.0}  # stay mean; the 24 h old reading has no bin
    assert col(50, "HR", range(14)) == {50.0}  # carried from bin 20
    assert col(20, "HR", range(14)) == {60.0}  # case arm mean before imputation
    assert col(11, "HR", [0]) == {75.0}  # controls use the mean
    assert col(11, "HR", [1, 2]) == {66.0}
    assert col(11, "HR", range(3, 14)) == {69.0}
    assert col(40, "HR", range(14)) == {69.0}  # control arm mean only
    assert col(10, "RR", [0]) == {30.0}
    assert col(10, "RR", [1]) == {8.0}
    assert col(10, "RR", range(2, 14)) == {19.0}
    assert col(20, "RR", range(14)) == {19.0}
    assert col(50, "RR", range(14)) == {19.0}
    for stay in (10, 20, 50):
        assert col(stay, "SBP", range(14)) == {85.0}
    for stay in (11, 40):
        assert col(stay, "SBP", range(14)) == {None}
    for name in ("SpO2", "DBP", "MAP"):
        assert {r[name] for r in cells.values()} == {None}


def test_bin_time_from_latest_anchor(t, study_rows):
    out = panel.signal_panel(t["charts"], study_rows).where("stay_id = 10 AND bin_hour = 3")
    assert out.first().bin_time == ts("2150-01-02 09:00:00")


def test_static_features(t, study_rows):
    got = static.static_features(
        study_rows, t["stays"], t["patients"], t["admissions"], t["diagnoses"], t["crosswalk"]
    )
    rows = sorted(tuple(r) for r in got.collect())
    expected = sorted([
        (1, "MICU", "F", 70, "ASIAN", "A419"),
        (1, "CCU", "F", 70, "ASIAN", "I509"),
        (2, "SICU", "M", 55, "WHITE", None),
        (4, "CCU", "M", 62, "OTHER", None),
        (5, "MICU", "F", 81, None, "I469"),
    ], key=lambda r: tuple("" if v is None else str(v) for v in r))
    assert sorted(rows, key=lambda r: tuple("" if v is None else str(v) for v in r)) == expected


def test_feature_table_row_counts(spark, t, study_rows):
    from vigil.plans import feature_table as ft

    class Tables:
        chartevents = t["charts"]
        icustays = t["stays"]
        patients = t["patients"]
        admissions = t["admissions"]
        diagnoses_icd = t["diagnoses"]
        icd_crosswalk = t["crosswalk"]
        procedureevents = t["procedures"]

    by_subject = ft.feature_table(Tables, study_rows, DEFAULT_STUDY)
    by_stay = ft.feature_table(Tables, study_rows, DEFAULT_STUDY, by_stay=True)
    assert by_subject.count() == 98  # subject 1's 28 rows meet two static rows each
    assert by_stay.count() == 70
    assert by_subject.columns == ft.FEATURE_COLUMNS


def test_provenance_counts_sum_to_cells(t, study_rows):
    staged = panel.panel_stages(t["charts"], study_rows)
    prov = panel.imputation_provenance(staged).collect()
    for r in prov:
        n_stays = 3 if r.label == 1 else 2
        assert r.observed + r.carried + r.stay_mean + r.arm_mean + r.missing == 14 * n_stays
    hr_case = next(r for r in prov if r.label == 1 and r.signal == "HR")
    assert (hr_case.observed, hr_case.carried, hr_case.stay_mean, hr_case.arm_mean) == (3, 15, 10, 14)


def test_per_anchor_series(spark):
    from tests.conftest import make

    stays = make(spark, "icustays", [dict(subject_id=1, hadm_id=1, stay_id=1, first_careunit="U",
                                          intime=ts("2150-01-01 00:00:00"), outtime=ts("2150-01-05 00:00:00"), los=4.0)])
    procs = make(spark, "procedureevents", [
        dict(subject_id=1, itemid=225466, starttime=ts("2150-01-02 12:00:00")),
        dict(subject_id=1, itemid=225466, starttime=ts("2150-01-02 18:00:00")),
    ])
    charts = make(spark, "chartevents", [
        dict(subject_id=1, stay_id=1, charttime=ts("2150-01-02 11:30:00"), itemid=220045, valuenum=70.0),
        dict(subject_id=1, stay_id=1, charttime=ts("2150-01-02 17:30:00"), itemid=220045, valuenum=100.0),
    ])
    c = cohort.study_cohort(procs, stays)
    pooled = _cells(panel.signal_panel(charts, c))
    assert pooled[(1, 0)].HR == 70.0  # both anchors' bin 0 pooled, case rule takes the minimum
    assert {pooled[(1, b)].HR for b in range(1, 7)} == {70.0}
    per = panel.signal_panel(charts, c, per_anchor=True).collect()
    late = {r.bin_hour: r.HR for r in per if r.referencetime == ts("2150-01-02 18:00:00")}
    early = {r.bin_hour: r.HR for r in per if r.referencetime == ts("2150-01-02 12:00:00")}
    assert late[0] == 100.0 and {late[b] for b in range(1, 7)} == {70.0}
    assert early[0] == 70.0
    assert len(per) == 28


def test_no_stay_in_both_arms(t, study_rows):
    labels = study_rows.groupBy("stay_id").agg(F.countDistinct("label").alias("n"))
    assert labels.where("n > 1").count() == 0


def test_custom_study_parameters(t, study_rows):
    from vigil.study import MEAN, MIN, BinRule, StudyDesign

    study = StudyDesign(
        signals={"HR": 220045, "TEMP": 223761},
        policy={1: {"HR": BinRule(MIN), "TEMP": BinRule(MEAN)}, 0: {"HR": BinRule(MEAN), "TEMP": BinRule(MEAN)}},
        cutoff=5,
    )
    out = panel.signal_panel(t["charts"], study_rows, study)
    assert out.columns == ["subject_id", "stay_id", "bin_hour", "bin_time", "HR", "TEMP", "label"]
    cells = _cells(out)
    assert len(cells) == 5 * 6
    assert cells[(10, 0)].HR == 80.0  # plain minimum of 110 and 80; the 200 is after the anchor
    assert cells[(10, 1)].HR == 70.0
    assert cells[(10, 0)].TEMP == 98.6  # the temperature reading at 11:20 is in bin 0
    assert {cells[(20, b)].TEMP for b in range(6)} == {98.6}  # case arm mean
    assert {cells[(40, b)].TEMP for b in range(6)} == {None}  # no control reading


def test_incomplete_policy_is_rejected(t, study_rows):
    from vigil.study import MEAN, BinRule, StudyDesign

    study = StudyDesign(signals={"HR": 220045}, policy={1: {}, 0: {"HR": BinRule(MEAN)}})
    with pytest.raises(ValueError):
        panel.signal_panel(t["charts"], study_rows, study)
