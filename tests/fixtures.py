"""A small made-up clinical study worked out by hand.

Five subjects and six stays cover the awkward cases: a trigger recorded
twice, a trigger exactly at the end of a stay (length exactly one day), a
stay too short for the study, a trigger one second after the end of a stay,
a reading exactly 24 h before the anchor, a reading exactly 1 h before it,
readings after the anchor and a missing race.
"""

from __future__ import annotations

from tests.conftest import make, ts


def golden_tables(spark):
    stays = make(spark, "icustays", [
        dict(subject_id=1, hadm_id=100, stay_id=10, first_careunit="MICU", intime=ts("2150-01-01 00:00:00"), outtime=ts("2150-01-03 00:00:00"), los=2.0),
        dict(subject_id=1, hadm_id=101, stay_id=11, first_careunit="CCU", intime=ts("2150-02-01 00:00:00"), outtime=ts("2150-02-02 12:00:00"), los=1.5),
        dict(subject_id=2, hadm_id=200, stay_id=20, first_careunit="SICU", intime=ts("2150-01-01 00:00:00"), outtime=ts("2150-01-02 00:00:00"), los=1.0),
        dict(subject_id=3, hadm_id=300, stay_id=30, first_careunit="MICU", intime=ts("2150-01-01 00:00:00"), outtime=ts("2150-01-01 12:00:00"), los=0.5),
        dict(subject_id=4, hadm_id=400, stay_id=40, first_careunit="CCU", intime=ts("2150-01-01 00:00:00"), outtime=ts("2150-01-04 00:00:00"), los=3.0),
        dict(subject_id=5, hadm_id=500, stay_id=50, first_careunit="MICU", intime=ts("2150-01-01 00:00:00"), outtime=ts("2150-01-03 00:00:00"), los=2.0),
    ])
    procedures = make(spark, "procedureevents", [
        dict(subject_id=1, itemid=225466, starttime=ts("2150-01-02 12:00:00")),
        dict(subject_id=1, itemid=225466, starttime=ts("2150-01-02 12:00:00")),
        dict(subject_id=2, itemid=225466, starttime=ts("2150-01-02 00:00:00")),
        dict(subject_id=3, itemid=225466, starttime=ts("2150-01-01 06:00:00")),
        dict(subject_id=4, itemid=225466, starttime=ts("2150-01-04 00:00:01")),
        dict(subject_id=4, itemid=999999, starttime=ts("2150-01-02 00:00:00")),
        dict(subject_id=5, itemid=225466, starttime=ts("2150-01-02 12:00:00")),
    ])
    patients = make(spark, "patients", [
        dict(subject_id=1, gender="F", anchor_age=70),
        dict(subject_id=2, gender="M", anchor_age=55),
        dict(subject_id=3, gender="F", anchor_age=40),
        dict(subject_id=4, gender="M", anchor_age=62),
        dict(subject_id=5, gender="F", anchor_age=81),
    ])
    admissions = make(spark, "admissions", [
        dict(subject_id=1, hadm_id=100, race=None),
        dict(subject_id=1, hadm_id=101, race="ASIAN"),
        dict(subject_id=2, hadm_id=200, race="WHITE"),
        dict(subject_id=4, hadm_id=400, race="OTHER"),
    ])
    diagnoses = make(spark, "diagnoses_icd", [
        dict(subject_id=1, hadm_id=100, seq_num=1, icd_code="0389", icd_version=9),
        dict(subject_id=1, hadm_id=100, seq_num=2, icd_code="4019", icd_version=9),
        dict(subject_id=1, hadm_id=101, seq_num=1, icd_code="I509", icd_version=10),
        dict(subject_id=2, hadm_id=200, seq_num=1, icd_code="0000", icd_version=9),
        dict(subject_id=4, hadm_id=400, seq_num=2, icd_code="I10", icd_version=10),
        dict(subject_id=5, hadm_id=500, seq_num=1, icd_code="I469", icd_version=10),
    ])
    crosswalk = make(spark, "icd_crosswalk", [
        dict(icd9_code="0389", icd10_code="A419", rank=1),
        dict(icd9_code="0389", icd10_code="A400", rank=2),
    ])
    chart_rows = [
        (1, 10, "2150-01-02 12:00:01", 220045, 200.0),
        (1, 10, "2150-01-02 12:00:00", 220045, 110.0),
        (1, 10, "2150-01-02 11:00:01", 220045, 80.0),
        (1, 10, "2150-01-02 11:00:00", 220045, 70.0),
        (1, 10, "2150-01-02 10:30:00", 220045, 120.0),
        (1, 10, "2150-01-02 09:30:00", 220045, None),
        (1, 10, "2150-01-02 08:30:00", 220045, 100.0),
        (1, 10, "2150-01-01 12:00:00", 220045, 55.0),
        (1, 10, "2150-01-02 11:50:00", 220210, 12.0),
        (1, 10, "2150-01-02 11:20:00", 220210, 30.0),
        (1, 10, "2150-01-02 10:50:00", 220210, 8.0),
        (1, 10, "2150-01-02 10:20:00", 220210, 25.0),
        (1, 10, "2150-01-02 11:50:00", 220179, 120.0),
        (1, 10, "2150-01-02 11:20:00", 220179, 85.0),
        (1, 10, "2150-01-02 11:20:00", 223761, 98.6),
        (5, 50, "2150-01-01 15:30:00", 220045, 50.0),
        (1, 11, "2150-02-02 11:45:00", 220045, 60.0),
        (1, 11, "2150-02-02 11:15:00", 220045, 90.0),
        (1, 11, "2150-02-02 10:00:00", 220045, 66.0),
    ]
    charts = make(spark, "chartevents", [
        dict(subject_id=s, stay_id=st, charttime=ts(t), itemid=i, valuenum=v) for s, st, t, i, v in chart_rows
    ])
    return dict(
        procedures=procedures, stays=stays, patients=patients, admissions=admissions,
        diagnoses=diagnoses, crosswalk=crosswalk, charts=charts,
    )
