"""Declared schemas of the clinical input tables and the feature table.

Column order follows the files' header order: a delimited-text schema binds
by position, so a partial or reordered schema would read the wrong column.
Codes (``icd_code``) are text so leading zeros survive.
"""

from __future__ import annotations

from pyspark.sql.types import StructType

SCHEMAS: dict[str, str] = {
    "patients": (
        "subject_id BIGINT, gender STRING, anchor_age INT, anchor_year INT, "
        "anchor_year_group STRING, dod TIMESTAMP_NTZ"
    ),
    "admissions": (
        "hadm_id BIGINT, subject_id BIGINT, admittime TIMESTAMP_NTZ, dischtime TIMESTAMP_NTZ, "
        "deathtime TIMESTAMP_NTZ, admission_type STRING, admission_location STRING, "
        "discharge_location STRING, insurance STRING, language STRING, marital_status STRING, "
        "race STRING, hospital_expire_flag INT"
    ),
    "icustays": (
        "stay_id BIGINT, subject_id BIGINT, hadm_id BIGINT, first_careunit STRING, "
        "last_careunit STRING, intime TIMESTAMP_NTZ, outtime TIMESTAMP_NTZ, los DOUBLE"
    ),
    "diagnoses_icd": (
        "subject_id BIGINT, hadm_id BIGINT, seq_num INT, icd_code STRING, icd_version INT"
    ),
    "procedureevents": (
        "subject_id BIGINT, hadm_id BIGINT, stay_id BIGINT, caregiver_id BIGINT, "
        "starttime TIMESTAMP_NTZ, endtime TIMESTAMP_NTZ, storetime TIMESTAMP_NTZ, itemid BIGINT, "
        "value DOUBLE, valueuom STRING, location STRING, orderid BIGINT, linkorderid BIGINT, "
        "ordercategoryname STRING, statusdescription STRING, patientweight DOUBLE"
    ),
    "chartevents": (
        "subject_id BIGINT, hadm_id BIGINT, stay_id BIGINT, caregiver_id BIGINT, "
        "charttime TIMESTAMP_NTZ, storetime TIMESTAMP_NTZ, itemid BIGINT, value STRING, "
        "valuenum DOUBLE, valueuom STRING, warning INT"
    ),
    "d_items": (
        "itemid BIGINT, label STRING, abbreviation STRING, linksto STRING, category STRING, "
        "unitname STRING, param_type STRING, lownormalvalue DOUBLE, highnormalvalue DOUBLE"
    ),
    "icd_crosswalk": "icd9_code STRING, icd10_code STRING, rank INT",
}

FEATURE_TABLE_SCHEMA = (
    "subject_id BIGINT, stay_id BIGINT, bin_hour INT, bin_time TIMESTAMP_NTZ, "
    "HR DOUBLE, RR DOUBLE, SpO2 DOUBLE, SBP DOUBLE, DBP DOUBLE, MAP DOUBLE, label INT, "
    "admission_type STRING, sex STRING, age INT, race STRING, diagnosis STRING"
)


def schema_of(table: str) -> StructType:
    return StructType.fromDDL(SCHEMAS[table])
