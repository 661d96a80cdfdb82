"""Static attributes of cohort stays: unit, sex, age, race and diagnosis."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def first_non_null_by(df: DataFrame, keys: list[str], value: str, order: str) -> DataFrame:
    """Per key, ``value`` of the row with the smallest ``order`` among non-null values.

    Null when every row of the key has a null ``value``.  The order column
    decides, never file order.
    """
    pick = F.min(F.when(F.col(value).isNotNull(), F.struct(F.col(order).alias("o"), F.col(value).alias("v"))))
    return df.groupBy(*keys).agg(pick.getField("v").alias(value))


def first_race_by_subject(admissions: DataFrame) -> DataFrame:
    """Each subject's race from its lowest-numbered admission that records one."""
    return first_non_null_by(admissions, ["subject_id"], "race", "hadm_id")


def stay_admission_lookup(stay_ids: DataFrame, stays: DataFrame) -> DataFrame:
    """``hadm_id`` of each requested ``stay_id``; any stay id found twice in ``stays`` fails the job."""
    most = stays.groupBy("stay_id").count().agg(F.max("count")).scalar()
    hadm = F.when(most > 1, F.raise_error(F.lit("stay_id is not unique in the stays table"))).otherwise(
        F.col("hadm_id")).cast("bigint")
    return stay_ids.select("stay_id").join(stays.select("stay_id", "hadm_id"), "stay_id", "left").select(
        "stay_id", hadm.alias("hadm_id")
    )


def primary_diagnoses(diagnoses: DataFrame) -> DataFrame:
    """Diagnosis rows with sequence number 1 (a plain filter; repeats kept)."""
    return diagnoses.where(F.col("seq_num") == 1)


def crosswalk_first_target(crosswalk: DataFrame) -> DataFrame:
    """Each ICD-9 code's first-ranked ICD-10 target, compared as exact text."""
    return crosswalk.groupBy("icd9_code").agg(F.min_by("icd10_code", "rank").alias("icd10_code"))


def harmonize_codes(diagnoses: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Add ``diagnosis``: version 9 mapped through the crosswalk, version 10 kept.

    The crosswalk has one row per source code after ranking.
    """
    first = crosswalk_first_target(crosswalk).withColumnRenamed("icd9_code", "_src")
    joined = diagnoses.join(
        first,
        (F.col("icd_version") == F.lit(9)) & (F.col("icd_code") == F.col("_src")),
        "left",
    )
    diagnosis = (
        F.when(F.col("icd_version") == F.lit(9), F.col("icd10_code"))
        .when(F.col("icd_version") == F.lit(10), F.col("icd_code"))
    )
    return joined.select(
        *[F.col(c) for c in diagnoses.columns], diagnosis.alias("diagnosis")
    )


def static_attributes(
    cohort: DataFrame,
    stays: DataFrame,
    patients: DataFrame,
    admissions: DataFrame,
    diagnoses: DataFrame,
    crosswalk: DataFrame,
) -> DataFrame:
    """Static attributes per cohort row, with ``stay_id`` still attached.

    Left joins throughout: a missing patient, race or diagnosis gives null.
    An admission with several primary diagnoses gives one row per diagnosis.
    """
    base = cohort.select("subject_id", "stay_id")
    units = stays.select("subject_id", "stay_id", F.col("first_careunit").alias("admission_type"))
    people = patients.select("subject_id", F.col("gender").alias("sex"), F.col("anchor_age").alias("age"))
    race = first_race_by_subject(admissions)
    hadm = stay_admission_lookup(base.select("stay_id").distinct(), stays)
    dx = harmonize_codes(primary_diagnoses(diagnoses), crosswalk).select("subject_id", "hadm_id", "diagnosis")
    return (
        base.join(units, ["subject_id", "stay_id"], "left")
        .join(people, "subject_id", "left")
        .join(race, "subject_id", "left")
        .join(hadm, "stay_id", "left")
        .join(dx, ["subject_id", "hadm_id"], "left")
        .select("subject_id", "stay_id", "admission_type", "sex", "age", "race", "diagnosis")
    )


def static_features(cohort: DataFrame, *tables: DataFrame) -> DataFrame:
    """Static attributes keyed by subject only (``stay_id`` dropped)."""
    return static_attributes(cohort, *tables).drop("stay_id")


def static_features_by_stay(cohort: DataFrame, *tables: DataFrame) -> DataFrame:
    """Distinct static attributes per cohort stay, keyed by subject and stay."""
    return static_attributes(cohort, *tables).distinct()
