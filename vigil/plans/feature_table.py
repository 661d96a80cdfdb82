"""The feature job: clinical tables in, labelled hourly feature table out.

Steps: study cohort (cases and sampled controls) -> imputed wide panel of
the six vital signs -> static attributes -> left join of the two.  The
default joins statics on the subject only, the study's convention, which
copies a subject's panel rows once per static row; ``by_stay=True`` joins
on subject and stay instead, which is the form to use for modelling.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vigil.operators.cohort import study_cohort
from vigil.operators.panel import ARM_SCOPE, signal_panel
from vigil.operators.static import static_features, static_features_by_stay
from vigil.session import fresh_path, materialize
from vigil.sources.schemas import FEATURE_TABLE_SCHEMA
from vigil.sources.tables import ClinicalTables
from vigil.sources.text import read_delimited, write_delimited
from vigil.study import DEFAULT_STUDY, StudyDesign

FEATURE_COLUMNS = [
    "subject_id", "stay_id", "bin_hour", "bin_time", "HR", "RR", "SpO2", "SBP", "DBP", "MAP",
    "label", "admission_type", "sex", "age", "race", "diagnosis",
]


def cohort_of(tables: ClinicalTables, study: StudyDesign = DEFAULT_STUDY) -> DataFrame:
    return study_cohort(tables.procedureevents, tables.icustays, study)


def static_inputs(tables: ClinicalTables) -> tuple[DataFrame, ...]:
    return (tables.icustays, tables.patients, tables.admissions, tables.diagnoses_icd, tables.icd_crosswalk)


def feature_table(
    tables: ClinicalTables,
    cohort: DataFrame | None = None,
    study: StudyDesign = DEFAULT_STUDY,
    by_stay: bool = False,
    scope: str = ARM_SCOPE,
) -> DataFrame:
    """The 16-column feature table as a lazy DataFrame; ``scope`` says whose mean fills the last gaps."""
    cohort = cohort_of(tables, study) if cohort is None else cohort
    panel = signal_panel(tables.chartevents, cohort, study, scope=scope)
    if by_stay:
        static = static_features_by_stay(cohort, *static_inputs(tables))
        joined = panel.join(static, ["subject_id", "stay_id"], "left")
    else:
        static = static_features(cohort, *static_inputs(tables))
        joined = panel.join(static, "subject_id", "left")
    return joined.select(*FEATURE_COLUMNS)


def write_feature_table(df: DataFrame, path: str, sort: bool = False) -> None:
    """Write the feature table as headed delimited text, nulls as empty fields.

    With ``sort`` the files are ordered by subject, stay and bin (a range-
    partitioned sort, so each output file holds a contiguous key range).
    """
    out = df.select(*FEATURE_COLUMNS)
    if sort:
        out = out.orderBy("subject_id", "stay_id", "bin_hour")
    write_delimited(out, path)


def read_feature_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a written feature table back with its declared types."""
    return read_delimited(spark, path, FEATURE_TABLE_SCHEMA)


def run_feature_job(
    spark: SparkSession,
    data_dir: str,
    output_path: str | None = None,
    study: StudyDesign = DEFAULT_STUDY,
    by_stay: bool = False,
    sort: bool = False,
    fmt: str = "parquet",
) -> DataFrame:
    """Run the whole job and return the written table, read back.

    The cohort is written once to the shared folder, since the panel and the
    static attributes both use it (and the control draw must be the same in
    both).  The feature table goes to ``output_path`` (a fresh folder under
    the shared folder by default); reading it back cuts the lineage for the
    training steps that follow.  ``sort`` orders the written files by key,
    for readers of the text; the training steps do not need it.  ``fmt``
    is the input format: ``parquet`` or headed delimited text (``csv``).
    """
    tables = ClinicalTables(spark, data_dir, fmt)
    cohort = materialize(cohort_of(tables, study), "study_cohort")
    table = feature_table(tables, cohort, study, by_stay)
    path = output_path or fresh_path(spark, "feature_table")
    write_feature_table(table, path, sort)
    return read_feature_table(spark, path)
