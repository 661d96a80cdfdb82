"""Named jobs over a folder of clinical tables.

Each job takes ``(spark, data_dir)``, reads the tables it needs from
``data_dir`` with declared types, and returns a lazy DataFrame with the
study's default parameters.  They are the units a scheduler or a notebook
runs; the operators they compose take their parameters explicitly.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.operators import binning, cohort, early_warning, panel, reports, signals, static
from vigil.plans import feature_table as ft
from vigil.session import fresh_path, materialize
from vigil.sources.schemas import schema_of
from vigil.sources.tables import ClinicalTables
from vigil.sources.text import read_delimited, write_delimited
from vigil.study import DEFAULT_STUDY, single_policy

STUDY = DEFAULT_STUDY


def _tables(spark: SparkSession, data_dir: str) -> ClinicalTables:
    return ClinicalTables(spark, data_dir)


def _cohort(t: ClinicalTables) -> DataFrame:
    # Written once: later steps read it several times (both arms, the
    # control exclusion, the statics), and the control draw must be shared.
    return materialize(cohort.study_cohort(t.procedureevents, t.icustays, STUDY), "study_cohort")


# Cohorts ---------------------------------------------------------------


def trigger_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every trigger procedure row: subject and start time."""
    return cohort.trigger_events(_tables(spark, data_dir).procedureevents, STUDY.trigger_item)


def trigger_stay_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trigger events matched to every stay of the subject containing them."""
    t = _tables(spark, data_dir)
    return cohort.trigger_stay_matches(cohort.trigger_events(t.procedureevents, STUDY.trigger_item), t.icustays)


def long_stays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stays of at least the minimum recorded length."""
    return cohort.long_stays(_tables(spark, data_dir).icustays, STUDY.min_los_days)


def case_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Case anchors: distinct trigger times inside long stays."""
    t = _tables(spark, data_dir)
    return cohort.case_cohort(t.procedureevents, t.icustays, STUDY)


def eligible_controls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Long stays without a case anchor, anchored at their end."""
    t = _tables(spark, data_dir)
    cases = cohort.case_cohort(t.procedureevents, t.icustays, STUDY)
    return cohort.eligible_controls(t.icustays, cases, STUDY)


def control_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seeded sample of at most the control cap of eligible controls."""
    t = _tables(spark, data_dir)
    cases = cohort.case_cohort(t.procedureevents, t.icustays, STUDY)
    return cohort.control_cohort(t.icustays, cases, STUDY)


def study_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both arms with their label."""
    return _cohort(_tables(spark, data_dir))


def cohort_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stays and triggers counted by what became of them in the study."""
    t = _tables(spark, data_dir)
    return cohort.cohort_flow(t.procedureevents, t.icustays, STUDY)


def arm_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Static attributes of all case stays and all eligible control stays side by side."""
    t = _tables(spark, data_dir)
    stays = cohort.all_anchors(t.procedureevents, t.icustays, STUDY).select(*cohort.STAY_KEY, "label").distinct()
    stays = materialize(stays, "study_stays")
    attributes = static.static_features_by_stay(stays, *ft.static_inputs(t))
    return reports.arm_balance(materialize(attributes.join(stays, cohort.STAY_KEY), "stay_attributes"))


def arrest_incidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arrests per 1000 days at risk, by care unit and day of stay."""
    t = _tables(spark, data_dir)
    return reports.arrest_incidence(t.procedureevents, t.icustays, STUDY)


# Signals and bins ------------------------------------------------------


def signal_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """The six vital signs resolved against the item dictionary."""
    return signals.signal_items(spark, _tables(spark, data_dir).d_items, None, STUDY.signals)


def signal_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Heart-rate readings in the look-back of every case anchor."""
    t = _tables(spark, data_dir)
    cases = cohort.case_cohort(t.procedureevents, t.icustays, STUDY)
    return signals.signal_readings(t.chartevents, cases, "HR", STUDY)


def cohort_lookback_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """All six signals' look-back readings of the study cohort."""
    t = _tables(spark, data_dir)
    return signals.cohort_lookback_readings(t.chartevents, _cohort(t), STUDY)


def cohort_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per arm: stays, anchors, stays without readings and readings per stay."""
    t = _tables(spark, data_dir)
    c = _cohort(t)
    return signals.cohort_summary(c, signals.cohort_lookback_readings(t.chartevents, c, STUDY))


def signal_plausibility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Implausible look-back readings per signal, over all cases and all eligible controls."""
    t = _tables(spark, data_dir)
    return signals.signal_plausibility(t.chartevents, cohort.all_anchors(t.procedureevents, t.icustays, STUDY).drop("label"), STUDY)


def signal_discrimination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well each signal separates cases from all eligible controls in each hour."""
    t = _tables(spark, data_dir)
    return signals.signal_discrimination(_reading_bins(t, cohort.all_anchors(t.procedureevents, t.icustays, STUDY)), STUDY)


def _reading_bins(t: ClinicalTables, cohort_df: DataFrame | None = None) -> DataFrame:
    c = _cohort(t) if cohort_df is None else cohort_df
    return signals.reading_bins(signals.cohort_lookback_readings(t.chartevents, c, STUDY), STUDY)


def reading_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look-back readings with their backwards-counted hourly bin."""
    return _reading_bins(_tables(spark, data_dir))


def time_spine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Twenty-four anchor-aligned bins per study cohort row."""
    return binning.time_spine(_cohort(_tables(spark, data_dir)), STUDY)


def bin_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean per stay, signal and bin."""
    return binning.bin_mean(_reading_bins(_tables(spark, data_dir)))


def bin_min(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minimum per stay, signal and bin."""
    return binning.bin_min(_reading_bins(_tables(spark, data_dir)))


def bin_threshold_extreme(spark: SparkSession, data_dir: str) -> DataFrame:
    """Threshold extreme of HR (80) and RR (12) per stay and bin."""
    return binning.bin_threshold_extreme(_reading_bins(_tables(spark, data_dir)), binning.RATE_THRESHOLDS)


def bin_policy_aggregate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arm- and signal-dependent bin aggregate."""
    return binning.bin_policy_aggregate(_reading_bins(_tables(spark, data_dir)), STUDY)


def _densified(t: ClinicalTables) -> DataFrame:
    c = _cohort(t)
    return binning.densified_bins(c, _reading_bins(t, c), STUDY)


def densified_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete bin grid per cohort stay and signal."""
    return _densified(_tables(spark, data_dir))


def carried_forward_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bin grid with gaps carried forward from older bins."""
    return binning.carried_forward_bins(_densified(_tables(spark, data_dir)))


def binned_signal(spark: SparkSession, data_dir: str) -> DataFrame:
    """The case arm's carried-forward heart-rate series, newest 14 bins."""
    carried = binning.carried_forward_bins(_densified(_tables(spark, data_dir)))
    return binning.binned_signal(carried, 1, "HR", STUDY)


# Panels ----------------------------------------------------------------


def aligned_signal_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wide panel before imputation."""
    t = _tables(spark, data_dir)
    return panel.aligned_signal_panel(t.chartevents, _cohort(t), STUDY)


def stay_mean_impute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wide panel with gaps filled by the stay's own mean."""
    t = _tables(spark, data_dir)
    return panel.stay_mean_impute(t.chartevents, _cohort(t), STUDY)


def signal_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Imputed, labelled wide panel of both arms."""
    t = _tables(spark, data_dir)
    return panel.signal_panel(t.chartevents, _cohort(t), STUDY)


def imputation_provenance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cells per arm and signal settled by each imputation stage."""
    t = _tables(spark, data_dir)
    return panel.imputation_provenance(panel.panel_stages(t.chartevents, _cohort(t), STUDY), STUDY)


def per_anchor_signal_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Imputed panel with one series per cohort anchor."""
    t = _tables(spark, data_dir)
    return panel.signal_panel(t.chartevents, _cohort(t), STUDY, per_anchor=True)


def single_policy_signal_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Panel with the mean rule for both arms and a pooled fallback mean."""
    t = _tables(spark, data_dir)
    study = replace(STUDY, policy=single_policy())
    return panel.signal_panel(t.chartevents, _cohort(t), study, scope=panel.ALL_SCOPE)


def stay_signal_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per stay and signal, the mean over the kept bins."""
    t = _tables(spark, data_dir)
    return panel.stay_signal_means(panel.aligned_signal_panel(t.chartevents, _cohort(t), STUDY), STUDY)


def arm_signal_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per arm and signal, the mean and count of non-null panel cells."""
    t = _tables(spark, data_dir)
    return panel.arm_signal_means(panel.aligned_signal_panel(t.chartevents, _cohort(t), STUDY), STUDY)


def early_warning_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every completed hour of every long stay, with the time left to the next trigger."""
    t = _tables(spark, data_dir)
    return early_warning.early_warning_table(t.chartevents, t.procedureevents, t.icustays, STUDY)


# Static attributes -----------------------------------------------------


def first_race_by_subject(spark: SparkSession, data_dir: str) -> DataFrame:
    """Race of each subject's earliest admission that records one."""
    return static.first_race_by_subject(_tables(spark, data_dir).admissions)


def stay_admission_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Admission of every study cohort stay."""
    t = _tables(spark, data_dir)
    return static.stay_admission_lookup(_cohort(t).select("stay_id").distinct(), t.icustays)


def primary_diagnoses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diagnoses with sequence number 1."""
    return static.primary_diagnoses(_tables(spark, data_dir).diagnoses_icd)


def crosswalk_first_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """First-ranked ICD-10 target of each ICD-9 code."""
    return static.crosswalk_first_target(_tables(spark, data_dir).icd_crosswalk)


def harmonized_diagnoses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every diagnosis with its ICD-10 code."""
    t = _tables(spark, data_dir)
    return static.harmonize_codes(t.diagnoses_icd, t.icd_crosswalk)


def static_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Static attributes per study cohort row, keyed by subject."""
    t = _tables(spark, data_dir)
    return static.static_features(_cohort(t), *ft.static_inputs(t))


def static_features_by_stay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct static attributes per study cohort stay."""
    t = _tables(spark, data_dir)
    return static.static_features_by_stay(_cohort(t), *ft.static_inputs(t))


# Feature tables --------------------------------------------------------


def icu_arrest_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole feature job; returns the written table read back."""
    return ft.run_feature_job(spark, data_dir, study=STUDY)


def feature_table_by_stay(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feature job with statics joined on subject and stay."""
    return ft.run_feature_job(spark, data_dir, study=STUDY, by_stay=True)


# Delimited text --------------------------------------------------------


def csv_table_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """ICU stays written as headed delimited text and read back with declared types.

    The text goes to a fresh folder under the shared checkpoint folder; the
    read uses the declared schema and fails on any unparsable field.
    """
    path = fresh_path(spark, "icustays_text")
    write_delimited(_tables(spark, data_dir).icustays, path)
    return read_delimited(spark, path, schema_of("icustays"))
