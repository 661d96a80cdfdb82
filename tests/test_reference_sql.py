"""Each job against its reference SQL on the shared test tables (DuckDB)."""

from __future__ import annotations

import os

import duckdb
import pytest

from vigil.plans import jobs, learning
from vigil.plans import reference_sql as sql
from vigil.plans.compare import same_rows

TABLES = ["patients", "admissions", "icustays", "diagnoses_icd", "procedureevents", "chartevents", "d_items", "icd_crosswalk"]

CASES = {
    jobs.trigger_events: sql.TRIGGER_EVENTS_SQL,
    jobs.trigger_stay_matches: sql.TRIGGER_STAY_MATCHES_SQL,
    jobs.long_stays: sql.LONG_STAYS_SQL,
    jobs.case_cohort: sql.CASE_COHORT_SQL,
    jobs.eligible_controls: sql.ELIGIBLE_CONTROLS_SQL,
    jobs.control_cohort: sql.CONTROL_COHORT_SQL,
    jobs.study_cohort: sql.STUDY_COHORT_SQL,
    jobs.signal_items: sql.SIGNAL_ITEMS_SQL,
    jobs.signal_readings: sql.HEART_RATE_READINGS_SQL,
    jobs.cohort_lookback_readings: sql.COHORT_LOOKBACK_READINGS_SQL,
    jobs.reading_bins: sql.READING_BINS_SQL,
    jobs.cohort_summary: sql.COHORT_SUMMARY_SQL,
    jobs.signal_plausibility: sql.SIGNAL_PLAUSIBILITY_SQL,
    jobs.early_warning_table: sql.EARLY_WARNING_SQL,
    jobs.cohort_flow: sql.COHORT_FLOW_SQL,
    jobs.arm_balance: sql.ARM_BALANCE_SQL,
    jobs.arrest_incidence: sql.ARREST_INCIDENCE_SQL,
    jobs.signal_discrimination: sql.SIGNAL_DISCRIMINATION_SQL,
    jobs.time_spine: sql.TIME_SPINE_SQL,
    jobs.bin_mean: sql.BIN_MEAN_SQL,
    jobs.bin_min: sql.BIN_MIN_SQL,
    jobs.bin_threshold_extreme: sql.BIN_THRESHOLD_EXTREME_SQL,
    jobs.bin_policy_aggregate: sql.BIN_POLICY_AGGREGATE_SQL,
    jobs.densified_bins: sql.DENSIFIED_BINS_SQL,
    jobs.carried_forward_bins: sql.CARRIED_FORWARD_BINS_SQL,
    jobs.binned_signal: sql.CASE_HEART_RATE_SERIES_SQL,
    jobs.aligned_signal_panel: sql.ALIGNED_SIGNAL_PANEL_SQL,
    jobs.stay_mean_impute: sql.STAY_MEAN_IMPUTE_SQL,
    jobs.signal_panel: sql.SIGNAL_PANEL_SQL,
    jobs.imputation_provenance: sql.IMPUTATION_PROVENANCE_SQL,
    jobs.per_anchor_signal_panel: sql.PER_ANCHOR_SIGNAL_PANEL_SQL,
    jobs.single_policy_signal_panel: sql.SINGLE_POLICY_SIGNAL_PANEL_SQL,
    jobs.stay_signal_means: sql.STAY_SIGNAL_MEANS_SQL,
    jobs.arm_signal_means: sql.ARM_SIGNAL_MEANS_SQL,
    jobs.first_race_by_subject: sql.FIRST_RACE_BY_SUBJECT_SQL,
    jobs.stay_admission_lookup: sql.STAY_ADMISSION_LOOKUP_SQL,
    jobs.primary_diagnoses: sql.PRIMARY_DIAGNOSES_SQL,
    jobs.crosswalk_first_target: sql.CROSSWALK_FIRST_TARGET_SQL,
    jobs.harmonized_diagnoses: sql.HARMONIZED_DIAGNOSES_SQL,
    jobs.static_features: sql.STATIC_FEATURES_SQL,
    jobs.static_features_by_stay: sql.STATIC_FEATURES_BY_STAY_SQL,
    jobs.icu_arrest_feature_table: sql.FEATURE_TABLE_SQL,
    jobs.feature_table_by_stay: sql.FEATURE_TABLE_BY_STAY_SQL,
    jobs.csv_table_roundtrip: sql.ICU_STAYS_SQL,
    learning.row_train_val_split: sql.ROW_SPLIT_SQL,
    learning.subject_train_val_split: sql.SUBJECT_SPLIT_SQL,
    learning.encode_static_categories: sql.STATIC_CATEGORY_CODES_SQL,
}


def _folders(root):
    out = [os.path.join(root, "sf0.001")]
    odd = os.path.join(os.path.dirname(os.path.normpath(root)), "odd")
    odd = odd if os.path.isdir(odd) else os.path.join(root, "odd")
    if os.path.isdir(odd):
        out.append(odd)
    return out


@pytest.fixture(scope="module")
def engines(data_root):
    cons = {}
    for folder in _folders(data_root):
        con = duckdb.connect()
        for t in TABLES:
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
        cons[folder] = con
    return cons


@pytest.mark.parametrize("job", list(CASES), ids=lambda f: f.__name__)
def test_job_matches_reference_sql(spark, engines, job):
    for folder, con in engines.items():
        got = job(spark, folder).toPandas()
        want = con.execute(CASES[job]).df()
        diff = same_rows(got, want)
        assert diff is None, f"{folder}: {diff}"


SEQUENCE_WINDOWS_SQL = sql.SIGNAL_PANEL_SQL.replace(
    "\nSELECT * FROM panel",
    """,
runs AS (
  SELECT subject_id, stay_id, bin_hour AS first_step,
         list({'bin_hour': bin_hour, 'HR': "HR", 'RR': "RR", 'SpO2': "SpO2", 'SBP': "SBP", 'DBP': "DBP", 'MAP': "MAP"})
           OVER w AS steps,
         list(label) OVER w AS labels,
         list(bin_hour) OVER w AS hours
  FROM panel
  WINDOW w AS (PARTITION BY subject_id, stay_id ORDER BY bin_hour ROWS BETWEEN CURRENT ROW AND 13 FOLLOWING)
)
SELECT subject_id, stay_id, first_step, steps[1:13] AS inputs, labels[14] AS label
FROM runs WHERE len(steps) = 14 AND hours[14] - first_step = 13""",
)


def test_sequence_windows_match_reference_sql(spark, engines):
    def flat(rows):
        out = []
        for subject, stay, first, inputs, label in rows:
            steps = tuple(
                tuple(s[k] for k in ("bin_hour", "HR", "RR", "SpO2", "SBP", "DBP", "MAP")) for s in inputs
            )
            out.append((subject, stay, first, steps, label))
        return sorted(out, key=lambda r: r[:3])

    for folder, con in engines.items():
        got = [(r.subject_id, r.stay_id, r.first_step, [s.asDict() for s in r.inputs], r.label)
               for r in learning.sequence_windows(spark, folder).collect()]
        want = con.execute(SEQUENCE_WINDOWS_SQL).fetchall()
        a, b = flat(got), flat(want)
        assert len(a) == len(b) and len(a) > 0
        for ra, rb in zip(a, b):
            assert ra[:3] == rb[:3] and ra[4] == rb[4]
            for sa, sb in zip(ra[3], rb[3]):
                assert sa[0] == sb[0]
                for x, y in zip(sa[1:], sb[1:]):
                    assert (x is None and y is None) or abs(x - y) <= 1e-9 * max(1.0, abs(y))
