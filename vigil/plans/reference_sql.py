"""Reference SQL for the named jobs, written independently of the Spark plans.

Each constant states in plain SQL what one job returns, over tables
registered as views under their own names.  The bins are found by the
literal band join (every reading against every bin's interval) rather than
by arithmetic, so the bin numbering is checked independently.  The SQL is
in the DuckDB dialect and serves as a test oracle.
"""

from __future__ import annotations

from vigil.study import RESUSCITATION_ITEM, VITAL_SIGNS

_SIGNAL_CASE = "CASE e.itemid " + " ".join(
    f"WHEN {item} THEN '{name}'" for name, item in VITAL_SIGNS.items()
) + " END"
_SIGNAL_ITEMS = ", ".join(str(i) for i in VITAL_SIGNS.values())
_SIGNAL_VALUES = ", ".join(f"('{n}')" for n in VITAL_SIGNS)
_NAMES = list(VITAL_SIGNS)

COHORT_CTES = """
trig AS (
  SELECT subject_id, starttime FROM procedureevents WHERE itemid = 225466
),
matches AS (
  SELECT t.subject_id, s.stay_id, t.starttime, s.intime, s.outtime, s.los, s.first_careunit
  FROM trig t JOIN icustays s
    ON t.subject_id = s.subject_id AND t.starttime >= s.intime AND t.starttime <= s.outtime
),
cases AS (
  SELECT DISTINCT subject_id, stay_id, date_trunc('second', starttime) AS referencetime
  FROM matches WHERE los >= 1.0
),
eligible AS (
  SELECT DISTINCT s.subject_id, s.stay_id, date_trunc('second', s.outtime) AS referencetime
  FROM icustays s
  WHERE s.los >= 1.0 AND s.outtime IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM cases c WHERE c.subject_id = s.subject_id AND c.stay_id = s.stay_id)
),
controls AS (
  SELECT subject_id, stay_id, referencetime FROM eligible
  ORDER BY md5(concat_ws(':', '42', CAST(subject_id AS VARCHAR), CAST(stay_id AS VARCHAR))),
           subject_id, stay_id
  LIMIT 956
),
cohort AS (
  SELECT subject_id, stay_id, referencetime, 1 AS label FROM cases
  UNION ALL
  SELECT subject_id, stay_id, referencetime, 0 AS label FROM controls
)"""

READING_CTES = f"""
readings AS (
  SELECT c.subject_id, c.stay_id, c.referencetime, c.label, {_SIGNAL_CASE} AS signal,
         e.charttime, CASE WHEN isnan(e.valuenum) THEN NULL ELSE e.valuenum END AS valuenum
  FROM chartevents e JOIN cohort c ON e.subject_id = c.subject_id AND e.stay_id = c.stay_id
  WHERE e.itemid IN ({_SIGNAL_ITEMS})
    AND e.charttime >= c.referencetime - INTERVAL 24 HOUR AND e.charttime <= c.referencetime
),
binned AS (
  SELECT r.*, CAST(b.bin_hour AS INTEGER) AS bin_hour
  FROM readings r JOIN range(0, 24) b(bin_hour)
    ON r.charttime > r.referencetime - to_hours(b.bin_hour + 1)
   AND r.charttime <= r.referencetime - to_hours(b.bin_hour)
)"""


def _policy(mean: str, low: str, high: str, single: bool) -> str:
    if single:
        return mean
    return (
        f"CASE WHEN label = 0 THEN {mean} "
        f"WHEN signal = 'HR' THEN (CASE WHEN {low} >= 80 THEN {high} ELSE {low} END) "
        f"WHEN signal = 'RR' THEN (CASE WHEN {low} >= 12 THEN {high} ELSE {low} END) "
        f"ELSE {low} END"
    )


def _panel_ctes(per_anchor: bool = False, single: bool = False) -> str:
    key = "subject_id, stay_id, referencetime" if per_anchor else "subject_id, stay_id"
    series = (
        "SELECT subject_id, stay_id, referencetime, label, referencetime AS anchor FROM cohort"
        if per_anchor
        else "SELECT subject_id, stay_id, max(label) AS label, max(referencetime) AS anchor "
        "FROM cohort GROUP BY subject_id, stay_id"
    )
    pivots = ",\n    ".join(f"max(CASE WHEN signal = '{n}' THEN value END) AS \"{n}\"" for n in _NAMES)
    return f"""
agg AS (
  SELECT {key}, label, signal, bin_hour,
         avg(valuenum) AS m, min(valuenum) AS lo, max(valuenum) AS hi
  FROM binned GROUP BY {key}, label, signal, bin_hour
),
pol AS (
  SELECT {key}, signal, bin_hour, {_policy('m', 'lo', 'hi', single)} AS value FROM agg
),
series AS ({series}),
grid AS (
  SELECT s.*, g.signal, CAST(b.bin_hour AS INTEGER) AS bin_hour,
         s.anchor - to_hours(b.bin_hour) AS bin_time
  FROM series s CROSS JOIN (VALUES {_SIGNAL_VALUES}) g(signal) CROSS JOIN range(0, 24) b(bin_hour)
),
dense AS (
  SELECT g.*, p.value FROM grid g LEFT JOIN pol p USING ({key}, signal, bin_hour)
),
carried AS (
  SELECT {key}, label, signal, bin_hour, bin_time, value AS observed,
         last_value(value IGNORE NULLS) OVER (
           PARTITION BY {key}, signal ORDER BY bin_hour DESC
           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS value
  FROM dense
),
aligned AS (
  SELECT {key}, bin_hour, any_value(bin_time) AS bin_time,
    {pivots},
    max(label) AS label
  FROM carried WHERE bin_hour <= 13 GROUP BY {key}, bin_hour
)"""


def _panel_select(per_anchor: bool = False, pooled_fallback: bool = False) -> str:
    key = "subject_id, stay_id, referencetime" if per_anchor else "subject_id, stay_id"
    fills = ",\n  ".join(
        f"coalesce(a.\"{n}\", avg(a.\"{n}\") OVER (PARTITION BY {', '.join('a.' + k.strip() for k in key.split(','))}), f.\"fb_{n}\") AS \"{n}\""
        for n in _NAMES
    )
    fb_cols = ", ".join(f"avg(\"{n}\") AS \"fb_{n}\"" for n in _NAMES)
    if pooled_fallback:
        fb = f"(SELECT {fb_cols} FROM aligned) f ON TRUE"
    else:
        fb = f"(SELECT label AS fb_label, {fb_cols} FROM aligned GROUP BY label) f ON f.fb_label = a.label"
    tail = "a.referencetime, a.label" if per_anchor else "a.label"
    return f"""
SELECT a.subject_id, a.stay_id, a.bin_hour, a.bin_time,
  {fills},
  {tail}
FROM aligned a LEFT JOIN {fb}"""


STATIC_CTES = """
race AS (
  SELECT subject_id, arg_min(race, hadm_id) FILTER (WHERE race IS NOT NULL) AS race
  FROM admissions GROUP BY subject_id
),
xw AS (
  SELECT icd9_code, arg_min(icd10_code, rank) AS icd10_code FROM icd_crosswalk GROUP BY icd9_code
),
dx AS (
  SELECT d.subject_id, d.hadm_id,
         CASE WHEN d.icd_version = 9 THEN x.icd10_code WHEN d.icd_version = 10 THEN d.icd_code END AS diagnosis
  FROM diagnoses_icd d LEFT JOIN xw x ON d.icd_version = 9 AND d.icd_code = x.icd9_code
  WHERE d.seq_num = 1
),
static_rows AS (
  SELECT c.subject_id, c.stay_id, s.first_careunit AS admission_type, p.gender AS sex,
         p.anchor_age AS age, r.race, dx.diagnosis
  FROM cohort c
  LEFT JOIN icustays s ON s.subject_id = c.subject_id AND s.stay_id = c.stay_id
  LEFT JOIN patients p ON p.subject_id = c.subject_id
  LEFT JOIN race r ON r.subject_id = c.subject_id
  LEFT JOIN icustays h ON h.stay_id = c.stay_id
  LEFT JOIN dx ON dx.subject_id = c.subject_id AND dx.hadm_id = h.hadm_id
)"""

_PANEL = "WITH" + COHORT_CTES + "," + READING_CTES + "," + _panel_ctes()

TRIGGER_EVENTS_SQL = "SELECT subject_id, starttime FROM procedureevents WHERE itemid = 225466"

TRIGGER_STAY_MATCHES_SQL = "WITH" + COHORT_CTES + "\nSELECT * FROM matches"

LONG_STAYS_SQL = "SELECT * FROM icustays WHERE los >= 1.0"

ICU_STAYS_SQL = "SELECT * FROM icustays"

CASE_COHORT_SQL = "WITH" + COHORT_CTES + "\nSELECT * FROM cases"

ELIGIBLE_CONTROLS_SQL = "WITH" + COHORT_CTES + "\nSELECT * FROM eligible"

CONTROL_COHORT_SQL = "WITH" + COHORT_CTES + "\nSELECT * FROM controls"

STUDY_COHORT_SQL = "WITH" + COHORT_CTES + "\nSELECT * FROM cohort"

SIGNAL_ITEMS_SQL = f"""
SELECT g.signal, g.itemid, d.label, d.unitname
FROM (VALUES {", ".join(f"('{n}', {i})" for n, i in VITAL_SIGNS.items())}) g(signal, itemid)
LEFT JOIN d_items d ON d.itemid = g.itemid"""

HEART_RATE_READINGS_SQL = (
    "WITH" + COHORT_CTES + "," + READING_CTES
    + "\nSELECT subject_id, stay_id, charttime, valuenum FROM readings WHERE label = 1 AND signal = 'HR'"
)

COHORT_LOOKBACK_READINGS_SQL = "WITH" + COHORT_CTES + "," + READING_CTES + "\nSELECT * FROM readings"

SIGNAL_PLAUSIBILITY_SQL = "WITH" + COHORT_CTES + f""",
anchors AS (SELECT * FROM cases UNION ALL SELECT * FROM eligible),
inside AS (
  SELECT {_SIGNAL_CASE} AS signal, e.stay_id, CASE WHEN isnan(e.valuenum) THEN NULL ELSE e.valuenum END AS v
  FROM chartevents e
  WHERE EXISTS (
    SELECT 1 FROM anchors a WHERE a.subject_id = e.subject_id AND a.stay_id = e.stay_id
      AND e.charttime >= a.referencetime - INTERVAL 24 HOUR AND e.charttime <= a.referencetime)
),
limits(signal, most) AS (VALUES ('HR', 300), ('RR', 100), ('SpO2', 100), ('SBP', 300), ('DBP', 200), ('MAP', 250))
SELECT l.signal, count(i.stay_id) AS n_readings,
       count(*) FILTER (i.stay_id IS NOT NULL AND i.v IS NULL) AS n_null,
       count(*) FILTER (i.v <= 0) AS n_low, count(*) FILTER (i.v > l.most) AS n_high,
       count(DISTINCT i.stay_id) FILTER (i.v <= 0 OR i.v > l.most) AS n_stays
FROM limits l LEFT JOIN inside i ON i.signal = l.signal GROUP BY l.signal"""

EARLY_WARNING_SQL = "WITH" + COHORT_CTES + f""",
hours AS (
  SELECT subject_id, stay_id, intime, unnest(range(CAST(floor(epoch_us(outtime - intime) / 3600e6) AS BIGINT))) AS h
  FROM icustays WHERE los >= 1.0 AND outtime IS NOT NULL),
grid AS (SELECT subject_id, stay_id, CAST(h AS INTEGER) AS hour, intime + to_hours(CAST(h + 1 AS INTEGER)) AS hour_end FROM hours),
means AS (
  SELECT g.subject_id, g.stay_id, g.hour, g.hour_end,
    {", ".join(f'avg(e.valuenum) FILTER (e.itemid = {i} AND NOT isnan(e.valuenum)) AS "{n}"' for n, i in VITAL_SIGNS.items())}
  FROM grid g LEFT JOIN chartevents e ON e.subject_id = g.subject_id AND e.stay_id = g.stay_id
    AND e.charttime > g.hour_end - INTERVAL 1 HOUR AND e.charttime <= g.hour_end
  GROUP BY ALL)
SELECT subject_id, stay_id, hour, hour_end,
  {", ".join(f'last_value("{n}" IGNORE NULLS) OVER (PARTITION BY stay_id ORDER BY hour) AS "{n}"' for n in VITAL_SIGNS)},
  epoch_us((SELECT min(m.starttime) FROM matches m WHERE m.stay_id = means.stay_id AND m.starttime > means.hour_end)
    - hour_end) / 3600e6 AS hours_to_trigger
FROM means"""

COHORT_FLOW_SQL = "WITH" + COHORT_CTES + """,
stay_rows AS (
  SELECT 'stay' AS unit, subject_id, CASE WHEN los IS NULL THEN 'length_unknown' WHEN los < 1.0 THEN 'short'
    WHEN outtime IS NULL THEN 'no_end' WHEN stay_id IN (SELECT stay_id FROM cases) THEN 'case' ELSE 'control' END AS outcome
  FROM icustays),
triggers AS (SELECT DISTINCT subject_id, starttime FROM procedureevents WHERE itemid = 225466),
trigger_rows AS (
  SELECT 'trigger' AS unit, t.subject_id, CASE WHEN count(s.stay_id) = 0 THEN 'outside'
    WHEN count(*) FILTER (s.los >= 1.0) > 0 THEN 'used' ELSE 'short_stay' END AS outcome
  FROM triggers t LEFT JOIN icustays s ON s.subject_id = t.subject_id AND t.starttime BETWEEN s.intime AND s.outtime
  GROUP BY t.subject_id, t.starttime),
outcomes(unit, outcome) AS (VALUES ('stay', 'case'), ('stay', 'control'), ('stay', 'length_unknown'), ('stay', 'short'),
  ('stay', 'no_end'), ('trigger', 'used'), ('trigger', 'short_stay'), ('trigger', 'outside'))
SELECT o.unit, o.outcome, count(r.subject_id) AS n, count(DISTINCT r.subject_id) AS n_subjects
FROM outcomes o LEFT JOIN (SELECT * FROM stay_rows UNION ALL BY NAME SELECT * FROM trigger_rows) r USING (unit, outcome)
GROUP BY o.unit, o.outcome"""

SIGNAL_DISCRIMINATION_SQL = "WITH" + COHORT_CTES + f""",
anchors AS (SELECT *, 1 AS label FROM cases UNION ALL SELECT *, 0 AS label FROM eligible),
means AS (
  SELECT {_SIGNAL_CASE} AS signal, a.label, e.stay_id,
    CAST(floor(epoch_us(a.referencetime - e.charttime) / 3600e6) AS INTEGER) AS bin_hour,
    round(avg(CASE WHEN isnan(e.valuenum) THEN NULL ELSE e.valuenum END), 6) AS v
  FROM chartevents e JOIN anchors a ON a.subject_id = e.subject_id AND a.stay_id = e.stay_id
    AND e.charttime >= a.referencetime - INTERVAL 24 HOUR AND e.charttime <= a.referencetime
  WHERE e.itemid IN ({_SIGNAL_ITEMS}) GROUP BY ALL),
counts AS (SELECT signal, bin_hour, count(v) FILTER (label = 1) AS n_case, count(v) FILTER (label = 0) AS n_control
  FROM means GROUP BY ALL),
pairs AS (SELECT c.signal, c.bin_hour, avg(CASE WHEN c.v > k.v THEN 1.0 WHEN c.v = k.v THEN 0.5 ELSE 0.0 END) AS auc
  FROM means c JOIN means k ON c.signal = k.signal AND c.bin_hour = k.bin_hour AND c.label = 1 AND k.label = 0
  WHERE c.v IS NOT NULL AND k.v IS NOT NULL GROUP BY ALL)
SELECT s.signal, CAST(b.bin_hour AS INTEGER) AS bin_hour, coalesce(n.n_case, 0) AS n_case,
       coalesce(n.n_control, 0) AS n_control, p.auc
FROM (VALUES {_SIGNAL_VALUES}) s(signal) CROSS JOIN range(24) b(bin_hour)
LEFT JOIN counts n ON n.signal = s.signal AND n.bin_hour = b.bin_hour
LEFT JOIN pairs p ON p.signal = s.signal AND p.bin_hour = b.bin_hour"""

COHORT_SUMMARY_SQL = "WITH" + COHORT_CTES + "," + READING_CTES + """,
per_stay AS (SELECT subject_id, stay_id, count(DISTINCT (signal, charttime, valuenum)) AS n FROM readings
  WHERE valuenum IS NOT NULL GROUP BY subject_id, stay_id),
stays AS (SELECT subject_id, stay_id, max(label) AS label, count(*) AS anchors FROM cohort GROUP BY subject_id, stay_id)
SELECT s.label, count(*) AS n_stays, sum(s.anchors) AS n_anchors,
       count(*) FILTER (WHERE p.n IS NULL) AS stays_without_readings,
       coalesce(sum(p.n), 0) AS n_readings, coalesce(sum(p.n), 0) / count(*) AS readings_per_stay
FROM stays s LEFT JOIN per_stay p USING (subject_id, stay_id) GROUP BY s.label"""

READING_BINS_SQL = "WITH" + COHORT_CTES + "," + READING_CTES + "\nSELECT * FROM binned"

TIME_SPINE_SQL = "WITH" + COHORT_CTES + """
SELECT c.subject_id, c.stay_id, c.referencetime, c.label, CAST(b.bin_hour AS INTEGER) AS bin_hour,
       c.referencetime - to_hours(b.bin_hour) AS bin_time
FROM cohort c CROSS JOIN range(0, 24) b(bin_hour)"""

BIN_MEAN_SQL = (
    "WITH" + COHORT_CTES + "," + READING_CTES
    + "\nSELECT subject_id, stay_id, signal, bin_hour, avg(valuenum) AS value FROM binned GROUP BY ALL"
)

BIN_MIN_SQL = (
    "WITH" + COHORT_CTES + "," + READING_CTES
    + "\nSELECT subject_id, stay_id, signal, bin_hour, min(valuenum) AS value FROM binned GROUP BY ALL"
)

BIN_THRESHOLD_EXTREME_SQL = "WITH" + COHORT_CTES + "," + READING_CTES + """
SELECT subject_id, stay_id, signal, bin_hour,
       CASE WHEN min(valuenum) >= (CASE signal WHEN 'HR' THEN 80 ELSE 12 END)
            THEN max(valuenum) ELSE min(valuenum) END AS value
FROM binned WHERE signal IN ('HR', 'RR') GROUP BY subject_id, stay_id, signal, bin_hour"""

BIN_POLICY_AGGREGATE_SQL = _PANEL + """
SELECT a.subject_id, a.stay_id, a.label, a.signal, a.bin_hour, p.value
FROM agg a JOIN pol p USING (subject_id, stay_id, signal, bin_hour)"""

DENSIFIED_BINS_SQL = _PANEL + """
SELECT subject_id, stay_id, label, signal, bin_hour, bin_time, value FROM dense"""

CARRIED_FORWARD_BINS_SQL = _PANEL + """
SELECT subject_id, stay_id, label, signal, bin_hour, bin_time, value FROM carried"""

CASE_HEART_RATE_SERIES_SQL = _PANEL + """
SELECT subject_id, stay_id, bin_hour, bin_time, value AS valuenum FROM carried
WHERE label = 1 AND signal = 'HR' AND bin_hour <= 13"""

ALIGNED_SIGNAL_PANEL_SQL = _PANEL + "\nSELECT * FROM aligned"

STAY_MEAN_IMPUTE_SQL = _PANEL + "\nSELECT subject_id, stay_id, bin_hour, bin_time, " + ", ".join(
    f"coalesce(\"{n}\", avg(\"{n}\") OVER (PARTITION BY subject_id, stay_id)) AS \"{n}\"" for n in _NAMES
) + ", label FROM aligned"

SIGNAL_PANEL_SQL = _PANEL + "," + "\npanel AS (" + _panel_select() + "\n)\nSELECT * FROM panel"

PER_ANCHOR_SIGNAL_PANEL_SQL = (
    "WITH" + COHORT_CTES + "," + READING_CTES + "," + _panel_ctes(per_anchor=True)
    + _panel_select(per_anchor=True)
)

SINGLE_POLICY_SIGNAL_PANEL_SQL = (
    "WITH" + COHORT_CTES + "," + READING_CTES + "," + _panel_ctes(single=True)
    + _panel_select(pooled_fallback=True)
)

STAY_SIGNAL_MEANS_SQL = _PANEL + """
SELECT subject_id, stay_id, max(label) AS label, signal, avg(value) AS value
FROM carried WHERE bin_hour <= 13 GROUP BY subject_id, stay_id, signal"""

ARM_SIGNAL_MEANS_SQL = _PANEL + """
SELECT label, signal, avg(value) AS value, count(value) AS n_cells
FROM carried WHERE bin_hour <= 13 GROUP BY label, signal"""

IMPUTATION_PROVENANCE_SQL = _PANEL + """,
cells AS (
  SELECT label, signal, observed, value AS carried_value,
         avg(value) OVER (PARTITION BY subject_id, stay_id, signal) AS stay_value,
         avg(value) OVER (PARTITION BY label, signal) AS arm_value
  FROM carried WHERE bin_hour <= 13
)
SELECT label, signal,
  count(*) FILTER (WHERE observed IS NOT NULL) AS observed,
  count(*) FILTER (WHERE observed IS NULL AND carried_value IS NOT NULL) AS carried,
  count(*) FILTER (WHERE carried_value IS NULL AND stay_value IS NOT NULL) AS stay_mean,
  count(*) FILTER (WHERE carried_value IS NULL AND stay_value IS NULL AND arm_value IS NOT NULL) AS arm_mean,
  count(*) FILTER (WHERE coalesce(carried_value, stay_value, arm_value) IS NULL) AS missing
FROM cells GROUP BY label, signal"""

FIRST_RACE_BY_SUBJECT_SQL = """
SELECT subject_id, arg_min(race, hadm_id) FILTER (WHERE race IS NOT NULL) AS race
FROM admissions GROUP BY subject_id"""

STAY_ADMISSION_LOOKUP_SQL = "WITH" + COHORT_CTES + """
SELECT c.stay_id, s.hadm_id FROM (SELECT DISTINCT stay_id FROM cohort) c
LEFT JOIN icustays s ON s.stay_id = c.stay_id"""

PRIMARY_DIAGNOSES_SQL = "SELECT * FROM diagnoses_icd WHERE seq_num = 1"

CROSSWALK_FIRST_TARGET_SQL = """
SELECT icd9_code, arg_min(icd10_code, rank) AS icd10_code FROM icd_crosswalk GROUP BY icd9_code"""

HARMONIZED_DIAGNOSES_SQL = """
WITH xw AS (
  SELECT icd9_code, arg_min(icd10_code, rank) AS icd10_code FROM icd_crosswalk GROUP BY icd9_code
)
SELECT d.subject_id, d.hadm_id, d.seq_num, d.icd_code, d.icd_version,
       CASE WHEN d.icd_version = 9 THEN x.icd10_code WHEN d.icd_version = 10 THEN d.icd_code END AS diagnosis
FROM diagnoses_icd d LEFT JOIN xw x ON d.icd_version = 9 AND d.icd_code = x.icd9_code"""

STATIC_FEATURES_SQL = "WITH" + COHORT_CTES + "," + STATIC_CTES + """
SELECT subject_id, admission_type, sex, age, race, diagnosis FROM static_rows"""

STATIC_FEATURES_BY_STAY_SQL = "WITH" + COHORT_CTES + "," + STATIC_CTES + """
SELECT DISTINCT * FROM static_rows"""

_FEATURE_SELECT = """
SELECT p.subject_id, p.stay_id, p.bin_hour, p.bin_time, p."HR", p."RR", p."SpO2", p."SBP", p."DBP", p."MAP",
       p.label, s.admission_type, s.sex, s.age, s.race, s.diagnosis"""

FEATURE_TABLE_SQL = (
    _PANEL + ",\n" + STATIC_CTES[1:] + ",\npanel AS (" + _panel_select() + "\n)"
    + _FEATURE_SELECT + "\nFROM panel p LEFT JOIN (SELECT subject_id, admission_type, sex, age, race, diagnosis"
    " FROM static_rows) s ON s.subject_id = p.subject_id"
)

FEATURE_TABLE_BY_STAY_SQL = (
    _PANEL + ",\n" + STATIC_CTES[1:] + ",\npanel AS (" + _panel_select() + "\n)"
    + _FEATURE_SELECT + "\nFROM panel p LEFT JOIN (SELECT DISTINCT * FROM static_rows) s"
    " ON s.subject_id = p.subject_id AND s.stay_id = p.stay_id"
)

_PANEL_TABLE = _PANEL + ",\npanel AS (" + _panel_select() + "\n)"


def _split_sql(unit: list[str]) -> str:
    cols = ", ".join(unit)
    hashed = "md5(concat_ws(':', '2024', " + ", ".join(f"CAST({c} AS VARCHAR)" for c in unit) + "))"
    return _PANEL_TABLE + f""",
units AS (SELECT DISTINCT {cols} FROM panel),
ranked AS (
  SELECT {cols}, row_number() OVER (ORDER BY {hashed}, {cols}) AS r, count(*) OVER () AS n FROM units
)
SELECT p.subject_id, p.stay_id, p.bin_hour,
       CASE WHEN r.r <= floor(0.8 * r.n) THEN 'train' ELSE 'val' END AS split
FROM (SELECT DISTINCT subject_id, stay_id, bin_hour FROM panel) p JOIN ranked r USING ({cols})"""


ROW_SPLIT_SQL = _split_sql(["subject_id", "stay_id", "bin_hour"])

SUBJECT_SPLIT_SQL = _split_sql(["subject_id"])

STATIC_CATEGORY_CODES_SQL = "WITH" + COHORT_CTES + "," + STATIC_CTES + """,
s AS (SELECT admission_type, sex, race, coalesce(diagnosis, 'nan') AS diagnosis FROM static_rows),
long AS (
  SELECT 'admission_type' AS "column", admission_type AS category FROM s
  UNION ALL SELECT 'sex', sex FROM s
  UNION ALL SELECT 'race', race FROM s
  UNION ALL SELECT 'diagnosis', diagnosis FROM s
)
SELECT "column", category,
       CAST(row_number() OVER (PARTITION BY "column" ORDER BY category NULLS LAST) - 1 AS INTEGER) AS code
FROM (SELECT DISTINCT "column", category FROM long)"""

ARM_BALANCE_SQL = "WITH" + COHORT_CTES.replace("cohort AS", "sampled AS") + """,
cohort AS (SELECT DISTINCT subject_id, stay_id, 1 AS label FROM cases
  UNION ALL SELECT DISTINCT subject_id, stay_id, 0 FROM eligible),""" + STATIC_CTES + """,
sizes AS (SELECT count(*) FILTER (label = 1) AS cases, count(*) FILTER (label = 0) AS controls FROM cohort),
labelled AS (SELECT s.*, c.label FROM static_rows s JOIN cohort c USING (subject_id, stay_id)),
long AS (
  SELECT DISTINCT 'admission_type' AS attribute, admission_type AS category, stay_id, label FROM labelled
  UNION ALL SELECT DISTINCT 'sex', sex, stay_id, label FROM labelled
  UNION ALL SELECT DISTINCT 'race', race, stay_id, label FROM labelled
  UNION ALL SELECT DISTINCT 'diagnosis', diagnosis, stay_id, label FROM labelled
),
shares AS (
  SELECT attribute, category, count(*) FILTER (label = 1) AS n_case, count(*) FILTER (label = 0) AS n_control,
    n_case / nullif(any_value(cases), 0) AS p, n_control / nullif(any_value(controls), 0) AS q
  FROM long, sizes GROUP BY attribute, category
),
ages AS (SELECT DISTINCT stay_id, label, age FROM labelled)
SELECT attribute, category, n_case, n_control, p AS case_value, q AS control_value,
  (p - q) / nullif(sqrt((p * (1 - p) + q * (1 - q)) / 2), 0) AS std_diff
FROM shares
UNION ALL
SELECT 'age', NULL, count(age) FILTER (label = 1), count(age) FILTER (label = 0),
  avg(age) FILTER (label = 1), avg(age) FILTER (label = 0),
  (avg(age) FILTER (label = 1) - avg(age) FILTER (label = 0))
    / nullif(sqrt((var_pop(age) FILTER (label = 1) + var_pop(age) FILTER (label = 0)) / 2), 0)
FROM ages"""

ARREST_INCIDENCE_SQL = f"""
WITH stays AS (
  SELECT s.stay_id, s.first_careunit, s.intime, min(p.starttime) AS arrest, coalesce(min(p.starttime), s.outtime) AS ended
  FROM icustays s LEFT JOIN procedureevents p ON p.subject_id = s.subject_id AND p.itemid = {RESUSCITATION_ITEM}
    AND p.starttime BETWEEN s.intime AND s.outtime
  WHERE s.outtime >= s.intime GROUP BY s.stay_id, s.first_careunit, s.intime, s.outtime
),
days AS (
  SELECT *, intime + to_hours(24 * day) AS day_start, intime + to_hours(24 * day + 24) AS day_end
  FROM (SELECT *, unnest(range(0, 1000)) AS day FROM stays)
  WHERE ended >= intime + to_hours(24 * day)
)
SELECT first_careunit AS care_unit, CAST(day AS INTEGER) AS day, count(*) AS n_at_risk,
  count(*) FILTER (arrest < day_end) AS n_arrests,
  sum(epoch_us(least(day_end, ended) - day_start) / 86400e6) AS exposure_days,
  1000 * n_arrests / nullif(exposure_days, 0) AS rate
FROM days GROUP BY GROUPING SETS ((first_careunit, day), (day))"""
