"""Case and control cohorts.

A cohort row is ``(subject_id, stay_id, referencetime)``: an ICU stay and its
anchor time.  Cases are long stays containing a trigger procedure, anchored
at each distinct trigger time; controls are the other long stays, anchored at
the end of the stay and sampled down to a cap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigil.functions.hashing import seeded_key
from vigil.functions.time import truncate_to_second
from vigil.study import CASE_LABEL, CONTROL_LABEL, DEFAULT_STUDY, StudyDesign

STAY_KEY = ["subject_id", "stay_id"]
COHORT_COLUMNS = ["subject_id", "stay_id", "referencetime"]


def trigger_events(procedures: DataFrame, trigger_item: int = DEFAULT_STUDY.trigger_item) -> DataFrame:
    """Subject and start time of every trigger procedure row (repeats kept)."""
    return procedures.where(F.col("itemid") == F.lit(trigger_item)).select("subject_id", "starttime")


def trigger_stay_matches(triggers: DataFrame, stays: DataFrame) -> DataFrame:
    """Each trigger paired with every stay of its subject that contains it.

    Both ends of ``[intime, outtime]`` are inclusive; a null end never
    matches.  The stay is found by subject and time, not by the procedure's
    own ``stay_id``, which may be missing.
    """
    s = stays.select("subject_id", "stay_id", "intime", "outtime", "los", "first_careunit")
    joined = triggers.join(s, "subject_id").where(
        (F.col("starttime") >= F.col("intime")) & (F.col("starttime") <= F.col("outtime"))
    )
    return joined.select(
        "subject_id", "stay_id", "starttime", "intime", "outtime", "los", "first_careunit"
    )


def long_stays(stays: DataFrame, min_los_days: float = DEFAULT_STUDY.min_los_days) -> DataFrame:
    """Stays whose recorded length of stay is at least ``min_los_days``.

    The stored ``los`` is used as is; a null ``los`` fails the test.
    """
    return stays.where(F.col("los") >= F.lit(min_los_days))


def case_cohort(
    procedures: DataFrame, stays: DataFrame, study: StudyDesign = DEFAULT_STUDY
) -> DataFrame:
    """One row per distinct (subject, stay, trigger time to the second).

    Repeated trigger rows collapse; two trigger times in one stay give two
    anchors.
    """
    matches = trigger_stay_matches(trigger_events(procedures, study.trigger_item), stays)
    return (
        matches.where(F.col("los") >= F.lit(study.min_los_days))
        .select("subject_id", "stay_id", truncate_to_second("starttime").alias("referencetime"))
        .distinct()
    )


def eligible_controls(
    stays: DataFrame, cases: DataFrame, study: StudyDesign = DEFAULT_STUDY
) -> DataFrame:
    """Long stays without a case row, anchored at their end (to the second).

    Only the case's own stay is excluded; other stays of the same subject
    remain eligible.  Stays still open (null ``outtime``) have no anchor and
    are left out.
    """
    return (
        long_stays(stays, study.min_los_days)
        .where(F.col("outtime").isNotNull())
        .join(cases.select(*STAY_KEY), STAY_KEY, "left_anti")
        .select("subject_id", "stay_id", truncate_to_second("outtime").alias("referencetime"))
        .distinct()
    )


def sample_at_most(df: DataFrame, n: int, seed: int, key: list[str]) -> DataFrame:
    """At most ``n`` rows drawn without replacement, repeatably for a seed.

    Every row gets a seeded pseudo-random key and the ``n`` smallest keys
    are kept: a uniform draw when there are more than ``n`` rows, all rows
    otherwise.  Spark plans this as a per-partition top-``n`` merged in one
    task, so memory is bounded by ``n`` whatever the input size.
    """
    ranked = df.withColumn("_draw", seeded_key(seed, *key))
    return ranked.orderBy("_draw", *key).limit(n).drop("_draw")


def control_cohort(
    stays: DataFrame, cases: DataFrame, study: StudyDesign = DEFAULT_STUDY
) -> DataFrame:
    """Eligible controls sampled down to ``study.control_cap`` stays."""
    eligible = eligible_controls(stays, cases, study)
    return sample_at_most(eligible, study.control_cap, study.control_seed, STAY_KEY)


def long_stay_triggers(
    procedures: DataFrame, stays: DataFrame, study: StudyDesign = DEFAULT_STUDY
) -> DataFrame:
    """Every long stay with each trigger it contains, or one row with a null trigger.

    One left join decides both arms: a stay with a trigger row is a case,
    and a stay whose only row has no trigger is a candidate control.
    """
    triggers = trigger_events(procedures, study.trigger_item).withColumnRenamed("subject_id", "_subject")
    long = long_stays(stays, study.min_los_days).select("subject_id", "stay_id", "intime", "outtime")
    inside = (
        (F.col("subject_id") == F.col("_subject"))
        & (F.col("starttime") >= F.col("intime"))
        & (F.col("starttime") <= F.col("outtime"))
    )
    return long.join(triggers, inside, "left").drop("_subject")


def study_cohort(
    procedures: DataFrame, stays: DataFrame, study: StudyDesign = DEFAULT_STUDY
) -> DataFrame:
    """Case anchors labelled 1 followed by sampled controls labelled 0.

    Both arms come from one join of long stays with triggers, so the
    procedure table is read once for both.
    """
    matched = long_stay_triggers(procedures, stays, study)
    # Each row's arm: 1 case anchor, 0 control anchor, -1 neither (a stay
    # still open).  The arms split only on the aggregated flag, so both read
    # the same aggregate and Spark reuses its shuffle instead of joining twice.
    kind = (
        F.when(F.col("starttime").isNotNull(), F.lit(1))
        .when(F.col("outtime").isNotNull(), F.lit(0))
        .otherwise(F.lit(-1))
    )
    anchor = F.coalesce(truncate_to_second("starttime"), truncate_to_second("outtime"))
    anchors = (
        matched.select("subject_id", "stay_id", anchor.alias("referencetime"), kind.alias("_kind"))
        .groupBy("subject_id", "stay_id", "referencetime")
        .agg(F.max("_kind").alias("_kind"))
    )
    cases = anchors.where(F.col("_kind") == 1).select(*COHORT_COLUMNS)
    eligible = anchors.where(F.col("_kind") == 0).select(*COHORT_COLUMNS)
    controls = sample_at_most(eligible, study.control_cap, study.control_seed, STAY_KEY)
    return cases.withColumn("label", F.lit(CASE_LABEL)).unionByName(
        controls.withColumn("label", F.lit(CONTROL_LABEL))
    )


def cohort_stays(cohort: DataFrame) -> DataFrame:
    """One row per cohort stay: its arm and its latest anchor.

    A stay belongs to one arm only; several anchors of a case stay are
    pooled, and the latest one dates the stay's bins.
    """
    return cohort.groupBy(*STAY_KEY).agg(
        F.max("label").alias("label"), F.max("referencetime").alias("anchor")
    )


FLOW_OUTCOMES = {
    "stay": ("case", "control", "length_unknown", "short", "no_end"),
    "trigger": ("used", "short_stay", "outside"),
}


def cohort_flow(procedures: DataFrame, stays: DataFrame, study: StudyDesign = DEFAULT_STUDY) -> DataFrame:
    """What became of every stay and every distinct trigger: used by the study, or why not.

    Each stay and each trigger is in one outcome; outcomes without any are listed with zero.
    """
    long = F.col("los") >= F.lit(study.min_los_days)
    cases = case_cohort(procedures, stays, study).select(*STAY_KEY).distinct().withColumn("_case", F.lit(True))
    stay_outcome = (
        F.when(F.col("los").isNull(), "length_unknown").when(~long, "short")
        .when(F.col("outtime").isNull(), "no_end").when(F.col("_case"), "case").otherwise("control")
    )
    of_stays = stays.join(cases, STAY_KEY, "left").select(
        F.lit("stay").alias("unit"), stay_outcome.alias("outcome"), "subject_id"
    )
    triggers = trigger_events(procedures, study.trigger_item).distinct()
    matched = trigger_stay_matches(triggers, stays).groupBy("subject_id", "starttime").agg(
        F.max(F.coalesce(long, F.lit(False))).alias("_long")
    )
    trigger_outcome = F.when(F.col("_long"), "used").when(~F.col("_long"), "short_stay").otherwise("outside")
    of_triggers = triggers.join(matched, ["subject_id", "starttime"], "left").select(
        F.lit("trigger").alias("unit"), trigger_outcome.alias("outcome"), "subject_id"
    )
    found = of_stays.unionByName(of_triggers).groupBy("unit", "outcome").agg(
        F.count(F.lit(1)).alias("n"), F.count_distinct("subject_id").alias("n_subjects")
    )
    wanted = stays.sparkSession.createDataFrame(
        [(unit, o) for unit, outcomes in FLOW_OUTCOMES.items() for o in outcomes], "unit STRING, outcome STRING"
    )
    return wanted.join(found, ["unit", "outcome"], "left").fillna(0, ["n", "n_subjects"])


def all_anchors(procedures: DataFrame, stays: DataFrame, study: StudyDesign = DEFAULT_STUDY) -> DataFrame:
    """Cases and every eligible control, not a sample, with their label."""
    cases = case_cohort(procedures, stays, study)
    controls = eligible_controls(stays, cases, study)
    return cases.withColumn("label", F.lit(CASE_LABEL)).unionByName(controls.withColumn("label", F.lit(CONTROL_LABEL)))
