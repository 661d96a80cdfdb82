"""Reports on a study's stays: how the arms compare, and how often the trigger event strikes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigil.functions.time import hours_between
from vigil.operators.cohort import STAY_KEY, trigger_events, trigger_stay_matches
from vigil.operators.sequences import STATIC_CATEGORIES
from vigil.study import DEFAULT_STUDY, StudyDesign

ARMS = {"case": 1, "control": 0}


def arm_balance(statics: DataFrame) -> DataFrame:
    """Static attributes of both arms side by side, with their standardized differences.

    ``statics`` has the attributes and ``label`` of each stay, in several rows if it has several
    diagnoses.  A category's value is its share of the arm's stays, that of ``age`` the arm's mean.
    A difference is measured in pooled standard deviations, and null where there is no spread.
    """
    sizes = statics.select(*STAY_KEY, "label").distinct()
    nothing = F.lit(None)
    values = [F.struct(F.lit(c).alias("attribute"), F.col(c).alias("category"), nothing.cast("double").alias("age")) for c in STATIC_CATEGORIES]
    values.append(F.struct(F.lit("age").alias("attribute"), nothing.cast("string").alias("category"), F.col("age").cast("double").alias("age")))
    long = statics.select(*STAY_KEY, "label", F.inline(F.array(*values))).distinct()
    # Keeps the row of the ages when no stay has one.
    no_age = statics.sparkSession.range(1).select(F.lit("age").alias("attribute"))
    is_age = F.col("attribute") == "age"
    aggregates = []
    for arm, label in ARMS.items():
        here = F.col("label") == label
        age = F.when(here, F.col("age"))
        aggregates += [
            F.count_if(here & (~is_age | F.col("age").isNotNull())).alias(f"n_{arm}"),
            F.avg(age).alias(f"{arm}_mean"), F.var_pop(age).alias(f"{arm}_spread"),
        ]
    found = long.unionByName(no_age, allowMissingColumns=True).groupBy("attribute", "category").agg(*aggregates)
    for arm, label in ARMS.items():
        stays = sizes.agg(F.count_if(F.col("label") == label)).scalar()
        share = F.try_divide(f"n_{arm}", stays)
        found = found.withColumn(f"{arm}_value", F.when(is_age, F.col(f"{arm}_mean")).otherwise(share))
        value = F.col(f"{arm}_value")
        found = found.withColumn(f"{arm}_spread", F.when(is_age, F.col(f"{arm}_spread")).otherwise(value * (1 - value)))
    pooled = F.sqrt((F.col("case_spread") + F.col("control_spread")) / 2)
    difference = F.try_divide(F.col("case_value") - F.col("control_value"), pooled)
    return found.select("attribute", "category", "n_case", "n_control", "case_value", "control_value", difference.alias("std_diff"))


def arrest_incidence(procedures: DataFrame, stays: DataFrame, study: StudyDesign = DEFAULT_STUDY) -> DataFrame:
    """First triggers per 1000 days at risk, by care unit and day of stay; ``care_unit`` is null for all units together.

    A stay is at risk from admission until its first trigger or its end.  Stays still open or
    ending before they begin are left out.
    """
    closed = stays.where("outtime >= intime").select(*STAY_KEY, F.col("first_careunit").alias("unit"), "intime", "outtime")
    matches = trigger_stay_matches(trigger_events(procedures, study.trigger_item), stays)
    first = matches.groupBy(*STAY_KEY).agg(F.min("starttime").alias("arrest"))
    at_risk = closed.join(first, STAY_KEY, "left").select(
        "unit", F.col("arrest").isNotNull().alias("struck"), hours_between("intime", F.coalesce("arrest", "outtime")).alias("hours")
    )
    last = F.floor(F.col("hours") / 24).cast("int")
    days = at_risk.select("*", last.alias("last"), F.explode(F.sequence(F.lit(0), last)).alias("day"))
    counted = days.groupBy("unit", "day").agg(
        F.count(F.lit(1)).alias("n_at_risk"),
        F.count_if(F.col("struck") & (F.col("day") == F.col("last"))).alias("n_arrests"),
        F.sum(F.least(F.lit(1.0), F.col("hours") / 24 - F.col("day"))).alias("exposure_days"),
    )
    groups = F.explode(F.array(F.struct(F.col("unit").alias("care_unit"), F.lit(False).alias("whole")),
                               F.struct(F.lit(None).cast("string").alias("care_unit"), F.lit(True).alias("whole")))).alias("g")
    totals = counted.select("*", groups).groupBy("g", "day").agg(
        *[F.sum(c).alias(c) for c in ("n_at_risk", "n_arrests", "exposure_days")]
    )
    rate = F.try_divide(1000 * F.col("n_arrests"), F.col("exposure_days"))
    return totals.select("g.care_unit", "day", "n_at_risk", "n_arrests", "exposure_days", rate.alias("rate"))
