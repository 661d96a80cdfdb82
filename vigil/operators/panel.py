"""Wide hourly panel: one row per series and bin, one column per signal.

The panel is built in one pass over the look-back readings:

1. readings are tagged with their bin number (no band join);
2. the readings and an empty spine of every series' bins go through one
   hash aggregate keyed by series and bin, computing mean, minimum and
   maximum of every signal at once (the spine makes empty bins and series
   without readings present, so no densifying join is needed);
3. the arm's bin rule picks the value; one window per series carries
   values forward over all bins, then the newest ``cutoff + 1`` bins are
   kept;
4. gaps are filled by the series' own mean (a window over the same
   partitioning) and then by a fallback mean per imputation scope, which is
   a tiny aggregate joined back by broadcast.

A series is a stay (anchors pooled, bins dated from the latest anchor) or,
with ``per_anchor=True``, a single cohort row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vigil.functions.aggregates import policy_value
from vigil.functions.time import bins_back, shift_hours
from vigil.operators.binning import carry_forward
from vigil.operators.cohort import cohort_stays
from vigil.operators.signals import lookback_readings
from vigil.session import materialize
from vigil.study import DEFAULT_STUDY, StudyDesign

STAY_KEY = ["subject_id", "stay_id"]
ANCHOR_KEY = ["subject_id", "stay_id", "referencetime"]

# Scopes of the last imputation fallback: the mean over the series' own arm,
# or over all rows of both arms.
ARM_SCOPE = "arm"
ALL_SCOPE = "all"


def series_keys(per_anchor: bool) -> list[str]:
    return ANCHOR_KEY if per_anchor else STAY_KEY


def binned_wide(
    charts: DataFrame, cohort: DataFrame, study: StudyDesign = DEFAULT_STUDY, per_anchor: bool = False
) -> DataFrame:
    """All bins of every series with each signal's rule value (nulls where empty).

    Columns: series keys, ``bin_hour``, ``bin_time``, ``label`` and one
    column per signal.
    """
    study.validate_policy()
    keys = series_keys(per_anchor)
    readings = lookback_readings(charts, cohort, study.signals, study.lookback_hours)
    binned = readings.withColumn(
        "bin_hour", bins_back("charttime", "referencetime", study.bin_hours)
    ).where(F.col("bin_hour").between(0, study.n_bins - 1))

    if per_anchor:
        series = cohort.select(*ANCHOR_KEY, "label").withColumn("anchor", F.col("referencetime"))
    else:
        series = cohort_stays(cohort)
    bins = F.sequence(F.lit(0), F.lit(study.n_bins - 1))
    spine = series.select(
        *keys, "label", "anchor", F.explode(bins).alias("bin_hour"),
        F.lit(None).cast("bigint").alias("itemid"), F.lit(None).cast("double").alias("valuenum"),
    )
    rows = binned.select(
        *keys, "label", F.lit(None).cast("timestamp_ntz").alias("anchor"), "bin_hour", "itemid", "valuenum"
    ).unionByName(spine)

    aggs = [F.max("label").alias("label"), F.max("anchor").alias("anchor")]
    for name, item in study.signals.items():
        v = F.when(F.col("itemid") == F.lit(item), F.col("valuenum"))
        aggs += [F.avg(v).alias(f"_{name}_mean"), F.min(v).alias(f"_{name}_low"), F.max(v).alias(f"_{name}_high")]
    grouped = rows.groupBy(*keys, "bin_hour").agg(*aggs)

    values = {
        name: policy_value(
            study.policy, F.col("label"), name,
            F.col(f"_{name}_mean"), F.col(f"_{name}_low"), F.col(f"_{name}_high"),
        )
        for name in study.signals
    }
    return grouped.select(
        *keys, "bin_hour",
        shift_hours("anchor", F.col("bin_hour") * study.bin_hours).alias("bin_time"),
        "label", *[v.alias(n) for n, v in values.items()],
    )


def panel_stages(
    charts: DataFrame,
    cohort: DataFrame,
    study: StudyDesign = DEFAULT_STUDY,
    per_anchor: bool = False,
    scope: str = ARM_SCOPE,
    reuse: bool = True,
) -> DataFrame:
    """The panel with every stage of each signal's value kept side by side.

    For signal ``S``: ``S__obs`` (the bin rule's value), ``S__carried``
    (after carrying forward), ``S__stay`` (series mean of the carried
    values), ``S__fallback`` (the scope's mean) and ``S`` (final value).
    Rows are the newest ``cutoff + 1`` bins of every series.

    The fallback mean is a second pass over the carried panel; with
    ``reuse`` the carried panel (a few rows per series, far smaller than
    the chart table) is written once to the shared folder so the chart
    table is scanned once.
    """
    if scope not in (ARM_SCOPE, ALL_SCOPE):
        raise ValueError(f"unknown imputation scope {scope!r}")
    keys = series_keys(per_anchor)
    names = study.signal_names()
    wide = binned_wide(charts, cohort, study, per_anchor)
    carried = wide.select(
        *keys, "bin_hour", "bin_time", "label",
        *[F.col(n).alias(f"{n}__obs") for n in names],
        *[carry_forward(n, keys).alias(f"{n}__carried") for n in names],
    ).where(F.col("bin_hour") <= F.lit(study.cutoff))
    if reuse:
        carried = materialize(carried, "carried_panel")

    whole_series = Window.partitionBy(*keys)
    staged = carried.withColumns(
        {f"{n}__stay": F.avg(f"{n}__carried").over(whole_series) for n in names}
    )

    # Fallback means: one row per arm (or a single row), taken over the cut
    # panel before any series-mean fill; small enough to broadcast.
    scope_col = F.col("label") if scope == ARM_SCOPE else F.lit(0)
    fallback = (
        carried.withColumn("_scope", scope_col)
        .groupBy("_scope")
        .agg(*[F.avg(f"{n}__carried").alias(f"{n}__fallback") for n in names])
    )
    staged = staged.withColumn("_scope", scope_col).join(F.broadcast(fallback), "_scope", "left").drop("_scope")
    return staged.withColumns(
        {n: F.coalesce(f"{n}__carried", f"{n}__stay", f"{n}__fallback") for n in names}
    )


def _panel_columns(keys: list[str], names: list[str], per_anchor: bool) -> list[str]:
    head = ["subject_id", "stay_id", "bin_hour", "bin_time", *names]
    return head + (["referencetime", "label"] if per_anchor else ["label"])


def aligned_signal_panel(charts: DataFrame, cohort: DataFrame, study: StudyDesign = DEFAULT_STUDY) -> DataFrame:
    """Carried-forward panel before imputation, one column per signal."""
    keys = STAY_KEY
    names = study.signal_names()
    wide = binned_wide(charts, cohort, study)
    out = wide.select(
        *keys, "bin_hour", "bin_time", *[carry_forward(n, keys).alias(n) for n in names], "label"
    ).where(F.col("bin_hour") <= F.lit(study.cutoff))
    return out


def stay_mean_impute(charts: DataFrame, cohort: DataFrame, study: StudyDesign = DEFAULT_STUDY) -> DataFrame:
    """Aligned panel with each gap filled by the stay's mean of that signal."""
    names = study.signal_names()
    aligned = aligned_signal_panel(charts, cohort, study)
    w = Window.partitionBy(*STAY_KEY)
    return aligned.withColumns({n: F.coalesce(F.col(n), F.avg(n).over(w)) for n in names})


def signal_panel(
    charts: DataFrame,
    cohort: DataFrame,
    study: StudyDesign = DEFAULT_STUDY,
    per_anchor: bool = False,
    scope: str = ARM_SCOPE,
) -> DataFrame:
    """Labelled, imputed panel: carried value, else series mean, else scope mean."""
    names = study.signal_names()
    staged = panel_stages(charts, cohort, study, per_anchor, scope)
    return staged.select(*_panel_columns(series_keys(per_anchor), names, per_anchor))


def stay_signal_means(aligned: DataFrame, study: StudyDesign = DEFAULT_STUDY) -> DataFrame:
    """Each stay's mean of every signal over its kept bins, in long form."""
    names = study.signal_names()
    means = aligned.groupBy(*STAY_KEY, "label").agg(*[F.avg(n).alias(n) for n in names])
    return means.unpivot(STAY_KEY + ["label"], names, "signal", "value").select(
        "subject_id", "stay_id", "label", "signal", "value"
    )


def arm_signal_means(aligned: DataFrame, study: StudyDesign = DEFAULT_STUDY) -> DataFrame:
    """Each arm's mean and count of non-null cells of every signal."""
    names = study.signal_names()
    per_arm = aligned.groupBy("label").agg(
        *[F.struct(F.avg(n).alias("value"), F.count(n).alias("n_cells")).alias(n) for n in names]
    )
    long = per_arm.unpivot(["label"], names, "signal", "_s")
    return long.select("label", "signal", "_s.value", "_s.n_cells")


def imputation_provenance(staged: DataFrame, study: StudyDesign = DEFAULT_STUDY) -> DataFrame:
    """Per arm and signal, how many panel cells each imputation stage settled."""
    names = study.signal_names()
    aggs = []
    for n in names:
        obs, car, stay, fb = (F.col(f"{n}__{s}") for s in ("obs", "carried", "stay", "fallback"))
        fin = F.col(n)
        aggs.append(
            F.struct(
                F.count_if(obs.isNotNull()).alias("observed"),
                F.count_if(obs.isNull() & car.isNotNull()).alias("carried"),
                F.count_if(car.isNull() & stay.isNotNull()).alias("stay_mean"),
                F.count_if(car.isNull() & stay.isNull() & fb.isNotNull()).alias("arm_mean"),
                F.count_if(fin.isNull()).alias("missing"),
            ).alias(n)
        )
    per_arm = staged.groupBy("label").agg(*aggs)
    long = per_arm.unpivot(["label"], names, "signal", "_c")
    return long.select("label", "signal", "_c.observed", "_c.carried", "_c.stay_mean", "_c.arm_mean", "_c.missing")
