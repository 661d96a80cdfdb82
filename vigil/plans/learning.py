"""Training jobs: feature table -> samples -> classifier -> validation loss.

The feature table is the written output of the feature job, read back with
its declared types, as a separate training job would read it.  Encoders and
scales are always fitted on the training split only and applied to both.
"""

from __future__ import annotations

from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.operators import cohort, panel, ranking, static
from vigil.operators import model as mdl
from vigil.operators import sequences as seq
from vigil.operators.early_warning import early_warning_table, newest_steps
from vigil.plans import feature_table as ft
from vigil.plans import jobs
from vigil.session import fresh_path, materialize
from vigil.sources.tables import ClinicalTables
from vigil.study import DEFAULT_STUDY, single_policy

TRAIN_SHARE = 0.8
SPLIT_SEED = 2024
HIDDEN = 32
LEARNING_RATE = 0.03
TRAINING_PASSES = 2
FIT_PASSES = 8
CANDIDATE_RATES = (0.001, 0.003, 0.01, 0.03, 0.1, 0.3)
MODEL_SEED = 7
# Least number of copies averaged per pass, so that small inputs still average several.
REPLICAS = 4
SAMPLE_KEY = ["subject_id", "stay_id", "first_step"]
STATIC_CARRY = ["admission_type", "sex", "age", "race", "diagnosis"]
#: Both arms' signals are reduced and filled alike, as nobody knows the arm of a stay to be scored.
BLIND_STUDY = replace(DEFAULT_STUDY, policy=single_policy())
FOLDS = 5
#: An alarm is true if the next trigger follows within so many hours.
WARNING_HOURS = 6


def deduplicated_rows(spark: SparkSession, data_dir: str, by_stay: bool = False) -> DataFrame:
    table = ft.run_feature_job(spark, data_dir, by_stay=by_stay)
    return seq.dedup_keep_last(table)


def dedup_keep_last(spark: SparkSession, data_dir: str) -> DataFrame:
    """One feature-table row per stay and bin."""
    return deduplicated_rows(spark, data_dir)


def row_train_val_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seeded exact 80/20 split of the deduplicated rows, row by row."""
    rows = deduplicated_rows(spark, data_dir)
    return seq.exact_split(rows, seq.ROW_KEY, TRAIN_SHARE, SPLIT_SEED).select(*seq.ROW_KEY, "split")


def subject_train_val_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seeded exact 80/20 split of the subjects; rows follow their subject."""
    rows = deduplicated_rows(spark, data_dir)
    return seq.exact_split(rows, ["subject_id"], TRAIN_SHARE, SPLIT_SEED).select(*seq.ROW_KEY, "split")


def sequence_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Samples of 13 input steps and one target step cut from the imputed panel."""
    panel = jobs.signal_panel(spark, data_dir)
    return seq.sequence_windows(panel, ["subject_id", "stay_id"])


def encode_static_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sorted integer codes of the four static categories."""
    return seq.fit_category_codes(jobs.static_features(spark, data_dir))


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and scale of age and the six signals over the deduplicated rows."""
    return seq.fit_scales(deduplicated_rows(spark, data_dir))


def cut_samples(rows: DataFrame) -> DataFrame:
    """Samples of rows tagged with ``split``, not encoded yet.

    Steps are filled and cut within each split, so a sample never mixes
    rows of both sides.
    """
    keys = ["subject_id", "stay_id", "split"]
    return seq.sequence_windows(seq.fill_missing_steps(rows, keys), keys, carry=STATIC_CARRY)


def encoded_samples(samples: DataFrame, encoding: mdl.Encoding) -> DataFrame:
    return mdl.assemble_features(samples, encoding).select(*SAMPLE_KEY, "split", "label", "features")


def samples_from_split_rows(rows: DataFrame) -> tuple[DataFrame, mdl.Encoding]:
    """Model-ready samples, with the codes and scales fitted on the training rows."""
    # Written once: the codes, the scales and the samples all read it.
    rows = materialize(rows, "split_rows")
    encoding = mdl.fit_encoding(rows.where(F.col("split") == "train"))
    return encoded_samples(cut_samples(rows), encoding), encoding


def _fit(train: DataFrame, encoding: mdl.Encoding, passes: int):
    return mdl.fit_classifier(
        train, HIDDEN, LEARNING_RATE, passes, seed=MODEL_SEED, shards=REPLICAS, shard_key=SAMPLE_KEY,
        slots=encoding.slots,
    )


def _subject_split(rows: DataFrame) -> DataFrame:
    return seq.exact_split(rows, ["subject_id"], TRAIN_SHARE, SPLIT_SEED)


def _subject_split_samples(spark: SparkSession, data_dir: str) -> tuple[DataFrame, mdl.Encoding]:
    samples, encoding = samples_from_split_rows(_subject_split(deduplicated_rows(spark, data_dir, by_stay=True)))
    return materialize(samples, "model_samples"), encoding


def model_input_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-split samples: encoded statics, scaled sequences and label."""
    return samples_from_split_rows(_subject_split(deduplicated_rows(spark, data_dir, by_stay=True)))[0]


def train_from_table(spark: SparkSession, table_path: str, model_path: str) -> DataFrame:
    """Fit the classifier on a written feature table alone, save it, and score with the saved copy.

    One row per sample: its split and label, ``p1`` of the fitted model and
    ``p1_loaded`` of the model read back from ``model_path``.
    """
    rows = materialize(_subject_split(seq.dedup_keep_last(ft.read_feature_table(spark, table_path))), "split_rows")
    samples = materialize(cut_samples(rows), "cut_samples")
    encoding = mdl.fit_encoding(rows.where(F.col("split") == "train"))
    encoded = materialize(encoded_samples(samples, encoding), "model_samples")
    model = _fit(encoded.where(F.col("split") == "train"), encoding, FIT_PASSES)
    mdl.save_classifier(model, encoding, model_path)
    loaded, loaded_encoding = mdl.load_classifier(spark, model_path)
    again = mdl.score(loaded, encoded_samples(samples, loaded_encoding), SAMPLE_KEY + ["split"])
    scored = mdl.score(model, encoded, SAMPLE_KEY + ["split", "label"])
    return scored.join(again.withColumnRenamed("p1", "p1_loaded"), SAMPLE_KEY + ["split"]).select(
        "subject_id", "stay_id", "split", "label", "p1", "p1_loaded"
    )


def saved_arrest_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stay scored by a model trained from the written feature table and by its reloaded copy."""
    table = fresh_path(spark, "feature_table")
    ft.run_feature_job(spark, data_dir, table, by_stay=True)
    return train_from_table(spark, table, fresh_path(spark, "arrest_model"))


def fit_arrest_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation samples scored by a classifier fitted on the training subjects."""
    samples, encoding = _subject_split_samples(spark, data_dir)
    train = samples.where(F.col("split") == "train")
    model = _fit(train, encoding, FIT_PASSES)
    val = samples.where(F.col("split") == "val")
    return mdl.score(model, val, ["subject_id", "stay_id", "label"])


def learning_rate_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation loss per candidate learning rate; the lowest is chosen.

    All candidates train in the same passes and are scored in one pass, so
    the samples are read once per pass whatever the number of candidates.
    Without validation samples no rate can be chosen, which is an error.
    """
    samples, encoding = _subject_split_samples(spark, data_dir)
    train = samples.where(F.col("split") == "train")
    val = samples.where(F.col("split") == "val")
    if val.isEmpty():
        raise ValueError("no validation samples to compare learning rates on: the subjects of the validation split have no full window")
    models = mdl.fit_classifiers(
        train, list(CANDIDATE_RATES), HIDDEN, FIT_PASSES, seed=MODEL_SEED, shards=REPLICAS, shard_key=SAMPLE_KEY,
        slots=encoding.slots,
    )
    scored = mdl.score_many(models, val, ["label"])
    losses = {
        r["m"]: r["val_loss"]
        for r in scored.groupBy("m").agg(F.avg(mdl.cross_entropy()).alias("val_loss")).collect()
    }
    results = [(float(rate), float(losses[m])) for m, rate in enumerate(CANDIDATE_RATES)]
    best = min(results, key=lambda r: (r[1], r[0]))
    rows = [(rate, loss, (rate, loss) == best) for rate, loss in results]
    return spark.createDataFrame(rows, "learning_rate DOUBLE, val_loss DOUBLE, chosen BOOLEAN")


def arrest_classifier_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training job: rows split 80/20, two passes, losses and the mean prediction per arm.

    With few stays the row split may leave no validation sample; both losses are null then.
    """
    rows = deduplicated_rows(spark, data_dir)
    samples, encoding = samples_from_split_rows(seq.exact_split(rows, seq.ROW_KEY, TRAIN_SHARE, SPLIT_SEED))
    samples = materialize(samples, "training_samples")
    train = samples.where(F.col("split") == "train")
    counts = {r["split"]: r["n"] for r in samples.groupBy("split").agg(F.count(F.lit(1)).alias("n")).collect()}
    results = (None,) * 4
    if counts.get("train"):
        prior = train.agg(F.avg(F.col("label").cast("double"))).first()[0]
        model = _fit(train, encoding, TRAINING_PASSES)
        scored = mdl.score(model, samples, ["split", "label"]).withColumn("prior", F.lit(prior))
        in_val, p1 = F.col("split") == "val", F.col("p1")
        results = tuple(scored.agg(
            F.avg(F.when(in_val, mdl.cross_entropy())),
            F.avg(F.when(in_val, mdl.cross_entropy("label", "prior"))),
            F.avg(F.when(~in_val & (F.col("label") == 1), p1)),
            F.avg(F.when(~in_val & (F.col("label") == 0), p1)),
        ).first())
    return spark.createDataFrame(
        [(counts.get("train", 0), counts.get("val", 0), *results)],
        "n_train BIGINT, n_val BIGINT, val_loss DOUBLE, prior_loss DOUBLE, p1_cases DOUBLE, p1_controls DOUBLE",
    )


# Scores of stays whose arm is not known ---------------------------------


def _hours_to_score(t: ClinicalTables) -> DataFrame:
    """Every hour of every long stay with 12 hours before it: its input steps and the stay's static attributes."""
    hours = newest_steps(early_warning_table(t.chartevents, t.procedureevents, t.icustays, BLIND_STUDY), BLIND_STUDY)
    stays = cohort.long_stays(t.icustays, BLIND_STUDY.min_los_days).select(*cohort.STAY_KEY).distinct()
    # Of several diagnoses the same one is taken as in training.
    attributes = seq.dedup_keep_last(static.static_features_by_stay(stays, *ft.static_inputs(t)), cohort.STAY_KEY)
    return hours.join(attributes, cohort.STAY_KEY, "left")


def early_warning_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arrest risk ``p1`` of every long stay at every hour from its 13th, from nothing measured later.

    The classifier is fitted on the training subjects.  Signals never measured so far count as
    average, and so do categories unseen in fitting.
    """
    t = ClinicalTables(spark, data_dir)
    stays = materialize(ft.cohort_of(t, BLIND_STUDY), "study_cohort")
    table = ft.feature_table(t, stays, BLIND_STUDY, by_stay=True, scope=panel.ALL_SCOPE)
    samples, encoding = samples_from_split_rows(_subject_split(seq.dedup_keep_last(table)))
    model = _fit(materialize(samples.where(F.col("split") == "train"), "model_samples"), encoding, FIT_PASSES)
    hours = mdl.assemble_features(_hours_to_score(t), encoding)
    return mdl.score(model, hours, [*cohort.STAY_KEY, "hour", "hours_to_trigger"])


def _fold():
    """The fold of a subject, at random."""
    return F.pmod(F.xxhash64(F.lit(SPLIT_SEED), "subject_id"), F.lit(FOLDS)).cast("int")


def _fold_models(t: ClinicalTables) -> tuple[DataFrame, list[tuple[mdl.Perceptron, mdl.Encoding]]]:
    """One sample for each case stay and each eligible control stay, and for each fold a model of the other folds' subjects.

    Signals are filled from the stay alone.  What is still missing takes the mean of a model's own
    training rows, so nothing of a fold enters its model.
    """
    stays = materialize(cohort.all_anchors(t.procedureevents, t.icustays, BLIND_STUDY), "study_stays")
    attributes = static.static_features_by_stay(stays, *ft.static_inputs(t))
    table = panel.stay_mean_impute(t.chartevents, stays, BLIND_STUDY).join(attributes, cohort.STAY_KEY, "left")
    rows = materialize(seq.dedup_keep_last(table).withColumn("fold", _fold()), "fold_rows")
    samples = materialize(seq.sequence_windows(rows, [*cohort.STAY_KEY, "fold"], carry=STATIC_CARRY), "fold_samples")
    models = []
    for fold in range(FOLDS):
        others = F.col("fold") != fold
        encoding = mdl.fit_encoding(rows.where(others))
        train = mdl.assemble_features(samples.where(others), encoding).select(*SAMPLE_KEY, "label", "features")
        models.append((_fit(materialize(train, "model_samples"), encoding, FIT_PASSES), encoding))
    return samples, models


def _scored_by_others(rows: DataFrame, models: list[tuple[mdl.Perceptron, mdl.Encoding]], keep: list[str]) -> DataFrame:
    """``p1`` of every row by the model that never saw its subject."""
    parts = [
        mdl.score(model, mdl.assemble_features(rows.where(F.col("fold") == fold), encoding), keep)
        for fold, (model, encoding) in enumerate(models)
    ]
    return materialize(reduce(DataFrame.unionByName, parts), "fold_scores")


def subgroup_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stays, cases, mean risk and AUC, for all stays and by care unit, sex and race.

    Every stay is scored by a model that never saw its subject.
    """
    samples, models = _fold_models(ClinicalTables(spark, data_dir))
    scored = _scored_by_others(samples, models, ["admission_type", "sex", "race", "label"])
    groups = [F.struct(F.lit("all").alias("attribute"), F.lit(None).cast("string").alias("category"))]
    groups += [F.struct(F.lit(c).alias("attribute"), F.col(c).alias("category")) for c in ("admission_type", "sex", "race")]
    long = scored.select("label", F.col("p1").alias("value"), F.explode(F.array(*groups)).alias("group"))
    means = long.groupBy("group").agg(F.avg("value").alias("mean_p1"))
    pairs = ranking.won_pairs(long, ["group"], ranges_per_unit=1000)
    return means.join(pairs, "group").select(
        "group.*", (F.col("cases") + F.col("controls")).alias("n_stays"), F.col("cases").alias("n_cases"), "mean_p1",
        ranking.auc().alias("auc"),
    )


def alarm_tradeoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each alarm threshold in percent: alarms, true alarms, triggers warned of, and the median hours of warning.

    Every hour is scored by a model that never saw its subject.  The hours of warning are counted to the second.
    """
    t = ClinicalTables(spark, data_dir)
    _, models = _fold_models(t)
    hours = materialize(_hours_to_score(t).withColumn("fold", _fold()), "hours_to_score")
    scored = _scored_by_others(hours, models, [*cohort.STAY_KEY, "hour", "hours_to_trigger"])
    level = F.least(F.floor(F.col("p1") * 100), F.lit(99)).cast("int")
    near = F.coalesce(F.col("hours_to_trigger") <= WARNING_HOURS, F.lit(False))
    scored = scored.select(*cohort.STAY_KEY, "hour", "hours_to_trigger", level.alias("level"), near.alias("near"))

    def up_to(highest):
        return F.explode(F.sequence(F.lit(0), highest)).alias("threshold")

    by_level = scored.groupBy("level").agg(F.count(F.lit(1)).alias("n"), F.count_if("near").alias("n_near"))
    alarms = by_level.select("n", "n_near", up_to(F.col("level"))).groupBy("threshold").agg(
        F.sum("n").alias("n_alarms"), F.sum("n_near").alias("n_true_alarms")
    )
    # Microseconds from the start of the stay tell its triggers apart.
    trigger = F.round((F.col("hour") + F.col("hours_to_trigger")) * 3600e6).alias("trigger")
    warned = scored.where("near").groupBy(*cohort.STAY_KEY, trigger).agg(
        F.collect_list(F.struct("level", F.round(F.col("hours_to_trigger") * 3600).alias("lead"))).alias("hours")
    )
    caught = warned.select("hours", up_to(F.array_max("hours.level")))
    in_time = F.filter("hours", lambda h: h.getField("level") >= F.col("threshold"))
    leads = caught.select("threshold", F.array_max(in_time.getField("lead")).alias("lead")).groupBy("threshold").agg(
        F.count(F.lit(1)).alias("n_warned"), (F.median("lead") / 3600).alias("median_lead")
    )

    def or_none(c):
        return F.coalesce(c, F.lit(0)).cast("long")

    # At threshold 0 every hour is an alarm and every trigger is warned of.
    rows = spark.range(100).select(F.col("id").cast("int").alias("threshold")).join(alarms, "threshold", "left").join(leads, "threshold", "left")
    everything = rows.where("threshold = 0")
    return rows.select(
        "threshold", or_none(everything.select("n_alarms").scalar()).alias("n_hours"),
        or_none(F.col("n_alarms")).alias("n_alarms"), or_none(F.col("n_true_alarms")).alias("n_true_alarms"),
        or_none(everything.select("n_warned").scalar()).alias("n_triggers"), or_none(F.col("n_warned")).alias("n_warned"), "median_lead",
    )
