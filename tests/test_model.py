"""The data-parallel classifier on small made-up samples."""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from vigil.operators import model
from vigil.plans import learning


def _samples(spark, n=400, d=12, seed=3):
    # Made-up, linearly separable samples: label 1 when the first feature is positive.
    rng = np.random.default_rng(seed)
    x = rng.normal(size=(n, d))
    y = (x[:, 0] > 0.6).astype(int)
    rows = [(i, i, 0, x[i].tolist(), int(y[i])) for i in range(n)]
    return spark.createDataFrame(rows, "subject_id BIGINT, stay_id BIGINT, first_step INT, features ARRAY<DOUBLE>, label INT")


def _one_pass(weights, x, y, *settings):
    copy = model.Adam(weights, *settings)
    copy.learn(x, y)
    return copy.weights


def test_fit_beats_prior_and_scores_are_probabilities(spark):
    data = _samples(spark)
    train, val = data.where("subject_id % 5 != 0"), data.where("subject_id % 5 = 0")
    fitted = model.fit_classifier(train, 32, 0.03, 2, shards=4, shard_key=["subject_id", "stay_id", "first_step"])
    scored = model.score(fitted, val, ["label"])
    p = [r.p1 for r in scored.collect()]
    assert all(0.0 <= v <= 1.0 for v in p)
    q = train.agg(F.avg("label")).first()[0]
    prior = model.validation_loss(val.select("label", F.lit(q).alias("p1"))).first().val_loss
    loss = model.validation_loss(scored).first().val_loss
    assert loss < prior


def test_shards_follow_the_samples_and_merge_in_a_tree(spark, monkeypatch):
    data = _samples(spark, n=900)
    key = ["subject_id", "stay_id", "first_step"]
    shards = model.write_shards(data, key, 4, 20)
    assert shards.select("shard").distinct().count() == 45 and shards.count() == 900
    whole = model.fit_classifiers(data, [0.03], 8, 2, shard_key=key, shard_rows=20)[0].weights
    # Neither more tasks with a deeper tree nor smaller Arrow batches change the result.
    monkeypatch.setattr(model, "FAN_IN", 3)
    for name, value in (("spark.sql.files.openCostInBytes", "1g"), ("spark.sql.execution.arrow.maxRecordsPerBatch", "7")):
        before = spark.conf.get(name)
        spark.conf.set(name, value)
        try:
            again = model.fit_classifiers(data, [0.03], 8, 2, shard_key=key, shard_rows=20)[0].weights
        finally:
            spark.conf.set(name, before)
        assert np.allclose(whole, again)


def test_chunks_do_not_depend_on_batches(monkeypatch):
    monkeypatch.setattr(model, "CHUNK_ROWS", 5)
    rows = [(shard, [float(i)], float(i)) for i, shard in enumerate([0] * 12 + [2] * 5 + [3])]
    for size in (1, 4, 7, 18):
        batches = [pa.RecordBatch.from_pylist([dict(zip(("shard", "features", "label"), r)) for r in rows[at : at + size]]) for at in range(0, 18, size)]
        found = [(shard, x[:, 0].tolist(), y.tolist()) for shard, x, y in model._chunks(iter(batches))]
        assert [(s, len(x)) for s, x, _ in found] == [(0, 5), (0, 5), (0, 2), (2, 5), (3, 1)]
        assert all(x == y for _, x, y in found) and sum((y for *_, y in found), []) == [r[2] for r in rows]


def test_initial_model_predicts_the_prior(spark):
    w = model.initial_weights(5, 4, 0.2, 1)
    fitted = model.Perceptron(w, 5, 4)
    data = _samples(spark, n=10, d=5)
    assert all(abs(r.p1 - 0.2) < 1e-12 for r in model.score(fitted, data, ["label"]).collect())


def test_fit_does_not_depend_on_input_partitioning(spark):
    data = _samples(spark, n=200)
    key = ["subject_id", "stay_id", "first_step"]
    a = model.fit_classifier(data, 8, 0.03, 2, shards=4, shard_key=key).weights
    b = model.fit_classifier(data.repartition(7), 8, 0.03, 2, shards=4, shard_key=key).weights
    assert np.allclose(a, b)


def test_adam_lowers_training_loss():
    rng = np.random.default_rng(0)
    x = rng.normal(size=(256, 6))
    y = (x[:, 1] > 0).astype(float)
    w0 = model.initial_weights(6, 8, y.mean(), 0)
    w1 = _one_pass(w0, x, y, 6, 8, 0.03, 32, np.random.default_rng(1))

    def loss(w):
        w1_, b1, w2, b2 = model._unpack(w, 6, 8)
        p = 1 / (1 + np.exp(-(np.tanh(x @ w1_.T + b1) @ w2 + b2)))
        return -np.mean(y * np.log(p) + (1 - y) * np.log(1 - p))

    assert loss(w1) < loss(w0)


def test_shared_pass_training_equals_separate_fits(spark):
    data = _samples(spark, n=150)
    key = ["subject_id", "stay_id", "first_step"]
    together = model.fit_classifiers(data, [0.01, 0.1], 8, 2, shards=4, shard_key=key)
    alone = [model.fit_classifier(data, 8, rate, 2, shards=4, shard_key=key) for rate in (0.01, 0.1)]
    for a, b in zip(together, alone):
        assert np.allclose(a.weights, b.weights)
    scored = model.score_many(together, data, ["label"]).groupBy("m").count().collect()
    assert sorted((r.m, r["count"]) for r in scored) == [(0, 150), (1, 150)]


def test_category_inputs_train_like_indicator_columns():
    rng = np.random.default_rng(5)
    sizes = [3, 2, 4, 6]
    slots = sum(sizes)
    codes = np.stack([rng.integers(0, n, 200) + sum(sizes[:i]) for i, n in enumerate(sizes)], axis=1)
    numbers = rng.normal(size=(200, 5))
    y = (codes[:, 0] == 1).astype(float)
    indicators = np.zeros((200, slots))
    np.put_along_axis(indicators, codes, 1.0, axis=1)
    d = slots + 5
    start = model.initial_weights(d, 8, y.mean(), 0)
    short = _one_pass(start, np.hstack([codes, numbers]), y, d, 8, 0.03, 32, np.random.default_rng(1), slots)
    wide = _one_pass(start, np.hstack([indicators, numbers]), y, d, 8, 0.03, 32, np.random.default_rng(1))
    assert np.allclose(short, wide)


def test_model_trained_from_a_written_table_scores_the_same_when_loaded(spark, data_root):
    scored = learning.saved_arrest_model(spark, os.path.join(data_root, "sf0.01")).toPandas()
    assert scored["stay_id"].is_unique and set(scored["split"]) == {"train", "val"}
    assert scored["p1"].between(0, 1).all() and (scored["p1"] - scored["p1_loaded"]).abs().max() <= 1e-9
    val, share = scored[scored["split"] == "val"], scored[scored["split"] == "train"]["label"].mean()
    loss = -np.log(np.where(val["label"] == 1, val["p1"], 1 - val["p1"])).mean()
    assert loss < -np.log(np.where(val["label"] == 1, share, 1 - share)).mean()
