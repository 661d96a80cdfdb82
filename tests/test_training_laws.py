"""What training must achieve on the clinical tables: better than the base rate, whatever the seed."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from vigil.operators import model
from vigil.plans import learning


def test_classifier_beats_the_training_share_for_every_seed(spark, data_root):
    samples, encoding = learning._subject_split_samples(spark, os.path.join(data_root, "sf0.1"))
    train, val = (samples.where(F.col("split") == side) for side in ("train", "val"))
    share = train.agg(F.avg("label")).first()[0]
    prior = model.validation_loss(val.withColumn("p1", F.lit(share))).first().val_loss
    for seed in range(5):
        fitted = model.fit_classifier(train, learning.HIDDEN, learning.LEARNING_RATE, learning.FIT_PASSES, seed=seed,
                                      shard_key=learning.SAMPLE_KEY, slots=encoding.slots)
        assert model.validation_loss(model.score(fitted, val, ["label"])).first().val_loss < prior


def test_training_job_tells_cases_from_controls(spark, data_root):
    result = learning.arrest_classifier_training(spark, os.path.join(data_root, "sf0.1")).first()
    assert result.n_train > result.n_val > 0 and 0 <= result.val_loss
    assert result.p1_cases > result.p1_controls


def test_learning_rates_need_validation_samples(spark, data_root, monkeypatch):
    everything = lambda rows, *_: rows.withColumn("split", F.lit("train"))
    monkeypatch.setattr(learning, "_subject_split", everything)
    with pytest.raises(ValueError, match="no validation samples"):
        learning.learning_rate_search(spark, os.path.join(data_root, "sf0.001"))
