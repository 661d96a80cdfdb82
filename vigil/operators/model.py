"""Two-class arrest classifier on sequence samples, trained data-parallel on Spark.

Samples are assembled into a short feature array: one input number per static
category, scaled age, and the scaled signals of every input step.  A category
selects its column of weights, so samples stay short however many values a
category has.  The model
has one tanh hidden layer and a logistic output, fitted by cross-entropy.

Training is data-parallel.  The samples are dealt to shards of bounded size, so
their number follows the data, and written once.  Each pass is one Spark job
that reads them: every shard runs mini-batch Adam over its own samples from the
current weights, each task adds up the results of its shards, and a tree of
partial sums averages them, weighted by samples.  A pass therefore makes many
gradient steps, as mini-batch training does, while no task holds more than a
chunk of samples.  The output layer starts at the training prior: before any
step the model predicts the share of label 1 for every sample.
"""

from __future__ import annotations

import math
import os
import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext, cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.operators.sequences import (
    SIGNALS,
    STATIC_CATEGORIES,
    apply_category_codes,
    category_sizes,
    fit_category_codes,
    fit_scales,
)
from vigil.session import materialize

# Task functions of this module are shipped by value, so executors run the
# training and scoring steps without having the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MIN_PROBABILITY = 1e-15


def cross_entropy(label: str = "label", p1: str = "p1"):
    """Loss of one sample: ``-ln`` of the probability given to its true label."""
    p_true = F.when(F.col(label) == 1, F.col(p1)).otherwise(1 - F.col(p1))
    return -F.log(F.greatest(p_true, F.lit(MIN_PROBABILITY)))


def validation_loss(scored: DataFrame, label: str = "label", p1: str = "p1") -> DataFrame:
    """One row: number of samples and their mean cross-entropy."""
    return scored.agg(
        F.count(F.lit(1)).alias("n"), F.avg(cross_entropy(label, p1)).alias("val_loss")
    )


@dataclass(frozen=True)
class Encoding:
    """Category codes, their number per column, and the mean and scale of each number."""

    codes: DataFrame
    sizes: dict[str, int]
    scales: dict[str, tuple[float | None, float | None]]

    @property
    def slots(self) -> int:
        """Inputs that the categories take: one per value, and one per column for other values."""
        return sum(self.sizes.get(c, 0) + 1 for c in STATIC_CATEGORIES)


def fit_encoding(rows: DataFrame) -> Encoding:
    """Codes and scales of training rows."""
    codes = fit_category_codes(rows)
    scales = {r["feature"]: (r["mean"], r["scale"]) for r in fit_scales(rows).collect()}
    return Encoding(codes, category_sizes(codes), scales)


def assemble_features(samples: DataFrame, encoding: Encoding) -> DataFrame:
    """Add ``features``: each category's input number, scaled age, scaled signals of each input step.

    Values that are null or unseen at fitting share one input per column.  Scaled values that are null (no value anywhere) become 0, the
    training mean.
    """

    def scaled(c, name):
        mean, scale = encoding.scales.get(name, (None, None))
        if mean is None or scale is None:
            return F.lit(0.0)
        return F.coalesce((c - F.lit(mean)) / F.lit(scale), F.lit(0.0))

    slots, first = [], 0
    for c in STATIC_CATEGORIES:
        slots.append((F.col(f"{c}_code") + F.lit(first)).cast("double"))
        first += encoding.sizes.get(c, 0) + 1
    parts = [F.array(*slots, scaled(F.col("age").cast("double"), "age"))]
    steps = F.transform(F.col("inputs"), lambda s: F.array(*[scaled(s.getField(n), n) for n in SIGNALS]))
    parts.append(F.flatten(steps))
    encoded = apply_category_codes(samples, encoding.codes, sizes=encoding.sizes)
    return encoded.withColumn("features", F.concat(*parts))


@dataclass(frozen=True)
class Perceptron:
    """Weights of a ``d -> hidden (tanh) -> 1 (logistic)`` network, flattened.

    The first ``slots`` inputs belong to the categories; without any, all features are numbers.
    """

    weights: np.ndarray
    n_features: int
    hidden: int
    slots: int = 0

    def parts(self):
        return _unpack(self.weights, self.n_features, self.hidden)


def _unpack(w: np.ndarray, d: int, h: int):
    w1 = w[: h * d].reshape(h, d)
    b1 = w[h * d : h * d + h]
    w2 = w[h * d + h : h * d + 2 * h]
    b2 = w[h * d + 2 * h]
    return w1, b1, w2, b2


def _split(x: np.ndarray, slots: int) -> tuple[np.ndarray, np.ndarray]:
    """The category inputs of each sample, and its numbers."""
    n = len(STATIC_CATEGORIES) if slots else 0
    return x[:, :n].astype(np.int64), x[:, n:]


def _hidden_layer(x: np.ndarray, w1: np.ndarray, b1: np.ndarray, slots: int) -> np.ndarray:
    chosen, numbers = _split(x, slots)
    z = numbers @ w1[:, slots:].T + b1
    for column in chosen.T:
        z += w1[:, column].T
    return np.tanh(z)


def _input_gradient(x: np.ndarray, dh: np.ndarray, d: int, slots: int) -> np.ndarray:
    chosen, numbers = _split(x, slots)
    grad = np.zeros((d, dh.shape[1]))
    grad[slots:] = numbers.T @ dh
    for column in chosen.T:
        np.add.at(grad, column, dh)
    return grad.T


def _sigmoid(z: np.ndarray) -> np.ndarray:
    return 0.5 * (1.0 + np.tanh(0.5 * z))


def initial_weights(d: int, hidden: int, prior: float, seed: int) -> np.ndarray:
    """Small random hidden weights, a zero output layer biased to the prior log-odds."""
    rng = np.random.default_rng(seed)
    bound = 1.0 / math.sqrt(max(d, 1))
    p = min(max(prior, 1e-6), 1 - 1e-6)
    return np.concatenate([
        rng.uniform(-bound, bound, size=hidden * d), np.zeros(hidden), np.zeros(hidden),
        np.array([math.log(p / (1 - p))]),
    ])


class Adam:
    """Mini-batch Adam on one copy of the weights; its running means last until the copy is given up."""

    def __init__(self, weights: np.ndarray, d: int, hidden: int, learning_rate: float, batch_size: int, rng: np.random.Generator, slots: int = 0):
        self.weights = weights.copy()
        self.d, self.hidden, self.slots = d, hidden, slots
        self.learning_rate, self.batch_size, self.rng = learning_rate, batch_size, rng
        self.mean, self.square, self.step = np.zeros_like(weights), np.zeros_like(weights), 0

    def learn(self, x: np.ndarray, y: np.ndarray) -> None:
        """Go through the samples once, in random order."""
        order = self.rng.permutation(len(y))
        for start in range(0, len(y), self.batch_size):
            chosen = order[start : start + self.batch_size]
            self._update(self._gradient(x[chosen], y[chosen]))

    def _gradient(self, x: np.ndarray, y: np.ndarray) -> np.ndarray:
        w1, b1, w2, b2 = _unpack(self.weights, self.d, self.hidden)
        h = _hidden_layer(x, w1, b1, self.slots)
        g = (_sigmoid(h @ w2 + b2) - y) / len(y)
        dh = np.outer(g, w2) * (1.0 - h * h)
        return np.concatenate([_input_gradient(x, dh, self.d, self.slots).ravel(), dh.sum(axis=0), h.T @ g, np.array([g.sum()])])

    def _update(self, gradient: np.ndarray) -> None:
        beta1, beta2, eps = 0.9, 0.999, 1e-8
        self.step += 1
        self.mean = beta1 * self.mean + (1 - beta1) * gradient
        self.square = beta2 * self.square + (1 - beta2) * gradient * gradient
        mean, square = self.mean / (1 - beta1**self.step), self.square / (1 - beta2**self.step)
        self.weights -= self.learning_rate * mean / (np.sqrt(square) + eps)


def _matrix(features: pd.Series | pa.Array) -> np.ndarray:
    """Equally long feature arrays as rows of a matrix."""
    if isinstance(features, pd.Series):
        return np.stack([np.asarray(f, dtype=np.float64) for f in features])
    return features.flatten().to_numpy(zero_copy_only=False).reshape(len(features), -1)


#: Samples that a task holds as arrays at once, and the most that a shard is planned for.
CHUNK_ROWS, SHARD_ROWS = 4096, 1 << 16
#: Partial sums of weights that one task or the driver adds up.
FAN_IN = 32


def write_shards(train: DataFrame, key: list[str], least: int, shard_rows: int) -> DataFrame:
    """Samples dealt to shards by the hash of their key, written once: shard, features, label.

    There are at least ``least`` shards, and more as the samples grow, of about ``shard_rows`` each.
    """
    shards = max(least, -(-train.count() // shard_rows))
    shard = F.pmod(F.xxhash64(*key), F.lit(shards)).cast("int")
    data = train.select(shard.alias("shard"), *key, "features", F.col("label").cast("double").alias("label"))
    # Rows arrive in shuffle order; a fixed order makes the seeded mini-batches repeatable.
    dealt = data.repartitionById(shards, "shard").sortWithinPartitions("shard", *key)
    return materialize(dealt.select("shard", "features", "label"), "training_shards")


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Shard, features and labels of up to ``CHUNK_ROWS`` samples; only the last chunk of a shard is smaller."""
    rest = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        rest = table if rest is None else pa.concat_tables([rest, table])
        while len(rest) > CHUNK_ROWS or len(rest) and rest["shard"][0] != rest["shard"][-1]:
            own = int((rest["shard"].to_numpy() == rest["shard"][0].as_py()).argmin()) or len(rest)
            yield _arrays(rest.slice(0, min(own, CHUNK_ROWS)))
            rest = rest.slice(min(own, CHUNK_ROWS))
    if rest is not None and len(rest):
        yield _arrays(rest)


def _arrays(rows: pa.Table) -> tuple[int, np.ndarray, np.ndarray]:
    return rows["shard"][0].as_py(), _matrix(rows["features"].combine_chunks()), rows["label"].to_numpy()


def _sums(node: int, n: int, sums: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([node]), pa.array([n]), pa.array([sums.tobytes()])], ["node", "n", "sums"])


PARTIAL_SUMS = "node long, n long, sums binary"


def _added(parts: pa.Table) -> tuple[int, np.ndarray]:
    total = np.zeros(len(parts["sums"][0].as_py()) // 8)
    for part in parts["sums"]:
        total += np.frombuffer(part.as_py())
    return sum(parts["n"].to_pylist()), total


def tree_mean(partial: DataFrame, tasks: int) -> np.ndarray:
    """Mean of vectors given as partial sums (node, n, sums); ``FAN_IN`` of them at a time are added in one task."""

    def add(parts: pa.Table) -> pa.Table:
        return pa.Table.from_batches([_sums(parts["node"][0].as_py() // FAN_IN, *_added(parts))])

    while tasks > FAN_IN:
        partial = partial.groupBy(F.floor(F.col("node") / FAN_IN)).applyInArrow(add, PARTIAL_SUMS)
        tasks = -(-tasks // FAN_IN)
    n, total = _added(partial.toArrow().sort_by("node"))
    return total / n


def fit_classifiers(
    train: DataFrame,
    learning_rates: list[float],
    hidden: int = 32,
    passes: int = 2,
    batch_size: int = 32,
    seed: int = 7,
    shards: int = 4,
    shard_key: list[str] | None = None,
    slots: int = 0,
    shard_rows: int = SHARD_ROWS,
) -> list[Perceptron]:
    """Fit one model per learning rate by ``passes`` data-parallel passes of mini-batch Adam.

    All rates train in the same jobs: each pass reads the samples once,
    and every task trains each rate's copy of a shard with the same
    mini-batch order.  Samples are dealt by ``shard_key`` (by default their
    content) to at least ``shards`` shards of about ``shard_rows``; see
    ``write_shards``.  The result depends on neither the cluster nor the
    partitions of ``train``.
    """
    stats = train.agg(
        F.max(F.size("features")).alias("d"),
        F.avg(F.col("label").cast("double")).alias("prior"),
    ).first()
    if stats["d"] is None:
        raise ValueError("no training samples")
    d, prior = int(stats["d"]), stats["prior"]
    if slots:
        d += slots - len(STATIC_CATEGORIES)
    rates = [float(r) for r in learning_rates]
    weights = np.stack([initial_weights(d, hidden, prior, seed)] * len(rates))
    data = write_shards(train, list(shard_key or ["features", "label"]), shards, shard_rows)
    for pass_no in range(passes):
        shared = train.sparkSession.sparkContext.broadcast(weights)

        def run(batches: Iterator[pa.RecordBatch], shared=shared, pass_no=pass_no) -> Iterator[pa.RecordBatch]:
            total, n, open_shard, copies, own = np.zeros_like(shared.value), 0, None, [], 0
            for shard, x, y in _chunks(batches):
                if shard != open_shard:
                    total += own * np.stack([c.weights for c in copies]) if copies else 0
                    open_shard, own = shard, 0
                    copies = [Adam(w, d, hidden, rate, batch_size, np.random.default_rng([seed, pass_no, shard]), slots)
                              for w, rate in zip(shared.value, rates, strict=True)]
                for copy in copies:
                    copy.learn(x, y)
                own, n = own + len(y), n + len(y)
            if copies:
                yield _sums(TaskContext.get().partitionId(), n, total + own * np.stack([c.weights for c in copies]))

        weights = tree_mean(data.mapInArrow(run, PARTIAL_SUMS), data.rdd.getNumPartitions()).reshape(weights.shape)
        shared.unpersist()
    return [Perceptron(w, d, hidden, slots) for w in weights]


def fit_classifier(
    train: DataFrame,
    hidden: int = 32,
    learning_rate: float = 0.03,
    passes: int = 2,
    batch_size: int = 32,
    seed: int = 7,
    shards: int = 4,
    shard_key: list[str] | None = None,
    slots: int = 0,
) -> Perceptron:
    """Fit one model; see ``fit_classifiers``."""
    return fit_classifiers(
        train, [learning_rate], hidden, passes, batch_size, seed, shards, shard_key, slots
    )[0]


def score(model: Perceptron, samples: DataFrame, keep: list[str]) -> DataFrame:
    """Add ``p1``, the predicted probability of label 1, to ``keep`` columns."""
    weights, d, hidden, slots = model.weights, model.n_features, model.hidden, model.slots

    def predict(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        w1, b1, w2, b2 = _unpack(weights, d, hidden)
        for frame in frames:
            if not len(frame):
                continue
            h = _hidden_layer(_matrix(frame["features"]), w1, b1, slots)
            out = frame[keep].copy()
            out["p1"] = _sigmoid(h @ w2 + b2)
            yield out

    schema = samples.select(*keep).schema.add("p1", "double")
    return samples.select(*keep, "features").mapInPandas(predict, schema)


def score_many(models: list[Perceptron], samples: DataFrame, keep: list[str]) -> DataFrame:
    """``p1`` of every model for every sample in one pass, tagged with the model's index ``m``."""
    parts = [(m.weights, m.n_features, m.hidden) for m in models]
    slots = models[0].slots

    def predict(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        unpacked = [_unpack(w, d, h) for w, d, h in parts]
        for frame in frames:
            if not len(frame):
                continue
            x = _matrix(frame["features"])
            for m, (w1, b1, w2, b2) in enumerate(unpacked):
                out = frame[keep].copy()
                out.insert(0, "m", np.int32(m))
                out["p1"] = _sigmoid(_hidden_layer(x, w1, b1, slots) @ w2 + b2)
                yield out

    schema = samples.select(F.lit(0).cast("int").alias("m"), *keep).schema.add("p1", "double")
    return samples.select(*keep, "features").mapInPandas(predict, schema)


MODEL_SCHEMA = (
    "weights ARRAY<DOUBLE>, n_features INT, hidden INT, slots INT, sizes MAP<STRING, INT>, "
    "scales MAP<STRING, STRUCT<mean: DOUBLE, scale: DOUBLE>>"
)


def save_classifier(model: Perceptron, encoding: Encoding, path: str) -> None:
    """Write a fitted model with the codes and scales that its inputs need to a new folder."""
    row = (model.weights.tolist(), model.n_features, model.hidden, model.slots, encoding.sizes, encoding.scales)
    encoding.codes.write.parquet(os.path.join(path, "codes"))
    spark = encoding.codes.sparkSession
    spark.createDataFrame([row], MODEL_SCHEMA).coalesce(1).write.parquet(os.path.join(path, "model"))


def load_classifier(spark: SparkSession, path: str) -> tuple[Perceptron, Encoding]:
    """The model and encoding that ``save_classifier`` wrote."""
    row = spark.read.parquet(os.path.join(path, "model")).first()
    codes = spark.read.parquet(os.path.join(path, "codes"))
    scales = {name: (s["mean"], s["scale"]) for name, s in row["scales"].items()}
    model = Perceptron(np.array(row["weights"]), row["n_features"], row["hidden"], row["slots"])
    return model, Encoding(codes, row["sizes"], scales)
