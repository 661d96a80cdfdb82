"""From the feature table to model samples: dedup, split, fill, window, encode, scale."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vigil.functions.hashing import seeded_key

ROW_KEY = ["subject_id", "stay_id", "bin_hour"]
SIGNALS = ["HR", "RR", "SpO2", "SBP", "DBP", "MAP"]
STATIC_CATEGORIES = ["admission_type", "sex", "race", "diagnosis"]
SCALED_FEATURES = ["age", *SIGNALS]

# Number of hash buckets used to rank rows without a single-task window.
RANK_BUCKETS_HEX_DIGITS = 3


def dedup_keep_last(table: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """One row per key; the surviving row is the largest by its other columns.

    A hash aggregate keeps the maximum struct of the non-key columns, so
    every kept value comes from a single input row and the choice does not
    depend on file order.
    """
    keys = ROW_KEY if keys is None else keys
    rest = [c for c in table.columns if c not in keys]
    kept = table.groupBy(*keys).agg(F.max(F.struct(*rest)).alias("_row"))
    return kept.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in rest]).select(*table.columns)


def exact_split(
    df: DataFrame, unit: list[str], share: float, seed: int, train: str = "train", other: str = "val"
) -> DataFrame:
    """Tag exactly ``floor(share * n)`` of the ``n`` distinct units ``train``.

    Units are ranked by a seeded hash.  The rank is computed in buckets of
    the hash prefix: a small table of bucket sizes gives each bucket its
    offset, and rows are numbered only within their bucket, so no window
    ever holds more than one bucket.  Every row takes its unit's split.
    """
    units = df.select(*unit).distinct().withColumn("_key", seeded_key(seed, *unit))
    units = units.withColumn("_bucket", F.substring("_key", 1, RANK_BUCKETS_HEX_DIGITS))
    sizes = units.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_size"))
    # The bucket table has at most 16**3 rows, so a global window over it is cheap.
    everything = Window.partitionBy(F.lit(0))
    before = everything.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.select(
        "_bucket",
        F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"),
        F.floor(F.sum("_size").over(everything) * F.lit(share)).alias("_n_train"),
    )
    within = Window.partitionBy("_bucket").orderBy("_key", *unit)
    ranked = units.join(F.broadcast(sizes), "_bucket").withColumn(
        "_rank", F.col("_offset") + F.row_number().over(within)
    )
    tagged = ranked.select(
        *unit, F.when(F.col("_rank") <= F.col("_n_train"), F.lit(train)).otherwise(F.lit(other)).alias("split")
    )
    return df.join(tagged, unit)


def fill_missing_steps(df: DataFrame, keys: list[str], idx: str = "bin_hour") -> DataFrame:
    """Add each absent step between a series' first and last step as a copy of the previous row.

    Present rows are unchanged; nothing is added before the first or after
    the last step.  Each row is exploded over the gap that follows it.
    """
    w = Window.partitionBy(*keys).orderBy(idx)
    nxt = F.lead(idx).over(w)
    steps = F.sequence(F.col(idx), F.coalesce(nxt - 1, F.col(idx)))
    with_gap = df.withColumn("_steps", steps)
    return with_gap.withColumn(idx, F.explode("_steps")).drop("_steps")


def sequence_windows(
    df: DataFrame,
    keys: list[str],
    idx: str = "bin_hour",
    n_in: int = 13,
    n_out: int = 1,
    values: list[str] | None = None,
    carry: list[str] | None = None,
) -> DataFrame:
    """One sample per run of ``n_in + n_out`` consecutive steps of a series.

    ``inputs`` holds the first ``n_in`` steps (index and ``values``) in
    ascending order; ``label`` (and each ``carry`` column) is taken from the
    last target step.  Series shorter than a run give no sample.
    """
    values = SIGNALS if values is None else values
    carry = [] if carry is None else carry
    span = n_in + n_out
    w = Window.partitionBy(*keys).orderBy(idx).rowsBetween(0, span - 1)
    step = F.struct(F.col(idx).alias(idx), *[F.col(v) for v in values])
    target = F.struct(F.col(idx).alias(idx), F.col("label"), *[F.col(c) for c in carry])
    runs = df.select(
        *keys,
        F.col(idx).alias("first_step"),
        F.collect_list(step).over(w).alias("_steps"),
        F.collect_list(target).over(w).alias("_targets"),
    )
    complete = runs.where(
        (F.size("_steps") == span)
        & (F.element_at("_steps", span).getField(idx) - F.col("first_step") == span - 1)
    )
    last = F.element_at("_targets", span)
    return complete.select(
        *keys,
        "first_step",
        F.slice("_steps", 1, n_in).alias("inputs"),
        last.getField("label").alias("label"),
        *[last.getField(c).alias(c) for c in carry],
    )


def categories_as_text(df: DataFrame) -> DataFrame:
    """A missing diagnosis becomes the category ``"nan"``; other nulls stay null."""
    return df.withColumn("diagnosis", F.coalesce(F.col("diagnosis").cast("string"), F.lit("nan")))


def fit_category_codes(fit_on: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Per column, code = position of the value among the sorted distinct non-null values.

    A column with nulls also has a row for them, whose code is the number of those values.
    Text sorts by Unicode code point (Spark compares UTF-8 bytes), so case
    and spaces matter.
    """
    columns = STATIC_CATEGORIES if columns is None else columns
    prepared = categories_as_text(fit_on) if "diagnosis" in columns else fit_on
    long = prepared.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("category")) for c in columns])
        ).alias("_c")
    ).select("_c.column", "_c.category")
    w = Window.partitionBy("column").orderBy(F.col("category").asc_nulls_last())
    return long.distinct().withColumn("code", (F.row_number().over(w) - 1).cast("int"))


def apply_category_codes(
    df: DataFrame, codes: DataFrame, columns: list[str] | None = None, sizes: dict[str, int] | None = None
) -> DataFrame:
    """Add ``<column>_code`` per category; null or unseen values get the column's size.

    The per-column sizes are four numbers read on the driver.
    """
    columns = STATIC_CATEGORIES if columns is None else columns
    out = categories_as_text(df) if "diagnosis" in columns else df
    if sizes is None:
        sizes = category_sizes(codes)
    for c in columns:
        mapping = codes.where(F.col("column") == F.lit(c)).select(
            F.col("category").alias(f"_{c}_value"), F.col("code").alias(f"_{c}_code")
        )
        out = out.join(mapping, F.col(c).cast("string") == F.col(f"_{c}_value"), "left")
        out = out.withColumn(
            f"{c}_code", F.coalesce(F.col(f"_{c}_code"), F.lit(int(sizes.get(c, 0))))
        ).drop(f"_{c}_value", f"_{c}_code")
    return out


def category_sizes(codes: DataFrame) -> dict[str, int]:
    """Number of fitted non-null values per column (a few numbers, read on the driver)."""
    return {r["column"]: r["n"] for r in codes.groupBy("column").agg(F.count("category").alias("n")).collect()}


def fit_scales(fit_on: DataFrame, features: list[str] | None = None) -> DataFrame:
    """Mean and population standard deviation per feature; a zero deviation scales by 1."""
    features = SCALED_FEATURES if features is None else features
    stats = fit_on.agg(
        *[F.struct(F.avg(f).alias("mean"), F.stddev_pop(f).alias("sd")).alias(f) for f in features]
    )
    long = stats.unpivot([], features, "feature", "_s")
    return long.select(
        "feature",
        F.col("_s.mean").alias("mean"),
        F.when(F.col("_s.sd") == 0, F.lit(1.0)).otherwise(F.col("_s.sd")).alias("scale"),
    )


def scale_expr(c: str, mean: float | None, scale: float | None):
    """``(c - mean) / scale`` as a column; nulls stay null."""
    if mean is None or scale is None or (isinstance(scale, float) and math.isnan(scale)):
        return F.lit(None).cast("double")
    return (F.col(c) - F.lit(mean)) / F.lit(scale)


def apply_scales(df: DataFrame, scales: DataFrame) -> DataFrame:
    """Replace each fitted feature by ``(v - mean) / scale``; nulls stay null.

    The fitted table has one row per feature, so it is read on the driver
    and applied as literal expressions.
    """
    stats = {r["feature"]: (r["mean"], r["scale"]) for r in scales.collect()}
    return df.withColumns({f: scale_expr(f, m, s) for f, (m, s) in stats.items() if f in df.columns})
