"""How well a value ranks cases above controls, from counts per distinct value and never from pairs."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def won_pairs(values: DataFrame, keys: list[str], ranges_per_unit: int = 1) -> DataFrame:
    """Per key: ``cases``, ``controls`` and ``wins``, the pairs in which the case's value is higher (ties count half).

    ``values`` has the keys, ``label`` and ``value``, which is not null.  Running counts are taken within
    narrow ranges of values first and then over the ranges, so no task sorts all rows.
    """
    by_value = values.groupBy(*keys, F.floor(F.col("value") * ranges_per_unit).alias("range"), "value").agg(
        F.count_if(F.col("label") == 1).alias("cases"), F.count_if(F.col("label") == 0).alias("controls")
    )

    def controls_below(order: str, *within: str):
        before = Window.partitionBy(*within).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
        return F.coalesce(F.sum("controls").over(before), F.lit(0))

    wins = F.col("cases") * (controls_below("value", *keys, "range") + F.col("controls") / 2)
    by_range = by_value.withColumn("wins", wins).groupBy(*keys, "range").agg(
        *[F.sum(c).alias(c) for c in ("cases", "controls", "wins")]
    )
    return by_range.withColumn("wins", F.col("wins") + F.col("cases") * controls_below("range", *keys)).groupBy(
        *keys).agg(*[F.sum(c).alias(c) for c in ("cases", "controls", "wins")])


def auc():
    """Share of the pairs that the cases win; null without both labels."""
    return F.try_divide("wins", F.col("cases").cast("double") * F.col("controls"))
