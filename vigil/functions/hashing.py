"""Seeded, repeatable pseudo-random keys for sampling and splitting.

A row's key is the MD5 of the seed and the row's identifying columns.  MD5
is available in most SQL engines, so a sample or split can be reproduced
outside Spark, and the key depends only on the row, never on partitioning
or file order.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def seeded_key(seed: int, *cols: str) -> Column:
    """Hex MD5 of ``seed:col1:col2:...``; uniform over rows, fixed per seed."""
    parts = [F.lit(str(seed))] + [F.col(c).cast("string") for c in cols]
    return F.md5(F.concat_ws(":", *parts))
