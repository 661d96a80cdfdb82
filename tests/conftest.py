"""Shared fixtures: one local Spark session and the test-table folder.

TEST_DATA_DIR must name the folder that holds sf0.001, sf0.01 and sf0.1.
"""

from __future__ import annotations

import os
import tempfile
from datetime import datetime

import pytest
from pyspark.sql import DataFrame, SparkSession

from vigil.sources.schemas import SCHEMAS


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[4]")
        .appName("vigil-tests")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None) and not session.sparkContext.getCheckpointDir():
        scratch = tempfile.mkdtemp(prefix="vigil-tests-")
        session.sparkContext.setCheckpointDir(scratch)
    yield session


@pytest.fixture(scope="session")
def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


def ts(text: str) -> datetime:
    return datetime.fromisoformat(text)


def make(spark: SparkSession, table: str, rows: list[dict]) -> DataFrame:
    """A table with its full declared schema; columns not given are null."""
    from pyspark.sql.types import StructType

    schema = StructType.fromDDL(SCHEMAS[table])
    names = [f.name for f in schema.fields]
    data = [tuple(r.get(n) for n in names) for r in rows]
    return spark.createDataFrame(data, schema)
