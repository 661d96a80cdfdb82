"""Session helpers: the shared folder for checkpoints and intermediate tables."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as named in ``spark.checkpoint.dir``.

    Falls back to the SparkContext's checkpoint directory.  Intermediate
    tables are written only there, never to a machine-local folder.
    """
    path = spark.conf.get(CHECKPOINT_CONF, None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set: name a folder shared by all executors"
        )
    return path


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, unique path under the shared folder for one intermediate table."""
    return os.path.join(shared_dir(spark), "vigil", f"{name}-{uuid.uuid4().hex}")


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet under the shared folder and read it back.

    Cuts the lineage of a result that several later steps reuse, so it is
    computed once and a lost executor never recomputes it from the sources.
    """
    spark = df.sparkSession
    path = fresh_path(spark, name)
    df.write.parquet(path)
    return spark.read.parquet(path)


def recommended_conf() -> dict[str, str]:
    """Session settings the jobs are designed for on a cluster.

    Adaptive execution re-plans joins from measured sizes (broadcast only
    what is measured small), splits skewed stays in shuffle joins and
    coalesces small shuffle partitions.  Streaming state lives in RocksDB so
    the case-anchor deduplication state is not bounded by executor heap.
    """
    return {
        # The jobs need no web UI; a deployment that wants it can enable it.
        "spark.ui.enabled": "false",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "64MB",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.streaming.stateStore.providerClass": (
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
        ),
    }


def build_session(
    app_name: str = "vigil", master: str | None = None, overrides: dict[str, str] | None = None
) -> SparkSession:
    """A session with ``recommended_conf`` plus ``overrides``; ``spark.checkpoint.dir`` comes from the cluster."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**recommended_conf(), **(overrides or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()
