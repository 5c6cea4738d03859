"""Session settings the jobs rely on, and the shared work folder.

Jobs never build their own session: they receive one. They only pin the
settings that change results (UTC session time zone, ANSI mode) and turn on
adaptive execution, which re-plans joins and aggregates from runtime sizes:
it broadcasts a join side only when its measured size is below
``spark.sql.autoBroadcastJoinThreshold`` and splits skewed shuffle
partitions, such as the one holding a feeder-head meter's readings.

Jobs that write tables (gold sinks, checkpoints, quarantine) put them in a
fresh folder under ``spark.checkpoint.dir``, the shared storage a cluster
names for this purpose. Only a local session without that setting gets a
folder of its own making.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_PINNED = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def prepare(spark: SparkSession) -> SparkSession:
    """Pin the result-affecting settings on ``spark`` and return it."""
    for key, value in _PINNED.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def _checkpoint_root(spark: SparkSession) -> str:
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; jobs that write tables need a "
            "shared folder that every executor can reach"
        )
    root = tempfile.mkdtemp(prefix="gridlake-")
    spark.sparkContext.setCheckpointDir(root)
    return root


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` computed once and written under the shared root, which also cuts its lineage."""
    root = _checkpoint_root(df.sparkSession)
    if not df.sparkSession.sparkContext.getCheckpointDir():
        df.sparkSession.sparkContext.setCheckpointDir(root)
    return df.checkpoint()


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, empty folder for one run of job ``name`` under the shared root."""
    root = _checkpoint_root(spark)
    return os.path.join(root, "gridlake", f"{name}-{uuid.uuid4().hex[:12]}")
