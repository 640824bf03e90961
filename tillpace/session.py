"""Spark session settings the jobs rely on, and the shared work folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings for a local session: UTC session zone (the jobs use zone-free timestamps, and
# this keeps any zone-aware display from shifting hours), adaptive execution with skew
# handling, and no web UI.
LOCAL_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def local_session(cores: int = 8, shuffle_partitions: int = 8, app_name: str = "tillpace") -> SparkSession:
    """A local session with the settings above, for tests and single-machine runs."""
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app_name)
    for key, value in LOCAL_SETTINGS.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    A cluster sets it and jobs only read it. A session running in local mode without one
    gets a fresh folder of its own, since its one machine is the whole cluster; a cluster
    session without one is an error rather than a fall-back to a machine-local folder.
    """
    root = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
        root = tempfile.mkdtemp(prefix="run-")
        spark.sparkContext.setCheckpointDir(root)
        root = spark.sparkContext.getCheckpointDir()
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def snapshot(df: DataFrame) -> DataFrame:
    """The rows computed once and kept in the shared checkpoint folder.

    Unlike a cached table, a snapshot belongs to the returned DataFrame alone: a later run
    over changed inputs never meets it, and losing an executor doesn't lose it.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def new_work_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh, uniquely named folder path under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"
