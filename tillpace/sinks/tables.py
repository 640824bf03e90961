"""Publishing a set of report tables so that readers always see one complete run.

Each publication writes its tables into a folder of its own, named by a sortable run id,
and only then appends a one-row pointer to ``_published``. Readers take the newest
pointer, so a run becomes visible all at once, an interrupted run is never seen, and
nothing earlier is deleted or rewritten.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def new_run_id() -> str:
    """A run id that sorts by creation time."""
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def publish_tables(tables: dict[str, DataFrame], root: str, run_id: str | None = None) -> str:
    """Write every table under ``root/runs/<run_id>/<name>`` as Parquet, then publish.

    Empty tables are written with their full schema. Returns the run id.
    """
    run_id = run_id or new_run_id()
    root = root.rstrip("/")
    spark = None
    for name, df in tables.items():
        spark = df.sparkSession
        df.write.mode("errorifexists").parquet(f"{root}/runs/{run_id}/{name}")
    if spark is not None:
        pointer = spark.createDataFrame([(run_id, sorted(tables))], "run_id string, tables array<string>")
        pointer.withColumn("published_at", F.current_timestamp()).coalesce(1).write.mode("append").parquet(
            f"{root}/_published"
        )
    return run_id


def latest_run(spark: SparkSession, root: str) -> str | None:
    """The newest published run id under ``root``, or None."""
    row = spark.read.parquet(f"{root.rstrip('/')}/_published").agg(F.max("run_id").alias("r")).first()
    return row.r if row else None


def read_published(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Table ``name`` of the newest published run under ``root``."""
    run_id = latest_run(spark, root)
    if run_id is None:
        raise FileNotFoundError(f"nothing published under {root}")
    return spark.read.parquet(f"{root.rstrip('/')}/runs/{run_id}/{name}")
