"""Session helpers.

``build_session`` is a convenience for scripts and tests; on a cluster the
job receives the session the platform built. ``checkpoint_root`` reads the
shared folder the cluster names in ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession


def build_session(
    master: str = "local[*]",
    shuffle_partitions: int = 8,
    app_name: str = "quantlake",
    extra: dict | None = None,
) -> SparkSession:
    """A session with the settings the jobs assume: UTC, AQE on, no UI."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        # A ticker's window partition holds at most one row per weekday of the
        # date span (under 10,000), so keep it in memory instead of the
        # spillable buffer used past the 4,096-row default.
        .config("spark.sql.windowExec.buffer.in.memory.threshold", "16384")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder.

    Reads ``spark.checkpoint.dir`` from the session. Where it is unset, as in a
    local run or a test, a folder in the warehouse takes its place and is
    registered: like the warehouse, it is shared by all executors.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = f"{output_root(spark)}/quantlake-checkpoints"
        spark.conf.set("spark.checkpoint.dir", root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def output_root(spark: SparkSession) -> str:
    """Where jobs that take no explicit output folder write their tables.

    The session's ``spark.sql.warehouse.dir``: the shared warehouse on a
    cluster, ``./spark-warehouse`` in a plain local session.
    """
    root = spark.conf.get("spark.sql.warehouse.dir")
    if root.startswith("file:"):
        root = root[len("file:"):]
    return root.rstrip("/") or os.getcwd()


def materialize(df, name: str = "table"):
    """Write ``df`` as Parquet under the shared checkpoint folder and read it back.

    A lineage cut that computes the plan once (``Dataset.checkpoint`` on an
    unpersisted frame computes it twice). The folder is new for every call.
    """
    spark = df.sparkSession
    path = f"{checkpoint_root(spark)}/quantlake/materialized/{name}-{uuid.uuid4().hex}"
    df.write.mode("errorifexists").option("compression", "zstd").parquet(path)
    return spark.read.parquet(path)
