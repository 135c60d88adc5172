"""Spark session and shared working folders."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(
    master: str = "local[*]",
    shuffle_partitions: int = 8,
    app_name: str = "distriflow",
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """A session with the settings every job assumes: UTC, ANSI on, adaptive execution, no UI.

    On a cluster pass ``master`` from the launcher and size ``shuffle_partitions`` to the data
    (about 128-256 MB of shuffle input per partition); adaptive execution coalesces small ones.
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.ansi.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.sources.partitionOverwriteMode", "dynamic")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster the setting must name shared storage. Only a local session without the setting
    gets a fresh temporary folder, so a machine-local path never reaches executors elsewhere.
    """
    configured = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.conf.get(_LOCAL_ROOT_KEY, None)
    if configured:
        return configured
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    configured = tempfile.mkdtemp(prefix="distriflow-")
    spark.sparkContext.setCheckpointDir(configured)
    spark.conf.set(_LOCAL_ROOT_KEY, configured)
    return configured


# Session key remembering the folder chosen for a local session that had no checkpoint setting.
_LOCAL_ROOT_KEY = "distriflow.local.checkpoint.root"


def run_folder(spark: SparkSession, job: str, output_dir: str | None = None) -> str:
    """Where ``job`` keeps its tables: a lasting folder under ``output_dir``, or one for this run if that isn't given."""
    if output_dir:
        return os.path.join(output_dir, job)
    return os.path.join(checkpoint_root(spark), "runs", f"{job}-{uuid.uuid4().hex[:12]}")
