"""Session helpers: a local session for tests and tools, and a shared work folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(master: str = "local[*]", app_name: str = "recordflow",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session configured the way the jobs expect.

    UTC session time, adaptive execution with skew-join splitting, Arrow for
    pandas exchange, and no web UI.  On a cluster the same keys are set by the
    deployment; the jobs themselves never depend on the session time zone.
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def work_dir(spark: SparkSession) -> str:
    """Shared folder for intermediate tables, stores and streaming checkpoints.

    Uses the cluster's ``spark.checkpoint.dir``.  A local session without one gets a
    fresh local folder; on a cluster, whose machines share no local folder, that fails.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if not configured:
        if not spark.sparkContext.master.split("[")[0] == "local":
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        configured = tempfile.mkdtemp(prefix="recordflow-")
        spark.sparkContext.setCheckpointDir(configured)
        spark.conf.set("spark.checkpoint.dir", configured)
    return configured


def fresh_name(label: str) -> str:
    """A new, unused name for a folder, one per call."""
    return f"{label}-{uuid.uuid4().hex[:12]}"


def fresh_path(spark: SparkSession, label: str) -> str:
    """A new, unused path under the work folder, one per call."""
    return f"{work_dir(spark).rstrip('/')}/{fresh_name(label)}"


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so local paths can be tested with ``os``."""
    if path.startswith("file:"):
        path = path[len("file:"):]
        while path.startswith("//"):
            path = path[1:]
    return path

