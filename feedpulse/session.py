"""Session settings and the shared work folder.

All days, hours and quarter-hours are UTC, so every job pins the session time
zone to UTC. Stored tables and streaming progress live under the folder the
cluster names in ``spark.checkpoint.dir``; a private folder is created only
when that setting is absent and Spark runs in local mode.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = "1m"


def use_utc(spark: SparkSession) -> SparkSession:
    """Compute calendar fields in UTC for this session."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def use_small_batches(spark: SparkSession) -> SparkSession:
    """Hand rows to Python about a megabyte at a time, unless this session has a limit of its own.

    Spark's batches of 10,000 rows hold tens of megabytes of text, and the
    executor and its Python workers keep the memory of several of them.
    """
    if spark.conf.get(BATCH_BYTES_KEY, None) is None:
        spark.conf.set(BATCH_BYTES_KEY, BATCH_BYTES)
    return spark


def build_session(master: str | None = "local[*]", app_name: str = "feedpulse", **conf: str) -> SparkSession:
    """A session with the settings the jobs assume.

    UTC calendar fields, adaptive execution (partition coalescing, skew joins)
    and no web UI.
    """
    builder = SparkSession.builder if master is None else SparkSession.builder.master(master)
    builder = (
        builder.appName(app_name)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
    )
    for key, value in conf.items():
        builder = builder.config(key.replace("__", "."), value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, created locally only when unset."""
    configured = spark.conf.get(CHECKPOINT_DIR_KEY, None) or spark.sparkContext.getConf().get(
        CHECKPOINT_DIR_KEY, None
    )
    if configured:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(configured)
        return configured.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(f"set {CHECKPOINT_DIR_KEY} to a folder shared by all executors")
    local = tempfile.mkdtemp(prefix="feedpulse-")
    spark.conf.set(CHECKPOINT_DIR_KEY, local)
    spark.sparkContext.setCheckpointDir(local)
    return local


def run_dir(spark: SparkSession, job: str) -> str:
    """The path of a new folder for one run of ``job`` inside the shared folder; the first write creates it."""
    return f"{shared_dir(spark)}/feedpulse/{job}/{uuid.uuid4().hex}"
