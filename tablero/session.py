"""Session settings and the shared folders jobs write to."""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from pyspark.sql import SparkSession

WORKSPACE_CONF = "spark.tablero.workspace"


def build_session(app_name: str = "tablero", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """A session with the settings the library assumes.

    UTC session time, adaptive execution with skew-join splitting and
    partition coalescing, Arrow for pandas transfers and no web UI.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (
        builder.config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    if master and master.startswith("local"):
        # Local mode runs every task in the driver JVM; give it the machine's memory.
        builder = builder.config("spark.driver.memory", "16g")
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and staged tables.

    Read from ``spark.checkpoint.dir``. When it is unset and the session is
    local (tests, notebooks), a fresh folder is made and registered; on a
    cluster an unset folder is an error, since executors need shared storage.
    """
    current = spark.sparkContext.getCheckpointDir()
    if not current:
        current = spark.conf.get("spark.checkpoint.dir", None)
        if current:
            spark.sparkContext.setCheckpointDir(current)
    if current:
        return current.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError("set spark.checkpoint.dir to a folder on shared storage")
    path = tempfile.mkdtemp(prefix="tablero-ckpt-")
    spark.sparkContext.setCheckpointDir(path)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def workspace_dir(spark: SparkSession) -> str:
    """Root folder for tables, outboxes and models that jobs write.

    ``spark.tablero.workspace`` if set, else a folder beside the checkpoints.
    """
    configured = spark.conf.get(WORKSPACE_CONF, None)
    if configured:
        return configured.rstrip("/")
    base = checkpoint_dir(spark)
    if base.startswith("file:"):
        base = base[len("file:"):]
    path = f"{base}/workspace"
    spark.conf.set(WORKSPACE_CONF, path)
    return path


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder under the workspace for one run of a job."""
    path = f"{workspace_dir(spark)}/{label}/{uuid.uuid4().hex}"
    if "://" not in path:
        os.makedirs(path, exist_ok=True)
    return path


def dataset_dir(spark: SparkSession, folder: str, label: str) -> str:
    """The lasting folder under the workspace for what jobs keep about the dataset in ``folder``."""
    return f"{workspace_dir(spark)}/{label}/{hashlib.sha256(folder.rstrip('/').encode()).hexdigest()[:16]}"
