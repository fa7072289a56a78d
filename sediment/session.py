"""Session settings the pipeline relies on, and where its jobs keep working files."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# All timestamps are UTC instants; dates derived from them are UTC dates.
SESSION_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    # Coalesce shuffle partitions towards min(32 MB, data / cores): tasks that
    # aggregate rows sort them, which takes several times their shuffled size.
    "spark.sql.adaptive.coalescePartitions.parallelismFirst": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(32 * 1024 * 1024),
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # A task that looks for the latest row of each key sorts what it reads, which
    # takes up to fifty times the room it has in Parquet.
    "spark.sql.files.maxPartitionBytes": str(8 * 1024 * 1024),
    "spark.sql.parquet.compression.codec": "snappy",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime SQL settings every job expects (UTC, AQE with 32 MB targets)."""
    for key, value in SESSION_CONF.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def local_session(cores: int | str = "*", shuffle_partitions: int = 8, app: str = "sediment") -> SparkSession:
    """A single-machine session for development and tests, with the UI off."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.driver.memory", "8g")
    )
    for key, value in SESSION_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    ensure_checkpoint_dir(spark)
    return configure(spark)


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder named by ``spark.checkpoint.dir``.

    On a cluster that folder must be set by the deployment (a shared file
    system). Only a local-mode session without one gets a fresh temporary
    folder, since there every task runs on this machine.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return current
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    folder = tempfile.mkdtemp(prefix="sediment-ckpt-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir() or folder


def work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the shared checkpoint folder for one job's written tables."""
    root = ensure_checkpoint_dir(spark)
    if root.startswith("file:"):
        root = root[len("file:") :]
    path = os.path.join(root, "work", f"{purpose}-{uuid.uuid4().hex[:12]}")
    return path
