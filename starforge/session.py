"""Session helpers: a tuned local session and shared scratch folders.

Jobs never pick a machine-local folder on a cluster.  Scratch data (reliable
checkpoints, per-run table stores) lives under the folder named by
``spark.checkpoint.dir``.  Only a ``local[...]`` session without that setting
gets a private temporary folder, which is what tests and laptops need.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(app_name: str = "starforge", master: str = "local[*]",
                  shuffle_partitions: int = 8, driver_memory: str = "8g") -> SparkSession:
    """Create (or reuse) a session configured for the warehouse jobs."""
    return (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", driver_memory)
        .getOrCreate()
    )


def checkpoint_root(spark: SparkSession) -> str:
    """Return the session's shared checkpoint folder, setting one only for local sessions."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
    elif sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="starforge-checkpoints-"))
    else:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors")
    return sc.getCheckpointDir().rstrip("/")


def new_run_folder(spark: SparkSession, label: str) -> str:
    """A fresh folder under the checkpoint root for one run's tables."""
    return f"{checkpoint_root(spark)}/starforge-runs/{label}-{uuid.uuid4().hex[:12]}"
