"""Session settings and shared scratch space.

All event times are UTC, so every job pins the session time zone.  Work
folders (staging tables, stream checkpoints) live under the shared folder
the cluster names in ``spark.checkpoint.dir``.  Only a local session without
that setting gets a private folder; on a cluster, executors could not see it.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def use_utc(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC (dates and hours are UTC by definition)."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Reads ``spark.checkpoint.dir`` and registers it, so that
    ``DataFrame.checkpoint()`` works.  Raises on a cluster without it.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
        raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
    private = tempfile.mkdtemp(prefix="hubpulse-ckpt-")
    sc.setCheckpointDir(private)
    return private


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the checkpoint root for one run's files."""
    root = checkpoint_root(spark)
    path = f"{root}/hubpulse-work/{name}-{uuid.uuid4().hex[:12]}"
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(folder)
    return path
