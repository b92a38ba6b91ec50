"""The shared work folder for written tables and checkpoints.

Jobs that must persist an intermediate table (a completed panel, a quarantine
table, a stream's checkpoint) write it under the folder the cluster names in
``spark.checkpoint.dir``, which on a cluster is shared storage that survives the
loss of an executor. Each run writes into a fresh sub-folder, so runs never
overwrite each other and nothing that came from a setting is ever removed.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def _configured_dir(spark: SparkSession) -> str | None:
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    value = sc.getConf().get("spark.checkpoint.dir", None)
    if not value:
        try:
            value = spark.conf.get("spark.checkpoint.dir")
        except Exception:
            value = None
    return value or None


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, setting one only when none is configured.

    A cluster names a shared folder in ``spark.checkpoint.dir``; that setting is
    always used as it is. Only a session without one (a local test) gets a
    fresh folder of its own.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = _configured_dir(spark)
    if not configured:
        configured = tempfile.mkdtemp(prefix="tabsight-ckpt-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def work_root(spark: SparkSession) -> str:
    """Root under which this library writes its own tables."""
    configured = _configured_dir(spark)
    if not configured:
        configured = ensure_checkpoint_dir(spark)
    return configured.rstrip("/") + "/tabsight"


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder path, unique to this call, for the tables of one job run."""
    ensure_checkpoint_dir(spark)
    return f"{work_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"
