"""Session-level helpers: where a job may write."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared folder named by ``spark.checkpoint.dir``.

    The setting is read from the session.  Only a local-mode session without
    the setting gets a fresh folder of its own; a cluster session must name a
    shared folder, since executors cannot see a machine-local one.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise ValueError(
            "spark.checkpoint.dir is not set; name a folder that every executor can reach"
        )
    root = tempfile.mkdtemp(prefix="fxmart-")
    spark.sparkContext.setCheckpointDir(root)
    return root


def run_folder(spark: SparkSession, label: str) -> str:
    """A new folder for one run of a job, under the checkpoint root."""
    return f"{checkpoint_root(spark)}/fxmart/{label}-{uuid.uuid4().hex[:12]}"
