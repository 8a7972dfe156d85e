"""Session settings and shared work folders.

All report dates and hours are UTC, so every job pins the session time zone.
Jobs that write files put them under the cluster's shared checkpoint folder
(``spark.checkpoint.dir``); only a local-mode session without one gets a
private temporary folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def use_utc(spark: SparkSession) -> SparkSession:
    """Pin the session to UTC so date, hour and text renderings are stable."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_root(spark: SparkSession) -> str:
    """The shared folder for written tables and checkpoints.

    Taken from ``spark.checkpoint.dir``. A local session without one gets a
    fresh temporary folder, which is then also set as the checkpoint folder.
    A cluster session without one is an error: a machine-local folder would
    not survive the loss of an executor.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running file-writing jobs")
    root = tempfile.mkdtemp(prefix="railpulse-")
    spark.conf.set("spark.checkpoint.dir", root)
    spark.sparkContext.setCheckpointDir(root)
    return root


def workspace(spark: SparkSession, name: str) -> str:
    """A new, uniquely named folder under the shared root for one run of a job."""
    path = f"{shared_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"
    if "://" not in path:
        os.makedirs(path, exist_ok=True)
    return path
