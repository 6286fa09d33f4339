"""Session helpers: a local session for development and a shared work folder.

Jobs that write side tables (quarantine, model tables, stream sinks and their
progress) keep them under the folder the cluster names in
``spark.checkpoint.dir``; that folder is shared by every executor and
survives the loss of any one of them.
"""

from __future__ import annotations

import os
import tempfile
import uuid
import zlib

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "segmint") -> SparkSession:
    """A local session with the settings the jobs are designed for."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "8g")
    )
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint dir).  Only
    a local-mode session without one gets a fresh folder of its own; a cluster
    session without a shared folder is an error, because a machine-local
    folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if root:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(root)
        return sc.getCheckpointDir() or root
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    root = tempfile.mkdtemp(prefix="segmint-ckpt-")
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir() or root


def work_dir(spark: SparkSession, *parts: str) -> str:
    """A fresh folder for one job run under the shared checkpoint folder."""
    root = checkpoint_root(spark)
    return os.path.join(root, "segmint-work", *parts, uuid.uuid4().hex[:12])


def output_dir(spark: SparkSession, job: str, source: str) -> str:
    """The lasting folder of a job's output tables for the input folder ``source``.

    It is the same on every call, so a rerun replaces the output and other jobs
    find it.
    """
    checkpoint_root(spark)
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    return os.path.join(root, "segmint", job, f"{zlib.crc32(os.path.normpath(source).encode()):08x}")
