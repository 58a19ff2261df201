"""Session settings and the shared folder that jobs write to.

Jobs write their tables and streaming checkpoints under the folder named by
``spark.checkpoint.dir``, which on a cluster is shared storage every executor
can reach. Only a local-mode session without that setting gets a fresh
temporary folder, so tests and single-machine runs work unchanged.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the jobs are designed for: UTC dates; ANSI casts so malformed text
# fails loudly unless a rule handles it; no broadcast planned from estimated
# sizes (an estimate of an aggregate is no bound on it), while adaptive
# execution may still broadcast a side after measuring its shuffle output, and
# splits skewed partitions.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "64MB",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def build_session(master: str | None = None, app_name: str = "strata", **conf: str) -> SparkSession:
    """Create or reuse a session with :data:`RECOMMENDED_CONF` plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for tables and checkpoints: ``spark.checkpoint.dir``.

    When the setting is missing and the session runs in local mode, a new
    temporary folder is created and set; on a cluster a missing setting is an
    error, since a machine-local folder would lose data with its executor.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs")
    folder = tempfile.mkdtemp(prefix="strata-")
    spark.conf.set("spark.checkpoint.dir", folder)
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def new_run_folder(spark: SparkSession, label: str) -> str:
    """A new, unique folder under :func:`shared_dir` for one job run."""
    return os.path.join(shared_dir(spark), "strata", f"{label}-{uuid.uuid4().hex[:12]}")
