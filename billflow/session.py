"""Spark session settings the library relies on.

The billing arithmetic needs ANSI mode (a zero divisor or a failed cast raises
instead of producing NULL) and a UTC session so that instants in the run log
compare the same way everywhere.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

REQUIRED_CONF = {
    "spark.sql.ansi.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
}


def build_session(master: str | None = None, shuffle_partitions: int | None = None,
                  app_name: str = "billflow", extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the library expects.

    Where the jobs run and how wide they shuffle is left to the launch settings unless
    ``master`` or ``shuffle_partitions`` is given.
    """
    builder = SparkSession.builder.appName(app_name)
    if master is not None:
        builder = builder.master(master)
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    builder = (builder
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.execution.arrow.pyspark.enabled", "true"))
    for key, value in {**REQUIRED_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    apply_required_conf(spark)
    return spark


def apply_required_conf(spark: SparkSession) -> None:
    """Set the runtime settings the queries depend on for an existing session."""
    for key, value in REQUIRED_CONF.items():
        spark.conf.set(key, value)


def _is_local(spark: SparkSession) -> bool:
    """Whether driver and executors are one process."""
    master = spark.conf.get("spark.master", "")
    return master.startswith("local") and not master.startswith("local-cluster")


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for lineage cuts and job state.

    This is the folder the cluster names in ``spark.checkpoint.dir``. When a
    session has none (a local session in a test or on a laptop), a fresh local
    folder is created and registered as the checkpoint directory, so later
    checkpoints and workspaces land in the same place. On a cluster a missing setting
    raises, as executors could not read what the others wrote.
    """
    current = spark.conf.get("spark.checkpoint.dir", None)
    try:
        context = spark.sparkContext
    except Exception:
        # Sessions without a local SparkContext handle only expose the conf.
        context = None
    if not current and context is not None:
        current = context.getConf().get("spark.checkpoint.dir", None) or context.getCheckpointDir()
        if not current and not _is_local(spark):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        if not current:
            context.setCheckpointDir(tempfile.mkdtemp(prefix="billflow-"))
            current = context.getCheckpointDir()
    if not current:
        if not _is_local(spark):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        current = tempfile.mkdtemp(prefix="billflow-")
    return current.rstrip("/")


def fresh_workspace(spark: SparkSession, label: str) -> str:
    """A new, unique folder under the shared folder for one job run.

    The folder name ends in a unique tag; ``workspace_tag`` returns it for
    naming the workspace's catalog databases.
    """
    path = f"{shared_dir(spark)}/workspaces/{label}-{uuid.uuid4().hex[:12]}"
    if path.startswith("file:") or "://" not in path and _is_local(spark):
        os.makedirs(path.replace("file:", ""), exist_ok=True)
    return path


def workspace_tag(path: str) -> str:
    """Database-name prefix of a workspace made by ``fresh_workspace``."""
    return "ws_" + path.rstrip("/").rsplit("-", 1)[-1] + "_"
