"""Session construction and the shared folder that jobs write their tables to."""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: adaptive execution re-plans joins and coalesces small
# shuffle partitions at runtime, and its skew handling splits oversized join partitions.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app: str = "wayfarer", conf: dict | None = None) -> SparkSession:
    """Return a session with the settings above; ``conf`` overrides or adds settings."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for written tables and checkpoints.

    On a cluster this is the folder named by ``spark.checkpoint.dir`` (or set with
    ``SparkContext.setCheckpointDir``), which every executor can reach. A local session
    without one gets a fresh folder of its own; a cluster session without one is an error,
    because a machine-local folder would lose data when an executor goes away.
    """
    sc = spark.sparkContext
    folder = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if folder:
        return folder.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    folder = tempfile.mkdtemp(prefix="wayfarer-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir().rstrip("/")


def materialize(df):
    """Compute ``df`` once and store it in the shared checkpoint folder.

    Used where one intermediate table feeds several branches of a plan: the branches
    read the stored files instead of each recomputing its shuffles, and the stored copy
    survives the loss of the executors that computed it.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def output_path(spark: SparkSession, *parts: str) -> str:
    """A path under the shared folder for a job's output table."""
    return "/".join([shared_dir(spark), "wayfarer", *parts])


def state_path(spark: SparkSession, kind: str, source: str) -> str:
    """Where a job keeps what its next run for the same ``source`` continues from.

    The folder named by ``spark.wayfarer.state.dir`` outlives the session, so a new session
    resumes. Without that setting every run gets a fresh folder and starts anew: old state
    then never mixes with a table that was replaced under the same path.
    """
    folder = spark.conf.get("spark.wayfarer.state.dir", None)
    if not folder:
        return fresh_path(spark, kind)
    return "/".join([folder.rstrip("/"), kind, hashlib.sha1(source.encode()).hexdigest()[:16]])


def fresh_path(spark: SparkSession, *parts: str) -> str:
    """A new, unused path under the shared folder, for one run's output."""
    return output_path(spark, *parts, uuid.uuid4().hex)

