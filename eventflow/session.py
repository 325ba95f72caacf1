"""Session construction and shared-storage settings."""

from __future__ import annotations

import hashlib
import os
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC wall clock, adaptive execution (runtime
# partition coalescing and skew-join splitting), ANSI errors for bad casts.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
}


def build_session(app_name: str = "eventflow", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the package defaults applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs that write tables, landed copies, run logs or stream checkpoints put
    them under this folder, so that every executor (and a restarted driver)
    sees the same files. It must be set by whoever owns the session.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError("spark.checkpoint.dir is not set; jobs that write need a shared folder")
    if path.startswith("file:"):
        path = "/" + path[len("file:"):].lstrip("/")
    return path.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder under the shared folder for one run of ``job``."""
    return f"{shared_dir(spark)}/eventflow/{job}/{uuid.uuid4().hex}"


def workspace(spark: SparkSession, tables_dir: str, job: str) -> str:
    """Stable folder for one job over one input folder, under the shared folder."""
    key = hashlib.sha1(os.path.abspath(tables_dir).encode("utf-8")).hexdigest()[:12]
    return f"{shared_dir(spark)}/eventflow/work/{key}/{job}"
