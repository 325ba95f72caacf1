"""Jobs over the landing area, the load requests and the run log.

Each has the shape ``(spark, tables_dir) -> DataFrame`` and reads the
``bucket_objects`` listing, the ``load_manifest`` requests, the raw
``export_files`` and the ``ingest_log`` tables under ``tables_dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from eventflow.operators import landing, runlog
from eventflow.session import run_dir
from eventflow.sources.objectstore import write_once
from eventflow.sources.tables import read_events, read_table


def _objects(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "bucket_objects")


def _manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "load_manifest")


def _log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "ingest_log")


def _landed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return landing.landed_paths(_objects(spark, tables_dir))


def path_contract_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    return landing.path_contract_check(_objects(spark, tables_dir))


def landing_freshness(spark: SparkSession, tables_dir: str) -> DataFrame:
    return landing.landing_freshness(_objects(spark, tables_dir))


def archive_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return landing.archive_manifest(_objects(spark, tables_dir))


def stale_drop_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    return landing.stale_drop_check(_manifest(spark, tables_dir), _objects(spark, tables_dir))


def landing_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return landing.landing_gaps(_objects(spark, tables_dir))


def previous_day_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return landing.previous_day_lookup(_landed(spark, tables_dir))


def size_delta_gate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return landing.size_delta_gate(_landed(spark, tables_dir))


def source_presence_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    return landing.source_presence_check(_manifest(spark, tables_dir), _objects(spark, tables_dir))


def land_requests(manifest: DataFrame, objects: DataFrame, files: DataFrame, landing_root: str) -> DataFrame:
    """Copy each requested source to its dated target unless the target exists.

    ``files`` holds the source bytes as ``(path, content)``. The copies are
    made here, once, by an action; the returned plan is plain data and can
    be read any number of times without copying again.
    """
    planned = landing.plan_landing(manifest, objects).cache()
    copies = (planned.where(F.col("action") == "copied").select("source_path", "target_path").distinct()
              .join(files.select(F.col("path").alias("source_path"), "content"), "source_path"))
    # Two sources naming one target: one deterministic winner, so the copy is write-once.
    to_copy = landing.latest_request_per_target(copies).select("target_path", "content")
    write_once(to_copy, landing_root).count()
    return planned.select("source_path", "ingest_date", "target_path", "action")


def land_daily_partition(spark: SparkSession, tables_dir: str) -> DataFrame:
    return land_requests(_manifest(spark, tables_dir), _objects(spark, tables_dir),
                         read_table(spark, tables_dir, "export_files"), run_dir(spark, "landing"))


def log_alert_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    return runlog.log_alert_filter(_log(spark, tables_dir), "ingest", "ERROR")


def run_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return runlog.run_metrics(_log(spark, tables_dir))


def run_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return runlog.run_summary(_log(spark, tables_dir))


def load_verification(spark: SparkSession, tables_dir: str) -> DataFrame:
    return runlog.load_verification(read_events(spark, tables_dir), _log(spark, tables_dir))


def recovery_worklist(spark: SparkSession, tables_dir: str) -> DataFrame:
    return runlog.recovery_worklist(read_table(spark, tables_dir, "ingest_log"), read_table(spark, tables_dir, "bucket_objects"))


def load_latency_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    return runlog.load_latency_check(_landed(spark, tables_dir), _log(spark, tables_dir))
