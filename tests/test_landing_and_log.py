"""Landing area, load requests and run log reports."""

from __future__ import annotations

import os
from datetime import date, datetime

import pytest

from compare import assert_same
from conftest import data_dir
from eventflow.operators import landing, runlog
from eventflow.plans import landing_jobs
from eventflow.sources.objectstore import list_objects, write_once

TABLES = ["bucket_objects", "load_manifest", "ingest_log", "web_events", "export_files"]
EXACT = {**{n: getattr(landing, n.upper() + "_SQL") for n in [
    "path_contract_check", "landing_freshness", "archive_manifest", "stale_drop_check", "landing_gaps",
    "previous_day_lookup", "size_delta_gate", "source_presence_check", "land_daily_partition"]},
         **{n: getattr(runlog, n.upper() + "_SQL") for n in [
             "log_alert_filter", "run_metrics", "run_summary", "load_verification", "load_latency_check", "recovery_worklist"]}}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(EXACT))
def test_matches_duckdb_sql(spark, name, folder):
    d = data_dir(folder)
    if not os.path.isdir(d):
        pytest.skip(f"{d} absent")
    assert_same(getattr(landing_jobs, name)(spark, d), EXACT[name], d, TABLES)


OBJ = "object_path string, size_bytes bigint, updated_at timestamp"


def test_size_gate_bounds(spark):
    def obj(day, size):
        return (f"raw/stream-1/2024/01/{day:02d}/events_export.csv", size, datetime(2024, 1, day, 6))
    sizes = [obj(1, 1000), obj(2, 1200), obj(3, 1441), obj(5, 1000), obj(6, 1051), obj(7, 1000),
             obj(8, 0), obj(9, 0)]
    landed = landing.landed_paths(spark.createDataFrame(sizes, OBJ))
    got = {r.ingest_date.day: (r.prev_bytes, r.status) for r in landing.size_delta_gate(landed).collect()}
    assert got == {1: (1000, "OK"), 2: (1000, "WARNING"), 3: (1200, "ERROR"), 5: (1000, "OK"),
                   6: (1000, "WARNING"), 7: (1051, "OK"), 8: (1000, "ERROR"), 9: (0, "OK")}


def test_path_contract_rejects_odd_paths(spark):
    paths = ["raw/stream-1/2024/02/29/events_export.csv", "raw/stream-1/2024/02/30/events_export.csv",
             "raw/stream-1/2024/2/29/events_export.csv", "raw/stream-1/2024/02/29/EVENTS_EXPORT.CSV",
             "raw/stream-1/2024/02/29/events_export.csv.gz", "raw/stream-1/_tmp/copy-1", "drop/x.csv"]
    df = spark.createDataFrame([(p, 1, datetime(2024, 1, 1)) for p in paths], OBJ)
    got = {r.object_path: (r.status, r.ingest_date) for r in landing.path_contract_check(df).collect()}
    assert got.pop("raw/stream-1/2024/02/29/events_export.csv") == ("OK", date(2024, 2, 29))
    assert "drop/x.csv" not in got and all(v == ("ERROR", None) for v in got.values())


def test_request_targets_and_actions(spark):
    manifest = spark.createDataFrame([
        ("drop/stream-7/events_export.csv", date(2024, 1, 5), datetime(2024, 1, 5, 6)),
        ("drop/stream-7/events_export.csv", date(2024, 1, 5), datetime(2024, 1, 5, 7)),
        ("backups/stream-7/2024-01-04_events_export.csv", date(2024, 1, 4), datetime(2024, 1, 5, 8)),
        ("drop/stream-8/events_export.csv", date(2024, 1, 5), datetime(2024, 1, 5, 6)),
    ], "source_path string, ingest_date date, requested_at timestamp")
    objects = spark.createDataFrame([
        ("drop/stream-7/events_export.csv", 10, datetime(2024, 1, 5, 5)),
        ("backups/stream-7/2024-01-04_events_export.csv", 0, datetime(2024, 1, 5, 5)),
        ("raw/stream-7/2024/01/04/events_export.csv", 10, datetime(2024, 1, 4, 6)),
    ], OBJ)
    got = {(r.source_path, r.target_path, r.action) for r in landing.plan_landing(manifest, objects).collect()}
    assert got == {("drop/stream-7/events_export.csv", "raw/stream-7/2024/01/05/events_export.csv", "copied"),
                   ("backups/stream-7/2024-01-04_events_export.csv",
                    "raw/stream-7/2024/01/04/events_export.csv", "skipped"),
                   ("drop/stream-8/events_export.csv", "raw/stream-8/2024/01/05/events_export.csv", "missing")}


def test_write_once_and_listing(spark, scratch):
    files = spark.createDataFrame([("raw/stream-1/2024/01/01/a.csv", b"abc"),
                                   ("raw/stream-1/_tmp/copy-1", b""),
                                   ("top.txt", b"x")], "target_path string, content binary")
    first = {r.target_path: r.written for r in write_once(files, scratch).collect()}
    again = {r.target_path: r.written for r in write_once(files, scratch).collect()}
    assert all(first.values()) and not any(again.values())
    listed = {r.object_path: r.size_bytes for r in list_objects(spark, scratch).collect()}
    assert listed == {"raw/stream-1/2024/01/01/a.csv": 3, "raw/stream-1/_tmp/copy-1": 0, "top.txt": 1}


def test_severity_order_not_text(spark):
    log = spark.createDataFrame([
        ("r1", datetime(2024, 1, 1, 6), date(2024, 1, 1), "ingest", "size", "WARNING", "m"),
        ("r1", datetime(2024, 1, 1, 6), date(2024, 1, 1), "ingest", "size", "ERROR", "m"),
        ("r2", datetime(2024, 1, 1, 6), date(2024, 1, 1), "replay", "size", "ERROR", "m"),
        ("r3", datetime(2024, 1, 1, 6), date(2024, 1, 1), "ingest", "size", "INFO", "m"),
    ], runlog.LOG_SCHEMA)
    assert [r.run_id for r in runlog.log_alert_filter(log, "ingest", "WARNING").orderBy("severity").collect()] \
        == ["r1", "r1"]
    worst = {r.run_id: r.worst_severity for r in runlog.run_summary(log).collect()}
    assert worst == {"r1": "ERROR", "r2": "ERROR", "r3": "INFO"}


def test_dated_path_has_prefix_date_and_name(spark):
    from pyspark.sql import functions as F

    from eventflow.functions.dates import dated_path

    df = spark.createDataFrame([("raw", date(2024, 1, 5), "events_export.csv")], "p string, d date, f string")
    (path,) = df.select(dated_path("p", "d", "f")).first()
    assert path == "raw/2024/01/05/events_export.csv" and len(path.split("/")) == 5
    (nested,) = df.select(dated_path(F.lit("raw/stream-7"), "d", "f")).first()
    assert nested == "raw/stream-7/2024/01/05/events_export.csv"


def test_recovery_is_a_later_load_of_the_same_stream_and_day(spark):
    at = lambda hour: datetime(2024, 1, 9, hour)
    entries = []
    for run, day, hour, severity, message in [
            ("a", 1, 6, "ERROR", "Header of raw/stream-7/x"), ("a", 1, 5, "INFO", "Loaded 5 rows from x into t"), ("b", 1, 7, "ERROR", "stream 7 failed"),
            ("c", 1, 8, "INFO", "Loaded 9 rows from raw/stream-7/x into t"), ("c", 1, 9, "INFO", "Loaded 9 rows from raw/stream-7/x into t"),
            ("d", 2, 6, "ERROR", "stream 7"), ("e", 2, 9, "INFO", "Loaded 9 rows from raw/stream-8/x into t"), ("f", 3, 6, "ERROR", "stream 7"),
            ("g", 4, 6, "ERROR", "no name")]:
        entries += [(run, at(hour), date(2024, 1, day), "ingest", "load", severity, message)] * 2
    log = spark.createDataFrame(entries, runlog.LOG_SCHEMA)
    objects = spark.createDataFrame([("raw/stream-7/2024/01/02/events_export.csv.gz", 1, at(1)), ("backups/stream-7/2024-01-02_events_export.csv", 1, at(1)),
                                     ("backups/stream-7/2024-01-03_events_export.csv", 1, at(1))], OBJ)
    got = {(r.stream_id, r.day.day): (r.failed_runs, r.failed_at, r.recovered_at, r.action) for r in runlog.recovery_worklist(log, objects).collect()}
    assert got == {(7, 1): (2, at(6), at(8), None), (7, 2): (1, at(6), None, "replay"), (7, 3): (1, at(6), None, "backfill"),
                   (None, 4): (1, at(6), None, "none")}
