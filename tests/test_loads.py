"""Loading landed files: gates, replace-by-file, append, landing, first load, views."""

from __future__ import annotations

import gzip
import os
from datetime import date, datetime

from pyspark.sql import functions as F

from eventflow.contract import EVENT_CONTRACT
from eventflow.operators import views
from eventflow.plans.load_jobs import append_files, first_load, land_and_load, replay_files
from eventflow.plans.loads import Gates, gate_and_load
from eventflow.sources.contractfile import contract_from_schema, read_contract, save_contract
from eventflow.sources.eventtable import read_event_table, read_log
from export_fixture import HEADER, csv_file, record

FILES = "path string, content binary, stream_id bigint, ingest_date date"


def files_df(spark, entries):
    return spark.createDataFrame(entries, FILES)


def test_replace_by_file_and_failed_reload(spark, scratch):
    table = f"{scratch}/t"
    a = "raw/stream-7/2024/01/02/events_export.csv"
    b = "raw/stream-7/2024/01/03/events_export.csv"
    good = files_df(spark, [(a, csv_file(record(), record(title="Cart")), 7, date(2024, 1, 2)),
                            (b, csv_file(record()), 7, date(2024, 1, 3))])
    gates = Gates(size=False)
    out = gate_and_load(spark, good, EVENT_CONTRACT, table, gates=gates, log_path=f"{scratch}/log")
    assert {r.path: (r.status, r.n_rows) for r in out.verdicts.collect()} == {a: ("OK", 2), b: ("OK", 1)}
    assert read_event_table(spark, table).count() == 3
    gate_and_load(spark, good, EVENT_CONTRACT, table, gates=gates)
    assert read_event_table(spark, table).count() == 3
    # The same file, now with text in an integer column: it fails and keeps its old rows.
    bad = files_df(spark, [(a, csv_file(record(event_date="x")), 7, date(2024, 1, 2))])
    out = gate_and_load(spark, bad, EVENT_CONTRACT, table, gates=gates)
    assert [r.status for r in out.verdicts.collect()] == ["ERROR"]
    assert read_event_table(spark, table).count() == 3
    steps = {(r.step, r.severity) for r in read_log(spark, f"{scratch}/log").collect()}
    assert ("load", "INFO") in steps and ("header", "INFO") in steps


def test_header_and_size_gates(spark, scratch):
    swapped = HEADER.replace("event_date,event_timestamp", "event_timestamp,event_date")
    rows = [("raw/stream-7/2024/01/02/events_export.csv", csv_file(record(), header=swapped), 7, date(2024, 1, 2)),
            ("raw/stream-7/2024/01/03/events_export.csv", csv_file(record(), header=HEADER + ","), 7,
             date(2024, 1, 3)),
            ("raw/stream-7/2024/01/04/events_export.csv", csv_file(*[record()] * 3), 7, date(2024, 1, 4))]
    sizes = spark.createDataFrame([(7, date(2024, 1, 3), 100)], "stream_id bigint, ingest_date date, size_bytes bigint")
    out = gate_and_load(spark, files_df(spark, rows), EVENT_CONTRACT, f"{scratch}/t", sizes=sizes)
    got = {r.ingest_date.day: (r.header_format, r.header_contract, r.size_delta, r.status)
           for r in out.verdicts.collect()}
    assert got[2][:2] == ("OK", "ERROR") and got[2][3] == "ERROR"
    assert got[3][:2] == ("ERROR", None)
    assert got[4][2] == "ERROR" and got[4][3] == "ERROR"
    assert read_event_table(spark, f"{scratch}/t").count() == 0


def test_append_doubles_and_replay_does_not(spark, scratch):
    path = "raw/stream-7/2024/01/02/events_export.csv"
    files = spark.createDataFrame([(path, csv_file(record(), record()))], "path string, content binary")
    for _ in range(2):
        append_files(spark, files, EVENT_CONTRACT, f"{scratch}/appended")
    assert read_event_table(spark, f"{scratch}/appended").count() == 4
    for _ in range(2):
        out = replay_files(spark, files, EVENT_CONTRACT, f"{scratch}/replayed")
    assert [tuple(r) for r in out.collect()] == [(path, date(2024, 1, 2), "OK", 2)]
    assert read_event_table(spark, f"{scratch}/replayed/tables/web_events").count() == 2


def test_land_and_load_actions(spark, scratch):
    drop = "drop/stream-7/events_export.csv"
    landed = "raw/stream-7/2024/01/02/events_export.csv"
    content = csv_file(record(), record())
    requests = spark.createDataFrame([(drop, date(2024, 1, 2)), (drop, date(2024, 1, 3)),
                                      ("drop/stream-9/events_export.csv", date(2024, 1, 3))],
                                     "source_path string, ingest_date date")
    objects = spark.createDataFrame([(drop, len(content), datetime(2024, 1, 3, 5)),
                                     (landed, len(content), datetime(2024, 1, 2, 6))],
                                    "object_path string, size_bytes bigint, updated_at timestamp")
    files = spark.createDataFrame([(drop, content), (landed, content)], "path string, content binary")
    for _ in range(2):
        result, loaded = land_and_load(spark, requests, objects, files, EVENT_CONTRACT, scratch)
        got = {(r.ingest_date.day, r.source_path): (r.action, r.status) for r in result.collect()}
        assert got == {(2, drop): ("skipped", "OK"), (3, drop): ("copied", "OK"),
                       (3, "drop/stream-9/events_export.csv"): ("missing", None)}
        assert loaded.count() == 4
    assert os.path.exists(f"{scratch}/landing/raw/stream-7/2024/01/03/events_export.csv")
    assert read_event_table(spark, f"{scratch}/tables/web_events").count() == 4
    log = read_log(spark, f"{scratch}/run_log")
    assert log.where((F.col("step") == "presence") & (F.col("severity") == "ERROR")).count() == 2


def test_first_load_infers_then_reuses(spark, scratch):
    p1 = "raw/stream-7/2024/01/02/events_export.csv"
    p2 = "raw/stream-7/2024/01/03/events_export.csv"
    files = spark.createDataFrame([(p1, csv_file(record())), (p2, csv_file(record(), "1,2"))],
                                  "path string, content binary")
    got = [tuple(r) for r in first_load(spark, files, scratch).collect()]
    assert got[0] == (1, "event_date", "INTEGER") and got[3] == (4, "event_params", "STRING")
    assert got[4] == (5, "event_previous_timestamp", "STRING") and got[5] == (6, "event_value_in_usd", "FLOAT")
    assert spark.read.parquet(f"{scratch}/tables/web_events").count() == 1
    again = first_load(spark, files.limit(0), scratch)
    assert [tuple(r) for r in again.collect()] == got
    p3 = "raw/stream-7/2024/01/04/events_export.csv"
    later = spark.createDataFrame([(p3, csv_file(record(), record(title="Cart")))], "path string, content binary")
    assert [tuple(r) for r in first_load(spark, later, scratch).collect()] == got
    assert spark.read.parquet(f"{scratch}/tables/web_events").count() == 3


def test_contract_file_round_trip(spark, scratch, sf001):
    pairs = contract_from_schema(spark.read.parquet(f"{sf001}/web_events.parquet").schema)
    assert pairs == EVENT_CONTRACT
    save_contract(pairs, f"{scratch}/c.json")
    got = [(r.ordinal, r.name, r.type, r.mode) for r in read_contract(spark, f"{scratch}/c.json").collect()]
    assert got == [(i + 1, n, t, None) for i, (n, t) in enumerate(EVENT_CONTRACT)]


def test_published_views_follow_later_loads(spark, scratch):
    table = f"{scratch}/t"
    path = "raw/stream-7/2024/01/0{}/events_export.csv"
    gate_and_load(spark, files_df(spark, [(path.format(2), csv_file(record()), 7, date(2024, 1, 2))]),
                  EVENT_CONTRACT, table, gates=Gates(size=False))
    spark.sql(f"CREATE OR REPLACE TEMP VIEW follow_events AS SELECT * FROM parquet.`{table}`")
    views.publish_views(spark, "follow_events", {"daily_kpis": "f_kpis", "page_metrics": "f_pm",
                                                 "top_page_titles": "f_top"})
    assert spark.table("f_pm").count() == 1
    gate_and_load(spark, files_df(spark, [(path.format(3), csv_file(record(title="Cart")), 7, date(2024, 1, 3))]),
                  EVENT_CONTRACT, table, gates=Gates(size=False))
    assert spark.table("f_pm").count() == 2
    assert {tuple(r) for r in spark.table("f_top").collect()} == {("Home", 1, 1), ("Cart", 1, 1)}


def test_sql_views_equal_dataframe_views(spark, sf001):
    spark.sql(f"CREATE OR REPLACE TEMP VIEW eq_events AS SELECT * FROM parquet.`{sf001}/web_events.parquet`")
    views.publish_views(spark, "eq_events", {"daily_kpis": "eq_kpis", "page_metrics": "eq_pm",
                                             "top_page_titles": "eq_top"})
    events = spark.table("eq_events")
    pm = views.page_metrics(events)
    assert sorted(map(tuple, spark.table("eq_pm").collect()), key=str) == sorted(map(tuple, pm.collect()), key=str)
    assert sorted(map(tuple, spark.table("eq_top").collect())) == sorted(map(tuple, views.top_page_titles(pm).collect()))
    assert sorted(map(tuple, spark.table("eq_kpis").collect()), key=str) == \
        sorted(map(tuple, views.daily_kpis(events).collect()), key=str)


def test_listed_targets_left_alone_when_asked(spark, scratch):
    archive = "backups/stream-7/2024-01-02_events_export.csv"
    landed = "raw/stream-7/2024/01/02/events_export.csv"
    content = csv_file(record())
    requests = spark.createDataFrame([(archive, date(2024, 1, 2))], "source_path string, ingest_date date")
    objects = spark.createDataFrame([(archive, len(content), datetime(2024, 1, 3, 5)),
                                     (landed, len(content), datetime(2024, 1, 2, 6))],
                                    "object_path string, size_bytes bigint, updated_at timestamp")
    files = spark.createDataFrame([(archive, content), (landed, content)], "path string, content binary")
    result, loaded = land_and_load(spark, requests, objects, files, EVENT_CONTRACT, scratch, load_listed=False)
    assert [(r.action, r.status) for r in result.collect()] == [("skipped", None)]
    assert loaded.count() == 0


def test_daily_ingest_rerun_replaces(spark, sf001):
    from eventflow.plans import load_jobs
    from eventflow.sources.tables import read_events

    first = load_jobs.ingest_daily(spark, sf001).count()
    table = f"{load_jobs.workspace(spark, sf001, 'ingest_daily')}/tables/web_events"
    after_first = read_event_table(spark, table).count()
    second = load_jobs.ingest_daily(spark, sf001).count()
    assert first == second == after_first == read_event_table(spark, table).count()
    latest = read_events(spark, sf001).agg(F.max("ingest_date")).first()[0]
    assert read_event_table(spark, table).where(F.col("ingest_date") <= F.lit(latest)).count() == 0


def test_backfill_rows_match_its_report(spark, sf001):
    from eventflow.plans import load_jobs

    report = load_jobs.backfill_archives(spark, sf001).collect()
    table = f"{load_jobs.workspace(spark, sf001, 'backfill_archives')}/tables/web_events"
    assert all(r.n_rows == 0 for r in report if r.status == "ERROR")
    assert read_event_table(spark, table).count() == sum(r.n_rows for r in report)
    for r in report:
        assert r.target_path.endswith(r.source_path.rsplit("_", 1)[1])
        assert r.target_path.startswith(f"raw/stream-{r.stream_id}/{r.ingest_date:%Y/%m/%d}/")


def backups(*contents):
    """Invented archives of one stream, one a day from 2 January, as requests, listing and files."""
    paths = [f"backups/stream-7/2024-01-{k:02}_events_export.csv" for k in range(2, 2 + len(contents))]
    days = [date(2024, 1, k) for k in range(2, 2 + len(contents))]
    return paths, days, list(contents)


def load_backups(spark, scratch, paths, days, contents, contract=EVENT_CONTRACT):
    return land_and_load(
        spark, spark.createDataFrame(list(zip(paths, days)), "source_path string, ingest_date date"),
        spark.createDataFrame([(p, len(c), datetime(2024, 1, 9)) for p, c in zip(paths, contents)],
                              "object_path string, size_bytes bigint, updated_at timestamp"),
        spark.createDataFrame(list(zip(paths, contents)), "path string, content binary"), contract, scratch,
        load_listed=False, gzipped_days=True)


def test_archives_load_and_a_changed_source_does_not_replace_the_landed_copy(spark, scratch):
    paths, days, contents = backups(csv_file(record(), record(title="Cart")), csv_file(record(), record(title="Blog")))
    result, loaded = load_backups(spark, scratch, paths, days, contents)
    assert sorted((r.ingest_date, r.status, r.n_rows) for r in result.collect()) == [(d, "OK", 2) for d in days]
    before = sorted(map(str, loaded.collect()))
    assert len(before) == 4
    sizes = [r.message for r in read_log(spark, f"{scratch}/run_log").where("step = 'size'").orderBy("day").collect()]
    assert len(sizes) == 2 and "no file the day before" in sizes[0] and "0.0 % against the day before" in sizes[1]
    changed = [csv_file(record(title="Late"), record(title="Last")) for _ in contents]
    _, loaded = load_backups(spark, scratch, paths, days, changed)
    assert sorted(map(str, loaded.collect())) == before


def test_gzipped_archives_load(spark, scratch):
    paths, days, contents = backups(gzip.compress(csv_file(record(), record(title="Cart"))))
    result, _ = load_backups(spark, scratch, [f"{paths[0]}.gz"], days, contents)
    assert [(r.status, r.n_rows) for r in result.collect()] == [("OK", 2)]


def test_first_run_infers_the_contract_and_later_runs_keep_it(spark, scratch):
    first = record().replace('"42",,', '"42",5,').replace(",42,,", ",42,5,")
    paths, days, contents = backups(csv_file(first), csv_file(first))
    result, loaded = load_backups(spark, scratch, paths[:1], days[:1], contents[:1], contract=None)
    assert [(r.status, r.n_rows) for r in result.collect()] == [("OK", 1)]
    # The invented record has a number where the usual contract has text.
    assert [(r.event_date, r.event_server_timestamp_offset, r.ingest_date) for r in loaded.collect()] == [(20240101, 5, days[0])]
    bad = csv_file(record(event_date="soon"))
    result, _ = load_backups(spark, scratch, paths[1:], days[1:], [bad], contract=None)
    assert [(r.status, r.n_rows) for r in result.collect()] == [("ERROR", 0)]
