"""Loads that begin without a contract, sizes of gzipped files, and what a run logs."""

from __future__ import annotations

import gzip
from datetime import date, datetime

from eventflow.contract import EVENT_COLUMNS, EVENT_CONTRACT, table_schema
from eventflow.operators import runlog
from eventflow.plans.contract_loads import load_by_position, load_from_scratch
from eventflow.plans.load_jobs import land_and_load
from eventflow.plans.loads import day_sizes
from eventflow.sources.eventstore import store_events
from eventflow.sources.eventtable import read_event_table, read_log
from eventflow.contract import contract_pairs
from eventflow.sources.contractfile import read_contract
from events_fixture import event_row
from export_fixture import CONTENTS, HEADER, LISTING, csv_file, landed, record


def frames(spark, files):
    listing = [(p, len(c), datetime(2024, 1, 9)) for p, c in files]
    return spark.createDataFrame(files, CONTENTS), spark.createDataFrame(listing, LISTING)


def by_day(rows, *columns):
    return {(r.ingest_date.day, r.path.split("/")[1][-1]): tuple(r[c] for c in columns) for r in rows.collect()}


def test_first_day_with_records_sets_the_types(spark, scratch):
    swapped = ",".join([EVENT_COLUMNS[1], EVENT_COLUMNS[0], *EVENT_COLUMNS[2:]])
    files = [(landed(1, 6), csv_file()), (landed(2, 7), csv_file(record(), record(title="Cart"))), (landed(2, 8), csv_file(record(), record() + ",x")),
             (landed(2, 9), csv_file(record(), header=swapped)), (landed(2, 3), csv_file(record())),
             (landed(3, 5, packed=True), gzip.compress(csv_file(record(), record(title="Blog")))), (landed(3, 4), csv_file(record(), record(event_date="soon"))),
             (landed(3, 3), csv_file(*[record()] * 9)), (landed(4, 2), csv_file()), (landed(4, 1), b"")]
    contents, listing = frames(spark, files)
    got = by_day(load_from_scratch(spark, contents, listing, scratch), "types_from", "status", "n_rows")
    failed = ("contract", "ERROR", 0)
    assert got == {(1, "6"): (None, "ERROR", 0), (2, "7"): ("data", "OK", 2), (2, "8"): ("data", "ERROR", 0), (2, "9"): ("data", "ERROR", 0),
                   (2, "3"): ("data", "OK", 1), (3, "5"): ("contract", "OK", 2), (3, "4"): failed, (3, "3"): failed,
                   (4, "2"): ("contract", "OK", 0), (4, "1"): failed}


def test_later_runs_keep_the_saved_contract(spark, scratch):
    contents, listing = frames(spark, [(landed(2), csv_file(record()))])
    assert by_day(load_from_scratch(spark, contents, listing, scratch), "types_from", "status") == {(2, "7"): ("data", "OK")}
    saved = contract_pairs(read_contract(spark, f"{scratch}/contract.json"))
    assert [n for n, _ in saved] == EVENT_COLUMNS and dict(saved)["event_date"] == "INTEGER" and dict(saved)["user_id"] == "STRING"
    contents, listing = frames(spark, [(landed(3), csv_file(record(event_date="soon"))), (landed(4), csv_file(record()))])
    got = by_day(load_from_scratch(spark, contents, listing, scratch), "types_from", "status")
    assert got == {(3, "7"): ("contract", "ERROR"), (4, "7"): ("contract", "OK")}
    assert read_event_table(spark, f"{scratch}/tables/web_events", contract=saved).count() == 2


def test_no_records_at_all(spark, scratch):
    contents, listing = frames(spark, [(landed(2), csv_file()), (landed(3), b"")])
    assert set(by_day(load_from_scratch(spark, contents, listing, scratch), "types_from", "status", "n_rows").values()) == {(None, "ERROR", 0)}


def test_without_a_contract_the_tables_columns_count(spark, scratch, caplog):
    table = f"{scratch}/tables/web_events"
    store_events(spark.createDataFrame([event_row(20240101, "page_view", None)], table_schema()), table)
    renamed = HEADER.replace("event_date", "EVENT_DAY")
    files = [(landed(1), csv_file(record(), header=renamed)), (landed(2), csv_file()), (landed(3), csv_file(record(), record(event_date="x"))),
             (landed(4), csv_file(record(), header=HEADER + ","))]
    got = load_by_position(spark, frames(spark, files)[0], scratch)
    assert by_day(got, "status", "n_rows") == {(1, "7"): ("OK", 1), (2, "7"): ("OK", 0), (3, "7"): ("ERROR", 0), (4, "7"): ("ERROR", 0)}
    assert read_event_table(spark, table).count() == 2
    warned = read_log(spark, f"{scratch}/run_log").where("severity = 'WARNING' AND step = 'start'").collect()
    assert len(warned) == 1 and "No contract" in warned[0].message and "No contract" in caplog.text


def test_sizes_are_of_unpacked_files_and_plain_ones_come_first(spark):
    files = [(landed(1, packed=True), gzip.compress(b"x" * 5000)), (landed(2, packed=True), gzip.compress(b"y" * 70)), (landed(2), b"z" * 30)]
    contents, _ = frames(spark, files)
    listing = [(p, len(c), None) for p, c in files] + [(landed(3), 44, None), (landed(4).upper(), 1, None)]
    got = day_sizes(spark.createDataFrame(listing, LISTING), contents).collect()
    assert {(r.ingest_date.day, r.size_bytes) for r in got} == {(1, 5000), (2, 30), (3, 44)}


def test_run_entries_stop_at_a_requests_first_error(spark, scratch):
    drops = {s: f"drop/stream-{s}/events_export.csv" for s in range(1, 6)}
    files = [(drops[1], csv_file(record())), (drops[2], b"no header"), (drops[3], csv_file(record())), (drops[4], csv_file(record(event_date="x"))),
             (landed(1, 3), csv_file(*[record()] * 3))]
    contents, listing = frames(spark, files)
    requests = spark.createDataFrame([(p, date(2024, 1, 2)) for p in drops.values()] * 2, "source_path string, ingest_date date")
    result, _ = land_and_load(spark, requests, listing, contents, EVENT_CONTRACT, scratch)
    got = {}
    for r in runlog.request_entries(result).collect():
        got.setdefault(int(r.path.split("/")[1][-1]), {})[r.step] = (r.severity, r.n_rows)
    ok = ("INFO", None)
    assert got == {1: {"land": ok, "header": ok, "size": ok, "load": ("INFO", 1)}, 2: {"land": ok, "header": ("ERROR", None)},
                   3: {"land": ok, "header": ok, "size": ("ERROR", None)}, 4: {"land": ok, "header": ok, "size": ok, "load": ("ERROR", 0)},
                   5: {"land": ("ERROR", None)}}
    listed = runlog.listing_entries(listing).groupBy("step").count().collect()
    assert {(r["step"], r["count"]) for r in listed} == {("list", len(files)), ("freshness", 1)}
