"""The event store: views that outlive a session, follow loads, and a table mended after repeated appends."""

from __future__ import annotations

import math
from collections import Counter
from datetime import date

import pytest

from eventflow.contract import  table_schema
from eventflow.operators import views
from eventflow.operators.repeats import greatest_common_divisor, repeated_load_factors, with_slices, without_repeated_loads
from eventflow.sources.eventstore import object_counts, open_store, store_events, store_views
from events_fixture import event_row, golden_events
from pyspark.sql import functions as F


def test_a_session_that_knows_only_the_folder(spark, scratch):
    events = golden_events(spark)
    for _ in range(2):  # storing again doubles nothing
        store_events(events, f"{scratch}/web_events")
        store_views(spark, scratch)
    later = spark.newSession()
    assert not later.catalog.tableExists("web_events")
    kinds = open_store(later, scratch)
    assert kinds == {"web_events": "table", "page_metrics": "view", "daily_kpis": "view", "top_page_titles": "view"}
    titles = views.top_page_titles(views.page_metrics(events))
    assert sorted(map(tuple, later.table("top_page_titles").collect())) == sorted(map(tuple, titles.collect()))
    counts = {r.object_name: r.n_rows for r in object_counts(later, kinds).collect()}
    assert counts["web_events"] == 12 and counts["top_page_titles"] == titles.count()


def test_views_are_counted_in_two_passes(spark, scratch):
    def counted(events):
        store_events(events, f"{scratch}/web_events")
        store_views(spark, scratch)
        later = spark.newSession()
        counts = object_counts(later, {name: kind for name, kind in open_store(later, scratch).items() if kind == "view"})
        return {r.object_name: r.n_rows for r in counts.collect()}, counts._jdf.queryExecution().executedPlan().toString()

    got, plan = counted(golden_events(spark))
    assert got == {"page_metrics": 5, "daily_kpis": 3, "top_page_titles": 3}
    assert plan.split("== Initial Plan ==")[0].count("FileScan parquet") == 2  # for the dates, and for the titles of both other views
    got, _ = counted(golden_events(spark).where("event_name IS NULL"))
    assert got == {"page_metrics": 0, "daily_kpis": 1, "top_page_titles": 0}


def test_common_divisors(spark):
    pairs = [(0, 0), (0, 5), (12, 18), (7, 13), (2 ** 62, 2 ** 40), (7540113804746346429, 4660046610375530309)]
    got = spark.createDataFrame(pairs, "a long, b long").select("a", "b", greatest_common_divisor(F.col("a"), F.col("b")).alias("g")).collect()
    assert all(r.g == math.gcd(r.a, r.b) for r in got)


def test_repairs_exchange_each_row_once(spark):
    rows = [event_row(20240101, name, None, user=k, ingest=date(2024, 1, 2), stream_id=7) for name, n in (("a", 6), ("b", 2)) for k in (1.0, 2.0) for _ in range(n)]
    events = spark.createDataFrame(rows, table_schema()).withColumn("source_file", F.lit("raw/one.csv"))
    factors = repeated_load_factors(events)
    for common in (1, 4, 100):  # all rows, some and none are counted first
        kept = without_repeated_loads(events, factors, "source_file", common)
        assert Counter((r.event_name, r.user_pseudo_id) for r in kept.collect()) == {("a", 1.0): 3, ("a", 2.0): 3, ("b", 1.0): 1, ("b", 2.0): 1}
    plan = kept._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("RepartitionByExpression") == 1
    exchanges = [line for line in kept._jdf.queryExecution().executedPlan().toString().splitlines() if "Exchange hashpartitioning" in line]
    assert not any("_slice" in line and "_fp1" in line for line in exchanges)  # the window needs no other exchange


def test_repairs_sort_slices_that_do_not_grow(spark):
    sent = [(day, k) for day, n in ((1, 900), (2, 5), (3, 5), (4, 90)) for k in range(n) for _ in range(2)]  # each row twice
    rows = [event_row(20240101, None if k % 7 == 0 else "a", None, user=float(k), ingest=date(2024, 1, day), stream_id=[7, None][k % 2]) for day, k in sent]
    events = spark.createDataFrame(rows, table_schema()).withColumn("source_file", F.lit(None).cast("string"))
    sliced, n_slices = with_slices(events.withColumn("_fp1", F.xxhash64("user_pseudo_id")), 250)
    held = {r["_slice"]: r for r in sliced.groupBy("_slice").agg(F.count("*").alias("n"), F.count_distinct("ingest_date").alias("days")).collect()}
    assert n_slices == 8 and set(held) == set(range(8))
    assert all(r.n < 350 for r in held.values()) and held[7].days > 1  # a large day fills several, small ones share one
    assert sliced.groupBy("ingest_date", "user_pseudo_id").agg(F.count_distinct("_slice").alias("n")).where("n > 1").isEmpty()
    kept = without_repeated_loads(events, repeated_load_factors(events), "source_file", slice_rows=250)
    assert Counter((r.ingest_date.day, int(r.user_pseudo_id)) for r in kept.collect()) == Counter(set(sent))
    assert "shufflepartitionidpassthrough" in kept._jdf.queryExecution().executedPlan().toString()
    assert without_repeated_loads(events.limit(0), repeated_load_factors(events), "source_file").isEmpty()
