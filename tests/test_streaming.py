"""Streaming views and alerts: two waves of files with a restart equal the batch result."""

from __future__ import annotations

import os
from datetime import date, datetime

from eventflow.contract import table_schema
from eventflow.operators import runlog, views
from eventflow.streaming import logs
from eventflow.streaming import views as sviews
from eventflow.streaming.loader import landed_file_stream
from events_fixture import golden_events


def _two_waves(spark, rows, schema, start, work):
    src = f"{work}/source"
    half = len(rows) // 2
    for wave in (rows[:half], rows[half:]):
        spark.createDataFrame(wave, schema).repartition(3).write.mode("append").parquet(src)
        stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(src)
        start(stream, f"{work}/job").awaitTermination()


def sorted_rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_streaming_kpis_and_titles_equal_batch(spark, scratch):
    rows = golden_events(spark).collect()
    rows = rows + rows[:4]   # repeated rows count each time
    schema = table_schema()
    batch = spark.createDataFrame(rows, schema)
    _two_waves(spark, rows, schema, sviews.start_daily_kpis, f"{scratch}/kpis")
    assert sorted_rows(sviews.daily_kpis(spark, f"{scratch}/kpis/job")) == sorted_rows(views.daily_kpis_exact(batch))
    _two_waves(spark, rows, schema, sviews.start_page_title_totals, f"{scratch}/titles")
    assert sorted_rows(sviews.page_title_totals(spark, f"{scratch}/titles/job")) == \
        sorted_rows(views.page_view_totals(views.page_metrics(batch)))


def test_streaming_kpi_snapshots_equal_batch(spark, scratch):
    rows = golden_events(spark).collect()
    schema = table_schema()
    want = sorted_rows(views.daily_kpis_exact(spark.createDataFrame(rows, schema)))
    for every in (1, 2):
        work = f"{scratch}/snap{every}"
        _two_waves(spark, rows, schema,
                   lambda stream, job: sviews.start_daily_kpis(stream, job, snapshot_every=every), work)
        assert sviews.latest_snapshot(spark, f"{work}/job") is not None
        assert sorted_rows(sviews.daily_kpis(spark, f"{work}/job")) == want


def test_streaming_alerts_emit_each_entry_once(spark, scratch):
    # Invented log entries, one delivered twice, one of another component.
    entries = [("r1", datetime(2024, 1, 1, 6, 0, s), date(2024, 1, 1), comp, "size", sev, f"m{s}")
               for s, comp, sev in [(1, "ingest", "ERROR"), (2, "ingest", "INFO"), (3, "replay", "ERROR"),
                                    (4, "ingest", "WARNING"), (5, "ingest", "ERROR")]]
    entries.append(entries[0])
    schema = spark.createDataFrame([], runlog.LOG_SCHEMA).schema
    _two_waves(spark, entries, schema, logs.start_log_alerts, f"{scratch}/alerts")
    got = sorted_rows(logs.log_alerts(spark, f"{scratch}/alerts/job"))
    want = sorted_rows(runlog.log_alert_filter(spark.createDataFrame(entries, schema)))
    assert got == want and len(got) == 3


def test_many_small_files_land_in_one_batch(spark, scratch):
    for k in range(70):
        folder = os.path.join(scratch, f"raw/stream-{k}/2024/01/02")
        os.makedirs(folder)
        with open(f"{folder}/events_export.csv", "w") as out:
            out.write("a,b\n1,2\n")
    sizes = []
    stream = landed_file_stream(spark, scratch).writeStream.foreachBatch(lambda batch, _: sizes.append(batch.count()))
    stream.option("checkpointLocation", f"{scratch}/job").trigger(availableNow=True).start().awaitTermination()
    assert sizes == [70]
