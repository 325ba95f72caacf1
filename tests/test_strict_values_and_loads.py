"""Values that only look right, and files that land late, damaged or emptied. All rows are made up for the tests."""

from __future__ import annotations

import gzip
import os
from datetime import date

from events_fixture import event_row
from test_loads import HEADER, csv_file, files_df, record

from eventflow.contract import EVENT_CONTRACT, table_schema
from eventflow.functions import csvtext
from eventflow.operators import events, views
from eventflow.operators.ranking import lower_median
from eventflow.plans.loads import Gates, gate_and_load
from eventflow.sources.eventtable import read_event_table
from eventflow.streaming.loader import incremental_results, start_incremental_load

NO_SIZES = "stream_id bigint, ingest_date date, size_bytes bigint"


def test_a_passing_file_without_records_clears_its_rows(spark, scratch):
    path, other = (f"raw/stream-{k}/2024/01/02/events_export.csv" for k in (7, 8))
    load = lambda *files: gate_and_load(spark, files_df(spark, files), EVENT_CONTRACT, f"{scratch}/t", gates=Gates(size=False))
    load((path, csv_file(record()), 7, date(2024, 1, 2)), (other, csv_file(record()), 8, date(2024, 1, 2)))
    load((path, (HEADER + "\n").encode(), 7, date(2024, 1, 2)))
    rows = read_event_table(spark, f"{scratch}/t", with_source=True).collect()
    assert [r["source_file"] for r in rows] == [other]


def test_late_files_load_and_damaged_ones_are_logged(spark, scratch):
    def land(day, name, content, age_days=0):
        folder = f"{scratch}/land/raw/stream-7/2024/01/{day}"
        os.makedirs(folder)
        with open(f"{folder}/{name}", "wb") as f:
            f.write(content)
        stat = os.stat(f"{folder}/{name}")
        os.utime(f"{folder}/{name}", (stat.st_atime, stat.st_mtime - 86400 * age_days))

    def run():
        start_incremental_load(spark, f"{scratch}/land", f"{scratch}/work", EVENT_CONTRACT,
                               spark.createDataFrame([], NO_SIZES)).awaitTermination()
        return {r["ingest_date"].day: (r["status"], r["n_rows"]) for r in incremental_results(spark, f"{scratch}/work").collect()}

    land("02", "events_export.csv", csv_file(record()))
    land("03", "events_export.csv.gz", gzip.compress(csv_file(*[record()] * 50))[:-30])
    assert run() == {2: ("OK", 1), 3: ("ERROR", 0)}
    land("04", "events_export.csv", csv_file(record()), age_days=30)
    assert run()[4] == ("OK", 1)


def test_numbers_followed_by_a_line_break_are_text(spark):
    df = spark.createDataFrame([("123\n",), ("123",)], "c string")
    assert [r[0] for r in df.select(df.c.rlike(csvtext.INTEGER_PATTERN)).collect()] == [False, True]
    assert [r[0] for r in df.select(df.c.rlike(csvtext.NUMBER_PATTERN)).collect()] == [False, True]


def test_string_slots_hold_strings_and_cells_hold_one_value(spark):
    cell = '{"event_params": [{"key": "page_title", "value": {"string_value": %s}}]}%s'
    rows = [event_row(20240101, "page_view", cell % x) for x in (('"a"', ""), ("5", ""), ('{"b": 1}', ""), ('"c"', " more"))]
    df = spark.createDataFrame(rows, table_schema())
    assert sorted(str(r["string_value"]) for r in events.unnest_event_params(df).collect()) == ["None", "None", "a"]
    assert "c" not in {r["page_title"] for r in views.page_metrics(df).collect()}


def test_median_does_not_depend_on_reused_exchanges(spark):
    counts = spark.range(200_000).selectExpr("id % 2 AS g", "CAST(pmod(id * 7919, 200003) - 1000 AS double) / 4 AS v", "1L AS _c")
    want = {g: sorted((i * 7919 % 200003 - 1000) / 4 for i in range(g, 200_000, 2))[49_999] for g in (0, 1)}
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        assert {r["g"]: r["median"] for r in lower_median(counts, "g", "v").collect()} == want
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")
