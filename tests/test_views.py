"""The three views and the reports built from their pieces."""

from __future__ import annotations

import os
from datetime import date

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from compare import assert_same
from conftest import data_dir
from eventflow.contract import table_schema
from eventflow.operators import events as ev
from eventflow.operators import views
from eventflow.plans import reports
from events_fixture import event_row, golden_events, params_cell


def test_daily_kpis_golden(spark):
    got = {r.event_date: tuple(r)[1:] for r in views.daily_kpis(golden_events(spark)).collect()}
    assert got == {date(2021, 1, 27): (4, 3, 10.0), date(2021, 1, 28): (4, 3, 0.0), None: (0, 0, 7.0)}


def test_published_daily_kpis_read_only_what_is_asked(spark):
    golden_events(spark).createOrReplaceTempView("golden_events")
    views.publish_views(spark, "golden_events", names={"daily_kpis": "golden_kpis"}, only=("daily_kpis",))
    kpis = spark.table("golden_kpis")
    assert {tuple(r) for r in kpis.collect()} == {(date(2021, 1, 27), 4, 3, 10.0), (date(2021, 1, 28), 4, 3, 0.0), (None, 0, 0, 7.0)}
    assert "Join" not in kpis.select("page_views")._jdf.queryExecution().optimizedPlan().toString()


def test_daily_kpis_exact_lower_median(spark):
    rows = [event_row(20240101, "purchase", None, float(v), 1.0) for v in (4, 1, 3, 2)]
    rows.append(event_row(20240102, "purchase", None, None, 1.0))
    df = spark.createDataFrame(rows, table_schema())
    got = {r.event_date: r.median_value_usd for r in views.daily_kpis_exact(df).collect()}
    assert got == {date(2024, 1, 1): 2.0, date(2024, 1, 2): 0.0}


def test_page_metrics_golden(spark):
    got = sorted((r.event_date, r.page_title, r.page_view_count)
                 for r in views.page_metrics(golden_events(spark)).collect())
    assert got == sorted([(date(2021, 1, 27), "Home", 1), (date(2021, 1, 27), "Home", 1),
                          (date(2021, 1, 27), "Cart", 1), (date(2021, 1, 28), "Cart", 1),
                          (date(2021, 1, 28), "", 1)])


def test_top_page_titles_golden(spark):
    got = {tuple(r) for r in views.top_page_titles(views.page_metrics(golden_events(spark))).collect()}
    assert got == {("Home", 2, 1), ("Cart", 2, 1), ("", 1, 3)}


def test_top_titles_cut_keeps_ties(spark):
    pm = views.page_metrics(golden_events(spark))
    assert {r.page_title for r in views.top_page_titles(pm, max_rank=1).collect()} == {"Home", "Cart"}
    assert [r.page_title for r in views.top_titles_preview(pm, n=2).collect()] == ["Cart", "Home"]


def test_duplicate_title_fails(spark):
    cell = '{"event_params": [{"key": "page_title", "value": {"string_value": "A"}},' \
           ' {"key": "page_title", "value": {"string_value": "B"}}]}'
    df = spark.createDataFrame([event_row(20240101, "page_view", cell)], table_schema())
    with pytest.raises(PySparkException):
        views.page_metrics(df).collect()


def test_impossible_date_fails(spark):
    df = spark.createDataFrame([event_row(20210230, "page_view", None)], table_schema())
    with pytest.raises(PySparkException):
        views.daily_kpis(df).collect()


def test_malformed_and_bare_params_give_no_title(spark):
    rows = [event_row(20240101, "page_view", params_cell("A")[:-10]),
            event_row(20240101, "page_view", params_cell("A", bare=True)),
            event_row(20240101, "page_view", "{'event_params': []}")]
    df = spark.createDataFrame(rows, table_schema())
    assert views.page_metrics(df).count() == 0
    arr = ev.json_extract_array(df).collect()
    assert [r.n_params for r in arr] == [None, None, None]


def test_title_is_parsed_once(spark):
    plan = views.page_metrics(golden_events(spark))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("from_json") == 1


def test_event_name_pushed_into_scan(spark, sf001):
    plan = reports.page_metrics(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(event_name), EqualTo(event_name,page_view)]" in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


EXACT = {
    "page_metrics": views.PAGE_METRICS_SQL,
    "page_view_totals": views.PAGE_VIEW_TOTALS_SQL,
    "top_page_titles": views.TOP_PAGE_TITLES_SQL,
    "top_page_titles_k": views.TOP_PAGE_TITLES_K_SQL,
    "preview_limit": views.PREVIEW_LIMIT_SQL,
    "daily_top_page_titles": views.DAILY_TOP_PAGE_TITLES_SQL,
    "daily_page_views": views.DAILY_PAGE_VIEWS_SQL,
    "daily_active_users": views.DAILY_ACTIVE_USERS_SQL,
    "daily_kpis_exact": views.DAILY_KPIS_EXACT_SQL,
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(EXACT))
def test_views_match_duckdb_sql(spark, name, folder):
    d = data_dir(folder)
    if not os.path.isdir(d):
        pytest.skip(f"{d} absent")
    assert_same(getattr(reports, name)(spark, d), EXACT[name], d, ["web_events"])


def test_approximate_kpis_within_tolerance(spark):
    d = data_dir("odd")
    events = reports.read_events(spark, d)
    exact = {r.event_date: r for r in views.daily_kpis_exact(events).collect()}
    approx = views.daily_kpis(events).collect()
    dau = {r.event_date: r.active_users for r in views.approx_daily_active_users(events).collect()}
    assert len(approx) == len(exact) == len(dau)
    for r in approx:
        e = exact[r.event_date]
        assert (r.page_views, r.active_users) == (e.page_views, e.active_users)
        assert abs(dau[r.event_date] - e.active_users) <= -(-5 * e.active_users // 100)
    values = events.where(F.col("event_value_in_usd").isNotNull()).groupBy("event_date") \
        .agg(F.collect_list("event_value_in_usd").alias("v")).collect()
    by_day = {r.event_date: sorted(r.v) for r in values}
    for r in approx:
        raw = [k for k in by_day if (k is None and r.event_date is None) or
               (k is not None and r.event_date is not None and str(k) == r.event_date.strftime("%Y%m%d"))]
        vals = by_day[raw[0]] if raw else []
        if not vals:
            assert r.median_value_usd == 0.0
            continue
        n, k = len(vals), -(-len(vals) // 2)
        assert r.median_value_usd in vals
        assert sum(v <= r.median_value_usd for v in vals) >= k - 0.01 * n
        assert sum(v >= r.median_value_usd for v in vals) >= n - k + 1 - 0.01 * n


def test_lower_median_of_a_large_group_over_blocks(spark):
    # Invented values: one date with 2001 values in shuffled order, repeats included, one small date.
    import random

    rng = random.Random(7)
    big = [float(v) for v in range(2001)] + [5.0] * 30
    rng.shuffle(big)
    rows = [event_row(20240101, "purchase", None, v, 1.0) for v in big]
    rows += [event_row(20240102, "purchase", None, v, 1.0) for v in (3.0, 1.0, 2.0)]
    rows.append(event_row(None, "purchase", None, 9.0, 1.0))
    med = {r.event_date: r.median_value_usd for r in views.daily_lower_median(
        spark.createDataFrame(rows, table_schema()).repartition(5)).collect()}
    ordered = sorted(big)
    assert med == {20240101: ordered[-(-len(ordered) // 2) - 1], 20240102: 2.0, None: 9.0}
