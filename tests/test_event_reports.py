"""Row-level operators and profiles over the event table."""

from __future__ import annotations

import os

import pytest

from compare import assert_same
from conftest import data_dir
from eventflow.contract import table_schema
from eventflow.operators import browsers, flat, shop
from eventflow.operators import events as ev
from eventflow.plans import reports
from events_fixture import event_row, golden_events, params_cell

EXACT = {n: getattr(ev, n.upper() + "_SQL") for n in [
    "filter_event_name", "filter_param_present", "param_lookup", "json_extract_array",
    "json_extract_scalar", "parse_event_date", "event_date_spread", "partition_row_count",
    "repeated_rows_report", "row_count_gate", "row_level_expectations", "param_key_profile",
    "event_name_variants", "unnest_event_params"]}


EXACT |= {n: getattr(browsers, n.upper() + "_SQL") for n in ["session_summary", "purchase_funnel", "weekly_retention"]}
EXACT |= {"flat_events": flat.FLAT_EVENTS_SQL, "item_sales": shop.ITEM_SALES_SQL,
          "items_bought_together": shop.ITEMS_BOUGHT_TOGETHER_SQL}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(EXACT))
def test_reports_match_duckdb_sql(spark, name, folder):
    d = data_dir(folder)
    if not os.path.isdir(d):
        pytest.skip(f"{d} absent")
    assert_same(getattr(reports, name)(spark, d), EXACT[name], d, ["web_events"])


def test_unnest_positions_and_slots(spark):
    cell = ('{"event_params": [{"key": "a", "value": {"string_value": "x"}},'
            ' {"key": "n", "value": {"int_value": 7, "double_value": 1.5}},'
            ' {"key": "q", "value": {"int_value": "12"}}]}')
    df = spark.createDataFrame([event_row(20240101, "page_view", cell),
                                event_row(20240101, "page_view", params_cell(empty=True)),
                                event_row(20240101, "page_view", None)], table_schema())
    got = [(r.param_index, r.key, r.string_value, r.int_value, r.double_value)
           for r in ev.unnest_event_params(df).orderBy("param_index").collect()]
    assert got == [(0, "a", "x", None, None), (1, "n", None, 7, 1.5), (2, "q", None, None, None)]


def test_repeated_rows_counts_exact_copies(spark):
    rows = golden_events(spark).collect()
    df = spark.createDataFrame(rows + rows[:3], table_schema())
    (r,) = ev.repeated_rows_report(df).collect()
    assert (r.n_rows, r.n_distinct, r.n_repeated) == (15, 12, 3)


def test_fingerprint_tells_null_positions_apart(spark):
    # Invented rows: the same text in different columns, the other column null.
    rows = [event_row(20240101, None, None, user_id="x"), event_row(20240101, "x", None),
            event_row(20240101, "x", None), event_row(20240101, None, None, value=-0.0),
            event_row(20240101, None, None, value=0.0)]
    (r,) = ev.repeated_rows_report(spark.createDataFrame(rows, table_schema())).collect()
    assert (r.n_rows, r.n_distinct, r.n_repeated) == (5, 3, 2)


def test_a_row_with_text_after_its_parameters_fails_expectations(spark):
    good = params_cell("Home")
    rows = [event_row(20210127, "page_view", p, user=1.0, event_timestamp=1) for p in (good, good + " junk", good + ", " + good, "[]", "")]
    (got,) = ev.row_level_expectations(spark.createDataFrame(rows, table_schema())).collect()
    assert (got.n_rows, got.n_failed) == (5, 4)
