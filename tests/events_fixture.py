"""Small event tables built by the tests (invented rows with the odd cases)."""

from __future__ import annotations

import json
from datetime import date

from eventflow.contract import TABLE_COLUMNS, table_schema


def params_cell(title=None, *, absent=False, empty=False, json_null=False, bare=False):
    """An event_params cell with an optional page_title entry."""
    if empty:
        entries = []
    elif absent:
        entries = [{"key": "page_location", "value": {"string_value": "https://x.example/"}}]
    else:
        entries = [{"key": "page_title", "value": {
            "string_value": None if json_null else title, "int_value": None,
            "float_value": None, "double_value": None}}]
    if bare:
        return json.dumps(entries)
    return json.dumps({"event_params": entries}, indent=2)


def event_row(event_date, event_name, params, value=None, user=None, ingest=date(2021, 1, 29), **extra):
    row = {c: None for c in TABLE_COLUMNS}
    row.update(event_date=event_date, event_name=event_name, event_params=params,
               event_value_in_usd=value, user_pseudo_id=user, ingest_date=ingest, **extra)
    return tuple(row[c] for c in TABLE_COLUMNS)


def golden_events(spark):
    """Twelve rows: names differing in case, titles missing, empty, JSON null, null dates."""
    rows = [
        event_row(20210127, "page_view", params_cell("Home"), None, 1.5),
        event_row(20210127, "page_view", params_cell("Home"), None, 2.5),
        event_row(20210127, "page_view", params_cell("Cart"), None, 1.5),
        event_row(20210127, "page_view", params_cell(empty=True), None, None),
        event_row(20210127, "purchase", params_cell("Home"), 10.0, 1.5),
        event_row(20210127, "purchase", params_cell(empty=True), 30.0, 3.5),
        event_row(20210128, "page_view", params_cell("Cart"), None, 2.5),
        event_row(20210128, "page_view", params_cell(""), None, 2.5),
        event_row(20210128, "page_view", params_cell(json_null=True), None, 4.5),
        event_row(20210128, "page_view", None, None, 4.5),
        event_row(20210128, "Page_View", params_cell("Home"), None, 5.5),
        event_row(None, None, None, 7.0, None),
    ]
    return spark.createDataFrame(rows, table_schema())
