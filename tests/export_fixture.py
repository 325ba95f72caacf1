"""Small export files built by the tests (invented records)."""

from __future__ import annotations

from eventflow.contract import EVENT_COLUMNS

HEADER = ",".join(EVENT_COLUMNS)
LISTING = "object_path string, size_bytes bigint, updated_at timestamp"
CONTENTS = "path string, content binary"


def record(event_date="20240101", name="page_view", title="Home", stream="7", ts="1704067200000000"):
    """One invented export record in contract order (JSON cell quoted, quotes doubled)."""
    params = ('"{\n  ""event_params"": [{""key"": ""page_title"", ""value"": {""string_value"": ""'
              + title + '""}}]\n}"')
    cells = [event_date, ts, name, params, "", "1.5", "42", "", "", "1.5", "", "", "", "", "", "", "", stream,
             "WEB", "", "", "[]"]
    return ",".join(cells)


def csv_file(*records, header=HEADER):
    return (header + "\n" + "\n".join(records) + "\n" * bool(records)).encode("utf-8")


def landed(day, stream=7, packed=False):
    return f"raw/stream-{stream}/2024/01/{day:02d}/events_export.csv{'.gz' if packed else ''}"
