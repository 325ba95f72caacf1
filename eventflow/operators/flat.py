"""The event table as flat, typed columns, so that analyses need no JSON parsing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from eventflow.functions.dates import parse_event_date
from eventflow.functions.params import SLOT_TYPES, param_array, param_matches, variant_scalar

# Column, parameter key and value slot.
PARAMETERS = [
    ("page_title", "page_title", "string_value"),
    ("page_location", "page_location", "string_value"),
    ("page_referrer", "page_referrer", "string_value"),
    ("session_id", "ga_session_id", "int_value"),
    ("session_number", "ga_session_number", "int_value"),
    ("engagement_ms", "engagement_time_msec", "int_value"),
]
# Column, JSON column and path of its value there.
RECORD_VALUES = [
    ("country", "geo", "$.geo.country"),
    ("city", "geo", "$.geo.city"),
    ("device_category", "device", "$.device.category"),
    ("browser", "device", "$.device.web_info.browser"),
    ("traffic_name", "traffic_source", "$.traffic_source.name"),
    ("traffic_medium", "traffic_source", "$.traffic_source.medium"),
    ("traffic_source", "traffic_source", "$.traffic_source.source"),
]
UNCHANGED = ["event_name", "user_id", "user_pseudo_id", "stream_id", "event_value_in_usd", "ingest_date"]


def string_slot(value: Column) -> Column:
    """A value read as a variant: its text if it is a JSON string, else null."""
    return F.when(F.schema_of_variant(value) == "STRING", F.try_variant_get(value, "$", "string"))


def flat_events(events: DataFrame) -> DataFrame:
    """One row per event, repeated ones included: dates, times, parameters and nested values as columns of their own.

    Each JSON cell is parsed once. An impossible event date fails the job; a
    parameter or value that is absent, or of another type, gives null.
    """
    slots = {**SLOT_TYPES, "string_value": "variant"}  # as text, a number would pass for a string
    params = param_array("event_params", slots=("string_value", "int_value"), slot_types=slots)
    records = sorted({column for _, column, _ in RECORD_VALUES})
    parsed = events.select("event_date", "event_timestamp", *UNCHANGED, F.inline(F.array(F.struct(
        params.alias("parsed_params"), *[F.try_parse_json(c).alias(f"parsed_{c}") for c in records]))))

    def parameter(key: str, slot: str) -> Column:
        value = F.get(param_matches(F.col("parsed_params"), key), 0).getField("value").getField(slot)
        return string_slot(value) if slot == "string_value" else value

    return parsed.select(
        parse_event_date("event_date").alias("event_date"), F.timestamp_micros("event_timestamp").alias("event_time"), *UNCHANGED,
        *[parameter(key, slot).alias(name) for name, key, slot in PARAMETERS],
        *[variant_scalar(F.col(f"parsed_{column}"), path).alias(name) for name, column, path in RECORD_VALUES])


def _duck_parameter(key: str, slot: str) -> str:
    entry = f"list_filter(params, lambda e: json_extract_string(e, '$.key') = '{key}')[1]"
    if slot == "string_value":
        return f"CASE WHEN json_type({entry}, '$.value.string_value') = 'VARCHAR' THEN {entry} ->> '$.value.string_value' END"
    return f"CASE WHEN json_type({entry}, '$.value.{slot}') IN ('BIGINT', 'UBIGINT') THEN CAST({entry} ->> '$.value.{slot}' AS BIGINT) END"


def _duck_value(column: str, path: str) -> str:
    return (f"CASE WHEN json_valid({column}) THEN CASE WHEN json_type({column}, '{path}') "
            f"NOT IN ('OBJECT', 'ARRAY', 'NULL') THEN {column} ->> '{path}' END END")


# DuckDB SQL for the flat table; the tests compare.
FLAT_EVENTS_SQL = f"""
SELECT CAST(strptime(CAST(event_date AS VARCHAR), '%Y%m%d') AS DATE) AS event_date, make_timestamptz(event_timestamp) AS event_time,
       {", ".join(UNCHANGED)},
       {", ".join(f"{_duck_parameter(key, slot)} AS {name}" for name, key, slot in PARAMETERS)},
       {", ".join(f"{_duck_value('e.' + column, path)} AS {name}" for name, column, path in RECORD_VALUES)}
FROM (SELECT *, CASE WHEN json_valid(event_params) THEN CASE WHEN json_type(event_params) = 'OBJECT'
      AND json_type(event_params, '$.event_params') = 'ARRAY' THEN json_extract(event_params, '$.event_params[*]') END END AS params
      FROM web_events) e
"""
