"""Row-level operators and profiles over the event table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from eventflow.contract import TABLE_COLUMNS
from eventflow.functions.dates import parse_event_date
from eventflow.functions.grades import grade_ratio
from eventflow.functions.params import SLOT_TYPES, SLOTS, json_scalar, param_array, wrapped_array
from eventflow.operators.views import with_param

EVENT_KEYS = ["event_timestamp", "event_name", "user_pseudo_id", "stream_id", "ingest_date"]


def filter_event_name(events: DataFrame, name: str = "page_view") -> DataFrame:
    """Rows whose event_name equals ``name`` exactly (pushed into the scan)."""
    return events.where(F.col("event_name") == F.lit(name))


def filter_param_present(events: DataFrame, key: str = "page_title") -> DataFrame:
    """Rows whose parameter ``key`` has a non-null string value; columns unchanged."""
    staged = with_param(events, key, "_param_value")
    return staged.where(F.col("_param_value").isNotNull()).select(*events.columns)


def param_lookup(events: DataFrame, key: str = "page_title", on_duplicate: str = "error") -> DataFrame:
    """One parameter's string value for every event; two matches fail the job."""
    slim = events.select(*EVENT_KEYS, "event_params")
    return with_param(slim, key, key, on_duplicate=on_duplicate).select(*EVENT_KEYS, key)


def unnest_event_params(events: DataFrame, keep: list[str] = EVENT_KEYS) -> DataFrame:
    """One row per parameter entry, with its 0-based position and typed slots."""
    kinds = {**SLOT_TYPES, "string_value": "variant"}  # as text, a number or an object would pass for a string
    params = param_array("event_params", slot_types=kinds)
    staged = events.select(*keep, F.posexplode(params).alias("param_index", "p"))
    text = F.when(F.schema_of_variant("p.value.string_value") == "STRING",
                  F.try_variant_get("p.value.string_value", "$", "string"))
    return staged.select(
        *keep, F.col("param_index").cast("int"),
        F.col("p.key").alias("key"),
        *[text.alias(s) if s == "string_value" else F.col(f"p.value.{s}").alias(s) for s in SLOTS])


def json_extract_array(events: DataFrame) -> DataFrame:
    """Length and keys of each event's parameter array (null when there is none)."""
    arr = param_array("event_params", slots=("string_value",))
    staged = events.select("ingest_date", "event_timestamp", F.inline(F.array(F.struct(arr.alias("_a")))))
    return staged.select(
        "ingest_date", "event_timestamp",
        F.when(F.col("_a").isNotNull(), F.size("_a")).cast("int").alias("n_params"),
        F.transform("_a", lambda e: e.getField("key")).alias("param_keys"))


# (output column, source column, JSON path) of the nested-record scalars.
RECORD_SCALARS = [
    ("country", "geo", "$.geo.country"),
    ("device_category", "device", "$.device.category"),
    ("traffic_medium", "traffic_source", "$.traffic_source.medium"),
]


def json_extract_scalar(events: DataFrame, fields=RECORD_SCALARS) -> DataFrame:
    return events.select("ingest_date", "event_timestamp",
                         *[json_scalar(src, path).alias(out) for out, src, path in fields])


def param_key_profile(events: DataFrame) -> DataFrame:
    """Per key: entries, events carrying it, and entries filling each value slot.

    Slots are read as text, so any non-null JSON value counts as filled.
    """
    text_slots = {s: "string" for s in SLOTS}
    arr = param_array("event_params", slots=SLOTS, slot_types=text_slots)
    # An event counts once per key: only the key's first entry in its array adds to n_events.
    # That is marked before the array is expanded, so entries don't carry the whole array along.
    def marked(entry: F.Column, at: F.Column) -> F.Column:
        earlier = F.exists(F.slice("_a", 1, at), lambda e: e.getField("key").eqNullSafe(entry.getField("key")))
        return F.struct(entry.getField("key").alias("key"), entry.getField("value").alias("v"), (~earlier).alias("_first"))

    parsed = events.select(F.inline(F.array(F.struct(arr.alias("_a")))))  # parses once, behind a Generate
    flagged = parsed.select(F.inline(F.transform("_a", marked)))
    return flagged.groupBy("key").agg(
        F.count(F.lit(1)).alias("n_entries"),
        F.count_if("_first").alias("n_events"),
        *[F.count(F.col(f"v.{s}")).alias("n_" + s.split("_")[0]) for s in SLOTS])


def event_date_spread(events: DataFrame) -> DataFrame:
    """Rows per (ingest_date, days between event and load)."""
    per_value = events.groupBy("ingest_date", "event_date").agg(F.count(F.lit(1)).alias("_n"))
    lagged = per_value.select(
        "ingest_date",
        F.datediff("ingest_date", parse_event_date("event_date")).cast("int").alias("lag_days"), "_n")
    return lagged.groupBy("ingest_date", "lag_days").agg(F.sum("_n").cast("long").alias("n_rows"))


def row_fingerprint(df: DataFrame, columns: list[str]) -> list[F.Column]:
    """A 128-bit fingerprint of a row: two xxhash64 values with different seeds.

    Spark's hash skips nulls, so a mask of which columns are null is hashed
    too, which keeps (null, 'x') and ('x', null) apart. Doubles get ``+ 0.0``
    so that -0.0 and 0.0 (equal values) hash alike. Two rows collide with
    probability about 2^-128; no column is serialised, so the cost is one pass
    of native hashing.
    """
    types = dict(df.dtypes)
    values = [(F.col(c) + F.lit(0.0)) if types[c] == "double" else F.col(c) for c in columns]
    nulls = F.concat(*[F.when(F.col(c).isNull(), F.lit("1")).otherwise(F.lit("0")) for c in columns])
    return [F.xxhash64(nulls, *values).alias("_fp1"), F.xxhash64(F.lit("second seed"), nulls, *values).alias("_fp2")]


def repeated_rows_report(events: DataFrame, columns: list[str] = TABLE_COLUMNS) -> DataFrame:
    """Per ingest date: rows, distinct rows over every column, and repeats.

    Rows are deduplicated on their 128-bit fingerprint instead of their full
    text, so the shuffle carries two longs per distinct row rather than the
    JSON columns, and map-side aggregation folds repeats before it.
    """
    prints = events.select("ingest_date", *row_fingerprint(events, columns))
    per_row = prints.groupBy("ingest_date", "_fp1", "_fp2").agg(F.count(F.lit(1)).alias("_copies"))
    out = per_row.groupBy("ingest_date").agg(
        F.sum("_copies").cast("long").alias("n_rows"),
        F.count(F.lit(1)).cast("long").alias("n_distinct"))
    return out.withColumn("n_repeated", F.col("n_rows") - F.col("n_distinct"))


def row_count_gate(events: DataFrame, warn_pct: int = 5, fail_pct: int = 20) -> DataFrame:
    """Rows per (stream, ingest date) graded against the stream's first day."""
    counts = (events.where(F.col("stream_id").isNotNull())
              .groupBy("stream_id", "ingest_date").agg(F.count(F.lit(1)).alias("n_rows")))
    first = Window.partitionBy("stream_id").orderBy("ingest_date")
    based = counts.withColumn("baseline_rows", F.first("n_rows").over(first))
    return based.select(
        "stream_id", "ingest_date", "n_rows", "baseline_rows",
        (F.abs(F.col("n_rows") - F.col("baseline_rows")) / F.col("baseline_rows") * 100)
        .cast("double").alias("delta_pct"),
        grade_ratio(F.col("n_rows"), F.col("baseline_rows"), warn_pct, fail_pct).alias("status"))


def has_param_array() -> F.Column:
    """event_params is a JSON object holding an array under ``event_params``."""
    return wrapped_array("event_params", "string").isNotNull()


def row_level_expectations(events: DataFrame, warn_below: float = 0.95,
                           fail_below: float = 0.80) -> DataFrame:
    passes = (F.col("event_date").isNotNull() & F.col("event_timestamp").isNotNull()
              & F.col("event_name").isNotNull() & F.col("user_pseudo_id").isNotNull()
              & F.coalesce(has_param_array(), F.lit(False)))
    out = events.groupBy("ingest_date").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(~passes).alias("n_failed"))
    rate = ((F.col("n_rows") - F.col("n_failed")) / F.col("n_rows")).cast("double")
    return out.select(
        "ingest_date", "n_rows", "n_failed", rate.alias("pass_rate"),
        F.when(rate < fail_below, "ERROR").when(rate < warn_below, "WARNING").otherwise("OK").alias("status"))


def partition_row_count(events: DataFrame) -> DataFrame:
    """Rows per ingest date and per (non-null) event date, to confirm loads."""
    by_ingest = events.groupBy("ingest_date").agg(F.count(F.lit(1)).alias("n_rows")) \
        .select(F.lit("ingest_date").alias("by"), F.col("ingest_date").alias("day"), "n_rows")
    by_event = (events.where(F.col("event_date").isNotNull())
                .groupBy("event_date").agg(F.count(F.lit(1)).alias("n_rows"))
                .select(F.lit("event_date").alias("by"), parse_event_date("event_date").alias("day"), "n_rows"))
    return by_ingest.unionByName(by_event)


def parse_event_dates(events: DataFrame) -> DataFrame:
    """Each distinct YYYYMMDD value with its calendar date."""
    return (events.select("event_date").distinct()
            .select("event_date", parse_event_date("event_date").alias("event_day")))


# DuckDB SQL for the reports above; the tests compare.
_ALL_COLUMNS = ", ".join(TABLE_COLUMNS)
_DUCK_DATE = "CAST(strptime(CAST(event_date AS VARCHAR), '%Y%m%d') AS DATE)"
_DUCK_PARAMS = (
    "CASE WHEN json_valid(event_params) THEN CASE WHEN json_type(event_params) = 'OBJECT' "
    "AND json_type(event_params, '$.event_params') = 'ARRAY' "
    "THEN json_extract(event_params, '$.event_params[*]') END END")
_DUCK_TITLE = ("list_filter(params, lambda e: json_extract_string(e, '$.key') = 'page_title')"
               "[1] ->> '$.value.string_value'")

FILTER_EVENT_NAME_SQL = f"SELECT {_ALL_COLUMNS} FROM web_events WHERE event_name = 'page_view'"

FILTER_PARAM_PRESENT_SQL = f"""
SELECT {_ALL_COLUMNS} FROM (SELECT *, {_DUCK_PARAMS} AS params FROM web_events)
WHERE {_DUCK_TITLE} IS NOT NULL
"""

PARAM_LOOKUP_SQL = f"""
SELECT event_timestamp, event_name, user_pseudo_id, stream_id, ingest_date, {_DUCK_TITLE} AS page_title
FROM (SELECT *, {_DUCK_PARAMS} AS params FROM web_events)
"""

JSON_EXTRACT_ARRAY_SQL = f"""
SELECT ingest_date, event_timestamp, CAST(len(params) AS INTEGER) AS n_params,
       list_transform(params, lambda e: e ->> '$.key') AS param_keys
FROM (SELECT *, {_DUCK_PARAMS} AS params FROM web_events)
"""


def _duck_scalar(col: str, path: str) -> str:
    return (f"CASE WHEN json_valid({col}) THEN CASE WHEN json_type({col}, '{path}') "
            f"NOT IN ('OBJECT', 'ARRAY', 'NULL') THEN {col} ->> '{path}' END END")


JSON_EXTRACT_SCALAR_SQL = f"""
SELECT ingest_date, event_timestamp,
       {_duck_scalar('geo', '$.geo.country')} AS country,
       {_duck_scalar('device', '$.device.category')} AS device_category,
       {_duck_scalar('traffic_source', '$.traffic_source.medium')} AS traffic_medium
FROM web_events
"""

PARSE_EVENT_DATE_SQL = f"SELECT DISTINCT event_date, {_DUCK_DATE} AS event_day FROM web_events"

EVENT_DATE_SPREAD_SQL = f"""
SELECT ingest_date, CAST(ingest_date - {_DUCK_DATE} AS INTEGER) AS lag_days,
       CAST(count(*) AS BIGINT) AS n_rows
FROM web_events GROUP BY ALL
"""

PARTITION_ROW_COUNT_SQL = f"""
SELECT 'ingest_date' AS by, ingest_date AS day, CAST(count(*) AS BIGINT) AS n_rows
FROM web_events GROUP BY ingest_date
UNION ALL
SELECT 'event_date' AS by, {_DUCK_DATE} AS day, CAST(count(*) AS BIGINT) AS n_rows
FROM web_events WHERE event_date IS NOT NULL GROUP BY event_date
"""

REPEATED_ROWS_REPORT_SQL = f"""
SELECT ingest_date, CAST(sum(c) AS BIGINT) AS n_rows, CAST(count(*) AS BIGINT) AS n_distinct,
       CAST(sum(c) - count(*) AS BIGINT) AS n_repeated
FROM (SELECT {_ALL_COLUMNS}, count(*) AS c FROM web_events GROUP BY ALL)
GROUP BY ingest_date
"""

ROW_COUNT_GATE_SQL = """
WITH c AS (SELECT stream_id, ingest_date, count(*) AS n_rows FROM web_events
           WHERE stream_id IS NOT NULL GROUP BY ALL),
b AS (SELECT *, first_value(n_rows) OVER (PARTITION BY stream_id ORDER BY ingest_date) AS baseline_rows FROM c)
SELECT stream_id, ingest_date, CAST(n_rows AS BIGINT) AS n_rows, CAST(baseline_rows AS BIGINT) AS baseline_rows,
       CAST(abs(n_rows - baseline_rows) / baseline_rows * 100 AS DOUBLE) AS delta_pct,
       CASE WHEN 100 * abs(n_rows - baseline_rows) > 20 * baseline_rows THEN 'ERROR'
            WHEN 100 * abs(n_rows - baseline_rows) > 5 * baseline_rows THEN 'WARNING'
            ELSE 'OK' END AS status
FROM b
"""

ROW_LEVEL_EXPECTATIONS_SQL = """
WITH r AS (SELECT ingest_date,
  (event_date IS NOT NULL AND event_timestamp IS NOT NULL AND event_name IS NOT NULL
   AND user_pseudo_id IS NOT NULL AND coalesce(CASE WHEN json_valid(event_params) THEN json_type(event_params) = 'OBJECT'
   AND json_type(event_params, '$.event_params') = 'ARRAY' END, false)) AS ok FROM web_events),
a AS (SELECT ingest_date, count(*) AS n_rows, count(*) FILTER (WHERE NOT ok) AS n_failed FROM r GROUP BY ALL)
SELECT ingest_date, CAST(n_rows AS BIGINT) AS n_rows, CAST(n_failed AS BIGINT) AS n_failed,
       CAST((n_rows - n_failed) / n_rows AS DOUBLE) AS pass_rate,
       CASE WHEN (n_rows - n_failed) / n_rows < 0.80 THEN 'ERROR'
            WHEN (n_rows - n_failed) / n_rows < 0.95 THEN 'WARNING' ELSE 'OK' END AS status
FROM a
"""

PARAM_KEY_PROFILE_SQL = f"""
WITH p AS (SELECT row_number() OVER () AS rid, {_DUCK_PARAMS} AS params FROM web_events),
e AS (SELECT rid, unnest(params) AS e FROM p)
SELECT e ->> '$.key' AS key, CAST(count(*) AS BIGINT) AS n_entries,
       CAST(count(DISTINCT rid) AS BIGINT) AS n_events,
       CAST(count(*) FILTER (WHERE json_type(e, '$.value.string_value') NOT IN ('NULL')) AS BIGINT) AS n_string,
       CAST(count(*) FILTER (WHERE json_type(e, '$.value.int_value') NOT IN ('NULL')) AS BIGINT) AS n_int,
       CAST(count(*) FILTER (WHERE json_type(e, '$.value.float_value') NOT IN ('NULL')) AS BIGINT) AS n_float,
       CAST(count(*) FILTER (WHERE json_type(e, '$.value.double_value') NOT IN ('NULL')) AS BIGINT) AS n_double
FROM e GROUP BY 1
"""


def event_name_variants(events: DataFrame) -> DataFrame:
    """Event names that differ from another name seen only in case or surrounding spaces.

    Per variant: the cleaned name it collides with and its row count. These
    rows are left out by the exact-name views (``Page_View``, ``page_view ``).
    """
    names = (events.where(F.col("event_name").isNotNull())
             .groupBy("event_name").agg(F.count(F.lit(1)).alias("n_rows"))
             .withColumn("clean_name", F.lower(F.trim("event_name"))))
    w = Window.partitionBy("clean_name")
    by_rows = w.orderBy(F.col("n_rows").desc(), F.col("event_name").asc())
    ranked = names.withColumn("_spellings", F.count(F.lit(1)).over(w)) \
        .withColumn("_top", F.first("event_name").over(by_rows))
    return (ranked.where((F.col("_spellings") > 1) & (F.col("event_name") != F.col("_top")))
            .select("event_name", "clean_name", F.col("_top").alias("main_name"),
                    F.col("n_rows").cast("long").alias("n_rows")))


EVENT_NAME_VARIANTS_SQL = """
WITH n AS (SELECT event_name, count(*) AS n_rows, lower(trim(event_name)) AS clean_name
           FROM web_events WHERE event_name IS NOT NULL GROUP BY event_name),
r AS (SELECT *, count(*) OVER (PARTITION BY clean_name) AS spellings,
             first_value(event_name) OVER (PARTITION BY clean_name ORDER BY n_rows DESC, event_name)
               AS main_name FROM n)
SELECT event_name, clean_name, main_name, CAST(n_rows AS BIGINT) AS n_rows
FROM r WHERE spellings > 1 AND event_name <> main_name
"""

UNNEST_EVENT_PARAMS_SQL = f"""
WITH p AS (SELECT event_timestamp, event_name, user_pseudo_id, stream_id, ingest_date, {_DUCK_PARAMS} AS params
           FROM web_events),
e AS (SELECT * EXCLUDE (params), unnest(params) AS e, generate_subscripts(params, 1) - 1 AS param_index FROM p)
SELECT event_timestamp, event_name, user_pseudo_id, stream_id, ingest_date, CAST(param_index AS INTEGER) AS param_index,
       e ->> '$.key' AS key,
       CASE WHEN json_type(e, '$.value.string_value') = 'VARCHAR' THEN e ->> '$.value.string_value' END AS string_value,
       CASE WHEN json_type(e, '$.value.int_value') IN ('BIGINT', 'UBIGINT')
            THEN CAST(e ->> '$.value.int_value' AS BIGINT) END AS int_value,
       CASE WHEN json_type(e, '$.value.float_value') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN CAST(e ->> '$.value.float_value' AS DOUBLE) END AS float_value,
       CASE WHEN json_type(e, '$.value.double_value') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN CAST(e ->> '$.value.double_value' AS DOUBLE) END AS double_value
FROM e
"""
