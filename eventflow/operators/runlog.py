"""The run log: one entry per step of a loader run.

Schema ``(run_id, ts, day, component, step, severity, message)``. Entries can
be delivered twice and stored out of time order, so every report here is
insensitive to repeats and storage order.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, functions as F

from eventflow.functions.grades import SEVERITIES, delta_pct, severity_rank, status_to_severity

LOG_COLUMNS = ["run_id", "ts", "day", "component", "step", "severity", "message"]
LOG_SCHEMA = ("run_id string, ts timestamp, day date, component string, step string, "
              "severity string, message string")
LOADED_PATTERN = r"^Loaded ([0-9]+) rows from (\S+) into "


def log_alert_filter(log: DataFrame, component: str = "ingest", min_severity: str = "ERROR") -> DataFrame:
    """Entries of one component at or above a severity (INFO < WARNING < ERROR)."""
    floor = SEVERITIES.index(min_severity) + 1
    return log.where((F.col("component") == F.lit(component)) & (severity_rank(F.col("severity")) >= floor))


def _seconds_between(start: F.Column, end: F.Column) -> F.Column:
    return ((F.unix_micros(end) - F.unix_micros(start)) / 1e6).cast("double")


def run_metrics(log: DataFrame) -> DataFrame:
    """Runs, failed runs, and the mean seconds from a run's first to last entry."""
    runs = log.groupBy("run_id").agg(
        F.min("ts").alias("_start"), F.max("ts").alias("_end"),
        F.max(F.col("severity") == "ERROR").alias("_failed"))
    return runs.agg(
        F.count(F.lit(1)).alias("n_runs"),
        F.count_if(F.col("_failed")).alias("n_failed"),
        F.avg(_seconds_between(F.col("_start"), F.col("_end"))).alias("avg_latency_s"))


def run_summary(log: DataFrame) -> DataFrame:
    """One row per run: when, what, worst severity, rows loaded."""
    loaded = F.when(F.col("step") == "load",
                    F.regexp_extract("message", LOADED_PATTERN, 1)).otherwise(F.lit(""))
    staged = log.select("run_id", "component", "day", "ts", "step", "severity", "message",
                        F.when(loaded != "", loaded.cast("bigint")).alias("_loaded"),
                        severity_rank(F.col("severity")).alias("_rank"))
    runs = staged.groupBy("run_id").agg(
        F.min("component").alias("component"), F.min("day").alias("day"),
        F.min("ts").alias("started_at"), F.max("ts").alias("ended_at"),
        F.count_distinct("ts", "step", "severity", "message").alias("n_entries"),
        F.max("_rank").alias("_worst"),
        F.max("_loaded").alias("loaded_rows"))
    worst = F.get(F.array(*[F.lit(s) for s in SEVERITIES]), F.col("_worst") - 1)
    return runs.select("run_id", "component", "day", "started_at", "ended_at",
                       F.col("n_entries").cast("long"), worst.alias("worst_severity"),
                       F.col("loaded_rows").cast("long"))


def load_entries(log: DataFrame) -> DataFrame:
    """Distinct (run, message) load entries with the row count and path they report."""
    loads = log.where((F.col("step") == "load") & F.col("message").rlike(LOADED_PATTERN))
    return (loads.select("run_id", "day", "message").dropDuplicates(["run_id", "message"])
            .select("run_id", "day",
                    F.regexp_extract("message", LOADED_PATTERN, 1).cast("bigint").alias("n_rows"),
                    F.regexp_extract("message", LOADED_PATTERN, 2).alias("path")))


def load_verification(events: DataFrame, log: DataFrame) -> DataFrame:
    """Per ingest date: table rows against the rows the run log says were loaded."""
    table = events.groupBy("ingest_date").agg(F.count(F.lit(1)).alias("table_rows"))
    entries = load_entries(log)
    per_path = entries.groupBy("day", "path").agg(F.count_distinct("run_id").alias("_runs"))
    repeated = per_path.groupBy("day").agg(F.max(F.col("_runs") > 1).alias("_repeated"))
    logged = entries.groupBy("day").agg(F.sum("n_rows").alias("logged_rows"),
                                        F.count(F.lit(1)).alias("n_loads"))
    logged = logged.join(repeated, "day").withColumnRenamed("day", "ingest_date")
    both = table.join(logged, "ingest_date", "full_outer")
    table_rows = F.coalesce("table_rows", F.lit(0)).cast("long")
    logged_rows = F.coalesce("logged_rows", F.lit(0)).cast("long")
    status = (F.when(table_rows != logged_rows, F.lit("MISMATCH"))
              .when(F.coalesce("_repeated", F.lit(False)), F.lit("REPEATED")).otherwise(F.lit("OK")))
    return both.select("ingest_date", table_rows.alias("table_rows"), logged_rows.alias("logged_rows"),
                       F.coalesce("n_loads", F.lit(0)).cast("long").alias("n_loads"), status.alias("status"))


def load_latency_check(landed: DataFrame, log: DataFrame,
                       as_of: datetime = datetime(2024, 4, 1, tzinfo=timezone.utc), limit_s: int = 300) -> DataFrame:
    """Landed files not loaded within ``limit_s`` seconds of arrival.

    A load entry names a file when its message holds the path followed by a
    space; the message is cut into its space-terminated tokens, which are
    then joined to the paths (an equi-join, not a scan of every pair).
    """
    tokens = (log.where(F.col("step") == "load")
              .select("ts", F.explode(F.array_distinct(F.regexp_extract_all("message", F.lit(r"(\S+) "), 1)))
                      .alias("object_path")))
    loaded = tokens.groupBy("object_path").agg(F.min("ts").alias("loaded_at"))
    joined = landed.select("object_path", "ingest_date", "updated_at").join(loaded, "object_path", "left")
    as_of_micros = int(as_of.timestamp()) * 1_000_000 + as_of.microsecond
    until = F.coalesce(F.col("loaded_at"), F.timestamp_micros(F.lit(as_of_micros)))
    latency = F.floor((F.unix_micros(until) - F.unix_micros(F.col("updated_at"))) / 1e6).cast("long")
    ok = F.col("loaded_at").isNotNull() & (latency < limit_s)
    return joined.select("object_path", "ingest_date", "loaded_at", latency.alias("latency_s"),
                         F.when(ok, F.lit("OK")).otherwise(F.lit("WARNING")).alias("status"))


# What a run log entry says in columns of its own; those not named for a step are null.
RUN_ENTRY = ("step string, path string, ingest_date date, severity string, size_bytes bigint, updated_at timestamp, "
             "delta_pct double, n_rows bigint")


def _entry(step: str, severity: F.Column | str, **values: F.Column) -> F.Column:
    values |= {"step": F.lit(step), "severity": F.lit(severity) if isinstance(severity, str) else severity}
    return F.struct(*[values.get(name, F.lit(None)).cast(kind).alias(name) for name, kind in (f.split() for f in RUN_ENTRY.split(", "))])


def listing_entries(objects: DataFrame) -> DataFrame:
    """``list`` entries, one per object, and one ``freshness`` entry with the latest update of them all."""
    listed = objects.select(_entry("list", "INFO", path=F.col("object_path"), size_bytes=F.col("size_bytes"), updated_at=F.col("updated_at")).alias("e"))
    latest = objects.agg(F.max("updated_at").alias("latest")).select(_entry("freshness", "INFO", updated_at=F.col("latest")).alias("e"))
    return listed.union(latest).select("e.*")


def request_entries(requests: DataFrame) -> DataFrame:
    """``land``, ``header``, ``size`` and ``load`` entries of each request and its file's verdicts; an error is the last one."""
    about = {"path": F.col("target_path"), "ingest_date": F.col("ingest_date")}
    landed = F.col("action") != "missing"
    headed = landed & (F.col("header_format") == "OK") & (F.col("header_contract") == "OK")
    sized = headed & (F.col("size_delta") != "ERROR")
    fits = F.col("status") == "OK"
    grade = lambda ok: F.when(ok, "INFO").otherwise("ERROR")
    steps = F.array(
        _entry("land", grade(landed), **about),
        F.when(landed, _entry("header", grade(headed), **about)),
        F.when(headed, _entry("size", status_to_severity(F.col("size_delta")), **about, size_bytes=F.col("size_bytes"),
                              delta_pct=delta_pct(F.col("size_bytes"), F.coalesce("prev_bytes", "size_bytes")))),
        F.when(sized, _entry("load", grade(fits), **about, n_rows=F.col("n_rows"))))
    return requests.select(F.explode(F.filter(steps, lambda e: e.isNotNull())).alias("e")).select("e.*").distinct()


def recovery_worklist(log: DataFrame, objects: DataFrame) -> DataFrame:
    """Days of a stream with a failed run: whether a later load made up for it, and else where the day can be loaded from.

    ``(stream_id, day, failed_runs, failed_at, recovered_at, action)``. A run
    belongs to the stream that its messages name. ``action`` is ``replay`` if
    the day's landed file is listed in ``objects``, ``backfill`` if only its
    archive is, else ``none``; null once the day is recovered. A failure and
    its next load meet by stream and day, never by comparing all entries.
    """
    named = F.regexp_extract("message", r"stream[- ]([0-9]+)", 1)
    streams = log.groupBy("run_id").agg(F.max(F.when(named != "", named.cast("long"))).alias("stream_id"))
    entries = log.join(streams, "run_id").select("run_id", "stream_id", "day", "ts", "severity", "step", "message")
    failed = entries.where("severity = 'ERROR'").groupBy("stream_id", "day").agg(
        F.count_distinct("run_id").alias("failed_runs"), F.min("ts").alias("failed_at"))
    loads = entries.where((F.col("step") == "load") & F.col("message").rlike("^Loaded [0-9]+ rows ")).select(
        F.col("stream_id").alias("l_stream"), F.col("day").alias("l_day"), F.col("ts").alias("loaded_at"))
    later = F.col("stream_id").eqNullSafe(F.col("l_stream")) & (F.col("day") == F.col("l_day")) & (F.col("loaded_at") > F.col("failed_at"))
    met = failed.join(loads, later, "left").groupBy("stream_id", "day", "failed_runs", "failed_at").agg(F.min("loaded_at").alias("recovered_at"))
    listed = objects.select(F.regexp_replace("object_path", r"\.gz$", "").alias("path")).distinct()
    stream = F.col("stream_id").cast("string")
    met = met.withColumn("landed", F.concat(F.lit("raw/stream-"), stream, F.date_format("day", "/yyyy/MM/dd/"), F.lit("events_export.csv"))) \
        .withColumn("archive", F.concat(F.lit("backups/stream-"), stream, F.date_format("day", "/yyyy-MM-dd_"), F.lit("events_export.csv")))
    for place in ("landed", "archive"):
        met = met.join(listed.select(F.col("path").alias(place), F.lit(True).alias(f"has_{place}")), place, "left")
    action = F.when(F.col("has_landed"), "replay").when(F.col("has_archive"), "backfill").otherwise("none")
    return met.select("stream_id", "day", "failed_runs", "failed_at", "recovered_at", F.when(F.col("recovered_at").isNull(), action).alias("action"))


RECOVERY_WORKLIST_SQL = """
WITH s AS (SELECT run_id, max(CAST(nullif(regexp_extract(message, 'stream[- ]([0-9]+)', 1), '') AS BIGINT)) AS stream_id FROM ingest_log GROUP BY run_id),
e AS (SELECT * FROM ingest_log JOIN s USING (run_id)),
f AS (SELECT stream_id, day, CAST(count(DISTINCT run_id) AS BIGINT) AS failed_runs, min(ts) AS failed_at
      FROM e WHERE severity = 'ERROR' GROUP BY stream_id, day),
r AS (SELECT f.*, (SELECT min(ts) FROM e WHERE e.stream_id IS NOT DISTINCT FROM f.stream_id AND e.day = f.day AND e.ts > f.failed_at
                   AND e.step = 'load' AND regexp_matches(e.message, '^Loaded [0-9]+ rows ')) AS recovered_at FROM f),
p AS (SELECT *, 'raw/stream-' || stream_id || '/' || strftime(day, '%Y/%m/%d') || '/events_export.csv' AS landed,
             'backups/stream-' || stream_id || '/' || strftime(day, '%Y-%m-%d') || '_events_export.csv' AS archive FROM r)
SELECT stream_id, day, failed_runs, failed_at, recovered_at,
       CASE WHEN recovered_at IS NOT NULL THEN NULL
            WHEN EXISTS (SELECT 1 FROM bucket_objects WHERE object_path IN (landed, landed || '.gz')) THEN 'replay'
            WHEN EXISTS (SELECT 1 FROM bucket_objects WHERE object_path IN (archive, archive || '.gz')) THEN 'backfill' ELSE 'none' END AS action
FROM p
"""


# DuckDB SQL for the reports above; the tests compare.
_DUCK_RANK = "list_position(['INFO', 'WARNING', 'ERROR'], severity)"

LOG_ALERT_FILTER_SQL = f"""
SELECT * FROM ingest_log WHERE component = 'ingest' AND {_DUCK_RANK} >= 3
"""

RUN_METRICS_SQL = """
WITH r AS (SELECT run_id, min(ts) AS s, max(ts) AS e, bool_or(severity = 'ERROR') AS failed
           FROM ingest_log GROUP BY run_id)
SELECT CAST(count(*) AS BIGINT) AS n_runs, CAST(count(*) FILTER (WHERE failed) AS BIGINT) AS n_failed,
       avg((epoch_us(e) - epoch_us(s)) / 1e6) AS avg_latency_s
FROM r
"""

RUN_SUMMARY_SQL = f"""
SELECT run_id, min(component) AS component, min(day) AS day, min(ts) AS started_at, max(ts) AS ended_at,
       CAST(count(DISTINCT (ts, step, severity, message)) AS BIGINT) AS n_entries,
       ['INFO', 'WARNING', 'ERROR'][max({_DUCK_RANK})] AS worst_severity,
       max(CASE WHEN step = 'load' AND regexp_matches(message, '^Loaded [0-9]+ rows from \\S+ into ')
                THEN CAST(regexp_extract(message, '^Loaded ([0-9]+) rows', 1) AS BIGINT) END) AS loaded_rows
FROM ingest_log GROUP BY run_id
"""

LOAD_VERIFICATION_SQL = r"""
WITH e AS (SELECT DISTINCT run_id, day, message FROM ingest_log
           WHERE step = 'load' AND regexp_matches(message, '^Loaded [0-9]+ rows from \S+ into ')),
p AS (SELECT run_id, day, CAST(regexp_extract(message, '^Loaded ([0-9]+) rows', 1) AS BIGINT) AS n,
             regexp_extract(message, '^Loaded [0-9]+ rows from (\S+) into ', 1) AS path FROM e),
l AS (SELECT day AS ingest_date, sum(n) AS logged_rows, count(*) AS n_loads FROM p GROUP BY day),
rep AS (SELECT day AS ingest_date, max(c) > 1 AS repeated
        FROM (SELECT day, path, count(DISTINCT run_id) AS c FROM p GROUP BY ALL) GROUP BY day),
t AS (SELECT ingest_date, count(*) AS table_rows FROM web_events GROUP BY ingest_date)
SELECT ingest_date, CAST(coalesce(table_rows, 0) AS BIGINT) AS table_rows,
       CAST(coalesce(logged_rows, 0) AS BIGINT) AS logged_rows, CAST(coalesce(n_loads, 0) AS BIGINT) AS n_loads,
       CASE WHEN coalesce(table_rows, 0) <> coalesce(logged_rows, 0) THEN 'MISMATCH'
            WHEN coalesce(repeated, false) THEN 'REPEATED' ELSE 'OK' END AS status
FROM t FULL JOIN l USING (ingest_date) LEFT JOIN rep USING (ingest_date)
"""

LOAD_LATENCY_CHECK_SQL = r"""
WITH l AS (SELECT * FROM (
  SELECT object_path, size_bytes, updated_at,
         CAST(regexp_extract(object_path, '^raw/stream-([0-9]+)/', 1) AS BIGINT) AS stream_id,
         CAST(try_strptime(regexp_extract(object_path, '^raw/stream-[0-9]+/([0-9]{4}/[0-9]{2}/[0-9]{2})/', 1),
                           '%Y/%m/%d') AS DATE) AS ingest_date
  FROM bucket_objects
  WHERE regexp_full_match(object_path, '^raw/stream-[0-9]+/[0-9]{4}/[0-9]{2}/[0-9]{2}/events_export\.csv$')
  ) WHERE ingest_date IS NOT NULL),
loads AS (SELECT l.object_path, min(g.ts) AS loaded_at FROM l JOIN ingest_log g
          ON g.step = 'load' AND contains(g.message, l.object_path || ' ') GROUP BY l.object_path)
SELECT object_path, ingest_date, loaded_at,
       CAST(floor((epoch_us(coalesce(loaded_at, TIMESTAMPTZ '2024-04-01 00:00:00+00')) - epoch_us(updated_at)) / 1e6)
            AS BIGINT) AS latency_s,
       CASE WHEN loaded_at IS NOT NULL AND floor((epoch_us(loaded_at) - epoch_us(updated_at)) / 1e6) < 300
            THEN 'OK' ELSE 'WARNING' END AS status
FROM l LEFT JOIN loads USING (object_path)
"""
