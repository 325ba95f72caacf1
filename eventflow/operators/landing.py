"""The landing area: object listings, load requests and the dated path contract.

A *listing* is a DataFrame ``(object_path, size_bytes, updated_at)``; a
*manifest* is ``(source_path, ingest_date, requested_at)``. Landed copies
live at ``raw/stream-<id>/YYYY/MM/DD/<file>``; drops at
``drop/stream-<id>/<file>``; archives at ``backups/stream-<id>/YYYY-MM-DD_<file>``.
All joins here are between metadata tables (one row per object or request).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from eventflow.functions.dates import dated_path, folder_date
from eventflow.functions.grades import delta_pct, grade_ratio

LANDED_FILE = "events_export.csv"
# raw/stream-<digits>/<yyyy>/<mm>/<dd>/<file>, nothing after.
LANDED_PATTERN = r"^raw/stream-([0-9]+)/([0-9]{4})/([0-9]{2})/([0-9]{2})/([^/]+)$"
ARCHIVE_PATTERN = r"^backups/stream-([0-9]+)/([0-9]{4})-([0-9]{2})-([0-9]{2})_([^/]+)$"
STREAM_PATTERN = r"(^|/)stream-([0-9]+)(/|$)"
DATED_NAME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}_"


def _part(path: F.Column, pattern: str, idx: int) -> F.Column:
    return F.regexp_extract(path, pattern, idx)


def landed_paths(objects: DataFrame, path_col: str = "object_path",
                 file_name: str | None = LANDED_FILE) -> DataFrame:
    """Objects on a dated landing path with a real calendar date.

    Adds ``stream_id`` and ``ingest_date`` (the folder date). With
    ``file_name`` only that exact file name qualifies.
    """
    p = F.col(path_col)
    day = folder_date(_part(p, LANDED_PATTERN, 2), _part(p, LANDED_PATTERN, 3), _part(p, LANDED_PATTERN, 4))
    ok = p.rlike(LANDED_PATTERN) & day.isNotNull()
    if file_name is not None:
        ok = ok & (_part(p, LANDED_PATTERN, 5) == F.lit(file_name))
    return (objects.where(ok)
            .withColumn("stream_id", _part(p, LANDED_PATTERN, 1).cast("bigint"))
            .withColumn("ingest_date", day))


def path_contract_check(objects: DataFrame, file_name: str = LANDED_FILE) -> DataFrame:
    """Every ``raw/`` object: OK with its folder date if the path follows the contract."""
    p = F.col("object_path")
    day = folder_date(_part(p, LANDED_PATTERN, 2), _part(p, LANDED_PATTERN, 3), _part(p, LANDED_PATTERN, 4))
    ok = p.rlike(LANDED_PATTERN) & (_part(p, LANDED_PATTERN, 5) == F.lit(file_name)) & day.isNotNull()
    return (objects.where(p.startswith("raw/"))
            .select("object_path",
                    F.when(ok, day).alias("ingest_date"),
                    F.when(ok, F.lit("OK")).otherwise(F.lit("ERROR")).alias("status")))


def landing_freshness(objects: DataFrame) -> DataFrame:
    """Latest update over all objects, and how many there are; reported only."""
    return objects.agg(F.max("updated_at").alias("last_updated"),
                       F.count(F.lit(1)).alias("n_objects"))


def archive_manifest(objects: DataFrame) -> DataFrame:
    """Archived files named ``YYYY-MM-DD_<name>`` as load requests for that date."""
    p = F.col("object_path")
    day = folder_date(_part(p, ARCHIVE_PATTERN, 2), _part(p, ARCHIVE_PATTERN, 3), _part(p, ARCHIVE_PATTERN, 4))
    return (objects.where(p.rlike(ARCHIVE_PATTERN) & day.isNotNull())
            .select(p.alias("source_path"),
                    _part(p, ARCHIVE_PATTERN, 1).cast("bigint").alias("stream_id"),
                    day.alias("ingest_date"),
                    _part(p, ARCHIVE_PATTERN, 5).alias("file_name")))


def request_targets(manifest: DataFrame) -> DataFrame:
    """Distinct requests with their stream id and dated landing target.

    The target is ``raw/stream-<id>/YYYY/MM/DD/<name>``, ``<name>`` being the
    source's last segment without a leading ``YYYY-MM-DD_``; null when the
    source names no stream.
    """
    src = F.col("source_path")
    stream = F.regexp_extract(src, STREAM_PATTERN, 2)
    name = F.regexp_replace(F.element_at(F.split(src, "/"), -1), DATED_NAME_PATTERN, "")
    target = dated_path(F.concat(F.lit("raw/stream-"), stream), "ingest_date", name)
    return (manifest.select("source_path", "ingest_date").distinct()
            .select("source_path", "ingest_date",
                    F.when(stream != "", stream.cast("bigint")).alias("stream_id"),
                    F.when(stream != "", target).alias("target_path")))


def _listed(objects: DataFrame, alias: str) -> DataFrame:
    return objects.select(F.col("object_path").alias(alias)).distinct()


def plan_landing(manifest: DataFrame, objects: DataFrame) -> DataFrame:
    """Per request: ``skipped`` if the target exists, ``copied`` if the source does, else ``missing``."""
    req = request_targets(manifest)
    with_target = req.join(_listed(objects, "target_path").withColumn("_t", F.lit(True)),
                           "target_path", "left")
    with_source = with_target.join(_listed(objects, "source_path").withColumn("_s", F.lit(True)),
                                   "source_path", "left")
    action = (F.when(F.col("_t"), F.lit("skipped"))
              .when(F.col("_s"), F.lit("copied")).otherwise(F.lit("missing")))
    return with_source.select("source_path", "ingest_date", "stream_id", "target_path", action.alias("action"))


def source_presence_check(manifest: DataFrame, objects: DataFrame) -> DataFrame:
    planned = plan_landing(manifest, objects)
    return planned.select("source_path", "ingest_date",
                          F.when(F.col("action") == "missing", F.lit("ERROR")).otherwise(F.lit("OK")).alias("status"))


def stale_drop_check(manifest: DataFrame, objects: DataFrame) -> DataFrame:
    """Requests that would load a drop written before their ingest date."""
    req = manifest.where(F.col("source_path").startswith("drop/")).select("source_path", "ingest_date").distinct()
    listed = objects.select(F.col("object_path").alias("source_path"), F.col("updated_at").alias("drop_updated"))
    joined = req.join(listed, "source_path", "inner")
    # The UTC calendar day of the update, whatever the session's time zone.
    utc_day = F.date_from_unix_date(F.floor(F.unix_seconds(F.col("drop_updated")) / 86400).cast("int"))
    stale = utc_day < F.col("ingest_date")
    return joined.select("source_path", "ingest_date", "drop_updated",
                         F.when(stale, F.lit("WARNING")).otherwise(F.lit("OK")).alias("status"))


def landing_gaps(objects: DataFrame) -> DataFrame:
    """Calendar days between a stream's first and last landed day with no landed file."""
    landed = landed_paths(objects).select("stream_id", "ingest_date").distinct()
    spans = landed.groupBy("stream_id").agg(F.min("ingest_date").alias("_lo"), F.max("ingest_date").alias("_hi"))
    days = spans.select("stream_id", F.explode(F.sequence("_lo", "_hi")).alias("ingest_date"))
    return days.join(landed, ["stream_id", "ingest_date"], "left_anti")


def previous_day_lookup(landed: DataFrame) -> DataFrame:
    """Each landed file with the size of its stream's file of exactly one day earlier.

    An equi-join on ``date - 1``: a gap day leaves ``prev_bytes`` at the
    file's own size, where ``lag`` would reach across the gap.
    """
    cur = landed.select("stream_id", "ingest_date", "size_bytes")
    prev = landed.select("stream_id", F.date_add("ingest_date", 1).alias("ingest_date"),
                         F.col("size_bytes").alias("_prev"))
    joined = cur.join(prev, ["stream_id", "ingest_date"], "left")
    return joined.select("stream_id", "ingest_date", "size_bytes",
                         F.coalesce("_prev", "size_bytes").alias("prev_bytes"))


def size_delta_gate(landed: DataFrame, warn_pct: int = 5, fail_pct: int = 20) -> DataFrame:
    paired = previous_day_lookup(landed)
    size, prev = F.col("size_bytes"), F.col("prev_bytes")
    return paired.select("stream_id", "ingest_date", "size_bytes", "prev_bytes",
                         delta_pct(size, prev).alias("delta_pct"),
                         grade_ratio(size, prev, warn_pct, fail_pct).alias("status"))


def latest_request_per_target(planned: DataFrame) -> DataFrame:
    """One request per (target) when several requests name it: the latest source wins."""
    w = Window.partitionBy("target_path").orderBy(F.col("source_path").desc())
    return planned.withColumn("_r", F.row_number().over(w)).where("_r = 1").drop("_r")


# DuckDB SQL for the reports above; the tests compare.
_DUCK_LANDED = r"""
SELECT object_path, size_bytes, updated_at,
       CAST(regexp_extract(object_path, '^raw/stream-([0-9]+)/', 1) AS BIGINT) AS stream_id,
       CAST(try_strptime(regexp_extract(object_path, '^raw/stream-[0-9]+/([0-9]{4}/[0-9]{2}/[0-9]{2})/', 1),
                         '%Y/%m/%d') AS DATE) AS ingest_date
FROM bucket_objects
WHERE regexp_full_match(object_path, '^raw/stream-[0-9]+/[0-9]{4}/[0-9]{2}/[0-9]{2}/events_export\.csv$')
"""
DUCK_LANDED = f"(SELECT * FROM ({_DUCK_LANDED}) WHERE ingest_date IS NOT NULL)"

PATH_CONTRACT_CHECK_SQL = f"""
SELECT b.object_path, l.ingest_date, CASE WHEN l.ingest_date IS NOT NULL THEN 'OK' ELSE 'ERROR' END AS status
FROM bucket_objects b LEFT JOIN {DUCK_LANDED} l USING (object_path)
WHERE starts_with(b.object_path, 'raw/')
"""

LANDING_FRESHNESS_SQL = """
SELECT max(updated_at) AS last_updated, CAST(count(*) AS BIGINT) AS n_objects FROM bucket_objects
"""

ARCHIVE_MANIFEST_SQL = r"""
SELECT * FROM (
  SELECT object_path AS source_path,
         CAST(regexp_extract(object_path, '^backups/stream-([0-9]+)/', 1) AS BIGINT) AS stream_id,
         CAST(try_strptime(regexp_extract(object_path, '/([0-9]{4}-[0-9]{2}-[0-9]{2})_[^/]+$', 1), '%Y-%m-%d') AS DATE)
           AS ingest_date,
         regexp_extract(object_path, '/[0-9]{4}-[0-9]{2}-[0-9]{2}_([^/]+)$', 1) AS file_name
  FROM bucket_objects
  WHERE regexp_full_match(object_path, '^backups/stream-[0-9]+/[0-9]{4}-[0-9]{2}-[0-9]{2}_[^/]+$'))
WHERE ingest_date IS NOT NULL
"""

_DUCK_REQUESTS = r"""
SELECT source_path, ingest_date,
       CASE WHEN regexp_matches(source_path, '(^|/)stream-[0-9]+(/|$)')
            THEN 'raw/stream-' || regexp_extract(source_path, '(^|/)stream-([0-9]+)(/|$)', 2) || '/'
                 || strftime(ingest_date, '%Y/%m/%d') || '/'
                 || regexp_replace(string_split(source_path, '/')[-1], '^[0-9]{4}-[0-9]{2}-[0-9]{2}_', '') END
         AS target_path
FROM (SELECT DISTINCT source_path, ingest_date FROM load_manifest)
"""

LAND_DAILY_PARTITION_SQL = f"""
SELECT r.source_path, r.ingest_date, r.target_path,
       CASE WHEN EXISTS (SELECT 1 FROM bucket_objects b WHERE b.object_path = r.target_path) THEN 'skipped'
            WHEN EXISTS (SELECT 1 FROM bucket_objects b WHERE b.object_path = r.source_path) THEN 'copied'
            ELSE 'missing' END AS action
FROM ({_DUCK_REQUESTS}) r
"""

SOURCE_PRESENCE_CHECK_SQL = f"""
SELECT source_path, ingest_date, CASE WHEN action = 'missing' THEN 'ERROR' ELSE 'OK' END AS status
FROM ({LAND_DAILY_PARTITION_SQL})
"""

STALE_DROP_CHECK_SQL = """
SELECT r.source_path, r.ingest_date, b.updated_at AS drop_updated,
       CASE WHEN CAST(b.updated_at AS DATE) < r.ingest_date THEN 'WARNING' ELSE 'OK' END AS status
FROM (SELECT DISTINCT source_path, ingest_date FROM load_manifest WHERE starts_with(source_path, 'drop/')) r
JOIN bucket_objects b ON b.object_path = r.source_path
"""

LANDING_GAPS_SQL = f"""
WITH l AS (SELECT DISTINCT stream_id, ingest_date FROM {DUCK_LANDED}),
s AS (SELECT stream_id, min(ingest_date) AS lo, max(ingest_date) AS hi FROM l GROUP BY stream_id),
d AS (SELECT stream_id, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS ingest_date FROM s)
SELECT stream_id, ingest_date FROM d ANTI JOIN l USING (stream_id, ingest_date)
"""

PREVIOUS_DAY_LOOKUP_SQL = f"""
SELECT c.stream_id, c.ingest_date, c.size_bytes, coalesce(p.size_bytes, c.size_bytes) AS prev_bytes
FROM {DUCK_LANDED} c LEFT JOIN {DUCK_LANDED} p
  ON p.stream_id = c.stream_id AND p.ingest_date = c.ingest_date - INTERVAL 1 DAY
"""

SIZE_DELTA_GATE_SQL = f"""
SELECT stream_id, ingest_date, size_bytes, prev_bytes,
       CAST(CASE WHEN prev_bytes = 0 THEN 0.0 ELSE abs(size_bytes - prev_bytes) * 100.0 / prev_bytes END AS DOUBLE)
         AS delta_pct,
       CASE WHEN prev_bytes = 0 THEN 'OK' WHEN 100 * abs(size_bytes - prev_bytes) > 20 * prev_bytes THEN 'ERROR'
            WHEN 100 * abs(size_bytes - prev_bytes) > 5 * prev_bytes THEN 'WARNING' ELSE 'OK' END AS status
FROM ({PREVIOUS_DAY_LOOKUP_SQL})
"""
