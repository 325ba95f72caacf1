"""What browsers do over time: visits, steps to a purchase, and weeks in which they come back.

A few browsers, crawlers above all, hold a large share of all events. Every
report here therefore combines a browser's rows before they are exchanged, or
joins them to one row of that browser, which adaptive execution can split.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window, functions as F

from eventflow.functions.dates import parse_event_date
from eventflow.functions.params import param_array, param_matches, single_match_value
from eventflow.operators.views import PAGE_VIEW

FUNNEL = ("view_item", "add_to_cart", "begin_checkout", "purchase")


def session_summary(events: DataFrame) -> DataFrame:
    """One row per visit: the rows with the same browser and ``ga_session_id``.

    ``entry_title`` and ``exit_title`` are those of the earliest and the latest
    titled page view with a time; of several at that time the least title.
    """
    params = param_array("event_params", slots=("string_value", "int_value"))
    known = events.where(F.col("user_pseudo_id").isNotNull()).select(
        "user_pseudo_id", "event_timestamp", "event_name", "event_value_in_usd", F.inline(F.array(F.struct(params.alias("params")))))

    def value(key: str, slot: str) -> Column:
        return single_match_value(param_matches(F.col("params"), key), key, slot)

    visits = known.select("user_pseudo_id", value("ga_session_id", "int_value").alias("session_id"), "event_timestamp", "event_name",
                          "event_value_in_usd", value("engagement_time_msec", "int_value").alias("engaged"),
                          F.when(F.col("event_name") == PAGE_VIEW, value("page_title", "string_value")).alias("title"))
    titled = F.col("title").isNotNull() & F.col("event_timestamp").isNotNull()

    def first_title(time: Column) -> Column:
        return F.min(F.when(titled, F.struct(time.alias("time"), F.col("title")))).getField("title")

    return visits.where(F.col("session_id").isNotNull()).groupBy("user_pseudo_id", "session_id").agg(
        F.timestamp_micros(F.min("event_timestamp")).alias("started_at"),
        F.timestamp_micros(F.max("event_timestamp")).alias("ended_at"),
        F.count(F.lit(1)).alias("n_events"),
        F.count_if(F.col("event_name") == PAGE_VIEW).alias("page_views"),
        F.coalesce(F.sum("engaged"), F.lit(0)).cast("long").alias("engagement_ms"),
        F.coalesce(F.sum("event_value_in_usd"), F.lit(0.0)).alias("value_usd"),
        first_title(F.col("event_timestamp")).alias("entry_title"),
        first_title(-F.col("event_timestamp")).alias("exit_title"))


def step_times(events: DataFrame, steps: tuple[str, ...] = FUNNEL) -> list[DataFrame]:
    """Per step ``(stream_id, user_pseudo_id, reached_at)``: when each browser first got there through all steps before.

    To take every step as early as possible reaches the most steps, so one
    time per browser and step is all that the next one needs.
    """
    known = events.where(F.col("event_timestamp").isNotNull() & F.col("user_pseudo_id").isNotNull() & F.col("stream_id").isNotNull())
    reached: list[DataFrame] = []
    for name in steps:
        tried = known.where(F.col("event_name") == name).select("stream_id", "user_pseudo_id", "event_timestamp")
        if reached:
            tried = tried.join(reached[-1], ["stream_id", "user_pseudo_id"]).where(F.col("event_timestamp") >= F.col("reached_at"))
        reached.append(tried.groupBy("stream_id", "user_pseudo_id").agg(F.min("event_timestamp").alias("reached_at")))
    return reached


def purchase_funnel(events: DataFrame, steps: tuple[str, ...] = FUNNEL) -> DataFrame:
    """Per stream and step, the browsers that took all steps up to it in order: ``(stream_id, step, event_name, n_users)``."""
    counts = [times.groupBy("stream_id").agg(F.count(F.lit(1)).alias("n_users")).withColumn("step", F.lit(k))
              for k, times in enumerate(step_times(events, steps), 1)]
    names = F.array(*[F.lit(s) for s in steps])
    every = events.where(F.col("stream_id").isNotNull()).select("stream_id").distinct().select(
        "stream_id", F.posexplode(names).alias("at", "event_name")).select("stream_id", (F.col("at") + 1).alias("step"), "event_name")
    return every.join(reduce(DataFrame.unionByName, counts), ["stream_id", "step"], "left").select(
        "stream_id", "step", "event_name", F.coalesce("n_users", F.lit(0)).cast("long").alias("n_users"))


def weekly_retention(events: DataFrame) -> DataFrame:
    """``(cohort_week, weeks_later, n_users, cohort_size)``: browsers first seen in a week that have events in a later one.

    A browser's weeks, of which there are few however many rows it has, are
    gathered before anything is exchanged.
    """
    seen = events.where(F.col("user_pseudo_id").isNotNull() & F.col("event_date").isNotNull()).select(
        "user_pseudo_id", F.trunc(parse_event_date("event_date"), "week").alias("week"))
    weeks = seen.groupBy("user_pseudo_id").agg(F.collect_set("week").alias("weeks"))
    visits = weeks.select(F.array_min("weeks").alias("cohort_week"), F.explode("weeks").alias("week"))
    counts = visits.groupBy("cohort_week", (F.datediff("week", "cohort_week") / 7).cast("int").alias("weeks_later")).agg(
        F.count(F.lit(1)).alias("n_users"))
    size = F.first("n_users").over(Window.partitionBy("cohort_week").orderBy("weeks_later"))
    return counts.select("cohort_week", "weeks_later", "n_users", size.alias("cohort_size"))


# DuckDB SQL for the reports above; the tests compare.
_DUCK_PARAMS = ("CASE WHEN json_valid(event_params) THEN CASE WHEN json_type(event_params) = 'OBJECT' "
                "AND json_type(event_params, '$.event_params') = 'ARRAY' THEN json_extract(event_params, '$.event_params[*]') END END")


def _duck_value(key: str, slot: str) -> str:
    return f"(list_filter(params, lambda e: json_extract_string(e, '$.key') = '{key}')[1] ->> '$.value.{slot}')"


SESSION_SUMMARY_SQL = f"""
WITH p AS (SELECT *, {_DUCK_PARAMS} AS params FROM web_events WHERE user_pseudo_id IS NOT NULL),
v AS (SELECT user_pseudo_id, CAST({_duck_value('ga_session_id', 'int_value')} AS BIGINT) AS session_id, event_timestamp AS t, event_name,
             event_value_in_usd, CAST({_duck_value('engagement_time_msec', 'int_value')} AS BIGINT) AS engaged,
             CASE WHEN event_name = 'page_view' AND event_timestamp IS NOT NULL THEN {_duck_value('page_title', 'string_value')} END AS title FROM p),
s AS (SELECT * FROM v WHERE session_id IS NOT NULL),
n AS (SELECT DISTINCT user_pseudo_id, session_id,
             first_value(title) OVER (PARTITION BY user_pseudo_id, session_id ORDER BY t, title) AS entry_title,
             first_value(title) OVER (PARTITION BY user_pseudo_id, session_id ORDER BY t DESC, title) AS exit_title FROM s WHERE title IS NOT NULL)
SELECT user_pseudo_id, session_id, make_timestamptz(min(t)) AS started_at, make_timestamptz(max(t)) AS ended_at, CAST(count(*) AS BIGINT) AS n_events,
       CAST(count(*) FILTER (WHERE event_name = 'page_view') AS BIGINT) AS page_views, CAST(coalesce(sum(engaged), 0) AS BIGINT) AS engagement_ms,
       CAST(coalesce(sum(event_value_in_usd), 0) AS DOUBLE) AS value_usd, any_value(entry_title) AS entry_title, any_value(exit_title) AS exit_title
FROM s LEFT JOIN n USING (user_pseudo_id, session_id) GROUP BY user_pseudo_id, session_id
"""

PURCHASE_FUNNEL_SQL = """
WITH e AS (SELECT DISTINCT stream_id, user_pseudo_id, event_timestamp AS t, event_name FROM web_events
           WHERE event_timestamp IS NOT NULL AND user_pseudo_id IS NOT NULL AND stream_id IS NOT NULL),
a AS (SELECT * FROM e WHERE event_name = 'view_item'), b AS (SELECT * FROM e WHERE event_name = 'add_to_cart'),
c AS (SELECT * FROM e WHERE event_name = 'begin_checkout'), d AS (SELECT * FROM e WHERE event_name = 'purchase'),
r AS (SELECT a.stream_id, a.user_pseudo_id, 1 + max(CASE WHEN d.t IS NOT NULL THEN 3 WHEN c.t IS NOT NULL THEN 2 WHEN b.t IS NOT NULL THEN 1 ELSE 0 END) AS last
      FROM a LEFT JOIN b ON b.stream_id = a.stream_id AND b.user_pseudo_id = a.user_pseudo_id AND b.t >= a.t
      LEFT JOIN c ON c.stream_id = b.stream_id AND c.user_pseudo_id = b.user_pseudo_id AND c.t >= b.t
      LEFT JOIN d ON d.stream_id = c.stream_id AND d.user_pseudo_id = c.user_pseudo_id AND d.t >= c.t GROUP BY ALL),
s AS (SELECT * FROM (SELECT DISTINCT stream_id FROM web_events WHERE stream_id IS NOT NULL),
      (VALUES (1, 'view_item'), (2, 'add_to_cart'), (3, 'begin_checkout'), (4, 'purchase')) AS steps(step, event_name))
SELECT s.stream_id, CAST(step AS INTEGER) AS step, event_name, CAST(count(last) AS BIGINT) AS n_users
FROM s LEFT JOIN r ON r.stream_id = s.stream_id AND r.last >= s.step GROUP BY ALL
"""

WEEKLY_RETENTION_SQL = """
WITH w AS (SELECT DISTINCT user_pseudo_id, CAST(date_trunc('week', strptime(CAST(event_date AS VARCHAR), '%Y%m%d')) AS DATE) AS week
           FROM web_events WHERE user_pseudo_id IS NOT NULL AND event_date IS NOT NULL),
c AS (SELECT user_pseudo_id, min(week) AS cohort_week FROM w GROUP BY user_pseudo_id),
z AS (SELECT cohort_week, count(*) AS cohort_size FROM c GROUP BY cohort_week)
SELECT cohort_week, CAST((week - cohort_week) // 7 AS INTEGER) AS weeks_later, CAST(count(*) AS BIGINT) AS n_users, CAST(any_value(cohort_size) AS BIGINT) AS cohort_size
FROM w JOIN c USING (user_pseudo_id) JOIN z USING (cohort_week) GROUP BY ALL
"""
