"""The analytic views over the event table, as DataFrame functions.

* ``page_metrics``    -- one row per titled page view (event_date, page_title, 1)
* ``daily_kpis``      -- page views, active users, median value per event date
* ``top_page_titles`` -- total views per title, ranked with shared ranks

plus the narrower reports built from the same pieces. Every function takes
the event table (or ``page_metrics``) as a DataFrame and returns a lazy
DataFrame; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from eventflow.functions.dates import parse_event_date
from eventflow.functions.params import param_array, param_matches, single_match_value
from eventflow.operators.ranking import lower_median, rank_desc

PAGE_VIEW = "page_view"
# Rank accuracy of the approximate median: 1/1000 of the group size, well
# inside the 1 % the KPI tolerates, with small per-group sketches.
MEDIAN_ACCURACY = 1000


def with_param(events: DataFrame, key: str, alias: str, slot: str = "string_value",
               on_duplicate: str = "error") -> DataFrame:
    """Add one parameter's value as a column, parsing the JSON once.

    The matches go through a one-row ``inline`` (a Generate node), which the
    optimizer cannot see through; a later filter on the value therefore does
    not copy the JSON parse into the filter.
    """
    matches = param_matches(param_array("event_params", slots=(slot,)), key)
    staged = events.select("*", F.inline(F.array(F.struct(matches.alias("_param_matches")))))
    return (staged.withColumn(alias, single_match_value(F.col("_param_matches"), key, slot, on_duplicate))
            .drop("_param_matches"))


def titled_page_views(events: DataFrame, on_duplicate: str = "error") -> DataFrame:
    """Page-view events (exact name) that carry a non-null page title."""
    views = events.where(F.col("event_name") == PAGE_VIEW).select("event_date", "event_params")
    titled = with_param(views, "page_title", "page_title", on_duplicate=on_duplicate)
    return titled.where(F.col("page_title").isNotNull()).select("event_date", "page_title")


def page_metrics(events: DataFrame) -> DataFrame:
    """View 2: one row per titled page view; not aggregated, not deduplicated."""
    return titled_page_views(events).select(
        parse_event_date("event_date").alias("event_date"),
        "page_title",
        F.lit(1).cast("long").alias("page_view_count"))


def page_view_totals(page_metrics_df: DataFrame) -> DataFrame:
    """Views per title over all dates."""
    return page_metrics_df.groupBy("page_title").agg(
        F.sum("page_view_count").cast("long").alias("total_page_views"))


def top_page_titles(page_metrics_df: DataFrame, max_rank: int | None = None) -> DataFrame:
    """View 3: every title with its total and its rank (ties share, gaps follow)."""
    return rank_desc(page_view_totals(page_metrics_df), "total_page_views", "page_rank",
                     max_rank=max_rank)


def preview(df: DataFrame, order_by: list, n: int = 10) -> DataFrame:
    """First ``n`` rows in a total order (a top-n per partition, then a merge)."""
    return df.orderBy(*order_by).limit(n)


def top_titles_preview(page_metrics_df: DataFrame, n: int = 10) -> DataFrame:
    ranked = top_page_titles(page_metrics_df, max_rank=n)
    return preview(ranked, [F.col("page_rank").asc(), F.col("page_title").asc()], n)


def daily_top_page_titles(page_metrics_df: DataFrame) -> DataFrame:
    """Titles ranked by page views within each event date."""
    per_day = page_metrics_df.groupBy("event_date", "page_title").agg(
        F.sum("page_view_count").cast("long").alias("page_views"))
    return rank_desc(per_day, "page_views", "day_rank", by=("event_date",))


def _page_views_agg() -> F.Column:
    return F.count_if(F.col("event_name") == PAGE_VIEW).cast("long").alias("page_views")


def _active_users_agg() -> F.Column:
    return F.count_distinct("user_pseudo_id").cast("long").alias("active_users")


def _median_agg() -> F.Column:
    return F.coalesce(F.percentile_approx("event_value_in_usd", 0.5, MEDIAN_ACCURACY),
                      F.lit(0.0)).cast("double").alias("median_value_usd")


def _by_event_date(events: DataFrame, *aggs: F.Column) -> DataFrame:
    """Aggregate per raw YYYYMMDD value, then parse each group's date once."""
    out = events.groupBy("event_date").agg(*aggs)
    names = [c for c in out.columns if c != "event_date"]
    return out.select(parse_event_date("event_date").alias("event_date"), *names)


def _distinct_users(events: DataFrame) -> DataFrame:
    """(event_date, active_users): (date, user) pairs deduplicated first, then counted.

    Map-side partial aggregation collapses repeated pairs (a crawler's rows
    included) before the shuffle.
    """
    pairs = events.where(F.col("user_pseudo_id").isNotNull()).select("event_date", "user_pseudo_id").distinct()
    return pairs.groupBy("event_date").agg(F.count(F.lit(1)).cast("long").alias("active_users"))


def daily_kpis(events: DataFrame) -> DataFrame:
    """View 1: page views, distinct users and approximate median value per date.

    The distinct count is computed apart and joined on the date (one row per
    date on each side): in one aggregation with a distinct count, Spark would
    keep a quantile sketch per (date, user) group.
    """
    per_date = events.groupBy("event_date").agg(_page_views_agg(), _median_agg())
    users = _distinct_users(events)
    joined = per_date.alias("d").join(users.alias("u"), F.col("d.event_date").eqNullSafe(F.col("u.event_date")),
                                      "left")
    return joined.select(parse_event_date(F.col("d.event_date")).alias("event_date"), F.col("d.page_views"),
                         F.coalesce(F.col("u.active_users"), F.lit(0)).cast("long").alias("active_users"),
                         F.col("d.median_value_usd"))


def daily_page_views(events: DataFrame) -> DataFrame:
    return _by_event_date(events, _page_views_agg())


def daily_active_users(events: DataFrame) -> DataFrame:
    return _by_event_date(events, _active_users_agg())


def approx_daily_active_users(events: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ distinct users per date (1 % standard error, 16 KB per group)."""
    return _by_event_date(
        events, F.approx_count_distinct("user_pseudo_id", rsd).cast("long").alias("active_users"))


def daily_median_value(events: DataFrame) -> DataFrame:
    return _by_event_date(events, _median_agg())


def daily_lower_median(events: DataFrame) -> DataFrame:
    """Exact k-th smallest value per date, k = ceil(n / 2); 0.0 without values.

    Values are counted per (date, value) in parallel; the running count then
    runs over distinct values only, in range blocks, so no date's values sit
    in one task.
    """
    values = events.where(F.col("event_value_in_usd").isNotNull())
    counts = values.groupBy("event_date", "event_value_in_usd").agg(F.count(F.lit(1)).alias("_c"))
    return lower_median(counts, "event_date", "event_value_in_usd", "_c", "median_value_usd")


def daily_kpis_exact(events: DataFrame) -> DataFrame:
    """View 1 with the exact lower median instead of the approximate one."""
    base = events.groupBy("event_date").agg(_page_views_agg())
    users = _distinct_users(events)
    med = daily_lower_median(events)

    def same(other: str) -> F.Column:
        return F.col("b.event_date").eqNullSafe(F.col(f"{other}.event_date"))

    joined = (base.alias("b").join(users.alias("u"), same("u"), "left")
              .join(med.alias("m"), same("m"), "left"))
    return joined.select(
        parse_event_date(F.col("b.event_date")).alias("event_date"), F.col("b.page_views"),
        F.coalesce(F.col("u.active_users"), F.lit(0)).cast("long").alias("active_users"),
        F.coalesce(F.col("m.median_value_usd"), F.lit(0.0)).cast("double").alias("median_value_usd"))


# DuckDB SQL stating what the views return; the tests run
# it over the same tables and compare. ``web_events`` is the event table.
DUCKDB_EVENT_DATE = "CAST(strptime(CAST(event_date AS VARCHAR), '%Y%m%d') AS DATE)"
DUCKDB_PARAMS = (
    "CASE WHEN json_valid(event_params) THEN CASE WHEN json_type(event_params) = 'OBJECT' "
    "AND json_type(event_params, '$.event_params') = 'ARRAY' "
    "THEN json_extract(event_params, '$.event_params[*]') END END")
DUCKDB_TITLE = ("list_filter(params, lambda e: json_extract_string(e, '$.key') = 'page_title')"
                "[1] ->> '$.value.string_value'")

PAGE_METRICS_SQL = f"""
WITH ev AS (SELECT event_date, {DUCKDB_PARAMS} AS params
            FROM web_events WHERE event_name = 'page_view'),
titled AS (SELECT event_date, {DUCKDB_TITLE} AS page_title FROM ev)
SELECT {DUCKDB_EVENT_DATE} AS event_date, page_title, CAST(1 AS BIGINT) AS page_view_count
FROM titled WHERE page_title IS NOT NULL
"""

PAGE_VIEW_TOTALS_SQL = f"""
SELECT page_title, CAST(count(*) AS BIGINT) AS total_page_views
FROM ({PAGE_METRICS_SQL}) GROUP BY page_title
"""

TOP_PAGE_TITLES_SQL = f"""
SELECT page_title, total_page_views,
       CAST(rank() OVER (ORDER BY total_page_views DESC) AS BIGINT) AS page_rank
FROM ({PAGE_VIEW_TOTALS_SQL})
"""

TOP_PAGE_TITLES_K_SQL = f"SELECT * FROM ({TOP_PAGE_TITLES_SQL}) WHERE page_rank <= 10"

PREVIEW_LIMIT_SQL = f"""
SELECT * FROM ({TOP_PAGE_TITLES_SQL}) ORDER BY page_rank, page_title LIMIT 10
"""

DAILY_TOP_PAGE_TITLES_SQL = f"""
SELECT event_date, page_title, CAST(count(*) AS BIGINT) AS page_views,
       CAST(rank() OVER (PARTITION BY event_date ORDER BY count(*) DESC) AS BIGINT) AS day_rank
FROM ({PAGE_METRICS_SQL}) GROUP BY event_date, page_title
"""

DAILY_PAGE_VIEWS_SQL = f"""
SELECT {DUCKDB_EVENT_DATE} AS event_date,
       CAST(count(*) FILTER (WHERE event_name = 'page_view') AS BIGINT) AS page_views
FROM web_events GROUP BY event_date
"""

DAILY_ACTIVE_USERS_SQL = f"""
SELECT {DUCKDB_EVENT_DATE} AS event_date,
       CAST(count(DISTINCT user_pseudo_id) AS BIGINT) AS active_users
FROM web_events GROUP BY event_date
"""

DAILY_KPIS_EXACT_SQL = f"""
SELECT {DUCKDB_EVENT_DATE} AS event_date,
       CAST(count(*) FILTER (WHERE event_name = 'page_view') AS BIGINT) AS page_views,
       CAST(count(DISTINCT user_pseudo_id) AS BIGINT) AS active_users,
       CAST(coalesce(quantile_disc(event_value_in_usd, 0.5), 0.0) AS DOUBLE) AS median_value_usd
FROM web_events GROUP BY event_date
"""


# The three views as Spark SQL over a named relation. Published views are
# stored as SQL text and re-analysed on every query, so they follow rows
# loaded after publishing; they compute what the functions above compute.
SPARK_EVENT_DATE = (
    "CASE WHEN event_date IS NULL THEN CAST(NULL AS DATE) "
    "WHEN length(CAST(event_date AS STRING)) <> 8 "
    "OR try_to_timestamp(CAST(event_date AS STRING), 'yyyyMMdd') IS NULL "
    "THEN CAST(raise_error(concat('impossible event_date: ', CAST(event_date AS STRING))) AS DATE) "
    "ELSE to_date(try_to_timestamp(CAST(event_date AS STRING), 'yyyyMMdd')) END")

PAGE_METRICS_VIEW = """
SELECT {event_date} AS event_date, page_title, CAST(1 AS BIGINT) AS page_view_count
FROM (
  SELECT event_date,
         CASE WHEN size(m) > 1 THEN CAST(raise_error('more than one page_title parameter in one event') AS STRING)
              ELSE get(m, 0).value.string_value END AS page_title
  FROM (SELECT event_date, event_params FROM {source} WHERE event_name = 'page_view')
  LATERAL VIEW inline(transform(array(
      from_json(concat('[', event_params, ']'), 'array<struct<event_params: array<struct<key: string, value: struct<string_value: string>>>>>',
                map('allowSingleQuotes', 'false'))),
      i -> struct(filter(CASE WHEN size(i) = 1 THEN get(i, 0).event_params END, p -> p.key = 'page_title') AS m))) t)
WHERE page_title IS NOT NULL
"""

# Users are counted in a subquery, not a join: a query that doesn't ask for them then doesn't read the events for them.
DAILY_KPIS_VIEW = """
WITH per_date AS (
  SELECT event_date, CAST(count_if(event_name = 'page_view') AS BIGINT) AS page_views,
         CAST(coalesce(percentile_approx(event_value_in_usd, 0.5, {accuracy}), 0.0) AS DOUBLE) AS median_value_usd
  FROM {source} GROUP BY event_date),
users AS (
  SELECT event_date FROM {source} WHERE user_pseudo_id IS NOT NULL GROUP BY event_date, user_pseudo_id)
SELECT {event_date_d} AS event_date, d.page_views,
       (SELECT count(*) FROM users u WHERE u.event_date <=> d.event_date) AS active_users, d.median_value_usd
FROM per_date d
"""

TOP_PAGE_TITLES_VIEW = """
WITH totals AS (
  SELECT page_title, CAST(sum(page_view_count) AS BIGINT) AS total_page_views
  FROM {page_metrics} GROUP BY page_title),
ranks AS (
  SELECT total_page_views,
         CAST(1 + coalesce(sum(n) OVER (ORDER BY total_page_views DESC
                                        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS BIGINT) AS page_rank
  FROM (SELECT total_page_views, count(*) AS n FROM totals GROUP BY total_page_views))
SELECT /*+ BROADCAST(r) */ t.page_title, t.total_page_views, r.page_rank FROM totals t JOIN ranks r USING (total_page_views)
"""


VIEW_ORDER = ("page_metrics", "daily_kpis", "top_page_titles")


def view_definitions(source: str, names: dict[str, str] | None = None) -> dict[str, str]:
    """The SQL text of each view over the relation ``source``; ``top_page_titles`` reads ``page_metrics`` by its name."""
    names = names or {}
    return {
        "page_metrics": PAGE_METRICS_VIEW.format(event_date=SPARK_EVENT_DATE, source=source),
        "daily_kpis": DAILY_KPIS_VIEW.format(event_date_d=SPARK_EVENT_DATE.replace("event_date", "d.event_date"),
                                             source=source, accuracy=MEDIAN_ACCURACY),
        "top_page_titles": TOP_PAGE_TITLES_VIEW.format(page_metrics=names.get("page_metrics", "page_metrics")),
    }


def publish_views(spark, source: str, names: dict[str, str] | None = None,
                  only: tuple[str, ...] = VIEW_ORDER) -> list[str]:
    """Create or replace the named views over the relation ``source``.

    ``top_page_titles`` reads the ``page_metrics`` view by name (publishing it
    publishes ``page_metrics`` too). ``only`` limits which views are created.
    """
    names = {"daily_kpis": "daily_kpis", "page_metrics": "page_metrics",
             "top_page_titles": "top_page_titles", **(names or {})}
    bodies = view_definitions(source, names)
    wanted = set(only) | ({"page_metrics"} if "top_page_titles" in only else set())
    for key in VIEW_ORDER:
        if key in wanted:
            spark.sql(f"CREATE OR REPLACE TEMP VIEW {names[key]} AS {bodies[key]}")
    return [names[k] for k in ("daily_kpis", "page_metrics", "top_page_titles") if k in wanted]
