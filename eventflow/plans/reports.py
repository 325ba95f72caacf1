"""Jobs over the event table: each reads the tables under ``tables_dir``.

Every function has the shape ``(spark, tables_dir) -> DataFrame`` and only
composes the operators; the result is lazy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventflow.operators import events as ev
from eventflow.operators import browsers, people, shop, views
from eventflow.operators.flat import flat_events as flatten_events
from eventflow.session import run_dir, workspace
from eventflow.sources.tables import read_events, table_path


def publish_event_views(spark: SparkSession, tables_dir: str,
                        only: tuple[str, ...] = views.VIEW_ORDER) -> list[str]:
    """Publish views over the event table under ``tables_dir``.

    The event table is registered as ``web_events`` (SQL over its files, so it
    follows later loads) and the views are created or replaced on top of it.
    """
    spark.sql(f"CREATE OR REPLACE TEMP VIEW web_events AS SELECT * FROM parquet.`{table_path(tables_dir, 'web_events')}`")
    return views.publish_views(spark, "web_events", only=only)


def published_view(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Publish the named view (and what it reads) over the event table; read it."""
    publish_event_views(spark, tables_dir, only=(name,))
    return spark.table(name)


def daily_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    return published_view(spark, tables_dir, "daily_kpis")


def daily_kpis_exact(spark: SparkSession, tables_dir: str) -> DataFrame:
    return views.daily_kpis_exact(read_events(spark, tables_dir))


def daily_page_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    return views.daily_page_views(read_events(spark, tables_dir))


def daily_active_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    return views.daily_active_users(read_events(spark, tables_dir))


def approx_daily_active_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    return views.approx_daily_active_users(read_events(spark, tables_dir))


def daily_median_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    return views.daily_median_value(read_events(spark, tables_dir))


def page_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return published_view(spark, tables_dir, "page_metrics")


def page_metrics_frame(spark: SparkSession, tables_dir: str) -> DataFrame:
    return views.page_metrics(read_events(spark, tables_dir))


def page_view_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return views.page_view_totals(page_metrics_frame(spark, tables_dir))


def top_page_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return published_view(spark, tables_dir, "top_page_titles")


def top_page_titles_k(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    return views.top_page_titles(page_metrics_frame(spark, tables_dir), max_rank=k)


def preview_limit(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    return views.top_titles_preview(page_metrics_frame(spark, tables_dir), n)


def daily_top_page_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return views.daily_top_page_titles(page_metrics_frame(spark, tables_dir))


def filter_event_name(spark: SparkSession, tables_dir: str, name: str = "page_view") -> DataFrame:
    return ev.filter_event_name(read_events(spark, tables_dir), name)


def filter_param_present(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ev.filter_param_present(read_events(spark, tables_dir), "page_title")


def param_lookup(spark: SparkSession, tables_dir: str, key: str = "page_title") -> DataFrame:
    return ev.param_lookup(read_events(spark, tables_dir), key)


def unnest_event_params(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ev.unnest_event_params(read_events(spark, tables_dir))


def json_extract_array(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ev.json_extract_array(read_events(spark, tables_dir))


def json_extract_scalar(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ev.json_extract_scalar(read_events(spark, tables_dir))


def param_key_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ev.param_key_profile(read_events(spark, tables_dir))


def parse_event_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ev.parse_event_dates(read_events(spark, tables_dir))


def event_date_spread(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ev.event_date_spread(read_events(spark, tables_dir))


def partition_row_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ev.partition_row_count(read_events(spark, tables_dir))


def repeated_rows_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ev.repeated_rows_report(read_events(spark, tables_dir))


def row_count_gate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ev.row_count_gate(read_events(spark, tables_dir))


def row_level_expectations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ev.row_level_expectations(read_events(spark, tables_dir))


def session_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return browsers.session_summary(read_events(spark, tables_dir))


def purchase_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    return browsers.purchase_funnel(read_events(spark, tables_dir))


def weekly_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    return browsers.weekly_retention(read_events(spark, tables_dir))


def item_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return shop.item_sales(read_events(spark, tables_dir))


def items_bought_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    return shop.items_bought_together(read_events(spark, tables_dir))


def purchase_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    return shop.purchase_sources(read_events(spark, tables_dir))


def person_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return people.person_ids(read_events(spark, tables_dir), run_dir(spark, "person_ids"))


def flat_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The flat table as written: one Parquet dataset partitioned by ingest date, replaced by each run."""
    path = f"{workspace(spark, tables_dir, 'flat_events')}/flat_events"
    flat = flatten_events(read_events(spark, tables_dir))
    flat.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("ingest_date").parquet(path)
    return spark.read.schema(flat.schema).parquet(path).select(*flat.columns)


def event_name_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ev.event_name_variants(read_events(spark, tables_dir))
