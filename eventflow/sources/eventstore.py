"""The event table and its views in one folder, which any later session can open.

A store needs no metastore: ``web_events`` is the event table (Parquet,
partitioned by ingest date and source file) and ``views`` holds the name and
SQL text of each view in the order in which they build on each other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from eventflow.contract import TABLE_COLUMNS
from eventflow.operators.views import VIEW_ORDER, view_definitions
from eventflow.sources.eventtable import SOURCE_FILE

EVENT_TABLE = "web_events"


def store_events(events: DataFrame, table: str, gather: bool = True) -> None:
    """Make ``events`` the whole event table at ``table``, in place of what was there.

    Rows of a day are brought together first, or else written by the tasks that read them.
    """
    rows = events.withColumn(SOURCE_FILE, F.lit(None).cast("string"))
    rows = rows.hint("rebalance", F.col("ingest_date")) if gather else rows
    rows.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("ingest_date", SOURCE_FILE).parquet(table)


def store_views(spark: SparkSession, root: str) -> None:
    """Store the definitions of the three event views, in place of those that were there."""
    definitions = view_definitions(EVENT_TABLE)
    rows = [(k, name, definitions[name]) for k, name in enumerate(VIEW_ORDER)]
    spark.createDataFrame(rows, "place int, name string, definition string").coalesce(1).write.mode("overwrite").parquet(f"{root}/views")


def open_store(spark: SparkSession, root: str) -> dict[str, str]:
    """Make the store's table and views known to ``spark`` by name; each name with ``table`` or ``view``.

    Both are read anew by every query, so they show rows that were loaded later.
    """
    columns = ", ".join(TABLE_COLUMNS)
    spark.sql(f"CREATE OR REPLACE TEMP VIEW {EVENT_TABLE} AS SELECT {columns} FROM parquet.`{root}/{EVENT_TABLE}`")
    kinds = {EVENT_TABLE: "table"}
    for row in spark.read.parquet(f"{root}/views").orderBy("place").collect():
        spark.sql(f"CREATE OR REPLACE TEMP VIEW {row['name']} AS {row['definition']}")
        kinds[row["name"]] = "view"
    return kinds


def object_counts(spark: SparkSession, kinds: dict[str, str]) -> DataFrame:
    """``(object_name, object_type, n_rows)`` of an opened store.

    Page views are added up by title, as ``top_page_titles`` does it, so that one
    pass over the events and their parameters gives the sizes of both views.
    """
    by_title = "(SELECT sum(page_view_count) AS n FROM page_metrics GROUP BY page_title)"
    rows = {name: f"coalesce(sum(n), 0) AS n_rows FROM {by_title}" if name == "page_metrics" else f"count(*) AS n_rows FROM {name}" for name in kinds}
    return spark.sql(" UNION ALL ".join(f"SELECT '{name}' AS object_name, '{kind}' AS object_type, {rows[name]}" for name, kind in kinds.items()))
