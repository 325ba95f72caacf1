"""The views kept current while event rows arrive as a stream.

Each ``start_*`` function takes a streaming DataFrame of event rows (any
source: files landing in a folder, a message bus, ...), a work folder on
shared storage and a trigger, and returns the running query. Progress lives
in the checkpoint under the work folder, so a stopped query resumes where it
left off. No watermark is set: late rows of any age still count, as in the
batch views.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery

from eventflow.functions.dates import parse_event_date
from eventflow.operators.ranking import lower_median
from eventflow.operators.views import PAGE_VIEW, titled_page_views


def _trigger(writer, available_now: bool):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")


# ---- page views per title: a plain streaming aggregation ------------------

def start_page_title_totals(events: DataFrame, work: str, available_now: bool = True) -> StreamingQuery:
    """Running page views per title; each trigger writes the (small) totals table anew.

    Every version has its own folder, so readers always find a whole one. This
    run's versions before the last two are removed.
    """
    totals = titled_page_views(events).groupBy("page_title").agg(
        F.count(F.lit(1)).cast("long").alias("total_page_views"))
    spark, made = events.sparkSession, []

    def publish(batch: DataFrame, batch_id: int) -> None:
        folder = f"{work}/totals/upto={batch_id}"
        batch.write.mode("overwrite").parquet(folder)
        made.append(folder)
        if len(made) > 2:
            fs, old = _hadoop_fs(spark, made.pop(0))
            fs.delete(old, True)

    writer = (totals.writeStream.outputMode("complete").foreachBatch(publish)
              .option("checkpointLocation", f"{work}/checkpoint"))
    return _trigger(writer, available_now).start()


def page_title_totals(spark: SparkSession, work: str) -> DataFrame:
    """The totals as of the latest finished trigger."""
    return spark.read.parquet(f"{work}/totals/upto={latest_version(spark, f'{work}/totals')}")


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def latest_version(spark: SparkSession, root: str, parts: tuple[str, ...] = ("",)) -> int | None:
    """The highest ``upto=<batch id>`` under ``root`` of which all parts are complete, or None."""
    fs, folder = _hadoop_fs(spark, root)
    if not fs.exists(folder):
        return None
    names = [status.getPath().getName() for status in fs.listStatus(folder)]
    done = [int(name[len("upto="):]) for name in names if name.startswith("upto=") and all(
        fs.exists(_hadoop_fs(spark, "/".join(filter(None, (root, name, part, "_SUCCESS"))))[1]) for part in parts)]
    return max(done, default=None)


# ---- daily KPIs: per-batch partial aggregates, folded on read -------------

_PARTS = ("views", "users", "values")


def _write_partial(df: DataFrame, path: str, batch_id: int) -> None:
    # One folder per batch, written even when the batch holds no rows, so the
    # partial always has a schema to read and a replayed batch replaces its own.
    df.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")


def latest_snapshot(spark: SparkSession, work: str) -> int | None:
    """The highest batch id folded into a complete snapshot, or None."""
    return latest_version(spark, f"{work}/snapshot", _PARTS)


def _folded(spark: SparkSession, work: str, part: str, upto: int | None = None) -> DataFrame:
    """Rows of one partial: the latest snapshot plus the batches after it (up to ``upto``)."""
    snap = latest_snapshot(spark, work)
    if upto is not None and snap is not None and snap >= upto:  # never read the snapshot being written
        snap = None
    rows = spark.read.parquet(f"{work}/{part}")
    if snap is not None:
        rows = rows.where(F.col("batch_id") > snap)
    if upto is not None:
        rows = rows.where(F.col("batch_id") <= upto)
    rows = rows.drop("batch_id")
    if snap is not None:
        rows = spark.read.parquet(f"{work}/snapshot/upto={snap}/{part}").unionByName(rows)
    return rows


def _users(rows: DataFrame) -> DataFrame:
    return rows.select("event_date", "user_pseudo_id").distinct()


def _views(rows: DataFrame) -> DataFrame:
    return rows.groupBy("event_date").agg(F.sum("page_views").cast("long").alias("page_views"))


def _values(rows: DataFrame) -> DataFrame:
    return rows.groupBy("event_date", "event_value_in_usd").agg(F.sum("n").cast("long").alias("n"))


def _snapshot(spark: SparkSession, work: str, batch_id: int) -> None:
    """Fold the previous snapshot and every partial up to this batch into snapshot ``upto=batch_id``.

    Reads then touch one snapshot and the few batches after it, however long
    the stream has run. A snapshot is used only once all three parts are
    complete; a batch run again rewrites its own snapshot from the same inputs.
    """
    for part, fold in (("views", _views), ("users", _users), ("values", _values)):
        fold(_folded(spark, work, part, upto=batch_id)).write.mode("overwrite") \
            .parquet(f"{work}/snapshot/upto={batch_id}/{part}")


def start_daily_kpis(events: DataFrame, work: str, available_now: bool = True,
                     snapshot_every: int = 20) -> StreamingQuery:
    """Keep per-batch partials: page views per date, distinct (date, user) pairs, value counts.

    Distinct counts are not streaming aggregates, so each micro-batch is
    pre-aggregated and written under its batch id. A batch that is run again
    after a failure overwrites its own partials, so nothing is counted twice.
    Every ``snapshot_every`` batches the partials are folded into a snapshot.
    """
    slim = events.select("event_date", "event_name", "user_pseudo_id", "event_value_in_usd")
    spark = events.sparkSession

    def fold(batch: DataFrame, batch_id: int) -> None:
        _write_partial(batch.groupBy("event_date").agg(
            F.count_if(F.col("event_name") == PAGE_VIEW).alias("page_views")), f"{work}/views", batch_id)
        _write_partial(batch.where(F.col("user_pseudo_id").isNotNull())
                       .select("event_date", "user_pseudo_id").distinct(), f"{work}/users", batch_id)
        _write_partial(batch.where(F.col("event_value_in_usd").isNotNull())
                       .groupBy("event_date", "event_value_in_usd").agg(F.count(F.lit(1)).alias("n")),
                       f"{work}/values", batch_id)
        if (batch_id + 1) % snapshot_every == 0:
            _snapshot(spark, work, batch_id)

    writer = slim.writeStream.foreachBatch(fold).option("checkpointLocation", f"{work}/checkpoint")
    return _trigger(writer, available_now).start()


def daily_kpis(spark: SparkSession, work: str) -> DataFrame:
    """The KPIs over everything the stream has seen (exact lower median)."""
    views = _views(_folded(spark, work, "views"))
    users = _users(_folded(spark, work, "users")) \
        .groupBy("event_date").agg(F.count(F.lit(1)).cast("long").alias("active_users"))
    values = _values(_folded(spark, work, "values")).withColumnRenamed("n", "_c")
    median = lower_median(values, "event_date", "event_value_in_usd", "_c", "median_value_usd")
    out = (views.alias("v")
           .join(users.alias("u"), F.col("v.event_date").eqNullSafe(F.col("u.event_date")), "left")
           .join(median.alias("m"), F.col("v.event_date").eqNullSafe(F.col("m.event_date")), "left"))
    return out.select(parse_event_date(F.col("v.event_date")).alias("event_date"), F.col("v.page_views"),
                      F.coalesce(F.col("u.active_users"), F.lit(0)).cast("long").alias("active_users"),
                      F.coalesce(F.col("m.median_value_usd"), F.lit(0.0)).cast("double").alias("median_value_usd"))
