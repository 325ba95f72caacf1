"""Files that were appended to the event table more than once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from eventflow.contract import TABLE_COLUMNS
from eventflow.operators.events import row_fingerprint

EUCLID_STEPS = 93  # enough for any two 64-bit numbers
COMMON_COPIES = 10_000  # equal rows that one task may hold
SLICE_ROWS = 50_000  # rows that one task sorts and writes, some kilobytes each


def greatest_common_divisor(a: Column, b: Column) -> Column:
    """Of two bigint columns, by Euclid's steps; 0 and b give b."""
    start = F.struct(a.cast("long").alias("a"), b.cast("long").alias("b"))
    step = lambda s, _: F.when(s["b"] == 0, s).otherwise(F.struct(s["b"].alias("a"), F.coalesce(F.try_mod(s["a"], s["b"]), F.lit(0)).cast("long").alias("b")))
    return F.reduce(F.sequence(F.lit(1), F.lit(EUCLID_STEPS)), start, step, lambda s: s["a"])


def repeated_load_factors(events: DataFrame) -> DataFrame:
    """``(stream_id, ingest_date, times)``: how often each stream's file of a day was appended.

    A file appended k times leaves each of its rows k times over, so ``times``
    is the greatest number that divides the copies of every distinct row. Only
    the different numbers of copies of a day are gathered, which are few.
    """
    prints = events.select("stream_id", "ingest_date", *row_fingerprint(events, TABLE_COLUMNS))
    copies = prints.groupBy("stream_id", "ingest_date", "_fp1", "_fp2").agg(F.count(F.lit(1)).alias("copies"))
    numbers = copies.groupBy("stream_id", "ingest_date").agg(F.collect_set("copies").alias("numbers"))
    return numbers.select("stream_id", "ingest_date", F.reduce("numbers", F.lit(0).cast("long"), greatest_common_divisor).alias("times"))


def with_times(events: DataFrame, factors: DataFrame) -> DataFrame:
    """Add ``times`` of each row's stream and day in ``factors`` (1 if not there), a few numbers a file."""
    times = F.broadcast(factors.select(F.col("stream_id").alias("_stream"), F.col("ingest_date").alias("_day"), "times"))
    same = F.col("stream_id").eqNullSafe(F.col("_stream")) & (F.col("ingest_date") == F.col("_day"))
    return events.join(times, same, "left").drop("_stream", "_day").withColumn("times", F.coalesce("times", F.lit(1)))


def kept_copies(copies: DataFrame, source: str) -> DataFrame:
    """Of ``copies (_fp1, _fp2, source, times, n)`` of each distinct row, those that stay, ``keep`` of ``n``."""
    alike = Window.partitionBy("_fp1", "_fp2")
    earlier = alike.orderBy(F.col(source).asc_nulls_first()).rowsBetween(Window.unboundedPreceding, -1)
    counted = copies.withColumn("all", F.sum("n").over(alike)).withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
    return counted.withColumn("keep", F.least("n", F.expr("all div times") - F.col("before"))).where("keep > 0").drop("all", "before")


def emptied_sources(events: DataFrame, factors: DataFrame, source: str) -> DataFrame:
    """The values of ``source`` of which ``without_repeated_loads`` keeps no row."""
    prints = with_times(events.select("stream_id", "ingest_date", source, *row_fingerprint(events, TABLE_COLUMNS)), factors)
    kept = kept_copies(prints.groupBy("_fp1", "_fp2", source, "times").agg(F.count(F.lit(1)).alias("n")), source)
    return events.where(F.col(source).isNotNull()).select(source).distinct().join(kept.select(source).distinct(), source, "left_anti")


def with_slices(events: DataFrame, slice_rows: int) -> tuple[DataFrame, int]:
    """Add ``_slice`` to rows with a fingerprint, and return how many slices there are, of about ``slice_rows`` rows each.

    Days are laid end to end, each row at a place in its day that its fingerprint
    gives, and cut every ``slice_rows`` rows: large days fill several slices,
    small ones share one, and equal rows of a day are always in the same.
    """
    days = events.where(F.col("ingest_date").isNotNull()).groupBy("ingest_date").agg(F.count(F.lit(1)).alias("_rows"))
    start = F.sum("_rows").over(Window.orderBy("ingest_date")) - F.col("_rows")
    places = days.withColumn("_start", start).toArrow()  # one row a day
    n_slices = -(-sum(places["_rows"].to_pylist()) // slice_rows)
    placed = events.join(F.broadcast(events.sparkSession.createDataFrame(places)), "ingest_date")
    slice_no = F.floor((F.col("_start") + F.pmod("_fp1", "_rows")) / slice_rows).cast("int")
    return placed.withColumn("_slice", slice_no).drop("_rows", "_start"), max(1, n_slices)


def without_repeated_loads(events: DataFrame, factors: DataFrame, source: str, common: int = COMMON_COPIES, slice_rows: int = SLICE_ROWS) -> DataFrame:
    """``events`` with each row's copies divided by ``times`` of its stream and day in ``factors`` (1 if not there).

    Of equal rows those with the least ``source`` stay. Rows are exchanged once,
    into slices of at most about ``slice_rows``, each sorted by one task, so what
    a task holds does not grow with the table. Rows with more than ``common``
    copies are counted before they are exchanged, so one that fills a day is no
    load on one task.
    """
    prints = ["_fp1", "_fp2"]
    keyed = events.select(*TABLE_COLUMNS, source, *row_fingerprint(events, TABLE_COLUMNS))
    often = F.broadcast(keyed.groupBy(*prints).count().where(F.col("count") > common).select(*prints))
    sliced, n_slices = with_slices(keyed, slice_rows)
    dealt = with_times(sliced.join(often, prints, "left_anti"), factors).repartitionById(n_slices, F.col("_slice"))
    alike = Window.partitionBy("ingest_date", "_slice", *prints).orderBy(F.col(source).asc_nulls_first())
    whole = alike.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    few = dealt.withColumn("_nth", F.row_number().over(alike)).withColumn("_all", F.count(F.lit(1)).over(whole)).where("_nth <= _all div times")
    rows = with_times(keyed.join(often, prints, "left_semi"), factors).withColumn("row", F.struct(*TABLE_COLUMNS))
    many = kept_copies(rows.groupBy(*prints, source, "times").agg(F.any_value("row").alias("row"), F.count(F.lit(1)).alias("n")), source)
    many = many.select("row.*", source, F.explode(F.sequence(F.lit(1).cast("long"), F.col("keep"))).alias("copy")).drop("copy")
    return few.select(*TABLE_COLUMNS, source).unionByName(many)
