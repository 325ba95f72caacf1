"""Ranking without funnelling every row through one task.

``rank() OVER (ORDER BY v DESC)`` with no partition moves every row to a
single task. Here the rank of a value is 1 plus the number of rows with a
strictly larger value, computed on the *distinct* values only: their counts
are aggregated in parallel, the running sum runs over one row per distinct
value (at most sqrt(2N) of them when the values are counts adding up to N),
and the ranks are joined back on the value. Most rows share a few small
values, so that join must not deal rows out by value: ranks over all rows are
broadcast, which the bound allows (some tens of MB for 10^12 counted events).
Ranks within groups have no such bound; there adaptive execution broadcasts
them once their size is measured, or splits the frequent values.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window, functions as F


def rank_desc(df: DataFrame, value: str, rank_col: str, by: tuple[str, ...] = (),
              max_rank: int | None = None) -> DataFrame:
    """Add ``rank_col``: 1 + number of rows (within ``by``) with a larger ``value``.

    Ties share a rank and leave a gap (1, 1, 3). With ``max_rank`` only rows
    ranked at or below it are kept, ties at the cut included; the cut is
    applied to the small table of distinct values before the join. Without
    ``by``, ``value`` must be a count of events.
    """
    counts = df.groupBy(*by, value).agg(F.count(F.lit(1)).alias("_rows_with_value"))
    w = (Window.partitionBy(*by).orderBy(F.col(value).desc())
         .rowsBetween(Window.unboundedPreceding, -1))
    ranks = counts.select(
        *by, value,
        (F.coalesce(F.sum("_rows_with_value").over(w), F.lit(0)) + 1).cast("long").alias(rank_col))
    if max_rank is not None:
        ranks = ranks.where(F.col(rank_col) <= max_rank)
    keys = [*by, value]
    left = df.alias("_l")
    right = (ranks if by else F.broadcast(ranks)).alias("_r")
    cond = reduce(lambda a, b: a & b,
                  [F.col(f"_l.{k}").eqNullSafe(F.col(f"_r.{k}")) for k in keys])
    joined = left.join(right, cond, "inner")
    return joined.select(*[F.col(f"_l.{c}") for c in df.columns], F.col(f"_r.{rank_col}"))


def running_counts(counts: DataFrame, by: str, value: str, n: str = "_c") -> DataFrame:
    """Add ``_upto`` (rows with a value at or below this one, within ``by``) and ``_total``.

    ``counts`` holds one row per (by, value) with its row count ``n``. Values
    fall into blocks about 2 % wide, worked out from the value alone, so a group
    with very many distinct values is spread over several tasks; each block's
    starting count comes from a running sum over the small table of block totals.
    """
    size = F.floor(32 * F.log2(1 + F.abs(F.col(value).cast("double"))))
    ranged = counts.withColumn("_block", F.when(F.col(value) < 0, -size).otherwise(size))
    totals = ranged.groupBy(by, "_block").agg(F.sum(n).alias("_bt"))
    earlier = Window.partitionBy(by).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select(F.col(by).alias("_by"), F.col("_block").alias("_blk"),
                           F.coalesce(F.sum("_bt").over(earlier), F.lit(0)).alias("_before"),
                           F.sum("_bt").over(Window.partitionBy(by)).alias("_total"))
    joined = ranged.join(starts, F.col(by).eqNullSafe(F.col("_by")) & (F.col("_block") == F.col("_blk")))
    within = (Window.partitionBy(by, "_block").orderBy(value)
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return joined.withColumn("_upto", F.col("_before") + F.sum(n).over(within)) \
        .drop("_by", "_blk", "_before", "_block")


def lower_median(counts: DataFrame, by: str, value: str, n: str = "_c", alias: str = "median") -> DataFrame:
    """Per group, the k-th smallest value (k = ceil(rows / 2)), from (by, value, n) counts."""
    running = running_counts(counts, by, value, n)
    k = F.ceil(F.col("_total") / 2)
    picked = running.where((F.col("_upto") >= k) & (F.col("_upto") - F.col(n) < k))
    return picked.select(by, F.col(value).alias(alias))
