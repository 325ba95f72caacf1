"""What several operators of this package share: saved results, hot groups, word bytes."""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.types import StructType

# What separates words, everywhere in this package: space and the control
# characters tab to carriage return. ``bytes.split()`` splits at the same ones.
WORD = r"[^\x20\x09-\x0D]+"
SPACES = r"[\x20\x09-\x0D]+"
BATCH_BYTES = 4 << 20


def shared_folder(spark: SparkSession) -> str:
    """The folder that all executors share, as the session names it in ``spark.checkpoint.dir``.

    A session on one machine without such a setting gets a temporary folder.
    """
    context = spark.sparkContext
    if not context.getCheckpointDir():
        path = spark.conf.get("spark.checkpoint.dir", None)
        if not path and not context.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; it must name a folder that all executors share")
        context.setCheckpointDir(path or tempfile.mkdtemp(prefix="checkpoints-"))
    return context.getCheckpointDir()


def saved(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared folder.

    Later steps read the files, so a lost executor costs no recomputation of
    what led here.
    """
    shared_folder(df.sparkSession)
    return df.checkpoint(eager=True)


def set_aside(df: DataFrame, used: list[str], made: list[str]) -> tuple[DataFrame, list[Column]]:
    """``df`` with all columns but ``used`` under names that clash with nothing, and how to get them back.

    Those named like the columns to be ``made`` are dropped.
    """
    others = [c for c in df.columns if c not in {*used, *made}]
    renamed = df.select(*used, *[F.col(f"`{c}`").alias(f"other_{k}") for k, c in enumerate(others)])
    return renamed, [F.col(f"other_{k}").alias(c) for k, c in enumerate(others)]


def partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def deal_hot_groups(rows: DataFrame, keys: list[str], by: Column, most: int) -> DataFrame:
    """Split every group of over ``most`` rows so that each pair of its rows still meets.

    A group's rows fall into blocks by the hash of ``by``; each pair of blocks
    becomes a group of its own, told apart by the added columns ``block_a`` and
    ``block_b``; ``block`` is the row's own. Small groups keep one block, and
    each row stays one row there.
    """
    hot = (rows.groupBy(*keys).count().where(F.col("count") > most)
           .select(*[F.col(k).alias(f"hot_{k}") for k in keys], F.ceil(F.col("count") * 2 / most).cast("int").alias("blocks")))
    same = [F.col(k) == F.col(f"hot_{k}") for k in keys]
    own = F.coalesce(F.pmod(F.xxhash64(by), F.col("blocks")).cast("int"), F.lit(0))
    pairs = F.when(F.col("blocks").isNull(), F.array(F.struct(F.lit(0).alias("a"), F.lit(0).alias("b")))).otherwise(
        F.transform(F.sequence(F.lit(0), F.col("blocks") - 1),
                    lambda other: F.struct(F.least(own, other).alias("a"), F.greatest(own, other).alias("b"))))
    return (rows.join(hot, same, "left").select(*rows.columns, own.alias("block"), F.explode(pairs).alias("pair"))
            .select(*rows.columns, "block", F.col("pair.a").alias("block_a"), F.col("pair.b").alias("block_b")))


def whole_groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Regroup batches sorted by ``keys`` so that no group is cut.

    Yields a table and the row numbers where its groups start, with the
    table's length at the end.
    """
    held: list[pa.Table] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        table = pa.Table.from_batches([batch])
        if held and all(held[-1][k][-1] == table[k][0] == table[k][-1] for k in keys):
            held.append(table)
            continue
        table = pa.concat_tables([*held, table]).combine_chunks()
        starts = group_starts(table, keys)
        last = int(starts[-2])
        if last:
            yield table.slice(0, last), starts[:-1]
        held = [table.slice(last)]
    if held:
        table = pa.concat_tables(held).combine_chunks()
        yield table, group_starts(table, keys)


def group_starts(table: pa.Table, keys: list[str]) -> np.ndarray:
    new = np.zeros(table.num_rows, bool)
    new[0] = True
    for k in keys:
        values = table[k].to_numpy()
        new[1:] |= values[1:] != values[:-1]
    return np.append(np.flatnonzero(new), table.num_rows)


def slices(batches: Iterator[pa.RecordBatch], column: str, most: int, length: Callable[[pa.Array], pa.Array]) -> Iterator[pa.RecordBatch]:
    """Cut batches into pieces in which the lengths of ``column`` add up to about ``most``, at least one row each."""
    for batch in batches:
        sizes = pc.fill_null(length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        piece = np.cumsum(sizes.astype(np.int64)) // most
        cuts = [0, *(np.flatnonzero(np.diff(piece)) + 1).tolist(), batch.num_rows]
        for start, end in zip(cuts, cuts[1:]):
            if end > start:
                yield batch.slice(start, end - start)
    pa.default_memory_pool().release_unused()  # workers are kept for later stages


def text_slices(batches: Iterator[pa.RecordBatch], column: str = "text", most_bytes: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """Cut batches into pieces of about ``most_bytes`` of text."""
    return slices(batches, column, most_bytes, pc.binary_length)


def map_texts(df: DataFrame, run: Callable, schema: str | StructType) -> DataFrame:
    """``df.mapInArrow(run, schema)`` with batches bounded by bytes, as texts can be very long.

    The bound is a setting of the session, which Spark reads when the rows are needed.
    """
    df.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))
    return df.mapInArrow(run, schema)


def text_bytes(column: pa.Array) -> list[bytes]:
    """Texts as UTF-8 bytes; null counts as empty."""
    return [t or b"" for t in column.cast(pa.binary()).to_pylist()]


def word_spans(text: bytes) -> tuple[bytes, np.ndarray, np.ndarray]:
    """The words joined by single spaces, with where each starts and ends in that."""
    joined = b" ".join(text.split())
    if not joined:
        return joined, np.empty(0, np.int64), np.empty(0, np.int64)
    gaps = np.flatnonzero(np.frombuffer(joined, np.uint8) == 32)
    return joined, np.concatenate(([0], gaps + 1)), np.append(gaps, len(joined))
