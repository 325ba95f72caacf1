"""Near-duplicate vectors, found through the reference points nearest to them."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from eventflow.llm.common import deal_hot_groups, saved, whole_groups
from eventflow.llm.components import components
from eventflow.llm.vectors import matrix, usable
from eventflow.sources.tables import read_table

TILE = 1024


def unit(vectors: np.ndarray) -> np.ndarray:
    """Rows as directions in double precision; scaling first keeps very large and small ones exact."""
    vectors = vectors.astype(np.float64)
    vectors = vectors / np.abs(vectors).max(1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def choose_pivots(vectors: DataFrame, most: int, apart: float = 0.5) -> dict[int, np.ndarray]:
    """Up to ``most`` reference points for each vector length, from ``vectors (vec_id, embedding)``.

    They come from a sample of four times as many vectors, drawn by hash, and
    lie below a cosine of ``apart`` from each other. Otherwise a large group of
    near copies would fill up with pivots that are all about equally near.
    """
    drawn = vectors.orderBy(F.xxhash64("vec_id"), "vec_id", F.xxhash64("embedding")).limit(4 * most).select("embedding").collect()
    by_length: dict[int, list] = {}
    for (vector,) in drawn:
        by_length.setdefault(len(vector), []).append(vector)
    chosen = {}
    for dims, rows in by_length.items():
        rest, kept = unit(np.array(rows)), []
        while len(rest) and len(kept) < most:
            kept.append(rest[0])
            rest = rest[1:][rest[1:] @ rest[0] < apart]
        chosen[dims] = np.array(kept)
    return chosen


def nearest_pivots(vectors: DataFrame, pivots: dict[int, np.ndarray], nearest: int) -> DataFrame:
    """Add ``near``: the numbers of each vector's ``nearest`` pivots, in increasing order.

    A vector of a length that no pivot has is described by none: ``near`` is
    then the single entry -1, so that all such vectors meet each other.
    """
    def run(batches):
        for batch in batches:
            column = batch.column("embedding")
            lengths = column.value_lengths().to_numpy()
            near: list[list[int]] = [[-1]] * batch.num_rows
            for dims in np.unique(lengths).tolist():
                if dims in pivots:
                    at = np.flatnonzero(lengths == dims)
                    close = unit(matrix(pa.chunked_array([column.take(pa.array(at))]), dims)) @ pivots[dims].T
                    count = min(nearest, close.shape[1])
                    first = np.sort(np.argpartition(-close, count - 1, axis=1)[:, :count], axis=1)
                    for row, found in zip(at.tolist(), first.tolist()):
                        near[row] = found
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(near, pa.list_(pa.int32()))],
                                             [*batch.schema.names, "near"])

    return vectors.mapInArrow(run, vectors.schema.simpleString()[7:-1] + ",near:array<int>")


def forest(linked: np.ndarray) -> list[tuple[int, int]]:
    """Enough of the links in a matrix (rows to columns) to connect what they all connect."""
    n_rows, n_columns = linked.shape
    if np.count_nonzero(linked) < n_rows + n_columns:
        return list(zip(*(x.tolist() for x in np.nonzero(linked))))
    found = []
    rows, columns = np.ones(n_rows, bool), np.ones(n_columns, bool)
    for start in range(n_rows):
        reached = [(start, True)] if rows[start] else []
        rows[start] = False
        while reached:
            at, is_row = reached.pop()
            if is_row:
                new = np.flatnonzero(linked[at] & columns)
                columns[new] = False
                found += [(at, x) for x in new.tolist()]
            else:
                new = np.flatnonzero(linked[:, at] & rows)
                rows[new] = False
                found += [(x, at) for x in new.tolist()]
            reached += [(x, not is_row) for x in new.tolist()]
    return found


def link_in_lists(postings: DataFrame, threshold: float, shared: int) -> DataFrame:
    """Compare the vectors of each pivot's list.

    A pair counts if it shares ``shared`` pivots, and only in the list of the
    first pivot it shares, so no pair counts twice. Gives ``(a, b, copies)``:
    rows with a null ``b`` say how many vectors ``a`` links to, the others
    connect what is linked.
    """
    keys = ["pivot", "dims", "block_a", "block_b"]

    def compare(group: pa.Table):
        pivot, dims, block_a, block_b = (group[k][0].as_py() for k in keys)
        ids, copies, block = (group[k].to_numpy() for k in ("class", "copies", "block"))
        direction, near = unit(matrix(group["embedding"], dims)), matrix(group["near"], len(group["near"][0]))
        totals, links = np.zeros(len(ids), np.int64), []
        for i in range(0, len(ids), TILE):
            for j in range(i, len(ids), TILE):
                a, b = slice(i, i + TILE), slice(j, j + TILE)
                common = np.zeros((len(ids[a]), len(ids[b])), np.int8)
                earlier = np.zeros(common.shape, bool)
                for x in near[a].T:
                    for y in near[b].T:
                        same = x[:, None] == y
                        common += same
                        earlier |= same & (x < pivot)[:, None]
                linked = (common >= min(shared, near.shape[1])) & ~earlier & (direction[a] @ direction[b].T >= threshold)
                if i == j:
                    linked &= np.tri(len(linked), k=-1, dtype=bool).T
                if block_a != block_b:  # pairs within one block meet in that block's own group
                    linked &= block[a][:, None] != block[b]
                totals[a] += linked @ copies[b]
                totals[b] += copies[a] @ linked
                links += [(i + x, j + y) for x, y in forest(linked)]
        return ids, totals, links

    def run(batches):
        for rows, starts in whole_groups(batches, keys):
            for start, end in zip(starts, starts[1:]):
                if end - start < 2:
                    continue
                ids, totals, links = compare(rows.slice(start, end - start))
                some = np.flatnonzero(totals)
                x, y = np.array(links, np.int64).reshape(-1, 2).T
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.concatenate([ids[some], ids[x]])),
                    pa.concat_arrays([pa.nulls(len(some), pa.int64()), pa.array(ids[y])]),
                    pa.concat_arrays([pa.array(totals[some]), pa.nulls(len(x), pa.int64())])], ["a", "b", "copies"])

    return (postings.repartition(*keys).sortWithinPartitions(*keys)
            .mapInArrow(run, "a long, b long, copies long"))


def near_vectors(vectors: DataFrame, threshold: float = 0.9, pivots: int = 256, nearest: int = 6, shared: int = 2,
                 list_rows: int = 8192) -> DataFrame:
    """``(vec_id, n_links, component_id, kept)`` of every row of ``vectors (vec_id, embedding)``.

    Two vectors are linked when their cosine is ``threshold`` or more and they
    share ``shared`` of the ``nearest`` pivots that describe each; no other
    links are reported. With the default numbers about 97 of 100 pairs at a
    cosine of exactly 0.9 share enough, nearly all at 0.95, and copies always.
    Pivots are a bounded sample of ``pivots`` vectors; every vector is indexed.

    ``n_links`` counts the other vectors linked directly, copies included;
    ``component_id`` is the least ``vec_id`` reachable and ``kept`` marks the
    row that carries it. Vectors that are null, empty or all zero, or hold a
    null or non-finite component, link with nothing, nor do vectors of
    different lengths. Rows that repeat an id are vectors of their own.
    Exact copies are compared once; lists of over ``list_rows`` vectors are
    dealt out in pairs of blocks.
    """
    e = F.col("embedding")
    keyed = saved(vectors.select(
        F.col("vec_id").cast("long"), (usable(e) & F.coalesce(F.exists(e, lambda x: x != 0), F.lit(False))).alias("usable"),
        F.xxhash64(F.lit(1), e).alias("h1"), F.xxhash64(F.lit(2), e).alias("h2")))
    classes = keyed.where("usable").groupBy("h1", "h2").agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies"))
    # Numbers of their own, as different vectors can share an id.
    classes = saved(classes.withColumn("class", F.monotonically_increasing_id()))
    chosen = (vectors.select(F.col("vec_id").cast("long"), "embedding", F.xxhash64(F.lit(1), e).alias("h1"),
                             F.xxhash64(F.lit(2), e).alias("h2"))
              .join(classes, ["vec_id", "h1", "h2"])
              .select("class", "vec_id", "embedding", "copies").dropDuplicates(["class"]))
    described = nearest_pivots(chosen, choose_pivots(chosen, pivots), nearest)
    # The first pivot that a pair shares is never among the last ``shared - 1`` of either.
    lists = F.slice("near", F.lit(1), F.greatest(F.size("near") - (shared - 1), F.lit(1)))
    postings = saved(described.withColumn("dims", F.size("embedding")).withColumn("pivot", F.explode(lists)))
    dealt = deal_hot_groups(postings, ["pivot", "dims"], F.col("class"), list_rows)
    found = saved(link_in_lists(dealt, threshold, shared))
    totals = found.where("b is null").groupBy(F.col("a").alias("class")).agg(F.sum("copies").alias("others"))
    named = (classes.join(totals, "class", "left")
             .join(components(found.where("b is not null").select("a", "b")).withColumnRenamed("node", "class"), "class", "left"))
    least = named.where("component is not null").groupBy("component").agg(F.min("vec_id").alias("component_id"))
    named = named.join(least, "component", "left").select(
        "h1", "h2", F.lit(True).alias("usable"), F.coalesce("component_id", "vec_id").alias("component_id"),
        (F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    return keyed.join(named, ["h1", "h2", "usable"], "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"),
        (F.coalesce("component_id", "vec_id") == F.col("vec_id")).alias("kept"))


def vector_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all embeddings at a cosine of 0.9."""
    return near_vectors(read_table(spark, tables_dir, "embeddings").select("vec_id", "embedding"))
