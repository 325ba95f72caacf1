"""Exact best matches by inner product, found on a bit-sliced index."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from eventflow.llm.common import saved
from eventflow.llm.vectors import matrix, usable
from eventflow.sources.tables import read_table

Bitmap = np.ndarray  # of uint64, a bit for each row


def bitmap(rows: np.ndarray) -> Bitmap:
    return np.packbits(np.append(rows, np.zeros(-len(rows) % 64, bool)), bitorder="little").view("<u8")


def add_up(columns: dict[int, list[Bitmap]]) -> dict[int, Bitmap]:
    """Add numbers held as bitmaps: ``columns[k]`` lists bitmaps that each count 2**k.

    Three bitmaps of a column become one there and a carry, until one is left.
    """
    total = {}
    k = min(columns, default=0)
    while columns:
        left = columns.pop(k, [])
        while len(left) > 1:
            a, b = left.pop(), left.pop()
            either = a ^ b
            carry = a & b
            if left:
                c = left.pop()
                carry |= either & c
                either ^= c
            left.append(either)
            columns[k + 1].append(carry)
        if left:
            total[k] = left[0]
        k += 1
    return total


class SlicedIndex:
    """The leading bits of each attribute of a block of rows, one bitmap per bit."""

    def __init__(self, ids: np.ndarray, values: np.ndarray, slices: int = 5):
        self.ids, self.values = ids, values
        self.everyone = bitmap(np.ones(len(ids), bool))
        self.least = values.min(0)
        above = values - self.least
        self.widths = [int(x).bit_length() for x in above.max(0)]
        self.dropped = [max(0, w - slices) for w in self.widths]
        self.slices = [[bitmap((above[:, d] >> k) & 1 == 1) for k in range(self.dropped[d], w)]
                       for d, w in enumerate(self.widths)]

    def best(self, query: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
        """Row numbers and scores of the ``most`` highest inner products, ties to the smaller id."""
        columns: dict[int, list[Bitmap]] = defaultdict(list)
        unknown = 0
        for d, weight in enumerate(query.tolist()):
            if not weight:
                continue
            size = abs(weight)
            unknown += size * ((1 << self.dropped[d]) - 1)
            # A negative weight counts what an attribute lacks to its highest value.
            own = self.slices[d] if weight > 0 else [~s for s in self.slices[d]]
            for bit in range(size.bit_length()):
                if size >> bit & 1:
                    for k, s in enumerate(own, self.dropped[d] + bit):
                        columns[k].append(s)
        rows = np.flatnonzero(np.unpackbits(self.reachable(add_up(columns), most, unknown).view(np.uint8),
                                            bitorder="little")[: len(self.ids)])
        scores = self.values[rows] @ query
        first = np.lexsort((self.ids[rows], -scores))[:most]
        return rows[first], scores[first]

    def reachable(self, total: dict[int, Bitmap], most: int, unknown: int) -> Bitmap:
        """Rows that can be among the ``most`` best when each sum is short by up to ``unknown``."""
        if len(self.ids) <= most:
            return self.everyone
        digits = sorted(total, reverse=True)
        tied, wanted, limit = self.everyone, most, 0
        for k in digits:  # the sum of the row in place ``most``, from the most significant slice down
            ones = tied & total[k]
            found = int(np.bitwise_count(ones).sum())
            if found >= wanted:
                tied, limit = ones, limit | 1 << k
            else:
                tied, wanted = tied & ~total[k], wanted - found
        limit -= unknown
        if limit <= 0:
            return self.everyone
        above, equal = np.zeros_like(self.everyone), self.everyone
        for k in range(max(digits[0], limit.bit_length()), -1, -1):
            ones = total.get(k)
            if limit >> k & 1:
                equal = equal & ones if ones is not None else np.zeros_like(equal)
            elif ones is not None:
                above |= equal & ones
                equal = equal & ~ones
        return above | equal


def best_matches(queries: DataFrame, rows: DataFrame, most: int = 5, scale: int = 256,
                 query_block: int = 1024, row_block: int = 16_384) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: each query's ``most`` best rows by inner product.

    Both inputs are ``(vec_id, embedding)``. Components count as
    ``floor(scale * x)``, scores are exact integers, ties go to the smaller
    ``vec_id`` and a query never finds its own id. Vectors that are null, empty
    or hold a null or non-finite component take no part, nor do rows of another
    length than the query's. Of rows that repeat an id the least vector counts.
    A query with fewer rows to find gets them all; one without any gets none.

    Every block of rows is indexed by itself and answers every block of
    queries; only each block's best go on, so no task holds more than a block
    of either.
    """
    def whole(df: DataFrame) -> DataFrame:
        numbers = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
        return (df.where(usable(F.col("embedding"))).groupBy("vec_id").agg(F.min(numbers).alias("v"))
                .withColumn("dims", F.size("v")))

    def blocks(n: int, size: int) -> int:
        return max(1, -(-n // size))

    rows, queries = saved(whole(rows)), saved(whole(queries))
    n_rows, n_queries = blocks(rows.count(), row_block), blocks(queries.count(), query_block)
    own = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    rows = rows.withColumn("row_block", own(n_rows)).withColumn("query_block", every(n_queries))
    queries = queries.withColumn("query_block", own(n_queries)).withColumn("row_block", every(n_rows))
    keys = ["dims", "query_block", "row_block"]

    def search(asked: pa.Table, given: pa.Table) -> pa.Table:
        out = []
        if asked.num_rows and given.num_rows:
            dims = asked["dims"][0].as_py()
            ids = given["vec_id"].to_numpy()
            index = SlicedIndex(ids, matrix(given["v"], dims))
            for query_id, query in zip(asked["vec_id"].to_pylist(), matrix(asked["v"], dims)):
                found, scores = index.best(query, most + 1)
                out += [(query_id, i, s) for i, s in zip(ids[found].tolist(), scores.tolist()) if i != query_id][:most]
        query_ids, found, scores = zip(*out) if out else ((), (), ())
        return pa.table({"query_id": pa.array(query_ids, pa.int64()), "vec_id": pa.array(found, pa.int64()),
                         "score": pa.array(scores, pa.int64())})

    found = queries.groupBy(*keys).cogroup(rows.groupBy(*keys)).applyInArrow(
        search, "query_id long, vec_id long, score long")
    ranked = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", ranked).where(F.col("rank") <= most).select("query_id", "rank", "vec_id", "score")


def vector_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five best matches, over all vectors, of every vector whose id is divisible by 50."""
    rows = read_table(spark, tables_dir, "embeddings").select("vec_id", "embedding")
    return best_matches(rows.where("vec_id % 50 = 0"), rows)


# The same search by scoring every pair, for DuckDB.
VECTOR_SEARCH_SQL = """
WITH v AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS v FROM embeddings
    WHERE len(embedding) > 0 AND len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0),
scored AS (
    SELECT q.vec_id AS query_id, r.vec_id, list_dot_product(q.v, r.v)::BIGINT AS score
    FROM v q JOIN v r ON q.vec_id % 50 = 0 AND q.vec_id <> r.vec_id AND len(q.v) = len(r.v)),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id) AS rank FROM scored)
SELECT query_id, rank::INTEGER AS rank, vec_id, score FROM ranked WHERE rank <= 5
"""
