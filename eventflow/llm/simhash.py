"""Near-duplicate documents by SimHash fingerprints and multi-index hashing."""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, functions as F

from eventflow.llm.common import deal_hot_groups, map_texts, saved, text_bytes, text_slices, whole_groups, word_spans
from eventflow.llm.components import components
from eventflow.sources.tables import read_table

BITS = 64
SHINGLES_AT_ONCE = 1 << 16


def fingerprint(text: bytes, shingle_words: int) -> int:
    """A bit is set if it is set in over half of the shingles' hashes; no words, no bits."""
    joined, starts, ends = word_spans(text.lower())
    if not len(starts):
        return 0
    size = min(shingle_words, len(starts))
    starts, ends = starts[: len(starts) - size + 1], ends[size - 1:]
    counts = np.zeros(BITS, np.int64)
    for k in range(0, len(starts), SHINGLES_AT_ONCE):
        part = slice(k, k + SHINGLES_AT_ONCE)
        hashes = np.array([xxhash.xxh64_intdigest(joined[s:e], 42)
                           for s, e in zip(starts[part].tolist(), ends[part].tolist())], "<u8")
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(starts), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 4) -> DataFrame:
    """``(doc_id, fingerprint)`` of every row, over its whole text with A-Z in lower case.

    Shingles are runs of ``shingle_words`` words, repeats included; a shorter
    text is one shingle. Null, empty and blank texts have fingerprint 0.
    """
    def run(batches):
        for batch in text_slices(batches):
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([fingerprint(t, shingle_words) for t in text_bytes(batch.column("text"))], pa.int64())],
                ["doc_id", "fingerprint"])

    return map_texts(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")), run, "doc_id long, fingerprint long")


def segment_masks(max_distance: int, segments: int) -> list[tuple[int, list[int]]]:
    """For each segment of a fingerprint its bits, and the flips that form its Hamming ball.

    Radii are dealt so that two fingerprints within ``max_distance`` bits are
    within the radius in one segment at least: were each segment one bit beyond
    its radius, they would differ in ``max_distance + 1`` bits.
    """
    segments = max(1, min(segments, max_distance + 1))
    spare = max_distance + 1 - segments
    edges = [BITS * k // segments for k in range(segments + 1)]
    out = []
    for k, (low, high) in enumerate(zip(edges, edges[1:])):
        radius = spare // segments + (k < spare % segments)
        flips = [sum(1 << b for b in chosen) for r in range(radius + 1) for chosen in combinations(range(low, high), r)]
        out.append(((1 << high) - (1 << low), flips))
    return out


def signed(bits: int) -> int:
    return bits - (1 << BITS) if bits >> (BITS - 1) else bits


def lookups(table: DataFrame, max_distance: int, segments: int) -> DataFrame:
    """Each fingerprint under its own segments and under those of the balls around them.

    Of two segments that differ, only the one whose lowest differing bit is 0
    looks the other up, which halves the rows and misses no pair.
    """
    parts = []
    for number, (mask, flips) in enumerate(segment_masks(max_distance, segments)):
        keys = F.array(*[F.struct(F.lit(signed(f)).alias("flip"), F.lit(signed(f & -f)).alias("lowest")) for f in flips])
        free = F.filter(keys, lambda f: F.col("fingerprint").bitwiseAND(f["lowest"]) == 0)
        found = F.transform(free, lambda f: F.col("fingerprint").bitwiseXOR(f["flip"]).bitwiseAND(F.lit(signed(mask))))
        parts.append(F.transform(found, lambda bits: F.struct(F.lit(number).alias("segment"), bits.alias("bits"))))
    return (table.withColumn("at", F.explode(F.concat(*parts)))
            .select("at.segment", "at.bits", "fingerprint", "low"))


def bucket_links(prints: np.ndarray, max_distance: int) -> list[tuple[int, int]]:
    """Pairs within ``max_distance`` bits, as many as it takes to connect what they connect."""
    if len(prints) <= 512 and (np.bitwise_count(prints[:, None] ^ prints) <= max_distance).sum() == len(prints):
        return []
    found, rest = [], np.arange(len(prints))
    while len(rest) > 1:
        reached, rest = [int(rest[0])], rest[1:]
        while reached and len(rest):
            at = reached.pop()
            near = np.bitwise_count(prints[rest] ^ prints[at]) <= max_distance
            if near.any():
                new = rest[near].tolist()
                found += [(at, x) for x in new]
                reached += new
                rest = rest[~near]
    return found


def near_fingerprints(table: DataFrame, max_distance: int, segments: int = 3, bucket_rows: int = 20_000) -> DataFrame:
    """Links ``(a, b)`` that connect all of ``table (fingerprint, low)`` within ``max_distance`` bits.

    Multi-index hashing: fingerprints meet in a bucket when one lies in the
    small Hamming ball around a segment of the other, and their whole distance
    is then counted. A bucket yields the links of a spanning forest, fewer than
    it has rows; one of over ``bucket_rows`` is dealt out in pairs of blocks.
    """
    keys = ["segment", "bits", "block_a", "block_b"]

    def run(batches):
        for rows, starts in whole_groups(batches, keys):
            prints, low = rows["fingerprint"].to_numpy().view(np.uint64), rows["low"].to_numpy()
            sizes = np.diff(starts)
            a, b = [], []
            pairs = starts[:-1][sizes == 2]
            near = pairs[np.bitwise_count(prints[pairs] ^ prints[pairs + 1]) <= max_distance]
            a.append(low[near])
            b.append(low[near + 1])
            for k in np.flatnonzero(sizes > 2).tolist():
                start = starts[k]
                links = bucket_links(prints[start:starts[k + 1]], max_distance)
                if links:
                    links = np.array(links) + start
                    a.append(low[links[:, 0]])
                    b.append(low[links[:, 1]])
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(a)), pa.array(np.concatenate(b))], ["a", "b"])

    rows = deal_hot_groups(lookups(table, max_distance, segments), ["segment", "bits"], F.col("fingerprint"), bucket_rows)
    return rows.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(run, "a long, b long")


def near_duplicates(docs: DataFrame, shingle_words: int = 4, max_distance: int = 4) -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` of every document.

    Documents are linked when their fingerprints differ in ``max_distance``
    bits or fewer; a component is named by its least ``doc_id``. Documents
    without words share fingerprint 0 and are linked like any others. Rows that
    repeat a ``doc_id`` each get a row; an empty table gives no rows.
    """
    prints = saved(fingerprints(docs, shingle_words))
    table = saved(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("low")))
    found = components(near_fingerprints(table, max_distance))
    named = table.join(found, table.low == found.node, "left").select(
        "fingerprint", F.coalesce("component", "low").alias("component_id"))
    return prints.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def simhash_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents, fingerprints as 16 hex digits."""
    groups = near_duplicates(read_table(spark, tables_dir, "documents"))
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
