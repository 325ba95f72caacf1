"""Removing passages that repeat an earlier document, word for word."""

from __future__ import annotations

import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from eventflow.llm.common import SPACES, WORD, map_texts, saved, set_aside, text_bytes, text_slices, word_spans
from eventflow.sources.tables import read_table

WORD_BYTES = re.compile(WORD.encode())


def cover_positions(period: int) -> tuple[int, ...]:
    """The smallest difference cover: every number below ``period`` is a difference of two entries, modulo ``period``."""
    for size in range(1, period + 1):
        for rest in combinations(range(2, period), max(0, size - 2)):
            cover = ((0, 1) + rest)[:size]
            if len({(a - b) % period for a in cover for b in cover}) == period:
                return cover
    return tuple(range(period))


def least_by_key(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row the least value among rows of its key, and whether it is the first row that has it."""
    order = np.lexsort((values, keys))
    new = np.append(True, keys[order][1:] != keys[order][:-1])
    least, first = np.empty_like(values), np.zeros(len(keys), bool)
    least[order] = values[order][np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))]
    first[order[new]] = True
    return least, first


def anchors(docs: DataFrame, window: int, period: int) -> DataFrame:
    """``(doc_id, at)``: where short word runs start that different texts share.

    Runs are ``window - period + 1`` words long and start at cover positions.
    Two equal windows, wherever they start, have such a position in common
    within their first ``period`` words, and the runs there are equal and lie
    inside both. Exact copies of one text don't count as different.

    A run that a batch of texts shares is known to be shared at once. Only its
    first row there keeps the run's hash and meets those of other batches, so
    a passage in a third of all texts makes no large group.
    """
    length = window - period + 1
    cover = np.array(cover_positions(period))

    def run(batches):
        for batch in text_slices(batches):
            ids, copies, at, hashes = [], [], [], []
            for doc_id, copy, text in zip(batch.column("doc_id").to_pylist(), batch.column("copy").to_pylist(),
                                          text_bytes(batch.column("text"))):
                joined, starts, ends = word_spans(text)
                if len(starts) < window:
                    continue
                places = (np.arange(0, len(starts), period)[:, None] + cover).ravel()
                places = places[places + length <= len(starts)]
                hashes += [xxhash.xxh64_intdigest(joined[s:e]) for s, e in
                           zip(starts[places].tolist(), ends[places + length - 1].tolist())]
                at.append(places)
                ids.append(np.full(len(places), doc_id))
                copies.append(np.full(len(places), copy))
            if not ids:
                continue
            ids, copies, at, hashes = *map(np.concatenate, (ids, copies, at)), np.array(hashes, np.uint64).view(np.int64)
            least, first = least_by_key(hashes, copies)
            most, _ = least_by_key(hashes, ~copies)
            shared = least != ~most
            own = np.where(shared & ~first, ids * np.int64(0x5851F42D4C957F2D) + at, hashes)
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids), pa.array(copies), pa.array(at.astype(np.int32)), pa.array(own), pa.array(shared)],
                ["doc_id", "copy", "at", "hash", "shared"])

    found = map_texts(docs.select("doc_id", F.xxhash64("text").alias("copy"), "text"), run, "doc_id long, copy long, at int, hash long, shared boolean")
    same = Window.partitionBy("hash")
    return (found.withColumn("shared", F.max("shared").over(same) | (F.min("copy").over(same) < F.max("copy").over(same)))
            .where("shared").select("doc_id", "at"))


def repeated_windows(marked: DataFrame, window: int, period: int) -> DataFrame:
    """``(doc_id, at)``: windows that also start in a document with a smaller id.

    ``marked`` has each text with its shared ``anchors``. Those are extended to
    all whole windows that hold them, and the windows are compared by 128-bit
    hash. Within a batch only the least document keeps a window's hash; for the
    others the answer is known.
    """
    def run(batches):
        for batch in text_slices(batches):
            ids, at, digests = [], [], []
            for doc_id, text, shared in zip(batch.column("doc_id").to_pylist(), text_bytes(batch.column("text")),
                                            batch.column("anchors")):
                if not shared.is_valid:
                    continue
                joined, starts, ends = word_spans(text)
                near = np.zeros(len(starts) + 1, np.int64)  # +1 where a reach of windows begins, -1 after it
                places = shared.values.to_numpy()
                np.add.at(near, np.maximum(places - period + 1, 0), 1)
                np.add.at(near, places + 1, -1)
                windows = np.flatnonzero(np.cumsum(near)[: len(starts) - window + 1])
                digests += [xxhash.xxh3_128_digest(joined[s:e]) for s, e in
                            zip(starts[windows].tolist(), ends[windows + window - 1].tolist())]
                at.append(windows)
                ids.append(np.full(len(windows), doc_id))
            if not digests:
                continue
            ids, at = np.concatenate(ids), np.concatenate(at)
            high, low = np.frombuffer(b"".join(digests), np.int64).reshape(-1, 2).T
            owner, first = least_by_key(high, ids)
            known = ~first & (owner < ids)
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids), pa.array(at.astype(np.int32)), pa.array(np.where(known, ids, high)),
                 pa.array(np.where(known, at, low)), pa.array(owner)], ["doc_id", "at", "high", "low", "owner"])

    found = map_texts(marked, run, "doc_id long, at int, high long, low long, owner long")
    owner = F.min("owner").over(Window.partitionBy("high", "low"))
    return found.withColumn("owner", owner).where("owner < doc_id").select("doc_id", "at")


def cut(text: bytes, starts: np.ndarray, window: int) -> tuple[int, int, bytes]:
    """Number of words, number removed, and the text without those that the windows at ``starts`` cover."""
    words = np.array([m.span() for m in WORD_BYTES.finditer(text)], np.int64).reshape(-1, 2)
    steps = np.zeros(len(words) + 1, np.int64)
    np.add.at(steps, starts, 1)
    np.add.at(steps, np.minimum(starts + window, len(words)), -1)
    gone = np.cumsum(steps)[:-1] > 0
    edges = np.flatnonzero(np.diff(np.concatenate(([False], gone, [False])).astype(np.int8))).reshape(-1, 2)
    kept, at = [], 0
    for first, after in edges.tolist():
        kept.append(text[at:words[first, 0]])
        at = words[after, 0] if after < len(words) else len(text)
    kept.append(text[at:])
    return len(words), int(gone.sum()), b"".join(kept)


def remove_repeats(docs: DataFrame, window: int = 50, period: int = 31) -> DataFrame:
    """``docs`` without passages that repeat an earlier document; ``n_words`` and ``n_removed`` count for each.

    A word goes if it lies in a run of ``window`` words that also starts in a
    document with a smaller ``doc_id``, judged on the texts as given; of each
    passage the first document keeps its copy, and repeats within one document
    stay. White space around what stays is left as it is. A null text counts
    as empty, and a text of which nothing stays is empty. All other columns stay
    as they are. ``doc_id`` must be unique.

    Only runs at cover positions are hashed at first, about a fifth of all.
    Texts are then read again for the whole windows around those that different
    texts share. Exact copies are settled by the hash of their text alone.
    """
    columns = docs.columns
    rows, others = set_aside(docs, ["doc_id", "text"], ["n_words", "n_removed"])
    same = [F.xxhash64(F.lit(k), "text").alias(f"h{k}") for k in (1, 2)]
    firsts = rows.select("doc_id", *same).groupBy("h1", "h2").agg(F.min("doc_id").alias("first"), F.count("*").alias("copies"))
    copies = saved(rows.select("doc_id", *same).join(firsts.where("copies > 1"), ["h1", "h2"])
                   .where("first < doc_id").select("doc_id"))
    marks = (anchors(rows, window, period).groupBy("doc_id").agg(F.collect_list("at").alias("anchors"))
             .join(copies, "doc_id", "left_anti"))
    gone = (repeated_windows(rows.join(marks, "doc_id", "left"), window, period)
            .groupBy("doc_id").agg(F.collect_list("at").alias("windows"))
            .unionByName(copies.withColumn("windows", F.array().cast("array<int>"))))

    def run(batches):
        for batch in text_slices(batches):
            done = []
            for text, starts in zip(text_bytes(batch.column("text")), batch.column("windows")):
                words = len(text.split())
                if not starts.is_valid or words < window:
                    done.append((words, 0, text))
                elif len(starts):
                    done.append(cut(text, starts.values.to_numpy(), window))
                else:  # a copy
                    done.append((words, words, b""))
            n_words, n_removed, texts = zip(*done)
            kept = [c for c in batch.schema.names if c not in ("text", "windows")]
            yield pa.RecordBatch.from_arrays([
                *map(batch.column, kept), pa.array(texts, pa.binary()).cast(pa.string()),
                pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64())], [*kept, "text", "n_words", "n_removed"])

    made = rows.drop("text").schema.add("text", "string").add("n_words", "long").add("n_removed", "long")
    done = map_texts(rows.join(gone, "doc_id", "left"), run, made)
    return done.select("doc_id", "text", *others, "n_words", "n_removed").select(
        *[c for c in columns if c not in ("n_words", "n_removed")], "n_words", "n_removed")


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words per document, how many repeat earlier documents, and a digest of the rest."""
    kept = remove_repeats(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    words = F.trim(F.regexp_replace("text", SPACES, " "))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))
