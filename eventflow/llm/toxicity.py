"""Scoring texts for toxicity with a recurrent network over short windows."""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from eventflow.llm import gru
from eventflow.llm.common import map_texts, text_slices
from eventflow.sources.tables import read_table

WINDOW, STRIDE = 32, 16  # words
HIDDEN = 8
REJECTED = 0.3
CHAR_RUNS = (3, 4, 5)
CHAR_SLOTS = 1 << 17
PUNCTUATION = bytes.maketrans(string.punctuation.encode(), b" " * len(string.punctuation))


def split_words(text: str | None) -> list[bytes]:
    """Lower-case words, with ASCII punctuation as space."""
    return (text or "").lower().encode().translate(PUNCTUATION).split()


def char_slots(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Slots of every run of 3 to 5 bytes of each word between its borders, and where each word's begin.

    One row per byte and a column per length; slot 0 stands for no run.
    """
    lengths = np.fromiter(map(len, words), np.int64, len(words)) + 2
    ends = np.cumsum(lengths)
    letters = np.frombuffer(b"<" + b"><".join(words) + b">" + b"\0" * CHAR_RUNS[-1], np.uint8).astype(np.uint64)
    left = np.repeat(ends, lengths) - np.arange(ends[-1])
    slots = np.zeros((int(ends[-1]), len(CHAR_RUNS)), np.int64)
    code = np.zeros(int(ends[-1]), np.uint64)
    for k in range(CHAR_RUNS[-1]):
        code = code * np.uint64(0x100000001B3) + letters[k: k + len(code)] + np.uint64(1)
        if k + 1 in CHAR_RUNS:
            slot = (code ^ code >> np.uint64(29)) % np.uint64(CHAR_SLOTS - 1)
            slots[:, CHAR_RUNS.index(k + 1)] = np.where(left > k, slot.astype(np.int64) + 1, 0)
    return slots, ends - lengths


def odds(toxic: np.ndarray, clean: np.ndarray, n_toxic: int, n_clean: int) -> np.ndarray:
    """How much likelier toxic texts hold something than clean ones, as a log with one text added to either."""
    return np.log((toxic + 1) / (n_toxic + 2)) - np.log((clean + n_clean / max(n_toxic, 1)) / (n_clean + 2))


@dataclass
class Inputs:
    """What words and their characters say, from counts over labelled texts."""

    words: pa.Array  # words that several texts hold
    word_table: np.ndarray  # their log odds and how often they were seen; the last row is for all others
    char_table: np.ndarray  # the same of character runs

    @classmethod
    def count(cls, words: list[bytes], codes: list[np.ndarray], labels: np.ndarray) -> Inputs:
        """From texts given as ``codes`` into ``words``."""
        seen = np.zeros((2, len(words)))
        for code, label in zip(codes, labels.tolist()):
            seen[label][np.unique(code)] += 1
        n = [max(1, int((labels == k).sum())) for k in (0, 1)]
        slots, starts = char_slots(words)
        owner = np.repeat(np.arange(len(words)), np.diff(np.append(starts, len(slots))))
        chars = [sum(np.bincount(s, c[owner], CHAR_SLOTS) for s in slots.T) for c in seen]
        known = np.flatnonzero(seen.sum(0) > 1)
        table = np.stack([odds(seen[1], seen[0], n[1], n[0]), np.log1p(seen.sum(0))], 1)[known]
        char_table = np.stack([odds(chars[1], chars[0], n[1], n[0]), np.log1p(chars[0] + chars[1])], 1)
        char_table[0] = 0
        return cls(pa.array([words[k] for k in known.tolist()], pa.binary()),
                   np.vstack([table, [0, 0]]).astype(np.float32), char_table.astype(np.float32))

    def of(self, words: list[bytes]) -> np.ndarray:
        """One row per word: its own log odds and count, and mean, highest and count of its characters' ones."""
        at = pc.fill_null(pc.index_in(pa.array(words, pa.binary()), value_set=self.words), len(self.words))
        slots, starts = char_slots(words)
        found = self.char_table[slots]
        sums = np.add.reduceat(found.sum(1), starts)
        runs = np.maximum(np.add.reduceat((slots > 0).sum(1), starts), 1)[:, None]
        highest = np.maximum.reduceat(found[:, :, 0].max(1), starts)[:, None]
        return np.hstack([self.word_table[at.to_numpy()], sums / runs, highest]).astype(np.float32)


def coded(texts: list[str | None]) -> tuple[list[bytes], np.ndarray, np.ndarray]:
    """Distinct words, the number of each word in turn, and how many words each text has."""
    split = [split_words(t) for t in texts]
    table = pa.array([w for words in split for w in words], pa.binary()).dictionary_encode()
    return table.dictionary.to_pylist() or [b""], table.indices.to_numpy(), np.fromiter(map(len, split), np.int64, len(split))


def windows_of(codes: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All overlapping windows of all texts, -1 past a text's end, and each text's first window."""
    per_text = np.maximum(-(-(counts - WINDOW) // STRIDE), 0) + 1
    first = np.cumsum(per_text) - per_text
    text = np.repeat(np.arange(len(counts)), per_text)
    begin = np.cumsum(counts) - counts
    at = (begin[text] + STRIDE * (np.arange(len(text)) - first[text]))[:, None] + np.arange(WINDOW)
    inside = at < (begin + counts)[text][:, None]
    return np.where(inside, np.append(codes, -1)[np.where(inside, at, -1)], -1), first


@dataclass
class Model:
    inputs: Inputs
    weights: gru.Weights
    scale: float = 1.0
    shift: float = 0.0

    def windows(self, features: np.ndarray, windows: np.ndarray) -> np.ndarray:
        w = self.weights
        projected = tuple(features @ w[f"{s}_in"] + w[f"{s}_bias"] for s in "fb")
        return np.concatenate([gru.logits(w, projected, windows[k:k + 2048]) for k in range(0, len(windows), 2048)])

    def score(self, texts: list[str | None]) -> np.ndarray:
        """From 0 to 1 for each text: its worst window, calibrated. A text without words scores 0."""
        words, codes, counts = coded(texts)
        windows, first = windows_of(codes, counts)
        worst = np.maximum.reduceat(self.windows(self.inputs.of(words), windows), first)
        return np.where(counts > 0, gru.sigmoid(self.scale * worst.astype(np.float64) + self.shift), 0.0)


@dataclass
class Constant:
    """What is left to say without both toxic and clean labels: the same score for every text."""

    value: float

    def score(self, texts: list[str | None]) -> np.ndarray:
        return np.full(len(texts), self.value)


def calibrate(logits: np.ndarray, labels: np.ndarray, weight: np.ndarray) -> tuple[float, float]:
    """Scale and shift that fit logits to weighted labels, by Newton steps with a little shrinkage."""
    x, fit = np.stack([logits, np.ones_like(logits)], 1).astype(np.float64), np.array([1.0, 0.0])
    for _ in range(30):
        p = gru.sigmoid(x @ fit)
        slope = x.T @ (weight * (p - labels)) + 0.1 * (fit - [1, 0])
        curve = (x * (weight * p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(2)
        fit = fit - np.linalg.solve(curve, slope)
    return float(max(fit[0], 0.05)), float(fit[1])


def train(texts: list[str], labels: np.ndarray, toxic_share: float, rounds: int = 4, steps: int = 120, seed: int = 7) -> Model:
    """Fit the network to labelled texts.

    Only whole texts are labelled, so it learns from the window of each that
    looks worst, chosen anew each round. Counts behind a text's inputs come
    from the other half of the texts, so that it can't learn from its own label.
    """
    draw = np.random.default_rng(seed)
    words, codes, counts = coded(texts)
    cuts = np.split(codes, np.cumsum(counts)[:-1])
    half = draw.permutation(len(texts)) % 2
    parts = []
    for k in (0, 1):
        own, other = np.flatnonzero(half == k), np.flatnonzero(half != k)
        features = Inputs.count(words, [cuts[i] for i in other], labels[other]).of(words)
        windows, first = windows_of(np.concatenate([cuts[i] for i in own] or [codes[:0]]), counts[own])
        parts.append((features, windows, np.append(first, len(windows)), labels[own]))
    model = Model(None, gru.new_weights(parts[0][0].shape[1], HIDDEN, draw))
    adam = gru.Adam(model.weights, 0.01)
    for turn in range(rounds):
        chosen = []
        for features, windows, first, marks in parts:
            looks = (model.windows(features, windows) if turn else
                     (np.maximum(features[windows, 0], 0) * (windows >= 0)).max(1) + 1e-3 * draw.random(len(windows)))
            for a, b, mark in zip(first, first[1:], marks):
                picks = {a + int(np.argmax(looks[a:b]))} | (set() if mark else {int(draw.integers(a, b))})
                chosen += [(features, windows[p], mark) for p in picks]
            chosen += [(features, np.full(WINDOW, -1), 0)] * (len(marks) // 10 + 1)  # silence is clean
        for _ in range(steps):
            some = [chosen[i] for i in draw.integers(0, len(chosen), 128)]
            inputs = np.stack([f[w] for f, w, _ in some], 1)
            real = np.stack([w >= 0 for _, w, _ in some], 1).astype(np.float32)
            adam.step(gru.gradients(model.weights, inputs, real, np.array([m for *_, m in some], np.float32)))
    worst = np.concatenate([np.maximum.reduceat(model.windows(f, w), first[:-1]) for f, w, first, _ in parts if len(w)])
    marks = np.concatenate([p[3] for p in parts])
    share = max(marks.mean(), 1e-6)
    weight = np.where(marks == 1, toxic_share / share, (1 - toxic_share) / max(1 - share, 1e-6))
    model.scale, model.shift = calibrate(worst, marks, weight)
    model.inputs = Inputs.count(words, cuts, labels)
    return model


def held_out(doc_id: Column) -> Column:
    """The quarter of documents whose labels are never learned from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2


def fit(docs: DataFrame, labels: DataFrame, most: int = 2000, longest: int = 20_000) -> Model | Constant:
    """Train on labelled documents: up to ``most`` of either label, drawn by hash, of up to ``longest`` characters.

    ``labels (doc_id, toxic)`` holds only labels that may be learned from; null
    labels are left out. Without labelled texts of both kinds every text scores
    the same: 1 if all are toxic, else 0.
    """
    labels = labels.where("toxic in (0, 1)").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    totals = dict(labels.groupBy("toxic").count().collect())
    drawn = [labels.where(F.col("toxic") == k).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most) for k in (0, 1)]
    texts = (docs.select("doc_id", "text").where(F.length("text") <= longest)
             .join(F.broadcast(drawn[0].union(drawn[1])), "doc_id").select("doc_id", "text", "toxic").collect())
    texts.sort(key=lambda row: (row["doc_id"], row["text"]))
    kinds = {k for *_, k in texts}
    if len(kinds) < 2:
        return Constant(float(kinds == {1}))
    return train([t for _, t, _ in texts], np.array([k for *_, k in texts]), totals[1] / sum(totals.values()))


def score(docs: DataFrame, model: Model | Constant) -> DataFrame:
    """``docs`` with a ``score`` from 0 to 1 for each row, over its whole ``text``; all other columns stay.

    Only the text counts. Null, empty and blank texts score 0. A column named ``score`` is replaced. The
    model, a few MB whatever the data, is sent to each executor once.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)
    docs = docs.drop("score")

    def run(batches):
        for batch in text_slices(batches):
            scores = sent.value.score(batch.column("text").to_pylist())
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores, pa.float64())], [*batch.schema.names, "score"])

    return map_texts(docs, run, StructType([*docs.schema.fields, StructField("score", DoubleType())]))


def without_toxic(docs: DataFrame, labels: DataFrame, least: float = REJECTED) -> DataFrame:
    """``docs`` without those that score ``least`` or more."""
    return score(docs, fit(docs, labels)).where(F.col("score") < least).select(*docs.columns)


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's score from a model trained on three quarters of the labels."""
    docs = read_table(spark, tables_dir, "documents")
    labels = read_table(spark, tables_dir, "labels").where(~held_out(F.col("doc_id")))
    scored = score(docs.select("doc_id", "text"), fit(docs, labels))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= REJECTED).cast("int").alias("predicted"))
