"""Collocations: phrases whose words occur together far more often than chance."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from eventflow.llm.common import map_texts, partitions, saved, text_slices
from eventflow.sources.tables import read_table

SPACE, CUT = 32, 10
# Upper case to lower case, tab to space, and what ends a piece of text to a line feed.
FOLD = bytes.maketrans(bytes(range(65, 91)) + b"\t.,;:!?\x0b\x0c\r", bytes(range(97, 123)) + b" " + b"\n" * 9)
TRIE_PHRASES = 1_000_000


class DoubleArray:
    """A trie of byte strings in two arrays: from ``state``, byte ``c`` leads to ``base[state] + c`` if that slot's ``check`` is ``state``.

    ``number`` gives, at a string's last state, its place in ``strings``, else -1.
    """

    def __init__(self, strings: pa.Array):
        self.strings = strings.take(pc.array_sort_indices(strings))
        ends = np.frombuffer(self.strings.buffers()[1], np.int32)[: len(strings) + 1].astype(np.int64)
        data = np.frombuffer(self.strings.buffers()[2] or b"", np.uint8)
        self.base, self.check = np.zeros(1024, np.int32), np.full(1024, -1, np.int32)
        self.high = 0
        rows, state = np.arange(len(strings)), np.zeros(len(strings), np.int64)
        last, depth = np.zeros(len(strings), np.int64), 0
        self.open = 256
        while len(rows):
            longer = ends[rows] + depth < ends[rows + 1]
            last[rows[~longer]] = state[~longer]
            rows, state = rows[longer], state[longer]
            byte = data[ends[rows] + depth].astype(np.int64)
            first = np.ones(len(rows), bool)
            first[1:] = (state[1:] != state[:-1]) | (byte[1:] != byte[:-1])
            if len(rows):
                state = self.place(state[first], byte[first])[np.cumsum(first) - 1]
            depth += 1
        self.base, self.check = self.base[: self.high + 257].copy(), self.check[: self.high + 257].copy()
        self.number = np.full(len(self.check), -1, np.int32)
        self.number[last] = np.arange(len(strings))

    def room(self, slots: int) -> None:
        """At least ``slots`` slots beyond the last one in use."""
        more = max(self.high, self.open) + slots - len(self.check)
        if more > 0:
            more = max(more, len(self.check))
            self.base = np.append(self.base, np.zeros(more, np.int32))
            self.check = np.append(self.check, np.full(more, -1, np.int32))

    def place(self, parents: np.ndarray, bytes_: np.ndarray) -> np.ndarray:
        """Slots for the children of one level, given parent by parent."""
        starts = np.flatnonzero(np.append(True, parents[1:] != parents[:-1]))
        sizes = np.diff(np.append(starts, len(parents)))
        slots = np.empty(len(parents), np.int64)
        for start, size in zip(starts[sizes > 1].tolist(), sizes[sizes > 1].tolist()):
            self.room(2048)
            codes, tries = bytes_[start:start + size], 0
            while True:
                bases = np.arange(self.open, self.open + 64)
                free = np.flatnonzero((self.check[bases[:, None] + codes] < 0).all(1))
                if len(free):
                    break
                self.open += 64
                self.room(2048)
            slots[start:start + size] = bases[free[0]] + codes
            self.check[slots[start:start + size]] = parents[start]
            self.high = max(self.high, int(slots[start + size - 1]))
        alone = starts[sizes == 1]  # an only child fits any free slot
        self.room(len(alone) + 1024)
        slots[alone] = 512 + np.flatnonzero(self.check[512:] < 0)[: len(alone)]
        self.check[slots[alone]] = parents[alone]
        self.high = max(self.high, int(slots[alone].max(initial=0)))
        self.base[parents] = slots - bytes_
        return slots

    def begin(self, prefix: bytes) -> int:
        """The state after ``prefix``, -1 if no string starts with it."""
        state = 0
        for byte in prefix:
            step = int(self.base[state]) + byte
            if self.check[step] != state:
                return -1
            state = step
        return state

    def match(self, text: np.ndarray, at: np.ndarray, state: int) -> np.ndarray:
        """The number of the string that ``text`` goes on with at each of the places ``at``, else -1.

        All places advance by one byte at a time; those that leave the trie drop out.
        """
        found = np.full(len(at), -1, np.int32)
        if state < 0:
            return found
        live, states = np.arange(len(at)), np.full(len(at), state, np.int32)
        while len(live):
            byte = text[at]
            step = self.base[states] + byte
            on = np.flatnonzero(self.check[step] == states)
            live, at, states = live[on], at[on] + 1, step[on]
            ended = np.flatnonzero(byte[on] == SPACE)
            numbers = self.number[states[ended]]
            found[live[ended]] = numbers
            going = np.ones(len(live), bool)
            going[ended[numbers >= 0]] = False
            live, at, states = live[going], at[going], states[going]
        return found


def spaced_words(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Lower-cased texts with one byte after each word, a space within a piece and else a line feed; where these bytes are."""
    raw = np.frombuffer(b"\n".join([*texts, b""]).translate(FOLD), np.uint8)
    gap = (raw == SPACE) | (raw == CUT)
    after_gap = np.append(True, gap[:-1])
    starts = np.flatnonzero(~gap & after_gap)
    text = raw[~gap | ~after_gap].copy()
    ends = np.flatnonzero((text == SPACE) | (text == CUT))
    text[ends] = SPACE
    word = np.searchsorted(starts, np.flatnonzero(raw == CUT)) - 1
    text[ends[word[word >= 0]]] = CUT
    return text, ends


def by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, np.ndarray, np.ndarray]]:
    """Each language's words of every batch, as ``spaced_words`` gives them."""
    for batch in text_slices(batches, most_bytes=4 << 20):
        langs = batch.column("lang").dictionary_encode()
        texts = batch.column("text").cast(pa.binary())
        for k, lang in enumerate(langs.dictionary.to_pylist()):
            text, ends = spaced_words(texts.filter(pc.equal(langs.indices, k)).drop_null().to_pylist())
            if len(ends):
                yield lang, text, ends


def word_counts(texts: DataFrame) -> DataFrame:
    """``(lang, phrase, a)``: how often each word occurs; the row without a phrase counts all words."""

    def run(batches):
        for lang, text, ends in by_language(batches):
            letters = np.ones(len(text), bool)
            letters[ends] = False
            cuts = np.append(0, ends - np.arange(len(ends))).astype(np.int32)
            words = pa.Array.from_buffers(pa.binary(), len(ends), [None, pa.py_buffer(cuts), pa.py_buffer(text[letters])])
            counts = words.value_counts()
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * (len(counts) + 1)), pa.concat_arrays([counts.field(0).cast(pa.string()), pa.nulls(1, pa.string())]),
                 pa.concat_arrays([counts.field(1), pa.array([len(ends)])])], ["lang", "phrase", "a"])

    return map_texts(texts, run, "lang string, phrase string, a long").groupBy("lang", "phrase").agg(F.sum("a").alias("a"))


def tries(phrases: DataFrame, most: int) -> Iterator:
    """Broadcast tries of all rows of ``phrases (lang, phrase)``, each of about ``most`` phrases, one after another."""
    groups = -(-phrases.count() // most)
    for k in range(groups):
        some = phrases.where(F.pmod(F.xxhash64("lang", "phrase"), F.lit(groups)) == k)
        keys = some.select(F.concat("lang", F.lit("\n"), "phrase", F.lit(" ")).cast("binary").alias("key")).toArrow()["key"]
        sent = phrases.sparkSession.sparkContext.broadcast(DoubleArray(keys.combine_chunks().cast(pa.binary())))
        yield sent
        sent.unpersist()


def longer_phrases(texts: DataFrame, prefixes: DataFrame, words: DataFrame, n_words: int, min_count: int, most: int) -> DataFrame:
    """``(lang, phrase, a)`` of the phrases of ``n_words`` words that occur ``min_count`` times.

    No phrase is more frequent than its parts, so only frequent ``prefixes``
    followed by a frequent word are candidates. Each trie of prefixes meets
    each trie of words in one pass over the texts, which keeps what is
    broadcast small however many phrases there are.
    """
    found = []
    for heads in tries(prefixes, most):
        for tails in tries(words, most):
            def run(batches, heads=heads, tails=tails):
                head, tail = heads.value, tails.value
                for lang, text, ends in by_language(batches):
                    starts = np.append(0, ends[:-1] + 1)
                    key = lang.encode() + b"\n"
                    heads_at = head.match(text, starts, head.begin(key))
                    at = np.flatnonzero(heads_at >= 0)
                    text[ends] = SPACE  # a last word may end its piece
                    tails_at = tail.match(text, starts[at + n_words - 1], tail.begin(key))
                    both = tails_at >= 0
                    pairs, counts = np.unique(heads_at[at[both]].astype(np.int64) << 32 | tails_at[both], return_counts=True)
                    yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(counts)], ["pair", "a"])

            def spell(batches, heads=heads, tails=tails):
                for batch in batches:
                    pair = batch.column("pair").to_numpy()
                    head = heads.value.strings.take(pa.array(pair >> 32)).to_pylist()
                    tail = tails.value.strings.take(pa.array(pair & 0xFFFFFFFF)).to_pylist()
                    keys = [(h + t[t.rindex(b"\n") + 1:-1]).decode().rsplit("\n", 1) for h, t in zip(head, tail)]
                    yield pa.RecordBatch.from_arrays([pa.array([k[0] for k in keys], pa.string()), pa.array([k[1] for k in keys], pa.string()),
                                                      batch.column("a")], ["lang", "phrase", "a"])

            counts = map_texts(texts, run, "pair long, a long").groupBy("pair").agg(F.sum("a").alias("a"))
            found.append(saved(counts.where(F.col("a") >= min_count).mapInArrow(spell, "lang string, phrase string, a long")))
    together = texts.sparkSession.createDataFrame([], "lang string, phrase string, a long")
    for part in found:
        together = together.union(part)
    return together


def scored(phrases: DataFrame, totals: DataFrame) -> DataFrame:
    """Add the cut with the lowest score to phrases of several words: ``l`` and ``r`` count its parts."""
    words = F.split("phrase", " ")
    cuts = phrases.where(F.instr("phrase", " ") > 0).select("lang", "phrase", "a", words.alias("words")).select(
        "lang", "phrase", "a", "words", F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("k"))
    parts = cuts.select("lang", "phrase", "a", "k", F.array_join(F.slice("words", F.lit(1), F.col("k")), " ").alias("first"),
                        F.array_join(F.slice("words", F.col("k") + 1, F.size("words")), " ").alias("rest"))
    for part, count in (("first", "l"), ("rest", "r")):
        parts = parts.join(phrases.select("lang", F.col("phrase").alias(part), F.col("a").alias(count)), ["lang", part])
    wide = [F.col(c).cast("decimal(19,0)") for c in "anlr"]
    over = (wide[0] * wide[1]).cast("decimal(35,0)") * F.lit(1000).cast("decimal(4,0)")
    parts = parts.join(totals, "lang").select("lang", "phrase", "a", "k", "l", "r", "n").withColumn("over", over) \
        .withColumn("under", (wide[2] * wide[3]).cast("decimal(38,0)")).withColumn("score", F.expr("over div under"))
    return parts.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut")).select(
        "lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def collocations(docs: DataFrame, min_count: int = 100, max_words: int = 5, first: int | None = 2000, covered_pct: int = 100,
                 trie_phrases: int = TRIE_PHRASES) -> DataFrame:
    """``(lang, rank, phrase, a, l, r, n, score)``: the ``first`` phrases of each language in ``docs (lang, text)``.

    A phrase is 2 to ``max_words`` words without punctuation between them that
    occurs ``a >= min_count`` times. Its score is 1000 times how much more
    often it occurs than chance would join its two parts, at the cut where that
    is least. A phrase is left out if a longer one has at least ``covered_pct``
    percent of its occurrences. Ties go to the more frequent, then to the least
    phrase. Null and empty texts hold no words, a null language counts as
    ``und``, repeated rows count each time, other columns are ignored; no
    frequent phrase, no rows.
    """
    texts = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), F.col("text").cast("string").alias("text"))
    counted = saved(word_counts(texts).where((F.col("a") >= min_count) | F.col("phrase").isNull()))
    totals = counted.where("phrase IS NULL").select("lang", F.col("a").alias("n"))
    words = longest = every = counted.where("phrase IS NOT NULL")
    for n_words in range(2, max_words + 1):
        longest = longer_phrases(texts, longest, words, n_words, min_count, trie_phrases)
        every = every.union(longest)
    split = F.split("phrase", " ")
    inner = every.where(F.size(split) > 2).select("lang", F.explode(F.array(
        F.array_join(F.slice(split, F.lit(1), F.size(split) - 1), " "), F.array_join(F.slice(split, F.lit(2), F.size(split)), " "))).alias("phrase"), "a")
    longer = inner.groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    left = scored(every, totals).join(longer, ["lang", "phrase"], "left").where(
        F.coalesce(F.col("longer") * 100 < F.col("a") * covered_pct, F.lit(True)))
    order = [F.col("score").desc(), F.col("a").desc(), F.col("phrase")]
    if first is not None:  # the first of each part of a language, then the first of those
        part = F.pmod(F.xxhash64("phrase"), F.lit(partitions(docs.sparkSession)))
        left = left.withColumn("part", part).withColumn("rank", F.row_number().over(Window.partitionBy("lang", "part").orderBy(*order))).where(F.col("rank") <= first)
    ranked = left.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long"))
    return (ranked if first is None else ranked.where(F.col("rank") <= first)).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def phrase_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2,000 strongest collocations of each language of the documents."""
    return collocations(read_table(spark, tables_dir, "documents"))
