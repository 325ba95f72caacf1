"""Byte-level BPE: texts to token ids and back, as a tokenizer file defines them."""

from __future__ import annotations

import json
import os
from collections.abc import Callable
from functools import cached_property
from heapq import heappop, heappush

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession, functions as F

from eventflow.llm.common import map_texts, slices, text_slices
from eventflow.sources.tables import read_table

# How byte-level tokenizers split a text into the words that merges stay within.
SPLIT = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
NEVER = np.iinfo(np.int32).max
NO_MERGE = (NEVER, -1)
LONG_WORD = 64
KNOWN_WORDS = 200_000
IDS_AT_ONCE = 1 << 19


def byte_letters() -> dict[str, int]:
    """The letter that tokenizer files write for each byte: printable ones stand for themselves,
    the rest for letters from U+0100 on, in order."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(0x100 + k): b for k, b in enumerate(hidden)}


class Tokenizer:
    """The vocabulary and merges of a byte-level BPE tokenizer file, given as its JSON text."""

    def __init__(self, definition: str):
        made = json.loads(definition)
        letters = byte_letters()
        vocab = made["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in made["added_tokens"]}
        self.size = max([*vocab.values(), *self.special.values()]) + 1
        self.bytes: list[bytes | None] = [None] * self.size
        for token, number in vocab.items():
            self.bytes[number] = bytes(letters[c] for c in token)
        self.ids = {b: k for k, b in enumerate(self.bytes) if b is not None}
        for content, number in self.special.items():
            self.bytes[number] = content.encode()
        pairs = [m.split(" ") if isinstance(m, str) else m for m in made["model"]["merges"]]
        self.left, self.right, self.rank = (np.full(self.size, -1, np.int64) for _ in range(3))
        self.merges: dict[tuple[int, int], tuple[int, int]] = {}
        for rank, (a, b) in enumerate(pairs):
            a, b, whole = vocab[a], vocab[b], vocab[a + b]
            self.merges[a, b] = rank, whole
            if self.rank[whole] < 0:
                self.left[whole], self.right[whole], self.rank[whole] = a, b, rank
        keys = np.array([a * self.size + b for a, b in self.merges], np.int64)
        order = np.argsort(keys)
        self.pair_keys, self.pair_ranks = keys[order], np.array([r for r, _ in self.merges.values()])[order]
        self.of_byte = [self.ids[bytes([b])] for b in range(256)]
        self.splitter = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self.known: dict[str, list[int]] = {}

    def edge(self, child: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each token its outermost part on one side, level by level, and the merge that ends that part."""
        levels = [(np.arange(self.size), np.full(self.size, NEVER, np.int64))]
        while True:
            above = levels[-1][0]
            part = np.where(above >= 0, child[above], -1)
            if (part < 0).all():
                return levels
            levels.append((part, np.where(part >= 0, self.rank[above], -1)))

    @cached_property
    def edges(self) -> tuple[list, list]:
        return self.edge(self.right), self.edge(self.left)

    def first_merge(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Rank of a merge that would join neighbours ``a`` and ``b`` across their border; NEVER if none.

        Merges happen in order of rank. One across the border is due if its two
        parts exist at its turn: each side's part lasts until its own merge into
        something larger, and of equal ranks the leftmost goes first.
        """
        found = np.full(len(a), NEVER, np.int64)
        for part_a, end_a in self.edges[0]:
            rows = np.flatnonzero(part_a[a] >= 0)
            if not len(rows):
                break
            for part_b, end_b in self.edges[1]:
                rows = rows[part_b[b[rows]] >= 0]
                if not len(rows):
                    break
                keys = part_a[a[rows]] * self.size + part_b[b[rows]]
                at = np.minimum(np.searchsorted(self.pair_keys, keys), len(self.pair_keys) - 1)
                rank = self.pair_ranks[at]
                due = (self.pair_keys[at] == keys) & (rank < end_a[a[rows]]) & (rank <= end_b[b[rows]])
                found[rows[due]] = np.minimum(found[rows[due]], rank[due])
        return found

    @cached_property
    def stable(self) -> np.ndarray:
        """Tokens whose own bytes merge into just that token; only these may be proposed."""
        stable = np.array([b is not None for b in self.bytes])
        made = np.flatnonzero(self.rank >= 0)
        made = made[np.argsort(self.rank[made])]
        first = self.first_merge(self.left[made], self.right[made])
        for token, fits in zip(made.tolist(), (first == self.rank[made]).tolist()):
            stable[token] = fits and stable[self.left[token]] and stable[self.right[token]]
        return stable

    @cached_property
    def longest_match(self) -> Callable[[str], list[int]]:
        """Propose tokens for a word, its bytes given as letters: at each place the longest one that fits."""
        tokens = ahocorasick.Automaton()
        for token, number in self.ids.items():
            tokens.add_word(token.decode("latin-1"), number)
        tokens.make_automaton()
        return lambda word: [number for _, number in tokens.iter_long(word)]

    def merge(self, word: bytes) -> list[int]:
        """The tokens of a word by carrying out its merges, least rank first, leftmost first."""
        if len(word) > LONG_WORD:
            return self.merge_long(word)
        tokens = [self.of_byte[b] for b in word]
        due = [self.merges.get(pair, NO_MERGE) for pair in zip(tokens, tokens[1:])]
        while due and (first := min(due)) is not NO_MERGE:
            k = due.index(first)
            tokens[k:k + 2] = [first[1]]
            del due[k]
            if k:
                due[k - 1] = self.merges.get((tokens[k - 1], tokens[k]), NO_MERGE)
            if k < len(due):
                due[k] = self.merges.get((tokens[k], tokens[k + 1]), NO_MERGE)
        return tokens

    def merge_long(self, word: bytes) -> list[int]:
        """The same for words of any length, with the merges that are due in a heap."""
        tokens = [self.of_byte[b] for b in word]
        after, before = list(range(1, len(word) + 1)), list(range(-1, len(word) - 1))
        due = []

        def offer(left: int, right: int) -> None:
            pair = tokens[left], tokens[right]
            if pair in self.merges:
                rank, whole = self.merges[pair]
                heappush(due, (rank, left, whole, pair))

        for k in range(len(word) - 1):
            offer(k, k + 1)
        while due:
            _, k, whole, pair = heappop(due)
            other = after[k]
            if other >= len(tokens) or (tokens[k], tokens[other]) != pair:
                continue
            tokens[k], tokens[other] = whole, -1
            after[k] = after[other]
            if before[k] >= 0:
                offer(before[k], k)
            if after[k] < len(tokens):
                before[after[k]] = k
                offer(k, after[k])
        return [t for t in tokens if t >= 0]

    def encode_words(self, words: list[str]) -> list[list[int]]:
        """Token ids of distinct words: longest matches where every neighbouring pair stands, else merges."""
        if not words:
            return []
        raw = [w.encode() for w in words]
        proposed = [self.longest_match(w.decode("latin-1")) for w in raw]
        lengths = np.fromiter(map(len, proposed), np.int64, len(proposed))
        tokens = np.fromiter((t for p in proposed for t in p), np.int64, int(lengths.sum()))
        owner = np.repeat(np.arange(len(words)), lengths)
        failed = np.zeros(len(words), bool)
        failed[owner[~self.stable[tokens]]] = True
        inside = np.flatnonzero(owner[1:] == owner[:-1])
        pairs, which = np.unique(tokens[inside] * self.size + tokens[inside + 1], return_inverse=True)
        broken = self.first_merge(pairs // self.size, pairs % self.size) < NEVER
        failed[owner[inside[broken[which]]]] = True
        for k in np.flatnonzero(failed).tolist():
            proposed[k] = self.merge(raw[k])
        return proposed

    def words(self, text: str) -> list[str]:
        if self.splitter is None or not any(s in text for s in self.special):
            return SPLIT.findall(text)
        found = []
        for part in self.splitter.split(text):
            found += [part] if part in self.special else SPLIT.findall(part)
        return found

    def encode(self, texts: list[str | None]) -> pa.ListArray:
        """Token ids of each text; special tokens written out in a text get their own id."""
        words, counts = [], []
        for text in texts:
            found = self.words(text or "")
            words += found
            counts.append(len(found))
        coded = pa.array(words, pa.string()).dictionary_encode()
        distinct = coded.dictionary.to_pylist()
        new = [w for w in distinct if w not in self.known and w not in self.special]
        if len(self.known) + len(new) > KNOWN_WORDS:
            self.known = {}
            new = [w for w in distinct if w not in self.special]
        self.known.update({s: [k] for s, k in self.special.items()})
        self.known.update(zip(new, self.encode_words(new)))
        ids = pa.array([self.known[w] for w in distinct], pa.list_(pa.int32())).take(coded.indices)
        ends = np.concatenate(([0], np.cumsum(ids.value_lengths().to_numpy(zero_copy_only=False))))
        cuts = ends[np.concatenate(([0], np.cumsum(counts)))]
        return pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), ids.flatten())

    @cached_property
    def pieces(self) -> pa.Array:
        return pa.array(self.bytes, pa.binary())

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """The text of each list of ids; what is not valid UTF-8 becomes U+FFFD, unknown ids count as nothing."""
        flat = pc.fill_null(ids.flatten(), self.size)
        flat = pc.if_else(pc.and_(pc.greater_equal(flat, 0), pc.less(flat, self.size)), flat, None)
        pieces = pc.fill_null(self.pieces.take(flat), b"")
        cuts = np.concatenate(([0], np.cumsum(pc.fill_null(ids.value_lengths(), 0).to_numpy(zero_copy_only=False))))
        joined = pc.binary_join(pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pieces), b"")
        try:
            return joined.cast(pa.string())
        except pa.ArrowInvalid:
            return pa.array([t.decode("utf-8", "replace") for t in joined.to_pylist()], pa.string())


def read_definition(path: str | None = None) -> str:
    """The tokenizer file's text; by default the 50k byte-level one in ``$TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


LOADED: dict[int, Tokenizer] = {}


def loaded(definition) -> Tokenizer:
    """The tokenizer of a broadcast definition, built once in each Python worker."""
    key = hash(definition.value)
    if key not in LOADED:
        LOADED[key] = Tokenizer(definition.value)
    return LOADED[key]


def encode(docs: DataFrame, definition: str, with_text: bool = False) -> DataFrame:
    """``(doc_id, ids)`` of every row of ``docs (doc_id, text)``; a null or empty text has no ids.

    Longest matches are proposed for each distinct word of a batch, all pairs
    of neighbouring tokens are tested at once, and only words with a pair that
    a merge would break go through their merges. ``with_text`` adds the ``text``
    that the ids decode to, as ``decode`` does, in the same pass. The definition, a
    file of a few MB whatever the data, is sent to each executor once.
    """
    sent = docs.sparkSession.sparkContext.broadcast(definition)
    names = ["doc_id", "ids", "text"][: 2 + with_text]

    def run(batches):
        tokenizer = loaded(sent)
        for batch in text_slices(batches):
            ids = tokenizer.encode(batch.column("text").to_pylist())
            text = [tokenizer.decode(ids)] if with_text else []
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), ids, *text], names)

    return map_texts(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")), run,
                     "doc_id long, ids array<int>" + ", text string" * with_text)


def decode(encoded: DataFrame, definition: str) -> DataFrame:
    """Add ``text`` to every row of ``encoded (doc_id, ids)``; null ids give an empty text."""
    sent = encoded.sparkSession.sparkContext.broadcast(definition)

    def run(batches):
        tokenizer = loaded(sent)
        for batch in slices(batches, "ids", IDS_AT_ONCE, pc.list_value_length):
            yield pa.RecordBatch.from_arrays([*batch.columns, tokenizer.decode(batch.column("ids"))], ["doc_id", "ids", "text"])

    return map_texts(encoded.select("doc_id", "ids"), run, "doc_id long, ids array<int>, text string")


def token_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts of all documents, with digests of their ids and of the text decoded from those."""
    coded = encode(read_table(spark, tables_dir, "documents"), read_definition(), with_text=True)
    return coded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
                        F.sha2("text", 256).alias("decoded_sha256"))
