"""Token files against the tokenizer itself, on small invented texts with the odd cases."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from eventflow.llm import tokenfiles
from eventflow.llm.bpe import read_definition


def invented_docs(seed=6, n=300):
    draw = random.Random(seed)
    parts = ["word", " the", "  ", "\n\n", " \t x", "'s", "'", "…", "é", "日本", " 12", "<|endoftext|>", "\x00", "!?", " a'll", " ", "🙂"]
    texts = ["".join(draw.choices(parts, k=draw.randint(0, 60))) for _ in range(n)]
    texts += [None, "", "long " * 9000, texts[0]]
    ids = draw.sample(range(-50, 2000), len(texts))
    return [(i, t, "clash", 1) for i, t in zip(ids, texts)]


def test_round_trip(spark, scratch, monkeypatch):
    monkeypatch.setattr(tokenfiles, "BATCH_TOKENS", 64)
    rows = invented_docs()
    tokenizer = Tokenizer.from_str(read_definition())
    want, start = [], 0
    for doc_id, text, *_ in sorted(rows, key=lambda r: r[0]):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        want.append((doc_id, start, ids))
        start += len(ids)
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string, part int")
    tokenfiles.write_token_files(docs, f"{scratch}/tokens", read_definition(), length=32)
    found = tokenfiles.read_token_files(spark, f"{scratch}/tokens").collect()
    assert sorted((r["doc_id"], r["start"], np.frombuffer(r["ids"], "<u4").tolist()) for r in found) == want


def test_sequences_are_views_of_the_file(scratch):
    docs = [(k, np.arange(k, dtype="<u2")) for k in range(1, 60)]
    path = f"{scratch}/one.arrow"
    total = tokenfiles.write_sequences(iter(docs), path, 16, np.dtype("<u2"))
    reader = tokenfiles.open_sequences(path)
    ids, tokens, ends = tokenfiles.sequences(reader.get_batch(0))
    assert ids.shape == (-(-total // 16), 16) and not ids.flags.owndata and not ids.flags.writeable
    assert np.bitwise_count(tokens).sum() == total and np.bitwise_count(ends).sum() == len(docs)
    assert ids.reshape(-1)[:total].tolist() == [t for _, d in docs for t in d]


def test_repeated_ids_and_no_documents(spark, scratch):
    schema = "doc_id long, text string"
    tokenfiles.write_token_files(spark.createDataFrame([], schema), f"{scratch}/none", read_definition())
    assert tokenfiles.read_token_files(spark, f"{scratch}/none").collect() == []
    same = spark.createDataFrame([(1, "a"), (1, "a"), (1, "b"), (None, "c")], schema)
    tokenfiles.write_token_files(same, f"{scratch}/same", read_definition())
    found = tokenfiles.read_token_files(spark, f"{scratch}/same").orderBy("start").collect()
    assert [(r["doc_id"], r["start"]) for r in found] == [(None, 0), (1, 2), (1, 4), (1, 6)]
