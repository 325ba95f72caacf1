"""Collocations against a count of all phrases, on small invented texts with the odd cases."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from eventflow.llm import phrases

DOCS = "doc_id long, text string, lang string, rank string, score string"


def plain_collocations(rows, least, first):
    """The same by plain counting, phrase by phrase."""
    counts, totals = Counter(), Counter()
    for _, text, lang, *_ in rows:
        lang = "und" if lang is None else lang
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            counts.update((lang, *words[i:i + k]) for k in range(1, 6) for i in range(len(words) - k + 1))
    ranked = defaultdict(list)
    candidates = {p: a for p, a in counts.items() if a >= least and len(p) > 2}
    for (lang, *words), a in candidates.items():
        if any(b >= a and len(q) > len(words) + 1 and q[0] == lang and any(list(q[i:i + len(words)]) == words for i in range(1, len(q)))
               for q, b in candidates.items()):
            continue
        score, _, l, r = min((1000 * a * totals[lang] // (counts[lang, *words[:k]] * counts[lang, *words[k:]]), k,
                              counts[lang, *words[:k]], counts[lang, *words[k:]]) for k in range(1, len(words)))
        ranked[lang].append((-score, -a, " ".join(words).encode(), l, r))
    return {(lang, k, p.decode(), -a, l, r, totals[lang], -s) for lang, found in ranked.items()
            for k, (s, a, p, l, r) in enumerate(sorted(found)[:first], 1)}


def invented_texts(seed=4, n=150):
    draw = random.Random(seed)
    words = ["the", "New", "york", "é", "of", "\x00odd", "a", "日本", "A", "cit y"]
    gaps = [" ", " ", " ", " ", "  ", "\t", ". ", ",", "\r\n", " \n "]
    texts = ["".join(draw.choice(words) + draw.choice(gaps) for _ in range(draw.randint(1, 80))) for _ in range(n)]
    texts += [None, "", " .\n", "a a a a a a a a", texts[0], texts[0], "New York city of the " * 40, "  lead", "no end"]
    return [(k, t, draw.choice(["en", "de", None, "und", "x\ny", ""]), "clash", None) for k, t in enumerate(texts)]


@pytest.mark.parametrize("most", [1_000_000, 60])
def test_against_plain_counting(spark, most):
    rows = invented_texts()
    found = phrases.collocations(spark.createDataFrame(rows, DOCS), min_count=12, first=25, trie_phrases=most)
    assert found.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    got = [tuple(r) for r in found.collect()]
    assert len(got) == len(set(got)) > 60
    assert set(got) == plain_collocations(rows, 12, 25)


def test_no_frequent_phrase(spark):
    assert phrases.collocations(spark.createDataFrame([], DOCS)).collect() == []
    assert phrases.collocations(spark.createDataFrame([(1, "a b", "en", "", "")], DOCS)).collect() == []


def test_trie_finds_each_string_at_its_place():
    draw = random.Random(5)
    strings = sorted({bytes(draw.choices(b"abc\xff\x00", k=draw.randint(1, 6))) + b" " for _ in range(600)})
    trie = phrases.DoubleArray(pa.array(draw.sample(strings, len(strings)), pa.binary()))
    text = np.frombuffer(b"".join(strings) + b"zz abx \n", np.uint8)
    starts = np.append(0, np.cumsum([len(s) for s in strings]))
    assert trie.match(text, starts, 0).tolist() == [*range(len(strings)), -1]
    assert trie.begin(b"zz") == -1
