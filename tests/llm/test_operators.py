"""Each operator against a plain version of itself, on small invented rows with the odd cases."""

from __future__ import annotations

import os
import random
import re

import numpy as np
import pytest

from eventflow.llm import bpe, gru, licenses, mainhtml, mixing, simhash, substrings, topk, toxicity, urlrules, vectordups
from eventflow.llm.components import components

DOCS = "doc_id long, text string, lang string, source string, windows string"


def invented_docs(seed=1, n=60):
    """Random words, with null, empty and blank texts, exact copies, shared passages and a repeated line."""
    draw = random.Random(seed)
    words = [f"w{k}" for k in range(400)]
    passage = " ".join(draw.choices(words, k=70))
    texts = [" ".join(draw.choices(words, k=draw.randint(1, 200))) for _ in range(n)]
    texts += [None, "", " \n\t", texts[3], texts[3], "again " * 150, "again " * 120, texts[5] + " x"]
    texts += [f"a{k} \n {passage}\tb{k}" for k in range(6)]
    return [(k * 3, t, "en" if k % 3 else None, f"s{k % 4}", "extra") for k, t in enumerate(texts)]


def roots(n, links):
    root = list(range(n))
    for _ in range(n):
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    return root


def test_components_of_chains_and_stars(spark):
    links = [(k, k + 1) for k in range(40)] + [(100, k) for k in range(101, 130)] + [(5, 5), (7, 6)]
    found = dict(components(spark.createDataFrame(links, "a long, b long")).collect())
    assert found == {k: 0 for k in range(41)} | {k: 100 for k in range(100, 130)}
    assert components(spark.createDataFrame([], "a long, b long")).collect() == []


def test_fingerprints_link_within_four_bits(spark):
    draw = random.Random(2)
    prints = [draw.getrandbits(64) for _ in range(60)]
    prints = list(dict.fromkeys(prints + [p ^ sum(1 << b for b in draw.sample(range(64), k)) for p in prints for k in (1, 4, 5)]))
    rows = [(simhash.signed(p), k) for k, p in enumerate(prints)]
    table = spark.createDataFrame(rows, "fingerprint long, low long")
    near = [(a, b) for a in range(len(prints)) for b in range(a) if (prints[a] ^ prints[b]).bit_count() <= 4]
    for bucket_rows in (20_000, 2):
        found = simhash.near_fingerprints(table, 4, bucket_rows=bucket_rows).collect()
        assert roots(len(prints), found) == roots(len(prints), near)
    for distance in (0, 1, 5, 8):  # the highest bit is in some of these balls
        near = [(a, b) for a in range(len(prints)) for b in range(a) if (prints[a] ^ prints[b]).bit_count() <= distance]
        assert roots(len(prints), simhash.near_fingerprints(table, distance).collect()) == roots(len(prints), near)


def test_simhash_of_odd_texts(spark):
    rows = invented_docs()
    found = {r["doc_id"]: r for r in simhash.near_duplicates(spark.createDataFrame(rows, DOCS)).collect()}
    assert len(found) == len(rows)
    blank = [i for i, t, *_ in rows if not (t or "").split()]
    assert all(found[i]["fingerprint"] == 0 and found[i]["component_id"] == blank[0] for i in blank)
    assert found[64 * 3]["component_id"] == found[9]["component_id"] == 9


def test_repeated_passages_against_all_windows(spark):
    rows = invented_docs()
    first, want = {}, {}
    for doc_id, text, *_ in rows:
        words = (text or "").split()
        gone = set()
        for k in range(len(words) - 49):
            if first.setdefault(" ".join(words[k:k + 50]), doc_id) < doc_id:
                gone |= set(range(k, k + 50))
        want[doc_id] = (len(words), len(gone), [w for k, w in enumerate(words) if k not in gone])
    docs = substrings.remove_repeats(spark.createDataFrame(rows, DOCS))
    assert docs.columns == ["doc_id", "text", "lang", "source", "windows", "n_words", "n_removed"]
    assert {r["doc_id"]: (r["n_words"], r["n_removed"], r["text"].split()) for r in docs.collect()} == want
    assert sum(n for _, n, _ in want.values()) > 300


def test_difference_cover_is_one():
    for period in (1, 2, 3, 7, 13, 31):
        cover = substrings.cover_positions(period)
        assert {(a - b) % period for a in cover for b in cover} == set(range(period))


def test_token_ids_equal_the_library_and_decode_back(spark):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    draw = random.Random(3)
    texts = ["".join(draw.choices("aab  'stre\n\t01é日🙂A.,", k=draw.randint(0, 60))) for _ in range(300)]
    texts += ["", None, "a<|endoftext|> b", "a" * 5000, "ing" * 300 + " " * 70, "The licence isn't here."]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    definition = bpe.read_definition()
    coded = bpe.encode(docs, definition)
    ids = {r["doc_id"]: r["ids"] for r in coded.collect()}
    assert ids == {k: library.encode(t or "", add_special_tokens=False).ids for k, t in enumerate(texts)}
    assert {r["doc_id"]: r["text"] for r in bpe.decode(coded, definition).collect()} == {k: t or "" for k, t in enumerate(texts)}


def test_rules_fit_domains_paths_and_nothing_else(spark):
    rules = urlrules.PRODUCTION_RULES + [("b.example.com", "/", "block")]
    urls = ["http://com/", "https://WWW.Example.com/en/1?x#y", "http://m.example.com/en/", "http://example.com/e", "http://example.com",
            "http://notexample.com/en/", "http://a.net/fr/x", "http://net/de/", "x.com/en/", None, "a://b://c.com/", "http://b.example.com/en/", ""]
    frame = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    found = urlrules.judge_urls(frame, spark.createDataFrame(rules, "host string, path string, verdict string")).collect()
    assert len(found) == len(urls)
    for r in found:
        rest = (urls[r["page_id"]] or "").partition("://")[2]
        host, path = re.match(r"([^/?#]*)([^?#]*)", rest).groups()
        fits = [(len(h + p), len(h), h + p, v) for h, p, v in rules if ("." + host.lower()).endswith("." + h) and path.startswith(p)]
        assert (r["host"], r["path"], r["rule"], r["verdict"]) == (host.lower(), path, *(max(fits)[2:] if fits else (None, "allow")))


VECTORS = "vec_id long, embedding array<float>"


def test_best_matches_against_all_scores(spark):
    draw = np.random.default_rng(4)
    rows = [(k, draw.normal(0, 0.2, 8).astype(float).tolist()) for k in range(300)]
    rows += [(300 + k, rows[7][1]) for k in range(20)] + [(400, None), (401, [1.0, None] * 4), (402, [float("nan")] * 8), (403, [])]
    frame = spark.createDataFrame(rows, VECTORS)
    found = topk.best_matches(frame.where("vec_id % 50 = 0"), frame, query_block=3, row_block=100).collect()
    whole = {k: np.floor(256 * np.array(v, np.float32).astype(float)).astype(int) for k, v in rows[:320]}
    for q in range(0, 320, 50):
        want = sorted((-int(v @ whole[q]), k) for k, v in whole.items() if k != q)[:5]
        assert sorted((r["rank"], -r["score"], r["vec_id"]) for r in found if r["query_id"] == q) == [(n, *w) for n, w in enumerate(want, 1)]
    assert {r["query_id"] for r in found} == set(range(0, 320, 50))


def test_near_vectors_find_links_and_no_others(spark):
    draw = np.random.default_rng(5)
    base = draw.normal(size=(200, 16))
    near = np.vstack([base, base[:40] + draw.normal(0, 0.05, (40, 16)), base[0] + draw.normal(0, 0.05, (60, 16)), base[1:3]])
    rows = [(k, v.tolist()) for k, v in enumerate(near)] + [(900, None), (901, [0.0] * 16), (902, [float("inf")] * 16)]
    exact = near.astype(np.float32).astype(float)
    exact /= np.linalg.norm(exact, axis=1, keepdims=True)
    links = ((exact @ exact.T) >= 0.9).sum(1) - 1
    for list_rows in (8192, 20):
        found = {r["vec_id"]: r for r in vectordups.near_vectors(spark.createDataFrame(rows, VECTORS), list_rows=list_rows).collect()}
        got = np.array([found[k]["n_links"] for k in range(len(near))])
        assert (got <= links).all() and got.sum() >= 0.95 * links.sum()
        assert all(found[k]["kept"] and found[k]["n_links"] == 0 for k in (900, 901, 902))
        assert found[240]["component_id"] == 0


def test_vectors_that_share_an_id_keep_their_own_links(spark):
    rows = [(5, [1.0, 0.0, 0.0]), (5, [0.0, 1.0, 0.0]), (7, [1.0, 0.1, 0.0]), (8, [0.0, 1.0, 0.1]), (9, [0.0, 1.0, 0.2]), (3, [0.0, 0.0, 1.0])]
    found = vectordups.near_vectors(spark.createDataFrame(rows, VECTORS)).collect()
    assert sorted((r["vec_id"], r["n_links"], r["component_id"]) for r in found) == [
        (3, 0, 3), (5, 1, 5), (5, 2, 5), (7, 1, 5), (8, 2, 5), (9, 2, 5)]


def test_mix_shares_out_shortages_and_repeats_by_epoch(spark):
    leaves = [("a", "x", "1", 100), ("a", "x", "2", 1000), ("a", "y", "1", 1000), ("b", "x", "1", 5000)]
    frame = spark.createDataFrame(leaves, "domain string, lang string, source string, tokens long")
    one = mixing.F.lit(1.0)
    found = {tuple(r[:3]): r["budget"] for r in mixing.budgets(frame, 2000, 1, [one] * 3).select(*mixing.LEVELS, "budget").collect()}
    assert found == {("a", "x", "1"): 100, ("a", "x", "2"): 400, ("a", "y", "1"): 500, ("b", "x", "1"): 1000}
    docs = spark.createDataFrame(invented_docs(), DOCS)
    drawn = mixing.production_mix(docs).collect()
    assert len({(r["doc_id"], r["epoch"]) for r in drawn}) == len(drawn) and all(r["n_tokens"] == len(r["text"].split()) for r in drawn)
    assert mixing.production_mix(docs.limit(0)).collect() == []


def test_mix_reaches_budgets_below_one_document(spark):
    texts = [(1, " " + "long \n " * 1000, "en", "a"), (2, "word " * 500, "en", "b"), (3, "word " * 700, "en", "b")]
    docs = spark.createDataFrame(texts, "doc_id long, text string, lang string, source string")
    one = mixing.F.lit(1.0)
    drawn = mixing.mix(docs, [one] * 3, mixing.F.lit("all"), total=600).collect()
    taken = {s: sum(r["n_tokens"] for r in drawn if r["source"] == s) for s in "ab"}
    assert taken == {"a": 300, "b": 300}
    whole = {k: t for k, t, *_ in texts}
    assert all(whole[r["doc_id"]].startswith(r["text"]) and len(r["text"].split()) == r["n_tokens"] for r in drawn)


def test_licence_notices(spark):
    texts = ["x\nReleased under the MIT License.\ny", "LICENSED UNDER CC BY-NC 3.0", "The license fee is due.", None, "",
             "Intro\n\nLicensed under the Apache License, Version 2.0 by us", "The general public found a license"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {(r["doc_id"], r["paragraph"], r["family"]) for r in licenses.find_notices(docs, licenses.train()).collect()}
    assert found == {(0, 1, "mit"), (1, 0, "cc-by-nc"), (5, 1, "apache")}


def test_every_family_is_told_apart_and_others_are_unknown(spark):
    notices = [(family, f"Some words. {wording}, and more.") for family, wordings in licenses.TEMPLATES.items() for wording in wordings]
    others = ["Licensed under the Python Software Foundation License", "SPDX-License-Identifier: Unlicense-Draft", "Released under the Foo License, Version 2"]
    texts = [text for _, text in notices] + others + ["licensed under CC BY-ND 3.0", "SPDX-License-Identifier: GPL-2.0-only"]
    found = licenses.find_notices(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), licenses.train())
    want = {k: family for k, (family, _) in enumerate(notices)} | {len(texts) - 2: "cc-by-nd", len(texts) - 1: "gpl"}
    assert {r["doc_id"]: r["family"] for r in found.collect()} == want
    assert licenses.find_notices(spark.createDataFrame([], "doc_id long, text string"), licenses.train()).collect() == []


def test_wrapped_licence_notices(spark):
    bsd = """Redistribution and use in source and binary forms, with or without
        modification, are permitted provided that the following conditions are met:"""
    mit = """Permission is hereby granted, free of charge, to any person
        obtaining a copy of this software and associated documentation files"""
    apache = """ * you may not use this file except in compliance with the License.
        * You may obtain a copy of the License at
        *
        *     http://www.apache.org/licenses/LICENSE-2.0"""
    texts = [bsd, f"Some text\n{mit}\nmore text", apache, f"{bsd}\n{mit}\nReleased under the MIT License\n{bsd}",
             "Licensed under the GNU\nLesser General\r\nPublic License"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = sorted((r["doc_id"], r["paragraph"], r["family"]) for r in licenses.find_notices(docs, licenses.train()).collect())
    assert found == [(0, 0, "bsd"), (1, 1, "mit"), (2, 0, "apache"), (3, 0, "bsd"), (3, 2, "mit"), (3, 4, "mit"), (3, 5, "bsd"),
                     (4, 0, "lgpl")]


def test_main_text_of_pages():
    model = mainhtml.production_model(200)
    page = """<html><head><title>t</title><script>x="</p>"</script></head><body><nav><ul><li><a href=/>Home</a></ul></nav>
    <article><h1>A &amp; B</h1><p>One <b>two</b><br>three<p>Four &lt;five&gt;</article><div class="comments"><p>Nice one</p></div>
    <footer>&copy; us</footer>"""
    assert model.main_text([page, None, "", "<p"]) == ["A & B\n\nOne two three\n\nFour <five>", "", "", ""]
    held_out = [mainhtml.labelled_page(random.Random(k)) for k in range(1000, 1100)]
    right = total = 0
    for html in held_out:
        read = mainhtml.read_page(html)
        chance = model.chances([read])
        for element in {e for e, *_ in read.texts}:
            right += (chance[element] >= 0.5) == ("data-main" in read.attributes[element])
            total += 1
    assert right / total > 0.98


def test_articles_of_other_builds():
    model = mainhtml.production_model()
    said = "This is a sentence of the article that says something. Another one follows it. A third ends the passage."
    entries = "".join(f'<li><a href="/{k}">Linked entry {k}</a>' for k in range(12))
    menu = f'<nav><ul>{entries}</ul></nav><div class="ad"><p>{said}</p></div>'
    pages = {
        f"<html><body><article><p>{said}</p></article></body></html>": said,
        f"<html><body>{menu}<article>{said}</article><footer>{said}</footer></body></html>": said,
        f"<body><div>{said}<br><br>{said}</div></body>": f"{said} {said}",
        f"<body><p>{said}</p><p>{said}</p></body>": f"{said}\n\n{said}",
        f'<body>{menu}<article><h1>T</h1><p>{said}</p><h2>See also</h2><ul>{entries}</ul><p>So.</p></article>':
            "\n\n".join(["T", said, "See also", *[f"Linked entry {k}" for k in range(12)], "So."]),
        f'<body><header><h1>Site</h1></header><article><p>Short one.</p></article><section class="comments"><h3>Comments</h3><p>{said}</p></section>': "Short one.",
    }
    assert model.main_text(list(pages)) == list(pages.values())


def test_ends_without_beginnings_cost_nothing():
    page = mainhtml.read_page("<div>" * 3000 + "</li>" * 200_000 + "text")
    assert [text for _, text, _ in page.texts] == ["text"]


def test_text_after_self_closed_drawings_is_read():
    html = '<p>One <svg class="a" />two<math/> three</p><svg><text>unseen</text></svg><p>four<script src="x"/>unseen</script></p>'
    assert [text for _, text, _ in mainhtml.read_page(html).texts] == ["One two three", "four"]


def test_marginals_against_all_states():
    draw = np.random.default_rng(6)
    parents, own, edge = np.array([-1, 0, 0, 1, 1]), draw.normal(size=5), draw.normal(size=(2, 2))
    weight = {s: np.exp(own @ s + sum(edge[s[p], s[k]] for k, p in enumerate(parents) if p >= 0)) for s in np.ndindex(*[2] * 5)}
    want = [sum(w for s, w in weight.items() if s[k]) / sum(weight.values()) for k in range(5)]
    assert np.allclose(mainhtml.marginals(own, edge, parents)[0], want)


def test_network_gradients():
    draw = np.random.default_rng(7)
    weights = {k: v.astype(float) for k, v in gru.new_weights(4, 3, draw).items()}
    inputs, real, labels = draw.normal(size=(5, 3, 4)), np.ones((5, 3)), np.array([1, 0, 1.0])
    real[3:, 1] = 0

    def loss(w):
        sides = [gru.pass_over(x @ w[f"{s}_in"] + w[f"{s}_bias"], r, w[f"{s}_state"])
                 for s, x, r in (("f", inputs, real), ("b", inputs[::-1], real[::-1]))]
        scores = gru.pool(w, np.concatenate([sides[0], sides[1][::-1]], 2), real)[0]
        return np.mean(np.log1p(np.exp(scores)) - labels * scores)

    for name, found in gru.gradients(weights, inputs, real, labels).items():
        at = tuple(0 for _ in found.shape)
        up, down = ({**weights, name: weights[name].copy()} for _ in "ab")
        up[name][at] += 1e-3
        down[name][at] -= 1e-3
        assert abs((loss(up) - loss(down)) / 2e-3 - found[at]) < 1e-4


def test_toxicity_on_held_out_texts(spark):
    draw = random.Random(8)
    words = [f"{a}{b}" for a in "ba ce di fo gu".split() for b in "lan mer tis nok pur".split()]
    rude = ["grumbox", "snarfle", "blatwit"]  # invented insults
    texts = []
    for k in range(400):
        text = draw.choices(words, k=draw.randint(5, 150))
        for _ in range(2 * (k % 4 == 0)):
            text.insert(draw.randint(0, len(text)), draw.choice(rude))
        texts.append((k, " ".join(text), int(k % 4 == 0)))
    docs = spark.createDataFrame(texts + [(900, None, None), (901, "", None)], "doc_id long, text string, toxic int")
    model = toxicity.fit(docs, docs.where("doc_id < 300").select("doc_id", "toxic"))
    scores = {r["doc_id"]: r["score"] for r in toxicity.score(docs, model).collect()}
    assert np.mean([(scores[k] >= 0.3) == t for k, _, t in texts[300:]]) > 0.95
    assert scores[900] == scores[901] < 0.3
    nothing = toxicity.fit(docs, docs.limit(0).select("doc_id", "toxic"))
    assert {r["score"] for r in toxicity.score(docs, nothing).collect()} == {0.0}
