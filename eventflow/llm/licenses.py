"""Finding licence notices in texts and telling which family of licences they name.

The scan itself uses DataFrame functions only; the classifier is trained on
the driver from the notices below.
"""

from __future__ import annotations

import random
import re
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from eventflow.llm.common import saved
from eventflow.sources.tables import read_table

# Usual wordings of licence notices, by family.
TEMPLATES = {
    "apache": [
        "Licensed under the Apache License, Version 2.0",
        "Released under the terms of the Apache License 2.0",
        "you may not use this file except in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    ],
    "mit": [
        "Released under the MIT License",
        "Licensed under the MIT License",
        "MIT License",
        "This project is MIT licensed",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
    ],
    "gpl": [
        "This work is licensed under the GNU General Public License, version 3",
        "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation",
        "Released under the GNU GPL version 2 or later",
    ],
    "lgpl": [
        "Licensed under the GNU Lesser General Public License, version 2.1",
        "under the terms of the GNU Lesser General Public License as published by the Free Software Foundation",
    ],
    "agpl": [
        "Licensed under the GNU Affero General Public License, version 3",
        "under the terms of the GNU Affero General Public License as published by the Free Software Foundation",
    ],
    "bsd": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
        "Released under the BSD 3-Clause License",
        "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file",
    ],
    "mpl": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
        "Licensed under the Mozilla Public License 2.0",
    ],
    "cc-by": [
        "Licensed under CC BY 4.0",
        "This work is licensed under a Creative Commons Attribution 4.0 International License",
    ],
    "cc-by-sa": [
        "Licensed under CC BY-SA 4.0",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License",
    ],
    "cc-by-nc": [
        "Licensed under CC BY-NC 4.0",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License",
    ],
    "cc-by-nd": [
        "Licensed under CC BY-ND 4.0",
        "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License",
        "Creative Commons Attribution-NoDerivatives 4.0 International License",
        "This work is licensed under a Creative Commons Attribution-NoDerivs 3.0 Unported License",
    ],
    "cc-by-nc-sa": [
        "Licensed under CC BY-NC-SA 4.0",
        "This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License",
        "Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License",
    ],
    "cc-by-nc-nd": [
        "Licensed under CC BY-NC-ND 4.0",
        "This work is licensed under a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License",
        "Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License",
        "This work is licensed under a Creative Commons Attribution-NonCommercial-NoDerivs 3.0 Unported License",
    ],
    "isc": [
        "Licensed under the ISC License",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted",
    ],
    "boost": [
        "Distributed under the Boost Software License, Version 1.0",
    ],
    "epl": [
        "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0",
        "Licensed under the Eclipse Public License",
    ],
    "gfdl": [
        "Permission is granted to copy, distribute and/or modify this document under the terms of the GNU Free Documentation License, Version 1.3",
        "Licensed under the GNU Free Documentation License",
    ],
    "public-domain": [
        "This is free and unencumbered software released into the public domain",
        "Dedicated to the public domain under CC0 1.0 Universal",
    ],
}
# The names that short machine-readable notices use, by family.
SPDX_NAMES = {
    "apache": "Apache-2.0", "mit": "MIT", "gpl": "GPL-3.0", "lgpl": "LGPL-2.1", "agpl": "AGPL-3.0", "bsd": "BSD-3-Clause",
    "mpl": "MPL-2.0", "cc-by": "CC-BY-4.0", "cc-by-sa": "CC-BY-SA-4.0", "cc-by-nc": "CC-BY-NC-4.0", "cc-by-nd": "CC-BY-ND-4.0",
    "cc-by-nc-sa": "CC-BY-NC-SA-4.0", "cc-by-nc-nd": "CC-BY-NC-ND-4.0", "isc": "ISC", "boost": "BSL-1.0", "epl": "EPL-2.0", "gfdl": "GFDL-1.3",
    "public-domain": "CC0-1.0",
}
for family, name in SPDX_NAMES.items():
    TEMPLATES[family].append(f"SPDX-License-Identifier: {name}")
# Notices of licences outside these families, to learn what is unknown.
OTHER_NOTICES = [
    "Licensed under the Artistic License 2.0", "Released under the terms of the zlib License", "SPDX-License-Identifier: Zlib",
    "SPDX-License-Identifier: Artistic-2.0", "This work is licensed under a Standard Broadcast License", "Licensed under the European Union Public License",
    "This program is made available under the terms of the Sleepycat License", "Released under the Company Software License, Version 1.0",
    "Distributed under the terms of the Open Font License", "Use of this source code is governed by a commercial license",
    "Licensed under the Microsoft Public License", "This file is subject to the terms of the Common Development and Distribution License",
]
# Sentences that share words with notices and are none.
OTHER_TEXT = [
    "The driver had to show a license at the border", "Ask for permission before you copy the report",
    "The general public was free to use the new software", "A version of the story was published by the foundation",
    "The terms of the contract are subject to review", "You can find the source of the river in the north",
    "Creative work is common in the international school", "All rights to the film were sold under the old terms",
    "Version 2 of the file was released in March", "The license fee is due at the end of the year",
]
COMMON = frozenset("a an and any are as at be by can for free if in is it its may not of on or that the this to under use with you".split())
UNCUT_WORDS = 9  # a notice this short says nothing any more without one of its words
TOKEN = "[a-z]+"  # so versions make no difference


def pairs(text: str) -> list[str]:
    """Neighbouring words, but for pairs of two common ones."""
    words = re.findall(TOKEN, text.lower())
    return [f"{a} {b}" for a, b in zip(words, words[1:]) if not {a, b} <= COMMON]


@dataclass
class Classifier:
    """Weights of word pairs for each family; the unknown class weighs nothing and has its own level."""

    families: list[str]
    weights: dict[str, list[float]]
    unknown: float


def train(copies: int = 40, steps: int = 800, seed: int = 5) -> Classifier:
    """Sparse logistic regression on notices cut and embedded at random, and on text that is no notice.

    Half of the examples fit the weights; on the others the level of the
    unknown class is set so that it is foretold as often as it occurs.
    """
    draw = random.Random(seed)
    families = sorted(TEMPLATES)
    filler = " ".join(OTHER_TEXT).split()
    texts, labels = [], []
    for label, family in enumerate(families):
        for template in TEMPLATES[family]:
            words = template.split()
            scattered = re.findall(TOKEN, template.lower())[::2]  # its words, but none beside its neighbour
            for _ in range(copies):
                length = draw.randint(max(-(-2 * len(words) // 3), min(len(words), UNCUT_WORDS)), len(words))
                start = draw.randint(0, len(words) - length)
                around = [draw.choices(filler, k=draw.randint(0, 6)) for _ in "ab"]
                texts.append(" ".join(around[0] + words[start:start + length] + around[1]))
                labels.append(label)
                texts.append(" ".join(draw.choices(filler, k=20) + draw.choices(scattered, k=4)))
                labels.append(len(families))
    texts += (OTHER_TEXT + OTHER_NOTICES) * copies
    labels += [len(families)] * (len(texts) - len(labels))
    names = sorted({p for t in [t for ts in TEMPLATES.values() for t in ts] for p in pairs(t)})
    number = {p: k for k, p in enumerate(names)}
    x = np.zeros((len(texts), len(names)))
    for row, text in enumerate(texts):
        x[row, [number[p] for p in set(pairs(text)) if p in number]] = 1
    wanted = np.eye(len(families) + 1)[labels]
    fitted = np.arange(len(texts)) % 4 < 2
    weights, level = np.zeros((len(names), len(families))), 1.0

    def chances(rows: np.ndarray, unknown: float) -> np.ndarray:
        scores = np.hstack([x[rows] @ weights, np.full((int(rows.sum()), 1), unknown)])
        scores = np.exp(scores - scores.max(1, keepdims=True))
        return scores / scores.sum(1, keepdims=True)

    for _ in range(steps):
        off = wanted[fitted] - chances(fitted, level)
        weights += 20 * x[fitted].T @ off[:, :-1] / fitted.sum()
        weights = np.sign(weights) * np.maximum(np.abs(weights) - 0.0005, 0)
    low, high = -10.0, 10.0
    for _ in range(40):
        level = (low + high) / 2
        low, high = (level, high) if chances(~fitted, level)[:, -1].mean() < wanted[~fitted, -1].mean() else (low, level)
    return Classifier(families, {p: weights[k].tolist() for p, k in number.items()}, level)


def most_lines(template: str) -> int:
    """Over how many lines a wording may run: those between its first and last hold four words or more on average."""
    return 2 + len(re.findall(TOKEN, template.lower())) // 4


def rate(found: DataFrame, model: Classifier, least_chance: float, least_match: float) -> DataFrame:
    """The notices among ``found (doc_id, paragraph, n_lines, found)``, with family, chance and closest wording."""
    templates = [(f, t, sorted(set(pairs(t))), most_lines(t)) for f in model.families for t in TEMPLATES[f]]
    wordings = F.broadcast(found.sparkSession.createDataFrame(
        templates, "family string, template string, pairs array<string>, most_lines int"))
    place = ["doc_id", "paragraph", "n_lines"]
    score = lambda k: F.aggregate("found", F.lit(0.0), lambda total, p: total + p["weights"][k])
    scored = found.withColumn("scores", F.array(*[score(k) for k in range(len(model.families))]))
    best = F.array_max("scores")
    every = F.aggregate("scores", F.exp(F.lit(model.unknown) - best), lambda total, s: total + F.exp(s - best))
    named = scored.select(
        *place, F.transform("found", lambda p: p["pair"]).alias("found"), (1 / every).alias("chance"),
        F.element_at(F.array(*map(F.lit, model.families)), F.array_position("scores", best).cast("int")).alias("family"))
    matched = F.size(F.array_intersect("pairs", "found")) / F.size("pairs")
    closest = Window.partitionBy(*place).orderBy(F.desc("matched"), "template")
    return (named.where(F.col("chance") >= least_chance).join(wordings, "family").withColumn("matched", matched)
            .where((F.col("matched") >= least_match) & (F.col("n_lines") <= F.col("most_lines")))
            .withColumn("place", F.row_number().over(closest)).where("place = 1")
            .select(*place, "family", "chance", "template", "matched"))


def apart(notices: DataFrame) -> DataFrame:
    """Of notices that share lines, the one that matches best, then the shortest, then the first."""
    order = F.struct((-F.col("matched")).alias("off"), "n_lines", "paragraph", "family", "chance", "template", "matched")
    shares = lambda a, b: ((a["paragraph"] < b["paragraph"] + b["n_lines"]) & (b["paragraph"] < a["paragraph"] + a["n_lines"]))
    kept = F.aggregate("every", F.filter("every", lambda x: F.lit(False)), lambda kept, x: F.when(
        F.exists(kept, lambda other: shares(other, x)), kept).otherwise(F.concat(kept, F.array(x))))
    return (notices.groupBy("doc_id").agg(F.array_sort(F.collect_list(order)).alias("every"))
            .select("doc_id", F.explode(kept).alias("notice")).select("doc_id", "notice.*"))


def find_notices(docs: DataFrame, model: Classifier, least_chance: float = 0.5, least_match: float = 0.6) -> DataFrame:
    """``(doc_id, paragraph, family, chance, template, matched)`` of every licence notice in ``docs (doc_id, text)``.

    A paragraph is what stands between line breaks, numbered from 0. It is a
    notice if the classifier gives a family ``least_chance`` or more, and
    ``least_match`` of the word pairs of one of that family's usual wordings
    occur in it; ``template`` is that wording, of equal ones the first by
    alphabet. A document may have several; null and empty texts have none.

    Notices are often wrapped. Paragraphs that are none by themselves are
    therefore also judged in runs of neighbouring ones, line breaks counting as
    spaces, and ``paragraph`` is then the first of the run.

    Word pairs are met with the model's, some hundreds whatever the data, as
    texts are read; only paragraphs with one of them are exchanged.
    """
    known = F.broadcast(docs.sparkSession.createDataFrame(list(model.weights.items()), "pair string, weights array<double>"))
    lines = docs.select("doc_id", F.split(F.lower("text"), r"[\r\n]+").alias("lines"))
    with_next = F.transform("lines", lambda line, k: F.struct(
        line.alias("line"), F.regexp_extract(F.get("lines", k + 1), TOKEN, 0).alias("next")))
    words = (lines.select("doc_id", F.posexplode(with_next).alias("paragraph", "l"))
             .select("doc_id", "paragraph", F.split("l.line", "[^a-z]+").alias("w"), F.coalesce("l.next", F.lit("")).alias("next")))
    words = words.withColumn("w", F.filter("w", lambda x: x != "")).where(F.size("w") > 0)
    words = words.select("doc_id", "paragraph", F.size("w").alias("n"), F.concat("w", F.array("next")).alias("w"))
    following = F.arrays_zip(F.col("w").alias("a"), F.slice("w", F.lit(2), F.size("w")).alias("b"))
    hits = saved(words.select("doc_id", "paragraph", "n", F.posexplode(following).alias("at", "p"))
                 .select("doc_id", "paragraph", (F.col("at") == F.col("n") - 1).cast("int").alias("wraps"),
                         F.concat_ws(" ", "p.a", "p.b").alias("pair"))
                 .join(known, "pair"))
    together = F.collect_set(F.struct("pair", "weights")).alias("found")
    single = saved(rate(hits.where("wraps = 0").groupBy("doc_id", "paragraph", F.lit(1).alias("n_lines")).agg(together),
                        model, least_chance, least_match))

    longest = max(most_lines(t) for ts in TEMPLATES.values() for t in ts)
    settled = single.select("doc_id", F.col("paragraph").alias("line"))
    rest = (hits.withColumn("line", F.col("paragraph")).join(settled, ["doc_id", "line"], "left_anti")
            .withColumn("line", F.col("paragraph") + F.col("wraps")).join(settled, ["doc_id", "line"], "left_anti"))
    # Every run of 2 to ``longest`` lines that holds both words of the pair.
    runs = F.flatten(F.transform(F.sequence(F.lit(2), F.lit(longest)), lambda size: F.transform(
        F.sequence(F.lit(0), size - 1 - F.col("wraps")),
        lambda before: F.struct((F.col("paragraph") - before).alias("paragraph"), size.alias("n_lines")))))
    wrapped = (rest.select("doc_id", "pair", "weights", F.explode(runs).alias("run")).where("run.paragraph >= 0")
               .groupBy("doc_id", "run.paragraph", "run.n_lines").agg(together).where(F.size("found") > 1))
    columns = ["doc_id", "paragraph", "family", "chance", "template", "matched"]
    return single.select(*columns).unionByName(apart(rate(wrapped, model, least_chance, least_match)).select(*columns))


def license_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every licence notice in all documents."""
    return find_notices(read_table(spark, tables_dir, "documents"), train())
