"""The main text of web pages, by a graphical model over the tree of their elements."""

from __future__ import annotations

import random
import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from eventflow.llm.common import map_texts, text_slices
from eventflow.llm.dom import Page, read_page
from eventflow.sources.tables import read_table

NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)

# What pages call the elements around their main text, and those that hold other things.
MAIN_NAMES = "content main article post entry story text body".split()
OTHER_PARTS = {
    "nav": "nav menu navigation navbar breadcrumb", "header": "header masthead top logo",
    "footer": "footer bottom copyright legal", "aside": "sidebar aside widget related",
    "div": "ad ads advert advertisement sponsor promo banner cookie notice consent alert popup modal share social newsletter",
    "form": "form search login subscribe contact", "section": "comments comment reply discussion respond",
}

# Elements that hold passages or parts of them; they go with what is around them more than the others do.
PASSAGES = frozenset("blockquote dd dl dt figcaption h1 h2 h3 h4 h5 h6 li ol p pre table tbody td th thead tr ul".split())
# Sizes of an element's own text that count as steps, so that more text never speaks less for it.
TEXT_SIZES = (0, 8, 24, 60, 150, 400, 1000)


def features(page: Page) -> list[list[str]]:
    """What each element shows by itself: its tag and where it stands, the words of its names, and its own text."""
    size, linked = [0] * len(page.tags), [0] * len(page.tags)
    for element, text, links in page.texts:
        size[element] += len(text)
        linked[element] += links
    found = []
    for tag, parent, attributes, chars, links in zip(page.tags, page.parents, page.attributes, size, linked):
        own = [f"tag {tag}", f"{tag in PASSAGES} in {page.tags[parent] if parent >= 0 else ''}", *[f"over {least} chars" for least in TEXT_SIZES if chars > least]]
        if chars:
            own.append(f"links {min(4, 4 * links // chars)}")
        names = {f"name {w}" for value in NAMES.findall(attributes) for w in re.findall("[a-z]+", value.lower())} if attributes else ()
        own += names or [f"unnamed {tag}"]
        found.append(own)
    return found


def log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    most = x.max(axis)
    return most + np.log(np.exp(x - np.expand_dims(most, axis)).sum(axis))


def by_depth(parents: np.ndarray) -> list[np.ndarray]:
    """Elements level by level from the roots; a parent always comes before its children."""
    depth = np.zeros(len(parents), np.int64)
    for k, parent in enumerate(parents.tolist()):
        if parent >= 0:
            depth[k] = depth[parent] + 1
    order = np.argsort(depth, kind="stable")
    return np.split(order, np.flatnonzero(np.diff(depth[order])) + 1)


def marginals(own: np.ndarray, edge: np.ndarray, parents: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Exact chances of every element being main text, by sum-product messages up and down the trees.

    ``own`` holds each element's log potential for being main text, ``edge[p, c]``
    that of a parent in state ``p`` with a child in state ``c``, for all or for
    each element with its parent. Also gives how likely each element and its
    parent are in each pair of states.
    """
    edge = np.broadcast_to(edge, (len(own), 2, 2))
    below = np.stack([np.zeros_like(own), own], 1)  # potential with all that hangs below
    sent = np.zeros_like(below)
    levels = by_depth(parents)
    for level in reversed(levels[1:]):
        sent[level] = log_sum(edge[level] + below[level][:, None, :], 2)
        np.add.at(below, parents[level], sent[level])
    belief, pairs = below.copy(), np.zeros((len(own), 2, 2))
    for level in levels[1:]:
        above = belief[parents[level]] - sent[level]
        joint = edge[level] + above[:, :, None] + below[level][:, None, :]
        joint = np.exp(joint - joint.max((1, 2), keepdims=True))
        pairs[level] = joint / joint.sum((1, 2), keepdims=True)
        belief[level] += log_sum(edge[level] + above[:, :, None], 1)
    return 1 / (1 + np.exp(np.clip(belief[:, 0] - belief[:, 1], -500, 500))), pairs


def labelled_page(draw: random.Random) -> str:
    """An invented page whose main elements carry ``data-main``, for training.

    Only its build matters: the kinds and names of elements, how they nest and
    how much text and how many links they hold.
    """
    def words(low: int, high: int) -> str:
        return " ".join("word" for _ in range(draw.randint(low, high)))

    def links(low: int, high: int) -> str:
        items = [f'<a href="#">{words(1, 3)}</a>' for _ in range(draw.randint(low, high))]
        return f"<ul><li>{'<li>'.join(items)}</ul>" if draw.random() < 0.7 else " ".join(items)

    def passage() -> str:
        kind = draw.random()
        if kind < 0.7:
            link = f' <a href="#">{words(1, 3)}</a> ' if draw.random() < 0.2 else ""
            return f"<p data-main>{words(1, draw.choice([3, 20, 100]))}{link}{words(0, 20)}</p>"
        if kind < 0.8:
            return f"<h2 data-main>{words(1, 8)}</h2>"
        if kind < 0.9:
            return "<ul data-main>" + "".join(f"<li data-main>{words(1, 15)}</li>" for _ in range(draw.randint(1, 6))) + "</ul>"
        if kind < 0.95:
            return f"<blockquote data-main>{words(5, 40)}</blockquote>"
        return f"<table data-main><tr data-main><td data-main>{words(1, 5)}<td data-main>{words(1, 5)}</table>"

    def other(tag: str) -> str:
        name = draw.choice(OTHER_PARTS[tag].split())
        used = tag if draw.random() < 0.6 or tag in ("div", "section") else "div"
        named = f' {draw.choice(["class", "id"])}="{name}"' if used in ("div", "section") or draw.random() < 0.5 else ""
        inner = draw.choice([links(2, 10), words(2, 30), f"<p>{words(2, 40)}</p>", f"<p>{words(2, 12)}</p>{links(1, 4)}"])
        if draw.random() < 0.3:
            heading = f"h{draw.randint(1, 4)}"
            inner = f"<{heading}>{words(1, 6)}</{heading}>{draw.choice(['', inner])}"
        return f"<{used}{named}>{inner}</{used}>"

    build = draw.random()
    title = f"<h1 data-main>{words(2, 12)}</h1>" if draw.random() < (0.9 if build < 0.6 else 0.3) else ""
    if build < 0.6:
        inside = [passage() for _ in range(draw.randint(1, 12))]
    elif build < 0.75:
        inside = [f"<p data-main>{words(2, 120)}</p>"]
    elif build < 0.9:  # text without elements of its own
        inside = ["<br><br>".join(words(8, 120) for _ in range(draw.randint(1, 5)))]
    else:  # as in reference works, with lists of links to other entries
        entries = "".join(f'<li data-main><a href="#">{words(1, 5)}</a>' for _ in range(draw.randint(3, 15)))
        inside = [passage(), passage(), f"<h2 data-main>{words(1, 3)}</h2><ul data-main>{entries}</ul>", passage()]
    if draw.random() < 0.3:
        inside.insert(draw.randint(0, len(inside)), other(draw.choice(["div", "aside", "section", "form"])))
    tag = draw.choice(["article", "main", "div", "section"])
    named = f' {draw.choice(["class", "id"])}="{draw.choice(MAIN_NAMES)}"' if draw.random() < (0.7 if tag in ("div", "section") else 0.4) else ""
    body = f"<{tag} data-main{named}>{title}{''.join(inside)}</{tag}>"
    if "<br><br>" not in body and draw.random() < 0.12:
        body = title + "".join(inside)  # nothing around the article
    often = draw.choice([0.0, 0.5, 0.7])
    before = [other(t) for t in ("header", "nav", "div", "form") if draw.random() < often]
    after = [other(t) for t in ("section", "aside", "div", "form", "footer") if draw.random() < often]
    draw.shuffle(before)
    return f"<html><head><title>x</title></head><body>{''.join(before)}{body}{''.join(after)}</body></html>"


@dataclass
class Model:
    """Weights of what elements show, and of how parents go together with children of either kind."""

    weights: dict[str, float]
    edges: np.ndarray

    def chances(self, pages: list[Page]) -> np.ndarray:
        """Of being main text, for the elements of all pages."""
        own = np.array([sum(self.weights.get(f, 0.0) for f in fs) for page in pages for fs in features(page)])
        return marginals(own, self.edges[kinds(pages)], forest(pages))[0]

    def main_text(self, pages: list[str | None]) -> list[str]:
        """The main text of each page: its blocks in page order, with an empty line between them."""
        read = [read_page(html or "") for html in pages]
        starts = np.cumsum([0] + [len(p.tags) for p in read])
        main = (self.chances(read) >= 0.5).tolist()
        return ["\n\n".join(text for element, text, _ in page.texts if main[start + element])
                for page, start in zip(read, starts.tolist())]


def kinds(pages: list[Page]) -> np.ndarray:
    """1 for elements that hold passages, else 0."""
    return np.array([tag in PASSAGES for page in pages for tag in page.tags], np.int64)


def forest(pages: list[Page]) -> np.ndarray:
    """Parents of the elements of all pages, numbered through."""
    found, start = [], 0
    for page in pages:
        found += [p + start if p >= 0 else -1 for p in page.parents]
        start += len(page.parents)
    return np.array(found, np.int64)


def train(pages: list[str], steps: int = 150, rate: float = 0.3, inertia: float = 0.9) -> Model:
    """Fit the potentials to pages whose main elements carry ``data-main``, by maximum likelihood.

    Each potential moves by its gradient over the number of places it acts on,
    which bounds the curvature, and keeps some of its last move.
    """
    read = [read_page(html) for html in pages]
    parents = forest(read)
    labels = np.array(["data-main" in a for page in read for a in page.attributes], np.int64)
    shown = [fs for page in read for fs in features(page)]
    names = sorted({f for fs in shown for f in fs})
    number = {f: k for k, f in enumerate(names)}
    element = np.repeat(np.arange(len(shown)), [len(fs) for fs in shown])
    feature = np.array([number[f] for fs in shown for f in fs])
    children = np.flatnonzero(parents >= 0)
    kind = kinds(read)
    seen = np.zeros((2, 2, 2))
    np.add.at(seen, (kind[children], labels[parents[children]], labels[children]), 1)
    weights, edges = np.zeros(len(names)), np.zeros((2, 2, 2))
    places, pairs_of = np.bincount(feature) + 5.0, np.bincount(kind[children], minlength=2)[:, None, None] + 5.0
    move, edge_move = np.zeros_like(weights), np.zeros_like(edges)
    for _ in range(steps):
        chance, pairs = marginals(np.bincount(element, weights[feature], len(shown)), edges[kind], parents)
        expected = np.stack([pairs[kind == k].sum(0) for k in range(2)])
        move = inertia * move + rate * (np.bincount(feature, (labels - chance)[element]) - 0.5 * weights) / places
        edge_move = inertia * edge_move + rate * (seen - expected - 0.5 * edges) / pairs_of
        weights, edges = weights + move, edges + edge_move
    return Model(dict(zip(names, weights.tolist())), edges)


def production_model(pages: int = 800, seed: int = 3) -> Model:
    draw = random.Random(seed)
    return train([labelled_page(draw) for _ in range(pages)])


def extract(pages: DataFrame, model: Model) -> DataFrame:
    """``(page_id, url, text)`` of every row of ``pages (page_id, url, html)``, from the whole page.

    Text is the article without menus, headers, footers, sidebars, notices,
    adverts, forms and comments. Character references are decoded, white space
    within a block is one space. Null and empty pages, and those without main
    text, have an empty text.
    """
    sent = pages.sparkSession.sparkContext.broadcast(model)

    def run(batches):
        for batch in text_slices(batches, "html"):
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), batch.column("url"), pa.array(sent.value.main_text(batch.column("html").to_pylist()), pa.string())],
                ["page_id", "url", "text"])

    columns = [F.col("page_id").cast("long"), F.col("url").cast("string"), F.col("html").cast("string")]
    return map_texts(pages.select(*columns), run, "page_id long, url string, text string")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of all pages, with its length in characters."""
    found = extract(read_table(spark, tables_dir, "pages"), production_model())
    return found.withColumn("n_chars", F.length("text").cast("long"))
