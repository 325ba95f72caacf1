"""Reading HTML into a tree of blocks with their text, leniently."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from html import unescape

# Elements that stand on lines of their own, as browsers show them.
BLOCKS = frozenset("""address article aside blockquote body button caption center dd details dialog div dl dt
fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 head header hgroup hr html legend li main menu nav ol
optgroup option p pre search section select summary table tbody td tfoot th thead tr ul""".split())
# Elements whose content is not text of the page.
UNSEEN = frozenset("script style noscript template textarea title iframe svg math object canvas audio video".split())
# An element that opens ends an open one of these kinds, up to the element that bounds it.
ENDS = {"li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
        "tr": ({"tr"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}),
        "option": ({"option"}, {"select"})}
VOID = frozenset({"hr"})
# Elements that a slash at the end of their tag closes; on others it means nothing.
FOREIGN = frozenset({"svg", "math"})

TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(/?)([A-Za-z][^\s/>]*+)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)>|<(/?)([A-Za-z][^\s/>]*+)([^>]*+)>|<[!?/A-Za-z][^>]*+(?:>|\Z)""",
    re.S)
SPACE = re.compile(r"[\x20\x09-\x0D]+")


@dataclass
class Page:
    """Block elements in page order, with each one's parent, and the texts found in them."""

    parents: list[int] = field(default_factory=lambda: [-1])
    tags: list[str] = field(default_factory=lambda: ["#page"])
    attributes: list[str] = field(default_factory=lambda: [""])
    texts: list[tuple[int, str, int]] = field(default_factory=list)  # element, text, characters in links


def read_page(html: str) -> Page:
    """Parse a page of any quality: unclosed, misnested and cut-off elements are closed where browsers would."""
    page = Page()
    stack = [0]
    opened: Counter[str] = Counter()  # kinds on the stack, so that an end without a beginning costs nothing
    parts: list[str] = []
    linked = 0
    in_link = False
    at = 0

    def flush() -> None:
        nonlocal linked
        if parts:
            text = SPACE.sub(" ", unescape("".join(parts))).strip(" ")
            if text:
                page.texts.append((stack[-1], text, linked))
            parts.clear()
        linked = 0

    def close(tags: set[str] | frozenset[str], bounds: set[str]) -> None:
        if not any(opened[tag] for tag in tags):
            return
        for depth in range(len(stack) - 1, 0, -1):
            tag = page.tags[stack[depth]]
            if tag in tags:
                opened.subtract(page.tags[element] for element in stack[depth:])
                del stack[depth:]
                return
            if tag in bounds:
                return

    while match := TOKEN.search(html, at):
        if match.start() > at:
            parts.append(html[at:match.start()])
            linked += (match.start() - at) * in_link
        at = match.end()
        tag = (match[2] or match[5] or "").lower()
        ending = bool(match[1] or match[4])
        if tag in UNSEEN:
            closed = tag in FOREIGN and (match[3] or match[6] or "").endswith("/")
            if not ending and not closed:
                end = re.compile(rf"</{tag}\b[^>]*(?:>|\Z)", re.I).search(html, at)
                at = end.end() if end else len(html)
        elif tag == "a":
            in_link = not ending
        elif tag == "br":
            parts.append(" ")
        elif tag in BLOCKS:
            flush()
            if ending:
                close({tag}, set())
                continue
            close({"p"}, BLOCKS - {"p"})
            if tag in ENDS:
                close(*ENDS[tag])
            page.parents.append(stack[-1])
            page.tags.append(tag)
            page.attributes.append(match[3] or match[6] or "")
            if tag not in VOID:
                stack.append(len(page.tags) - 1)
                opened[tag] += 1
    parts.append(html[at:])
    flush()
    return page
