"""Main text of web pages by a minimum cut between content and boilerplate.

A page becomes a list of text blocks.  A small classifier turns each block's
surroundings and wording into costs for either label, which are the capacities
to the two terminals.  Blocks that follow one another or share a parent are
tied by smoothness edges, stronger the closer they are in the tree.  The
minimum cut is the cheapest labelling of the whole page.
"""

from __future__ import annotations

import html
import re
from collections import deque
from collections.abc import Iterator
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Quotes enclose a value only directly after "="; a tag that never ends runs to the end of the page.
_TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([A-Za-z][^\s/>]*+)((?:[^=>]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)(?:>|\Z)|<[!?][^>]*>""", re.S)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
# Class words that tell what is beside an element's text, its subject or its state, not what it is.
_BESIDE = re.compile(r"(?<![\w-])(?:(?:has|with|no|without|category|tag|topic|type|format|status)[-_]+[\w-]+|[\w-]+[-_](?:enabled|disabled|open|closed))(?![\w-])", re.I)
_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_SPACE = re.compile(r"\s+")

# Elements whose text is never shown as text.
UNSHOWN = {"script", "style", "noscript", "template", "svg", "title", "iframe", "object", "textarea", "select", "button", "canvas", "annotation", "annotation-xml"}
# Elements whose contents are no markup: only their own closing tag ends them.
RAW_END = {tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*>", re.I) for tag in ("script", "style", "textarea", "title")}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
INLINE = {
    "a", "abbr", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd", "label", "mark", "q", "s", "samp",
    "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr", "br",
    "math", "mfrac", "mi", "mn", "mo", "mover", "mroot", "mrow", "msqrt", "mstyle", "msub", "msubsup", "msup", "mtext", "munder", "munderover", "semantics",
}
CLOSES_ITSELF = {"p", "li", "dt", "dd", "tr", "td", "th", "option"}
BOILERPLATE_TAGS = {"nav", "footer", "aside", "form", "dialog", "menu", "header"}
CONTENT_TAGS = {"article", "main"}
# Words of class, id and role attributes.
BOILERPLATE_NAMES = {
    "ad", "ads", "advert", "advertisement", "adverts", "alert", "banner", "breadcrumb", "breadcrumbs", "comment", "comments", "complementary", "consent", "contentinfo",
    "cookie", "cookies", "discussion", "disqus", "footer", "gdpr", "header", "login", "masthead", "menu", "modal", "nav", "navbar", "navigation", "newsletter", "notice",
    "notification", "pagination", "popup", "promo", "promoted", "recommended", "related", "replies", "reply", "respond", "search", "share", "sharing", "sidebar", "signup",
    "social", "sponsor", "sponsored", "subscribe", "tags", "toolbar", "widget",
}
COMMENT_NAMES = {"comment", "comments", "discussion", "disqus", "replies", "reply", "respond"}
CONTENT_NAMES = {"article", "body", "content", "entry", "main", "post", "story", "text"}
# Capacities, in units of evidence.
STRONG, MEDIUM, WEAK, TIE = 8.0, 3.0, 0.7, 0.9


class Block(NamedTuple):
    text: str
    linked: int
    path: tuple[int, ...]
    content: float
    boilerplate: float


class _Element(NamedTuple):
    tag: str
    number: int
    parent: int
    names: set[str]


def _names(attributes: str) -> set[str]:
    """Words of the class, id and role attributes, in lower case."""
    values = (_BESIDE.sub(" ", m[1] or m[2] or m[3] or "") for m in _NAMES.finditer(attributes)) if attributes else ()
    return {p.lower() for v in values for p in _PART.findall(v)}


def _around(elements: list[_Element], sizes: list[int], tag: str) -> set[int]:
    """The element of that tag with the most text, and all elements that contain it."""
    sizes = list(sizes)
    for e in reversed(elements[1:]):
        sizes[e.parent] += sizes[e.number]
    at = max((e.number for e in elements if e.tag == tag and not e.names & COMMENT_NAMES), key=lambda i: sizes[i], default=0)
    found = set()
    while at:
        found.add(at)
        at = elements[at].parent
    return found


def _evidence(elements: list[_Element], sizes: list[int]) -> list[tuple[float, float]]:
    """What each element says about all text inside it; the innermost clear word counts.

    A wrapper of the page's article or main element is no boilerplate, whatever
    its name, unless it holds comments or stands aside.
    """
    around_article, around_main = _around(elements, sizes, "article"), _around(elements, sizes, "main")
    out = [(0.0, 0.0)]
    for tag, number, parent, names in elements[1:]:
        content, boilerplate = out[parent]
        in_article = content >= STRONG
        named, tagged = names & BOILERPLATE_NAMES, tag in BOILERPLATE_TAGS
        if tag in ("html", "body") or number in around_main or tag == "blockquote" and in_article:
            named, tagged = set(), tagged and tag != "form"
        elif number in around_article:
            named, tagged = named & COMMENT_NAMES, tagged and tag != "form"
        if named and not (in_article and tag in ("h1", "header")) or tagged and not (tag == "header" and in_article):
            out.append((0.0, STRONG))
        elif boilerplate >= STRONG:
            out.append((content, boilerplate))
        elif tag in CONTENT_TAGS:
            out.append((STRONG, 0.0))
        elif names & CONTENT_NAMES and tag != "body":
            out.append((max(content, MEDIUM), 0.0))
        else:
            out.append((content, boilerplate))
    return out


def blocks(page: str) -> list[Block]:
    """Text blocks in page order; white space inside a block is one space."""
    stack = [_Element("", 0, 0, set())]
    elements = list(stack)
    found: list[tuple[str, int, tuple[int, ...], int]] = []
    parts: list[str] = []
    linked = at = in_link = 0
    hidden = ""

    def close_block() -> None:
        nonlocal linked
        if parts:
            text = _SPACE.sub(" ", html.unescape("".join(parts))).strip()
            if text:
                found.append((text, linked, tuple(e.number for e in stack if e.tag not in INLINE), stack[-1].number))
            parts.clear()
        linked = 0

    while m := _TOKEN.search(page, at):
        if not hidden and m.start() > at:
            parts.append(page[at : m.start()])
            linked += (m.start() - at) * bool(in_link)
        at = m.end()
        tag = (m[2] or "").lower()
        if not tag:
            continue
        if tag in RAW_END and not m[1] and not m[3].endswith("/"):
            if not hidden:
                close_block()
            end = RAW_END[tag].search(page, at)
            at = end.end() if end else len(page)
            continue
        if hidden:
            if m[1] and tag == hidden:
                hidden = ""
            continue
        if tag == "br":
            parts.append(" ")
            continue
        if tag not in INLINE:
            close_block()
        if m[1]:
            if any(e.tag == tag for e in stack):
                while stack.pop().tag != tag:
                    pass
        elif tag in UNSHOWN:
            hidden = tag if not m[3].endswith("/") else ""
        elif tag not in VOID:
            if tag in CLOSES_ITSELF:
                open_at = next((i for i in range(len(stack) - 1, 0, -1) if stack[i].tag not in INLINE), 0)
                if stack[open_at].tag == tag:
                    del stack[open_at:]
            elements.append(_Element(tag, len(elements), stack[-1].number, _names(m[3])))
            stack.append(elements[-1])
        if tag == "a":
            in_link = not m[1]
    if not hidden:
        parts.append(page[at:])
    close_block()
    sizes = [0] * len(elements)
    for text, _, _, number in found:
        sizes[number] += len(text)
    evidence = _evidence(elements, sizes)
    return [Block(text, linked, path, *evidence[number]) for text, linked, path, number in found]


def _costs(block: Block) -> tuple[float, float]:
    """Capacities towards content and towards boilerplate."""
    share = min(1.0, block.linked / len(block.text))
    content, boilerplate = block.content, block.boilerplate + MEDIUM * (share > 0.6)
    if len(block.text) >= 80 or block.text[-1] in ".!?…:\"”»":
        content += WEAK
    else:
        boilerplate += WEAK
    return content, boilerplate


def minimum_cut(source: list[float], sink: list[float], ties: list[tuple[int, int, float]]) -> list[bool]:
    """Whether each node is on the source's side of a minimum cut, by augmenting paths.

    Each node's supply is sent to the nearest demand in turn.  Nodes from which
    a search finds none will never reach one again: they are the source's side,
    and later searches leave them out.
    """
    n = len(source)
    residual: list[dict[int, float]] = [{} for _ in range(n)]
    for a, b, weight in ties:
        residual[a][b] = residual[a].get(b, 0.0) + weight
        residual[b][a] = residual[b].get(a, 0.0) + weight
    # What flows straight through a node needs no search.
    supply = [max(0.0, a - b) for a, b in zip(source, sink)]
    demand = [max(0.0, b - a) for a, b in zip(source, sink)]
    cut_off = [False] * n
    for first in range(n):
        while supply[first] > 1e-9 and not cut_off[first]:
            came, queue, end = {first: -1}, deque([first]), -1
            while queue:
                i = queue.popleft()
                if demand[i] > 1e-9:
                    end = i
                    break
                for j, left in residual[i].items():
                    if left > 1e-9 and j not in came and not cut_off[j]:
                        came[j] = i
                        queue.append(j)
            if end < 0:
                for i in came:
                    cut_off[i] = True
                break
            path = [end]
            while came[path[-1]] >= 0:
                path.append(came[path[-1]])
            path.reverse()
            flow = min([supply[first], demand[end], *(residual[a][b] for a, b in zip(path, path[1:]))])
            supply[first] -= flow
            demand[end] -= flow
            for a, b in zip(path, path[1:]):
                residual[a][b] -= flow
                residual[b][a] += flow
    return cut_off


def main_text(page: str | None) -> str:
    """Content blocks of a page joined by blank lines; empty for null, empty or all-boilerplate pages."""
    found = blocks(page) if isinstance(page, str) else []
    costs = [_costs(b) for b in found]
    ties, last_child = [], {}
    for i, block in enumerate(found):
        if i:
            before = found[i - 1].path
            shared = next((k for k, (a, b) in enumerate(zip(before, block.path)) if a != b), min(len(before), len(block.path)))
            ties.append((i - 1, i, TIE / (1 + len(before) + len(block.path) - 2 * shared)))
        parent = block.path[:-1]
        if last_child.get(parent, i - 1) != i - 1:
            ties.append((last_child[parent], i, TIE / 3))
        last_child[parent] = i
    side = minimum_cut([c for c, _ in costs], [b for _, b in costs], ties)
    return "\n\n".join(b.text for b, content in zip(found, side) if content)


def _extracted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        yield pd.DataFrame({"page_id": batch["page_id"].array, "url": batch["url"].array, "text": [main_text(h) for h in batch["html"]]})


def extract(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, main ``text`` and its ``n_chars`` for every row of ``pages``."""
    rows = pages.select(F.col("page_id").cast("long"), "url", "html").mapInPandas(_extracted, "page_id long, url string, text string")
    return rows.withColumn("n_chars", F.char_length("text").cast("long"))
