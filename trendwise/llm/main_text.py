"""Main text of web pages as the maximum-scoring stretch of words and tags.

Words score by the elements and classes they stand in, tags cost a little, and
one linear scan finds the contiguous stretch of the page with the best total.
The weights are learned from pages whose publishers mark the article themselves
(``article`` or ``main``), so they follow the templates in the collection.
"""

from __future__ import annotations

import html as html_entities
import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendwise.llm.common import hash_share

# Nothing is tried twice: a quoted value goes on to its closing quote, however long it is.
_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|title|textarea|noscript|template|svg|iframe|object|canvas)\b.*?(?:</(?P=raw)\s*>|\Z)"
    r"""|<(?P<end>/?)(?P<name>[a-zA-Z][a-zA-Z0-9:-]*)(?P<attrs>(?:[^<>"']++|"[^"]*+"|'[^']*+')*+)>"""
    r"|<(?P<end2>/?)(?P<name2>[a-zA-Z][a-zA-Z0-9:-]*)(?P<attrs2>[^<>]*+)>"
    r"|<[!?/][^<>]*+>", re.S | re.I)
_ATTRIBUTE = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_HIDDEN = re.compile(r"(?:^|\s)hidden(?:\s|=|/|$)|display\s*:\s*none", re.I)

#: Elements that stay within a line of text.
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q ruby s samp "
                   "small span strike strong sub sup time tt u var wbr".split())
#: Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that are never part of an article.
BOILERPLATE = frozenset("nav aside form button menu select dialog footer head".split())
#: Words in class, id or role that mark reader comments, adverts and notices.
INSERTS = frozenset("ad ads advert adverts advertisement advertising banner comment comments consent cookie cookies "
                    "disqus gdpr modal newsletter notice notices popup promo promoted related replies share sharing "
                    "signup social sponsor sponsored subscribe".split())
#: Words in class, id or role that mark the page around an article.
FRAME = frozenset("breadcrumb breadcrumbs contentinfo copyright footer header login masthead menu nav navbar "
                  "navigation pager pagination search sidebar toolbar widget widgets".split())

#: Elements that mark an article.
ARTICLE = frozenset(("article", "main"))
#: Elements that hold text of articles as well as of menus.
CONTENT = frozenset("blockquote body dd div dl dt figcaption figure h1 h2 h3 h4 h5 h6 html li ol p pre section table tbody td th thead "
                    "tr ul".split())

_WORD_SCORE = 0.5      # a word without any known surroundings
_ARTICLE_SCORE = 0.05  # the least that a word inside a marked article adds
_NEARLY_ALL = 0.8      # the share of a page's words that only its own frame holds
_TAG_SCORE = -0.05     # the least that a tag costs
_LIMIT = 4.0           # weights stay between -4 and 4

#: Used for surroundings that no labelled page has.
DEFAULT_WEIGHTS = {"p": 1.0, "article": 2.0, "main": 1.0, "li": -0.2, "a": -1.0, "header": -2.0, "td": -0.2}


@dataclass
class _Element:
    name: str
    parent: int
    around: frozenset[str] = frozenset()
    insert: bool = False        # marked as no part of an article
    frame: bool = False         # marked as part of the page around it
    words: int = 0              # with those of the elements inside
    score: float = _WORD_SCORE
    around_all: bool = False    # around the article, or nearly all words
    left_out: str = ""          # "", "frame" or "insert"
    in_article: bool = False


@dataclass
class _Page:
    """Text stretches and tags of a page in order, and its elements, outer ones first."""

    elements: list[_Element] = field(default_factory=lambda: [_Element("", 0)])
    items: list[tuple[int, str | None, int | str, bool]] = field(default_factory=list)   # element, text, words or tag, new block


def _read(page: str) -> _Page:
    out, stack, at, new_block = _Page(), [0], 0, True
    elements, unclosed = out.elements, Counter()

    def close(depth: int) -> None:
        unclosed.subtract(elements[e].name for e in stack[depth:])
        del stack[depth:]

    def text(part: str) -> None:
        nonlocal new_block
        if part:
            part = html_entities.unescape(part)
            words = len(part.split())
            elements[stack[-1]].words += words
            out.items.append((stack[-1], part, words, new_block))
            new_block = False

    for mark in _MARKUP.finditer(page):
        text(page[at:mark.start()])
        at = mark.end()
        name = (mark["name"] or mark["name2"] or "").lower()
        if not name:
            continue
        if name == "br":
            out.items.append((stack[-1], " ", 0, new_block))
            continue
        if name not in INLINE:
            new_block = True
        out.items.append((stack[-1], None, name, False))
        if mark["end"] or mark["end2"]:
            if unclosed[name]:
                close(next(i for i in range(len(stack) - 1, 0, -1) if elements[stack[i]].name == name))
            continue
        if name in VOID:
            continue
        if name not in INLINE:      # a block ends an open paragraph, and an item the item before it
            closes = name if name in ("li", "td", "tr", "dt", "dd", "option") else "p"
            for i in range(len(stack) - 1, 0, -1) if unclosed[closes] else ():
                if elements[stack[i]].name == closes:
                    close(i)
                    break
                if elements[stack[i]].name not in INLINE:
                    break
        elements.append(_open(name, mark["attrs"] or mark["attrs2"] or "", stack[-1], elements[stack[-1]].around))
        stack.append(len(elements) - 1)
        unclosed[name] += 1
    text(page[at:])
    _leave_out(elements)
    return out


def _open(name: str, attrs: str, parent: int, around: frozenset[str]) -> _Element:
    tokens = set()
    if attrs:
        for match in _ATTRIBUTE.finditer(attrs):
            tokens.update(re.split(r"[^a-z0-9]+", (match[1] or match[2] or match[3] or "").lower()))
        tokens.discard("")
    page = name in ("html", "body")
    insert = name in BOILERPLATE or bool(tokens & INSERTS) or bool(attrs and _HIDDEN.search(attrs))
    return _Element(name, parent, around | {name} | {"." + t for t in tokens}, insert and not page,
                    not page and (name == "header" or bool(tokens & FRAME)))


def _leave_out(elements: list[_Element]) -> None:
    """Decides which elements are no part of the article.

    The marked article, the longest one that lies in no other, stays, and so
    does all around it, whatever its name or class. On pages without one this
    goes for elements that hold nearly all words.
    """
    for element in reversed(elements[1:]):
        elements[element.parent].words += element.words
    marked, inside = 0, [False] * len(elements)
    for i, element in enumerate(elements[1:], 1):
        inside[i] = inside[element.parent] or elements[element.parent].name in ARTICLE
        if element.name in ARTICLE and not inside[i] and element.words > elements[marked].words * (marked > 0):
            marked = i
    kept, i = set(), marked
    while i:
        kept.add(i)
        i = elements[i].parent
    for i, element in enumerate(elements[1:], 1):
        parent, article = elements[element.parent], element.name in ARTICLE
        element.in_article = parent.in_article or article
        element.left_out = parent.left_out
        element.around_all = i in kept or not marked and element.words > _NEARLY_ALL * elements[0].words
        if element.around_all:
            continue
        if element.insert:
            element.left_out = "insert"
        elif article and element.left_out != "insert":
            element.left_out = ""       # a frame's class may sit on the element around everything
        elif element.frame and not element.left_out and not parent.in_article:
            element.left_out = "frame"


def _scores(page: _Page, weights: dict[str, float]) -> Iterator[float]:
    """What each item adds to a stretch of the page. Inside a marked article nothing speaks against it."""
    elements = page.elements
    for element in elements[1:]:
        parent = elements[element.parent]
        own = sum(weights.get(f, 0.0) for f in element.around - parent.around)
        element.score = parent.score + (max(own, 0.0) if element.around_all else own)
    for at, part, what, _ in page.items:
        element = elements[at]
        article = element.in_article
        if part is None:
            yield 0.0 if article else min(_TAG_SCORE, weights.get(what, 0.0))
        elif element.left_out:
            yield 0.0
        else:
            yield what * max(_ARTICLE_SCORE if article else -_LIMIT, min(_LIMIT, element.score))


def best_stretch(scores: Iterable[float]) -> tuple[int, int]:
    """Where the contiguous stretch with the highest sum begins and ends; empty if no sum is above zero."""
    best, first, last, total, start = 0.0, 0, 0, 0.0, 0
    for i, score in enumerate(scores):
        if total <= 0:
            total, start = 0.0, i
        total += score
        if total > best:
            best, first, last = total, start, i + 1
    return first, last


def extract_text(page: str | None, weights: dict[str, float]) -> str:
    """The best-scoring stretch of a page as text, one line per block."""
    read = _read(page or "")
    first, last = best_stretch(_scores(read, weights))
    blocks: list[list[str]] = []
    new_block = True
    for i, (element, part, _, starts_block) in enumerate(read.items):
        new_block |= starts_block
        if part is None or read.elements[element].left_out or not first <= i < last:
            continue
        if new_block:
            blocks.append([])
            new_block = False
        blocks[-1].append(part)
    lines = (" ".join("".join(block).split()) for block in blocks)
    return "\n".join(line for line in lines if line)


def learn_weights(pages: DataFrame, max_pages: int = 2000, page_id: str = "page_id", html: str = "html") -> dict[str, float]:
    """Log-odds of article words against all others, by element name and class.

    Learned from about ``max_pages`` pages with an ``article`` or ``main``
    element, chosen by a hash of their id. Elements that hold text of any kind, such
    as lists, are never held against it: on some sites only menus have them.
    Without such pages the default weights are returned.
    """
    labelled = pages.where(F.col(html).rlike("(?i)<(article|main)[ >]"))
    n = labelled.select(F.count(F.lit(1))).first()[0]
    drawn = labelled.where(hash_share(page_id) < max_pages / max(1, n))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        inside, outside = Counter(), Counter()
        for batch in batches:
            for page in batch["html"]:
                read = _read(page)
                for at, part, words, _ in read.items:
                    if part is not None and words:
                        element = read.elements[at]
                        into = inside if element.in_article and not element.left_out else outside
                        into[""] += words
                        for name in element.around:
                            into[name] += words
        names = sorted(set(inside) | set(outside))
        if names:
            yield pd.DataFrame({"name": names, "inside": [inside[x] for x in names], "outside": [outside[x] for x in names]})

    counts = drawn.select(F.col(html).alias("html")).mapInPandas(count, "name string, inside long, outside long").groupBy(
        "name").agg(F.sum("inside").alias("inside"), F.sum("outside").alias("outside")).collect()
    rows = {row["name"]: (row["inside"], row["outside"]) for row in counts}
    all_inside, all_outside = rows.pop("", (0, 0))
    if not all_inside or not all_outside:
        return dict(DEFAULT_WEIGHTS)
    learned = {name: math.log((i + 1) / (all_inside + 1) * (all_outside + 1) / (o + 1)) for name, (i, o) in rows.items()}
    return DEFAULT_WEIGHTS | {name: max(DEFAULT_WEIGHTS.get(name, 0.0) if name in CONTENT else -_LIMIT, min(_LIMIT, weight))
                              for name, weight in learned.items()}


def main_texts(pages: DataFrame, weights: dict[str, float], html: str = "html") -> DataFrame:
    """Adds ``text``, the main text of each page, and ``n_chars``, its code points.

    Character references are decoded, white space inside a block becomes one
    space, and blocks are joined by a line feed. A null or empty page, and one
    without any words of its own, has the empty text. Existing columns of these
    names are replaced.
    """
    def extract(column: pd.Series) -> pd.Series:
        return column.map(lambda page: extract_text(page, weights))

    return pages.withColumn("text", F.pandas_udf(extract, "string")(F.col(html))).withColumn(
        "n_chars", F.length("text").cast("long"))
