"""The main text of web pages, found by composite text density.

Each element's density weighs its characters per tag against its share of links. The
element whose children have the largest sum of densities holds the article. If it stands in
an article or main element, all of that is kept. Otherwise the least density on its path up
to the body is the threshold by which other parts of a spread article are found. Elements
that say what they are (menus, forms, adverts, comments) are left out first, unless the
article itself stands in them.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from html import unescape
from math import e, log

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<(script|style|noscript|template|svg|iframe|textarea|title)\b.*?(?:</\1\s*>|\Z)
                       |<(/?)([a-z][^\s/>]*)((?:[^>"']++|"[^"]*"|'[^']*')*+)>|<(/?)([a-z][^\s/>]*)([^>]*)>|<[!?][^>]*>""",
                   re.I | re.S | re.X)
MARKS = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
EMPTY = frozenset("area base br col embed hr img input link meta source track wbr".split())
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike "
                   "strong sub sup time tt u var wbr img".split())
# Elements that end when the next of the same kind starts.
SIBLINGS = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"),
            "th": ("td", "th"), "option": ("option",)}
BESIDE = frozenset("nav footer aside form button select head dialog menu".split())
# Words in class, id or role that name what is not the article.
BESIDE_MARKS = frozenset("ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments contentinfo cookie "
                         "cookies complementary consent disqus footer form masthead menu modal nav navbar navigation newsletter "
                         "notice pagination popup promo promoted related replies reply search share sharing sidebar social sponsor "
                         "sponsored subscribe toolbar widget".split())
WHOLE = frozenset(("html", "body", "main"))
OPENING = frozenset("h1 h2 h3 h4 h5 h6 p".split())
# Shares of a page's text without links from which an article element is the page's article, and from
# which an element holds the article if no such element does.
ARTICLE_SHARE = 0.25
MOST = 0.8


class Element:
    __slots__ = ("tag", "parent", "beside", "marked", "plain", "children", "chars", "tags", "link_chars", "link_tags", "density", "blocks", "best")

    def __init__(self, tag: str, parent: Element | None, beside: bool = False, marked: bool = False):
        self.tag, self.parent, self.beside, self.marked = tag, parent, beside, marked
        self.children, self.blocks = [], []
        self.chars = self.tags = self.link_chars = self.link_tags = 0
        self.density = 0.0
        self.best = (0.0, self)


def _within(x: Element | None, *tags: str) -> Element | None:
    """The nearest of an element and its ancestors with one of the tags."""
    while x and x.tag not in tags:
        x = x.parent
    return x


def _is_marked(tag: str, marks: str, parent: Element) -> bool:
    """Whether class, id or role name something beside the article.

    In an article only whole names count, so that a paragraph of class share-price stays.
    """
    if tag in WHOLE or "=" not in marks:
        return False
    names = ["".join(found) for found in MARKS.findall(marks)]
    if tag != "article" and _within(parent, "article"):
        return not BESIDE_MARKS.isdisjoint(name.lower() for found in names for name in found.split())
    named = {part.lower() for found in names for part in PART.findall(found)}
    return not BESIDE_MARKS.isdisjoint(named) or "header" in named and not _within(parent, "article", "main")


def _leave_out(elements: list[Element]) -> Element | None:
    """Sets ``beside`` for marked elements that don't hold the article, and for all they contain.

    Returns the element that is tagged as the page's article, if one is.
    """
    for x in reversed(elements):
        x.plain = 0 if x.beside or x.tag == "a" else x.chars + sum(c.plain for c in x.children)
    page = elements[0].plain
    named = [x for x in elements if x.tag in ("article", "main") and not x.marked and x.plain >= ARTICLE_SHARE * page]
    article = max(named, key=lambda x: (x.tag == "article", x.plain), default=None)
    holding, at = set(), article
    while at:
        holding.add(id(at))
        at = at.parent
    for x in elements:
        holds = id(x) in holding or not article and x.plain >= MOST * page
        x.beside = x.beside or bool(x.parent and x.parent.beside) or x.marked and not holds
    return article


def parse(page: str) -> tuple[list[Element], list[tuple[Element, str]]]:
    """All elements, parents first, and the page's texts with the element of each (white space between blocks)."""
    root = at = Element("html", None)
    elements, texts, end = [root], [], 0

    def text(piece: str) -> None:
        if piece:
            piece = unescape(piece)
            texts.append((at, piece))
            at.chars += len(piece) - piece.count(" ")

    for found in TOKEN.finditer(page):
        text(page[end:found.start()])
        end = found.end()
        closing, tag, marks = (found[2], found[3], found[4]) if found[3] else (found[5], found[6], found[7])
        if not tag:
            continue
        tag = tag.lower()
        if tag not in INLINE:
            texts.append((at, " "))
        if closing:
            open_ = at
            while open_.parent and open_.tag != tag:
                open_ = open_.parent
            if open_.parent:
                at = open_.parent
                if tag not in INLINE:
                    texts.append((at, " "))
            continue
        if tag not in INLINE and tag not in EMPTY:
            # A block ends an open paragraph, a list item the one before it.
            ends, open_ = SIBLINGS.get(tag, ()), at
            while open_.parent and (open_.tag in INLINE or open_.tag in ends):
                if open_.tag in ends:
                    at = open_.parent
                open_ = open_.parent
            if open_.tag == "p":
                at = open_.parent
        if tag in ("html", "body") and at is root:
            continue
        beside = at.beside or tag in BESIDE or tag == "header" and not _within(at, "article", "main")
        new = Element(tag, at, beside, not beside and _is_marked(tag, marks or "", at))
        at.children.append(new)
        elements.append(new)
        if tag not in EMPTY:
            at = new
    text(page[end:])
    return elements, texts


def _opening(block: Element) -> Iterator[Element]:
    """Headings and paragraphs that stand right before a block of text: its headline and lead."""
    for x in block.parent.children if block.parent else ():
        if x is block:
            return
        if x.tag in OPENING and not x.beside and x.link_chars * 2 <= x.chars:
            yield x


def main_text(page: str | None) -> str:
    """The article's text, blocks joined by one space; empty for null, empty and textless pages."""
    elements, texts = parse(page or "")
    tagged = _leave_out(elements)
    for x in reversed(elements):
        if x.beside:
            continue
        inner = [c for c in x.children if not c.beside]
        x.chars += sum(c.chars for c in inner)
        x.tags = len(inner) + sum(c.tags for c in inner)
        x.link_chars = x.chars if x.tag == "a" else sum(c.link_chars for c in inner)
        x.link_tags = sum(c.link_tags + (c.tag == "a") for c in inner)
    body = elements[0]
    share = body.link_chars / max(1, body.chars)
    for x in reversed(elements):
        if x.beside:
            continue
        if x.chars:
            plain = max(1, x.chars - x.link_chars)
            base = log(x.chars / plain * x.link_chars + share * x.chars + e)
            odds = x.chars / max(1, x.link_chars) * max(1, x.tags) / max(1, x.link_tags)
            x.density = x.chars / max(1, x.tags) * log(max(odds, 1)) / max(log(max(base, 1 + 1e-9)), 1)
        # Marked-up words within a block are part of its own text.
        x.blocks = [b for c in x.children if not c.beside for b in (c.blocks if c.tag in INLINE else [c])]
        x.best = max([(sum(b.density for b in x.blocks), x), *(b.best for b in x.blocks)], key=lambda b: b[0])
    best = body.best[1]
    article = _within(best, "article") or _within(best, "main")
    if not article and tagged and tagged.plain * 2 >= best.plain:
        article = tagged
    chosen = {id(article)} if article else {id(x) for x in _opening(best)}
    threshold, at = best.density, best
    while at:
        threshold, at = min(threshold, at.density), at.parent
    for x in elements:
        if not x.beside:
            if x.parent and id(x.parent) in chosen:
                chosen.add(id(x))
            elif not article and x.chars and x.tag not in INLINE and x.density >= threshold:
                chosen.add(id(x.best[1]))
    return " ".join("".join(t for x, t in texts if t == " " or id(x) in chosen).split())


def extract_text(pages: DataFrame) -> DataFrame:
    """Per row of ``pages`` (page_id, url, html): page_id, url, text and n_chars. Other columns are ignored."""
    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(page.as_py()) for page in batch["html"]]
            yield pa.RecordBatch.from_arrays([batch["page_id"], batch["url"], pa.array(texts, pa.string())], ["page_id", "url", "text"])

    return (pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), "html")
            .mapInArrow(rows, "page_id long, url string, text string")
            .withColumn("n_chars", F.length("text").cast("long")))
