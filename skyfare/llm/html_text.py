"""Main text of web pages: the best-scoring contiguous region of words and tags.

Words score positive and tags negative. What each tag costs is learnt from
pages whose markup names their article; tags inside a named article, and tags
that structure any text, such as those of lists and tables, stay cheap. A linear
scan then finds the region with the largest sum. Elements that never belong to an article, such as
menus, forms and adverts, are left out of the region wherever they stand.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from itertools import chain
from dataclasses import dataclass
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Bound on what the tag costs are fitted to: about so many pages.
TRAINING_PAGES = 5_000
WORD_SCORE = 1.0
LARGEST_COST, SMALLEST_COST = 8.0, 0.01
# Cost of a tag that no labelled page has.
UNKNOWN_COST = 0.2

# Elements whose content is not text.
RAW = {"script", "style", "noscript", "template", "iframe", "textarea", "title", "svg", "object", "canvas"}
# Elements that are never part of an article.
OUTSIDE = {"nav", "footer", "aside", "button", "select", "dialog", "menu", "head"}
# Classes, ids and roles that mark such elements.
OUTSIDE_NAMES = {
    "ad", "ads", "adsense", "advert", "adverts", "advertisement", "advertising", "banner", "breadcrumb", "breadcrumbs",
    "comment", "comments", "complementary", "contentinfo", "cookie", "cookies", "consent", "disqus", "footer", "form",
    "login", "menu", "modal", "nav", "navbar", "navigation", "newsletter", "notice", "notices", "pagination", "popup",
    "promo", "promotion", "recommended", "related", "replies", "search", "share", "sharing", "sidebar", "signup",
    "social", "sponsor", "sponsored", "subscribe", "subscription", "toolbar", "widget",
}
# Of these, names that longer names often end in without meaning page furniture, as "text-widget".
WHOLE_NAMES = {"form", "search", "widget"}
# What may follow such a name, as in "sidebar-left", "related-posts" or "ad-300x250".
NAME_ENDINGS = {
    "area", "bar", "block", "body", "bottom", "box", "button", "buttons", "container", "content", "icons", "inner", "item",
    "items", "left", "link", "links", "list", "main", "posts", "primary", "right", "secondary", "section", "slot", "text", "top",
    "unit", "wrap", "wrapper", "x",
}
# First parts of names that tell of a page's layout, as "no-sidebar".
LAYOUT = {"has", "hide", "no", "with", "without"}
# An element with this share of a page's text is the page itself, whatever its name; the second, if it has the article.
PAGE_SHARE, PAGE_SHARE_WITH_ARTICLE = 0.9, 0.5
# Elements without a closing tag.
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
# Elements within a line of text; all others begin and end a block.
INLINE = {
    "a", "abbr", "acronym", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i",
    "img", "ins", "kbd", "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time",
    "tt", "u", "var", "wbr",
}
ARTICLE = {"article", "main"}
# Elements that articles are built of, whatever else a site uses them for.
CONTENT = {
    "blockquote", "caption", "center", "dd", "details", "div", "dl", "dt", "figcaption", "figure", "h1", "h2", "h3", "h4",
    "h5", "h6", "li", "ol", "p", "pre", "section", "summary", "table", "tbody", "td", "tfoot", "th", "thead", "tr", "ul",
}
# Where these hold nothing but links, they are mostly a menu; outside a named article, their words score nothing.
MENU_PARTS = {"dd", "div", "dt", "li", "td", "th"}

# Quotes hold an attribute together only right after its equals sign, as in browsers.
TOKENS = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:=\s*"[^"]*"|=\s*'[^']*'|[^>])*+)>|<[!?][^>]*>""", re.S)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
PARTS = re.compile(r"[a-z]+")


def names_outside(name: str) -> bool:
    """Whether a class, id or role in lower case names page furniture."""
    if name in OUTSIDE_NAMES:
        return True
    parts = PARTS.findall(name)
    if not parts or parts[0] in LAYOUT:
        return False
    return (parts[-1] in OUTSIDE_NAMES and (len(parts) == 1 or parts[-1] not in WHOLE_NAMES)
            or parts[0] in OUTSIDE_NAMES and (NAME_ENDINGS | OUTSIDE_NAMES).issuperset(parts[1:]))


@dataclass(slots=True)
class Element:
    """An open or closed element; furniture is FIXED by its tag, or NAMED by a form tag, class, id or role."""

    tag: str
    parent: Element | None
    furniture: int
    in_article: bool
    # How many elements around it, and itself, are furniture.
    depth: int
    # Characters of text in it, without those in FIXED furniture.
    size: int = 0
    has_main: bool = False
    # The least depth of an article or main element in it.
    article_depth: float = math.inf
    outside: bool = False


NONE, NAMED, FIXED = range(3)


def furniture(tag: str, attributes: str, in_article: bool) -> int:
    """Whether an element looks like page furniture; a header does, unless it is the article's own."""
    if tag in OUTSIDE or tag == "header" and not in_article:
        return FIXED
    if tag == "form":
        return NAMED
    if not attributes or tag in ("html", "body") or tag in ARTICLE:
        return NONE
    names = " ".join(a or b or c for a, b, c in NAMES.findall(attributes)).lower()
    return NAMED if any(map(names_outside, names.split())) else NONE


def mark_outside(elements: list[Element]) -> None:
    """Sets outside for all elements, given in page order with the root first.

    Forms and elements with a telling name are page furniture unless they wrap
    the page: they hold its main element, its only articles or nearly all text.
    """
    for element in reversed(elements[1:]):
        parent = element.parent
        if element.furniture != FIXED:
            parent.size += element.size
            parent.has_main |= element.has_main or element.tag == "main"
            own = element.depth if element.tag in ARTICLE else math.inf
            parent.article_depth = min(parent.article_depth, element.article_depth, own)
    root = elements[0]
    share = PAGE_SHARE if root.article_depth == math.inf else PAGE_SHARE_WITH_ARTICLE
    for element in elements[1:]:
        wraps = element.furniture == NAMED and (
            element.has_main or element.article_depth == root.article_depth and element.size >= share * root.size)
        element.outside = element.parent.outside or element.furniture != NONE and not wraps


def tokens(html: str) -> Iterator[tuple[str, str, bool, bool, bool]]:
    """(tag, text, outside, in_article, linked) for each tag, with empty text, and each text, with an empty tag."""
    root = Element("", None, NONE, False, 0)
    at, element, elements, linked = 0, root, [root], False
    open_tags: Counter[str] = Counter()
    found: list[tuple[str, str, Element, bool]] = []
    while at < len(html):
        match = TOKENS.search(html, at)
        text = html[at:match.start() if match else len(html)]
        if text:
            element.size += len(text)
            found.append(("", text, element, linked))
        if not match:
            break
        at = match.end()
        tag = (match[2] or "").lower()
        if not tag:
            continue
        if tag == "a" or tag not in INLINE and match[1]:
            linked = tag == "a" and not match[1]
        if match[1]:
            # A closing tag belongs to the element that it ends.
            found.append((tag, "", element, linked))
            if open_tags[tag]:
                while True:
                    name, element = element.tag, element.parent
                    open_tags[name] -= 1
                    if name == tag:
                        break
        elif tag in RAW:
            end = re.compile(rf"</{re.escape(tag)}\s*>", re.I).search(html, at)
            at = end.end() if end else len(html)
        else:
            # Paragraphs and inline elements are often left open; only containers count as elements. Names of
            # inline elements tell how text looks, such as a comment in highlighted code, not what it is for.
            if tag not in VOID and tag not in INLINE and tag != "p":
                kind = furniture(tag, match[3], element.in_article)
                element = Element(tag, element, kind, element.in_article or tag in ARTICLE, element.depth + (kind != NONE))
                elements.append(element)
                open_tags[tag] += 1
            found.append((tag, "", element, linked))
    mark_outside(elements)
    for tag, text, element, linked in found:
        yield tag, text, element.outside, element.in_article, linked


def learn_costs(pages: DataFrame, most_pages: int = TRAINING_PAGES) -> dict[str, float]:
    """What each tag costs, from html of pages with page_id that have an article or main element.

    A tag costs the log of how much more often it stands outside articles
    than inside, within fixed limits. Tags of page furniture do not count, as
    they are never part of a region. Learns from about most_pages pages,
    chosen by a hash of page_id, or from all if there are fewer.
    """
    labelled = pages.where(F.col("html").rlike("(?i)<(article|main)[ >]")).select("page_id", "html")
    share = min(1.0, most_pages / max(1, labelled.count()))
    chosen = labelled.where(F.pmod(F.xxhash64("page_id", F.lit(13)), F.lit(1_000_000)) < share * 1_000_000)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        inside, outside = Counter(), Counter()
        for batch in batches:
            for html in batch["html"].to_pylist():
                for tag, text, skipped, in_article, _ in tokens(html):
                    if not text and not skipped and tag.isalpha() and len(tag) <= 10:
                        (inside if in_article else outside)[tag] += 1
        names = sorted(inside | outside)
        yield pa.RecordBatch.from_pydict({"tag": pa.array(names, pa.string()),
                                          "inside": pa.array([inside[n] for n in names], pa.int64()),
                                          "outside": pa.array([outside[n] for n in names], pa.int64())})

    # Invented tag names are rare; the 200 most frequent names cover HTML.
    counts = (chosen.select("html").mapInArrow(count, "tag string, inside long, outside long")
              .groupBy("tag").agg(F.sum("inside").alias("inside"), F.sum("outside").alias("outside"))
              .orderBy((F.col("inside") + F.col("outside")).desc(), "tag").limit(200).collect())
    return {r["tag"]: float(np.clip(np.log((r["outside"] + 1) / (r["inside"] + 1)), SMALLEST_COST, LARGEST_COST))
            for r in counts}


def main_text(html: str, costs: dict[str, float]) -> str:
    """The blocks of the best region, in page order, with an empty line between them."""
    # One entry per block: its words' score, and the cost of the tags since the last block.
    blocks: list[tuple[float, float, str]] = []
    line: list[str] = []
    cost, plain, last = 0.0, False, ""
    # The end of the page ends its last block, also inside an open comment or script.
    for tag, text, outside, in_article, linked in chain(tokens(html), [("p", "", False, False, False)]):
        if text:
            if not outside:
                line.append(text)
                plain = plain or in_article or not linked and not text.isspace()
        elif tag in INLINE:
            if not outside and tag in ("br", "img"):
                line.append(" ")
        else:
            block = " ".join(unescape("".join(line)).split())
            line.clear()
            if block:
                score = WORD_SCORE * (block.count(" ") + 1) if plain or last not in MENU_PARTS else 0.0
                blocks.append((score, cost, block))
                cost, plain = 0.0, False
            last = tag
            if not outside:
                learnt = SMALLEST_COST if in_article else costs.get(tag, UNKNOWN_COST)
                cost += min(learnt, UNKNOWN_COST) if tag in CONTENT else learnt

    best, best_range, total, start = 0.0, (0, 0), 0.0, 0
    for i, (score, before, _) in enumerate(blocks):
        total -= before
        if total <= 0:
            total, start = 0.0, i
        total += score
        if total > best:
            best, best_range = total, (start, i + 1)
    return "\n\n".join(text for _, _, text in blocks[slice(*best_range)])


def extract(html: Column, costs: dict[str, float]) -> Column:
    """The main text of whole pages; empty for null html and for pages without text."""
    def extract_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array([main_text(page or "", costs) for page in batch.to_pylist()], pa.string())

    return F.arrow_udf(extract_batches, "string")(html)
