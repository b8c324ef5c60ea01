"""Main text of web pages by line-block distribution.

Markup is stripped so that every block element becomes one line.  The text
lengths of neighbouring lines are summed over a sliding window: the article
begins where that sum surges and ends where it dives to nothing.  Lines that
belong to page furniture by their element or class count as empty.  Where most
of the text stands in article elements, short lines count only there.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vantage.sources.tables import read_table

WINDOW = 3
SURGE = 80

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][\w:-]*)((?:\"[^\"]*\"|'[^']*'|[^\"'>])*)(?:>|\Z)|<[!?][^>]*>", re.S)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
# Elements whose content is not page text.
_RAW = {"script", "style", "noscript", "template", "title", "textarea", "svg", "iframe", "select"}
_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source",
         "track", "wbr"}
# Elements that stay inside a line.
_INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em",
           "font", "i", "img", "ins", "kbd", "mark", "q", "s", "samp", "small", "span", "strike",
           "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
_ARTICLE = {"article", "main"}
# Elements, and words in class, id or role, that mark page furniture.
_FURNITURE = {"nav", "header", "footer", "aside", "form", "menu", "dialog", "button", "label"}
_FURNITURE_NAMES = {
    "ad", "ads", "advert", "advertisement", "advertising", "banner", "breadcrumb", "breadcrumbs",
    "comment", "comments", "consent", "contentinfo", "cookie", "cookies", "disqus", "footer",
    "header", "login", "menu", "modal", "nav", "navbar", "navigation", "newsletter", "notice",
    "pagination", "popup", "promo", "promotion", "related", "replies", "search", "share", "sidebar",
    "signup", "social", "sponsor", "sponsored", "subscribe", "toolbar", "widget",
}


def lines_of(html: str) -> list[tuple[str, int, int, bool]]:
    """The page's lines: text, its length, that of link text in it, and whether in an article.

    The length of furniture is -1.  A class, id or role does not make furniture of an
    element around the page's longest article or, without articles, around most of
    its text.
    """
    lines, parts, links, at = [], [], 0, 0
    # Open elements: name, whether furniture by element, the places of elements around
    # that are furniture by name, and the place of the outermost article.
    stack: list[tuple[str, bool, frozenset[int], int]] = [("", False, frozenset(), 0)]
    around: dict[int, frozenset[int]] = {}
    linked = False

    def end_line() -> None:
        nonlocal links
        text = " ".join(unescape("".join(parts)).split())
        if text:
            _, furniture, named, article = stack[-1]
            lines.append((text, -1 if furniture else len(text), min(links, len(text)), named, article))
        parts.clear()
        links = 0

    for tag in _MARKUP.finditer(html):
        if tag.start() < at:
            continue
        parts.append(html[at:tag.start()])
        links += len(parts[-1]) if linked else 0
        at, name = tag.end(), (tag.group(2) or "").lower()
        if not name:
            continue
        closing = tag.group(1) == "/"
        if name in _RAW and not closing:
            end = re.compile(rf"</{name}\s*>", re.I).search(html, at)
            at = end.end() if end else len(html)
            continue
        if name == "a":
            linked = not closing
        marked = set()
        if not closing and tag.group(3):
            for value in _NAMES.finditer(tag.group(3)):
                marked |= set(re.split(r"[\s_-]+", (value[1] or value[2] or value[3] or "").lower()))
        marked = marked & _FURNITURE_NAMES if name not in _ARTICLE | {"html", "body"} else set()
        if name in _INLINE and not marked and not (closing and stack[-1][0] == name):
            if name == "br":
                parts.append(" ")
            continue
        end_line()
        if closing:
            for k in range(len(stack) - 1, 0, -1):
                if stack[k][0] == name:
                    del stack[k:]
                    break
        elif name not in _VOID:
            if stack[-1][0] in ("p", "li", "td", "th", "tr", "dt", "dd", "option") and (
                    stack[-1][0] == name):
                stack.pop()
            _, furniture, named, article = stack[-1]
            own = name in _FURNITURE and not (name == "header" and article)
            if name in _ARTICLE and not article:
                article = at
                around[at] = named
            stack.append((name, furniture or own, named | {at} if marked else named, article))
    parts.append(html[at:])
    end_line()
    held: Counter[int] = Counter()
    for _, size, _, named, article in lines:
        for place in [article] if around else named:
            held[place] += max(0, size)
    if around:
        spared = around[max(around, key=lambda place: held[place])]
    else:
        half = sum(max(0, size) for _, size, *_ in lines) / 2
        spared = {place for place, size in held.items() if size > half}
    return [(text, -1 if named - spared else size, linked, article > 0)
            for text, size, linked, named, article in lines]


def main_text(html: str | None) -> str:
    """The article of a page, its blocks joined by two newlines; empty if there is none.

    A window of lines surges when it holds ``SURGE`` characters of content; one
    that holds none is a dive.  What lies between is kept, furniture excepted.
    Link text is no content.  If articles hold most of the text, though, all of theirs
    is, each character weighs as much as a surge, and other lines count only when
    they are as long as one.
    """
    lines = lines_of(html) if html else []
    inner = sum(size for _, size, _, article in lines if article and size > 0)
    outer = sum(size - linked for _, size, linked, article in lines if not article and size > 0)

    def weight(size: int, linked: int, article: bool) -> int:
        if inner > outer and article:
            return max(0, size) * SURGE
        return size - linked if size - linked >= (SURGE if inner > outer else 1) else 0

    sizes = [weight(size, linked, article) for _, size, linked, article in lines]
    kept, inside = [], False
    least = min(SURGE, max(1, sum(sizes)))
    for i, (text, size, *_) in enumerate(lines):
        block = sum(sizes[i:i + WINDOW])
        if not inside:
            inside = block >= least and sizes[i] > 0
        elif block == 0:
            inside = False
        if inside and size >= 0:
            kept.append(text)
    return "\n\n".join(kept)


def extract(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """``pages`` with ``text``, the main text, in place of the page's source.

    NULL pages give an empty text.  Other columns are kept; one already named
    ``text`` is replaced.
    """
    rest = [c for c in pages.columns if c not in (html_col, "text")]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch[rest].assign(text=[main_text(h) for h in batch[html_col]])

    schema = [f"`{c}` {pages.schema[c].dataType.simpleString()}" for c in rest]
    return pages.mapInPandas(run, ", ".join([*schema, "text string"]))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page: ``page_id``, ``url``, ``text`` and ``n_chars``."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    return extract(pages).select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
