"""The main text of web pages, found by how text is spread over their lines.

Markup is stripped so that every block of text becomes a line, and every border of a
container leaves blank lines.  Menus, forms, scripts and other furniture that a page
marks as such are stripped with it.  The lengths of the lines are then summed over a
sliding window: the sums surge where an article begins and dive to nothing where it ends.
The lines between both points are kept when the sums between them rise high enough.

Text that belongs to links does not count as length, so unmarked menus stay flat.  Where
a page marks its article, the lines outside count as blank.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from html import unescape
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martkit.llm.texts import with_text_features

# Lines in a window, which is also how many blank lines a container leaves.
WINDOW = 3
# Characters in a window from which a surge is taken for an article.
SURGE = 80

# A comment, a raw element with all it holds, or a tag with its name and attributes.
_MARKUP = re.compile(
    r"<!--.*?(?:-->|$)"
    r"|<(?P<raw>script|style|template|noscript|textarea|title|svg|iframe)\b.*?(?:</(?P=raw)\s*>|$)"
    r"|<(?P<end>/?)(?P<name>[a-z][^\s/>]*)(?P<attributes>(?:\"[^\"]*\"|'[^']*'|[^'\">])*)>"
    r"|<[!?][^>]*>",
    re.IGNORECASE | re.DOTALL,
)
_LABELS = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)

FURNITURE = frozenset("head nav header footer aside form button select menu dialog".split())
# Words in an element's class, id or role that mark it as no part of the article.
FURNITURE_LABELS = frozenset(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments complementary contentinfo cookie "
    "cookies copyright disqus footer form header menu nav navbar navigation newsletter notice notices popup promo "
    "related search share sharing sidebar social sponsor sponsored subscribe widget".split()
)
# First words of labels that only say what an element has around it, like "has-sidebar".
STATES = frozenset(("has", "is", "no", "with", "without"))
ARTICLE = frozenset(("article", "main"))
HEADINGS = frozenset(("h1", "h2", "h3", "h4", "h5", "h6"))
CONTAINERS = frozenset("article body div main ol section table tbody td th tr ul".split())
BLOCKS = CONTAINERS | HEADINGS | frozenset(
    "address blockquote caption center dd details dl dt fieldset figcaption figure hr html li p pre summary".split()
)
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())


class Line(NamedTuple):
    """A line of a page without its markup; blank where a container begins or ends."""

    text: str
    length: int  # without links
    in_article: bool


def _is_furniture(name: str, attributes: str, in_article: bool) -> bool:
    if name in FURNITURE:
        return not (in_article and name == "header")  # the heading of the article itself
    if name in ("html", "body") or not attributes:
        return False
    labels = " ".join(label for found in _LABELS.findall(attributes) for label in found).lower()
    words = (re.findall(r"[a-z]+", label) for label in labels.split())
    return any(w and w[0] not in STATES and not FURNITURE_LABELS.isdisjoint(w) for w in words)


def lines_of(html: str) -> list[Line]:
    """The page's blocks of text as lines, without markup and marked furniture."""
    lines, parts, linked = [], [], 0
    article = link = 0
    furniture, depth = None, 0  # the furniture element that is open, and how often its name is

    def close_line() -> None:
        nonlocal linked
        if parts:
            text = " ".join(unescape("".join(parts)).split())
            if text:
                lines.append(Line(text, max(len(text) - linked, 0), article > 0))
            parts.clear()
        linked = 0

    at = 0
    for markup in _MARKUP.finditer(html):
        if furniture is None and markup.start() > at:
            parts.append(html[at : markup.start()])
            linked += link and len(parts[-1])
        at = markup.end()
        name = (markup["name"] or "").lower()
        if not name:
            continue
        opens = not markup["end"]
        if furniture is not None:
            if name == furniture:
                depth += 1 if opens else -1
                furniture = furniture if depth else None
            continue
        if opens and name not in VOID and _is_furniture(name, markup["attributes"], article > 0):
            close_line()
            furniture, depth = name, 1
        elif name == "a":
            link = int(opens)
        elif name in BLOCKS:
            close_line()
            link = 0
            if name in CONTAINERS:
                lines += [Line("", 0, article > 0)] * WINDOW
            if name in ARTICLE:
                article = max(article + (1 if opens else -1), 0)
        elif name == "br":
            parts.append(" ")
    if furniture is None:
        parts.append(html[at:])
    close_line()
    return lines


def text_between(lines: list[Line]) -> list[str]:
    """The lines from every surge of the window sums to the dive after it, if it rises high enough."""
    marked = any(line.in_article and line.text for line in lines)
    if marked:  # what the page marks as its article has no borders inside
        lines = [line if line.in_article else Line("", 0, False) for line in lines]
        lines = [line for line in lines if line.text or not line.in_article]
    lengths = np.array([line.length for line in lines], np.int64)
    if marked:
        lengths = np.array([len(line.text) for line in lines], np.int64)
    if not lengths.any():
        return []
    sums = np.convolve(lengths, np.ones(WINDOW, np.int64))  # sums[i]: the window that ends with line i
    flat = np.flatnonzero(np.concatenate(([True], sums == 0, [True])))
    kept = []
    for surge, dive in zip(flat, flat[1:]):
        rise = sums[surge : dive - 1]
        if len(rise) and (marked or rise.max() >= min(SURGE, sums.max())):
            kept += [line.text for line in lines[surge : dive - 1] if line.text]
    return kept


def main_text(html: str | None) -> str:
    """The main text of a page, one block a line; empty if there is none."""
    return "\n".join(text_between(lines_of(html))) if html else ""


def extract_main_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """The main text of every page and its length in characters.

    One row per input row: id, url, ``text`` and ``n_chars``.  Character references are
    decoded, white space inside a block becomes one space, and blocks are joined by a
    line feed.  Null and empty pages, and pages without text, give an empty text.
    Repeated rows give repeated results; other columns are left out.
    """

    def worker() -> Callable:
        def compute(batch: list[str | None]) -> list:
            texts = list(map(main_text, batch))
            return [texts, list(map(len, texts))]

        return compute

    rows = pages.select(F.col(id_col), F.col(url_col), F.col(html_col).alias("_html"))
    return with_text_features(rows, "_html", "text string, n_chars long", worker)
