"""Main text of web pages, by scoring the tree of their elements.

Every paragraph gives points, for its length and its commas, to the elements
around it, fewer the further out they are. The share of an element's text that
lies in links is taken off its points. The element with most points holds the
article, unless the page marks one itself; neighbours that score well, and single
lines beside it, belong to it.
"""

from __future__ import annotations

import re
from collections import Counter
from html import unescape

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Comments, elements whose content is no markup, tags with their attributes, declarations, and a tag cut off at the end.
MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)
      | <(script|style|textarea|title|xmp)\b.*?(?:</\1\s*>|\Z)
      | <(/?)([a-z][^\s/<>]*)((?:[^<>"']++|"[^"]*+"|'[^']*+'|["'])*+)>
      | <[!?][^>]*(?:>|\Z)
      | </?[a-z][^<>]*\Z""",
    re.S | re.I | re.X,
)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)

# Elements that can hold an article, and those that start a line of text of their own.
CONTAINERS = frozenset("article body div main section td".split())
ARTICLES = frozenset("article main".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
BLOCKS = CONTAINERS | HEADINGS | frozenset(
    "address aside blockquote button caption center dd details dialog dl dt fieldset figcaption figure footer form head header hgroup html iframe label legend "
    "li menu nav noscript object ol option p pre select summary svg table tbody template tfoot th thead tr ul".split()
)
LINES_BESIDE = HEADINGS | {"p"}
LISTS = frozenset("dl menu ol table ul".split())

# Elements, and words in a class, id or role, that are never part of an article.
UNWANTED = frozenset("aside button dialog fieldset footer form head iframe label menu nav noscript object select svg template".split())
UNWANTED_NAMES = frozenset(
    "ad ads advert advertisement advertising banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie cookies disqus footer form "
    "menu modal nav navbar navigation newsletter notice pager pagination popup promo promoted related replies respond search share sharing sidebar social "
    "sponsor sponsored subscribe toolbar widget".split()
)
# Names that tell what stands beside an element, not what it is.
LAYOUT = re.compile(r"\b(?:has|with|no)-[a-z]+")

# Elements of an article of which only the headings belong to its text.
TOPS = frozenset("header masthead".split())

# An open element on the left ends where one on the right starts.
ENDED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"}, "tr": {"tr"}, "option": {"option"}}

# Share of links from which a list is a menu, and share of the best score from which a neighbour is kept.
MENU_LINKS = 0.8
NEIGHBOUR_SCORE = 0.2


class Page:
    """Elements of a page in order, each with its parent's number, and the lines of text they hold."""

    def __init__(self, html: str) -> None:
        self.tags, self.parents, self.names = ["html"], [0], [""]
        self.lines: list[tuple[int, str, int]] = []  # element, text, characters within links
        self._stack, self._open = [0], Counter(["html"])
        self._text: list[str] = []
        self._linked, self._in_link = 0, False
        at = 0
        for m in MARKUP.finditer(html):
            self._add(html[at : m.start()])
            at = m.end()
            if m[3]:
                self._tag(m[3].lower(), bool(m[2]), m[4])
        self._add(html[at:])
        self._end_line()

    def _add(self, text: str) -> None:
        if text:
            self._text.append(text)
            self._linked += len(text) if self._in_link else 0

    def _end_line(self) -> None:
        text = " ".join(unescape("".join(self._text)).split())
        if text:
            self.lines.append((self._stack[-1], text, min(self._linked, len(text))))
        self._text, self._linked = [], 0

    def _close(self) -> None:
        self._open[self.tags[self._stack.pop()]] -= 1

    def _tag(self, tag: str, ends: bool, attributes: str) -> None:
        if tag == "a":
            self._in_link = not ends
        elif tag in ("br", "hr", "img"):
            self._add(" ")
        if tag not in BLOCKS:
            return
        self._end_line()
        self._in_link = False
        if ends:
            if self._open[tag] and tag != "html":
                while self.tags[self._stack[-1]] != tag:
                    self._close()
                self._close()
            return
        while self.tags[self._stack[-1]] == "p" or tag in ENDED_BY.get(self.tags[self._stack[-1]], ()):
            self._close()
        while tag in ARTICLES and (self._open["nav"] or self._open["header"]):  # those were not closed
            self._close()
        if tag == "html" or (tag == "body" and self._open["body"]):
            return
        self.parents.append(self._stack[-1])
        self.tags.append(tag)
        self.names.append(" ".join(filter(None, (a or b or c for a, b, c in NAMES.findall(attributes)))).lower() if attributes else "")
        self._stack.append(len(self.tags) - 1)
        self._open[tag] += 1


def main_text(html: str | None) -> str:
    """The article of a page, a line per block of text; empty if there is none."""
    page = Page(html or "")
    tags, parents, n = page.tags, page.parents, len(page.tags)
    size, linked = [0] * n, [0] * n
    for node, text, in_links in page.lines:
        size[node] += len(text)
        linked[node] += in_links
    for node in range(n - 1, 0, -1):
        size[parents[node]] += size[node]
        linked[parents[node]] += linked[node]

    # What to leave out: 2 for all of an element, 1 for all but its headings.
    out, holder, inside = [0] * n, [0] * n, [False] * n
    for node in range(1, n):
        tag, above = tags[node], parents[node]
        words = set(re.split(r"[^a-z]+", LAYOUT.sub("", page.names[node]))) if page.names[node] and tag != "body" else set()
        inside[node] = inside[above] or tag in ARTICLES
        holder[node] = node if tag in CONTAINERS else holder[above]
        if tag == "form" and 2 * size[node] > size[0]:  # a form around the whole page
            out[node] = out[above]
        elif tag in UNWANTED or words & UNWANTED_NAMES or (tag in LISTS and linked[node] > MENU_LINKS * size[node]):
            out[node] = 2
        elif tag in TOPS or words & TOPS:
            out[node] = max(out[above], 1 if inside[node] else 2)
        else:
            out[node] = out[above]
    lines = [(node, text, in_links) for node, text, in_links in page.lines if not out[node] or (out[node] == 1 and tags[node] in HEADINGS)]

    points = [0.0] * n
    for node, text, _ in lines:
        given = 1 + text.count(",") + min(len(text) / 100, 3)
        around = holder[node] if tags[node] != "td" else holder[parents[node]]
        for share in (1, 2, 6, 9):
            points[around] += given / share
            if not around:
                break
            around = holder[parents[around]]
    scores = [p * (1 - linked[i] / size[i]) if p else 0.0 for i, p in enumerate(points)]
    best = max(range(n), key=scores.__getitem__)  # the outermost of equals
    if not scores[best]:
        return ""
    at = best
    while at and tags[at] not in ARTICLES:
        at = parents[at]
    marked, best = bool(at), at or best

    kept = [not best] * n
    for node in range(1, n):
        kept[node] |= node == best or kept[parents[node]]
        if best and parents[node] == parents[best] and not kept[node]:
            alike = tags[node] == tags[best] if marked else tags[node] in CONTAINERS
            kept[node] = (alike and scores[node] >= NEIGHBOUR_SCORE * scores[best]) or (not marked and tags[node] in LINES_BESIDE)
    return "\n".join(text for node, text, _ in lines if kept[node])


def extract(pages: DataFrame, html_col: str = "html", text_col: str = "text") -> DataFrame:
    """Add the main text of each page as ``text_col``; a column of that name is replaced.

    Menus, page headers and footers, sidebars, notices, adverts, forms, scripts
    and reader comments are left out. Character references are decoded and white
    space within a block becomes one space. A null or empty page, or one without
    an article, has an empty text. Unclosed and cut-off elements are closed where
    the next one starts or the page ends.
    """

    @F.pandas_udf("string")
    def texts(html: pd.Series) -> pd.Series:
        return html.map(main_text)

    return pages.withColumn(text_col, texts(html_col))
