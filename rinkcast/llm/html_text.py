"""Main text of web pages from text-to-tag ratios.

A page is read once as parser events and cut into lines, one for each block of
text. Each line has a ratio of characters to tags; ratios are smoothed with a
Gaussian and split by a threshold into content and the rest. The content lines
show which element of the page holds the article, and all text in it is kept,
short lines as well, except what its markup names as something else. Such a name
may also stand on a wrapper of the whole page ("has-sidebar"), so it is followed
only where the article is not inside.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser
from os.path import commonprefix

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Elements whose text is never part of an article.
ASIDE_TAGS = frozenset("head script style noscript template nav header footer aside button select textarea "
                       "iframe object svg canvas audio video menu dialog".split())
# Elements that do not interrupt a line of text.
INLINE_TAGS = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i img input ins kbd label mark "
                        "q s samp small span strike strong sub sup time tt u var wbr".split())
VOID_TAGS = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Words that name what surrounds an article, and those that only say what kind of box it is.
ASIDE_WORDS = (r"ads?|advert[a-z]*|sponsor[a-z]*|promo[a-z]*|banner|cookies?|consent|notice|popup|modal|newsletter|subscribe|nav[a-z]*|menu|"
               r"breadcrumbs?|sidebar|aside|footer|masthead|comments?|disqus|replies|related|share|social|widget|"
               r"complementary|contentinfo|search")
BOX_WORDS = (r"area|articles?|bar|block|body|bottom|box|buttons?|card|container|content|entry|form|global|group|header|icons?|inner|item|"
             r"left|links?|list|main|outer|page|panel|posts?|primary|right|row|secondary|section|signup|site|slot|stories|thread|top|"
             r"unit|wrap[a-z]*|js|the|[a-z]|[0-9][a-z0-9]*")
# A name in class, id or role: all its words must be known, as a heading or section may be called "related-work".
ASIDE_NAMES = re.compile(rf"(?<!\S)((?:{BOX_WORDS})[_-]+)*({ASIDE_WORDS})([_-]+(?:{BOX_WORDS}|{ASIDE_WORDS}))*(?!\S)", re.IGNORECASE)
# Names of asides with sentences of their own, which may outweigh a short article.
PROSE_ASIDES = re.compile(
    r"(^|\s)(ads?|advert\w*|sponsor\w*|promo\w*|cookies?|consent|notice|newsletter|comments?|disqus|replies|related)"
    r"($|[\s_-])", re.IGNORECASE)
# Elements that hold a piece of running text are no boxes, whatever they are called.
TEXT_TAGS = frozenset("p h1 h2 h3 h4 h5 h6 blockquote pre figcaption".split())
# A new one of these ends an open one in the same list or table.
ENDED_BY_NEXT = {"li": ("li", ("ul", "ol", "menu")), "dt": ("dt dd", ("dl",)), "dd": ("dt dd", ("dl",)), "tr": ("tr td th", ("table",)),
                 "td": ("td th", ("tr", "table")), "th": ("td th", ("tr", "table")), "option": ("option", ("select",))}
SMOOTHING_LINES = 2

Line = tuple[str, int, tuple[int, ...]]  # text, tags, numbers of the open elements


class _Lines(HTMLParser):
    """Collects lines: text, tags, and the open elements around the line.

    Text inside elements that may be asides is kept apart until the whole page is known.
    """

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        # tag, element number, whether it is left out, the possible asides around its text
        self.open: list[tuple[str, int, bool, tuple[int, ...]]] = [("", 0, False, ())]
        self.elements = 0
        self.parts: list[tuple[str, tuple[int, ...]]] = []
        self.tags = 0
        self.found: list[tuple[list[tuple[str, tuple[int, ...]]], int, tuple[int, ...]]] = []
        # possible asides: whether their name is one of PROSE_ASIDES, and the elements around them
        self.asides: dict[int, tuple[bool, set[int]]] = {}
        self.titled: set[int] = set()  # possible asides around an h1
        self.articles: set[int] = set()  # main elements, and articles with an h1
        self.wrappers: set[int] = set()  # possible asides around them
        self.bodies: set[int] = set()  # all main and article elements
        self.headings: set[int] = set()  # all h1 elements

    def end_line(self) -> None:
        if any(data.strip() for data, _ in self.parts):
            self.found.append((self.parts, self.tags, tuple(e[1] for e in self.open)))
        self.parts = []
        self.tags = 0

    def lines(self, dropped: set[int]) -> list[Line]:
        """The lines with text outside the ``dropped`` elements."""
        joined = ((" ".join("".join(d for d, around in parts if dropped.isdisjoint(around)).split()), tags, path)
                  for parts, tags, path in self.found)
        return [line for line in joined if line[0]]

    def real_asides(self) -> set[int]:
        """The possible asides without those that wrap the article or hold most of the page's content."""
        if not self.asides:
            return set()
        sizes = content_sizes(self.lines(set()))
        content = [(len(data), around) for (parts, _, _), size in zip(self.found, sizes) if size for data, around in parts]
        marked = any(size and not self.articles.isdisjoint(path) for (_, _, path), size in zip(self.found, sizes))
        dropped: set[int] = set()
        for prose in (True, False):  # a long thread of comments must not make the rest look small
            left = [(size, around) for size, around in content if dropped.isdisjoint(around)]
            total = sum(size for size, _ in left)
            inside = Counter()
            for size, around in left:
                for element in around:
                    inside[element] += size
            for element, (is_prose, outer) in self.asides.items():
                wraps = element in self.wrappers or (
                    2 * inside[element] > total and not (marked and self.articles.isdisjoint(outer))
                    and (not prose or element in self.titled or inside[element] == total))
                if is_prose == prose and not wraps:
                    dropped.add(element)
        return dropped

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in INLINE_TAGS:
            if tag == "br":
                self.parts.append((" ", self.open[-1][3]))
            else:
                self.end_line()
        self.tags += 1
        if tag in VOID_TAGS:
            return
        if tag == "p":  # ends an open paragraph that no other block is inside
            inner = next((i for i in range(len(self.open) - 1, 0, -1) if self.open[i][0] not in INLINE_TAGS), 0)
            if self.open[inner][0] == "p":
                del self.open[inner:]
        if tag in ENDED_BY_NEXT:
            ended, parents = ENDED_BY_NEXT[tag]
            for i in range(len(self.open) - 1, 0, -1):
                if self.open[i][0] in parents:
                    break
                if self.open[i][0] in ended.split():
                    del self.open[i:]
                    break
        _, _, left_out, around = self.open[-1]
        left_out = left_out or tag in ASIDE_TAGS
        self.elements += 1
        if not left_out:
            names = [value for name, value in attrs if value and name in ("class", "id", "role")]
            if tag == "main" or ("role", "main") in attrs:
                self.articles.add(self.elements)
                self.wrappers.update(around)
            elif tag == "form" or tag not in {"html", "body", "article"} | TEXT_TAGS and any(map(ASIDE_NAMES.search, names)):
                self.asides[self.elements] = any(map(PROSE_ASIDES.search, names)), {e[1] for e in self.open}
                around = *around, self.elements
        if tag in ("main", "article") or ("role", "main") in attrs:
            self.bodies.add(self.elements)
        if tag == "h1":
            self.headings.add(self.elements)
            self.titled.update(around)
            article = next((e for e in self.open if e[0] == "article" and not e[2]), None)
            if article:
                self.articles.add(article[1])
                self.wrappers.update(article[3])
        self.open.append((tag, self.elements, left_out, around))

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE_TAGS:
            self.end_line()
        self.tags += 1
        at = next((i for i in range(len(self.open) - 1, 0, -1) if self.open[i][0] == tag), 0)
        if at:
            del self.open[at:]

    def handle_data(self, data: str) -> None:
        if not self.open[-1][2]:
            self.parts.append((data, self.open[-1][3]))


def smoothed(ratios: np.ndarray, sigma: float = SMOOTHING_LINES) -> np.ndarray:
    """Gaussian smoothing; the kernel's weights outside the page are left out."""
    reach = int(3 * sigma)
    kernel = np.exp(-np.arange(-reach, reach + 1) ** 2 / (2 * sigma**2))
    full = np.convolve(ratios, kernel)[reach:reach + len(ratios)]
    return full / np.convolve(np.ones(len(ratios)), kernel)[reach:reach + len(ratios)]


def content_sizes(lines: list[Line]) -> np.ndarray:
    """Characters of each content line; 0 for the other lines."""
    sizes = np.array([len(text) for text, _, _ in lines], dtype=float)
    ratios = smoothed(sizes / np.array([max(1, tags) for _, tags, _ in lines]))
    return np.where(ratios >= min(ratios.std(), ratios.max()), sizes, 0)


def article_element(lines: list[Line], bodies: set[int], headings: set[int]) -> int:
    """Number of the element that holds the whole article, however its text is spread over inner elements.

    That is the outermost main or article element with most of the content, or
    else the smallest element around all content lines; in both cases widened
    to the page's title if that stands before it.
    """
    weight = content_sizes(lines)
    inside = Counter()
    for (_, _, path), size in zip(lines, weight):
        inside[next((e for e in path if e in bodies), None)] += size
    body = max(inside.keys() - {None}, key=inside.get, default=None)
    if body is not None and 2 * inside[body] > weight.sum():
        core = [i for i, (_, _, path) in enumerate(lines) if body in path]
        path = lines[core[0]][2]
        around = path[:path.index(body) + 1]
    else:
        core = np.flatnonzero(weight)
        around = commonprefix([lines[i][2] for i in core])
        while len(around) > 1 and sum(around[-1] in path for _, _, path in lines) < 2:
            around = around[:-1]
    if all(headings.isdisjoint(lines[i][2]) for i in core):
        titles = [path for _, _, path in lines[:core[0]] if not headings.isdisjoint(path)]
        around = commonprefix([around, *titles[-1:]])
    return around[-1]


def main_text(html: str) -> str:
    """The article's text, its blocks joined by one space; empty if the page has none."""
    parser = _Lines()
    parser.feed(html)
    parser.close()
    parser.end_line()
    if not parser.found:
        return ""
    lines = parser.lines(parser.real_asides())
    if not lines:
        return ""
    region = article_element(lines, parser.bodies, parser.headings)
    return " ".join(text for text, _, path in lines if region in path)


def extract_main_text(pages: DataFrame, key_columns: tuple[str, ...] = ("page_id", "url"),
                      html_column: str = "html") -> DataFrame:
    """One row per row of ``pages``: the key columns, text and n_chars (its code points).

    Null and empty pages have an empty text, as have pages without an article.
    Other columns are not read.
    """
    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(h.as_py() or "") for h in batch.column("html")]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())],
                names=[*batch.schema.names[:-1], "text", "n_chars"])

    keys = [F.col(c).alias(f"key_{i}") for i, c in enumerate(key_columns)]
    types = [f"key_{i} {pages.schema[c].dataType.simpleString()}" for i, c in enumerate(key_columns)]
    return pages.select(*keys, F.col(html_column).alias("html")).mapInArrow(
        each, ", ".join([*types, "text string", "n_chars long"])).toDF(*key_columns, "text", "n_chars")
