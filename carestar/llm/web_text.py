"""Main text of web pages by text-to-tag ratios.

A streaming parser turns a page into lines, one per block of text, and counts the
tags around each.  Lines of running text have much text per tag; menus and link
lists have little.  The ratios are smoothed with a Gaussian, so that a short
paragraph between long ones counts as text, and a threshold splits the lines in
two clusters.  If most of the upper cluster stands in article or main elements, these
are the article, else the innermost element that holds the whole cluster; all its lines are returned but
for those in elements that are marked as something else (navigation, forms,
comments, ...).
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Elements whose content is never text of the article.
OTHER = frozenset("nav header footer aside form script style noscript template head iframe svg button select "
                  "textarea object canvas audio video dialog menu title".split())
#: Words in class, id or role that mark such elements as well.
MARKS = frozenset("ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments complementary "
                  "consent cookie cookies disqus dialog footer form header menu modal nav navbar navigation newsletter "
                  "notice notices popup promo promoted related search share sharing sidebar social sponsor sponsored "
                  "subscribe widget".split())
#: Elements that stand within a line of text; all others begin a new one.
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt "
                   "ruby s samp small span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that the article can be.
SECTIONS = frozenset("article main section div body html td".split())
#: Elements that a start tag closes if they are open within the same list, table or section.
BLOCKS = frozenset("address article aside blockquote details dialog div dl fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
                   "header hr main menu nav ol p pre section table ul".split())
CLOSES = {**dict.fromkeys(BLOCKS, {"p"}), "li": {"li", "p"}, "dt": {"dt", "dd", "p"}, "dd": {"dt", "dd", "p"}, "option": {"option"},
          "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
BORDERS = frozenset("article aside button footer form header main nav object ol section table ul dl select".split())


@dataclass
class Line:
    text: str
    tags: int
    section: int


class _Lines(HTMLParser):
    """Collects the lines of a page, each with the innermost section it stands in.

    Sections are numbered from 1 as they open, so those within section s have the numbers up to ``ends[s]``.
    """

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.lines: list[Line] = []
        self.parents, self.ends, self.articles = [0], [0], [0]  # of each section; its outermost article or main element, or 0
        self._open: list[tuple[str, bool, int]] = []
        self._names: Counter[str] = Counter()
        self._parts: list[str] = []
        self._tags = self._hidden = self._section = 0

    def end_line(self) -> None:
        text = " ".join("".join(self._parts).split())
        if text:
            self.lines.append(Line(text, self._tags, self._section))
            self._tags = 0
        self._parts.clear()

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Sections like <![name[ that HTML doesn't know end at the next >, like a comment."""
        try:
            return super().parse_marked_section(i, report)
        except AssertionError:
            return self.rawdata.find(">", i) + 1 or -1

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self._tags += 1
        if tag == "br":
            self._parts.append(" ")
        if tag not in INLINE:
            self.end_line()
        self._close_implied(tag)
        if tag in VOID:
            return
        # The header of an article holds its title.
        own = {"header"} if self.articles[self._section] else set()
        marked = tag not in ("html", "body", "article", "main") and any(
            MARKS - own & set(re.split(r"[^a-z]+", (value or "").lower())) for name, value in attrs
            if name in ("class", "id", "role"))
        other = tag in OTHER - own or marked or any(name == "hidden" for name, _ in attrs)
        self._hidden += other
        self._names[tag] += 1
        self._open.append((tag, other, self._section))
        if tag in SECTIONS:
            number = len(self.parents)
            self.articles.append(self.articles[self._section] or number * (tag in ("article", "main")))
            self.parents.append(self._section)
            self.ends.append(0)
            self._section = number

    def _close_implied(self, tag: str) -> None:
        """Close what HTML lets authors leave open before ``tag``, such as a paragraph before the next."""
        closed = CLOSES.get(tag, ())
        left, at, last = sum(self._names[name] for name in closed), len(self._open), None
        while left and self._open[at - 1][0] not in BORDERS:
            at -= 1
            if self._open[at][0] in closed:
                left, last = left - 1, at
        while last is not None and len(self._open) > last:
            self._close()

    def _close(self) -> str:
        name, other, around = self._open.pop()
        self._hidden -= other
        self._names[name] -= 1
        if name in SECTIONS:
            self.ends[self._section] = len(self.parents) - 1
            self._section = around
        return name

    def handle_endtag(self, tag: str) -> None:
        self._tags += 1
        if tag not in INLINE:
            self.end_line()
        # An end tag closes what was left open within its element, and is ignored if that isn't open.
        if self._names[tag]:
            while self._close() != tag:
                pass

    def handle_data(self, data: str) -> None:
        if not self._hidden:
            self._parts.append(data)

    def close(self) -> None:
        super().close()
        self.end_line()
        while self._open:
            self._close()

    def around(self, first: int, last: int) -> range:
        """The numbers within the innermost section that holds both; all, if none does."""
        while first and self.ends[first] < last:
            first = self.parents[first]
        return range(first, self.ends[first] + 1) if first else range(len(self.parents))


def smoothed(values: np.ndarray, sigma: float = 1.0) -> np.ndarray:
    """Gaussian smoothing that weighs only lines that exist."""
    reach = np.arange(-math.ceil(3 * sigma), math.ceil(3 * sigma) + 1)
    kernel = np.exp(-reach ** 2 / (2 * sigma ** 2))
    half = len(reach) // 2
    total = np.convolve(values, kernel)[half:half + len(values)]
    return total / np.convolve(np.ones(len(values)), kernel)[half:half + len(values)]


def main_text(html: str | None) -> str:
    """The article's blocks, joined by empty lines; empty for a null or a page without text."""
    parser = _Lines()
    parser.feed(html or "")
    parser.close()
    lines = parser.lines
    if not lines:
        return ""
    ratios = smoothed(np.array([len(line.text) / max(line.tags, 1) for line in lines]))
    content = ratios >= min(ratios.std(), ratios.mean())
    chosen = [line for line, upper in zip(lines, content) if upper]
    held = Counter()
    for line in chosen:
        held[parser.articles[line.section]] += len(line.text)
    if held[0] < held.total() / 2:
        return "\n\n".join(line.text for line in lines if parser.articles[line.section] and held[parser.articles[line.section]])
    inside = parser.around(min(line.section for line in chosen), max(line.section for line in chosen))
    return "\n\n".join(line.text for line in lines if line.section in inside)


def extract_text(pages: DataFrame, html: str = "html") -> DataFrame:
    """Every row and column of ``pages`` with ``main_text``, from the whole of column ``html``.
    A column of that name is replaced.  A null or a page without text gives an empty text, and no markup,
    however malformed, stops the job."""
    @F.pandas_udf("string")
    def text(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield batch.map(main_text).astype(object)

    return pages.withColumn("main_text", text(html))


def web_text_job(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page in ``folder``: page_id, url, text, n_chars."""
    pages = extract_text(spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url", "html"))
    return pages.select("page_id", "url", F.col("main_text").alias("text")).withColumn(
        "n_chars", F.length("text").cast("long"))
