"""Main text of web pages by text-to-tag ratios.

The standard library's parser streams each page's events. They make lines, one for each block of
text, with the number of tags met since the last one. Lines with much text and few tags are
content: their ratios are smoothed with a Gaussian and split into two clusters. The article is
around the smallest element that holds most of the content's text, and all its lines are kept,
short ones too, but those in elements that are marked as menus, notices, adverts and the like.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from html.parser import HTMLParser
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysift.llm.rows import table

#: Elements inside a line of text; all others end it.
INLINE = set(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt ruby s samp small span"
    " strike strong sub sup time tt u var wbr img".split()
)
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose text isn't part of what a page says.
UNREAD = set("button canvas iframe math noscript object script select style svg template textarea title".split())
#: Elements that are no part of an article, unless they hold one.
OUTSIDE = set("aside dialog footer head menu nav".split())
#: Words in class, id and role that mark the same, but wrappers of a whole page have them too.
MARKS = set(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments complementary consent"
    " contentinfo cookie cookies copyright disqus footer masthead menu modal nav navbar navigation newsletter notice"
    " pagination popup promo related replies respond share sharing sidebar signup skip social sponsor sponsored"
    " subscribe toolbar widget".split()
)
#: Elements that may hold an article.
HOLDERS = set("article body div main section table tbody td tr".split())
HEADINGS = set("h1 h2 h3 h4 h5 h6".split())
#: Elements that end an open paragraph.
BLOCKS = HEADINGS | set(
    "address article aside blockquote center dd details dialog dir div dl dt fieldset figcaption figure footer form"
    " header hgroup hr li main menu nav ol p pre section summary table ul".split()
)
#: Elements whose end tag may be missing: the neighbours that they end, and what those lie in.
NEIGHBOURS = {
    "li": (("li",), ("ul", "ol", "menu", "dir")),
    "dt": (("dt", "dd"), ("dl",)),
    "dd": (("dt", "dd"), ("dl",)),
    "tr": (("tr",), ("table",)),
    "td": (("td", "th"), ("tr", "table")),
    "th": (("td", "th"), ("tr", "table")),
    "option": (("option",), ("select",)),
}


class Mark:
    """An open or closed element that seems to be no part of an article."""

    def __init__(self, outer: Mark | None, sure: bool):
        """`sure` ones are dropped even with most of the page's text."""
        self.outer, self.sure = outer, sure
        self.holds_article = self.dropped = False
        self.size = 0


class Line(NamedTuple):
    text: str
    tags: int
    #: Number of the innermost element around it that may hold an article; 0 for none.
    holder: int


class Element(NamedTuple):
    tag: str
    mark: Mark | None
    #: Its own number if it may hold an article, else that of the next one around it that may.
    holder: int


class LineReader(HTMLParser):
    """Reads a page into pieces of text, each with the innermost marked element around it."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.read: list[tuple[list[tuple[str, Mark | None]], int, int]] = []
        self.open: list[Element] = []
        #: Where in `open` the elements of each name are, and those that aren't part of a line.
        self.places: defaultdict[str, list[int]] = defaultdict(list)
        self.blocks: list[int] = []
        self.marks: list[Mark] = []
        #: For each holder, by number: the holder around it, and the last holder inside it.
        self.around, self.last = [0], [0]
        #: Numbers of article and main elements.
        self.articles: set[int] = set()
        self.words: list[tuple[str, Mark | None]] = []
        self.tags = self.hidden = 0

    def end_line(self) -> None:
        if any(not data.isspace() for data, _ in self.words):
            self.read.append((self.words, self.tags, self.open[-1].holder if self.open else 0))
            self.tags = 0
        self.words = []

    def mark(self) -> Mark | None:
        return self.open[-1].mark if self.open else None

    def latest(self, tags: tuple[str, ...]) -> int:
        """Place of the innermost open element with one of the names; -1 for none."""
        return max(self.places[tag][-1] if self.places[tag] else -1 for tag in tags)

    def close_from(self, place: int) -> None:
        """Close the elements from a place in `open` on."""
        while len(self.open) > place:
            element = self.open.pop()
            self.places[element.tag].pop()
            if self.blocks and self.blocks[-1] == len(self.open):
                self.blocks.pop()
            self.hidden -= element.tag in UNREAD
            if element.tag in HOLDERS:
                self.last[element.holder] = len(self.around) - 1

    def marked(self, tag: str, attrs: dict[str, str | None]) -> Mark | None:
        """The element's mark if it seems to be no part of an article, else that around it.

        Outside of articles, any word in a class may say so, inside only a whole class, id or role.
        """
        in_article = self.places["article"] or self.places["main"]
        sure = tag in OUTSIDE or tag == "header" and not in_article
        names: list[str] = []
        if attrs:
            names = " ".join(attrs.get(key) or "" for key in ("class", "id", "role")).lower().split()
            if not in_article:
                names += re.findall(r"[a-z]+", (attrs.get("class") or "").lower())
        if tag in HEADINGS or not (sure or tag == "form" or "hidden" in attrs or not MARKS.isdisjoint(names)):
            return self.mark()
        self.marks.append(Mark(self.mark(), sure))
        return self.marks[-1]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.tags += 1
        if tag == "br":
            self.words.append((" ", None))
            return
        if tag not in INLINE:
            self.end_line()
        if tag in BLOCKS and self.places["p"]:
            self.close_from(self.places["p"][-1])
        if tag in NEIGHBOURS:
            neighbours, inside = NEIGHBOURS[tag]
            if (place := self.latest(neighbours)) > self.latest(inside):
                self.close_from(place)
        if tag in VOID:
            return
        if tag in ("article", "main"):
            mark = self.mark()
            around = None if self.hidden else mark
            while around and not around.holds_article:
                around.holds_article, around = True, around.outer
        else:
            mark = self.mark() if tag in ("html", "body") else self.marked(tag, dict(attrs))
        self.hidden += tag in UNREAD
        holder = self.open[-1].holder if self.open else 0
        if tag in HOLDERS:
            self.around.append(holder)
            self.last.append(0)
            holder = len(self.around) - 1
            if tag in ("article", "main"):
                self.articles.add(holder)
        self.places[tag].append(len(self.open))
        if tag not in INLINE:
            self.blocks.append(len(self.open))
        self.open.append(Element(tag, mark, holder))

    def handle_endtag(self, tag: str) -> None:
        self.tags += 1
        if tag not in INLINE:
            self.end_line()
        if places := self.places[tag]:
            # The end of an inline element doesn't end blocks inside it.
            if tag not in INLINE or not self.blocks or self.blocks[-1] < places[-1]:
                self.close_from(places[-1])

    def handle_data(self, data: str) -> None:
        if not self.hidden:
            self.words.append((data, self.mark()))

    def finish(self) -> None:
        self.close()
        self.end_line()
        self.close_from(0)

    def lines(self) -> list[Line]:
        """The page's lines without marked elements, in page order.

        A marked element stays if it holds an article or main element, or most of the page's text.
        """
        for mark in self.marks:
            mark.dropped = mark.sure and not mark.holds_article or mark.outer is not None and mark.outer.dropped
        total = 0
        for data, mark in (piece for words, _, _ in self.read for piece in words):
            if mark is None or not mark.dropped:
                total += (size := len(data.strip()))
                if mark:
                    mark.size += size
        for mark in reversed(self.marks):
            if mark.outer:
                mark.outer.size += mark.size
        for mark in self.marks:
            small = not mark.holds_article and 2 * mark.size <= total
            mark.dropped = mark.dropped or small or mark.outer is not None and mark.outer.dropped

        lines, before = [], 0
        for words, tags, holder in self.read:
            before += tags
            if text := " ".join("".join(data for data, mark in words if not (mark and mark.dropped)).split()):
                lines.append(Line(text, before, holder))
                before = 0
        return lines


def content_lines(lines: list[Line], width: float = 1.0) -> np.ndarray:
    """Which lines' smoothed ratios of text to tags are nearer to the upper of two cluster means."""
    ratios = np.array([len(line.text) / max(1, line.tags) for line in lines])
    weights = np.exp(-0.5 * (np.arange(-3, 4) / width) ** 2)
    padded = np.pad(ratios, 3, mode="edge")
    smooth = np.convolve(padded, weights / weights.sum(), mode="valid")
    limit = smooth.mean()
    for _ in range(20):
        upper, lower = smooth[smooth >= limit], smooth[smooth < limit]
        if not len(lower) or limit == (after := (upper.mean() + lower.mean()) / 2):
            break
        limit = after
    return smooth >= limit


def main_text(html: str | None, most: float = 0.9) -> str:
    """The article's lines joined by spaces; empty without any.

    The smallest element with at least `most` of the content lines' text shows where the article is.
    That is the outermost article or main element around it, as titles and leads can stand beside
    an inner one; without any, the smallest element with all content lines.
    """
    reader = LineReader()
    reader.feed(html or "")
    reader.finish()
    if not (lines := reader.lines()):
        return ""
    content = [line for line, upper in zip(lines, content_lines(lines)) if upper]
    held = [0] * len(reader.around)
    for line in content:
        held[line.holder] += len(line.text)
    for holder in range(len(held) - 1, 0, -1):
        held[reader.around[holder]] += held[holder]
    # Number 0 stands for the whole page. Holders with most of the text lie in each other, in order.
    article = max(holder for holder, size in enumerate(held) if size == held[0])
    holder = max(holder for holder, size in enumerate(held) if size >= most * held[0])
    while holder:
        if holder in reader.articles:
            article = holder
        holder = reader.around[holder]
    end = reader.last[article] if article else len(held)
    return " ".join(line.text for line in lines if article <= line.holder <= end)


def extract_text(pages: DataFrame, html_column: str = "html") -> DataFrame:
    """The rows' `page_id` and `url`, and the page's main `text`; empty for null or text-free pages.

    Repeated rows each get a result; other columns are ignored.
    """
    chosen = pages.select("page_id", F.col("url").cast("string"), F.col(html_column).cast("string").alias("html"))

    def extracted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array(map(main_text, batch.column(2).to_pylist()), pa.string())
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), texts], ["page_id", "url", "text"])

    id_type = chosen.schema["page_id"].dataType.simpleString()
    return chosen.mapInArrow(extracted, f"page_id {id_type}, url string, text string")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page and its length in characters."""
    return extract_text(table(spark, folder, "pages")).withColumn("n_chars", F.char_length("text").cast("long"))
