"""Extract the main text of web pages by removing each site's template.

A site repeats its menus, notices and footers, so their element subtrees have equal hashes on many pages. The subtrees
are counted per host over all pages, and those that recur go. Elements that are never main text by their name, role or class
go too, and a page that marks its article is read from there, without the boxes that recur inside the site's articles.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser
from itertools import accumulate

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labweave.llm.scratch import Scratch
from labweave.llm.url_filter import with_address
from labweave.llm.words import slices

#: A subtree that so many different pages of a host hold is part of its template.
TEMPLATE_PAGES = 8
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
NEVER_TEXT = frozenset("head script style noscript template nav footer aside form button select textarea iframe object svg canvas dialog menu".split())
ARTICLE = frozenset(("article", "main"))
#: Elements inside an article that a site may put on all its pages; paragraphs and headings are the article's own.
BOXES = frozenset("center dd details div dl fieldset figure ol section table ul".split())
#: Words in a class, id or role that mark what isn't main text.
NOISE = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|notice|popup|modal|newsletter|subscribe|comments?|disqus|replies|sidebar|"
    r"menu|nav|navbar|navigation|breadcrumbs?|footer|masthead|topbar|share|sharing|social|related|recommended|widget|pagination|search)(?:$|[\s_-])",
    re.IGNORECASE,
)
#: An open element of the first kind ends when one of the second begins.
_ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"}, "option": {"option"}}


class _Element:
    __slots__ = ("tag", "digest", "noise", "article", "first")

    def __init__(self, tag: str, noise: bool, article: bool, first: int) -> None:
        self.tag, self.noise, self.article, self.first = tag, noise, article, first
        self.digest = xxhash.xxh3_64(tag)


class PageReader(HTMLParser):
    """One pass over a page: its text blocks and the hashes of the subtrees around them."""

    def __init__(self, html: str) -> None:
        super().__init__(convert_charrefs=True)
        self.open: list[_Element] = []
        self.blocks: list[tuple[str, bool, bool]] = []  # text, noise, in an article
        self.subtrees: list[tuple[int, int, int, bool]] = []  # hash, first block, end block, whether it is a box
        self.text: list[str] = []
        self.noise = self.articles = 0  # open elements of each kind
        self.feed(html)
        self.close()
        self._end_block()
        while self.open:
            self._end_element()

    def _end_block(self) -> None:
        text = " ".join("".join(self.text).split())
        self.text = []
        if text:
            self.blocks.append((text, self.noise > 0, self.articles > 0))

    def _end_element(self) -> None:
        element = self.open.pop()
        self.noise -= element.noise
        self.articles -= element.article
        value = element.digest.intdigest()
        if self.open:
            self.open[-1].digest.update(value.to_bytes(8, "little"))
        if element.tag not in INLINE and element.first < len(self.blocks):
            self.subtrees.append((value - (1 << 63), element.first, len(self.blocks), element.tag in BOXES))

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in INLINE:
            self._end_block()
            if self.open and (tag in _ENDS.get(self.open[-1].tag, ())):
                self._end_element()
            if any(one.tag == "p" for one in self.open[-8:]):
                self._close("p")
        if tag in VOID:
            if tag == "br":
                self.text.append(" ")
            return
        marks = " ".join(value or "" for name, value in attrs if name in ("class", "id", "role"))
        noise = tag in NEVER_TEXT or (tag == "header" and not self.articles) or (tag not in ("html", "body") and bool(marks) and bool(NOISE.search(marks)))
        element = _Element(tag, noise, tag in ARTICLE or "main" in marks.split(), len(self.blocks))
        self.noise += element.noise
        self.articles += element.article
        self.open.append(element)

    def _close(self, tag: str) -> None:
        for depth in range(len(self.open) - 1, -1, -1):
            if self.open[depth].tag == tag:
                while len(self.open) > depth:
                    self._end_element()
                return

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self._end_block()
        self._close(tag)

    def handle_data(self, data: str) -> None:
        self.text.append(data)
        if self.open:
            self.open[-1].digest.update(data.encode(errors="replace"))

    def template_parts(self) -> set[int]:
        """Hashes of the subtrees that a site could repeat: those without text of a marked article, and boxes inside one."""
        held = list(accumulate((article for _, _, article in self.blocks), initial=0))
        return {value for value, first, end, box in self.subtrees if box or held[first] == held[end]}

    def main_text(self, template: set[int]) -> str:
        """The page's text without noise and without the subtrees in ``template``.

        A marked article that would lose most of its text is itself what the site repeats, so it stays whole.
        """
        borders = [0] * (len(self.blocks) + 1)
        for value, first, end, _ in self.subtrees:
            if value in template:
                borders[first] += 1
                borders[end] -= 1
        rows = [(text, article, cover > 0) for (text, noise, article), cover in zip(self.blocks, accumulate(borders), strict=False) if not noise]
        marked = [(text, gone) for text, article, gone in rows if article]
        left = [text for text, gone in marked or [(text, gone) for text, _, gone in rows] if not gone]
        if marked and 2 * sum(map(len, left)) < sum(len(text) for text, _ in marked):
            left = [text for text, _ in marked]
        return "\n\n".join(left)


def extract_main_text(pages: DataFrame, template_pages: int = TEMPLATE_PAGES) -> DataFrame:
    """The article of each page, without menus, headers, footers, sidebars, notices, adverts, forms, markup and comments.

    ``pages`` has ``page_id``, ``url`` and ``html``; other columns are ignored. Subtrees on ``template_pages`` or more
    different pages of a host are deleted; copies of a page count once. Returns ``page_id``, ``url``, ``text`` (blocks in
    page order, joined by an empty line) and ``n_chars``. A null or empty page has an empty text. Pages without a host form
    one site. Repeated rows come back as often as they came.
    """
    pages = pages.select("page_id", "url", "html", F.xxhash64("html").alias("page_key"))

    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "html"):
            found = [list(PageReader(html).template_parts()) for html in batch.column(2).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(found, pa.list_(pa.int64()))], names=["host", "page_key", "subtrees"])

    addressed = with_address(pages.where("html is not null")).select("host", "page_key", "html")
    held = addressed.mapInArrow(parts, "host string, page_key long, subtrees array<long>")
    held = Scratch(pages.sparkSession, "main-text").keep(held.groupBy("host", "page_key").agg(F.first("subtrees").alias("subtrees")), "subtrees")
    each = held.select("host", "page_key", F.explode("subtrees").alias("subtree"))
    recurring = each.groupBy("host", "subtree").count().where(F.col("count") >= template_pages).drop("count")
    template = each.join(recurring, ["host", "subtree"]).groupBy("host", "page_key").agg(F.collect_set("subtree").alias("template"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "html"):
            rows = zip(batch.column(2).to_pylist(), batch.column(3).to_pylist(), strict=True)
            texts = [PageReader(html).main_text(set(template or ())) if html else "" for html, template in rows]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())], names=["page_id", "url", "text", "n_chars"])

    kind = dict(pages.dtypes)["page_id"]
    joined = with_address(pages).join(template, ["host", "page_key"], "left").select("page_id", "url", "html", "template")
    return joined.mapInArrow(read, f"page_id {kind}, url string, text string, n_chars long")


def run_extract_main_text(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The main text of all pages."""
    return extract_main_text(spark.read.parquet(f"{sf_dir}/pages.parquet"))
