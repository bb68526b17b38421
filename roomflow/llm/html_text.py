"""Main text of web pages, found where the pages of a host agree it is.

Each page's containers are scored by the text they hold, and the best one
votes for its path of tags and classes. Spark adds up the votes of each host,
and every page gives the text at the one of its own paths with the most votes,
so that a page whose own text is short or misleading follows its neighbours.
Text beside that place, such as a title or a second part, is kept in page order
unless it is a list of links.
"""

from __future__ import annotations

import hashlib
import re
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roomflow.llm.url_filters import url_host
from roomflow.llm.workspace import Workspace

_VOID = set("area base br col embed hr img input link meta param source track wbr".split())
_INLINE = set("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr br".split())
_CONTAINERS = set("html body main article section div td center".split())
_WEIGHT = {"article": 3.0, "main": 2.0, "body": 0.7, "html": 0.7}
_HIDDEN = set("head title script style noscript template button select textarea iframe object svg canvas audio video".split())
# What may stand in a head; anything else ends it, with or without its end tag.
_HEAD_PARTS = set("title base link meta script style noscript template".split())
_ASIDES = set("nav footer aside dialog menu".split())
_TITLES = {"h1", "h2"}
_HEADINGS = set("h1 h2 h3 h4 h5 h6 hgroup".split())
# Words in a class, id or role that mark what is not the article.
_ASIDE_NAMES = set(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo promotion nav navbar navigation menu breadcrumb breadcrumbs footer "
    "sidebar side aside complementary cookie cookies consent popup modal newsletter subscribe subscription signup login share sharing social "
    "related recommended comment comments respondents disqus replies widget toolbar pagination pager".split()
)
# Words that go with these without naming a thing of their own ("comment-list", but not "toolbar-docs").
_PLAIN_WORDS = set("area articles bar block bottom box button buttons container form inline item items left link links list module panel posts right section slot thread top unit wrap wrapper".split())
# Elements that hold the text itself: a class there tells what it is about, not where it stands.
_TEXT_TAGS = set("p blockquote pre li dt dd td th tr figure figcaption".split())
# These do so only outside an article: inside they name its own parts.
_PAGE_NAMES = set("header masthead banner notice notices alert overlay search contentinfo".split())
# Beside such a word the others tell how a wrapper looks ("no-sidebar"), or whose header it is ("entry-header").
_LAYOUT_WORDS = set("no not non has with without".split())
_TITLE_WORDS = set("article entry post story content section".split())
_CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
_NAME_PARTS = re.compile(r"[a-z]+|[A-Z][a-z]*")


class _Element:
    """An open or closed element; ``aside`` is the nearest one around it, itself included, that looks like no part of the article."""

    __slots__ = ("tag", "path", "hidden", "in_article", "aside", "first", "end", "outer", "left_out", "wraps_article", "page_name")

    def __init__(self, tag: str, path: str, parent: _Element | None, first: int):
        self.tag, self.path, self.first, self.end = tag, path, first, None
        self.hidden = parent is not None and parent.hidden
        self.in_article = parent is not None and parent.in_article
        self.aside = parent.aside if parent else None
        self.outer, self.left_out, self.wraps_article, self.page_name = None, False, False, False


class Page(HTMLParser):
    """The text blocks of a page and the containers around them."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.blocks: list[tuple[str, bool, float]] = []  # text, left out, share of text that is links
        self.containers: list[_Element] = []
        self._open: list[_Element] = [_Element("", "", None, 0)]
        self._asides: list[_Element] = []
        self._block_asides: list[_Element | None] = []
        self._block_paths: list[str] = []
        self._block_titles: list[bool] = []
        self._has_free_article = False
        self._text: list[str] = []
        self._linked = 0
        self.feed(html)
        self.close()
        self._end_block()
        for element in (*self.containers, *self._asides):
            if element.end is None:
                element.end = len(self.blocks)
        self._leave_out_asides()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in _HEAD_PARTS:
            self._end_head()
        if tag in _VOID:
            if tag == "br":
                self._text.append(" ")
            elif tag == "hr":
                self._end_block()
            return
        if tag not in _INLINE:
            self._end_block()
            self._close_up_to({"p"})
            if tag in _CLOSES:
                self._close_up_to(_CLOSES[tag])
        parent = self._open[-1]
        path = parent.path
        if tag in _CONTAINERS:
            classes = sorted({re.sub(r"\d+", "#", c).replace("/", ":") for k, v in attrs if k == "class" and v for c in v.split()})
            path = f"{path}/{'.'.join([tag, *classes])}"
        element = _Element(tag, path, parent, len(self.blocks))
        names = self._aside_names(tag, attrs, parent.in_article)
        if tag in _HIDDEN or tag == "label" and any(e.tag == "form" for e in self._open):
            element.hidden = True
        elif tag in ("article", "main"):
            element.in_article = True
            if not names and not element.hidden:
                self._found_article(parent.aside)
        elif names and tag not in ("html", "body"):
            element.outer, element.aside, element.page_name = parent.aside, element, names <= _PAGE_NAMES
            self._asides.append(element)
        if tag in _INLINE and self._differs(element, parent):
            self._end_block()
            element.first = len(self.blocks)
        self._open.append(element)
        if tag in _CONTAINERS and not element.hidden:
            self.containers.append(element)

    def _end_head(self) -> None:
        """Close an open head, unless what is inside it is still open."""
        if self._open[-1].tag == "head":
            self._end_block()
            self._open.pop()

    @staticmethod
    def _aside_names(tag: str, attrs: list[tuple[str, str | None]], in_article: bool) -> set[str]:
        """The words by which an element looks like no part of the article."""
        if tag in _ASIDES:
            return {tag}
        if tag in _HEADINGS or in_article and tag in _TEXT_TAGS:
            return set()
        found, titled = set(), False
        for key, value in attrs:
            if value and (key in ("class", "role") or key == "id" and not in_article):
                for name in value.split():
                    words = {w.lower() for w in _NAME_PARTS.findall(name)}
                    if words & _LAYOUT_WORDS or in_article and not words <= _ASIDE_NAMES | _PLAIN_WORDS:
                        continue
                    if "header" in words and words & _TITLE_WORDS:
                        titled = True
                        words.remove("header")
                    found |= words & _ASIDE_NAMES
                    if not in_article:
                        found |= words & _PAGE_NAMES
        if tag == "header" and not in_article and not titled:
            found.add("header")
        return found

    def _found_article(self, aside: _Element | None) -> None:
        self._has_free_article |= aside is None
        while aside is not None:
            aside.wraps_article = True
            aside = aside.outer

    def _leave_out_asides(self) -> None:
        """Leave out what looks like no part of the article, unless it is the wrapper of the article.

        That is an element around an article or main, or around most of the
        text that is not links. Where the page has an article elsewhere, only
        names of places on the page, such as a header, can wrap another one:
        articles among comments or related pages are not this page's.
        """
        if self._asides:
            own = self._own_text()
            for e in self._asides:
                wrapper = e.wraps_article and (e.page_name or not self._has_free_article)
                if not wrapper and not self._has_free_article and e.tag not in _ASIDES and e.end - e.first > 1:
                    wrapper = own[e.end] - own[e.first] > own[-1] / 2
                e.left_out = not wrapper or e.outer is not None and e.outer.left_out
            self.blocks = [(text, aside is not None and aside.left_out, linked) for (text, _, linked), aside in zip(self.blocks, self._block_asides)]
            self.containers = [c for c in self.containers if c.aside is None or not c.aside.left_out]

    def _own_text(self) -> list[float]:
        """For each block, the weight of the text before it that is neither left out nor links; then that of all."""
        own = [0.0]
        for text, left_out, linked in self.blocks:
            own.append(own[-1] + (0.0 if left_out else len(text) * (1 - min(1.0, linked)) ** 2))
        return own

    @staticmethod
    def _differs(element: _Element, parent: _Element) -> bool:
        """Whether text before and after an inline element, such as an advert, makes blocks of its own."""
        return element.hidden != parent.hidden or element.aside is not parent.aside

    def handle_endtag(self, tag: str) -> None:
        if tag in _VOID:
            return
        if tag not in _INLINE:
            self._end_block()
        self._close_up_to({tag}, through_containers=tag not in _INLINE and tag != "p")

    def _close_up_to(self, tags: set[str], through_containers: bool = False) -> None:
        """Close the nearest open element with one of these tags, and all inside it."""
        for i in range(len(self._open) - 1, 0, -1):
            element = self._open[i]
            if element.tag in tags:
                if self._differs(element, self._open[i - 1]):
                    self._end_block()
                for closed in self._open[i:]:
                    closed.end = len(self.blocks)
                del self._open[i:]
                return
            if not through_containers and (element.tag in _CONTAINERS or element.tag in ("table", "ul", "ol", "dl", "select")):
                return

    def handle_data(self, data: str) -> None:
        if data.strip():
            self._end_head()
        self._text.append(data)
        if any(e.tag == "a" for e in self._open[-4:]):
            self._linked += len(data)

    def _end_block(self) -> None:
        if self._text:
            raw = "".join(self._text)
            text = " ".join(raw.split())
            if text and not self._open[-1].hidden:
                self.blocks.append((text, False, self._linked / max(1, len(raw))))
                self._block_asides.append(self._open[-1].aside)
                self._block_paths.append(self._open[-1].path)
                self._block_titles.append(any(e.tag in _TITLES for e in self._open[-3:]))
            self._text, self._linked = [], 0

    def _links(self) -> list[bool]:
        """For each block, whether it stands among links: in a container whose direct text is mostly links, and is no title."""
        unlinked: dict[str, float] = {}
        for (text, left_out, linked), path in zip(self.blocks, self._block_paths):
            if not left_out:
                unlinked[path] = unlinked.get(path, 0.0) + len(text) * (0.5 - min(1.0, linked))
        return [unlinked.get(path, 0.0) <= 0 and not title for path, title in zip(self._block_paths, self._block_titles)]

    def pieces(self) -> list[dict]:
        """The text that is not left out, with the path of the container right around it."""
        found: list[tuple[list, list[str]]] = []
        for (text, left_out, _), *kind in zip(self.blocks, self._block_paths, self._links()):
            if not left_out:
                if not found or found[-1][0] != kind:
                    found.append((kind, []))
                found[-1][1].append(text)
        return [{"path": path, "links": links, "text": "\n".join(texts)} for (path, links), texts in found]

    def places(self) -> list[dict]:
        """The paths of all containers, and which of them is the best one; none for a page without text of its own."""
        best = self.best()
        return [] if best is None else [{"path": path, "best": path == best.path} for path in sorted({c.path for c in self.containers})]

    def best(self) -> _Element | None:
        """The container with the highest score, the first in a tie."""
        own = self._own_text()
        best, top = None, 0.0
        for c in self.containers:
            score = (own[c.end] - own[c.first]) * _WEIGHT.get(c.tag, 1.0)
            if score > top:
                best, top = c, score
        return best


_READ = (
    T.StructType()
    .add("pieces", T.ArrayType(T.StructType().add("path", "string").add("links", "boolean").add("text", "string")))
    .add("places", T.ArrayType(T.StructType().add("path", "string").add("best", "boolean")))
    .add("layout", "binary")
)
_PIECES = pa.list_(pa.struct([("path", pa.string()), ("links", pa.bool_()), ("text", pa.string())]))
_PLACES = pa.list_(pa.struct([("path", pa.string()), ("best", pa.bool_())]))


@F.arrow_udf(_READ)
def _read(html: pa.Array) -> pa.Array:
    pieces, places, layouts = [], [], []
    for value in html:
        page = Page(value.as_py())
        pieces.append(page.pieces())
        places.append(page.places())
        layouts.append(hashlib.md5(repr(places[-1]).encode()).digest())
    return pa.StructArray.from_arrays([pa.array(pieces, _PIECES), pa.array(places, _PLACES), pa.array(layouts, pa.binary())], ["pieces", "places", "layout"])


def _within(path: Column, other: Column) -> Column:
    return F.startswith(F.concat(path, F.lit("/")), F.concat(other, F.lit("/")))


def extract_pages(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """The main text of every page: id, URL and ``text``, one line per block.

    Menus, page headers and footers, sidebars, notices, adverts, form
    controls, scripts, styles and reader comments are left out; the rest of
    the article is kept whole. A side column that nothing marks as one stays. A page without text, a
    null or empty one included, gives an empty string. Pages without a URL
    vote as one host. Repeated rows are extracted one by one; other columns
    are left out.
    """
    space = Workspace(pages.sparkSession, "page-texts")
    html, host = F.coalesce(F.col(html_col), F.lit("")), url_host(F.coalesce(F.col(url_col), F.lit("")))
    read = pages.select(F.col(id_col).alias("_id"), F.col(url_col).alias("_url"), host.alias("_host"), _read(html).alias("_page"))
    read = space.keep(read.select("_id", "_url", "_host", "_page.*"), "pages")
    # Pages of a host with the same containers are judged together.
    layouts = space.keep(read.where(F.size("places") > 0).groupBy("_host", "layout", "places").agg(F.count("*").alias("pages")), "layouts")
    places = layouts.select("_host", "layout", "pages", F.inline("places"))
    votes = places.groupBy("_host", "path").agg(F.sum(F.when(F.col("best"), F.col("pages")).otherwise(0)).alias("votes"))
    most = F.max_by("path", F.struct("votes", "best", "path"))
    chosen = space.keep(places.join(votes, ["_host", "path"]).groupBy("_host", "layout").agg(most.alias("chosen")), "chosen")

    def stays(piece: Column) -> Column:
        return F.col("chosen").isNull() | _within(piece["path"], F.col("chosen")) | ~piece["links"]

    text = F.array_join(F.transform(F.filter("pieces", stays), lambda piece: piece["text"]), "\n")
    return read.join(chosen, ["_host", "layout"], "left").select(F.col("_id").alias(id_col), F.col("_url").alias(url_col), text.alias("text"))
