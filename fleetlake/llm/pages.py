"""Main text of web pages: the article without the page around it.

A page is read as a tree of blocks.  Every paragraph earns points for its length and its commas and
passes them to the blocks around it: all to the nearest, half to the next, then a third, and so on.
Links count against a block: its points shrink by the share of its text that is linked.  The block
with the most points is the article, together with those beside it that read like it.  Parts that
their tag, role, class or id marks as menus, notices, forms, comments and the like never count.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetlake.llm.worker import slices

#: Elements without an end tag.
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that start and end a block of text.
BLOCKS = set(
    "address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption figure footer "
    "form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol optgroup option p pre search section summary "
    "table tbody td tfoot th thead tr ul".split()
)
#: Elements whose text is never part of an article.
LEFT_OUT = set(
    "aside audio button canvas datalist dialog footer form head header iframe input map menu nav noscript object script search "
    "select style svg template textarea title video".split()
)
#: Words in a class, id or role that mark a part of the page around the article.
AROUND = set(
    "ad ads adsense advert advertisement adverts adbox banner breadcrumb breadcrumbs byline captcha comment commentlist comments consent "
    "contentinfo cookie cookies copyright dialog disqus discussion footer gdpr header masthead menu menubar modal nav navbar navigation "
    "newsletter notice notices notification overlay pager pagination paywall popup promo promotion recommended related replies reply "
    "respond responses search share sharing sidebar signup skip social sponsor sponsored subscribe subscription tags toolbar widget".split()
)
#: Those that tell a reader's comment from an article, where both are ``article`` elements.
COMMENTS = set("comment comments discussion replies reply response responses".split())
#: First words of a class that says what the page has elsewhere, as in ``has-sidebar``.
HAS = set("has no with without".split())
#: Start tags that end an open element, and the elements beyond which they do not reach.
ENDS = {
    "li": ({"li"}, {"ul", "ol", "menu", "dir"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr", "td", "th"}, {"table"}),
    "td": ({"td", "th"}, {"table", "tr"}),
    "th": ({"td", "th"}, {"table", "tr"}),
    "option": ({"option"}, {"select", "datalist"}),
}
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
NOT_P = BLOCKS - {"p"}
#: An ``article`` element counts so many times its points.
ARTICLE = 3
_WORD = re.compile(r"[a-z]+")
_CAMEL = re.compile(r"(?<=[a-z])(?=[A-Z])")


def is_around(marks: str, tag: str) -> bool:
    """Whether a class, id or role marks a part of the page that does not belong to the article."""
    words = COMMENTS if tag in ("article", "main") else AROUND
    for mark in marks.split():
        found = _WORD.findall(_CAMEL.sub(" ", mark).lower())
        if found and found[0] not in HAS and not words.isdisjoint(found):
            return True
    return False


class Element:
    """A block-level element: what is inside it, and how much of that is linked."""

    __slots__ = ("characters", "linked", "marked", "out", "parent", "points", "tag")

    def __init__(self, tag: str, parent: Element | None, out: bool, marked: str) -> None:
        self.tag, self.parent, self.out, self.marked = tag, parent, out, marked
        self.points = 0.0
        self.characters = self.linked = 0

    def score(self) -> float:
        points = self.points * (ARTICLE if self.tag == "article" else 1)
        return points * (1 - self.linked / max(self.characters, 1))


class Page(HTMLParser):
    """The blocks of text of a page in order, each with the element that it stands in."""

    def __init__(self, html: str) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[tuple[Element, str, int]] = []
        self.elements = [Element("html", None, False, "")]
        #: Open elements: their tag, and the block that was open around them.
        self.open: list[tuple[str, Element]] = []
        self.at = self.elements[0]
        self.text: list[str] = []
        self.links = self.linked = 0
        self.feed(html)
        self.close()
        self._end_block()

    def _end_block(self) -> None:
        if self.text:
            text = " ".join("".join(self.text).split())
            if text:
                self.blocks.append((self.at, text, min(self.linked, len(text))))
            self.text, self.linked = [], 0

    def _close_to(self, i: int) -> None:
        """Close the open elements from number ``i`` on."""
        for tag, _ in self.open[i:]:
            self.links -= tag == "a"
            if tag in BLOCKS:
                self._end_block()
        self.at = self.open[i][1]
        del self.open[i:]

    def _close_open(self, tags: set[str], limits: set[str]) -> None:
        """Close the outermost open element with one of ``tags`` inside the last of ``limits``."""
        found = None
        for i in range(len(self.open) - 1, -1, -1):
            if self.open[i][0] in tags:
                found = i
            elif self.open[i][0] in limits:
                break
        if found is not None:
            self._close_to(found)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self.text.append(" ")
        if tag in VOID:
            if tag == "hr":
                self._end_block()
            return
        if tag in BLOCKS:
            self._close_open({"p"}, NOT_P)
            self._close_open(*ENDS.get(tag, ({tag} & HEADINGS, BLOCKS)))
            self._end_block()
        if tag == "body":
            # Whatever an unfinished head left open ends here.
            self._close_open({"head"}, {"html"})
        self.open.append((tag, self.at))
        self.links += tag == "a"
        marks = " ".join(v for k, v in attrs if v and k in ("class", "id", "role"))
        out = self.at.out or tag in LEFT_OUT or any(k == "hidden" or (k == "aria-hidden" and v == "true") for k, v in attrs)
        if marks and not out and tag not in ("html", "body"):
            out = is_around(marks, tag)
        if tag in BLOCKS or out != self.at.out:
            self.at = Element(tag, self.at, out, marks)
            self.elements.append(self.at)

    def handle_endtag(self, tag: str) -> None:
        for i in range(len(self.open) - 1, -1, -1):
            if self.open[i][0] == tag:
                self._close_to(i)
                return
            if tag not in BLOCKS and tag not in LEFT_OUT and self.open[i][0] in BLOCKS:
                return  # An end tag inside a line of text does not end the blocks around it.

    def handle_data(self, data: str) -> None:
        if not self.at.out:
            self.text.append(data)
            if self.links:
                self.linked += len(data)


def _inside(element: Element | None, outer: set[Element]) -> bool:
    while element is not None:
        if element in outer:
            return True
        element = element.parent
    return False


def _score(blocks: list[tuple[Element, str, int]]) -> None:
    """Pass the points of every paragraph to the elements around it."""
    for element, text, linked in blocks:
        points = 0.0 if element.tag in HEADINGS else min(len(text) / 100, 3) + text.count(",") + text.count("，") + text.count("、")
        # A paragraph is no container; one without an element of its own stands in its container.
        around = element.parent if element.tag in ("p", "pre", "li", "td") and element.parent else element
        share = 1
        inner: Element | None = element
        while inner is not None:
            inner.characters += len(text)
            inner.linked += linked
            inner = inner.parent
        while around is not None:
            around.points += points / share
            share += 1
            around = around.parent


def _beside(best: Element, elements: list[Element]) -> Iterator[Element]:
    """The elements next to the best one that belong to the article as well."""
    least = max(1.0, best.score() / 5)
    for element in elements:
        if element.parent is not best.parent or element.out or not element.characters:
            continue
        few_links = element.linked < element.characters / 4
        like_it = element.tag == best.tag and element.marked == best.marked and element.score() >= least
        if few_links and (like_it or element.tag in ("h1", "p", "pre", "blockquote")):
            yield element


def main_text(html: str) -> str:
    """The article of a page: its blocks in page order, with an empty line between two."""
    page = Page(html)
    blocks = [b for b in page.blocks if not b[0].out]
    if not blocks:
        return ""
    _score(blocks)
    paragraphs = ("p", "pre", "li", "td", *HEADINGS)
    containers = [e for e in page.elements if not e.out and e.characters and e.tag not in paragraphs] or page.elements[:1]
    best = max(containers, key=Element.score)
    chosen = {best, *(_beside(best, page.elements) if best.parent else ())}
    # Lists of links inside the article are menus.
    menus = {e for e in page.elements if e.tag in ("ul", "ol", "div", "table") and e is not best and e.linked > 0.8 * max(e.characters, 1)}
    return "\n\n".join(text for element, text, _ in blocks if _inside(element, chosen) and not _inside(element, menus))


def page_text(html: Column | str) -> Column:
    """The main text of each page; empty for a null or empty page, and for one without an article.

    Character references are decoded, and white space within a block becomes one space.
    """

    @F.arrow_udf("string")
    def texts(column: pa.Array) -> pa.Array:
        return pa.array([main_text(page) for run in slices(column) for page in run], pa.string())

    return texts(html)
