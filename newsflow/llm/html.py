"""Main text of web pages by scoring the element tree.

Each paragraph gives points for its length and its commas to its ancestors, less the
higher they are; a container's points are discounted by the share of its text inside
links.  The best container is the article, with all that an article element around it
holds, or else with every part beside it that has paragraphs, and with headings.  Menus,
adverts, forms, comments and the like are left out by element, role, class and id, unless
such an element turns out to hold the article itself.

Points, lengths and marks are summed in one pass up the tree and decided in one pass down,
so time grows with the length of a page, however deep its elements are nested.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Elements without content of their own.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose text is never the article's.
DROPPED = frozenset(
    "head script style noscript template nav footer aside button select textarea "
    "iframe object svg canvas audio video dialog menu".split()
)
#: Elements that stay within a line of text.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q "
    "s samp small span strike strong sub sup time tt u var wbr".split()
)
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
ROOTS = frozenset("html body article main".split())
#: Words of a class, id or role that mark what is around an article.
AROUND = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment "
    "comments consent cookie cookies disqus footer header login masthead menu modal "
    "nav navbar navigation newsletter notice notices notification outbrain pager pagination "
    "popup promo promoted promotion recommended related replies respond search share sharing "
    "sidebar signup social sponsor sponsored subscribe subscription taboola toolbar widget "
    "complementary contentinfo alert dialog".split()
)
#: Words of a class that mark what is around an article whatever stands beside them.
SURE = frozenset(
    "advert adverts advertisement advertising breadcrumb breadcrumbs comments cookies disqus footer "
    "masthead navbar newsletter outbrain sidebar taboola".split()
)
#: Words that say nothing of what an element is about, as in "related-posts"; so do those of one or two letters.
PARTS = frozenset(
    "area articles bar block body bottom box button buttons card container content div entry foot form global head icons "
    "inline inner item items label left line link links list main more native news outer page panel post posts primary "
    "right row secondary section site slot sticky stories thread title top unit wrap wrapper".split()
)
#: Words that mark what readers wrote, even on an article element.
READERS = frozenset("comment comments disqus replies reply respond".split())
#: Words that make a class tell a state of the page, as in "no-sidebar" or "comments-open".
STATES = frozenset("no has with without open closed enabled disabled".split())
#: What an open element of the first name is closed by, as its end tag may be missing.
CLOSED_BY = {
    "li": frozenset(["li"]), "dt": frozenset(["dt", "dd"]), "dd": frozenset(["dt", "dd"]),
    "tr": frozenset(["tr"]), "td": frozenset(["td", "th", "tr"]), "th": frozenset(["td", "th", "tr"]),
    "option": frozenset(["option"]), "head": frozenset(["body"]),
}
WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
COMMAS = re.compile("[,،、，]")
COPYRIGHT = re.compile(r"(?i)\s*(?:©|\(c\)|copyright\b)")
#: Elements that are a paragraph and no container of one.
PARAGRAPHS = frozenset(["p", "pre", "li", "td", "th", "blockquote", *HEADINGS])


class Element:
    """An element with sums over its blocks of text, and over the marked elements inside it."""

    __slots__ = (
        "tag", "parent", "dropped", "around", "heading", "in_article", "readers", "lead",
        "own", "below", "total", "chars", "link_chars", "told", "leads", "inner_leads", "heaviest", "kept",
    )

    def __init__(self, tag: str, parent: Element | None, dropped: bool = False, around: bool = False, readers: bool = False):
        self.tag, self.parent, self.dropped, self.around = tag, parent, dropped, around
        self.heading = tag in HEADINGS or bool(parent and parent.heading)
        self.in_article = tag in ("article", "main") or bool(parent and parent.in_article)
        self.readers = readers or bool(parent and parent.readers)
        #: Whether it belongs to an article element or the page's heading.
        self.lead = not self.readers and (tag in ("article", "main", "h1") or bool(parent and parent.lead))
        self.own = self.below = self.total = 0.0
        self.chars = self.link_chars = self.leads = self.inner_leads = 0
        self.told = self.kept = False
        self.heaviest: Element | None = None

    def up(self) -> Iterator[Element]:
        e = self
        while e:
            yield e
            e = e.parent

    def score(self) -> float:
        """Points of the paragraphs inside, halved with each level, less the share of links."""
        points = self.below + (0 if self.tag in PARAGRAPHS else self.own)
        return points * (1 - self.link_chars / max(1, self.chars))


class Page(HTMLParser):
    """The page's blocks of text, each with the element that holds it."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.top = self.here = Element("", None)
        self.elements = [self.top]  # parents before their children
        self.open: Counter[str] = Counter()
        self.blocks: list[tuple[Element, str, int]] = []
        self.text: list[str] = []
        self.links = self.link_chars = 0
        self.feed(html)
        self.close()
        self._end_block()

    def _end_block(self) -> None:
        if self.text:
            text = " ".join("".join(self.text).split())
            if text:
                self.blocks.append((self.here, text, self.link_chars))
            self.text, self.link_chars = [], 0

    def _leave(self) -> None:
        self._end_block()
        if self.here.parent:
            self.open[self.here.tag] -= 1
            self.here = self.here.parent

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self.text.append(" ")
        elif tag == "a":
            self.links += 1
        hidden, (around, readers) = self._hidden(tag, attrs), self._around(tag, attrs)
        if tag in INLINE and not (hidden or around) or tag in VOID and tag != "hr":
            return
        self._end_block()
        if tag == "hr":
            return
        if self.here.tag == "p" or tag in CLOSED_BY.get(self.here.tag, ()):
            self._leave()
            if tag == "tr" and self.here.tag == "tr":
                self._leave()
        self.links = 0 if tag != "a" else self.links
        dropped = self.here.dropped or tag in DROPPED or hidden
        if tag == "header":  # a page's header goes; an article's own holds its headline
            dropped = self.here.dropped or not self.here.in_article
            around = False
        self.here = Element(tag, self.here, dropped, around, readers)
        self.elements.append(self.here)
        self.open[tag] += 1

    def _around(self, tag: str, attrs: list[tuple[str, str | None]]) -> tuple[bool, bool]:
        """Whether an element is marked as standing around the article, and as written by readers.

        One telling word is enough for the surest marks outside an article element; all
        others count only if the rest of the class says nothing else.
        """
        if tag in ROOTS and tag != "article" or tag in HEADINGS:
            return False, False
        marks = READERS if tag == "article" else AROUND
        for name, value in attrs:
            if name in ("class", "id", "role") and value:
                for part in value.split():
                    words = {w.lower() for w in WORDS.findall(part)}
                    if marks.isdisjoint(words) or not STATES.isdisjoint(words):
                        continue
                    if all(len(w) < 3 or w in AROUND or w in PARTS for w in words) or not (self.here.in_article or SURE.isdisjoint(words)):
                        return True, not READERS.isdisjoint(words)
        return tag == "form", False

    def _hidden(self, tag: str, attrs: list[tuple[str, str | None]]) -> bool:
        if tag in ROOTS or tag in HEADINGS:
            return False
        for name, value in attrs:
            if name == "hidden" or name == "aria-hidden" and value == "true" or name == "style" and re.search(r"display\s*:\s*none", value or ""):
                return True
        return False

    def handle_endtag(self, tag: str) -> None:
        if tag == "a":
            self.links = max(0, self.links - 1)
        if tag in VOID:
            return
        if self.here.tag == tag or tag not in INLINE and self.open[tag] > 0:
            while self.here.tag != tag:
                self._leave()
            self._leave()

    def handle_data(self, data: str) -> None:
        if not self.here.dropped:
            self.text.append(data)
            if self.links:
                self.link_chars += len(data)


def _points(holder: Element, text: str, link_chars: int) -> float:
    points = (1 + len(COMMAS.findall(text)) + min(len(text) / 100, 3)) * (1 - min(1, link_chars / len(text)))
    return points * (0.25 if holder.heading else 1)


def _add_up(page: Page) -> None:
    """Sum the blocks of every element, from the innermost out."""
    for holder, text, link_chars in page.blocks:
        points = _points(holder, text, link_chars)
        holder.own += points
        holder.total += points
        holder.chars += len(text)
        holder.link_chars += link_chars
        holder.told |= not holder.heading
        holder.leads += holder.lead
    for e in reversed(page.elements):
        if up := e.parent:
            up.below += e.own + e.below / 2
            up.total += e.total
            up.chars += e.chars
            up.link_chars += e.link_chars
            up.told |= e.told
            up.leads += e.leads
            up.inner_leads += e.leads if e.around else e.inner_leads
            marked = e if e.around else e.heaviest
            if marked and (not up.heaviest or marked.total >= up.heaviest.total):
                up.heaviest = marked


def _free_article(top: Element) -> None:
    """Clear the marks of elements that hold the article instead of standing around it.

    Such an element has most of the points and the only article element or main heading,
    or nearly all points.
    """
    free_leads, marked = top.leads - top.inner_leads, top.heaviest
    while marked and marked.total > (0.5 if marked.leads and not free_leads else 0.95) * top.total:
        marked.around = False
        free_leads += marked.leads - marked.inner_leads
        marked = marked.heaviest


def _best(blocks: list[tuple[Element, str, int]]) -> Element:
    """The element with the highest score; of equal ones the first and innermost."""
    seen: dict[Element, None] = {}
    for holder, _, _ in blocks:
        for e in holder.up():
            if e in seen:
                break
            seen[e] = None
    return max((e for e in seen if e.tag not in PARAGRAPHS or e.below), key=Element.score)


def main_text(html: str | None) -> str:
    """The article's blocks, in page order, with one empty line between them; "" if there is none."""
    if not html:
        return ""
    page = Page(html)
    _add_up(page)
    _free_article(page.top)
    for e in page.elements:  # what is around the article is no part of any sum from here on
        e.dropped |= e.around or bool(e.parent and e.parent.dropped)
        e.own = e.below = e.total = 0.0
        e.chars = e.link_chars = 0
        e.told = False
    page.blocks = [b for b in page.blocks if not b[0].dropped]
    if not page.blocks:
        return ""
    _add_up(page)
    best = _best(page.blocks)
    article = next((e for e in best.up() if e.tag in ("article", "main")), None)
    best = article or best
    while best.parent and best.parent.tag in ("article", "main"):
        best = best.parent  # what an article element holds belongs together
    least = max(2.0, 0.2 * best.score())
    # Without an article element, its parts may stand at any depth beside the best one.
    above = set(best.up()) - {best}
    beside = {best.parent} if article else above
    headed = passed = False
    for e in page.elements:
        if e is best:
            e.kept = passed = True
        elif e.parent and e.parent.kept:
            e.kept = True
        elif e.parent in beside and e not in above and e.chars and e.link_chars < 0.25 * e.chars:
            # A paragraph beside an article element belongs to it between a heading and the article.
            e.kept = e.heading or e.score() >= least or (e.tag == "p" and headed and not passed if article else e.told)
            headed |= e.heading
    kept = [(holder, text) for holder, text, _ in page.blocks if holder.kept]
    while len(kept) > 1 and not kept[-1][0].in_article and COPYRIGHT.match(kept[-1][1]):
        kept.pop()
    return "\n\n".join(text for _, text in kept)


def extract(pages: DataFrame, html: str = "html") -> DataFrame:
    """``pages`` with ``text`` in place of its html column.

    Null, empty or article-free pages get an empty text.  A column already named
    ``text`` is replaced.
    """
    keep = [c for c in pages.columns if c not in (html, "text")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 256):  # few pages at a time as Python strings
                part = batch.slice(at, 256)
                texts = pa.array([main_text(x) for x in part.column(len(keep)).to_pylist()], pa.string())
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], texts], [*keep, "text"])

    chosen = pages.select(*(F.col(f"`{c}`") for c in keep), F.col(f"`{html}`"))
    kinds = ", ".join(f"`{c}` {chosen.schema[c].dataType.simpleString()}" for c in keep)
    return chosen.mapInArrow(run, f"{kinds}, text string" if keep else "text string")
