"""The main text of a web page by text density.

The page is read as a stream of parser events and laid out in lines, one per
block element. Content has much text for few tags: the text-to-tag ratio of
every line is smoothed with a Gaussian, so that short lines inside an article
share their neighbours' density, and lines above a threshold form the content
regions. Ratios alone cannot tell an article from a long footer or advert
beside it, so lines inside elements that HTML, their role or their class name
mark as page furniture have no density, and the regions are completed to all
lines of the nearest article, or else the nearest element, that encloses them.

Class names and forms also mark wrappers of whole pages. Such a mark does not
count where the page would have next to no text without the element. A name
that only contains a word for furniture ("share-price") does not count inside
an article either, unless the element has few characters for its tags.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
_INLINE = {"a", "abbr", "acronym", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins",
           "kbd", "label", "mark", "q", "rp", "rt", "ruby", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u",
           "var", "wbr"}
#: Elements whose text is never shown as such, or never part of an article.
_HIDDEN = {"script", "style", "template", "noscript", "title", "head", "svg", "iframe", "object", "canvas", "select", "textarea"}
#: Elements that leave the head open; anything else starts the body, with or without tags for it.
_IN_HEAD = {"base", "basefont", "bgsound", "head", "html", "link", "meta", "noframes", "noscript", "script", "style", "template", "title"}
_FURNITURE = {"nav", "footer", "aside", "button", "dialog", "menu"}
_FURNITURE_ROLES = {"navigation", "banner", "contentinfo", "complementary", "search", "dialog", "alert", "alertdialog", "menu", "menubar"}
#: Words in class names and ids that mark page furniture, and words that such names combine with them.
_FURNITURE_WORDS = set("ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus footer "
                       "gdpr masthead menu modal nav navbar navigation newsletter notice notices popup promo promos promotion related replies respond share "
                       "sharing sidebar social sponsor sponsored subscribe toolbar widget".split())
_LAYOUT_WORDS = set("area article articles bar block body bottom box button buttons col column container content form group header icon icons inline inner "
                    "item items left link links list main media message outer page panel posts right row section signup site slot stories text thread "
                    "title top unit wrap wrapper".split())
#: Parts of names that tell what a layout has or lacks, or that a page builder gives to every block.
_LAYOUT_NAMES = re.compile(r"(?<![^\s_-])(?:(?:no|has|with|without)[_-]+[^\s_-]+|elementor[_-]widget)(?![^\s_-])", re.I)
_PARAGRAPH_ENDS = {"address", "article", "aside", "blockquote", "div", "dl", "fieldset", "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6",
                   "header", "hr", "main", "nav", "ol", "p", "pre", "section", "table", "ul"}
_ARTICLE = {"article", "main", "body", "html"}
#: Elements whose start ends an open one of the second kind, as far as the nearest one of the third.
_ENDS_OPEN = {"li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}), "tr": ({"tr"}, {"table"}),
              "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}), "option": ({"option"}, {"select", "datalist"})}
_SPACE = re.compile(r"\s+")


def _named_furniture(names: str) -> str:
    """``sure`` if a class name or id marks page furniture, ``maybe`` if one only contains a word for it, else empty."""
    found = ""
    for name in _LAYOUT_NAMES.sub("", names).lower().split():
        words = {w for w in re.split(r"[_\W\d]+", name) if w}
        if words & _FURNITURE_WORDS:
            if words <= _FURNITURE_WORDS | _LAYOUT_WORDS:
                return "sure"
            found = "maybe"
    return found


class _Element:
    """An element of the page; one with a larger ``number`` starts later, so parents come first."""

    __slots__ = ("number", "tag", "parent", "block", "article", "hidden", "furniture", "mark")

    def __init__(self, number: int, tag: str, parent: _Element | None) -> None:
        self.number, self.tag, self.parent = number, tag, parent
        #: Nearest element, itself included, that is neither inline nor a paragraph.
        self.block = parent.block if parent and (tag in _INLINE or tag == "p") else self
        #: Nearest article or main element, itself included.
        self.article = self if tag in ("article", "main") else parent and parent.article
        self.hidden, self.furniture = (parent.hidden, parent.furniture) if parent else (False, False)
        #: What only the element's own name, or being a form, says about it: ``sure``, ``maybe`` or nothing.
        self.mark = ""


class _Lines(HTMLParser):
    """Collects ``[text parts, tags, element]`` for every block of a page."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.elements = [_Element(0, "", None)]
        self.open = self.elements[:]
        self.count: Counter[str] = Counter()
        self.lines: list[list] = []
        self.new_line()

    def new_line(self) -> None:
        if not self.lines or self.lines[-1][0]:
            self.lines.append([[], 0, self.elements[0]])

    def _close(self, at: int) -> None:
        """End the open element at ``at`` with all that is open inside it."""
        self.count.subtract(e.tag for e in self.open[at:])
        del self.open[at:]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in _IN_HEAD:
            self._close_head(tag == "body")
        if tag in _PARAGRAPH_ENDS or tag in _ENDS_OPEN:
            self._close_open({"p"}, None)
        if tag in _ENDS_OPEN:
            self._close_open(*_ENDS_OPEN[tag])
        if tag not in _INLINE:
            self.new_line()
        self.lines[-1][1] += 1
        if tag == "br" and self.lines[-1][0]:
            self.lines[-1][0].append(" ")
        if tag in _VOID:
            return
        parent = self.open[-1]
        element = _Element(len(self.elements), tag, parent)
        values = {k: v or "" for k, v in attrs}
        if tag == "main":
            element.furniture = False
        elif tag not in _ARTICLE and not element.hidden and not element.furniture:
            role = values.get("role", "").lower()
            element.furniture = tag in _FURNITURE or tag == "header" and not parent.article or role in _FURNITURE_ROLES
            element.mark = "sure" if tag == "form" or role == "form" else _named_furniture(f"{values.get('class', '')} {values.get('id', '')}")
        element.hidden = element.hidden or tag in _HIDDEN or "hidden" in values
        self.elements.append(element)
        self.open.append(element)
        self.count[tag] += 1

    def _close_head(self, body: bool) -> None:
        """Content starts: an open head ends without its tag. Only ``body`` also ends what was left open in the head."""
        for at in range(1, min(3, len(self.open))):
            if self.open[at].tag == "head" and (body or at == len(self.open) - 1):
                self._close(at)
                return

    def _close_open(self, tags: set[str], within: set[str] | None) -> None:
        """End an open element of ``tags`` without its tag; it is looked for up to one of ``within``, or inside inline elements only."""
        if not any(self.count[t] for t in tags):
            return
        for at in range(len(self.open) - 1, 0, -1):
            tag = self.open[at].tag
            if tag in tags:
                self._close(at)
                return
            if tag in within if within else tag not in _INLINE:
                return

    def handle_endtag(self, tag: str) -> None:
        if tag not in _INLINE:
            self.new_line()
        self.lines[-1][1] += 1
        if self.count[tag] > 0:
            self._close(next(at for at in range(len(self.open) - 1, 0, -1) if self.open[at].tag == tag))

    def handle_data(self, data: str) -> None:
        if not data.isspace():
            self._close_head(False)
        element = self.open[-1]
        if element.hidden:
            return
        line = self.lines[-1]
        if not line[0]:
            line[2] = element
        line[0].append(data)


def density(lengths: np.ndarray, tags: np.ndarray, sigma: float) -> np.ndarray:
    """Text-to-tag ratio of each line, smoothed over its neighbours."""
    reach = int(3 * sigma)
    kernel = np.exp(-0.5 * (np.arange(-reach, reach + 1) / sigma) ** 2)
    ratio = np.pad(lengths / np.maximum(tags, 1), reach, mode="edge")
    return np.convolve(ratio, kernel / kernel.sum(), "valid")


def _totals(elements: list[_Element], own: np.ndarray) -> np.ndarray:
    """Sums over each element and all inside it, from those of its own lines."""
    totals = own.copy()
    for element in reversed(elements[1:]):
        totals[element.parent.number] += totals[element.number]
    return totals


def _barred(elements: list[_Element], at: np.ndarray, lengths: np.ndarray, tags: np.ndarray) -> np.ndarray:
    """Which lines are page furniture, once marks that do not count are lifted. ``at`` has the number of each line's element."""
    furniture = np.array([e.furniture for e in elements])
    marked = np.array([bool(e.mark) for e in elements])
    if not marked.any():
        return furniture[at]
    sums = lambda values: _totals(elements, np.bincount(at, values * ~furniture[at], len(elements)))
    held, tagged = sums(lengths), sums(tags)
    for e in elements:
        if e.mark == "maybe" and e.article:
            within, around = held[e.number] / max(1, tagged[e.number]), held[e.article.number] / max(1, tagged[e.article.number])
            marked[e.number] = 2 * within < around
    #: Elements that no mark around them reaches.
    freed = np.array([e.tag == "main" for e in elements])

    def barred_elements() -> np.ndarray:
        barred = furniture.copy()
        for e in elements[1:]:
            barred[e.number] |= marked[e.number] or barred[e.parent.number] and not freed[e.number]
        return barred

    in_article = np.array([elements[n].article is not None for n in at])
    barred = barred_elements()[at]
    # From the outermost on: a wrapper of the page has over half of its text and leaves little outside.
    # An article lifts the marks around it if it is longer than all text without marks.
    for e in elements:
        n, is_article = e.number, e.article is e
        if not held[n] or not (is_article or marked[n] and 2 * held[n] > held[0]):
            continue
        free = lengths[~barred].sum()
        if (in_article & ~barred).any():
            break
        if held[n] > (free if is_article else 4 * free):
            freed[n] |= is_article
            marked[n] = False
            barred = barred_elements()[at]
    return furniture[at] if barred.all() else barred


def extract(html: str, sigma: float = 1.0) -> str:
    """The main text of one page, a line per block; empty if there is none."""
    parser = _Lines()
    parser.feed(html)
    parser.close()
    lines = [(text, *rest) for parts, *rest in parser.lines if (text := _SPACE.sub(" ", "".join(parts)).strip())]
    if not lines:
        return ""
    texts, tags, own = zip(*lines)
    at = np.array([e.number for e in own])
    lengths, tags = np.array([len(text) for text in texts]), np.array(tags)
    barred = _barred(parser.elements, at, lengths, tags)
    if barred.all():
        return ""
    lengths = lengths * ~barred
    smooth = density(lengths, tags, sigma)
    content = (smooth >= np.std(smooth)) & ~barred
    if not content.any():
        content = ~barred
    regions = np.flatnonzero(content)
    # Dense text beside the articles does not count if they hold over half of it all.
    in_articles = [i for i in regions if own[i].article]
    if 2 * lengths[in_articles].sum() > lengths[regions].sum():
        regions = in_articles
    # Of the elements that hold all regions, the innermost one starts last.
    holding = _totals(parser.elements, np.bincount(at[regions], minlength=len(parser.elements)))
    around = parser.elements[np.flatnonzero(holding == len(regions))[-1]].block
    main = around.article or around
    within = np.zeros(len(parser.elements), bool)
    for e in parser.elements:
        within[e.number] = e is main or e.parent is not None and within[e.parent.number]
    return "\n".join(text for text, n, out in zip(texts, at, barred) if not out and within[n])


def main_texts(pages: DataFrame, id_column: str = "page_id", url_column: str = "url", html_column: str = "html") -> DataFrame:
    """``(id, url, text, n_chars)`` for every row of ``pages``; null or textless html gives an empty text.

    White space inside a block becomes one space, blocks are joined by line
    feeds. Repeated rows each give a row; other columns are ignored.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = [extract(h) if h else "" for h in batch["html"]]
            yield pd.DataFrame({"id": batch["id"], "url": batch["url"], "text": texts, "n_chars": [len(t) for t in texts]})

    id_type = pages.schema[id_column].dataType.simpleString()
    rows = pages.select(F.col(id_column).alias("id"), F.col(url_column).alias("url"), F.col(html_column).alias("html"))
    return rows.mapInPandas(run, f"id {id_type}, url string, text string, n_chars long").withColumnsRenamed({"id": id_column, "url": url_column})
