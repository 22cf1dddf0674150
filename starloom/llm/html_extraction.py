"""The main text of web pages.

A page is read as a stream of parser events and cut into lines, one for each
block of text.  Main content has much text and few tags per line, so each line
gets a ratio of text to tags.  The ratios are smoothed with a Gaussian and
compared with a threshold, which splits the lines into content and clutter.
Content lines select the regions they are in, so that a short paragraph or a
heading stays with the article around it.

Elements that hold clutter by their meaning (menus, forms, adverts, reader
comments and so on) are never part of a region.  With text of their own they
end one, unless they stand between blocks of one article or container.  An
element that looks like clutter but holds the page's text is a wrapper, and its
lines are judged like all others.

Names such as "header" or "related" can mean clutter or a part of the text.
Inside an article, elements named so are in doubt: they stay if they hold the
heading, or if their own ratio of text to tags is that of running text.
"""

from __future__ import annotations

import re
from collections import Counter
from html.parser import HTMLParser
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

_VOID = set("area base br col embed hr img input link meta param source track wbr".split())
_INLINE = set(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt ruby s samp small span"
    " strike strong sub sup time tt u var wbr img br".split()
)
#: Elements without text to read.
_SILENT = set("head title script style noscript template iframe object svg canvas audio video button select option textarea".split())
#: Elements that wrap a page's text, whatever their class says.
_WRAPPERS = {"html", "body", "main", "article"}
#: Elements whose text is not an article's, unless they wrap the page.
_CLUTTER = set("nav header footer aside form dialog menu".split())
#: Words in a class, id or role that mark clutter.
_CLUTTER_NAMES = re.compile(
    r"(?:^|(?<=[\s_-]))(ads?|advert\w*|banner|sponsor\w*|promo\w*|side-?bar|nav|navigation|navbar|menu|breadcrumbs?|header"
    r"|masthead|footer|comments?|disqus|respond|repl(?:y|ies)|cookies?|consent|notices?|alert|popup|modal|newsletter|subscribe"
    r"|share|sharing|social|related|recommended|widget|search|login|contentinfo|complementary)(?=$|[\s_-])",
    re.IGNORECASE,
)
#: Words that mark clutter outside of an article and nothing certain inside.
_DOUBTFUL_NAMES = re.compile(r"header|masthead|related|recommended|widget|alert", re.IGNORECASE)
_HEADINGS = {"h1", "h2", "h3"}
_CONTENT = {"article", "main"}
_BLOCKS = frozenset("article main section div td li blockquote body".split())
_SPACES = re.compile(r"\s+")
#: Characters a tag from which a line is running text, however long other lines are.
_RUNNING_TEXT = 30


class _Line(NamedTuple):
    """A block of text; elements are named by their number, 0 is none."""

    text: str
    tags: int  # since the line before, at least 1
    plain: int  # characters outside of links
    container: int
    content: int  # the innermost article or main element
    clutter: int  # the innermost element of clutter
    doubt: int  # the outermost element in doubt

    @property
    def ratio(self) -> float:
        return self.plain / self.tags


class _Lines(HTMLParser):
    """Collects the page's lines, those in clutter too."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, bool, bool, bool]] = []
        self.elements = self.silent = self.links = self.tags = self.linked = 0
        self.containers, self.content, self.clutter = [0], [0], [0]
        self.around: dict[int, int] = {}  # the clutter element around each
        self.doubts = [0]
        self.beside: dict[int, tuple[int, int]] = {}  # the container and article around each element in doubt
        self.headed: set[int] = set()  # elements in doubt that hold a heading
        self.named = Counter()  # open elements by name
        self.parts: list[str] = []
        self.lines: list[_Line] = []

    def handle_starttag(self, tag, attrs):
        if tag not in _INLINE:
            self.end_line()
        self.tags += not self.silent
        if tag == "br":
            self.parts.append(" ")
        if tag in _VOID:
            return
        if tag == "body":
            self._close("head")
        if tag == "p":  # a paragraph ends where the next begins
            self._close("p", until=_BLOCKS)
        hides = self._hides(tag, attrs)
        doubted = hides and self._is_doubtful(tag, attrs)
        hides = hides and not doubted
        silent = tag in _SILENT or (hides and tag in _INLINE)
        self.open.append((tag, silent, hides, doubted))
        self.named[tag] += 1
        self.elements += 1
        if hides:
            self.around[self.elements] = self.clutter[-1]
        if doubted:
            self.beside[self.elements] = self.containers[-1], self.content[-1]
        if tag in _HEADINGS:
            self.headed.update(self.doubts[1:2])
        self.silent += silent
        self.links += tag == "a"
        for stack in self._stacks(tag, hides, doubted):
            stack.append(self.elements)

    def handle_endtag(self, tag):
        if tag not in _INLINE:
            self.end_line()
        self.tags += not self.silent
        self._close(tag)

    def handle_data(self, data):
        if not self.silent:
            self.parts.append(data)
            if self.links:
                self.linked += len(data)

    def parse_marked_section(self, i, report=1):
        try:
            return super().parse_marked_section(i, report)
        except AssertionError:  # not a section; browsers take it for a comment
            return self.parse_bogus_comment(i)

    def _hides(self, tag, attrs) -> bool:
        if tag in _WRAPPERS and not (tag == "article" and self.clutter[-1]):  # a reader's comment can be an article
            return False
        # An article's own header holds its title.
        return (
            self._is_invisible(attrs)
            or (tag not in _INLINE and bool(self._clutter_names(attrs)))  # inside a line, names tell how words look
            or (tag in _CLUTTER and not (tag == "header" and self.content[-1]))
        )

    def _is_doubtful(self, tag, attrs) -> bool:
        """Whether what looks like clutter can be a part of the text around it."""
        if self.clutter[-1] or self._is_invisible(attrs) or tag in _CLUTTER - {"header"}:
            return False
        if not self.content[-1]:  # outside of articles, only the header of a text
            return tag == "header" and any(name in _BLOCKS and name not in _WRAPPERS for name, *_ in self.open)
        return all(_DOUBTFUL_NAMES.fullmatch(name) for name in self._clutter_names(attrs))

    @staticmethod
    def _is_invisible(attrs) -> bool:
        named = {name: value or "" for name, value in attrs}
        hidden = "hidden" in named or named.get("aria-hidden") == "true"
        return hidden or re.search(r"display\s*:\s*none", named.get("style", "")) is not None

    @staticmethod
    def _clutter_names(attrs) -> list[str]:
        values = " ".join(value or "" for name, value in attrs if name in ("class", "id", "role"))
        return _CLUTTER_NAMES.findall(values)

    def _stacks(self, tag, hides, doubted):
        stacks = (self.containers, tag in _BLOCKS), (self.content, tag in _CONTENT), (self.clutter, hides), (self.doubts, doubted)
        return [stack for stack, holds in stacks if holds]

    def _close(self, tag, until=frozenset()):
        if not self.named[tag]:
            return
        for at in range(len(self.open) - 1, -1, -1):
            if self.open[at][0] == tag:
                for name, silent, hides, doubted in reversed(self.open[at:]):
                    self.named[name] -= 1
                    self.silent -= silent
                    self.links -= name == "a"
                    for stack in self._stacks(name, hides, doubted):
                        stack.pop()
                del self.open[at:]
                return
            if self.open[at][0] in until:
                return

    def end_line(self):
        text = _SPACES.sub(" ", "".join(self.parts)).strip()
        if text:
            plain = max(0, len(text) - self.linked)
            places = self.containers[-1], self.content[-1], self.clutter[-1], self.doubts[min(1, len(self.doubts) - 1)]
            self.lines.append(_Line(text, max(1, self.tags), plain, *places))
            self.tags = 0
        self.parts.clear()
        self.linked = 0


def _wrappers(lines: list[_Line], around: dict[int, int]) -> set[int]:
    """0 and the elements that look like clutter but wrap the page's text.

    They hold several lines and more text than all that is outside of clutter.
    Text in clutter further inside does not count as theirs.
    """
    sizes, counts = Counter(), Counter(line.clutter for line in lines)
    for line in lines:
        sizes[line.clutter] += line.plain
    wrapper = max((element for element in sizes if counts[element] > 1), key=sizes.get, default=0)
    found = {0}
    if sizes[wrapper] > sizes[0]:
        while wrapper:  # what is around a wrapper wraps the page too
            found.add(wrapper)
            wrapper = around[wrapper]
    return found


def _in_regions(lines: list[_Line], shown: set[int]) -> tuple[list[tuple[int, _Line]], dict[int, int]]:
    """The lines outside of clutter and doubt, each with its region, and the region of each container.

    An article is one region.  Elsewhere clutter and articles part regions, but
    never lines of the same container.
    """
    found, parts, of_container = [], 0, {}
    for line in lines:
        plain = line.clutter in shown and not line.doubt
        if not plain or line.content:
            parts -= 1
        if plain:
            found.append((line.content or of_container.setdefault(line.container, parts), line))
    return found, of_container


def _link_lists(lines: list[_Line], threshold: float) -> set[int]:
    """Containers that hold mostly links and little text for their tags, such as menus without a mark."""
    chars, plain, tags = Counter(), Counter(), Counter()
    for line in lines:
        if not line.content:
            chars[line.container] += len(line.text)
            plain[line.container] += line.plain
            tags[line.container] += line.tags
    return {at for at in chars if 2 * plain[at] < chars[at] and plain[at] < threshold * tags[at]}


def _cleared(page: _Lines, shown: set[int]) -> dict[int, bool]:
    """For each element in doubt, whether it holds a heading or running text."""
    plain, tags = Counter(), Counter()
    for line in page.lines:
        if line.doubt and line.clutter in shown:
            plain[line.doubt] += line.plain
            tags[line.doubt] += line.tags
    return {element: element in page.headed or plain[element] >= _RUNNING_TEXT * tags[element] for element in plain}


def smoothed(ratios: np.ndarray, sigma: float) -> np.ndarray:
    """Gaussian smoothing; the ends are not pulled towards zero."""
    reach = int(np.ceil(3 * sigma))
    kernel = np.exp(-0.5 * (np.arange(-reach, reach + 1) / sigma) ** 2)
    middle = slice(reach, reach + len(ratios))
    return np.convolve(ratios, kernel)[middle] / np.convolve(np.ones(len(ratios)), kernel)[middle]


def main_text(html: str | None, sigma: float = 1.0) -> str:
    """The main text of a page, one line for each block; empty if there is none.

    Character references are decoded, and white space inside a block becomes one
    space.  ``article`` and ``main`` elements are a hint only: their text counts
    double when the largest region is sought, and if that is one of them, lines
    elsewhere need twice the ratio.
    """
    parser = _Lines()
    html = html or ""
    # A tag that is still open at the page's end is none.
    closed = html.rfind(">") + 1
    parser.feed(html[:closed] + re.split(r"<[A-Za-z/!?]", html[closed:], maxsplit=1)[0])
    parser.close()
    parser.end_line()
    shown = _wrappers(parser.lines, parser.around)
    found, of_container = _in_regions(parser.lines, shown)
    sizes = Counter()
    for region, line in found:
        sizes[region] += line.plain * (2 if line.content else 1)
    if not any(sizes.values()):
        return ""
    # Lengths differ by powers of ten, so their logarithms are smoothed.
    ratios = np.expm1(smoothed(np.log1p([line.ratio for _, line in found]), sigma))
    largest = max(sizes, key=sizes.get)
    typical = np.median([ratio for (region, line), ratio in zip(found, ratios) if region == largest and line.plain])
    threshold = min(typical / 2, _RUNNING_TEXT)
    declared = any(line.content for region, line in found if region == largest)
    kept = {largest}
    for (region, line), ratio in zip(found, ratios):
        if sizes[region] and ratio >= threshold * (2 if declared and not line.content else 1):
            kept.add(region)
    lists, cleared = _link_lists([line for _, line in found], threshold), _cleared(parser, shown)
    region_of = {id(line): region for region, line in found if line.content or line.container not in lists}
    for line in parser.lines:
        if line.clutter in shown and cleared.get(line.doubt):
            container, content = parser.beside[line.doubt]
            region_of[id(line)] = content or of_container.get(container)
    return "\n".join(line.text for line in parser.lines if region_of.get(id(line)) in kept)


def extract_main_text(html: Column | str) -> Column:
    """:func:`main_text` of an HTML column; NULL pages give an empty text."""

    @F.pandas_udf("string")
    def main_texts(pages: pd.Series) -> pd.Series:
        return pd.Series([main_text(page) for page in pages], dtype="object")

    return main_texts(html)
