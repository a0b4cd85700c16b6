"""Main text of web pages: parser events make lines, their text-to-tag ratios select the content regions."""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Elements that start and end a line of text.
BLOCKS = frozenset(
    "address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
    "head header hr html li main menu nav ol option p pre search section summary table tbody td tfoot th thead title tr ul".split()
)
#: Elements without content or end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose text is never part of an article.
BESIDES = frozenset(
    "aside audio button canvas datalist dialog embed footer head header iframe menu nav noscript object script search select style svg "
    "template textarea title video".split()
)
#: Words in the class, id or role of menus, headers, footers, sidebars and notices; layouts name whole pages so as well.
FRAME_NAMES = frozenset(
    "breadcrumb breadcrumbs menu nav navbar navigation masthead header banner footer contentinfo sidebar complementary widget share social "
    "alert notice".split()
)
#: Words in those of adverts, comments, consent boxes and teasers, in which even an article is not the page's own.
FOREIGN_NAMES = frozenset(
    "related recommended consent cookie cookies gdpr modal newsletter popup subscribe ad ads advert advertisement adverts promo promotion "
    "sponsor sponsored comment comments disqus replies".split()
)
#: Elements that hold the content of a page, whatever their names.
HOLDERS = frozenset("html body main article".split())
#: Elements that group blocks of text.
CONTAINERS = frozenset("body center div fieldset form html section td".split())

_names = re.compile(r"[A-Za-z]+").findall
_name_parts = re.compile(r"[A-Z]?[a-z]+|[A-Z]+").findall
#: Names that tell what an element has or is about (with-sidebar, tag-cookies, comments-open), or whose builder calls every part a widget.
_telling = re.compile(r"(?<!\S)(?:(?:with|without|has|no|category|tag)[-_]\S+|comments?[-_](?:open|closed|enabled|disabled)|\w+-widget\S*)(?!\S)").sub


class Part:
    """The page, an article or main element, or an element that may be beside the content."""

    __slots__ = ("kind", "parent", "scope", "size", "titled", "free", "beside", "shut", "held")

    def __init__(self, kind: str, parent: Part | None) -> None:
        self.kind, self.parent = kind, parent
        #: The nearest part around it whose text its own is compared with.
        self.scope: Part = self if parent is None else parent.scope if parent.kind == "frame" else parent
        self.size = 0
        self.titled = self.free = self.beside = self.shut = False
        self.held: Part | None = None

    def add_to_parent(self) -> None:
        """Count its text for the part around it, unless it is foreign there."""
        if self.parent and self.kind not in ("never", "foreign"):
            self.parent.size += self.size
            self.parent.free |= self.kind in ("article", "main") and self.size > 0 and self.parent is self.scope
        if self.parent:
            self.parent.titled |= self.titled

    def judge(self) -> None:
        """Decide whether it is beside the content, after the parts around it; ``shut`` if articles inside it are too."""
        up, scope = self.parent, self.scope
        if up is None:
            return
        if self.kind == "main":
            self.beside = self.shut = False
        elif self.kind == "article":
            self.shut = up.shut or up.beside and scope.free
            self.beside = self.shut
        elif self.kind == "frame":
            self.shut, self.beside = up.shut, up.beside or 2 * self.size <= scope.size
        else:
            whole = self.kind == "foreign" and self.size > scope.size and (self.titled or scope.parent is None and not scope.size)
            self.shut = self.beside = up.beside or not whole
        self.held = up.held or (self if self.kind in ("article", "main") and not self.beside else None)


class Line(NamedTuple):
    text: str
    tags: int
    linked: int
    place: int
    part: Part


class Open(NamedTuple):
    """An open element: its part, whether its text is left out, the containers of its blocks and of itself, whether it links."""

    tag: str
    part: Part
    muted: str
    inner: int
    place: int
    link: bool


class _Lines(HTMLParser):
    """Collects the lines of a page, with their tags, the characters in links, their container and the part they lie in."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.lines: list[Line] = []
        self.texts: list[str] = []
        self.tags = self.linked = self.containers = 0
        self.parts = [Part("page", None)]
        self.open = [Open("", self.parts[0], "", 0, 0, False)]

    def end_line(self) -> None:
        text = " ".join("".join(self.texts).split())
        if text:
            self.lines.append(Line(text, self.tags, self.linked, self.open[-1].place, self.open[-1].part))
            self.open[-1].part.size += len(text)
        self.texts, self.tags, self.linked = [], 0, 0

    def kind(self, tag: str, attrs: list[tuple[str, str | None]]) -> str:
        if tag in HOLDERS and tag != "article":
            return tag if tag == "main" else ""
        if tag in BESIDES:
            return "never"
        named = {n.lower() for k, v in attrs if v and k in ("class", "id", "role") for v in [_telling("", v)] for n in _names(v) + _name_parts(v)} if attrs else set()
        if tag == "article":  # reader comments and teasers are marked as articles too
            return tag if FOREIGN_NAMES.isdisjoint(named) else "foreign"
        return "foreign" if not FOREIGN_NAMES.isdisjoint(named) else "frame" if tag == "form" or not FRAME_NAMES.isdisjoint(named) else ""

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCKS:
            self.end_line()
            # A paragraph without end tag ends where the next block starts.
            at = next((n for n in range(len(self.open) - 1, 0, -1) if self.open[n].tag in BLOCKS), 0)
            if self.open[at].tag == "p":
                del self.open[at:]
        elif tag == "br":
            self.texts.append(" ")
        self.tags += 1
        if tag in VOID:
            return
        up, kind = self.open[-1], self.kind(tag, attrs)
        part = up.part
        if kind:
            part = Part(kind, part)
            self.parts.append(part)
        part.titled |= tag in ("h1", "main")
        # Text inside a line is left out at once; an element around blocks is judged when the page is known.
        muted = "" if tag in BLOCKS and up.muted != "never" else up.muted
        if kind and tag not in BLOCKS and muted != "never":
            muted = kind
        inner, place = up.inner, up.place
        if tag in CONTAINERS:
            self.containers += 1
            inner = self.containers
            place = inner if up.tag in ("", "html", "body") else up.inner
        elif tag in BLOCKS:
            place = up.inner
        self.open.append(Open(tag, part, muted, inner, place, up.link or tag == "a"))

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCKS:
            self.end_line()
        at = next((n for n in range(len(self.open) - 1, 0, -1) if self.open[n].tag == tag), 0)
        if at:
            del self.open[at:]

    def handle_data(self, data: str) -> None:
        if not self.open[-1].muted:
            self.texts.append(data)
            if self.open[-1].link:
                self.linked += len(" ".join(data.split()))

    def judge(self) -> None:
        for part in reversed(self.parts):
            part.add_to_parent()
        for part in self.parts:
            part.judge()


def _smoothed(ratios: np.ndarray, sigma: float) -> np.ndarray:
    reach = int(3 * sigma)
    kernel = np.exp(-0.5 * (np.arange(-reach, reach + 1) / sigma) ** 2)
    return np.convolve(np.pad(ratios, reach, mode="edge"), kernel / kernel.sum(), mode="valid")


def _threshold(ratios: np.ndarray) -> float:
    """The border between two clusters of ratios, halfway between their means."""
    border = float(ratios.mean())
    for _ in range(20):
        low, high = ratios[ratios < border], ratios[ratios >= border]
        if not len(low) or not len(high) or (new := float(low.mean() + high.mean()) / 2) == border:
            break
        border = new
    return border


def main_text(html: str | None, sigma: float = 1.0) -> str:
    """The article of a page, one line per block; empty for null, empty and text-free pages.

    Lines in menus, headers, footers, sidebars, notices, adverts, forms, scripts and comments never count, articles named
    so included, but a form or named element around the article or most of the text is no such part.  Among the other regions those are selected
    in which a smoothed text-to-tag ratio reaches the upper cluster; article and main elements go before other text.
    Of that, stretches between adverts are regions, and one below the border is left out only if it is mostly links
    and no selected text lies in its container.  A selected region is kept whole, short lines included.
    """
    parser = _Lines()
    parser.feed(html or "")
    if parser.rawdata[:1] != "<":  # else the page breaks off inside a tag
        parser.close()
    parser.end_line()
    parser.judge()
    inside = [x for x in parser.lines if not x.part.beside]
    if not inside:
        return ""
    ratios = _smoothed(np.array([0 if x.part.beside else len(x.text) / max(x.tags, 1) for x in parser.lines]), sigma)
    border = _threshold(ratios)
    dense = [x for x, ratio in zip(parser.lines, ratios, strict=True) if not x.part.beside and ratio >= border]
    if held := {x.part.held for x in inside if x.part.held}:
        chosen = {x.part.held for x in dense if x.part.held} or held
        return "\n".join(x.text for x in inside if x.part.held in chosen)
    places = {x.place for x in dense}
    stretches = (list(lines) for beside, lines in groupby(parser.lines, lambda x: x.part.beside) if not beside)
    kept = [s for s in stretches if any(x.place in places for x in s) or 2 * sum(x.linked for x in s) <= sum(len(x.text) for x in s)]
    return "\n".join(x.text for s in kept or [inside] for x in s)


def extracted(html: Column) -> Column:
    """:func:`main_text` of a column."""

    @F.pandas_udf("string")
    def of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for pages in batches:
            yield pages.map(main_text, na_action=None)

    return of(html)


def with_main_text(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """``pages`` with ``text``, the main text of the whole page, and ``n_chars``.

    Repeated rows get the same text, an empty table stays empty, and input columns named like the new ones are
    replaced.
    """
    return pages.withColumn("text", extracted(F.col(html_col))).withColumn("n_chars", F.length("text").cast("long"))
