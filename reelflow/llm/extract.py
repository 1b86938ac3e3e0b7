"""Main text of web pages by tag-path ratios.

A page is split into blocks of text, each with the path of tags from the root down to it. Text
length and punctuation are added up per path. Article text comes as much text, with punctuation, on
few paths; menus and notices come as short pieces on others. Each path's ratio is smoothed with
those of the paths around it, so that a title or a short paragraph inside an article counts with
the article, and so does all below the element that holds most of the text, such as the cells of its
tables. The paths of the densest region above a threshold are kept. Class names that tell of parts
beside the article lower a path's ratio; they don't remove the element that holds the whole page.
"""

from __future__ import annotations

import html
import re
from enum import IntEnum
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*(?:\"|\Z)|'[^']*(?:'|\Z))*)(?:>|\Z)|<[!?/][^>]*(?:>|\Z)",
    re.S)
# Elements whose content is not text of the page; raw ones end only at their own end tag.
_RAW = frozenset("script style textarea title noscript iframe xmp noembed noframes template".split())
_SKIPPED = frozenset("head nav header footer aside form button select option menu dialog svg canvas object audio video".split())
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_INLINE = frozenset("""a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark meter nobr output
    progress q ruby rb rp rt s samp small span strike strong sub sup time tt u var""".split())
# Elements that end an open element of the same group, as their end tags may be left out.
_CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
# Last words of names in class, id or role. The first kind names parts beside the article; the second
# may also name parts of it, and so may names with any of these words before another, like "share-prices".
_BESIDE = frozenset("""nav navbar navigation menu breadcrumb breadcrumbs siteheader pageheader masthead banner footer sidebar aside
    complementary contentinfo ad ads advert adverts advertisement advertisements advertising sponsor sponsors sponsored promo
    promos cookie cookies consent notice popup modal subscribe newsletter signup login comment comments commentlist disqus
    replies respond pagination pager toolbar""".split())
_MAYBE = frozenset("""header search promotion promotions alert overlay share sharing social related recommend recommended
    recommendations hidden widget widgets""".split())
# Words that say how a part is laid out, not what it holds; and those before what stands around an element.
_LAYOUT = frozenset("""area bar block body bottom box buttons col column container content group inner item items left links list
    outer panel post posts right row section slot text thread top unit wrap wrapper""".split())
_AROUND_IT = frozenset(("has", "with", "no"))
_NAMES = re.compile(r"(?:^|\s)(?:class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.I)
_HIDDEN = re.compile(r"(?:^|\s)hidden(?=[\s=/]|$)|aria-hidden\s*=\s*[\"']?true|display\s*:\s*none", re.I)
_MARKS = re.compile(r"[.,;:!?、。，！？]")
_SPACE = re.compile(r"\s+")
# Levels above a path that it is smoothed with, and the share of the best ratio that a path needs.
_AROUND, _LEAST_SHARE = 2, 0.2
# What a part beside the article keeps of its ratio, and the share of all text that no such part has.
_LOWERED, _WHOLE = 0.1, 0.9
# Blocks of so many characters outside links are those of an article, whatever other blocks have.
_LONG = 200


class Block(NamedTuple):
    path: tuple[str, ...]
    text: str
    linked: int
    # Elements around it that may stand beside the article: lengths of their paths, and whether they surely do.
    beside: tuple[tuple[int, bool], ...] = ()


def _names(attributes: str) -> list[str]:
    return [x.strip("\"'").lower().replace("_", "-") for x in _NAMES.findall(attributes)] if attributes else []


_PLAIN = ("html", "body", "article", "main", "h1", "h2", "h3")


def _skipped(tag: str, attributes: str, within: bool) -> bool:
    """Whether an element is no text of the page. A form outside an article may be around it."""
    if tag in _SKIPPED:
        return within if tag == "form" else tag != "header" or not within
    return tag not in _PLAIN and bool(attributes) and bool(_HIDDEN.search(attributes))


class Place(IntEnum):
    """What the names of an element say of where it stands: ``MAYBE`` if a name has a listed word before
    another one, ``LIKELY`` and ``BESIDE`` if it ends with one."""

    INSIDE, MAYBE, LIKELY, BESIDE = range(4)


def _place(tag: str, names: list[str], within: bool) -> Place:
    """Where an element seems to stand. A header within an article belongs to it."""
    if tag == "form":
        return Place.BESIDE
    found = Place.INSIDE
    for name in " ".join(names).split() if tag not in _PLAIN else ():
        name = name.replace("side-bar", "sidebar").replace("sign-up", "signup")
        name = name.replace("site-header", "siteheader").replace("page-header", "pageheader")
        words = [x for x in re.split(r"[^a-z]+", name) if x and x not in _LAYOUT]
        if not words or words[0] in _AROUND_IT or within and words[-1] == "header":
            continue
        found = max(found, Place.BESIDE if words[-1] in _BESIDE else Place.LIKELY if words[-1] in _MAYBE else
                    Place.MAYBE if not _BESIDE.isdisjoint(words) or not _MAYBE.isdisjoint(words) else Place.INSIDE)
    return found


def blocks(page: str) -> list[Block]:
    """Blocks of text outside skipped elements, in page order. A header inside an article
    belongs to it; an element left open ends with the element around it."""
    found: list[Block] = []
    # Open elements: tag, name in the path, whether they are skipped, and where they seem to stand.
    stack: list[tuple[str, str, bool, Place]] = []
    pieces: list[str] = []
    linked = links = 0
    at, size = 0, len(page)

    def flush() -> None:
        nonlocal linked
        text = _SPACE.sub(" ", "".join(pieces)).strip()
        if text:
            around = [x for x in stack if x[0] not in _INLINE]
            beside = tuple((i, x[3] == Place.BESIDE) for i, x in enumerate(around, 1) if x[3])
            found.append(Block(tuple(x[1] for x in around), text, linked, beside))
        pieces.clear()
        linked = 0

    while at < size:
        start = page.find("<", at)
        match = _TOKEN.match(page, start) if start >= 0 else None
        end = size if start < 0 else start if match else start + 1
        if end > at and not (stack and stack[-1][2]):
            text = page[at:end]
            text = html.unescape(text) if "&" in text else text
            pieces.append(text)
            linked += len(text) if links else 0
        if not match:
            at = end
            continue
        at = match.end()
        tag = (match[2] or "").lower()
        if not tag:
            continue
        if tag == "br":
            pieces.append(" ")
        if tag in _VOID:
            if tag == "hr":
                flush()
            continue
        if match[1]:
            depth = next((i for i in range(len(stack) - 1, -1, -1) if stack[i][0] == tag), -1)
            if tag in _INLINE and any(x[0] not in _INLINE for x in stack[depth + 1:]):
                continue
            if depth >= 0:
                if tag not in _INLINE:
                    flush()
                links -= sum(x[0] == "a" for x in stack[depth:])
                del stack[depth:]
            continue
        if tag in _RAW:
            close = re.compile(rf"</{tag}(?=[\s/>])[^>]*>?", re.I).search(page, at)
            at = close.end() if close else size
            continue
        if match[3].endswith("/") and tag not in _INLINE:
            continue
        if tag not in _INLINE:
            flush()
            # A block ends an open paragraph, with the inline elements in it.
            open_at = next((i for i in range(len(stack) - 1, -1, -1) if stack[i][0] not in _INLINE), -1)
            if open_at >= 0 and (stack[open_at][0] == "p" or stack[open_at][0] in _CLOSES.get(tag, ())):
                links -= sum(x[0] == "a" for x in stack[open_at:])
                del stack[open_at:]
        names = _names(match[3])
        within = any(x[0] == "article" for x in stack)
        place = _place(tag, names, within)
        skipped = bool(stack and stack[-1][2]) or _skipped(tag, match[3], within) or (
            tag in _INLINE and place >= Place.LIKELY)
        links += tag == "a"
        stack.append((tag, ".".join([tag, *names]), skipped, place))
    flush()
    return found


def main_text(page: str | None) -> str:
    """The article: its blocks joined by line breaks, empty if the page has none."""
    parts = blocks(page or "")
    parts = [b for b in parts if any(x.partition(".")[0] in ("article", "main") for x in b.path)] or parts
    sums: dict[tuple[str, ...], list[int]] = {}
    beside = {b.path: b.beside for b in parts}
    for b in parts:
        own = sums.setdefault(b.path, [0, 0, 0])
        for i, value in enumerate((len(b.text) - min(b.linked, len(b.text)), len(_MARKS.findall(b.text)), 1)):
            own[i] += value
    # Text outside links per block, fused with punctuation per block.
    ratios = {path: text / n * (1 + marks / n) for path, (text, marks, n) in sums.items()}
    below: dict[tuple[str, ...], float] = {}
    for path, ratio in ratios.items():
        for up in range(_AROUND + 1):
            below[path[:-up or None]] = max(below.get(path[:-up or None], 0.0), ratio)
    # Smoothed with the best path below the same parent, and half as much below the one above.
    smooth = {path: max([ratio, *(below.get(path[:-up], 0.0) / 2 ** (up - 1) for up in range(1, _AROUND + 1))])
              for path, ratio in ratios.items()}
    # Text below each element, and the sum of its squared lengths.
    held: dict[tuple[str, ...], int] = {}
    squares: dict[tuple[str, ...], int] = {}
    for b in parts:
        text = len(b.text) - min(b.linked, len(b.text))
        for depth in range(len(b.path) + 1):
            held[b.path[:depth]] = held.get(b.path[:depth], 0) + text
            squares[b.path[:depth]] = squares.get(b.path[:depth], 0) + text * text
    total = held.get((), 0)

    def typical(path: tuple[str, ...]) -> float:
        """Length of the block that a character below an element is in, on average."""
        return squares[path] / max(held[path], 1)

    def lowered(path: tuple[str, ...], surely: bool) -> bool:
        return held[path] <= _WHOLE * total and (surely or typical(path) < min(typical(()) / 2, _LONG))

    # The lowest element with most of the text; all below it counts with the best path there.
    content = max((path[:-1] for path, text in held.items() if path and 2 * held[path[:-1]] > total), key=len, default=None)
    if content is not None:
        inside = [path for path in smooth if path[:len(content)] == content]
        best = max(ratios[path] for path in inside)
        smooth |= {path: max(smooth[path], best / 2) for path in inside}
    for path, depths in beside.items():
        smooth[path] *= _LOWERED ** sum(lowered(path[:depth], surely) for depth, surely in depths)
    least = _LEAST_SHARE * max(smooth.values(), default=0.0)
    return "\n".join(b.text for b in parts if smooth[b.path] >= least)


def extract_text(page: Column) -> Column:
    """Main text of HTML pages; empty for a NULL or empty page."""
    def extract(pages: pa.Array) -> pa.Array:
        return pa.array([main_text(x.as_py()) for x in pages], pa.string())
    return arrow_udf(extract, "string")(page)
