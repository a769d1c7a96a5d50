"""Main text of web pages by the distribution of text over lines.

Markup is stripped so that every block becomes a line. Text lengths are summed over a sliding window
of lines: where the sum surges from nothing a stretch of text begins, and where it dives to nothing
again the stretch ends. High stretches are the article, wherever they stand. Low ones belong to it if
they share its place on the page: an advert interrupts an article, but a menu, a footer or the edge
of an article element ends it.

Tags and class names hint that an element (a menu, a footer, an advert, a form and so on) is no part
of the article. Such elements leave gaps instead of their text. A hint is ignored where it would cost
the page its text: a form or a "sidebar-layout" element can hold the whole article.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterable, Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame

from barsmith.llm.text_arrays import text_slices

WINDOW = 3
#: A stretch is high if its peak has this share of the highest one.
PEAK_SHARE = 0.2
#: Hints are believed if what they leave has this share of the page's highest peak.
LEFT_SHARE = 0.1

# Quotes count after '=' only, so that every tag ends at some '>' and a page is read in linear time.
TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:=\s*+"[^"]*"|=\s*+'[^']*'|[^>])*+)>|<[!?/][^>]*>""", re.DOTALL)
CUT_TAG = re.compile(r"<[a-zA-Z/!?]")
INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike "
                   "strong sub sup time tt u var wbr".split())
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
RAW = frozenset("script style title textarea iframe noembed noframes".split())
#: Elements that end where the next of their kind begins.
ITEMS = frozenset("li dt dd tr td th option".split())
NEVER_SHOWN = frozenset("head select button noscript template svg canvas object audio video".split())
DOUBTED = frozenset("nav footer aside form menu dialog".split())
NAMED = re.compile(r"""(?:class|id|role)\s*+=\s*+(?:"([^"]*)"|'([^']*)'|([^\s"'>]++))""", re.IGNORECASE)
ROLES = re.compile(
    r"""(?<![a-z])(ads?|advert\w*|banner|sponsor\w*|promo\w*|cookies?|consent|notices?|alert|popup|modal|"""
    r"""comments?|disqus|sidebar|menu|nav|navbar|navigation|breadcrumbs?|footer|complementary|contentinfo|newsletter|share|social|related)(?![a-z])""",
    re.IGNORECASE)
#: Names that tell what a layout has or lacks, not what an element is.
LAYOUT = re.compile(r"(?:no|non|without|has|with)[-_]|.*[-_]free\Z", re.IGNORECASE | re.DOTALL)
ARTICLE = frozenset(["article", "main"])
#: Left-out elements that frame a text; others interrupt it.
FRAME = re.compile("head|nav|menu|foot|breadcrumb|contentinfo", re.IGNORECASE)
#: Elements before the text that, without an end tag, end at the next block of these.
OPENING = re.compile(r"</(nav|head|header)\b", re.IGNORECASE)
BLOCKS = frozenset("body p h1 h2 h3 h4 h5 h6 div section article main table blockquote".split())

#: What an element is to its text: (number of the element around it, "article", "frame", "break", "never" or "").
Element = tuple[int, str]


def role_of(attributes: str) -> str | None:
    """The first word in class, id or role that hints at something other than the article."""
    for found in NAMED.finditer(attributes):
        for name in (found[1] or found[2] or found[3] or "").split():
            role = ROLES.search(name)
            if role and not LAYOUT.match(name):
                return role[1]
    return None


def element_kind(name: str, attributes: str, in_article: bool) -> str:
    if name in ARTICLE:
        return "article"
    if name in EMPTY or name in ("html", "body"):
        return ""
    if name in NEVER_SHOWN:
        return "never"
    role = role_of(attributes)
    if not role and name not in DOUBTED and (name != "header" or in_article):
        return ""
    return "frame" if FRAME.match(name) or role and FRAME.match(role) else "break"


def page_blocks(html: str) -> tuple[list[tuple[str, int]], list[Element]]:
    """(text, number of the innermost element of a kind) of each block, and these elements by number."""
    elements: list[Element] = [(0, "")]
    blocks: list[tuple[str, int]] = []
    text: list[str] = []
    around: list[tuple[str, int, bool]] = []  # open tags: name, element outside, whether an end tag is missing
    opened: Counter[str] = Counter()
    articles = [0]  # of each element, the innermost article element that holds it
    at, inside, end = 0, 0, html.rfind(">") + 1
    last_end = {x[1].lower(): x.start() for x in OPENING.finditer(html)}

    def end_block() -> None:
        blocks.append((" ".join(unescape("".join(text)).split()), inside))
        text.clear()

    def leave(name: str) -> int:
        while True:
            last, outside, _ = around.pop()
            opened[last] -= 1
            if last == name:
                return outside

    while tag := TAG.search(html, at, end):
        text.append(html[at : tag.start()])
        at, name = tag.end(), (tag[2] or "").lower()
        if not name:
            continue
        if tag[1]:
            if name not in INLINE or opened[name]:
                end_block()
            if opened[name]:
                inside = leave(name)
            continue
        if name in RAW:
            close = re.compile(f"</{name}", re.IGNORECASE).search(html, at)
            at = close.start() if close else len(html)
            end = max(at, end)
            continue
        if name == "br":
            text.append(" ")
            continue
        if name not in INLINE:
            end_block()
            while around and (around[-1][0] == "p" or around[-1][0] == name in ITEMS or around[-1][2] and name in BLOCKS):
                inside = leave(around[-1][0])
        kind = element_kind(name, tag[3], bool(articles[inside]))
        if name in EMPTY or name in INLINE and not kind:
            continue
        around.append((name, inside, name in ("nav", "head", "header") and last_end.get(name, -1) < at))
        opened[name] += 1
        if kind:
            if name in INLINE:
                end_block()
            elements.append((inside, kind))
            articles.append(len(elements) - 1 if kind == "article" else articles[inside])
            inside = len(elements) - 1
            end_block()
    cut = CUT_TAG.search(html, at)
    text.append(html[at : cut.start() if cut else len(html)])
    end_block()
    return blocks, elements


def highest_window(lengths: list[int], window: int = WINDOW) -> tuple[int, int]:
    """The highest sum over a window of lines, and the longest line in it."""
    total, best, last = 0, 0, 0
    for i, length in enumerate(lengths):
        total += length - (lengths[i - window] if i >= window else 0)
        if total > best:
            best, last = total, i
    return best, max(range(max(0, last - window + 1), last + 1), key=lengths.__getitem__, default=0)


def left_out(blocks: list[tuple[str, int]], elements: list[Element]) -> list[int]:
    """Of each element, the outermost one around it (or itself) that is left out; 0 if none is.

    All hints are believed if enough text remains. Otherwise as few as possible are ignored, from the
    outermost inwards, of those around the page's highest window.
    """
    shown = [True]
    for outside, kind in elements[1:]:
        shown.append(shown[outside] and kind != "never")
    highest, line = highest_window([len(text) if shown[i] else 0 for text, i in blocks])
    hints, i = [], blocks[line][1]
    while i:
        if elements[i][1] != "article":
            hints.append(i)
        i = elements[i][0]
    order = {i: n for n, i in enumerate(reversed(hints), 1)}
    needed = [0]  # how many of these hints to ignore before an element shows
    for i, (outside, kind) in enumerate(elements[1:], 1):
        own = 0 if kind == "article" else order.get(i, len(elements)) if shown[i] else len(elements)
        needed.append(max(needed[outside], own))

    def enough(ignored: int) -> bool:
        return highest_window([len(text) if needed[i] <= ignored else 0 for text, i in blocks])[0] >= LEFT_SHARE * highest

    ignored = bisect_left(range(len(hints)), True, key=enough)
    out = [0]
    for i, (outside, _) in enumerate(elements[1:], 1):
        out.append(out[outside] or (i if needed[i] > ignored else 0))
    return out


def page_lines(html: str) -> tuple[list[tuple[str, int]], list[int]]:
    """(text, place) of each block that shows, and the article element around each article element.

    Left-out elements and edges of article elements give empty lines. A place is the innermost article
    element, or else a negative number that changes with each framing element.
    """
    blocks, elements = page_blocks(html)
    out = left_out(blocks, elements)
    articles = [0]
    for i, (outside, kind) in enumerate(elements[1:], 1):
        articles.append(i if kind == "article" else articles[outside])
    lines: list[tuple[str, int]] = []
    frames, before = 1, (0, 0)
    for text, i in blocks:
        if (articles[i], out[i]) != before:
            lines += [("", 0)] * WINDOW
            frames += out[i] != before[1] and elements[out[i]][1] in ("frame", "never")
            before = articles[i], out[i]
        if not out[i]:
            lines.append((text, articles[i] or -frames))
    return lines, [articles[outside] for outside, _ in elements]


def stretches(lengths: list[int], window: int = WINDOW) -> Iterator[tuple[int, int, int]]:
    """(first line, line after the last, highest sum) between each surge and the next dive."""
    start, peak, total = None, 0, 0
    for i in range(len(lengths) + window):
        total += (lengths[i] if i < len(lengths) else 0) - (lengths[i - window] if i >= window else 0)
        if total and start is None:
            start, peak = i, 0
        peak = max(peak, total)
        if not total and start is not None:
            yield start, i - window + 1, peak
            start = None


def main_text(html: str | None) -> str:
    """The article's blocks in page order, with an empty line between them; empty if none."""
    shown, around = page_lines(html or "")
    # Empty blocks are markup inside a text, not its end; only longer gaps separate.
    lines = list(_without_single_gaps(shown))
    found = list(stretches([len(text) for text, _ in lines]))
    least = PEAK_SHARE * max((peak for *_, peak in found), default=0)
    # What surrounds a high stretch in the same article element, or in one around that, belongs to it.
    places: set[int] = set()
    for start, _, peak in found:
        place = lines[start][1] if peak >= least else 0
        while place and place not in places:
            places.add(place)
            place = around[place] if place > 0 else 0
    return "\n\n".join(text for start, end, _ in found if lines[start][1] in places for text, _ in lines[start:end] if text)


def _without_single_gaps(lines: Iterable[tuple[str, int]]) -> Iterator[tuple[str, int]]:
    """Keep runs of empty lines only where they are as long as the window."""
    gap: list[tuple[str, int]] = []
    for line in lines:
        if line[0]:
            if len(gap) >= WINDOW:
                yield from gap
            gap = []
            yield line
        else:
            gap.append(line)


def extract_pages(pages: DataFrame) -> DataFrame:
    """(page_id, url, text, n_chars) of every page; pages that are NULL or without text give ''.

    Whole pages are read, broken markup included. Repeated rows give repeated results. Columns other
    than page_id, url and html are ignored.
    """
    rows = pages.select("page_id", "url", "html")
    schema = rows.selectExpr("page_id", "url", "html as text", "0L as n_chars").schema

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "html"):
                texts = [main_text(html) for html in part.column("html").to_pylist()]
                yield pa.RecordBatch.from_arrays([part.column("page_id"), part.column("url"), pa.array(texts, pa.string()),
                                                  pa.array([len(x) for x in texts], pa.int64())], names=schema.names)

    return rows.mapInArrow(extract, schema)
