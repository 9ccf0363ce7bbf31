"""Main text of web pages by the distribution of text over their lines.

Markup is stripped into one line per block element; menus, adverts, forms, scripts and the like
leave empty lines. Text lengths are summed over a sliding window of lines: the article begins
where the sum surges from nothing and ends where it dives back, and of several such stretches
the one with most text is kept, widened to the element that holds it.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TAG = re.compile(r"""
    <!--.*?(?:-->|\Z)
    | <(/?)([a-zA-Z][^\s/<>]*+)((?:[^<>"']++|"[^"]*+"|'[^']*+')*+(?=>)|[^<>]*+)>
    | <[!?/][^<>]*+>""", re.DOTALL | re.VERBOSE)
MARKS = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)

#: Elements that start a new line.
BLOCKS = frozenset(
    "address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 head header hr html li main menu nav ol option p pre section summary table tbody td tfoot th "
    "thead tr ul".split())
#: Elements whose whole content is left out.
SKIPPED = frozenset(
    "aside button canvas datalist dialog embed footer form head iframe input label menu nav noscript object select "
    "svg template".split())
#: Elements whose content is not markup; it is left out too.
RAW = frozenset("script style textarea title xmp".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
OPTIONAL_END = frozenset("dd dt li option p td th tr".split())
#: Words in class, id or role that mark an element as something other than the article.
BOILERPLATE = frozenset(
    "ad ads adsense advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies "
    "copyright disqus footer gdpr masthead menu modal nav navbar navigation newsletter notice notices paywall popup "
    "promo promoted promotion related replies respond share sharing sidebar social sponsor sponsored subscribe "
    "toolbar widget complementary contentinfo search alert".split())
WINDOW = 3


@dataclass(eq=False)
class _Box:
    """An open element that groups lines."""

    name: str
    parent: _Box | None = None
    in_article: bool = False
    size: int = 0
    headings: int = 0
    kept: bool = False


@dataclass
class _Line:
    text: str
    box: _Box
    heading: bool = False


def _is_boilerplate(name: str, attributes: str, in_article: bool) -> bool:
    if name in SKIPPED or name == "header" and not in_article:
        return True
    if name in ("html", "body", "main", "article") or not attributes:
        return False
    marks = " ".join("".join(m) for m in MARKS.findall(attributes))
    words = re.sub(r"([a-z])([A-Z])", r"\1 \2", marks).lower()
    return any(word in BOILERPLATE for word in re.split(r"[^a-z0-9]+", words))


def page_lines(page: str) -> tuple[list[_Line], list[_Box]]:
    """The page's blocks in order, and the elements that group them, outer ones first.

    A left-out element and an empty block give an empty line.
    """
    box = _Box("html")
    boxes, lines, pieces = [box], [], []
    open_names = Counter()
    heading, skipped, depth, position, end = False, "", 0, 0, len(page)

    def close_line():
        lines.append(_Line(" ".join(html.unescape("".join(pieces)).split()), box, heading))
        pieces.clear()

    while position < end:
        tag = TAG.search(page, position)
        if not skipped:
            pieces.append(page[position:tag.start() if tag else end])
        if not tag:
            break
        position = tag.end()
        if not tag[2]:
            continue
        closing, name = bool(tag[1]), tag[2].lower()
        if name in RAW and not closing:
            stop = re.compile(rf"</{re.escape(name)}(?=[\s/>])[^>]*>", re.IGNORECASE).search(page, position)
            position = stop.end() if stop else end
            continue
        if skipped:
            if name == skipped:
                depth += -1 if closing else 0 if name in OPTIONAL_END else 1
            if not depth:
                skipped = ""
            continue
        if name == "br":
            pieces.append(" ")
        if name in BLOCKS:
            close_line()
            heading = not closing and re.fullmatch("h[1-6]", name) is not None
        if closing:
            if open_names[name]:
                while box.name != name:
                    open_names[box.name] -= 1
                    box = box.parent
                open_names[name] -= 1
                box = box.parent
        elif _is_boilerplate(name, tag[3], box.in_article):
            if name not in VOID:
                close_line()
                skipped, depth = name, 1
        elif name in BLOCKS and name not in OPTIONAL_END and name not in VOID:
            box = _Box(name, box, box.in_article or name == "article")
            boxes.append(box)
            open_names[name] += 1
    close_line()
    return lines, boxes


def densest_stretch(lengths: list[int], window: int = WINDOW) -> tuple[int, int]:
    """First and last line of the stretch with most text between a surge and the next dive.

    The sum over ``window`` lines surges when it leaves zero and dives when it is zero again. Of
    equally long stretches the first is taken; without any text the range is empty: (0, -1).
    """
    best, most, start = (0, -1), 0, None
    for i in range(len(lengths) + 1):
        block = sum(lengths[i:i + window])
        if start is None and block:
            start = i
        elif start is not None and not block:
            if (total := sum(lengths[start:i])) > most:
                best, most = (start, i - 1), total
            start = None
    return best


def main_text(page: str, window: int = WINDOW) -> str:
    """The article's blocks joined by blank lines; empty if the page has no text."""
    lines, boxes = page_lines(page)
    first, last = densest_stretch([len(x.text) for x in lines], window)
    if first > last:
        return ""
    _holder(lines[first:last + 1], boxes).kept = True
    for box in boxes:
        box.kept |= box.parent is not None and box.parent.kept
    return "\n\n".join(x.text for x in lines if x.text and x.box.kept)


def _holder(stretch: list[_Line], boxes: list[_Box]) -> _Box:
    """The element that holds the article: its article or main element, else the innermost one with nearly all text.

    An element is not narrowed to a part of it that would leave out one of its headings.
    """
    for line in stretch:
        line.box.size += len(line.text)
        line.box.headings += line.heading and bool(line.text)
    for box in reversed(boxes[1:]):
        box.parent.size += box.size
        box.parent.headings += box.headings
    for name in ("article", "main"):
        named = [b for b in boxes if b.name == name and b.size]
        if named:
            return max(named, key=lambda b: b.size)
    holder = boxes[0]
    for box in boxes[1:]:
        if box.parent is holder and box.size >= 0.7 * holder.size and box.headings == holder.headings:
            holder = box
    return holder


def extract_main_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """One row per page: id, url, ``text`` and ``n_chars``, its code points.

    Blocks keep page order; character references are decoded and white space inside a block
    becomes one space. NULL and empty pages give an empty text. Repeated rows are extracted
    alike; other columns of ``pages`` are not carried.
    """

    @F.pandas_udf("string")
    def extract(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for pages_html in batches:
            yield pages_html.map(main_text)

    texts = pages.select(F.col(id_col), F.col(url_col), extract(F.coalesce(F.col(html_col), F.lit(""))).alias("text"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))
