"""Extract the main text of web pages by comparing neighbouring pages of a site.

Pages are ordered by host and path, so that each stands beside the page with
the nearest URL.  Both are cut into text lines and aligned by their longest
common subsequence: lines that both carry in the same order come from the
site's template and go.  Markup has the last word: lines inside the page's
article always stay, as neighbours may quote or copy each other, and menus,
forms, adverts and the like go even where a page has them to itself.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from html import unescape

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*>"
    r"|<(?P<end>/?)(?P<name>[a-zA-Z][^\s/>]*)(?P<more>(?>[^>\"']+|\"[^\"]*\"|'[^']*')*+)>"
    r"|<(?P<end2>/?)(?P<name2>[a-zA-Z][^\s/>]*)(?P<more2>[^>]*)>", re.S)
ATTRIBUTE = re.compile(r"(?:^|\s)(class|id|role|hidden)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+)))?(?=\s|/|$)", re.I)
# Elements whose content is never page text.
UNREAD = {"script", "style", "noscript", "template", "iframe", "svg", "math", "object", "title",
          "textarea", "select", "canvas", "audio", "video"}
# Elements that frame a page.
FRAME = {"nav", "footer", "aside", "form", "dialog", "button", "menu"}
INLINE = {"a", "abbr", "acronym", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i",
          "ins", "kbd", "label", "mark", "nobr", "q", "rp", "rt", "ruby", "s", "samp", "small", "span", "strike",
          "strong", "sub", "sup", "time", "tt", "u", "var", "wbr", "img"}
SPACED = {"br", "td", "th"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
# Words in a class, id or role that mark an element as part of the frame.
FRAME_WORD = re.compile(
    r"(?!(?:has|with|no|article|entry|post)[-_])(?:[a-z0-9]+[-_]+)*"
    r"(?:ads?|adverts?|advertisement|adsense|banner|sponsor(?:ed)?|promo(?:tion)?|cookies?|consent|gdpr|notices?|nav|navbar|"
    r"navigation|menu|breadcrumbs?|sidebar|complementary|footer|contentinfo|masthead|comments?|disqus|respond|share|"
    r"sharing|social|related|newsletter|subscribe|signup|popup|modal|pagination|pager|toolbar|search)"
    r"(?:[-_]+[a-z0-9]+)*", re.I)
HEADER_WORD = re.compile(r"(?!(?:has|with|no|article|entry|post)[-_])(?:[a-z0-9]+[-_]+)*header(?:[-_]+[a-z0-9]+)*", re.I)


@dataclass(frozen=True)
class Line:
    text: str
    article: bool
    frame: bool


def page_lines(html: str) -> list[Line]:
    """The text of each block in page order, with white space made single and references decoded.

    Each line knows whether it stands in an article and whether in the frame.
    An unclosed frame element ends where an article begins.
    """
    lines: list[Line] = []
    text: list[str] = []
    at, article, frame, depth = 0, 0, "", 0

    def close() -> None:
        joined = " ".join(unescape("".join(text)).split())
        if joined:
            lines.append(Line(joined, article > 0, bool(frame)))
        text.clear()

    while at < len(html):
        token = TOKEN.search(html, at)
        text.append(html[at:token.start() if token else len(html)])
        if not token:
            break
        at = token.end()
        name = (token["name"] or token["name2"] or "").lower()
        if not name:
            continue
        start, more = not (token["end"] or token["end2"]), token["more"] or token["more2"] or ""
        if name in UNREAD:
            if start and not more.endswith("/"):
                end = re.compile(f"</{re.escape(name)}(?=[\\s/>])[^>]*>", re.I).search(html, at)
                at = end.end() if end else len(html)
            continue
        marked = start and name not in ("html", "body", "main", "br") and _is_frame(name, more, article > 0)
        if name in INLINE and not marked and name != frame:
            continue
        if name in SPACED and not marked:
            text.append(" ")
            continue
        close()
        if start and name in ("article", "main") and not marked:
            article, frame = article + 1, ""
        elif not start and name in ("article", "main") and name != frame:
            article = max(0, article - 1)
        elif frame and name == frame:
            depth += 1 if start and name != "p" else -1
            if depth == 0:
                frame, depth = (name, 1) if marked else ("", 0)
        elif marked and not frame and name not in VOID:
            frame, depth = name, 1
    close()
    return lines


def _is_frame(name: str, more: str, in_article: bool) -> bool:
    if name in FRAME or name == "header" and not in_article:
        return True
    for key, *values in ATTRIBUTE.findall(more) if more else ():
        if key.lower() == "hidden":
            return True
        for word in "".join(values).split():
            if FRAME_WORD.fullmatch(word) or not in_article and HEADER_WORD.fullmatch(word):
                return True
    return False


def common_lines(ours: Sequence[str], theirs: Sequence[str]) -> set[int]:
    """Places in ``ours`` of a longest common subsequence with ``theirs``.

    Works on whole rows of the alignment table at once, each held as the bits
    of one number.  Only lines that both have enter the table.
    """
    both = set(ours) & set(theirs)
    places = [i for i, line in enumerate(ours) if line in both]
    where: dict[str, int] = {}
    width = 0
    for line in theirs:
        if line in both:
            where[line] = where.get(line, 0) | 1 << width
            width += 1
    rows, row, full = [], (1 << width) - 1, (1 << width) - 1
    for i in places:
        match = row & where[ours[i]]
        row = ((row + match) | (row - match)) & full
        rows.append(row)
    found, i, j = set(), len(places), width
    while i and j:
        if rows[i - 1] >> (j - 1) & 1:
            j -= 1
            continue
        i -= 1
        if i == 0 or rows[i - 1] >> (j - 1) & 1:
            found.add(places[i])
            j -= 1
    return found


def main_text(lines: list[Line], neighbour: list[Line]) -> tuple[str, int]:
    """The page's main text, and how many of its lines the neighbour shares outside articles."""
    shared = common_lines([line.text for line in lines], [line.text for line in neighbour])
    template = {i for i in shared if not lines[i].article}
    has_article = any(line.article and not line.frame for line in lines)
    kept = [line.text for i, line in enumerate(lines)
            if i not in template and not line.frame and (line.article or not has_article)]
    return "\n".join(kept), len(template)


def _nearness(one: tuple[str, str], other: tuple[str, str]) -> int:
    """Length of the path start that two pages of a host share; -1 for different hosts."""
    if not one[0] or one[0] != other[0]:
        return -1
    n = 0
    for a, b in zip(one[1], other[1]):
        if a != b:
            break
        n += 1
    return n


def _extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Compare each page with the nearer of its neighbours in the partition."""
    before = page = None
    out: list[tuple] = []

    def finish(after: tuple | None) -> None:
        near = max((other for other in (before, after) if other), key=lambda other: _nearness(page[0], other[0]), default=None)
        usable = near is not None and _nearness(page[0], near[0]) >= 0
        text, shared = main_text(page[3], near[3] if usable else [])
        out.append((page[1], page[2], text, len(text), shared))

    columns = ["page_id", "url", "text", "n_chars", "n_template_lines"]
    for batch in batches:
        for row in batch.itertuples(index=False):
            after = ((row.host, row.path), row.page_id, row.url, page_lines(row.html))
            if page:
                finish(after)
            before, page = page, after
        yield pd.DataFrame(out, columns=columns).astype({"page_id": "Int64"})
        out.clear()
    if page:
        finish(None)
        yield pd.DataFrame(out, columns=columns).astype({"page_id": "Int64"})


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Main text of every row of ``pages`` (page_id, url, html).

    Returns (page_id, url, text, n_chars, n_template_lines).  Blocks are
    joined by line breaks; a page without text, null html included, gives an
    empty one.  A page without a URL, or alone on its host, has no neighbour
    and is judged by its markup.  Repeated rows are neighbours of each other.

    One range exchange puts neighbours together, however many pages a host
    has.  A page at the edge of a partition has one neighbour instead of two.
    """
    url = F.coalesce("url", F.lit(""))
    site = r"^(?:[a-zA-Z][a-zA-Z0-9+.-]*:)?//(?:www\.)?([^/?#]*)([^?#]*)"
    rows = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"),
                        F.lower(F.regexp_extract(url, site, 1)).alias("host"), F.regexp_extract(url, site, 2).alias("path"))
    order = ["host", "path", "page_id"]
    parts = int(pages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartitionByRange(parts, *order).sortWithinPartitions(*order).mapInPandas(
        _extract, "page_id long, url string, text string, n_chars long, n_template_lines long")
