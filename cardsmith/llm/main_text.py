"""Main text of web pages by a minimum cut.

A page becomes a row of text blocks. A classifier gives each block the odds of
being content; they are its capacity to the source (content) or to the sink
(boilerplate). Blocks that follow each other, or follow each other in the same
container, are tied by edges, stronger the closer they are in the page's tree. The
minimum cut is the labelling that pays least for odds overruled and ties cut, so
a block that tells little goes with its neighbours.
"""

from __future__ import annotations

import re
from collections import deque
from html import unescape

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Elements whose text is never read.
UNREAD = "script style head title noscript template textarea select option button iframe object svg math canvas audio video datalist".split()
# Elements that begin and end a block.
BLOCKS = set(
    "html body main article section div p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd table caption thead tbody tfoot tr td th "
    "pre blockquote figure figcaption hr address details summary fieldset legend form nav header footer aside menu dialog search".split()
)
# Of these, elements that hold other blocks and say what they are for.
HOLDERS = set("main article section div ul ol dl table form fieldset nav header footer aside menu dialog search figure details blockquote".split())
BOILER_TAGS = set("nav footer aside form fieldset menu dialog search".split())
BOILER_ROLES = set("navigation banner contentinfo complementary search form dialog alert menu menubar toolbar".split())
# Words in a class or id that tell what an element is for.
BOILER_WORDS = set(
    "ad ads adv advert adverts advertisement advertising sponsor sponsored promo promotion banner cookie cookies consent gdpr notice notices "
    "alert sidebar aside menu nav navbar navigation breadcrumb breadcrumbs footer header masthead comment comments disqus replies respond "
    "share sharing social related recommended newsletter subscribe subscription popup modal overlay widget toolbar login signup pagination pager skip".split()
)
CONTENT_WORDS = set("article content post entry story main body text".split())

# Odds (as logarithms) of a block by its nearest telling container, and by itself.
IN_BOILER, IN_CONTENT = -6.0, 5.0
# In a form, which may hold a whole page: an article or main element in it is content.
IN_FORM = -5.99
BASE, HEADING, LONG_TEXT, SHORT_TEXT, MOSTLY_LINKS = 0.2, 0.5, 1.5, -0.1, -2.5
# Strength of the tie between neighbours in one container, in two, and across others.
SAME, NEAR, ACROSS = 1.0, 0.3, 0.4

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?:svg|math)(?=[\s/>])(?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+(?<=/)>"
    r"|<(?P<unread>" + "|".join(UNREAD) + r")(?=[\s/>])(?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+>.*?(?:</(?P=unread)\s*>|(?=<body[\s>])|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-z][a-z0-9:-]*)(?P<rest>(?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)>"
    r"|</?[a-z][^>]*>|<[!?][^>]*>",
    re.S | re.I,
)
ATTRIBUTE = re.compile(r"\b(class|id|role|hidden|style|aria-hidden)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+)))?", re.I)


def _purpose(tag: str, rest: str, within: float) -> float:
    """Odds that an element gives the blocks in it; ``within``: those it stands in."""
    if within == IN_BOILER:
        return within
    found = {m[1].lower(): (m[2] or m[3] or m[4] or "") for m in ATTRIBUTE.finditer(rest)} if rest else {}
    words = set(re.findall(r"[a-z]+", re.sub(r"(?<=[a-z])(?=[A-Z])", " ", f"{found.get('class', '')} {found.get('id', '')}").lower()))
    role = found.get("role", "").lower()
    hidden = "hidden" in found or found.get("aria-hidden") == "true" or "display:none" in found.get("style", "").replace(" ", "").lower()
    if tag in BOILER_TAGS - {"form", "fieldset"} or role in BOILER_ROLES or hidden or (tag == "header" and within <= 0):
        return IN_BOILER
    boiler, content = words & BOILER_WORDS, words & CONTENT_WORDS
    if tag in ("article", "main") or role in ("main", "article"):
        return IN_BOILER if words & {"comment", "comments", "related"} else IN_CONTENT
    if boiler and not content and tag != "header" or boiler & {"comment", "comments"}:
        return IN_BOILER
    if within == IN_FORM or tag in ("form", "fieldset"):
        return IN_FORM
    return IN_CONTENT if content and not boiler else within


def blocks_of(page: str) -> list[tuple[str, float, int, int]]:
    """Text, odds, container and the container's own container of each block."""
    out: list[tuple[str, float, int, int]] = []
    stack: list[tuple[str, float, int]] = [("", 0.0, 0)]
    text: list[str] = []
    linked = at = number = 0
    in_link = heading = False

    def close() -> None:
        nonlocal linked
        line = " ".join(unescape("".join(text)).split()) if text else ""
        if line:
            odds = BASE + (HEADING if heading else 0) + (LONG_TEXT if len(line) > 80 else SHORT_TEXT if len(line) < 25 and not heading else 0)
            odds += MOSTLY_LINKS if linked > 0.5 * len(line) else 0
            place = stack[-1][1]
            # A container that tells its purpose outweighs what the block itself looks like.
            odds = place + max(-2.0, min(2.0, odds)) if place else odds
            out.append((line, odds, stack[-1][2], stack[-2][2] if len(stack) > 1 else 0))
        text.clear()
        linked = 0

    for m in TOKEN.finditer(page):
        if m.start() > at:
            text.append(page[at : m.start()])
            if in_link:
                linked += m.start() - at
        at = m.end()
        tag = (m["tag"] or "").lower()
        if tag == "br":
            text.append(" ")
        elif tag == "a":
            in_link = not m["end"]
        elif tag in BLOCKS:
            close()
            heading = tag[0] == "h" and tag[1:].isdigit() and not m["end"]
            if tag in HOLDERS:
                if not m["end"]:
                    number += 1
                    stack.append((tag, _purpose(tag, m["rest"], stack[-1][1]), number))
                elif any(s[0] == tag for s in stack):
                    while stack.pop()[0] != tag:
                        pass
    text.append(page[at:])
    close()
    return out


def _ties(blocks: list[tuple[str, float, int, int]]) -> list[tuple[int, int, float]]:
    ties, last = [], {}
    for i, (_, _, own, outer) in enumerate(blocks):
        if i:
            _, _, before, above = blocks[i - 1]
            ties.append((i - 1, i, SAME if own == before else NEAR if outer == before or own == above or outer == above else NEAR / 2))
        if own in last and last[own] < i - 1:
            ties.append((last[own], i, ACROSS))
        last[own] = i
    return ties


def minimum_cut(odds: list[float], ties: list[tuple[int, int, float]]) -> list[bool]:
    """True for each block on the source's side of a minimum cut.

    What a block's two terminal edges share cancels out, so it is left with
    capacity to one terminal. Shortest augmenting paths then carry flow from
    blocks with odds above 0 to those below."""
    left = list(odds)
    edges: list[dict[int, float]] = [{} for _ in odds]
    for a, b, strength in ties:
        edges[a][b] = edges[a].get(b, 0.0) + strength
        edges[b][a] = edges[b].get(a, 0.0) + strength

    # Blocks from which no more flow can get to the sink: they are on the
    # source's side for good, and no later search need enter them.
    closed = [False] * len(odds)
    for source in range(len(odds)):
        while left[source] > 1e-9 and not closed[source]:
            found, queue, end = {source: -1}, deque([source]), -1
            while queue and end < 0:
                i = queue.popleft()
                for j, room in edges[i].items():
                    if room > 1e-9 and j not in found and not closed[j]:
                        found[j] = i
                        if left[j] < -1e-9:
                            end = j
                            break
                        queue.append(j)
            if end < 0:
                for i in found:
                    closed[i] = True
                break
            path = [end]
            while found[path[-1]] >= 0:
                path.append(found[path[-1]])
            flow = min(left[source], -left[end], *(edges[b][a] for a, b in zip(path, path[1:])))
            left[source] -= flow
            left[end] += flow
            for a, b in zip(path, path[1:]):
                edges[b][a] -= flow
                edges[a][b] += flow
    return closed


def main_text(page: str | None) -> str:
    """Content blocks of a page, one a line."""
    if not page:
        return ""
    blocks = blocks_of(page)
    odds = [b[1] for b in blocks]
    keep = minimum_cut(odds, _ties(blocks)) if min(odds, default=0) < 0 < max(odds, default=0) else [x > 0 for x in odds]
    return "\n".join(b[0] for b, k in zip(blocks, keep) if k)


def extracted(html: Column) -> Column:
    """Main text column; a null or empty page has an empty text."""

    @F.arrow_udf("string")
    def texts(pages: pa.Array) -> pa.Array:
        return pa.array((main_text(p.as_py()) for p in pages), pa.string())

    return texts(html)


def extract_pages(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """One row per page: its id, its url and ``text``, the main text of the whole
    page with one line per block. Nulls in id or url stay; repeated rows repeat."""
    return pages.select(F.col(id_col), F.col(url_col), extracted(F.col(html_col)).alias("text"))
