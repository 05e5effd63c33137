"""Shred html pages into an ordered node table, so that every selector of the
site layouts becomes a row filter or a group-by.

This is the only Python stage of the extraction jobs. It runs in
``mapInArrow``: each task parses the pages of its own input split with the
standard-library HTML tokenizer and emits Arrow batches of node rows. Nothing
is shuffled here; the html column never leaves the scan stage.

One row per element and per text node, in document order:

  page_id   the page
  pos       0-based document-order number of the node
  end_pos   pos of the node's last descendant (pos itself for leaves)
  depth     number of ancestors
  tag       lower-case tag name, '#text' for a text node
  id, cls, href  attributes of an element (NULL when absent)
  text      the text of a text node (character references decoded)
  parent    pos of the parent element (-1 at the top)
  sib       1-based index among the parent's children with the same tag
  path      ancestors from the top down: array<struct<pos, tag, id, cls, sib>>

Tree repair follows the HTML parsing rules a browser applies to the markup
found in fetched pages: void elements never open, a new ``<p>`` or block
element closes an open ``<p>`` (with inline elements left open inside it),
``<li>``, ``<dt>``/``<dd>``, ``<tr>``, ``<td>``/``<th>`` and ``<option>`` close
an open sibling of their kind, and an end tag closes every element opened after
its match. Text inside ``<script>`` and ``<style>`` is not emitted.
"""

from __future__ import annotations

import re
from html import unescape
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardsmith.config import ship_by_value

PATH_STEP = T.StructType(
    [
        T.StructField("pos", T.IntegerType()),
        T.StructField("tag", T.StringType()),
        T.StructField("id", T.StringType()),
        T.StructField("cls", T.StringType()),
        T.StructField("sib", T.IntegerType()),
    ]
)

NODE_SCHEMA = T.StructType(
    [
        T.StructField("page_id", T.LongType()),
        T.StructField("pos", T.IntegerType()),
        T.StructField("end_pos", T.IntegerType()),
        T.StructField("depth", T.IntegerType()),
        T.StructField("tag", T.StringType()),
        T.StructField("id", T.StringType()),
        T.StructField("cls", T.StringType()),
        T.StructField("href", T.StringType()),
        T.StructField("text", T.StringType()),
        T.StructField("parent", T.IntegerType()),
        T.StructField("sib", T.IntegerType()),
        T.StructField("path", T.ArrayType(PATH_STEP)),
    ]
)

# HTML void elements: they never have content or an end tag.
VOID_TAGS = frozenset(
    "area base br col embed hr img input keygen link meta param source track wbr".split()
)
# Start tags that close an open <p>.
CLOSES_P = frozenset(
    "address article aside blockquote center details dialog dir div dl fieldset "
    "figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr main menu "
    "nav ol p pre section table ul".split()
)
# Start tag -> open sibling tags it closes, and the tags that bound the search.
IMPLIED_END = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr", "td", "th"}, {"table", "tbody", "thead", "tfoot"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
    "option": ({"option"}, {"select", "datalist"}),
}
# Elements whose content is not document text.
RAW_TEXT = frozenset({"script", "style"})
# An open <p> is not closed across these (its scope ends at them).
P_SCOPE_BOUNDARY = frozenset({"td", "th", "table", "button", "object", "marquee", "template"})
# Text and the tag after it, written plainly, as nearly all tags are.
_PLAIN = re.compile(
    r'([^<]*)<(?:/([a-z][a-z0-9]*)|(?!(?:script|style|title|textarea|xmp|iframe|noembed|noframes|noscript|plaintext)\b)'
    r'([a-z][a-z0-9]*)((?: [a-z][a-z-]*="[^"&]*")*))>'
)
# Text and other markup that is whole by itself: tags with character references or in
# capitals, raw text elements, comments and declarations.
_WHOLE = re.compile(
    r'[^<]*<(?:(script|style|title)(?:\s+[a-z-]+="[^"<>]*")*>[^<]*</\1'
    r'|(?!(?:script|style|title|textarea|xmp|iframe|noembed|noframes|noscript|plaintext)\b)[a-z][a-z0-9]*(?:\s+[a-z-]+="[^"<>]*")*\s*/?'
    r'|!doctype[^<>]*|!--[^<>-]+--)>', re.ASCII | re.IGNORECASE
)
_NO_ATTRIBUTES = (None, None, None)
_ATTRIBUTE = re.compile(r' ([a-z-]+)="([^"]*)"')


class _TreeBuilder(HTMLParser):
    """Nodes are kept as columns, which take far less memory and time than a list each."""

    def __init__(self, paths: bool) -> None:
        super().__init__(convert_charrefs=True)
        self.ends: list[int] = []
        self.depths: list[int] = []
        self.tags: list[str] = []
        self.attributes: list[tuple] = []  # id, class, href; equal ones of plain tags are one object
        self.texts: list[str | None] = []
        self.parents: list[int] = []
        self.sibs: list[int] = []
        self.paths: list[list[int]] | None = [] if paths else None
        self.stack: list[int] = []  # pos of open elements
        self.open_tags: list[str] = []  # and their tags
        self.sib_counts: list[dict] = [{}]  # per open element (+ top level)
        self.last_text: list[int | None] = [None]

    # -- helpers
    def _pop(self) -> None:
        self.ends[self.stack.pop()] = len(self.tags) - 1
        self.open_tags.pop()
        self.sib_counts.pop()
        self.last_text.pop()

    def _close_until(self, i: int) -> None:
        while len(self.stack) > i:
            self._pop()

    def _close_p(self) -> None:
        for i in range(len(self.stack) - 1, -1, -1):
            t = self.open_tags[i]
            if t == "p":
                self._close_until(i)
                return
            if t in P_SCOPE_BOUNDARY:
                return

    def _new_node(self, tag: str, attributes: tuple[str | None, str | None, str | None], text: str | None) -> int:
        stack, counts, pos = self.stack, self.sib_counts[-1], len(self.tags)
        counts[tag] = sib = counts.get(tag, 0) + 1
        self.ends.append(pos)
        self.depths.append(len(stack))
        self.tags.append(tag)
        self.attributes.append(attributes)
        self.texts.append(text)
        self.parents.append(stack[-1] if stack else -1)
        self.sibs.append(sib)
        if self.paths is not None:
            self.paths.append(stack.copy())
        return pos

    def updatepos(self, i: int, j: int) -> int:
        """Line numbers are not needed."""
        return j

    def read(self, html: str) -> None:
        """Read a page. Plain tags are taken as they stand; other markup goes through the
        tokenizer, and so does all that follows markup which isn't well formed."""
        at, size, known, match = 0, len(html), {}, _PLAIN.match
        stack, open_tags, sib_counts, last_text = self.stack, self.open_tags, self.sib_counts, self.last_text
        while at < size:
            plain = match(html, at)
            if plain is None:
                whole = _WHOLE.match(html, at)
                end = whole.end() if whole else len(html)
                self.feed(html[at:end])
                at = end
                continue
            at = plain.end()
            text, closed, tag, attrs = plain.groups()
            if text:
                text = unescape(text) if "&" in text else text
                if last_text[-1] is None and not (open_tags and open_tags[-1] in RAW_TEXT):
                    last_text[-1] = self._new_node("#text", _NO_ATTRIBUTES, text)
                else:
                    self.handle_data(text)
            if closed:
                if open_tags and open_tags[-1] == closed:
                    self.ends[stack.pop()] = len(self.tags) - 1
                    open_tags.pop()
                    sib_counts.pop()
                    last_text.pop()
                    last_text[-1] = None
                else:
                    self.handle_endtag(closed)
                continue
            if attrs not in known:
                # Of an attribute given twice, the first counts.
                found = dict(reversed(_ATTRIBUTE.findall(attrs)))
                known[attrs] = found.get("id"), found.get("class"), found.get("href")
            self._open(tag, known[attrs])

    def _open(self, tag: str, attributes: tuple[str | None, str | None, str | None]) -> None:
        if tag in CLOSES_P and "p" in self.open_tags:
            self._close_p()
        rule = IMPLIED_END.get(tag)
        if rule is not None:
            closes, bounds = rule
            for i in range(len(self.stack) - 1, -1, -1):
                t = self.open_tags[i]
                if t in closes:
                    self._close_until(i)
                    break
                if t in bounds:
                    break
        self.last_text[-1] = None
        pos = self._new_node(tag, attributes, None)
        if tag not in VOID_TAGS:
            self.stack.append(pos)
            self.open_tags.append(tag)
            self.sib_counts.append({})
            self.last_text.append(None)

    # -- tokenizer callbacks
    def handle_starttag(self, tag, attrs):
        a = {}
        for k, v in attrs:
            if k not in a:
                a[k] = v if v is not None else ""
        self._open(tag, (a.get("id"), a.get("class"), a.get("href")))

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in VOID_TAGS and self.open_tags and self.open_tags[-1] == tag:
            self._pop()

    def handle_endtag(self, tag):
        for i in range(len(self.stack) - 1, -1, -1):
            if self.open_tags[i] == tag:
                self._close_until(i)
                self.last_text[-1] = None
                return

    def handle_data(self, data):
        if self.open_tags and self.open_tags[-1] in RAW_TEXT:
            return
        if not data:
            return
        prev = self.last_text[-1]
        if prev is not None:
            self.texts[prev] += data
            return
        self.last_text[-1] = self._new_node("#text", _NO_ATTRIBUTES, data)

    def columns(self) -> list[list]:
        self.close()
        self._close_until(0)
        n = len(self.tags)
        paths = [None] * n if self.paths is None else self.paths
        attributes = zip(*self.attributes) if n else ((), (), ())
        return [list(range(n)), self.ends, self.depths, self.tags, *map(list, attributes), self.texts, self.parents, self.sibs, paths]

    def finish(self) -> list[list]:
        return [list(row) for row in zip(*self.columns())]


def node_columns(html: str, paths: bool = False) -> list[list]:
    """Nodes of one page as columns: pos, end_pos, depth, tag, id, cls, href, text,
    parent, sib, path; the path (the pos of each ancestor) only when asked for."""
    b = _TreeBuilder(paths)
    b.read(html)
    return b.columns()


def shred_html(html: str, paths: bool = False) -> list[list]:
    """The nodes of ``node_columns`` as rows."""
    return [list(row) for row in zip(*node_columns(html, paths))]


_ARROW_SCHEMA = pa.schema(
    [
        ("page_id", pa.int64()),
        ("pos", pa.int32()),
        ("end_pos", pa.int32()),
        ("depth", pa.int32()),
        ("tag", pa.string()),
        ("id", pa.string()),
        ("cls", pa.string()),
        ("href", pa.string()),
        ("text", pa.string()),
        ("parent", pa.int32()),
        ("sib", pa.int32()),
        (
            "path",
            pa.list_(
                pa.struct(
                    [
                        ("pos", pa.int32()),
                        ("tag", pa.string()),
                        ("id", pa.string()),
                        ("cls", pa.string()),
                        ("sib", pa.int32()),
                    ]
                )
            ),
        ),
    ]
)

_FLUSH_ROWS = 65536
_STEP_TYPE = _ARROW_SCHEMA.field("path").type.value_type


def _node_batch(pages: list[tuple[int, list[list]]], keep_tags: frozenset[str] | None) -> pa.RecordBatch:
    """Node rows of some parsed pages. A path is looked up in the columns of all nodes."""
    columns = [[] for _ in range(11)]
    kept, steps, offsets = [], [], [0]
    for page_id, (*nodes, paths) in pages:
        first = len(columns[0])
        ancestors = []
        for i, (tag, path) in enumerate(zip(nodes[3], paths), first):
            if keep_tags is None or tag in keep_tags:
                kept.append(i)
                ancestors += path
                offsets.append(offsets[-1] + len(path))
        steps.append(np.array(ancestors, np.int64) + first)
        columns[0] += [page_id] * len(paths)
        for column, values in zip(columns[1:], nodes):
            column += values
    nodes = pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, _ARROW_SCHEMA)], list(_ARROW_SCHEMA.names[:11]))
    step = pa.StructArray.from_arrays([nodes.column(f.name) for f in _STEP_TYPE], fields=list(_STEP_TYPE))
    path = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), step.take(pa.array(np.concatenate(steps))))
    if keep_tags is not None:
        nodes = nodes.take(pa.array(kept, pa.int64()))
    return pa.RecordBatch.from_arrays([*nodes.columns, path], schema=_ARROW_SCHEMA)


def _shred_batches(batches, keep_tags):
    parsed, n = [], 0
    for batch in batches:
        # One page at a time: a batch may hold thousands of bodies.
        for page_id, html in zip(batch.column("page_id"), batch.column("html")):
            if not html.is_valid:
                continue
            parsed.append((page_id.as_py(), node_columns(html.as_py(), paths=True)))
            n += len(parsed[-1][1][0])
            if n >= _FLUSH_ROWS:
                yield _node_batch(parsed, keep_tags)
                parsed, n = [], 0
    if parsed:
        yield _node_batch(parsed, keep_tags)


def shred(pages: DataFrame, keep_tags: set[str] | None = None) -> DataFrame:
    """Node table of the pages (columns ``page_id`` and ``html`` are read). Pages are
    parsed in the tasks that scan them: the size of scan splits sets how many.

    ``keep_tags`` drops, inside the task, node rows of other tags (use '#text'
    for text nodes); ancestry is kept in ``path`` either way. Apply page
    filters before this call: Catalyst cannot push them through the Python
    stage. Repeated page rows give repeated node rows; de-duplicate the small
    selected rows by (page_id, pos) afterwards.
    """
    ship_by_value(__name__)
    tags = frozenset(keep_tags) if keep_tags is not None else None
    src = pages.select("page_id", "html").filter(F.col("html").isNotNull())
    return src.mapInArrow(lambda it: _shred_batches(it, tags), NODE_SCHEMA)
