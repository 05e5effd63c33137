"""Pages as one nested row each, so that a page is read without moving its parts.

``page_trees`` parses each page where it is scanned and adds ``nodes``: an array of
its elements and texts in document order. A node's ``pos`` is its place in the
array, ``end`` that of its last descendant and ``parent`` that of its parent. What
lies inside an element is therefore a slice, and a parent is one lookup; selectors
are array functions over these, with the tests of ``operators.select``.

The element table of ``operators.shred`` has the same nodes as rows, for jobs that
want them all.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardsmith.config import ship_by_value
from cardsmith.operators.select import Pred
from cardsmith.operators.shred import node_columns

NODES = "array<struct<pos:int,end:int,tag:string,id:string,cls:string,href:string,text:string,parent:int,sib:int>>"
_FIELDS = {"pos": pa.int32(), "end": pa.int32(), "tag": pa.string(), "id": pa.string(), "cls": pa.string(), "href": pa.string(), "text": pa.string(), "parent": pa.int32(), "sib": pa.int32()}
# Where the parser's columns hold them.
_PLACES = (0, 1, 3, 4, 5, 6, 7, 8, 9)
# Nodes that a task gathers before it hands pages on.
_FLUSH_NODES = 1 << 14


def _trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        kept = [n for n in batch.schema.names if n != "html"]
        first, columns, offsets = 0, [[] for _ in _PLACES], [0]
        for i, html in enumerate(batch.column("html"), 1):
            page = node_columns(html.as_py())
            for column, place in zip(columns, _PLACES):
                column += page[place]
            offsets.append(len(columns[0]))
            if offsets[-1] >= _FLUSH_NODES or i == len(batch):
                nodes = pa.StructArray.from_arrays([pa.array(c, t) for c, t in zip(columns, _FIELDS.values())], list(_FIELDS))
                part = batch.slice(first, i - first)
                yield pa.RecordBatch.from_arrays([*(part.column(n) for n in kept), pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), nodes)], [*kept, "nodes"])
                first, columns, offsets = i, [[] for _ in _PLACES], [0]


def page_trees(pages: DataFrame, *columns: str) -> DataFrame:
    """The given ``columns`` of each page and its ``nodes``. Pages without html are
    left out, and repeated pages stay repeated. Filter the pages before."""
    ship_by_value(__name__)
    ship_by_value(node_columns.__module__)
    rows = pages.where(F.col("html").isNotNull()).select(*columns, "html")
    kept = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in rows.schema if f.name != "html")
    return rows.mapInArrow(_trees, f"{kept}nodes {NODES}")


def inside(nodes: Column, element: Column) -> Column:
    """All nodes under an element."""
    return F.slice(nodes, element["pos"] + 2, element["end"] - element["pos"])


def parent(nodes: Column, node: Column) -> Column:
    """A node's parent; null at the top."""
    return F.get(nodes, node["parent"])


def elements(among: Column, test: Pred) -> Column:
    return F.filter(among, lambda n: (n["tag"] != "#text") & test(n))


def texts(among: Column, nodes: Column | None = None, within: Pred | None = None, under: Pred | None = None) -> Column:
    """Text nodes ``among`` some, whose parent meets ``within`` and its parent ``under``."""

    def test(n: Column) -> Column:
        ok = n["tag"] == "#text"
        if within is not None:
            ok &= F.coalesce(within(parent(nodes, n)), F.lit(False))
        if under is not None:
            ok &= F.coalesce(under(parent(nodes, parent(nodes, n))), F.lit(False))
        return ok

    return F.filter(among, test)


def joined(found: Column, sep: str = "") -> Column:
    """The texts of text nodes as one."""
    return F.array_join(F.transform(found, lambda n: n["text"]), sep)


def first_text(found: Column) -> Column:
    """The text of the first of some text nodes; null when there is none."""
    return F.get(found, F.lit(0))["text"]


def first_filled(nodes: Column, test: Pred) -> Column:
    """All text of the first element that meets ``test`` and has any."""
    whole = F.transform(elements(nodes, test), lambda e: joined(texts(inside(nodes, e))))
    return F.get(F.filter(whole, lambda t: t != ""), F.lit(0))
