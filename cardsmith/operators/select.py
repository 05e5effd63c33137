"""Selectors over the node table (see ``operators.shred``).

Every node carries its ancestors in ``path`` (top down), so tests such as
"a text node inside a span whose class contains 'row' whose parent is the
sideboard container" are row-local array expressions: no self-join and no
range join. Grouping "everything under the k-th deck block" is a group-by on
that block's ``pos``, read from ``path``.
"""

from __future__ import annotations

from typing import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Pred = Callable[[Column], Column]


def has_class(value: str) -> Pred:
    """Class attribute contains the text (XPath ``contains(@class, v)``)."""
    return lambda s: F.coalesce(s["cls"], F.lit("")).contains(value)


def id_is(value: str) -> Pred:
    return lambda s: F.coalesce(s["id"], F.lit("")) == value


def tag_is(*tags: str) -> Pred:
    return lambda s: s["tag"].isin(*tags)


def both(a: Pred, b: Pred) -> Pred:
    return lambda s: a(s) & b(s)


def step_at(path: Column, index0: Column) -> Column:
    """Path step at a 0-based index; NULL when out of range."""
    return F.when((index0 >= 0) & (index0 < F.size(path)), F.get(path, index0.cast("int")))


def first_index(path: Column, pred: Pred) -> Column:
    """1-based index of the top-most ancestor matching pred; 0 when none."""
    return F.array_position(F.transform(path, pred), F.lit(True)).cast("int")


def last_index(path: Column, pred: Pred) -> Column:
    """1-based index of the nearest (deepest) ancestor matching pred; 0 when none."""
    r = F.array_position(F.reverse(F.transform(path, pred)), F.lit(True)).cast("int")
    return F.when(r > 0, F.size(path) - r + 1).otherwise(F.lit(0))


def nearest(path: Column, pred: Pred) -> Column:
    """Nearest ancestor step matching pred (NULL when none)."""
    i = last_index(path, pred)
    return step_at(path, i - 1)


def parent_step(path: Column) -> Column:
    return step_at(path, F.size(path) - 1)


def grandparent_step(path: Column) -> Column:
    return step_at(path, F.size(path) - 2)


def child_under(path: Column, pred: Pred, self_pos: Column | None = None) -> Column:
    """pos of the ancestor directly below the top-most ancestor matching pred;
    ``self_pos`` when the node itself is that child; NULL when no match."""
    i = first_index(path, pred)
    nxt = step_at(path, i)["pos"]
    if self_pos is None:
        return F.when(i > 0, nxt)
    return F.when(i > 0, F.coalesce(nxt, self_pos))


def any_step(path: Column, pred: Pred) -> Column:
    return F.exists(path, pred)


def texts(nodes: DataFrame) -> DataFrame:
    return nodes.filter(F.col("tag") == "#text")


def elements(nodes: DataFrame) -> DataFrame:
    return nodes.filter(F.col("tag") != "#text")


def joined_text(values: Column, sep: str) -> Column:
    """Join collected struct(pos, text) values in document order."""
    return F.array_join(F.transform(F.array_sort(values), lambda x: x["text"]), sep)


def collect_text(pos: Column, text: Column) -> Column:
    """Aggregate: struct(pos, text) values, duplicates removed, for joined_text.
    Repeated page rows give equal structs, so a set is exact."""
    return F.collect_set(F.struct(pos.alias("pos"), text.alias("text")))
