"""Card lists: ``array<struct<pos INT, qty INT, name STRING>>`` per zone, and
their '<count> <name>' text form."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardsmith.functions.text import ustrip

CARD = T.StructType(
    [
        T.StructField("pos", T.IntegerType()),
        T.StructField("qty", T.IntegerType()),
        T.StructField("name", T.StringType()),
    ]
)
CARD_LIST = T.ArrayType(CARD)


def empty_cards() -> Column:
    return F.array().cast(CARD_LIST)


def card(pos: Column, qty: Column, name: Column) -> Column:
    return F.struct(
        pos.cast("int").alias("pos"), qty.cast("int").alias("qty"), name.cast("string").alias("name")
    )


def pack(cards: Column) -> Column:
    """Aggregate card structs into a list ordered by pos (empty when none)."""
    return F.array_sort(F.collect_list(cards))


def pack_where(cond: Column, cards: Column) -> Column:
    """Aggregate only the cards meeting cond, ordered by pos."""
    return F.array_sort(F.collect_list(F.when(cond, cards)))


def card_lines(cards: Column | str) -> Column:
    """'<qty> <name>' per entry in pos order; NULL list stays NULL."""
    c = F.col(cards) if isinstance(cards, str) else cards
    return F.transform(
        F.array_sort(c), lambda x: F.concat(x["qty"].cast("string"), F.lit(" "), x["name"])
    )


def parse_line(line: Column) -> Column:
    """struct(qty, name) of a '<count> <name>' line (inverse of card_lines)."""
    return F.struct(
        F.regexp_extract(line, r"^(-?[0-9]+) ", 1).try_cast("int").alias("qty"),
        F.regexp_extract(line, r"(?s)^-?[0-9]+ (.*)$", 1).alias("name"),
    )


def read_count(text: Column) -> Column:
    """Number of copies that a count text says: 1 when there is none, null when it
    isn't a whole number."""
    return F.when(text.isNull(), F.lit(1)).otherwise(ustrip(text).try_cast("int"))


def is_bad_count(text: Column) -> Column:
    """Whether a count text is anything but digits that fit an int."""
    plain = ustrip(text)
    return text.isNotNull() & ~(plain.rlike("^[0-9]+$") & plain.try_cast("int").isNotNull())


def zone_cards(entries: Column, zone: str) -> Column:
    """Card list of one zone from entries (``zone, count, name``) in page order."""
    return F.transform(F.filter(entries, lambda e: e["zone"] == zone), lambda e, i: card(i + 1, read_count(e["count"]), e["name"]))
