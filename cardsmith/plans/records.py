"""The two record types every site layout produces, their gates and the
last-write-wins rule.

Deck candidates carry the twelve deck fields plus bookkeeping (source, page,
fetch time, a reject reason set by the layout when parsing failed). The deck
gate stores a candidate when it has no reject reason and its mainboard, name
and author are set (empty values pass). Tournaments are kept when they have a
name and a start date; the end date defaults to the start date.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardsmith.functions.cards import CARD_LIST
from cardsmith.functions.keys import deck_key, tournament_key

DECK_FIELDS = [
    ("name", T.StringType()),
    ("author", T.StringType()),
    ("url", T.StringType()),
    ("place", T.IntegerType()),
    ("tournament_url", T.StringType()),
    ("tournament_name", T.StringType()),
    ("deck_format", T.StringType()),
    ("tournament_date", T.DateType()),
    ("mainboard", CARD_LIST),
    ("sideboard", CARD_LIST),
    ("commandzone", CARD_LIST),
    ("page_part", T.IntegerType()),
]
DECK_META = [
    ("source", T.StringType()),
    ("page_id", T.LongType()),
    ("fetched_at", T.TimestampType()),
    ("crawl_id", T.StringType()),
    ("reason", T.StringType()),
]
TOURNAMENT_FIELDS = [
    ("name", T.StringType()),
    ("url", T.StringType()),
    ("tournament_format", T.StringType()),
    ("start_date", T.DateType()),
    ("end_date", T.DateType()),
]
TOURNAMENT_META = [
    ("source", T.StringType()),
    ("page_id", T.LongType()),
    ("fetched_at", T.TimestampType()),
    ("line_no", T.LongType()),
    ("reason", T.StringType()),
]


def _conform(df: DataFrame, fields) -> list[Column]:
    have = set(df.columns)
    return [
        (F.col(n).cast(t) if n in have else F.lit(None).cast(t)).alias(n) for n, t in fields
    ]


def deck_candidates(df: DataFrame) -> DataFrame:
    """Conform a layout's deck rows to the common columns and add the key."""
    out = df.select(*_conform(df, DECK_FIELDS + DECK_META))
    return out.withColumn("key", deck_key("url", "page_part"))


def tournament_candidates(df: DataFrame) -> DataFrame:
    out = df.select(*_conform(df, TOURNAMENT_FIELDS + TOURNAMENT_META))
    return out.withColumn("key", tournament_key("name"))


def deck_faults() -> Column:
    """Everything that keeps a deck candidate out of the store: the layout's reason,
    and each field it lacks."""
    lacks = (F.when(F.col(c).isNull(), F.lit(f"no_{c}")) for c in ("mainboard", "name", "author"))
    return F.array_compact(F.array(F.col("reason"), *lacks))


def deck_status(cands: DataFrame) -> DataFrame:
    """Add status 'stored' / 'rejected', all ``faults`` and the final reason, which is
    the first of them."""
    passes = F.size("faults") == 0
    return cands.withColumn("faults", deck_faults()).withColumn("status", F.when(passes, "stored").otherwise("rejected")).withColumn(
        "reason", F.when(passes, F.lit(None).cast("string")).otherwise(F.coalesce("reason", F.lit("missing_fields")))
    )


def deck_gate(cands: DataFrame) -> DataFrame:
    """Candidates that pass the deck gate."""
    return deck_status(cands).filter(F.col("status") == "stored").drop("status", "reason", "faults")


def rejected(with_status: DataFrame) -> DataFrame:
    """Rows of the rejects table, from candidates with their status."""
    return with_status.filter(F.col("status") == "rejected").select("source", "page_id", "page_part", "url", "reason", "faults")


def deck_rejects(cands: DataFrame) -> DataFrame:
    return rejected(deck_status(cands))


def passes_tournament_gate() -> Column:
    return F.col("reason").isNull() & F.col("name").isNotNull() & F.col("start_date").isNotNull()


def tournament_gate(cands: DataFrame) -> DataFrame:
    kept = cands.filter(passes_tournament_gate())
    return kept.withColumn("end_date", F.coalesce("end_date", "start_date"))


def latest_per_key(df: DataFrame, key: str, order: list[Column]) -> DataFrame:
    """Last write wins: per key, the row with the greatest order tuple.

    ``max_by`` has a partial step, so a key repeated a million times is reduced
    in the map tasks before the shuffle (a window would send every copy).
    """
    cols = [c for c in df.columns]
    row = F.struct(*[F.col(c) for c in cols])
    ordering = F.struct(*order)
    best = df.groupBy(key).agg(F.max_by(row, ordering).alias("r"))
    return best.select(*[F.col("r")[c].alias(c) for c in cols])


def deck_order() -> list[Column]:
    return [F.col("fetched_at"), F.col("page_id"), F.col("page_part")]


def tournament_order() -> list[Column]:
    """Page rows beat calendar rows (no fetch); calendar rows by line_no."""
    return [
        F.col("fetched_at").isNotNull(),
        F.col("fetched_at"),
        F.col("page_id"),
        F.col("line_no"),
    ]


def first_per_key(df: DataFrame, keys: list[str], order: list[Column]) -> DataFrame:
    """Per key, the row with the smallest order tuple."""
    cols = df.columns
    best = df.groupBy(*keys).agg(F.min_by(F.struct(*[F.col(c) for c in cols]), F.struct(*order)).alias("r"))
    return best.select(*[F.col("r")[c].alias(c) for c in cols])
