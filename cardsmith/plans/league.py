"""League result pages -> deck rows and tournament rows.

A league page has a title (``h1``, or its ``span``), a posted date in
``p.posted-in`` and a ``div.decklists`` whose div children are deck blocks.
Each block has a player heading (``h4``) and card rows (``span.row``) in a
main container and a sideboard container; a card row holds a count and a name
(a link, or plain text).

Plan: each page is parsed where it is scanned and stays one row; its fields and
deck blocks are read with array functions, and deck rows come out of it without
any exchange. Only the last-write-wins step moves rows, by deck key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsmith.config import materialize, run_folder
from cardsmith.functions.cards import zone_cards
from cardsmith.functions.dates import parse_long_date
from cardsmith.functions.formats import league_format
from cardsmith.functions.text import ustrip
from cardsmith.operators import select as S
from cardsmith.operators import tree
from cardsmith.plans import records as R
from cardsmith.sources import tables as T

SOURCE = "league"
# Name of a league page's tournament: title, ISO date and format (fixed text
# that stored records carry).
TOURNAMENT_NAME = "MTGO %s %s (%s)"


POSTED = S.both(S.tag_is("p"), S.has_class("posted-in"))


def card_entries(nodes: Column, among: Column) -> Column:
    """Named card rows ``among`` a deck block's nodes, in page order: array of ``zone,
    count, name``."""
    row = S.both(S.tag_is("span"), S.has_class("row"))
    count = S.both(S.tag_is("span"), S.has_class("card-count"))
    name = S.both(S.tag_is("span"), S.has_class("card-name"))

    # What several tests of a row look at is found once.
    found = lambda r: F.struct(tree.texts(tree.inside(nodes, r)).alias("texts"), tree.parent(nodes, r).alias("above"))

    def entry(r: Column) -> Column:
        inner, above = r["texts"], r["above"]
        is_main = (above["tag"] == "div") & S.has_class("sorted-by-overview-container")(tree.parent(nodes, above))
        named = F.coalesce(tree.first_text(tree.texts(inner, nodes, S.tag_is("a"), name)), tree.first_text(tree.texts(inner, nodes, name)))
        return F.struct(
            F.when(is_main, "main").when(S.has_class("sorted-by-sideboard-container")(above), "side").alias("zone"),
            tree.first_text(tree.texts(inner, nodes, count)).alias("count"), named.alias("name"),
        )

    return F.filter(F.transform(F.transform(tree.elements(among, row), found), entry), lambda e: e["zone"].isNotNull() & e["name"].isNotNull())


def league_pages(pages: DataFrame) -> DataFrame:
    """One row per league page: ``page_id, url, fetched_at, crawl_id``, its ``title``,
    ``posted`` text and ``blocks`` (player, card entries) in page order."""
    nodes = F.col("nodes")
    is_block = lambda n: (n["tag"] == "div") & F.coalesce(S.both(S.tag_is("div"), S.has_class("decklists"))(tree.parent(nodes, n)), F.lit(False))
    block = lambda inner: F.struct(
        # The heading says "player (wins-losses)".
        F.coalesce(F.substring_index(tree.first_text(tree.texts(inner, nodes, S.tag_is("h4"))), " (", 1), F.lit("")).alias("player"),
        card_entries(nodes, inner).alias("entries"),
    )
    span_title = tree.joined(tree.texts(nodes, nodes, S.tag_is("span"), S.tag_is("h1")), " ")
    found = tree.page_trees(pages.where(F.col("source") == SOURCE), "page_id", "url", "fetched_at", "crawl_id")
    return found.select(
        "page_id", "url", "fetched_at", "crawl_id",
        F.when(span_title != "", span_title).otherwise(tree.joined(tree.texts(nodes, nodes, S.tag_is("h1")), " ")).alias("title"),
        tree.first_filled(nodes, POSTED).alias("posted"),
        F.transform(F.transform(F.filter(nodes, is_block), lambda b: tree.inside(nodes, b)), block).alias("blocks"),
    )


def league_blocks(pages: DataFrame) -> DataFrame:
    """One row per deck block of ``league_pages``: the page's columns but the blocks,
    ``page_part`` (from 0), ``player``, ``main`` and ``side``."""
    kept = [c for c in pages.columns if c != "blocks"]
    blocks = pages.select(*kept, F.posexplode("blocks").alias("page_part", "b"))
    return blocks.select(*kept, "page_part", "b.player", zone_cards(F.col("b.entries"), "main").alias("main"), zone_cards(F.col("b.entries"), "side").alias("side"))


def league_deck_blocks(spark: SparkSession, base: str) -> DataFrame:
    """Deck blocks of every league page with their ordered card rows."""
    blocks = league_blocks(league_pages(T.read_pages(spark, base)))
    return blocks.select("page_id", "page_part", "player", "main", "side").dropDuplicates(["page_id", "page_part"])


def league_parts(pages: DataFrame, found: DataFrame | None = None):
    """(deck candidates, tournament candidates, per-page block counts). ``found`` are
    the ``league_pages`` when already written."""
    # Written once, as both stores come from it; page bodies stay behind.
    found = materialize(league_pages(pages)) if found is None else found
    pages_f = found.select(
        "page_id", "url", "fetched_at", "crawl_id", "title", parse_long_date(F.col("posted")).alias("posted_date"),
        league_format(F.col("title")).alias("fmt"), "blocks",
    )
    tname = F.format_string(
        TOURNAMENT_NAME, ustrip(F.col("title")), F.date_format("posted_date", "yyyy-MM-dd"), F.col("fmt")
    )
    pages_f = pages_f.withColumn("tname", F.when(F.col("posted_date").isNotNull(), tname))
    decks = league_blocks(pages_f).select(
        F.lit(SOURCE).alias("source"),
        "page_id",
        "fetched_at",
        "crawl_id",
        "url",
        "page_part",
        F.col("player").alias("name"),
        F.col("player").alias("author"),
        F.lit(1).alias("place"),
        F.col("fmt").alias("deck_format"),
        F.col("tname").alias("tournament_name"),
        F.col("url").alias("tournament_url"),
        F.col("posted_date").alias("tournament_date"),
        F.col("main").alias("mainboard"),
        F.when(F.col("fmt") != "Commander", F.col("side")).alias("sideboard"),
        F.when(F.col("fmt") == "Commander", F.col("side")).alias("commandzone"),
        F.when(F.col("posted_date").isNull(), F.lit("no_date")).alias("reason"),
    )
    with_counts = pages_f.withColumn("n_blocks", F.size("blocks")).drop("blocks").dropDuplicates(["page_id"])
    tours = with_counts.filter(F.col("n_blocks") > 0).select(
        F.lit(SOURCE).alias("source"),
        "page_id",
        "fetched_at",
        F.col("tname").alias("name"),
        "url",
        F.col("fmt").alias("tournament_format"),
        F.col("posted_date").alias("start_date"),
        F.col("posted_date").alias("end_date"),
        F.when(F.col("posted_date").isNull(), F.lit("no_date")).alias("reason"),
    )
    return R.deck_candidates(decks), R.tournament_candidates(tours), with_counts


DECK_COLUMNS = [
    "key", "url", "page_part", "name", "author", "place", "deck_format",
    "tournament_name", "tournament_url", "tournament_date",
    "mainboard", "sideboard", "commandzone", "page_id", "fetched_at",
]


def league_crawl(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """League pages -> keyed deck rows (last write wins per key), writing the
    tournament store and the rejects table under ``out`` (a new run folder
    unless given)."""
    from cardsmith.plans import store_io

    decks, tours, _ = league_parts(T.read_pages(spark, base))
    decks = store_io.write_side_outputs(decks, tours, out or run_folder(spark, "league_crawl"))
    stored = R.latest_per_key(R.deck_gate(decks), "key", R.deck_order())
    return stored.select(*DECK_COLUMNS)


def tournaments_with_decks(spark: SparkSession, base: str) -> DataFrame:
    """Per dated league page: number of deck blocks and whether its tournament
    is emitted (only pages with at least one deck emit one)."""
    _, _, counts = league_parts(T.read_pages(spark, base))
    return counts.filter(F.col("posted_date").isNotNull()).select(
        "page_id", "n_blocks", (F.col("n_blocks") > 0).alias("emitted")
    )
