"""Vault site: ranked search pages and deck pages.

A search page (``/decks/search/``) stands for a daily "top views" tournament
of its crawl. A deck page carries its deck as a JSON object assigned to
``deck_json`` in a script, a legality banner and the owner's folder title.
Decks attach to the latest search page of the same crawl fetched at or before
them: an as-of join (``operators.asof``). No html
tree is built: every field is a built-in regular expression or ``from_json``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsmith.config import materialize, run_folder
from cardsmith.functions.cards import card, empty_cards
from cardsmith.functions.text import strip_tags, ustrip
from cardsmith.operators.asof import latest_before
from cardsmith.plans import records as R
from cardsmith.sources import tables as T

SOURCE = "vault"
# Name of the daily tournament of the ranked search pages, before the crawl
# date (fixed text that stored records carry).
SEARCH_TOURNAMENT_PREFIX = "DeckStats Commander Top Views "
SEARCH = "/decks/search/"
VAULT_SITE = "https://vault.example"
COMMANDER = "Commander"
LEGAL_PREFIX = "Legal in "

# An amount may be a number or a text, so it keeps the type that the script gives it.
CARDS = "array<struct<amount:variant,name:string>>"
DECK_SCHEMA = f"name string, sections array<struct<name:string,cards:{CARDS}>>"
LEGALITY_DIV = r"""(?is)<div[^>]*\bid="deck_overview_legality"[^>]*>(.*?)</div>"""
SUBTITLE_LINK = r"""(?is)<div[^>]*\bid="deck_folder_subtitle"[^>]*>.*?<a\b[^>]*>(.*?)</a>"""


def is_search(url: Column) -> Column:
    return url.contains(SEARCH)


def strip_page_param(url: Column) -> Column:
    """Remove every '&page=' followed by one digit 1-9 (only that digit)."""
    return F.regexp_replace(url, r"&page=[1-9]", "")


def deck_object(html: Column) -> Column:
    """The JSON text after the first 'deck_json', '=' (NULL when not there)."""
    # Where no object follows the first marker, the rest matches without it.
    return F.nullif(F.regexp_extract(html, r"(?s)deck_json(?:\s*=\s*(\{.*)|.*)$", 1), F.lit(""))


def legality_format(legality: Column) -> Column:
    """Banner text -> deck format: 'Legal in ' removed, then any text naming
    edh or commander (any case) becomes 'Commander'; unprefixed text stays."""
    rest = F.substring(legality, len(LEGAL_PREFIX) + 1, 1 << 30)
    low = F.lower(rest)
    mapped = F.when(low.contains("edh") | low.contains("commander"), F.lit(COMMANDER)).otherwise(rest)
    return F.when(legality.startswith(LEGAL_PREFIX), mapped).otherwise(legality)


def legality_text(html: Column) -> Column:
    return F.coalesce(ustrip(strip_tags(F.regexp_extract(html, LEGALITY_DIV, 1))), F.lit(""))


def owner_name(html: Column) -> Column:
    link = strip_tags(F.regexp_extract(html, SUBTITLE_LINK, 1))
    return ustrip(F.regexp_replace(ustrip(link), "'s Decks", ""))


def amount_text(card_entry: Column) -> Column:
    """What a card's amount says, as text; null when it is missing or null."""
    return F.try_variant_get(card_entry["amount"], "$", "string")


def route_sections(sections: Column) -> Column:
    """struct(main, command): cards of the 'Commander' section to the command
    zone, all other sections to the main list, each numbered 1..n."""

    def cards_of(cond):
        chosen = F.filter(sections, cond)
        flat = F.flatten(F.transform(chosen, lambda s: F.coalesce(s["cards"], F.array().cast(CARDS))))
        return F.transform(flat, lambda c, i: card(i + 1, ustrip(amount_text(c)).try_cast("int"), c["name"]))

    return F.struct(
        cards_of(lambda s: F.coalesce(s["name"] != COMMANDER, F.lit(True))).alias("main"),
        cards_of(lambda s: F.coalesce(s["name"] == COMMANDER, F.lit(False))).alias("command"),
    )


def parsed_decks(pages: DataFrame) -> DataFrame:
    """Vault deck pages with their JSON read: page_id, url, crawl_id,
    fetched_at, ok, has_sections, j (struct), legality, author."""
    dp = pages.filter(
        (F.col("source") == SOURCE) & F.col("html").isNotNull() & ~is_search(F.col("url"))
        & F.col("html").contains("deck_json")
    )
    obj = F.col("obj")
    keys = F.from_json(obj, "map<string,string>")
    return dp.select("*", deck_object(F.col("html")).alias("obj")).select(
        "page_id", "url", "crawl_id", "fetched_at",
        F.coalesce(keys.isNotNull(), F.lit(False)).alias("ok"),
        F.coalesce(F.map_contains_key(keys, "sections"), F.lit(False)).alias("has_sections"),
        F.from_json(obj, DECK_SCHEMA).alias("j"),
        legality_text(F.col("html")).alias("legality"),
        owner_name(F.col("html")).alias("author"),
    ).dropDuplicates(["page_id"])


def deck_json_parse(spark: SparkSession, base: str) -> DataFrame:
    """Whether each vault page's deck object parses, its name and sizes."""
    d = parsed_decks(T.read_pages(spark, base, SOURCE))
    secs = F.col("j.sections")
    n_cards = F.aggregate(secs, F.lit(0), lambda acc, s: acc + F.coalesce(F.size(s["cards"]), F.lit(0)))
    has = F.col("ok") & F.col("has_sections") & secs.isNotNull()
    return d.select(
        "page_id", "ok",
        F.when(F.col("ok"), F.col("j.name")).alias("name"),
        F.col("has_sections"),
        F.when(has, F.size(secs)).cast("int").alias("n_sections"),
        F.when(has, n_cards).cast("int").alias("n_cards"),
    )


def legality_format_query(spark: SparkSession, base: str) -> DataFrame:
    """Legality banner and the deck format read from it, per vault deck page."""
    dp = T.read_pages(spark, base, SOURCE).filter(F.col("html").isNotNull() & ~is_search(F.col("url")))
    leg = legality_text(F.col("html"))
    return dp.select("page_id", leg.alias("legality"), legality_format(leg).alias("deck_format")).dropDuplicates(
        ["page_id"]
    )


def search_tournaments(pages: DataFrame, crawls: DataFrame) -> DataFrame:
    """One row per search fetch: page_id, crawl_id, fetched_at and its
    tournament (named after the crawl's as_of day)."""
    sp = pages.filter((F.col("source") == SOURCE) & is_search(F.col("url"))).select(
        "page_id", "url", "crawl_id", "fetched_at"
    ).dropDuplicates(["page_id"])
    c = crawls.select("crawl_id", "as_of")
    s = sp.join(c, "crawl_id", "left")
    return s.select(
        "page_id", "crawl_id", "fetched_at",
        F.concat(F.lit(SEARCH_TOURNAMENT_PREFIX), F.date_format("as_of", "yyyy-MM-dd")).alias("t_name"),
        strip_page_param(F.col("url")).alias("t_url"),
        F.col("as_of").alias("t_date"),
    )


def attach_latest(decks: DataFrame, anchors: DataFrame, value_cols: list[str]) -> DataFrame:
    """Each deck row with the search page of its crawl having the greatest
    (fetched_at, page_id) not after its own (see ``operators.asof``)."""
    return latest_before(decks, anchors, value_cols, "crawl_id", "crawl_id", strict_page_order=True)


def asof_tournament(spark: SparkSession, base: str) -> DataFrame:
    """Each vault non-search page with the latest search page of its crawl
    fetched at or before it."""
    pages = T.read_pages(spark, base, SOURCE)
    targets = pages.filter(~is_search(F.col("url"))).select("page_id", "crawl_id", "fetched_at").dropDuplicates(
        ["page_id"]
    )
    anchors = pages.filter(is_search(F.col("url"))).select("page_id", "crawl_id", "fetched_at").dropDuplicates(
        ["page_id"]
    )
    got = attach_latest(targets, anchors, [])
    return got.select("page_id", "crawl_id", F.col("anchor_page_id").alias("match_page_id"))


ANCHOR_COLUMNS = ["page_id", "crawl_id", "fetched_at", "t_name", "t_url", "t_date"]


def vault_deck_rows(pages: DataFrame, parsed: DataFrame | None = None) -> DataFrame:
    """Vault deck candidates before the tournament is attached: decks whose
    object parses, has sections and is Commander-legal, plus unparsable
    objects (flagged ``ok`` false). ``parsed`` are the ``parsed_decks`` when
    already written."""
    d = parsed_decks(pages) if parsed is None else parsed
    fmt = legality_format(F.col("legality"))
    routed = route_sections(F.col("j.sections"))
    decks = d.filter(~F.col("ok") | (F.col("has_sections") & F.col("j.sections").isNotNull())).select(
        "page_id", "url", "crawl_id", "fetched_at", "ok",
        F.coalesce(F.col("j.name"), F.lit("")).alias("name"),
        "author", fmt.alias("deck_format"),
        routed["main"].alias("mainboard"), routed["command"].alias("commandzone"),
    )
    decks = decks.filter(~F.col("ok") | (F.col("deck_format") == COMMANDER))
    return decks.select(
        F.lit(SOURCE).alias("source"), "page_id", "fetched_at", "crawl_id", "url",
        F.when(F.col("ok"), F.col("name")).alias("name"),
        F.when(F.col("ok"), F.col("author")).alias("author"),
        F.lit(1).alias("place"), F.lit(0).alias("page_part"),
        F.when(F.col("ok"), F.col("deck_format")).alias("deck_format"),
        F.when(F.col("ok"), F.col("mainboard")).alias("mainboard"),
        F.when(F.col("ok"), empty_cards()).alias("sideboard"),
        F.when(F.col("ok"), F.col("commandzone")).alias("commandzone"),
        F.when(~F.col("ok"), F.lit("bad_json")).alias("reason"),
    )


def attach_tournaments(rows: DataFrame, anchors: DataFrame) -> DataFrame:
    """Deck candidates with the tournament of the latest earlier search page
    of their crawl; reason 'no_tournament' when there is none."""
    attached = attach_latest(rows, anchors.select(*ANCHOR_COLUMNS), ["t_name", "t_url", "t_date"])
    reason = F.when(F.col("anchor_page_id").isNull(), F.lit("no_tournament")).otherwise(F.col("reason"))
    out = attached.withColumn("reason", reason).select(
        *[c for c in rows.columns if c != "reason"],
        F.col("t_name").alias("tournament_name"),
        F.col("t_url").alias("tournament_url"),
        F.col("t_date").alias("tournament_date"),
        "reason",
    )
    return R.deck_candidates(out)


def search_tournament_rows(search: DataFrame) -> DataFrame:
    return R.tournament_candidates(
        search.select(
            F.lit(SOURCE).alias("source"), "page_id", "fetched_at",
            F.col("t_name").alias("name"), F.col("t_url").alias("url"),
            F.lit(COMMANDER).alias("tournament_format"),
            F.col("t_date").alias("start_date"), F.col("t_date").alias("end_date"),
        )
    )


def vault_parts(pages: DataFrame, crawls: DataFrame, parsed: DataFrame | None = None):
    """(deck candidates, tournament candidates) of vault pages. ``parsed`` are the
    ``parsed_decks`` when already written."""
    search = search_tournaments(pages, crawls)
    # The as-of attach reads the deck rows in two branches; written once,
    # the page scripts are scanned and parsed once.
    decks = attach_tournaments(materialize(vault_deck_rows(pages, parsed)), search)
    return decks, search_tournament_rows(search)


DECK_COLUMNS = [
    "key", "url", "page_part", "name", "author", "place", "deck_format",
    "tournament_name", "tournament_url", "tournament_date",
    "mainboard", "sideboard", "commandzone", "page_id", "fetched_at",
]


def vault_crawl(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Vault pages -> Commander deck rows attached to their search-page
    tournament; tournaments and rejects written to ``out``."""
    from cardsmith.plans import store_io

    decks, tours = vault_parts(T.read_pages(spark, base, SOURCE), T.read_crawls(spark, base))
    decks = store_io.write_side_outputs(decks, tours, out or run_folder(spark, "vault_crawl"))
    stored = R.latest_per_key(R.deck_gate(decks), "key", R.deck_order())
    return stored.select(*DECK_COLUMNS)


def strip_page_param_query(spark: SparkSession, base: str) -> DataFrame:
    """Each vault search url with its page parameter removed."""
    urls = T.read_pages(spark, base, SOURCE).filter(is_search(F.col("url"))).select("url").distinct()
    return urls.select("url", strip_page_param(F.col("url")).alias("stripped"))


def seeds_vault(spark: SparkSession, base: str, site: str = VAULT_SITE) -> DataFrame:
    """Search seed urls of each vault crawl: pages 1-3, 7-day age limit, the
    crawl day as cache buster."""
    return search_seeds(T.read_crawls(spark, base).filter(F.col("source") == SOURCE), site)


def search_seeds(crawls: DataFrame, site: str = VAULT_SITE) -> DataFrame:
    """Search seed urls of the given crawls (crawl_id, as_of)."""
    n = crawls.select("crawl_id", "as_of", F.explode(F.sequence(F.lit(1), F.lit(3))).alias("page_no"))
    url = F.concat(
        F.lit(site + "/decks/search/?search_order=views%2Cdesc&search_format=10&search_age_max_days=7&lng=en&page="),
        F.col("page_no").cast("string"),
        F.lit("&dfd="),
        F.date_format("as_of", "yyyyMMdd"),
    )
    return n.select("crawl_id", F.col("page_no").cast("int").alias("page_no"), url.alias("url"))


# Reference SQL (DuckDB, tables as views under their names) stating what
# the jobs above return; the tests compare each job with it.

SEEDS_VAULT_SQL = """
SELECT c.crawl_id, CAST(r.n AS INTEGER) AS page_no,
       'https://vault.example/decks/search/?search_order=views%2Cdesc&search_format=10&search_age_max_days=7&lng=en&page='
       || r.n || '&dfd=' || strftime(c.as_of, '%Y%m%d') AS url
FROM crawl_runs c CROSS JOIN range(1, 4) AS r(n)
WHERE c.source = 'vault'
"""

ASOF_TOURNAMENT_SQL = """
WITH v AS (SELECT DISTINCT page_id, crawl_id, fetched_at, url FROM fetched_pages WHERE source = 'vault'),
s AS (SELECT * FROM v WHERE contains(url, '/decks/search/')),
t AS (SELECT * FROM v WHERE NOT contains(url, '/decks/search/')),
j AS (
  SELECT t.page_id, t.crawl_id, s.page_id AS sp,
         row_number() OVER (PARTITION BY t.page_id ORDER BY s.fetched_at DESC NULLS LAST, s.page_id DESC NULLS LAST) AS rn
  FROM t LEFT JOIN s ON s.crawl_id = t.crawl_id
   AND (s.fetched_at < t.fetched_at OR (s.fetched_at = t.fetched_at AND s.page_id <= t.page_id)))
SELECT page_id, crawl_id, sp AS match_page_id FROM j WHERE rn = 1
"""

STRIP_PAGE_PARAM_SQL = """
SELECT DISTINCT url, regexp_replace(url, '&page=[1-9]', '', 'g') AS stripped
FROM fetched_pages WHERE source = 'vault' AND contains(url, '/decks/search/')
"""

# Legality banner and deck format of vault deck pages in DuckDB SQL.
LEGALITY_FORMAT_SQL = r"""
WITH d AS (
  SELECT DISTINCT page_id, html FROM fetched_pages
  WHERE source = 'vault' AND html IS NOT NULL AND NOT contains(url, '/decks/search/')
), l AS (
  SELECT page_id, coalesce(regexp_replace(regexp_replace(
    regexp_extract(html, '(?is)<div[^>]*\bid="deck_overview_legality"[^>]*>(.*?)</div>', 1), '<[^>]+>', '', 'g'),
    '^[\t\n\v\f\r \x{85}\p{Z}]+|[\t\n\v\f\r \x{85}\p{Z}]+$', '', 'g'), '') AS legality
  FROM d
)
SELECT page_id, legality,
  CASE WHEN starts_with(legality, 'Legal in ') THEN
    CASE WHEN contains(lower(substr(legality, 10)), 'edh') OR contains(lower(substr(legality, 10)), 'commander')
         THEN 'Commander' ELSE substr(legality, 10) END
  ELSE legality END AS deck_format
FROM l
"""
