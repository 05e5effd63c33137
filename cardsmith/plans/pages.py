"""Page-level jobs: titles, the node table, the first-fetch snapshot, cache
keys, seeds, look-back windows, referers, known-deck skipping, redirects,
query parameters, posted dates, record keys and format classification."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsmith.functions.dates import parse_long_date, utc_date
from cardsmith.functions.formats import calendar_format, index_format, league_format
from cardsmith.functions.keys import deck_key
from cardsmith.functions.text import plain_dashes, strip_tags, ustrip
from cardsmith.functions.urls import query_param
from cardsmith.operators import tree
from cardsmith.operators.asof import latest_before
from cardsmith.operators.shred import shred
from cardsmith.plans import coverage, league
from cardsmith.plans import records as R
from cardsmith.sources import tables as T

FIRST_TITLE = r"(?is)<title(?:\s[^>]*)?>(.*?)</title\s*>"
FIRST_H1 = r"(?is)<h1(?:\s[^>]*)?>(.*?)</h1\s*>"


def _first_element_text(html, pattern: str):
    inner = F.regexp_extract(html, pattern, 1)
    return F.when(html.isNull(), F.lit(None)).otherwise(ustrip(strip_tags(inner)))


def page_titles(spark: SparkSession, base: str) -> DataFrame:
    """Title and first h1 text of every page, read with regular expressions."""
    p = T.read_pages(spark, base)
    return p.select(
        "page_id",
        _first_element_text(F.col("html"), FIRST_TITLE).alias("title"),
        _first_element_text(F.col("html"), FIRST_H1).alias("h1"),
    ).dropDuplicates(["page_id"])


def page_nodes(spark: SparkSession, base: str) -> DataFrame:
    """Every page shredded into its ordered element and text-node table.
    Rows with equal page ids are copies and count once."""
    pages = T.read_pages(spark, base).filter(F.col("html").isNotNull())
    return shred(pages.dropDuplicates(["page_id"]))


def first_snapshot(spark: SparkSession, base: str) -> DataFrame:
    """The first fetch of every url, as a never-expiring response cache
    serves it. ``min_by`` over the whole row is reduced map-side, so at most
    one body per url and task is shuffled."""
    p = T.read_pages(spark, base).select(
        "url", "page_id", "source", "referer", "crawl_id", "fetched_at", "html"
    )
    return R.first_per_key(p, ["url"], [F.col("fetched_at"), F.col("page_id")])


def known_skip(spark: SparkSession, base: str, enabled: bool = False) -> DataFrame:
    """Page fetches left after dropping urls already stored as known decks
    (a step that is off unless enabled)."""
    p = T.read_pages(spark, base).select("page_id", "url", "crawl_id")
    if not enabled:
        return p
    known = T.read_known_decks(spark, base).filter(F.col("url").isNotNull()).select("url").distinct()
    return p.join(known, "url", "left_anti").select("page_id", "url", "crawl_id")


def resolve_redirects(urls: DataFrame, redirects: DataFrame) -> DataFrame:
    """url -> resolved: a /node/ url becomes the location of its latest
    successful redirect check; other urls, and unresolved ones, stay."""
    ok = redirects.filter(F.col("location").isNotNull())
    latest = ok.groupBy("url").agg(F.max_by("location", "checked_at").alias("location"))
    j = urls.join(latest, "url", "left")
    return j.select(
        "url",
        F.when(F.col("url").contains("/node/"), F.coalesce("location", "url")).otherwise(F.col("url")).alias("resolved"),
    )


def redirect_resolve(spark: SparkSession, base: str) -> DataFrame:
    """Tournament urls of deck-group pages with /node/ urls resolved."""
    urls = (
        coverage.coverage_group_decks(spark, base)
        .select(F.col("tournament_url").alias("url"))
        .filter(F.col("url").isNotNull())
        .distinct()
    )
    return resolve_redirects(urls, T.read_redirects(spark, base))


# League seeds: the league formats, in the order the crawl requests them.
LEAGUE_SEED_FORMATS = (
    "legacy", "competitive-legacy", "modern", "competitive-modern",
    "standard", "competitive-standard", "commander", "competitive-commander",
)
LEAGUE_SEED_BASE = "https://www.leaguehub.example/en/articles/archive/league/"
LEAGUE_DAYS = 14
VAULT_MAX_AGE_DAYS = 7


def seeds_league(spark: SparkSession, base: str, url_base: str = LEAGUE_SEED_BASE) -> DataFrame:
    """League seed urls of each league crawl: last 14 days x 8 formats."""
    return league_seeds(T.read_crawls(spark, base).filter(F.col("source") == "league"), url_base)


def league_seeds(crawls: DataFrame, url_base: str = LEAGUE_SEED_BASE) -> DataFrame:
    """League seed urls of the given crawls (crawl_id, as_of)."""
    days = crawls.select(
        "crawl_id",
        F.explode(F.sequence(F.date_sub("as_of", LEAGUE_DAYS - 1), F.col("as_of"))).alias("day"),
    )
    grid = days.select(
        "crawl_id", "day", F.explode(F.array(*[F.lit(f) for f in LEAGUE_SEED_FORMATS])).alias("league_format")
    )
    url = F.concat(
        F.lit(url_base), F.col("league_format"), F.lit("-constructed-league-"), F.date_format("day", "yyyy-MM-dd")
    )
    return grid.select("crawl_id", "day", "league_format", url.alias("url"))


def crawl_lookback(spark: SparkSession, base: str) -> DataFrame:
    """Whether each league and vault page lies in its crawl's look-back
    window (14 days by the url date for league pages, 7 days by fetch day
    for vault pages)."""
    p = T.read_pages(spark, base).filter(F.col("source").isin("league", "vault")).select(
        "page_id", "source", "crawl_id", "url", "fetched_at"
    ).dropDuplicates(["page_id"])
    c = T.read_crawls(spark, base).select("crawl_id", "as_of")
    j = p.join(c, "crawl_id", "left")
    url_date = F.try_to_date(
        F.regexp_extract(F.regexp_replace("url", r"(?s)#.*$", ""), r"-([0-9]{4}-[0-9]{2}-[0-9]{2})$", 1), "yyyy-MM-dd"
    )
    day = F.when(F.col("source") == "league", url_date).otherwise(utc_date("fetched_at"))
    back = F.when(F.col("source") == "league", F.lit(LEAGUE_DAYS - 1)).otherwise(F.lit(VAULT_MAX_AGE_DAYS))
    inside = day.isNotNull() & F.col("as_of").isNotNull() & (day >= F.date_sub("as_of", back)) & (day <= F.col("as_of"))
    return j.select("page_id", "source", "crawl_id", F.coalesce(inside, F.lit(False)).alias("in_window"))


def snapshot_key(spark: SparkSession, base: str) -> DataFrame:
    """Cache key of every fetch with the fetch day in the url, and how many
    fetches share it."""
    p = T.read_pages(spark, base).select("page_id", "url", "fetched_at").dropDuplicates(["page_id"])
    has_dfd = F.col("url").rlike(r"[?&]dfd=")
    sep = F.when(F.col("url").contains("?"), F.lit("&")).otherwise(F.lit("?"))
    key = F.when(has_dfd, F.col("url")).otherwise(
        F.concat(F.col("url"), sep, F.lit("dfd="), F.date_format(utc_date("fetched_at"), "yyyyMMdd"))
    )
    k = p.select("page_id", key.alias("cache_key"))
    counts = k.groupBy("cache_key").agg(F.countDistinct("page_id").alias("n_same_key"))
    return k.join(counts, "cache_key").select("page_id", "cache_key", "n_same_key")


def referer_attach(spark: SparkSession, base: str) -> DataFrame:
    """Each fetch with a referer, paired with the latest fetch of the
    referring url made at or before it (else the latest of all)."""
    p = T.read_pages(spark, base).select("page_id", "url", "referer", "fetched_at").dropDuplicates(["page_id"])
    children = p.filter(F.col("referer").isNotNull())
    parents = p.select("page_id", "url", "fetched_at")
    got = latest_before(children, parents, [], probe_key="referer", anchor_key="url", strict_page_order=False)
    latest_any = parents.groupBy(F.col("url").alias("ref_url")).agg(
        F.max_by("page_id", F.struct("fetched_at", "page_id")).alias("any_id")
    )
    j = got.join(latest_any, got["referer"] == latest_any["ref_url"], "left")
    return j.select(
        "page_id", "referer", F.coalesce("anchor_page_id", "any_id").alias("parent_page_id")
    )


def query_param_decode(spark: SparkSession, base: str, name: str = "n") -> DataFrame:
    """The first value of a query parameter of every fetched url, decoded."""
    urls = T.read_pages(spark, base).select("url").distinct()
    return urls.select("url", query_param(F.col("url"), name).alias("value"))


def posted_date_parse(spark: SparkSession, base: str,
                      site: str = coverage.COVERAGE_SITE) -> DataFrame:
    """Posted text and date of league and coverage pages (index excluded)."""
    p = T.read_pages(spark, base).filter(
        F.col("source").isin("league", "coverage")
        & F.col("html").isNotNull()
        & (F.regexp_replace("url", r"(?s)#.*$", "") != F.lit(site + coverage.INDEX_PATH))
    )
    # Only pages naming the class can have such a paragraph; others get NULL.
    named = F.col("html").contains("posted-in")
    found = tree.page_trees(p.where(named), "page_id").select("page_id", tree.first_filled(F.col("nodes"), league.POSTED).alias("posted"))
    found = found.unionByName(p.where(~named).select("page_id", F.lit(None).cast("string").alias("posted")))
    return found.dropDuplicates(["page_id"]).select("page_id", "posted", parse_long_date(F.col("posted")).alias("posted_date"))


def record_key(spark: SparkSession, base: str) -> DataFrame:
    """Record key of every deck position (league blocks) and of every other
    fetched url."""
    pages = T.read_pages(spark, base)
    parts = league.league_pages(pages).select("url", F.posexplode("blocks").alias("page_part", "_")).select("url", "page_part").distinct()
    with_parts = parts.select("url").distinct()
    others = pages.select("url").distinct().join(with_parts, "url", "left_anti").select(
        "url", F.lit(None).cast("int").alias("page_part")
    )
    allp = parts.unionByName(others)
    return allp.select("url", "page_part", deck_key("url", "page_part").alias("key"))


def format_classify(spark: SparkSession, base: str) -> DataFrame:
    """Game format of league titles, coverage index line tails and calendar
    format cells, each by its own keyword list."""
    pages = T.read_pages(spark, base)
    lg = league.league_pages(pages).select(F.lit("league").alias("kind"), F.col("title").alias("text"))
    idx = coverage.event_parts(coverage.index_lines(pages)).select(F.lit("index").alias("kind"), F.col("fmt_text").alias("text")).filter(F.col("text") != "")
    cal = T.read_calendar(spark, base)
    first = cal.agg(F.min("line_no").alias("head"))
    # The heading line number is one value: broadcasting it is bounded.
    cal = cal.join(F.broadcast(first), F.col("line_no") > F.col("head"))
    cl = cal.select(F.lit("calendar").alias("kind"), plain_dashes(F.col("c5")).alias("text")).filter(
        F.col("text").isNotNull()
    )
    allk = lg.unionByName(idx).unionByName(cl).distinct()
    fmt = (
        F.when(F.col("kind") == "league", league_format(F.col("text")))
        .when(F.col("kind") == "index", index_format(F.col("text")))
        .otherwise(calendar_format(F.col("text")))
    )
    return allk.select("kind", "text", fmt.alias("game_format"))


# Reference SQL (DuckDB, tables as views under their names) stating what
# the jobs above return; the tests compare each job with it.

KNOWN_SKIP_SQL = """SELECT page_id, url, crawl_id FROM fetched_pages"""

SEEDS_LEAGUE_SQL = """
SELECT c.crawl_id, CAST(c.as_of - to_days(CAST(r.i AS INTEGER)) AS DATE) AS day, f.league_format,
       'https://www.leaguehub.example/en/articles/archive/league/' || f.league_format
       || '-constructed-league-' || strftime(CAST(c.as_of - to_days(CAST(r.i AS INTEGER)) AS DATE), '%Y-%m-%d') AS url
FROM crawl_runs c
CROSS JOIN range(0, 14) AS r(i)
CROSS JOIN (VALUES ('legacy'), ('competitive-legacy'), ('modern'), ('competitive-modern'),
                   ('standard'), ('competitive-standard'), ('commander'), ('competitive-commander')) AS f(league_format)
WHERE c.source = 'league'
"""

FIRST_SNAPSHOT_SQL = """
SELECT url, page_id, source, referer, crawl_id, fetched_at, html
FROM (SELECT *, row_number() OVER (PARTITION BY url ORDER BY fetched_at, page_id) AS rn
      FROM (SELECT DISTINCT * FROM fetched_pages))
WHERE rn = 1
"""

SNAPSHOT_KEY_SQL = """
WITH p AS (SELECT DISTINCT page_id, url, fetched_at FROM fetched_pages),
k AS (
  SELECT page_id,
         CASE WHEN regexp_matches(url, '[?&]dfd=') THEN url
              ELSE url || CASE WHEN contains(url, '?') THEN '&' ELSE '?' END
                   || 'dfd=' || strftime(CAST(timezone('UTC', fetched_at) AS DATE), '%Y%m%d') END AS cache_key
  FROM p),
n AS (SELECT cache_key, count(DISTINCT page_id) AS n_same_key FROM k GROUP BY cache_key)
SELECT k.page_id, k.cache_key, n.n_same_key FROM k JOIN n USING (cache_key)
"""

REFERER_ATTACH_SQL = """
WITH p AS (SELECT DISTINCT page_id, url, referer, fetched_at FROM fetched_pages),
c AS (SELECT * FROM p WHERE referer IS NOT NULL),
j AS (
  SELECT c.page_id, c.referer, x.page_id AS pid,
         row_number() OVER (PARTITION BY c.page_id
                            ORDER BY (x.fetched_at <= c.fetched_at) DESC NULLS LAST,
                                     x.fetched_at DESC NULLS LAST, x.page_id DESC NULLS LAST) AS rn
  FROM c LEFT JOIN p AS x ON x.url = c.referer)
SELECT page_id, referer, pid AS parent_page_id FROM j WHERE rn = 1
"""

CRAWL_LOOKBACK_SQL = """
WITH p AS (SELECT DISTINCT page_id, source, crawl_id, url, fetched_at FROM fetched_pages
           WHERE source IN ('league', 'vault')),
d AS (
  SELECT p.page_id, p.source, p.crawl_id, c.as_of,
         CASE WHEN p.source = 'league'
              THEN TRY_CAST(regexp_extract(regexp_replace(p.url, '#.*$', ''), '-([0-9]{4}-[0-9]{2}-[0-9]{2})$', 1) AS DATE)
              ELSE CAST(timezone('UTC', p.fetched_at) AS DATE) END AS day,
         CASE WHEN p.source = 'league' THEN 13 ELSE 7 END AS back
  FROM p LEFT JOIN crawl_runs c USING (crawl_id))
SELECT page_id, source, crawl_id,
       coalesce(day IS NOT NULL AND as_of IS NOT NULL AND day >= CAST(as_of - to_days(back) AS DATE) AND day <= as_of, false) AS in_window
FROM d
"""

# Title and first h1 of every page in DuckDB SQL: first element by a lazy
# match, tags removed, Unicode white space trimmed at both ends.
PAGE_TITLES_SQL = r"""
WITH p AS (SELECT DISTINCT page_id, html FROM fetched_pages)
SELECT page_id,
  CASE WHEN html IS NOT NULL THEN regexp_replace(regexp_replace(
    regexp_extract(html, '(?is)<title(?:\s[^>]*)?>(.*?)</title\s*>', 1), '<[^>]+>', '', 'g'),
    '^[\t\n\v\f\r \x{85}\p{Z}]+|[\t\n\v\f\r \x{85}\p{Z}]+$', '', 'g') END AS title,
  CASE WHEN html IS NOT NULL THEN regexp_replace(regexp_replace(
    regexp_extract(html, '(?is)<h1(?:\s[^>]*)?>(.*?)</h1\s*>', 1), '<[^>]+>', '', 'g'),
    '^[\t\n\v\f\r \x{85}\p{Z}]+|[\t\n\v\f\r \x{85}\p{Z}]+$', '', 'g') END AS h1
FROM p
"""
