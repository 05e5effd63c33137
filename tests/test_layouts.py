"""Each site layout on one small hand-written page (made up for the test):
the rows it must produce, and the variants that must be rejected or dropped."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from cardsmith.plans import league, vault
from cardsmith.plans import records as R

LEAGUE_URL = "https://www.leaguehub.example/en/articles/archive/league/modern-2018-07-01"
LEAGUE_PAGE = """<html><body><div id="main-content"><h1><span>Competitive Modern League</span></h1>
<p class="posted-in"> Posted in Event Coverage on July 1, 2018 </p>
<div class="decklists">
 <div><h4>alice (5-0)</h4><div class="deck-list-text">
  <div class="sorted-by-overview-container"><div>
   <span class="row"><span class="card-count">4</span><span class="card-name"><a>Island</a></span></span>
   <span class="row"><span class="card-name">Opt</span></span></div></div>
  <div class="sorted-by-sideboard-container">
   <span class="row"><span class="card-count">2</span><span class="card-name"><a>Duress</a></span></span></div>
 </div></div>
 <div><h4>bob</h4></div>
</div></div></body></html>"""


def cards(lst):
    return None if lst is None else [(c["qty"], c["name"]) for c in lst]


def test_league_page(make_pages):
    commander = LEAGUE_PAGE.replace("Competitive Modern League", "Commander League")
    dateless = LEAGUE_PAGE.replace("July 1, 2018", "soon")
    no_blocks = LEAGUE_PAGE.split('<div class="decklists">')[0] + "</div></body></html>"
    pages = make_pages(
        ("league", LEAGUE_URL, LEAGUE_PAGE),
        ("league", LEAGUE_URL + "-c", commander),
        ("league", LEAGUE_URL + "-d", dateless),
        ("league", LEAGUE_URL + "-e", no_blocks),
    )
    decks, tours, _ = league.league_parts(pages)
    d = {(r["page_id"], r["page_part"]): r for r in decks.collect()}
    a = d[(1, 0)]
    assert (a["name"], a["author"], a["place"], a["deck_format"]) == ("alice", "alice", 1, "Modern")
    assert cards(a["mainboard"]) == [(4, "Island"), (1, "Opt")]
    assert cards(a["sideboard"]) == [(2, "Duress")]
    assert a["tournament_name"] == "MTGO Competitive Modern League 2018-07-01 (Modern)"
    assert a["tournament_url"] == LEAGUE_URL and a["tournament_date"] == dt.date(2018, 7, 1)
    b = d[(1, 1)]
    assert (b["name"], cards(b["mainboard"]), cards(b["sideboard"])) == ("bob", [], [])
    c = d[(2, 0)]
    assert c["deck_format"] == "Commander" and c["sideboard"] is None
    assert cards(c["commandzone"]) == [(2, "Duress")]
    assert {r["reason"] for k, r in d.items() if k[0] == 3} == {"no_date"}
    assert not [k for k in d if k[0] == 4]
    t = {r["page_id"]: r for r in tours.collect()}
    assert set(t) == {1, 2, 3}  # the page without deck blocks emits no tournament
    assert t[1]["name"] == "MTGO Competitive Modern League 2018-07-01 (Modern)"
    assert t[1]["start_date"] == t[1]["end_date"] == dt.date(2018, 7, 1)
    assert t[3]["reason"] == "no_date"


STORE_PAGE = """<html><body>
<header class="deck_title"><a>Burn</a></header>
<header class="player_name"><a>Carol</a></header>
<header class="deck_played_place">3rd Place at <a href="http://x.example/t1">Open</a> on 6/9/2019</header>
<div class="deck_format">Modern</div>
<div class="cards_col1"><ul><li>4 <a>Lava Spike</a></li><li><a>Mountain</a></li></ul></div>
<div class="deck_sideboard"><ul><li>2 <a>Smash</a></li></ul></div></body></html>"""


PRINT_PAGE = """<html><body>A Modern Magic deck, 2nd Place
<span class="titletext"><a>Zoo</a></span>
<a href="?p_first=Dan">Dan</a> <a href="?city=Rome">Rome</a>
<a href="?start_date=2019-06-08&end_date=2019-06-09">dates</a>
<span>4<b>Kird Ape</b><strong>Sideboard</strong>2<b>Duress</b></span></body></html>"""


INDEX_PAGE = (
    '<html><body><div><p><b>Grand Prix</b><br><a href="/en/gpx">Paris</a> (March 5–7, 2015) - Modern'
    '<br><a href="http://h/y">Oslo</a> (June 9, 2009)<br><a href="/en/gpz">Rome</a> (May 2, 2016)'
    '<p><b>Nationals</b><br><a href="/en/n">Lyon</a> (TBA) - Standard</div></body></html>'
)


GROUP_PAGE = """<html><body><div id="breadcrumb"><span><a href="/e/nats">Nationals</a></span><span class="current"><a>Top 8</a></span></div>
<p class="posted-in"> on July 1, 2018 </p>
<div id="content-detail-page-of-an-article"><p>Standard and Legacy</p><p>Modern</p></div>
<div class="deck-group"><h4>Eve</h4>
 <div class="x sorted-by-overview-container y"><div class="row"><i class="card-count">4</i><i class="card-name"><a>Plains</a></i></div></div>
 <div class="sorted-by-sideboard-container"><div class="row"><i class="card-count">1</i><i class="card-name"><a>Rest</a></i></div></div></div>
</body></html>"""


VAULT_DECK = """<html><body><div id="deck_overview_legality"> Legal in EDH / Commander </div>
<div id="deck_folder_subtitle"><a>Fay's Decks</a></div>
<script>var a = 1; deck_json = {"name":"Big","sections":[{"name":"Commander","cards":[{"amount":1,"name":"Xen"}]},{"name":"Main","cards":[{"amount":3,"name":"Yew"}]}]};</script>
</body></html>"""


def test_vault_search_and_deck_pages(spark, make_pages):
    site = vault.VAULT_SITE
    search = f"{site}/decks/search/?lng=en&page=2&dfd=20240609"
    pages = make_pages(
        ("vault", f"{site}/decks/early/1", VAULT_DECK, None, "c1", 1),
        ("vault", search, "<html></html>", None, "c1", 5),
        ("vault", f"{site}/decks/fay/2", VAULT_DECK, search, "c1", 9),
        ("vault", f"{site}/decks/fay/3", VAULT_DECK.replace("EDH / Commander", "Modern"), search, "c1", 10),
        ("vault", f"{site}/decks/fay/4", VAULT_DECK.replace('"sections"', '"sections" ['), search, "c1", 11),
    )
    crawls = spark.createDataFrame(
        [("c1", "vault", dt.datetime(2024, 6, 9), dt.date(2024, 6, 9), None)],
        "crawl_id string, source string, started_at timestamp, as_of date, args string",
    )
    decks, tours = vault.vault_parts(pages, crawls)
    d = {r["page_id"]: r for r in decks.collect()}
    assert d[1]["reason"] == "no_tournament"  # fetched before any search page
    x = d[3]
    assert (x["name"], x["author"], x["place"], x["deck_format"], x["page_part"]) == ("Big", "Fay", 1, "Commander", 0)
    assert cards(x["mainboard"]) == [(3, "Yew")] and cards(x["commandzone"]) == [(1, "Xen")]
    assert cards(x["sideboard"]) == []
    assert x["tournament_name"] == "DeckStats Commander Top Views 2024-06-09"
    assert x["tournament_url"] == f"{site}/decks/search/?lng=en&dfd=20240609"
    assert 4 not in d  # not Commander-legal
    assert d[5]["reason"] == "bad_json"
    (t,) = tours.collect()
    assert t["tournament_format"] == "Commander" and t["start_date"] == dt.date(2024, 6, 9)


def test_deck_gate_and_last_write(spark):
    rows = [
        ("u1", 0, "n", "a", [(1, 1, "x")], dt.datetime(2024, 1, 1), 1, None),
        ("u1", 0, "n2", "a", [(1, 1, "y")], dt.datetime(2024, 1, 2), 2, None),
        ("u2", 0, None, "a", [(1, 1, "x")], dt.datetime(2024, 1, 1), 3, None),
        ("u3", 0, "n", "a", [], dt.datetime(2024, 1, 1), 4, None),
        ("u4", 0, "n", "a", [(1, 1, "x")], dt.datetime(2024, 1, 1), 5, "no_date"),
    ]
    df = spark.createDataFrame(
        rows, "url string, page_part int, name string, author string, "
        "mainboard array<struct<pos:int,qty:int,name:string>>, fetched_at timestamp, page_id long, reason string",
    ).withColumn("source", F.lit("league"))
    cands = R.deck_candidates(df)
    stored = R.latest_per_key(R.deck_gate(cands), "key", R.deck_order())
    got = {r["url"]: r["name"] for r in stored.collect()}
    assert got == {"u1": "n2", "u3": "n"}  # empty mainboard is set; NULL name is not
    rej = {r["url"]: r["reason"] for r in R.deck_rejects(cands).collect()}
    assert rej == {"u2": "missing_fields", "u4": "no_date"}


def _plan(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()
