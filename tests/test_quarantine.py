"""Nested page trees, decks with bad card counts and rejected tournaments.
All pages are made up for the tests."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cardsmith.operators import select as S
from cardsmith.operators import tree
from cardsmith.operators.shred import shred
from cardsmith.plans import league
from cardsmith.plans import records as R


def league_page(*counts, date="January 5, 2024"):
    rows = "".join(f'<span class="row">{c}<span class="card-name"><a>Card {i}</a></span></span>' for i, c in enumerate(counts))
    return (
        f'<h1>Modern League</h1><p class="posted-in">Posted {date}</p><div class="decklists"><div><h4>Ann (5-0)</h4>'
        f'<div class="sorted-by-overview-container"><div>{rows}</div></div></div></div>'
    )


def count(text):
    return f'<span class="card-count">{text}</span>'


def vault_page(*amounts, banner="Legal in Commander"):
    cards = ",".join('{"name":"Card"%s}' % (f',"amount":{a}' if a else "") for a in amounts)
    return f'<div id="deck_overview_legality">{banner}</div><script>deck_json = {{"name":"D","sections":[{{"name":"Main","cards":[{cards}]}}]}};</script>'


def store_page(*items):
    return '<header class="deck_played_place"><a>Cup</a> on 1/2/24</header><div class="cards_col1"><ul>' + "".join(f"<li>{i}</li>" for i in items) + "</ul></div>"


@pytest.fixture
def crawls(spark):
    return spark.createDataFrame([("c1", "vault", dt.date(2024, 6, 1), None)], "crawl_id string, source string, as_of date, args string")


def test_trees_have_the_nodes_of_the_element_table(make_pages):
    pages = make_pages(("league", "u1", league_page(count(4), "")), ("league", "u2", None), ("league", "u3", ""), ("league", "u4", "<ul><li>a<li>b<p>c</ul>d"))
    columns = ["pos", "tag", "id", "cls", "href", "text", "parent", "sib"]
    nested = tree.page_trees(pages, "page_id").select("page_id", F.inline("nodes"))
    rows = lambda df, end: sorted(map(repr, df.select("page_id", F.col(end).alias("last"), *columns).collect()))
    assert rows(nested, "end") == rows(shred(pages), "end_pos")
    li = tree.page_trees(pages, "url").select(F.transform(tree.elements(F.col("nodes"), S.tag_is("li")), lambda e: tree.joined(tree.texts(tree.inside(F.col("nodes"), e)))).alias("t"))
    assert [r.t for r in li.collect() if r.t] == [["a", "bc"]]


def test_deck_rows_need_no_exchange(make_pages):
    decks = league.league_blocks(league.league_pages(make_pages(("league", "u", league_page("")))))
    assert "Exchange" not in decks._jdf.queryExecution().executedPlan().toString()


def test_all_faults_are_kept(spark):
    rows = spark.createDataFrame([("u1", None, "no_date", None), ("u2", "Ann", None, "Ann")], "url string, name string, reason string, author string")
    cards = rows.withColumn("mainboard", F.array().cast("array<struct<pos:int,qty:int,name:string>>"))
    got = {r.url: (r.status, r.reason, r.faults) for r in R.deck_status(R.deck_candidates(cards)).collect()}
    assert got == {"u1": ("rejected", "no_date", ["no_date", "no_name", "no_author"]), "u2": ("stored", None, [])}
