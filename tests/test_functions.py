"""Column helpers: record keys, dates, urls, text clean-up, formats, card lines."""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import functions as F

from cardsmith.functions import cards, dates, formats, keys, text, urls


def one_col(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"x {dtype}")
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


def test_record_key_matches_python_md5(spark):
    rows = [("http://x/é", 0), ("https://a.example/d/1", None), ("", 3)]
    df = spark.createDataFrame(rows, "url string, page_part int")
    got = [r[0] for r in df.select(keys.deck_key()).collect()]
    want = [
        hashlib.md5((u + ("" if p is None else str(p))).encode("utf-8")).hexdigest().upper()[:16]
        for u, p in rows
    ]
    assert got == want
    assert got[0] == "6426E8B64BC1E35B"


def test_tournament_key_of_null_name_is_null(spark):
    assert one_col(spark, [None, "Open"], keys.tournament_key) == [
        None, hashlib.md5(b"Open").hexdigest().upper()[:16]
    ]


def test_parse_long_date(spark):
    got = one_col(spark, [
        " Posted in Event Coverage on July 1, 2018 ",
        "on february 30, 2019",  # no such day
        "Sometime 5, 2019",  # not a month
        "no date here",
        None,
    ], dates.parse_long_date)
    assert got == [dt.date(2018, 7, 1), None, None, None, None]


def test_parse_mdy(spark):
    got = one_col(spark, ["6/9/2019", " 12/31/19 ", "13/1/2019", "6-9-2019", ""], dates.parse_mdy)
    assert got == [dt.date(2019, 6, 9), dt.date(2019, 12, 31), None, None, None]


def test_parse_date_range_shapes(spark):
    cases = {
        "March 5–7, 2015": (dt.date(2015, 3, 5), dt.date(2015, 3, 7)),
        "February 27-March 1, 2015": (dt.date(2015, 2, 27), dt.date(2015, 3, 1)),
        "December 30, 2014 — January 2, 2015": (dt.date(2014, 12, 30), dt.date(2015, 1, 2)),
        "June 9, 2009": (dt.date(2009, 6, 9), dt.date(2009, 6, 9)),
        "March 7-5, 2015": (None, None),
        "TBA": (None, None),
        "": (None, None),
    }
    got = one_col(spark, list(cases), lambda c: dates.parse_date_range(c))
    assert [(r["start_date"], r["end_date"]) for r in got] == list(cases.values())


def test_resolve_url_rfc3986(spark):
    base = "http://a/b/c/d;p?q"
    refs = {
        "g": "http://a/b/c/g",
        "./g": "http://a/b/c/g",
        "g/": "http://a/b/c/g/",
        "/g": "http://a/g",
        "//g": "http://g",
        "?y": "http://a/b/c/d;p?y",
        "g?y": "http://a/b/c/g?y",
        "#s": "http://a/b/c/d;p?q#s",
        "../g": "http://a/b/g",
        "../../g": "http://a/g",
        "../../../g": "http://a/g",
        "g;x=1/../y": "http://a/b/c/y",
        "https://other.example/x": "https://other.example/x",
    }
    df = spark.createDataFrame([(r,) for r in refs], "href string")
    got = [r[0] for r in df.select(urls.resolve_url(F.col("href"), F.lit(base))).collect()]
    assert got == list(refs.values())


def test_query_param_decodes_and_tolerates_bad_escapes(spark):
    got = one_col(spark, [
        "http://h/deck-list.txt?n=Al%E2%80%99s+Burn+%E2%80%93+2nd",
        "http://h/x.txt?a=1&n=Some%20one&n=second",
        "http://h/x.txt?n=100%zz",
        "http://h/x.txt?name=1",
        "http://h/x.txt#n=1",
    ], lambda c: urls.query_param(c, "n"))
    assert got[0] == "Al’s Burn – 2nd"
    assert got[1] == "Some one"
    # a malformed escape gives NULL, as does an absent parameter
    assert got[2:] == [None, None, None]


def test_url_host_and_fragment(spark):
    got = one_col(spark, ["https://WWW.Site.example:8080/a?b#c", "not a url", None], urls.url_host)
    assert got == ["www.site.example", None, None]
    assert one_col(spark, ["http://h/a#frag", "http://h/a"], urls.drop_fragment) == ["http://h/a", "http://h/a"]


def test_text_cleanup(spark):
    assert one_col(spark, [" \t a b \n"], text.ustrip) == ["a b"]
    assert one_col(spark, ["<b>Grand</b> <i>Prix</i>"], text.strip_tags) == ["Grand Prix"]
    assert one_col(spark, ["5‐6‑7‒8–9—0―1−2"], text.plain_dashes) == ["5-6-7-8-9-0-1-2"]


def test_league_format_first_keyword_wins(spark):
    got = one_col(spark, [
        "Competitive Modern League", "Standard and Modern", "EDH night", "Tiny cube",
        "Pauper Challenge", "Legacy League", "Vintage League", None,
    ], formats.league_format)
    assert got == ["Modern", "Modern", "Commander", "TinyLeaders", "Pauper", "Legacy", "", ""]


def test_card_lines_round_trip(spark):
    lists = [[(1, 4, "Island"), (2, 1, "Opt")], [], None]
    df = spark.createDataFrame([(i, l) for i, l in enumerate(lists)], f"i int, c {cards.CARD_LIST.simpleString()}")
    lines = df.select("i", cards.card_lines("c").alias("l")).orderBy("i").collect()
    assert [r["l"] for r in lines] == [["4 Island", "1 Opt"], [], None]
    back = df.select(
        "i", F.transform(cards.card_lines("c"), lambda x: cards.parse_line(x)).alias("p")
    ).orderBy("i").collect()
    assert [(x["qty"], x["name"]) for x in back[0]["p"]] == [(4, "Island"), (1, "Opt")]


def test_add_date_range_equals_column_form_and_filters(spark):
    texts = ["March 5–7, 2015", "February 27-March 1, 2015", "December 30, 2014-January 2, 2015",
             "June 9, 2009", "TBA", None, "April 31, 2016"]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, x string")
    a = {r["i"]: (r["s"], r["e"]) for r in dates.add_date_range(df, F.col("x"), "s", "e").collect()}
    b = {r["i"]: (r["r"]["start_date"], r["r"]["end_date"]) for r in df.select("i", dates.parse_date_range(F.col("x")).alias("r")).collect()}
    assert a == b and len(a) == len(texts)
    kept = dates.add_date_range(df, F.col("x")).filter(F.year("start_date") > 2010)
    assert sorted(r["i"] for r in kept.collect()) == [0, 1, 2]
