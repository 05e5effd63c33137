"""Building blocks checked against brute-force versions on small inputs made
here, with ties, repeated rows and empty groups."""

from __future__ import annotations

import datetime as dt
import random
import re
import tracemalloc
from collections import deque

import pyarrow as pa

from cardsmith.operators import asof, ordered, reach, tree
from cardsmith.operators.shred import _TreeBuilder, shred, shred_html

T0 = dt.datetime(2024, 3, 1)


def test_latest_before_matches_brute_force(spark):
    rnd = random.Random(7)
    anchors, probes = [], []
    pid = 0
    for crawl in ("a", "b", "c"):
        for _ in range(40):
            pid += 1
            # several rows share a timestamp; spread over many hours
            ts = T0 + dt.timedelta(minutes=rnd.randrange(0, 60 * 30, 7))
            (anchors if rnd.random() < 0.3 else probes).append((pid, crawl, ts, f"t{pid}"))
    a = spark.createDataFrame(anchors, "page_id long, crawl_id string, fetched_at timestamp, t_name string")
    p = spark.createDataFrame([x[:3] for x in probes], "page_id long, crawl_id string, fetched_at timestamp")
    got = {r["page_id"]: r["anchor_page_id"] for r in asof.latest_before(p, a, ["t_name"]).collect()}
    for page_id, crawl, ts, _ in probes:
        cands = [x for x in anchors if x[1] == crawl and (x[2], x[0]) <= (ts, page_id)]
        want = max(cands, key=lambda x: (x[2], x[0]))[0] if cands else None
        assert got[page_id] == want, page_id


def test_previous_value_matches_brute_force(spark):
    rnd = random.Random(3)
    rows = [(i, rnd.choice("xy"), T0 + dt.timedelta(minutes=rnd.randrange(0, 600)), rnd.randrange(5))
            for i in range(1, 120)]
    df = spark.createDataFrame(rows, "page_id long, k string, fetched_at timestamp, v int")
    got = {r["page_id"]: (r["prev"]["found"], r["prev"]["v"]) for r in asof.previous_value(df, "k", "v", "prev").collect()}
    for k in "xy":
        seq = sorted([r for r in rows if r[1] == k], key=lambda r: (r[2], r[0]))
        for i, r in enumerate(seq):
            assert got[r[0]] == ((True, seq[i - 1][3]) if i else (False, None))


def test_running_max_and_successor_cross_buckets(spark):
    ids = [1, 2, 3, 9, 10, 17, 40, 41, 64]
    vals = [5, 1, 7, 2, 2, 9, 0, 3, 1]
    df = spark.createDataFrame(list(zip(ids, vals)), "id long, v int")
    got = {r["id"]: r["m"] for r in ordered.running_max_before(df, "id", "v", "m", bits=3).collect()}
    for i, x in enumerate(ids):
        assert got[x] == (max(vals[:i]) if i else None)
    nxt = {r["id"]: r["n"] for r in ordered.successor(df, "id", "n", bits=3).collect()}
    assert nxt == {x: (ids[i + 1] if i + 1 < len(ids) else None) for i, x in enumerate(ids)}


def test_reachable_matches_bfs(spark):
    edges = [("c", "s", "a"), ("c", "a", "b"), ("c", "b", "a"), ("c", "b", "d"), ("c", "s", "d"),
             ("c", "d", "e"), ("c", "x", "y"), ("k", "s", "z")]
    seeds = [("c", "s"), ("k", "s")]
    fetched = [("c", "s"), ("c", "a"), ("c", "d"), ("k", "s")]
    e = spark.createDataFrame(edges, "crawl_id string, src string, dst string")
    got = {(r["crawl_id"], r["url"]): (r["depth"], r["fetched"]) for r in reach.reachable(
        spark.createDataFrame(seeds, "crawl_id string, url string"), e,
        spark.createDataFrame(fetched, "crawl_id string, url string"),
    ).collect()}
    want = {}
    for crawl, s in seeds:
        dist = {s: 0}
        q = deque([s])
        while q:
            u = q.popleft()
            for c, a, b in edges:
                if c == crawl and a == u and b not in dist:
                    dist[b] = dist[u] + 1
                    q.append(b)
        for u, d in dist.items():
            want[(crawl, u)] = (d, (crawl, u) in fetched)
    assert got == want


def test_reachable_depth_bound(spark):
    e = spark.createDataFrame([("c", "s", "a"), ("c", "a", "b")], "crawl_id string, src string, dst string")
    s = spark.createDataFrame([("c", "s")], "crawl_id string, url string")
    got = {r["url"]: r["depth"] for r in reach.reachable(s, e, s, max_depth=1).collect()}
    assert got == {"s": 0, "a": 1}


def test_shred_repairs_unclosed_tags():
    html = ("<div id='x' class='a b'><p>one<b>bold<br>two<p>three</div>"
            "<ul><li>i1<li>i2</ul><script>var s='<p>';</script><img src=z>tail")
    rows = shred_html(html)
    tags = [r[3] for r in rows]
    assert "script" in tags
    texts = [r[7] for r in rows if r[3] == "#text"]
    assert texts == ["one", "bold", "two", "three", "i1", "i2", "tail"]
    by_pos = {r[0]: r for r in rows}
    # the second <p> is a sibling of the first, both children of the div
    ps = [r for r in rows if r[3] == "p"]
    assert [by_pos[r[8]][3] for r in ps] == ["div", "div"]
    assert [r[9] for r in ps] == [1, 2]
    lis = [r for r in rows if r[3] == "li"]
    assert [r[9] for r in lis] == [1, 2] and all(by_pos[r[8]][3] == "ul" for r in lis)
    # end_pos covers the subtree
    div = next(r for r in rows if r[3] == "div")
    assert div[4] == "x" and div[5] == "a b"
    assert div[1] == max(r[0] for r in rows if r[0] > div[0] and r[0] <= div[1])


def test_rank_and_next_matches_brute_force(spark):
    rnd = random.Random(11)
    rows = [(i, rnd.choice("pq"), T0 + dt.timedelta(minutes=rnd.randrange(0, 900, 5))) for i in range(1, 150)]
    df = spark.createDataFrame(rows, "page_id long, k string, fetched_at timestamp")
    got = {r["page_id"]: (r["rank"], r["nxt"]) for r in asof.rank_and_next(df, "k", "fetched_at", "rank", "nxt").collect()}
    for k in "pq":
        seq = sorted([r for r in rows if r[1] == k], key=lambda r: (r[2], r[0]))
        for i, r in enumerate(seq):
            assert got[r[0]] == (i + 1, seq[i + 1][2] if i + 1 < len(seq) else None)


def test_paths_are_looked_up_per_batch(spark):
    """The parser notes only where a node's ancestors are, not a copy of each."""
    html = '<div id="a"><p class="b">x<a href="c">y</a></p></div>'
    assert [r[10] for r in shred_html(html, paths=True)] == [[], [0], [0, 1], [0, 1], [0, 1, 3]]
    pages = spark.createDataFrame([(1, html), (2, None), (3, ""), (4, html)], "page_id long, html string").coalesce(1)
    found = shred(pages, keep_tags={"a"}).select("page_id", "pos", "path").collect()
    path = [(0, "div", "a", None, 1), (1, "p", None, "b", 1)]
    assert [(r.page_id, r.pos, [tuple(s) for s in r.path]) for r in found] == [(1, 3, path), (4, 3, path)]


def test_plain_tags_are_read_without_the_tokenizer(monkeypatch):
    html = '<div id="a"><p class="b">x &amp; y<br><a title=" class=" href="c">z</a></p></div>'
    monkeypatch.setattr(_TreeBuilder, "feed", None)
    assert [tuple(r[3:8]) for r in shred_html(html)] == [
        ("div", "a", None, None, None), ("p", None, "b", None, None), ("#text", None, None, None, "x & y"),
        ("br", None, None, None, None), ("a", None, None, "c", None), ("#text", None, None, None, "z"),
    ]


def test_plain_texts_are_taken_as_they_stand(monkeypatch):
    monkeypatch.setattr(_TreeBuilder, "handle_data", None)
    assert [(r[3], r[7]) for r in shred_html('<p class="a">x &amp; y<b>z</b></p>')] == [("p", None), ("#text", "x & y"), ("b", None), ("#text", "z")]


def test_other_markup_is_read_as_the_tokenizer_reads_it():
    # Markup broken on purpose for this test.
    odd = ["<!doctype html>", "<!-- a > b -->", "<SCRIPT>if (a<b) '</p>'</SCRIPT>", '<a href="?a=1&amp;b">', "<br/>", "1 < 2", "<p", "</ b>", '<i title="<b>">', "<![CDATA[x]]>", "&lt", "<style>p > a</style>", "<title>a<b</title>", "<li class=x>"]
    rnd = random.Random(5)
    for _ in range(500):
        html = "".join(rnd.choice([*odd, "<p>", "</p>", "text", '<div class="c">']) for _ in range(8))
        whole = _TreeBuilder(False)
        whole.feed(html)
        assert shred_html(html) == whole.finish(), html


def test_parsed_pages_take_little_memory():
    """However many pages a batch has, a task holds the nodes of a few of them."""
    page = "".join(f'<p class="c">text {i}</p>' for i in range(1000))
    batch = pa.record_batch({"page_id": list(range(50)), "html": [page] * 50})
    tracemalloc.start()
    nodes = sum(len(part.column("nodes").flatten()) for part in tree._trees([batch]))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert nodes == 100_000
    assert peak < 12 << 20
