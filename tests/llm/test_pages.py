"""Main text and archives of web pages."""

import hashlib
import itertools
import random

import pytest

from cardsmith.config import run_folder
from cardsmith.llm import archives, main_text

# A made-up page with every kind of part that isn't the article.
PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style></head><body class="has-sidebar">
<header><h1>The Site</h1></header><nav><ul><li><a href="/">Home</a></li></ul></nav><div class="cookie-notice">We use cookies</div>
<div id="content"><article><header><h1>Big  news</h1></header><p>First <i>para</i>graph&nbsp;here &amp; there.
<div class="ad">Buy this</div><p>Second.<br>More<ul><li>one<li>two</ul><form><label>Name</label><input></form><script>x("<p>no</p>")</script>
<section class="comments"><p>Great article, I enjoyed reading this very long comment of mine, thanks to you all.</p></section></article></div>
<aside class="sidebar"><p>Related</p></aside><footer>&copy; us</footer></body></html>"""


def test_main_text(spark):
    want = "Big news\nFirst paragraph here & there.\nSecond. More\none\ntwo"
    rows = [(1, "u", PAGE, "x"), (2, None, None, "x"), (3, "u", "", "x"), (None, "u", "<p>a<p>b", "x"), (5, "u", "<article>" + "<p>word</p><div class=ad>no</div>" * 5000, "x")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    got = {r.page_id: r.text for r in main_text.extract_pages(pages).collect()}
    assert got == {1: want, 2: "", 3: "", None: "a\nb", 5: "\n".join(["word"] * 5000)}
    assert main_text.extract_pages(pages.limit(0)).count() == 0


def test_self_closed_drawings_and_forms_around_pages():
    story = "This is a sentence of a story that is long enough to be read as content, and it goes on for a while."
    for drawing in ('<svg class="a/b" />', "<math/>", '<svg viewBox="0 0 1 1"><path d="M0"/>unread</svg>'):
        assert main_text.main_text(f"<body><article><p>{story}</p>{drawing}<p>{story}</p></article></body>") == f"{story}\n{story}"
    page = '<body><form id="whole"><nav><article>Home page</article></nav>{}<div><label>Your name</label></div></form></body>'
    for tag in ("article", "main"):
        assert main_text.main_text(page.format(f"<{tag}><p>{story}</p><p>{story}</p></{tag}>")) == f"{story}\n{story}"
    assert main_text.main_text(page.format(f"<div><p>{story}</p></div>")) == ""


def test_minimum_cut_against_all_labellings():
    rng = random.Random(1)
    for _ in range(300):
        n = rng.randint(1, 8)
        odds = [rng.uniform(-3, 3) for _ in range(n)]
        ties = [(a, b, rng.uniform(0, 2)) for a in range(n) for b in range(a + 1, n) if rng.random() < 0.5]

        def cost(kept):
            overruled = sum(abs(x) for x, k in zip(odds, kept) if (x > 0) != bool(k))
            return overruled + sum(w for a, b, w in ties if kept[a] != kept[b])

        best = min(map(cost, itertools.product([0, 1], repeat=n)))
        assert cost(main_text.minimum_cut(odds, ties)) == pytest.approx(best)


def test_archives_round_trip(spark, monkeypatch):
    rng = random.Random(2)
    body = lambda: "".join(rng.choice("abcdé \r\n ") for _ in range(3000))
    shared = body()
    rows = [(i, f"http://a.example/{i} x", body(), "x") for i in range(40)] + [(i, None, shared, "x") for i in range(50, 60)]
    rows += [(70, "u", "small", "x"), (71, "u", "small", "x"), (72, "u", None, "x"), (73, "u", "", "x"), (None, "u", shared, "x")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, digest string").repartition(3)
    monkeypatch.setattr(archives, "FRAME_BYTES", 10_000)
    monkeypatch.setattr(archives, "FILE_BYTES", 20_000)
    folder = f"{run_folder(spark, 'test_archives')}/files"
    archives.write_archives(pages, folder, "2024-01-01T00:00:00Z")
    got = {r.record_id: r for r in archives.index_archives(spark, folder).collect()}
    assert len(got) == len(rows)
    for page_id, url, html, _ in rows:
        r, payload = got[None if page_id is None else str(page_id)], (html or "").encode()
        again = html == shared and page_id not in (50, None)
        assert (r.payload_bytes, r.payload_digest) == (len(payload), hashlib.sha256(payload).hexdigest())
        assert (r.record_type, r.refers_to) == (("revisit", "50") if again else ("response", None))
        with open(r.file.removeprefix("file:"), "rb") as file:
            data = archives.read_record(file, r.frame, r.offset, r.length)
        head, block, end = archives.parse_record(data)
        assert end == len(data) and (again or block.endswith(payload))
    assert len({r.file for r in got.values()}) > 3
    empty = f"{run_folder(spark, 'test_archives')}/files"
    archives.write_archives(pages.limit(0), empty, "2024-01-01T00:00:00Z")
    assert archives.index_archives(spark, empty).count() == 0
