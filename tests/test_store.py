"""Properties of the deck and tournament stores: a re-run batch changes
nothing, and streaming the pages in several micro-batches (with a restart in
between) gives the same store as one batch over the whole table."""

from __future__ import annotations

import datetime as dt
import os

from cardsmith.plans import upsert
from cardsmith.sources import tables as T

COLS = ["key", "source", "url", "page_part", "name", "author", "place", "deck_format",
        "tournament_name", "tournament_url", "tournament_date", "page_id", "fetched_at"]


def rows(df, cols=COLS):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def whole_table_view(spark, base, store_dir):
    upsert.write_batch(store_dir, 0, T.read_pages(spark, base), T.read_crawls(spark, base))
    return upsert.read_view(spark, store_dir, T.read_progress(spark, base), T.read_redirects(spark, base))


def test_rerun_batch_is_idempotent(spark, data_dir, tmp_path):
    base = os.path.join(data_dir, "odd")
    once = whole_table_view(spark, base, str(tmp_path / "a"))
    t_cols = ["key", "name", "url", "tournament_format", "start_date", "end_date"]
    first, first_t = rows(once.decks), rows(once.tournaments, t_cols)
    assert first, "the odd tables hold stored decks"
    twice = whole_table_view(spark, base, str(tmp_path / "a"))
    assert rows(twice.decks) == first
    assert rows(twice.tournaments, t_cols) == first_t
    keys = [r[0] for r in first]
    assert len(keys) == len(set(keys))


def test_later_pages_merge_into_the_written_stores(spark, data_dir):
    base = os.path.join(data_dir, "sf0.001")
    before, _ = upsert.run_whole_table(spark, base)
    later = (T.read_table(spark, base, "recovered_pages"), T.read_crawls(spark, base), T.read_redirects(spark, base))
    read = lambda folder: {r["key"]: r for r in spark.read.parquet(f"{folder}/decks").collect()}
    old = read(before)
    after = upsert.merge_later_pages(spark, before, 1, *later)
    new = read(after)
    assert old.keys() < new.keys()
    place = lambda r: (r["fetched_at"], r["page_id"], r["page_part"] or 0)
    assert all(place(new[k]) >= place(old[k]) for k in old)
    marks = [spark.read.parquet(f"{f}/progress").first()["last_id"] for f in (before, after)]
    assert marks[0] <= marks[1]
    assert read(upsert.merge_later_pages(spark, before, 1, *later)) == new
    assert read(before) == old


def test_a_changed_page_table_gives_a_new_store(spark, data_dir, tmp_path):
    pages = T.read_pages(spark, os.path.join(data_dir, "sf0.001")).limit(5)
    pages.write.parquet(str(tmp_path / "fetched_pages.parquet"))
    first = T.table_version(spark, str(tmp_path), "fetched_pages")
    assert T.table_version(spark, str(tmp_path), "fetched_pages") == first
    pages.write.mode("append").parquet(str(tmp_path / "fetched_pages.parquet"))
    assert T.table_version(spark, str(tmp_path), "fetched_pages") != first


def test_tournaments_leave_the_cards_of_decks_behind(spark, make_pages, tmp_path):
    """The decks' log is read for the ids of store pages, not for whole decks."""
    page = '<header class="deck_title"><a>%s</a></header><header class="deck_played_place"><a href="/cup">Cup</a> on 1/2/24</header><div class="deck_format">Modern</div>'
    pages = make_pages(("store", "https://decks.store.example/decks/6", page % "A"), ("store", "https://decks.store.example/decks/7", page % "B"))
    crawls = spark.createDataFrame([], "crawl_id string, source string, as_of date, args string")
    progress = spark.createDataFrame([("store", 5)], "source string, last_id long")
    redirects = spark.createDataFrame([], "url string, location string, checked_at timestamp")
    upsert.write_batch(str(tmp_path), 0, pages.where("page_id = 1"), crawls)
    upsert.write_batch(str(tmp_path), 1, pages, crawls)
    for batch in (None, 1):
        view = upsert.read_view(spark, str(tmp_path), progress, redirects, batch_id=batch)
        assert "mainboard" not in view.tournament_candidates._jdf.queryExecution().executedPlan().toString()
        assert sorted((r.page_id, r.batch_id) for r in view.tournament_candidates.collect()) == [(1, 0), (2, 1)]
        assert sorted((r.name, r.batch_id, r.mainboard) for r in view.decks.collect()) == [("A", 0, []), ("B", 1, [])]
