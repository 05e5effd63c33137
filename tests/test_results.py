"""Event results, player summaries, deck loading and exports on small stores. All
players, events and decks are made up for the tests."""

import datetime as dt

import pytest

from cardsmith.functions.keys import tournament_key
from cardsmith.plans import  loading, results

CARDS = "array<struct<pos:int,qty:int,name:string>>"
D1, D2 = dt.date(2024, 3, 1), dt.date(2025, 3, 1)
SCHEMA = (
    "key string, source string, url string, page_part int, name string, author string, place int, deck_format string, tournament_name string, "
    f"tournament_url string, tournament_date date, page_id long, fetched_at timestamp, mainboard {CARDS}, sideboard {CARDS}, commandzone {CARDS}"
)


@pytest.fixture
def store(spark):
    """Deck store from (key, source, author, place, tournament name, date, page id)."""

    def build(*decks):
        rows = [
            (key, source, f"u/{key}", None, key, author, place, "Modern", event, None, date, page, dt.datetime(2024, 6, page), [(1, 4, "Forest"), (2, None, "Sol Ring")], [], None)
            for key, source, author, place, event, date, page in decks
        ]
        return spark.createDataFrame(rows, SCHEMA)

    return build


def test_decks_are_loaded_once(spark, store, tmp_path):
    decks = store(*((f"k{i}", "league", "Ann", 1, "Cup", D1, 1) for i in range(3000)))
    known = spark.createDataFrame([(7, "u/k1"), (8, "u/k1"), (900, None), (9, "gone")], "deck_id long, url string")
    got = loading.load_new_decks(decks, known, str(tmp_path / "first"))
    ids = {r.key: r.deck_id for r in got.collect()}
    assert len(ids) == len(set(ids.values())) == 2999 and "k1" not in ids and min(ids.values()) > 900
    again = loading.load_new_decks(decks.repartition(5), known, str(tmp_path / "again"))
    assert {r.key: r.deck_id for r in again.collect()} == ids
    cards = spark.read.parquet(str(tmp_path / "first" / "deck_cards")).where(f"deck_id = {ids['k5']}")
    assert sorted((r.zone, r.pos, r.qty, r["name"]) for r in cards.collect()) == [("main", 1, 4, "Forest"), ("main", 2, None, "Sol Ring")]
    assert loading.numbered_new_decks(decks, known.unionByName(got.select("deck_id", "url"))).count() == 0
    assert min(r.deck_id for r in loading.numbered_new_decks(decks, known.limit(0)).collect()) > 0
