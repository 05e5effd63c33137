"""Spellings of card names, tournaments under several names, planted archetypes
and the format predictor. All decks and names here are made up for the tests."""

from __future__ import annotations

import os
import random

from cardsmith.plans import variants

CARDS = "array<struct<n:int,qty:int,name:string>>"


def deck(source, *names):
    return source, [(i, 1, n) for i, n in enumerate(names, start=1)]


def test_spellings_of_one_card_are_grouped(spark):
    decks = [
        deck("league", "Déjà Vu", "Déjà Vu", "Alone", None, " "),
        deck("store", "DEJA VU", "Night’s Edge", "Night-s Edge"),
        deck("vault", "Déjà Vu", "night's  edge"),
    ]
    df = spark.createDataFrame(decks, f"source string, mainboard {CARDS}").selectExpr(
        "source", "mainboard", f"cast(null as {CARDS}) sideboard", f"cast(array() as {CARDS}) commandzone"
    )
    got = {r["name"]: (r["group_name"], r["sources"], r["n_decks"]) for r in variants.name_spellings(df).collect()}
    assert got == {
        "Déjà Vu": ("DEJA VU", ["league", "vault"], 2),
        "DEJA VU": ("DEJA VU", ["store"], 1),
        "Night’s Edge": ("Night’s Edge", ["store"], 1),
        "night's  edge": ("Night’s Edge", ["vault"], 1),
    }


def test_matches_by_url_and_name_carry_over(spark):
    rows = [("e", "Open Lyon", "u1"), ("d", "OPEN  LYON", "u2"), ("c", "Lyon Cup", "u2"), ("b", "Other", None), ("a", "Another", None)]
    got = variants.one_event(spark.createDataFrame(rows, "key string, name string, url string")).collect()
    assert {r["key"]: (r["event_key"], r["n_names"]) for r in got} == {
        "e": ("c", 3), "d": ("c", 3), "c": ("c", 3), "b": ("b", 1), "a": ("a", 1),
    }
