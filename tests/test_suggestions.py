"""Card suggestions on made-up decks."""

import hashlib
import random

from pyspark.sql import functions as F

from cardsmith.config import materialize
from cardsmith.plans import suggestions as S

DECKS = "key string, deck_format string, mainboard array<struct<pos:int,qty:int,name:string>>"


def decks(spark, cards):
    """Decks from {key: (format, card names)}."""
    return spark.createDataFrame([(k, f, [(i, 1, n) for i, n in enumerate(names, 1)]) for k, (f, names) in cards.items()], DECKS)


def test_hidden_card(spark):
    names = [f"Card {i}" for i in range(10)]
    got = S.hidden_and_visible(decks(spark, {"a": ("Modern", names + names[:3] + [None]), "b": (None, names[:9])})).collect()
    hidden = min(names, key=lambda n: hashlib.md5(("a" + n).encode()).hexdigest())
    assert [(r.key, r.hidden, r.visible) for r in got] == [("a", hidden, [n for n in names if n != hidden])]


def test_groups_without_common_cards(spark):
    """Suggestions come from a deck's own group, new to the deck, best first."""
    rng = random.Random(2)
    pool = {g: [f"{g} {i}" for i in range(40)] for g in "xy"}
    made = {f"{g}{i}": ("Modern", rng.sample(pool[g], 14)) for g in "xy" for i in range(60)}
    split = materialize(S.hidden_and_visible(decks(spark, made)))
    visible = {r.key: set(r.visible) for r in split.collect()}
    got = sorted((r.key, r["rank"], r.card, r.score) for r in S.suggest(split).collect())
    assert [(k, n) for k, n, *_ in got] == [(k, n) for k in sorted(made) for n in range(1, 11)]
    assert all(c not in visible[k] for k, _, c, _ in got)
    assert all(a[3] >= b[3] for a, b in zip(got, got[1:]) if a[0] == b[0])
    assert sum(k[0] == c[0] for k, _, c, _ in got) >= 0.9 * len(got)


def test_hidden_cards_come_back(spark):
    """At least 0.9 times as often as with the most played cards of the format."""
    rng = random.Random(3)
    cards = [f"Card {i}" for i in range(120)]
    weights = [1 / (i + 3) for i in range(120)]
    made = {f"d{i}": (f, list(dict.fromkeys(rng.choices(cards[::-1] if f == "Legacy" else cards, weights, k=25)))) for i in range(400) for f in [rng.choice(["Modern", "Legacy", None])]}
    split = materialize(S.hidden_and_visible(decks(spark, made)))
    rates = S.hit_rates(split, S.suggest(split)).first()
    assert rates.popular_share > 0.1 and rates.share >= 0.9 * rates.popular_share


def test_few_decks(spark):
    one = S.hidden_and_visible(decks(spark, {"a": ("", [f"Card {i}" for i in range(12)])}))
    assert S.suggest(one).count() == 0
    assert S.suggest(one.where(F.lit(False))).count() == 0
